"""Near-duplicate detection by SimHash fingerprints linked through a binary trie.

Every text gets a 64-bit fingerprint.  Texts whose fingerprints differ in few
bits are linked, and everything reachable over links is one group.

The self-join works on distinct fingerprints.  With ``b`` blocks of bits and at
most ``d`` differing bits, two linked fingerprints agree on at least ``b - d``
blocks, so each fingerprint is filed once under every choice of ``b - d``
blocks, moved to its front.  A task takes a share of these sorted bit strings
and walks the binary trie over them: pairs of nodes are opened together, their
differing bits add up, and a pair is dropped once it has too many, or once both
its nodes lie in one group already.  A task returns one link per fingerprint,
not all pairs, so a huge cluster of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.components import connected_components
from freshet.llm.storage import stored
from freshet.llm.words import split_words, text_function

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that one task's share of a trie holds on average.
SHARE = 50_000
#: Node pairs opened in one step.
FRONTIER = 1 << 19


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text column, as a long.

    Shingles are runs of ``shingle_words`` words (A to Z lower-cased, joined by
    one space), repeats included; a shorter text is one shingle.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42).  A null
    text or one without words has fingerprint 0.
    """

    def work(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts, lower=True)
        words = words.cast(pa.binary())
        lengths = np.diff(offsets)
        counts = np.where(lengths >= shingle_words, lengths - shingle_words + 1, np.minimum(lengths, 1))
        hashes = np.zeros(int(counts.sum()), np.uint64)
        ends = np.cumsum(counts)
        whole = len(words) - shingle_words + 1
        if whole > 0:
            joined = pc.binary_join_element_wise(*(words.slice(k, whole) for k in range(shingle_words)),
                                                 b" ")
            full = lengths >= shingle_words
            starts = np.repeat(offsets[:-1][full], counts[full]) + _within(counts[full])
            places = np.repeat((ends - counts)[full], counts[full]) + _within(counts[full])
            hashes[places] = _hashes(joined.take(pa.array(starts)))
        for i in np.flatnonzero((lengths > 0) & (lengths < shingle_words)):
            text = b" ".join(words.slice(offsets[i], lengths[i]).to_pylist())
            hashes[ends[i] - 1] = xxhash.xxh64_intdigest(text, 42)
        return pa.array(_majority(hashes, counts).view(np.int64))

    return text_function(work, "bigint")(text)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _hashes(shingles: pa.Array) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(x, 42) for x in shingles.to_numpy(zero_copy_only=False)), np.uint64, len(shingles))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    starts, half = (np.cumsum(counts) - counts)[some], counts[some].astype(np.uint64)
    # several bits are added up at once, each in a lane wide enough for the longest run
    width = 16 if counts.max() < 1 << 16 else 32
    lanes = range(0, 64, width)
    ones = np.uint64(sum(1 << lane for lane in lanes))
    for bit in range(width):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & ones, starts)
        for lane in lanes:
            most = 2 * ((sums >> np.uint64(lane)) & np.uint64((1 << width) - 1)) > half
            out[some] |= most.astype(np.uint64) << np.uint64(bit + lane)
    return out


def near_duplicate_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS, document: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Takes columns ``document`` and ``fingerprint``; returns one row per distinct
    fingerprint: ``fingerprint`` and ``component_id``, the smallest document id
    of its group.  Null ids never name a group unless it has no other.
    """
    distinct = stored(fingerprints.groupBy("fingerprint").agg(F.min(document).alias("_first")), "fingerprints")
    size = distinct.count()
    # 16 agreeing bits tell some hundred million fingerprints apart; beyond that file them by 25 or 32 bits
    blocks = max_bits + (1 if size < 1 << 28 else 2 if size < 1 << 36 else 3)
    links = _links(distinct, max_bits, blocks, size)
    groups = connected_components(links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_root")
    )
    firsts = named.groupBy("_root").agg(F.min("_first").alias("component_id"))
    return named.join(firsts, "_root").select("fingerprint", "component_id")


def _orders(max_bits: int, blocks: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For every choice of agreeing blocks: their number of bits, and all blocks with these first.

    A block is (lowest bit, number of bits).
    """
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    cut = [(a, b - a) for a, b in zip(edges, edges[1:])]
    out = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        front = [cut[k] for k in chosen]
        out.append((sum(width for _, width in front), front + [cut[k] for k in range(blocks) if k not in chosen]))
    return out


def _reorder(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The blocks of bits in the given order, the first one on top."""
    out, place = np.zeros_like(values), 64
    for low, width in order:
        place -= width
        out |= ((values >> np.uint64(low)) & np.uint64((1 << width) - 1)) << np.uint64(place)
    return out


def _links(distinct: DataFrame, max_bits: int, blocks: int, size: int) -> DataFrame:
    orders = _orders(max_bits, blocks)
    shares = max(1, -(-size // SHARE))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            for k, (front, order) in enumerate(orders):
                moved = _reorder(values, order)
                share = (moved >> np.uint64(64 - front)) % np.uint64(shares)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((np.uint64(k * shares) + share).astype(np.int64)), pa.array(moved.view(np.int64)),
                     batch.column(0)], ["share", "moved", "fingerprint"]
                )

    def walk(table: pa.Table) -> pa.Table:
        front = orders[table["share"][0].as_py() // shares][0]
        moved = np.asarray(table["moved"]).view(np.uint64)
        order = np.argsort(moved)
        own = np.asarray(table["fingerprint"])[order]
        root = trie_groups(moved[order], front, max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    filed = distinct.select("fingerprint").mapInArrow(file, "share bigint, moved bigint, fingerprint bigint")
    return filed.groupBy("share").applyInArrow(walk, "a bigint, b bigint").distinct()


def trie_groups(keys: np.ndarray, agreed: int, max_bits: int) -> np.ndarray:
    """Walk the binary trie over sorted distinct 64-bit ``keys`` against itself.

    Keys link if their first ``agreed`` bits are equal and at most ``max_bits``
    others differ.  Returns, for every key, the lowest index in its group.
    """
    parent = np.arange(len(keys))
    if not len(keys):
        return parent
    top = keys >> np.uint64(64 - agreed)
    starts = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    a = np.stack([starts, ends, starts, ends, np.zeros_like(starts)], axis=1)[several]
    todo = [(64 - agreed, a)]  # node pairs as (from, to, from, to, bits that differ), and the bits left below them
    while todo:
        left, pairs = todo.pop()
        if len(pairs) > FRONTIER:
            todo += [(left, pairs[FRONTIER:]), (left, pairs[:FRONTIER])]
            continue
        # a pair is settled once all its keys are in one group
        change = np.concatenate([[0], np.cumsum(parent[1:] != parent[:-1])])
        one = (change[pairs[:, 1] - 1] == change[pairs[:, 0]]) & (change[pairs[:, 3] - 1] == change[pairs[:, 2]])
        pairs = pairs[~(one & (parent[pairs[:, 0]] == parent[pairs[:, 2]]))]
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        if single.any():
            x, y = pairs[single, 0], pairs[single, 2]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
            parent = _union(parent, x[near], y[near])
            pairs = pairs[~single]
        if not len(pairs):
            continue
        mid = _split(keys, pairs[:, 0], pairs[:, 1], left - 1)
        other = _split(keys, pairs[:, 2], pairs[:, 3], left - 1)
        lo1, hi1, lo2, hi2, bits = pairs.T
        same = lo1 == lo2
        opened = np.concatenate([
            np.stack([lo1, mid, other, hi2, bits + 1], axis=1),
            np.stack([mid, hi1, lo2, other, bits + 1], axis=1)[~same],
            np.stack([mid, hi1, other, hi2, bits], axis=1),
            np.stack([lo1, mid, lo2, other, bits], axis=1),
        ])
        alive = (opened[:, 1] > opened[:, 0]) & (opened[:, 3] > opened[:, 2]) & (opened[:, 4] <= max_bits)
        alive &= (opened[:, 0] != opened[:, 2]) | (opened[:, 1] - opened[:, 0] > 1)
        todo.append((left - 1, opened[alive]))
    return parent


def _split(keys: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where the keys that have ``bit`` set begin in each node."""
    bit = np.uint64(bit)
    return np.clip(np.searchsorted(keys, ((keys[start] >> bit) | np.uint64(1)) << bit), start, end)


def _union(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Join the groups of ``x`` and ``y`` pairwise; every entry then points at its group's lowest index."""
    parent = parent.copy()
    while True:
        x, y = parent[x], parent[y]
        apart = x != y
        x, y = x[apart], y[apart]
        if not len(x):
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(parent, up := parent[parent]):
            parent = up


def simhash_groups(docs: DataFrame, text: str = "text", document: str = "doc_id",
                   shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``document``, ``fingerprint`` (long) and ``component_id``.

    Null and empty texts share fingerprint 0 and are linked like any other;
    repeated rows stay repeated; an empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(document), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "simhash")
    groups = near_duplicate_groups(prints, max_bits, document)
    return prints.join(groups, "fingerprint").select(document, "fingerprint", "component_id")


def hex_fingerprint(value: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
