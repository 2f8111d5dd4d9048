"""Finding benchmark items in training texts.

Runs of a few words of every item (seeds) are looked up in all texts.  Around the
seeds found, a passage of the text is aligned with the item by Smith-Waterman
over words, which also scores copies with words changed, left out or added.

An item is joined by its rare seeds.  A copy that reaches the least score, with
words changed or left out, shares a number of seeds that follows from the item's
length; one fewer, the most frequent in the texts, can do without a join, as any
such copy still has another.  Only copies with so many added words that hardly
three in a row are left can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.bit_filter import has_bit, key_bits
from freshet.llm.storage import stored
from freshet.llm.words import coded_words, slices

SEED_WORDS = 3
#: Share of an item's words that the best alignment is worth at least.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -1.0, -1.0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-cased texts, their codes, the texts' offsets, and a hash of the ``size`` words from each one on."""
    words, codes, offsets = coded_words(texts, lower=True)
    digest = xxhash.xxh64_intdigest
    own = np.fromiter((digest(w) for w in words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
    own = own[codes] if len(words) else np.zeros(0, np.uint64)
    runs = np.zeros(max(0, len(own) - size + 1), np.uint64)
    for k in range(size):
        runs = (runs ^ own[k : k + len(runs)]) * _FACTOR
        runs ^= runs >> np.uint64(29)
    return words, codes, offsets, runs


def _starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Where runs of ``size`` words that lie in one text start."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return np.repeat(offsets[:-1], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def rare_seeds(seeds: DataFrame, found: DataFrame, seed_words: int = SEED_WORDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """The seeds by which items are joined: all but the most frequent in ``found`` that every copy can spare.

    ``seeds`` has a row for each place of a seed in an item's text (item, own, seed,
    words), ``found`` one for each ``seed`` found in a text.  Seeds found nowhere are left out.
    """
    counted = seeds.groupBy("item", "own", "seed", "words").count().join(found.groupBy("seed").agg(F.count("*").alias("n")), "seed")
    # each changed or missing word costs a match and a penalty, and cuts the copy once more
    errors = F.col("words") * (1 - least_score) / 2
    shared = F.floor(F.col("words") * least_score - errors * (seed_words - 2)) - (seed_words - 1)
    passed = F.sum("count").over(Window.partitionBy("item", "own").orderBy(F.desc("n"), "seed"))
    return counted.withColumn("spared", passed < shared).where("not spared").select("item", "own", "seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", document: str = "doc_id",
               item: str = "item_id", item_text: str = "text", seed_words: int = SEED_WORDS,
               least_score: float = LEAST_SCORE, all_seeds: bool = False) -> DataFrame:
    """Pairs of documents and benchmark items found in them.

    Returns ``document``, ``item``, ``score`` (the alignment's worth divided by
    the item's words, 1 for a whole copy), and ``start`` and ``stop``, the words
    of the text that it covers (from 0, end exclusive), for the best place of each
    pair.  Letters A to Z count as lower case.  Items shorter than ``seed_words``
    words, and null or empty texts, are never found; repeated rows count once.  An
    item with several texts is found by each of them.  ``all_seeds`` joins by frequent
    seeds too, which finds more copies with many added words and takes far longer
    where usual phrases stand in items.
    """

    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, offsets, runs = _runs(batch.column(1), seed_words)
            at = _starts(offsets, seed_words)
            owner = np.searchsorted(offsets, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), batch.column(2).take(pa.array(owner)), pa.array(runs[at].view(np.int64)),
                 pa.array(np.diff(offsets)[owner])], ["item", "own", "seed", "words"],
            )

    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).dropna().distinct().withColumn("own", F.xxhash64("text"))
    kind = items.schema["item"].dataType.simpleString()
    seeds = stored(items.mapInArrow(seeds_of, f"item {kind}, own bigint, seed bigint, words bigint"), "seeds")
    longest = seeds.agg(F.max("words")).first()[0] or 0
    around = longest + longest // 2
    wanted = docs.sparkSession.sparkContext.broadcast(key_bits(seeds, "seed"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, codes, offsets, runs = _runs(batch.column(1), seed_words)
            at = _starts(offsets, seed_words)
            at = at[has_bit(wanted.value, runs[at])]
            if not len(at):
                continue
            owner = np.searchsorted(offsets, at, side="right") - 1
            # seeds no farther apart than an item is long share a passage
            first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (np.diff(at) > longest)]))
            last = np.append(first[1:], len(at)) - 1
            start = np.maximum(at[first] - around, offsets[owner[first]])
            stop = np.minimum(at[last] + seed_words + around, offsets[owner[first] + 1])
            spans = [words.take(pa.array(codes[a:b])).to_pylist() for a, b in zip(start, stop)]
            found = runs[at].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[first])), pa.array(start - offsets[owner[first]]),
                 pa.array([" ".join(x) for x in spans], pa.string()),
                 pa.array([np.unique(found[a : b + 1]) for a, b in zip(first, last)], pa.list_(pa.int64()))],
                ["doc", "start", "passage", "seeds"],
            )

    rows = docs.select(F.col(document).alias("doc"), F.col(text).alias("text")).where("text is not null")
    doc_kind = rows.schema["doc"].dataType.simpleString()
    hits = stored(rows.mapInArrow(passages, f"doc {doc_kind}, start bigint, passage string, seeds array<bigint>"), "passages")
    # ids alone are joined by seeds; texts are fetched for the pairs that are left
    hits = hits.withColumn("place", F.struct("doc", "start", F.xxhash64("passage").alias("hash")))
    found = hits.select("place", F.explode("seeds").alias("seed"))
    joined = seeds.select("item", "own", "seed").distinct() if all_seeds else rare_seeds(seeds, found, seed_words, least_score)
    pairs = found.join(joined, "seed").select("place", "item", "own").distinct()
    candidates = pairs.join(items.withColumnRenamed("text", "item_text"), ["item", "own"]).join(
        hits.select("place", "doc", "start", "passage"), "place").select("doc", "item", "start", "passage", "item_text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, out = [], []
            for k, (start, passage, own) in enumerate(zip(*(c.to_pylist() for c in batch.columns[2:]))):
                _, codes, offsets = coded_words(pa.array([own, passage]), lower=True)
                if np.isin(codes[: offsets[1]], codes[offsets[1] :]).sum() * MATCH < least_score * offsets[1]:
                    continue
                worth, a, b = smith_waterman(codes[: offsets[1]], codes[offsets[1] :])
                if worth >= least_score * offsets[1]:
                    kept.append(k)
                    out.append((worth / float(offsets[1]), start + a, start + b))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), batch.column(1).take(pa.array(kept, pa.int64())),
                 pa.array([x[0] for x in out], pa.float64()), *(pa.array([int(x[k]) for x in out], pa.int64()) for k in (1, 2))],
                ["doc", "item", "score", "start", "stop"],
            )

    scored = candidates.mapInArrow(score, f"doc {doc_kind}, item {kind}, score double, start bigint, stop bigint")
    best = scored.groupBy("doc", "item").agg(F.max(F.struct("score", (-F.col("start")).alias("s"), "stop")).alias("b"))
    return best.select(F.col("doc").alias(document), F.col("item").alias(item), "b.score", (-F.col("b.s")).alias("start"), "b.stop")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment of two word sequences: its worth, and the words of ``passage`` it covers."""
    n = len(passage)
    if not n or not len(item):
        return 0.0, 0, 0
    steps = np.arange(n + 1) * -GAP
    above, origin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        cell, source = np.zeros(n + 1), np.arange(n + 1)
        diagonal = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        cell[1:] = np.maximum(np.maximum(diagonal, down), 0)
        source[1:] = np.where(cell[1:] == 0, source[1:], np.where(diagonal >= down, origin[:-1], origin[1:]))
        # a gap in the item carries the best cell on the left along
        carried = cell + steps
        top = np.maximum.accumulate(carried)
        frm = np.maximum.accumulate(np.where(carried == top, np.arange(n + 1), 0))
        cell, source = top - steps, source[frm]
        end = int(cell.argmax())
        if cell[end] > best[0]:
            best = (float(cell[end]), int(source[end]), end)
        above, origin = cell, source
    return best
