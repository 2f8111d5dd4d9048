"""Linking documents that share most of their word shingles.

Two sets of shingles are similar if the share of common ones reaches a
threshold.  All shingles have one order (by hash), and the first ones of a set
are its prefix.  Similar sets have common shingles in their prefixes; the longer
the prefixes, the more of them, so a longer prefix allows to ask for more common
shingles before two sets are compared.  Every set weighs the candidates that its
prefix brings against that: where its shingles are frequent, it takes the longer
prefix.  The most frequent shingles of a prefix are never looked up, since
similar sets have others in common too.

Groups of near copies may be huge, so pairs are not listed within a group.  In a
few rounds, every set is compared with one leader that it shares shingles with;
sets linked so are one group.  After that only different groups are left to
compare: sets that look up the same shingle meet in blocks of a bounded size,
where prefixes are matched first and whole sets after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.components import connected_components
from freshet.llm.storage import stored
from freshet.llm.words import coded_words, text_function

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 80
#: A prefix asks for one common shingle in so many of the set's, or in half as many if it is lengthened.
SHORT, LONG = 20, 10
LEADER_ROUNDS = 2
#: Shingles of each set that take part in the choice of a leader.
LEADER_SHINGLES = 4
#: Sets, and shingles of all its sets, that a block holds about.
BLOCK_SETS, BLOCK_SHINGLES = 1_500, 1_000_000
#: Longs in the filter of shared shingles; its size doesn't depend on the corpus.
FILTER_LONGS = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | Column, size: int = SHINGLE_WORDS) -> Column:
    """The distinct runs of ``size`` words of a text (A to Z lower-cased) as sorted 64-bit hashes.

    A text with fewer words is one run; a text that is null or has no word has none.
    """

    def work(texts: pa.Array) -> pa.Array:
        words, codes, offsets = coded_words(texts, lower=True)
        digest = xxhash.xxh64_intdigest
        own = np.fromiter((digest(w) for w in words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
        own = np.append(own[codes] if len(words) else own, np.zeros(size, np.uint64))
        lengths = np.diff(offsets)
        counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
        owner = np.repeat(np.arange(len(texts)), counts)
        at = offsets[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = np.zeros(len(at), np.uint64)
        for k in range(size):  # words behind the end of a short text count as none
            runs = (runs ^ np.where(at + k < offsets[owner + 1], own[at + k], np.uint64(0))) * _FACTOR
            runs ^= runs >> np.uint64(29)
        runs = runs.view(np.int64)
        order = np.lexsort((runs, owner))
        runs, owner = runs[order], owner[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
        sizes = np.bincount(owner[new], minlength=len(texts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(runs[new]))

    return text_function(work, "array<bigint>")(text)


def _up(value: Column, divisor: int) -> Column:
    return F.ceil(value / divisor).cast("int")


def _overlap(n: Column, similarity: int) -> Column:
    """How many shingles a set of ``n`` has in common with any similar one at least."""
    return _up(n * similarity, 100)


def _passed_over(n: Column, similarity: int) -> Column:
    """How many of its most frequent shingles a set needn't look up.

    One fewer than a similar set's short prefix asks for, however small that set is.
    """
    return _up(_overlap(n, similarity), SHORT) - 1


def similar_groups(docs: DataFrame, text: str = "text", document: str = "doc_id", size: int = SHINGLE_WORDS,
                   similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``document``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest document id that can be reached over links,
    the document's own included; null ids never name a group that has another.
    Documents without a word are linked with nothing.  Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    whole = docs.select(F.col(document).alias("doc"), F.col(text).alias("text")).withColumn("copy", F.xxhash64("text"))
    found = whole.select("doc", "copy", shingles("text", size).alias("all"))
    n = F.size("all")
    prefix = F.slice("all", F.lit(1), n - _overlap(n, similarity) + _up(n, LONG))
    prints = stored(found.select("doc", "copy", n.alias("n"), F.xxhash64("all").alias("set"), prefix.alias("prefix")), "shingles")
    sets = prints.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.min("copy").alias("copy"))
    filed = stored(_prefixes(sets, similarity), "prefixes")

    wanted = filed.select("copy").distinct()
    again = whole.join(wanted, "copy", "left_semi").select(shingles("text", size).alias("all"))
    full = stored(again.groupBy(F.xxhash64("all").alias("set")).agg(F.first("all").alias("all")), "sets")
    groups = _linked(filed.drop("copy"), full, similarity)

    ids = prints.where("n > 0").groupBy("set").agg(F.min("doc").alias("first"))
    named = ids.join(groups, ids["set"] == groups["node"], "left").select("set", "first", F.coalesce("component", "set").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = named.join(names, "root").select("set", "component_id")
    out = prints.select("doc", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(named, "set", "left")
    return out.select(F.col("doc").alias(document), F.col("n").cast("bigint").alias("n_shingles"),
                      F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))


def _prefixes(sets: DataFrame, similarity: int) -> DataFrame:
    """The shingles by which each set is looked up, with ``asked``, the common ones that its prefix asks for.

    Sets that have too few shingles in common with others to be similar to one are left out.
    """
    common = stored(sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("f")).where("f > 1"), "common")
    bits = np.zeros(FILTER_LONGS, np.int64)
    place = F.shiftright("shingle", 6).bitwiseAND(F.lit(FILTER_LONGS - 1))
    masks = common.groupBy(place.alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 as int))")).alias("mask")).toArrow()
    bits[np.asarray(masks["at"])] = np.asarray(masks["mask"])
    shared = sets.sparkSession.sparkContext.broadcast(bits)

    def maybe_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Most shingles are found in one set only; the filter saves their way to the join."""
        for batch in batches:
            lists = batch.column(3)
            own, length = np.asarray(lists.flatten()), np.asarray(lists.value_lengths()).astype(np.int64)
            row = np.repeat(np.arange(len(lists)), length)
            position = np.arange(len(own)) - np.repeat(np.cumsum(length) - length, length)
            hit = np.flatnonzero(shared.value[own >> 6 & (FILTER_LONGS - 1)] >> (own & 63) & 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(pa.array(row[hit])) for k in range(3)), pa.array(position[hit]), pa.array(own[hit])],
                ["set", "copy", "n", "position", "shingle"])

    rows = sets.select("set", "copy", "n", "prefix").mapInArrow(
        maybe_common, "set bigint, copy bigint, n int, position bigint, shingle bigint")
    n = F.col("n")
    lists = rows.join(common, "shingle").groupBy("set").agg(
        F.first("n").alias("n"), F.first("copy").alias("copy"), F.array_sort(F.collect_list(F.struct("f", "shingle", "position"))).alias("all"))

    def choice(step: int) -> Column:
        """A prefix, rarest shingles first, and the candidates that it brings for each common shingle it asks for."""
        asked = _up(n, step)
        inside = F.filter("all", lambda x: x["position"] < n - _overlap(n, similarity) + asked)
        used = F.slice(inside, F.lit(1), F.greatest(F.size(inside) - _passed_over(n, similarity), F.lit(0)))
        candidates = F.aggregate(used, F.lit(0).cast("bigint"), lambda total, x: total + x["f"] - 1)
        return F.struct((candidates / (asked - _passed_over(n, similarity))).alias("cost"), asked.alias("asked"),
                        F.transform(used, lambda x: x["shingle"]).alias("used"))

    chosen = lists.select("set", "n", "copy", F.least(choice(SHORT), choice(LONG)).alias("p"))
    return chosen.select("set", "n", "copy", "p.asked", F.posexplode(F.array_sort("p.used")).alias("at", "shingle"))


def _linked(filed: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """The groups of all sets with a link, as :func:`connected_components` gives them."""
    links = full.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)
    groups = connected_components(links)
    for turn in range(LEADER_ROUNDS):
        rows = _grouped(filed.where(F.col("at") < LEADER_SHINGLES), groups)
        rank = F.struct(F.xxhash64("set", F.lit(turn)).alias("rank"), "set", "group")
        leaders = rows.groupBy("shingle").agg(F.min(rank).alias("leader"))
        met = rows.join(leaders, "shingle").where("group != leader.group").groupBy("set", "leader.set").agg(F.count("*").alias("shared"))
        pairs = met.toDF("a", "b", "shared").groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))
        one, other = (full.select(F.col("set").alias(x), F.col("all").alias(f"all_{x}")) for x in "ab")
        common = F.size(F.array_intersect("all_a", "all_b"))
        similar = 100 * common >= similarity * (F.size("all_a") + F.size("all_b") - common)
        links = stored(links.union(pairs.join(one, "a").join(other, "b").where(similar).select("a", "b")), "links")
        groups = connected_components(links)
    return connected_components(links.union(_links_between_groups(_grouped(filed, groups), full, similarity)))


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group``, the group of each row's set."""
    label = groups.select(F.col("node").alias("set"), "component")
    return rows.join(label, "set", "left").withColumn("group", F.coalesce("component", "set")).drop("component")


def _links_between_groups(rows: DataFrame, full: DataFrame, similarity: int) -> DataFrame:
    """Compare all sets of different groups that look up a common shingle.

    A shingle's sets meet at the one of them that comes first in a random order.
    Near copies have most of those in common, so a set goes to a few places only.
    """
    first = F.min(F.struct(F.xxhash64("set").alias("rank"), "set"))["set"]
    places = rows.groupBy("shingle").agg(first.alias("place"), F.min("group").alias("low"), F.max("group").alias("high"))
    places = places.where("low != high").select("shingle", "place")
    members = stored(rows.join(places, "shingle").groupBy("place", "set").agg(*(F.first(c).alias(c) for c in ("n", "asked", "group"))), "members")
    size = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)
    blocks = members.groupBy("place").agg(F.ceil(size).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set", F.lit(1)), F.col("blocks")).cast("int")
    # every two blocks of a place meet in one task
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    dealt = members.join(blocks, "place").withColumn("own", own).withColumn("other", F.explode(others))
    dealt = dealt.select("set", "asked", "group", "place", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def compare(table: pa.Table) -> pa.Table:
        own = np.asarray(table["set"])
        root = similar_rows(table["all"].combine_chunks(), np.asarray(table["asked"]), np.asarray(table["group"]), similarity)
        linked = root != np.arange(len(root))
        return pa.table({"a": own[linked], "b": own[root[linked]]})

    return dealt.join(full, "set").groupBy("place", "one", "two").applyInArrow(compare, "a bigint, b bigint")


def similar_rows(sets: pa.ListArray, asked: np.ndarray, group: np.ndarray, similarity: int) -> np.ndarray:
    """For each of some sorted sets, the first one that can be reached over links between different groups."""
    values, n = np.asarray(sets.flatten()), np.asarray(sets.value_lengths()).astype(np.int64)
    row = np.repeat(np.arange(len(n)), n)
    position = np.arange(len(values)) - np.repeat(np.cumsum(n) - n, n)
    prefix = position < (n + (-n * similarity // 100) + asked)[row]
    near = _common(row[prefix], values[prefix], len(n)) >= np.minimum(asked, asked[:, None])
    near &= group != group[:, None]
    root = np.arange(len(n))
    some = np.flatnonzero(near.any(axis=1))
    if not len(some):
        return root
    place = np.full(len(n), -1)
    place[some] = np.arange(len(some))
    inside = place[row] >= 0
    common = _common(place[row[inside]], values[inside], len(some))
    linked = near[np.ix_(some, some)] & (100 * common >= similarity * (n[some] + n[some][:, None] - common))
    linked |= np.eye(len(some), dtype=bool)
    reached = np.arange(len(some))
    while not np.array_equal(reached, now := np.where(linked, reached, len(some)).min(axis=1)):
        reached = now
    root[some] = some[reached]
    return root


def _common(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """How many values every two rows have in common."""
    _, column, count = np.unique(value, return_inverse=True, return_counts=True)
    several = count > 1
    column, row = (np.cumsum(several) - 1)[column[several[column]]], row[several[column]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    total = np.zeros((rows, rows), np.float32)
    for start in range(0, int(several.sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        has = np.zeros((rows, 2048), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        total += has @ has.T
    return total.astype(np.int64)
