"""Grouping spelling variants of the words in a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A rare word's form is its most frequent near word, and forms are
followed up to a root.

Near words agree outside a short window around the edit, so every word is filed
under its letters outside each of three windows.  Words filed together are
sorted, and each one runs down the list after it with a band of the edit matrix
beside it: rows up to the letters that a word shares with the one before are
kept, and once a shared beginning is more than one edit away, all words that
have it are skipped.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.llm.storage import stored

#: Whatever separates words: everything but Latin letters (each one fits a byte).
SEPARATORS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How many times as frequent as a word its form is at least.
DOMINANCE = 2
#: Filed words that one task holds on average.
SHARE = 400_000
WINDOWS = 3
_FAR = 2


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts with A to Z lower-cased, and how often each occurs (``n``).

    Shorter and rarer words are left out; a null text has no words.
    """
    words = docs.select(F.explode(F.split(text, SEPARATORS)).alias("word")).where(F.length("word") >= least_letters)
    counts = words.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def variant_groups(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Find the near words, the form and the root of every word.

    Takes distinct ``word`` (Latin letters only) and ``n``; returns ``word``,
    ``n``, ``n_near`` (near words, 0 if none), ``form`` and ``form_n`` (the most
    frequent near word and its count if that is ``dominance`` times ``n`` or
    more, else null; ties go to the first word in code-point order) and ``root``
    (the last form reached from the word; the word itself if it has none).  An
    empty table gives an empty result.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or forms could lead in a circle")
    words = stored(words.select("word", F.col("n").cast("bigint").alias("n")), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    found = words.join(near, "word", "left")
    dominant = -F.col("best.order") >= dominance * F.col("n")
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(dominant, F.col("best.word")).alias("form"), F.when(dominant, -F.col("best.order")).alias("form_n"),
    ), "forms")
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """The last form reached from every word that has one; each round doubles the steps taken."""
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stored(links.select("word", "root").join(onward, "root", "left"), "roots")
        moved = links.where("_next is not null").limit(1).count()
        links = links.select("word", F.coalesce("_next", "root").alias("root"))
        if not moved:
            return links


def _filed(word: Column) -> Column:
    """The places a word is filed in: as one of the shorter or equal words of a pair, and as the longer one.

    ``size`` is the length of the pair's shorter word.  An edit after ``start``
    letters leaves these and the last ``size - start - width`` letters in place,
    ``width`` being a third of ``size``; the last window reaches to the end.
    """

    def place(longer: bool, window: int) -> Column:
        size = F.length(word) - int(longer)
        width = F.ceil(size / WINDOWS).cast("int")
        start = width * window
        tail = F.greatest(size - start - width, F.lit(0)) if window < WINDOWS - 1 else F.lit(0)
        # the key stays short however long the word is
        key = F.xxhash64(size, F.lit(window), F.substring(word, F.lit(1), start), F.substring(word, F.length(word) - tail + 1, tail))
        return F.struct(key.alias("key"), F.lit(longer).alias("longer"), F.lit(window).alias("window"))

    return F.array(*(place(*x) for x in product((False, True), range(WINDOWS))))


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` and place that it is filed in: the near words found there, and the most frequent one.

    Every pair is counted in one place only.  ``best`` holds the negative count and the word, so that the least is best.
    """
    shares = max(1, -(-words.count() * 2 * WINDOWS // SHARE))
    filed = words.select("word", "n", F.explode(_filed(F.col("word"))).alias("at")).select("word", "n", "at.*")

    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by([("key", "ascending"), ("word", "ascending")])
        a, b = near_pairs(table["word"].combine_chunks(), *(np.asarray(table[c]) for c in ("key", "longer", "window")))
        n = np.asarray(table["n"])
        word, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((other, -n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        best = pa.StructArray.from_arrays(
            [pa.array(-n[other[first]]), table["word"].combine_chunks().take(pa.array(other[first]))], ["order", "word"])
        counts = np.diff(first, append=len(word))
        return pa.table({"word": table["word"].take(pa.array(word[first])), "n_near": pa.array(counts), "best": best})

    shared = filed.withColumn("share", F.pmod("key", F.lit(shares)))
    return shared.groupBy("share").applyInArrow(scan, "word string, n_near bigint, best struct<order: bigint, word: string>")


def _next_rows() -> np.ndarray:
    """The band's next row for every row and every set of equal letters.

    A row holds three distances (2 stands for more) in two bits each: to the
    word's first letters, one fewer than the row's number, as many, and one more.
    """
    table = np.zeros((64, 8), np.uint8)
    for row, equal in product(range(64), range(8)):
        before = [row & 3, row >> 2 & 3, row >> 4]
        step = [before[k] + (not equal >> k & 1) for k in range(3)]
        cells = [min(step[0], before[1] + 1)]
        cells.append(min(step[1], before[2] + 1, cells[0] + 1))
        cells.append(min(step[2], cells[1] + 1))
        table[row, equal] = reduce(lambda x, k: x | min(cells[k], _FAR) << 2 * k, range(3), 0)
    return table


_NEXT = _next_rows()
_ALIKE = 1 | 0 << 2 | 1 << 4  # the row of a word beside its own beginning
_HOPELESS = np.array([min(r & 3, r >> 2 & 3, r >> 4) >= _FAR for r in range(64)])


def near_pairs(words: pa.Array, key: np.ndarray, longer: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of near words among those filed together, as two arrays of places in the list.

    Words are sorted by key, then by code points.  All of them run down their
    part of the list at the same time, one letter a step.
    """
    count = len(words)
    size = np.asarray(pc.utf8_length(words)).astype(np.int64)
    start = np.cumsum(size + 2) - size - 1  # a zero byte on either side of each word
    letters = np.zeros(int((size + 2).sum()) + 2, np.uint8)
    flat = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    letters[np.arange(len(flat)) + np.repeat(start - (np.cumsum(size) - size), size)] = flat
    shared = _shared_beginnings(letters, start, size, key)
    smaller = _next_smaller(shared)
    rows = np.full(len(letters), _ALIKE, np.uint8)
    width = np.maximum(-(-(size - longer) // WINDOWS), 1)

    own = np.arange(count)
    at = own + 1
    own, at = own[shared[at] >= 0], at[shared[at] >= 0]
    depth = shared[at]
    common = depth.copy()
    pairs = []
    while len(own):
        letter, base = letters[start[at] + depth], start[own]
        near = np.minimum(depth, size[own])
        equal = (letters[base + near - 1] == letter) | (letters[base + near] == letter) << 1
        equal = equal | (letters[base + np.minimum(near + 1, size[own])] == letter).astype(np.int64) << 2
        # row d of a word's band lies beside its d-th letter
        row = _NEXT[rows[base + depth - 1], equal]
        depth = depth + 1
        rows[base + depth - 1] = row
        lost = _HOPELESS[row]
        ended = depth >= size[at]
        gap = size[own] - size[at] + 1
        hit = ended & (row >> (2 * gap).astype(np.uint8) & 3 == 1) & ~(longer[own] & longer[at])
        hit &= np.minimum(common // width[own], WINDOWS - 1) == window[own]
        pairs.append((own[hit], at[hit]))
        # go on behind all words that share the hopeless beginning, or with the next word
        move = lost | ended
        after = at + 1
        while (skip := lost & (shared[after] >= depth)).any():
            after = np.where(skip, smaller[after], after)
        at = np.where(move, after, at)
        depth = np.where(move, shared[at], depth)
        common = np.where(move, np.minimum(common, depth), common)
        left = depth >= 0
        own, at, depth, common = own[left], at[left], depth[left], common[left]
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x[0] for x in pairs]), np.concatenate([x[1] for x in pairs])


def _shared_beginnings(letters: np.ndarray, start: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How many letters each word shares with the one before; -1 where a new key begins, and behind the last word."""
    shared = np.full(len(size) + 1, -1, np.int64)
    open_ = np.flatnonzero(key[1:] == key[:-1]) + 1
    shared[open_] = 0
    while len(open_):
        depth = shared[open_]
        same = (depth < np.minimum(size[open_], size[open_ - 1])) & (letters[start[open_] + depth] == letters[start[open_ - 1] + depth])
        open_ = open_[same]
        shared[open_] += 1
    return shared


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the next one with a smaller value (the values end with the least)."""
    after = np.minimum(np.arange(len(values)) + 1, len(values) - 1)
    while (more := (values[after] >= values) & (after < len(values) - 1)).any():
        after = np.where(more, after[after], after)
    return after
