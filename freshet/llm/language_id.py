"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three characters)
of a language in order.  A document's own list is compared with every profile:
each of its n-grams counts the number of places it is out of place, or the
profile's length if it is missing.  The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.words import slices, text_function

#: N-grams kept in a profile and taken from a document.
PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Text whose n-grams are counted at once, in bytes or characters; bounds a worker's memory.
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """All 1- to 3-grams of lower-cased letters as integers (21 bits a character), a piece of the text at a time.

    Whatever isn't a letter separates words; a word's edge counts as a space.
    Pieces end at spaces, if they have any; n-grams over their ends count once.
    """
    held, start = np.array([32], np.int64), 0
    while start < len(text):
        stop = start + PIECE
        if stop < len(text):
            stop = text.rfind(" ", start, stop) + 1 or stop
        piece = text[start:stop].lower() + " " * (stop >= len(text))
        points = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        points = np.concatenate([held, np.where(_letters()[points], points, 32)])
        keep = np.ones(len(points), bool)
        keep[1:] = (points[1:] != 32) | (points[:-1] != 32)
        points, known = points[keep], len(held)
        new = points[known:]
        two = (points[:-1] << 21) | points[1:]
        three = (two[:-1] << 21) | points[2:]
        yield np.concatenate([new[new != 32], two[known - 1 :], three[max(known - 2, 0) :]])
        held, start = points[-2:], stop


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts, sorted, and how often each occurs."""
    grams, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
    for piece in chain(chain.from_iterable(map(_ngrams, texts)), [None]):
        if piece is not None:
            waiting.append(piece)
            size += len(piece)
        if waiting and (piece is None or size > 3 * PIECE):
            gram, n = np.unique(np.concatenate(waiting), return_counts=True)
            if len(grams):
                gram, place = np.unique(np.concatenate([grams, gram]), return_inverse=True)
                n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
            grams, counts, waiting, size = gram, n, [], 0
    return grams, counts


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Count the n-grams of all labelled documents and keep the ``size`` most frequent of each language.

    Rows with a null text or language teach nothing.  Ties go to the smaller
    n-gram.  What reaches the driver is ``size`` integers a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=PIECE):
            texts: dict[str, list[str]] = {}
            for value, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(name, []).append(value)
            for name, found in texts.items():
                gram, n = _counted(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(gram), pa.string()), pa.array(gram), pa.array(n)], ["language", "gram", "n"]
                )

    labelled = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = labelled.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("language", "place").collect():
        profiles.setdefault(row["language"], []).append(row["gram"])
    return profiles


def identify(text: str | Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``language`` and ``score`` for a text column.

    ``score`` is 1 for a list equal to the profile and 0 for one that shares
    nothing with it.  A text that is null or has no letter, and every text when
    there are no profiles, is ``und`` with score 0.  Ties go to the first
    language by name.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    # place of each known n-gram in each profile; the last row is for unknown ones
    places = np.full((len(known) + 1, len(names)), size, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def one(value: str | None) -> tuple[str, float]:
        gram, n = _counted([value or ""])
        if not names or n.sum() < 3:
            return UNDETERMINED, 0.0
        gram = gram[np.argsort(-n, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
        own = places[np.where(known[at] == gram, at, len(known))]
        off = np.where(own == size, size, np.abs(own - np.arange(len(gram))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return names[best], 1.0 - float(off[best]) / (size * len(gram))

    def work(texts: pa.Array) -> pa.Array:
        found = [one(x) for x in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["language", "score"]
        )

    return text_function(work, "language string, score double")(text)
