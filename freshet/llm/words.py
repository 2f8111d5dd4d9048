"""Splitting whole columns of text into words, inside Arrow batches.

A word is a longest run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: Text bytes handled at once; bounds a worker's memory whatever the row lengths.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at most (one row at least)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0)).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and offsets: text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``lower`` lower-cases A to Z only.
    """
    texts = pc.fill_null(texts, "").take(pa.array(np.arange(len(texts))))  # a copy: ascii_lower misreads some slices
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(lists)).astype(np.int64))])
    kept = np.asarray(pc.greater(pc.binary_length(words), 0))
    if not kept.all():  # white space at either end leaves an empty piece
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        words = words.filter(pa.array(kept))
    return words, offsets


def coded_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the code of every word in order, and offsets as in :func:`split_words`."""
    words, offsets = split_words(texts, lower)
    coded = words.dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), offsets


def text_function(work: Callable[[pa.Array], pa.Array], returns: str):
    """A column function over one text column, run on Arrow batches cut by :data:`SLICE_BYTES`.

    ``work`` gets a piece of the column and returns as many values of the type ``returns``.
    """

    def over(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [work(piece.column(0)) for piece in slices(iter([batch]))]
        return pa.concat_arrays(parts) if parts else work(texts)

    over.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(over, returns)
