"""Removing passages that repeat across documents.

A passage is a block of consecutive lines with enough words together.  Every
line starts one shortest run of lines that has enough words, and ends another.
Whatever block two documents have in common, such runs cover all of it and both
documents have them, so it is enough to know each run's first holder: the
document with the smallest id that has it.  All others lose the run's lines,
wherever they stand and however many earlier documents they came from.  First
holders keep theirs, so nothing is lost altogether.

There are at most two runs a line, and no pairs of documents: the work grows with
the text, also if a million documents share a passage.  Only texts with something to cut are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.bit_filter import may_match
from freshet.llm.storage import stored
from freshet.llm.words import slices

#: Words that a common block has at least.
BLOCK_WORDS = 25
#: A run's hash is a polynomial of its lines' hashes, so it takes the same time for any number of lines.
_PRIME, _BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


def shortest_runs(text: bytes, least: int) -> list[tuple[int, int, int]]:
    """Shortest runs of lines with ``least`` words from each line on and up to each line: (hash, first line, last line)."""
    lines = text.split(b"\n")
    words = np.cumsum([0, *(len(x.split()) for x in lines)])
    if words[-1] < least:
        return []
    before, power = [0], [1]
    for line in lines:
        before.append((before[-1] * _BASE + xxhash.xxh64_intdigest(line)) % _PRIME)
        power.append(power[-1] * _BASE % _PRIME)
    stops = np.searchsorted(words, words[:-1] + least)
    starts = np.searchsorted(words, words[1:] - least, side="right") - 1
    runs = {(a, b) for a, b in enumerate(stops.tolist()) if b <= len(lines)}
    runs |= {(a, b) for b, a in enumerate(starts.tolist(), 1) if a >= 0}
    return [((before[b] - before[a] * power[b - a]) % _PRIME, a, b - 1) for a, b in runs]


def _joined(runs: list[dict]) -> list[dict]:
    """Sorted runs of lines, with those that overlap or touch made one."""
    out: list[dict] = []
    for run in runs:
        if out and run["start"] <= out[-1]["stop"] + 1:
            out[-1]["stop"] = max(out[-1]["stop"], run["stop"])
        else:
            out.append(run)
    return out


def remove_repeated_blocks(docs: DataFrame, text: str = "text", document: str = "doc_id",
                           block_words: int = BLOCK_WORDS) -> DataFrame:
    """Delete from every document the blocks of lines that an earlier one has.

    Returns all rows and columns of ``docs`` with the remaining ``text``, and
    ``removed_lines`` (a column of that name is replaced).  Documents count as
    earlier by id, of any type that can be ordered, null ids as last, and equal
    ids by a hash of the text; repeated rows count as one document and all keep
    what the first keeps.  Null texts stay null, and texts without a repeated
    block stay as they are.
    """
    key = F.struct(F.col(document).isNull().alias("last"), F.col(document).alias("id"), F.xxhash64(text).alias("hash")).alias("doc")

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shortest_runs(x, block_words) for x in batch.column(1).cast(pa.binary()).to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            flat = np.array([run for runs in found for run in runs], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), *(pa.array(flat[:, k]) for k in range(3))], ["doc", "run", "start", "stop"]
            )

    texts = docs.select(key, F.col(text).alias("text")).where("text is not null")
    kind = texts.schema["doc"].dataType.simpleString()
    runs = stored(texts.mapInArrow(runs_of, f"doc {kind}, run bigint, start bigint, stop bigint"), "line-runs")
    holders = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    later = runs.join(holders.where("first != last").select("run", "first"), "run").where("doc != first")
    repeated = later.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("cuts"))

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = pa.array([_joined(x) for x in batch.column(1).to_pylist()], batch.schema.field(1).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), cuts], batch.schema.names)

    cuts = stored(repeated.mapInArrow(join_runs, f"doc {kind}, cuts array<struct<start:bigint,stop:bigint>>"), "line-cuts")
    rows = docs.select(key, F.struct("*").alias("row"))
    cut = may_match(cuts, F.xxhash64("doc"), F.xxhash64("doc"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    whole = rows.where(~cut).select(*others, F.lit(0).cast("bigint").alias("removed_lines"))
    # what stays lies between the end of one block and the start of the next
    kept = F.expr("""array_join(flatten(transform(concat(array(-1L), cuts.stop), (stop, k) ->
        slice(lines, cast(stop + 2 as int), cast(coalesce(get(cuts.start, k), size(lines)) - stop - 1 as int)))), '\n')""")
    gone = F.expr("aggregate(cuts, 0L, (n, x) -> n + x.stop - x.start + 1)")
    left = F.when(F.col("cuts").isNull(), F.col("row")[text]).otherwise(kept).alias(text)
    changed = rows.where(cut).join(cuts, "doc", "left").withColumn("lines", F.when(F.col("cuts").isNotNull(), F.split(F.col("row")[text], "\n")))
    changed = changed.select(*[left if c == text else o for c, o in zip([c for c in docs.columns if c != "removed_lines"], others)],
                             F.coalesce(gone, F.lit(0)).alias("removed_lines"))
    return whole.unionByName(changed)
