"""Per-unit series operators: RUL labels, positions, sliding and last windows, unit selection.

A reading is keyed by ``(unit_id, cycle)``.  One unit may hold a large share
of all rows (a long-running rig engine), so nothing here puts a whole unit
into one task:

* per-unit figures (last cycle, reading counts) are grouped aggregates with
  partial aggregation, joined back on the key, where adaptive execution picks
  a broadcast or a skew-split sort-merge join from runtime sizes;
* per-unit order (positions) is computed in cycle buckets: counts per
  ``(unit, bucket)`` give each bucket's starting offset, and row numbers are
  taken within a bucket only;
* sliding windows are cut in position chunks, each chunk carrying a copy of
  the previous chunk's last ``length`` rows, so a task sees at most
  ``chunk + length`` rows whatever the unit's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.telemetry import FAILURE_HORIZON, FEATURES, STEP_ORDER, WINDOW_LENGTH

BUCKET_CYCLES = 4096
CHUNK_ROWS = 8192


def failure_label(rul: Column, horizon: int = FAILURE_HORIZON) -> Column:
    """1 when the remaining life is at most ``horizon`` cycles, 0 above, null when unknown."""
    return F.when(rul.isNull(), F.lit(None).cast("int")).otherwise((rul <= F.lit(horizon)).cast("int"))


def distinct_readings(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()


def unit_summary(df: DataFrame, key: str = "unit_id", order: str = "cycle") -> DataFrame:
    """Per unit: last cycle, distinct cycles (``readings``) and stored rows (``rows``)."""
    return df.groupBy(key).agg(
        F.max(order).alias("max_cycle"),
        F.count_distinct(order).alias("readings"),
        F.count(F.lit(1)).alias("rows"),
    )


def rul_to_failure(df: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Run-to-failure labels: one row per distinct (unit_id, cycle), ``rul = last cycle - cycle``."""
    last = df.groupBy("unit_id").agg(F.max("cycle").alias("max_cycle"))
    pairs = df.select("unit_id", "cycle").distinct()
    rul = F.col("max_cycle") - F.col("cycle")
    return pairs.join(last, "unit_id").select("unit_id", "cycle", rul.alias("rul"), failure_label(rul, horizon).alias("label"))


def truth_by_unit(truth: DataFrame) -> DataFrame:
    """Cycles left after each unit's last reading, keyed by unit (never by line position)."""
    return truth.select("unit_id", F.col("more").cast("bigint").alias("more"))


def rul_from_truth(df: DataFrame, truth: DataFrame, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Truncated-series labels: ``rul = last cycle + more - cycle``, null without truth."""
    last = df.groupBy("unit_id").agg(F.max("cycle").alias("max_cycle"))
    last = last.join(truth_by_unit(truth), "unit_id", "left")
    pairs = df.select("unit_id", "cycle").distinct()
    rul = F.col("max_cycle") + F.col("more") - F.col("cycle")
    return pairs.join(last, "unit_id").select("unit_id", "cycle", rul.alias("rul"), failure_label(rul, horizon).alias("label"))


def unit_positions(
    df: DataFrame,
    key: str = "unit_id",
    order: str = "cycle",
    tiebreak: list[str] | None = None,
    unit_info: DataFrame | None = None,
    bucket_width: int = BUCKET_CYCLES,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``pos`` (1-based within the unit by ``order``), ``readings`` and ``last_cycle``.

    ``tiebreak`` columns order rows that share a cycle.  ``unit_info``, a
    per-unit table, is joined to the small bucket-offset table rather than to
    the readings.  With ``dedupe`` exact repeated rows are dropped inside the
    same exchange that groups the buckets.
    """
    tiebreak = list(tiebreak or [])
    # Non-nullable on purpose: both uses of the bucketed rows then plan the same
    # exchange, and Spark reuses it instead of shuffling the readings twice.
    d = df.withColumn("_bucket", F.coalesce(F.floor(F.col(order) / F.lit(bucket_width)), F.lit(0)))
    if dedupe:
        d = d.repartition(key, "_bucket").dropDuplicates()
    counts = d.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.max(order).alias("_bmax"))
    per_unit = Window.partitionBy(key)
    running = per_unit.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.sum("_n").over(per_unit).alias("readings"),
        F.max("_bmax").over(per_unit).alias("last_cycle"),
    )
    if unit_info is not None:
        offsets = offsets.join(unit_info, key, "left")
    within = Window.partitionBy(key, "_bucket").orderBy(order, *tiebreak)
    out = d.join(offsets, [key, "_bucket"]).withColumn("pos", F.col("_offset") + F.row_number().over(within))
    return out.drop("_bucket", "_offset")


def window_chunks(df: DataFrame, value: Column, length: int = WINDOW_LENGTH, key: str = "unit_id", chunk: int = CHUNK_ROWS) -> DataFrame:
    """Rows with their ``_step`` (``value``), dealt out by unit and ``_chunk`` of positions.

    A chunk also has the ``length`` rows before it, so all rows of a window are together.
    """
    if chunk < length:
        raise ValueError("chunk must hold at least one window")
    own = F.floor((F.col("pos") - 1) / F.lit(chunk))
    in_tail = ((F.col("pos") - 1) % F.lit(chunk)) >= F.lit(chunk - length)
    d = df.withColumn("_step", value).withColumn("_own", own)
    d = d.withColumn("_chunk", F.explode(F.when(in_tail, F.array(own, own + 1)).otherwise(F.array(own))))
    # Each row becomes ``length`` values of output, so the exchange keeps the configured
    # partition count instead of being coalesced by its (small) input size.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return d.repartition(parts, key, "_chunk")


def ends_window(length: int = WINDOW_LENGTH) -> Column:
    """Whether a window lies before a row of :func:`window_chunks`."""
    return (F.col("_chunk") == F.col("_own")) & (F.col("pos") > F.lit(length))


def sliding_windows(
    df: DataFrame,
    value: Column,
    length: int = WINDOW_LENGTH,
    key: str = "unit_id",
    chunk: int = CHUNK_ROWS,
) -> DataFrame:
    """Stride-1 windows: each row at ``pos > length`` gets ``seq``, the values of rows
    ``pos - length .. pos - 1`` oldest first.  A unit of n rows gives ``max(n - length, 0)``.
    """
    d = window_chunks(df, value, length, key, chunk)
    frame = Window.partitionBy(key, "_chunk").orderBy("pos").rowsBetween(-length, -1)
    d = d.withColumn("seq", F.collect_list("_step").over(frame))
    return d.where(ends_window(length)).drop("_step", "_own", "_chunk")


def last_windows(df: DataFrame, value: Column, length: int = WINDOW_LENGTH, key: str = "unit_id",
                 carry: list[str] | None = None) -> DataFrame:
    """One window per unit with at least ``length`` rows: its last ``length`` rows, the
    final one included, oldest first.  ``carry`` columns are taken from the final row.

    Only the last ``length`` rows of each unit reach the grouping exchange.
    """
    carry = list(carry or [])
    tail = df.where((F.col("readings") >= F.lit(length)) & (F.col("pos") > F.col("readings") - F.lit(length)))
    aggs = [F.sort_array(F.collect_list(F.struct(F.col("pos"), value.alias("v")))).alias("_steps")]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), F.col("pos")).alias("_final"))
    grouped = tail.groupBy(key).agg(*aggs)
    return grouped.select(key, *[F.col("_final")[c].alias(c) for c in carry],
                          F.transform("_steps", lambda s: s["v"]).alias("seq"))


def step_vector(features: list[str] | None = None) -> Column:
    """One window step: settings, raw cycle and sensors as floats, nulls kept."""
    return F.array(*[F.col(c) for c in (features or STEP_ORDER)]).cast("array<float>")


def smallest_units(df: DataFrame, k: int, key: str = "unit_id") -> DataFrame:
    """All rows of the ``k`` smallest distinct unit ids (all units if fewer)."""
    ids = df.select(key).distinct().orderBy(key).limit(k)
    return df.join(F.broadcast(ids), key, "left_semi")


def largest_units(df: DataFrame, k: int, key: str = "unit_id") -> DataFrame:
    """All rows of the ``k`` largest distinct unit ids, whatever order rows are stored in."""
    ids = df.select(key).distinct().orderBy(F.col(key).desc()).limit(k)
    return df.join(F.broadcast(ids), key, "left_semi")


def reading_tiebreak() -> list[str]:
    """Columns that order two different readings of one cycle (only in dirty data)."""
    return list(FEATURES)
