"""Telemetry jobs: label run-to-failure and truncated series, scale, window, select units.

Each job takes ``(spark, data_dir)`` and reads ``engine_readings``,
``test_readings`` and ``rul_truth`` from ``data_dir``.  Jobs that keep
state write it under a fresh folder of the shared checkpoint root and return
the written table read back.  ``*_SQL`` constants state the same results in
DuckDB SQL over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.telemetry import FAILURE_HORIZON, FEATURES, READING_COLUMNS, WINDOW_LENGTH, format_reading
from freshet.learn.tracking import Tracker
from freshet.operators import scaling, sequences
from freshet.plans.sqltext import minmax_select, scaled_columns, step_array, tiebreak_order
from freshet.session import run_folder
from freshet.sources.tables import read_table

WINDOW_COLUMNS = ["unit_id", "cycle", "rul", "label", "seq"]


def _readings(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, READING_COLUMNS)


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rul_truth", ["unit_id", "more"])


# ---------------------------------------------------------------- labels

def rul_run_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct run-to-failure reading with its remaining life and fails-within-30 flag."""
    return sequences.rul_to_failure(read_table(spark, data_dir, "engine_readings", ["unit_id", "cycle"]))


RUL_RUN_TO_FAILURE_SQL = """
WITH pairs AS (SELECT DISTINCT unit_id, cycle FROM engine_readings),
last AS (SELECT unit_id, max(cycle) AS max_cycle FROM engine_readings GROUP BY unit_id)
SELECT p.unit_id, p.cycle, l.max_cycle - p.cycle AS rul,
       CAST(CASE WHEN l.max_cycle - p.cycle <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM pairs p JOIN last l USING (unit_id)
"""


def rul_from_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct truncated test reading labelled from the truth table of cycles left."""
    readings = read_table(spark, data_dir, "test_readings", ["unit_id", "cycle"])
    return sequences.rul_from_truth(readings, _truth(spark, data_dir))


RUL_FROM_TRUTH_SQL = """
WITH pairs AS (SELECT DISTINCT unit_id, cycle FROM test_readings),
last AS (SELECT unit_id, max(cycle) AS max_cycle FROM test_readings GROUP BY unit_id),
r AS (SELECT p.unit_id, p.cycle, l.max_cycle + t.more - p.cycle AS rul
      FROM pairs p JOIN last l USING (unit_id) LEFT JOIN rul_truth t USING (unit_id))
SELECT unit_id, cycle, rul,
       CAST(CASE WHEN rul IS NULL THEN NULL WHEN rul <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM r
"""


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last cycle, distinct and stored reading counts per unit of both series."""
    parts = []
    for source, name in (("train", "engine_readings"), ("test", "test_readings")):
        summary = sequences.unit_summary(read_table(spark, data_dir, name, ["unit_id", "cycle"]))
        parts.append(summary.select(F.lit(source).alias("source"), "*"))
    both = parts[0].unionByName(parts[1])
    return both.select(
        "source", "unit_id", "max_cycle", "readings", "rows",
        (F.col("readings") >= F.lit(WINDOW_LENGTH)).alias("eligible"),
    )


UNIT_LIFETIMES_SQL = """
SELECT 'train' AS source, unit_id, max(cycle) AS max_cycle, count(DISTINCT cycle) AS readings,
       count(*) AS rows, count(DISTINCT cycle) >= 25 AS eligible
FROM engine_readings GROUP BY unit_id
UNION ALL
SELECT 'test', unit_id, max(cycle), count(DISTINCT cycle), count(*), count(DISTINCT cycle) >= 25
FROM test_readings GROUP BY unit_id
"""


# ---------------------------------------------------------------- scaling

def fit_minmax_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature minimum, maximum, null count and constancy over the training table.

    The statistics are stored as a table beside the model version that uses them.
    """
    stats = scaling.fit_minmax(_readings(spark, data_dir, "engine_readings"), FEATURES)
    tracker = Tracker(spark, run_folder(spark, "minmax_stats"))
    version = tracker.register("turbofan_scaling", None, "min-max statistics of the training table",
                               extra={"minmax_stats": scaling.stats_frame(spark, stats)})
    return spark.read.parquet(f"{tracker.model_path('turbofan_scaling', version)}/minmax_stats")


FIT_MINMAX_STATS_SQL = (
    "WITH long AS (SELECT feature, v FROM engine_readings UNPIVOT INCLUDE NULLS (v FOR feature IN ("
    + ", ".join(FEATURES)
    + ")))\n"
    "SELECT feature, min(v) AS min_value, max(v) AS max_value,\n"
    "       count(*) FILTER (WHERE v IS NULL) AS nulls, min(v) = max(v) AS constant\n"
    "FROM long GROUP BY feature"
)


def apply_minmax_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every test reading with statistics fitted on the training table; no clipping."""
    stats = scaling.fit_minmax(_readings(spark, data_dir, "engine_readings"), FEATURES)
    return scaling.scale_columns(_readings(spark, data_dir, "test_readings"), stats)


APPLY_MINMAX_SCALER_SQL = f"""
WITH st AS ({minmax_select('engine_readings')})
SELECT d.unit_id, d.cycle, {scaled_columns('d', 'st')}
FROM test_readings d, st
"""


# ---------------------------------------------------------------- unit selection

def retain_latest_units(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """All readings of the K largest unit ids; the kept rows overwrite the training snapshot."""
    kept = sequences.largest_units(_readings(spark, data_dir, "engine_readings"), k)
    path = f"{run_folder(spark, 'training_snapshot')}/readings"
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RETAIN_LATEST_UNITS_SQL = """
SELECT * FROM engine_readings
WHERE unit_id IN (SELECT DISTINCT unit_id FROM engine_readings ORDER BY unit_id DESC LIMIT 100)
"""


def seed_training_set(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Readings of the K smallest unit ids, written as headerless space-separated text."""
    chosen = sequences.smallest_units(_readings(spark, data_dir, "engine_readings"), k)
    lines = chosen.select(
        "unit_id", "cycle", format_reading(F.col("unit_id"), F.col("cycle"), [F.col(f) for f in FEATURES]).alias("line")
    )
    path = f"{run_folder(spark, 'seed_snapshot')}/readings"
    lines.write.mode("overwrite").parquet(path + ".parquet")
    lines.select("line").write.mode("overwrite").text(path + ".txt")
    return spark.read.parquet(path + ".parquet")


def min_length_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test units with at least one full window, with RUL and label of their last reading."""
    readings = read_table(spark, data_dir, "test_readings", ["unit_id", "cycle"])
    summary = sequences.unit_summary(readings).where(F.col("readings") >= F.lit(WINDOW_LENGTH))
    joined = summary.join(sequences.truth_by_unit(_truth(spark, data_dir)), "unit_id", "left")
    return joined.select(
        "unit_id", "readings", F.col("max_cycle").alias("last_cycle"),
        F.col("more").alias("rul"), sequences.failure_label(F.col("more")).alias("label"),
    )


MIN_LENGTH_UNITS_SQL = """
WITH s AS (SELECT unit_id, count(DISTINCT cycle) AS readings, max(cycle) AS last_cycle
           FROM test_readings GROUP BY unit_id HAVING count(DISTINCT cycle) >= 25)
SELECT s.unit_id, s.readings, s.last_cycle, t.more AS rul,
       CAST(CASE WHEN t.more IS NULL THEN NULL WHEN t.more <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM s LEFT JOIN rul_truth t USING (unit_id)
"""


# ---------------------------------------------------------------- windows

def positioned_readings(readings: DataFrame, unit_info: DataFrame | None = None) -> DataFrame:
    """Distinct readings with their 1-based position per unit, unit reading count and last cycle."""
    return sequences.unit_positions(
        readings, tiebreak=sequences.reading_tiebreak(), unit_info=unit_info, dedupe=True
    )


def labelled_readings(readings: DataFrame, stats: scaling.MinMaxStats, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Run-to-failure readings by position, scaled, each with its ``rul`` and ``label``."""
    scaled = scaling.scale_columns(positioned_readings(readings), stats)
    rul = F.col("last_cycle") - F.col("cycle")
    return scaled.withColumn("rul", rul).withColumn("label", sequences.failure_label(rul, horizon))


def train_windows(readings: DataFrame, stats: scaling.MinMaxStats, length: int = WINDOW_LENGTH,
                  horizon: int = FAILURE_HORIZON, keep_position: bool = False) -> DataFrame:
    """Run-to-failure windows: label and RUL of the reading after each window.

    With ``keep_position`` the window's index within its unit (``window``, from
    1) and the unit's window count (``windows``) are kept too.
    """
    windows = sequences.sliding_windows(labelled_readings(readings, stats, horizon), sequences.step_vector(), length)
    if keep_position:
        return windows.select(*WINDOW_COLUMNS, (F.col("pos") - length).alias("window"),
                              (F.col("readings") - length).alias("windows"))
    return windows.select(*WINDOW_COLUMNS)


def test_windows(readings: DataFrame, truth: DataFrame, stats: scaling.MinMaxStats, mode: str = "last",
                 length: int = WINDOW_LENGTH, horizon: int = FAILURE_HORIZON) -> DataFrame:
    """Truncated-series windows with truth-based RUL: the last window per unit, or all windows."""
    pos = positioned_readings(readings, unit_info=sequences.truth_by_unit(truth))
    scaled = scaling.scale_columns(pos, stats)
    rul = F.col("last_cycle") + F.col("more") - F.col("cycle")
    labelled = scaled.withColumn("rul", rul).withColumn("label", sequences.failure_label(rul, horizon))
    if mode == "all":
        return sequences.sliding_windows(labelled, sequences.step_vector(), length).select(*WINDOW_COLUMNS)
    if mode != "last":
        raise ValueError("mode is 'last' or 'all'")
    last = sequences.last_windows(labelled, sequences.step_vector(), length, carry=["cycle", "rul", "label"])
    return last.select(*WINDOW_COLUMNS)


def build_train_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 25-step training windows; writes the window table and the scaling statistics."""
    readings = _readings(spark, data_dir, "engine_readings")
    stats = scaling.fit_minmax(readings, FEATURES)
    folder = run_folder(spark, "train_sequences")
    scaling.save_stats(spark, stats, f"{folder}/minmax_stats")
    train_windows(readings, stats).write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/windows")
    return spark.read.parquet(f"{folder}/windows")


def _test_sequences(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    readings = _readings(spark, data_dir, "test_readings")
    stats = scaling.fit_minmax(readings, FEATURES)
    return test_windows(readings, _truth(spark, data_dir), stats, mode)


def build_test_sequences_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 25-step window of each long-enough test unit, with truth-based RUL."""
    return _test_sequences(spark, data_dir, "last")


def build_test_sequences_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 25-step window of the test series, labelled by the following reading."""
    return _test_sequences(spark, data_dir, "all")


def _positions_sql(table: str, with_truth: bool) -> str:
    rul = "max(cycle) OVER (PARTITION BY unit_id) - cycle"
    truth_join = ""
    if with_truth:
        rul = "max(cycle) OVER (PARTITION BY unit_id) + t.more - cycle"
        truth_join = " LEFT JOIN rul_truth t USING (unit_id)"
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
st AS ({minmax_select(table)}),
p AS (SELECT d.*, row_number() OVER (PARTITION BY unit_id ORDER BY {tiebreak_order()}) AS pos,
             count(*) OVER (PARTITION BY unit_id) AS readings, {rul} AS rul
      FROM d{truth_join}),
s AS (SELECT p.unit_id, p.cycle, p.pos, p.readings, p.rul,
             CAST(CASE WHEN p.rul IS NULL THEN NULL WHEN p.rul <= 30 THEN 1 ELSE 0 END AS INTEGER) AS label,
             {step_array('x')} AS step
      FROM p, st, LATERAL (SELECT {scaled_columns('p', 'st')}, p.cycle AS cycle) x)"""


_SLIDING_SELECT = """,
w AS (SELECT *, list(step) OVER (PARTITION BY unit_id ORDER BY pos ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS seq FROM s)
SELECT unit_id, cycle, rul, label, seq FROM w WHERE pos > 25
"""

BUILD_TRAIN_SEQUENCES_SQL = _positions_sql("engine_readings", False) + _SLIDING_SELECT
BUILD_TEST_SEQUENCES_ALL_SQL = _positions_sql("test_readings", True) + _SLIDING_SELECT
BUILD_TEST_SEQUENCES_LAST_SQL = _positions_sql("test_readings", True) + """,
w AS (SELECT *, list(step) OVER (PARTITION BY unit_id ORDER BY pos ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS seq FROM s)
SELECT unit_id, cycle, rul, label, seq FROM w WHERE readings >= 25 AND pos = readings
"""
