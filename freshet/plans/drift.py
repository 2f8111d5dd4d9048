"""Drift of newly arrived telemetry from the history that models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.telemetry import FEATURES, READING_COLUMNS
from freshet.operators.distribution import distribution_distance
from freshet.plans import lines
from freshet.sources.tables import read_table


def _long(readings: DataFrame, *keys: str) -> DataFrame:
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES)))
    return readings.select(*keys, pairs.alias("p")).select(*keys, "p.feature", "p.value")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rig and feature, how far the rig's new readings have drifted from the training history (0 to 1).

    Repeated readings count once.  A rig has a row for every feature, with a null
    distance where there is nothing to compare.
    """
    history = read_table(spark, data_dir, "engine_readings", READING_COLUMNS).distinct()
    feed = read_table(spark, data_dir, "telemetry_lines", ["line_id", "source", "arrival_ts", "payload"])
    new = lines.staged_readings(feed).select("source", *READING_COLUMNS).distinct()
    found = distribution_distance(_long(history), _long(new, "source"), "source")
    every = new.select("source").distinct().select("source", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    known = history.select(*(F.count(F.nanvl(f, F.lit(None))).alias(f) for f in FEATURES))
    sizes = _long(known).withColumnRenamed("value", "known")
    return every.join(F.broadcast(sizes), "feature").join(found, ["source", "feature"], "left").select(
        "source", "feature", F.col("known").cast("bigint").alias("history_values"), F.coalesce("new_values", F.lit(0)).cast("bigint").alias("new_values"),
        "distance")


FEATURE_DRIFT_SQL = lines.PARSED_LINES_SQL + f""",
history AS (SELECT feature, v FROM (SELECT DISTINCT * FROM engine_readings) UNPIVOT (v FOR feature IN ({", ".join(FEATURES)})) WHERE NOT isnan(v)),
fresh AS (SELECT source, feature, v FROM (SELECT DISTINCT source, unit_id, cycle, {", ".join(FEATURES)} FROM staged)
          UNPIVOT (v FOR feature IN ({", ".join(FEATURES)})) WHERE NOT isnan(v)),
grid AS (SELECT source, feature FROM (SELECT DISTINCT source FROM staged), (SELECT unnest([{", ".join(f"'{f}'" for f in FEATURES)}]) AS feature)),
points AS (SELECT g.source, feature, v, 1 AS old, 0 AS new FROM grid g JOIN history USING (feature)
           UNION ALL SELECT source, feature, v, 0, 1 FROM fresh),
steps AS (SELECT source, feature, v, sum(sum(old)) OVER w AS old, sum(sum(new)) OVER w AS new,
                 sum(sum(old)) OVER a AS olds, sum(sum(new)) OVER a AS news
          FROM points GROUP BY source, feature, v
          WINDOW w AS (PARTITION BY source, feature ORDER BY v), a AS (PARTITION BY source, feature))
SELECT source, feature, CAST(coalesce(max(olds), 0) AS BIGINT) AS history_values, CAST(coalesce(max(news), 0) AS BIGINT) AS new_values,
       max(abs(old / nullif(olds, 0) - new / nullif(news, 0))) AS distance
FROM grid LEFT JOIN steps USING (source, feature) GROUP BY source, feature
"""
