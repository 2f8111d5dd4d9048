"""Evaluation jobs: score fixed telemetry and digit models and compare their versions.

Evaluation units are the test units with at least 25 distinct cycles and a
known number of cycles left (``rul_truth.more``).  Each is represented by its
last reading, scaled with minimum and maximum over the test readings (cycle
stays raw), and labelled ``rul = more`` and ``label = rul <= 30``.  Models are
rows of ``model_coefficients``; every version is scored in the same scan.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.functions.telemetry import FAILURE_HORIZON, FEATURES, READING_COLUMNS, WINDOW_LENGTH
from freshet.operators import linear, metrics, registry, scaling, sequences
from freshet.plans.sqltext import minmax_select, scaled_columns, tiebreak_order
from freshet.session import run_folder
from freshet.sources.tables import read_table
from freshet.streaming.promotion import evaluate_on_promotion

FAILURE_MODEL = "turbofan_failure_cls"
DIGIT_MODEL = "digit_cls"
REPORT_VERSION = 70
TELEMETRY_TERMS = ["cycle"] + FEATURES
PIXELS = 784


def telemetry_features() -> dict[str, Column]:
    return {t: F.col(t) for t in TELEMETRY_TERMS}


def evaluation_units(readings: DataFrame, truth: DataFrame, length: int = WINDOW_LENGTH,
                     horizon: int = FAILURE_HORIZON) -> DataFrame:
    """unit_id, rul, label and the scaled last reading of every evaluation unit."""
    stats = scaling.fit_minmax(readings, FEATURES)
    last = readings.groupBy("unit_id").agg(
        F.count_distinct("cycle").alias("readings"),
        F.max_by(F.struct("cycle", *FEATURES), "cycle").alias("_r"),
    ).where(F.col("readings") >= F.lit(length))
    known = sequences.truth_by_unit(truth).where(F.col("more").isNotNull())
    units = last.join(known, "unit_id").select(
        "unit_id", F.col("more").alias("rul"), sequences.failure_label(F.col("more"), horizon).alias("label"), "_r.*"
    )
    return scaling.scale_columns(units, stats)


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation_units(
        read_table(spark, data_dir, "test_readings", READING_COLUMNS),
        read_table(spark, data_dir, "rul_truth", ["unit_id", "more"]),
    )


def _coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_coefficients")


def telemetry_model_names(coefficients: DataFrame) -> list[str]:
    """Models over telemetry features: those without a class index."""
    rows = coefficients.where(F.col("class_index").isNull()).select("model_name").distinct().collect()
    return sorted(r[0] for r in rows)


def scored_units(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                 versions: list[int] | None = None) -> DataFrame:
    """unit_id, rul, label, model_name, version, score for every chosen telemetry model; null scores dropped."""
    coefficients = _coefficients(spark, data_dir)
    if names is None:
        names = telemetry_model_names(coefficients)
    units, keep = _units(spark, data_dir), ["unit_id", "rul", "label"]
    fixed = coefficients.where(F.col("class_index").isNull())
    scored = linear.score_many(units, [], TELEMETRY_TERMS, keep)
    for some in linear.version_slices(fixed, names, versions):
        scored = scored.unionByName(linear.score_many(units, linear.load_models(fixed, names, some), TELEMETRY_TERMS, keep))
    return scored


def _classified(spark: SparkSession, data_dir: str, versions: list[int] | None = None) -> DataFrame:
    s = scored_units(spark, data_dir, [FAILURE_MODEL], versions)
    p = linear.sigmoid(F.col("score"))
    return s.withColumn("probability", p).withColumn("prediction", metrics.threshold(p))


# ---------------------------------------------------------------- jobs


def score_readings(spark: SparkSession, data_dir: str, version: int = REPORT_VERSION) -> DataFrame:
    """Failure probability and class of every distinct test reading under one classifier version."""
    readings = read_table(spark, data_dir, "test_readings", READING_COLUMNS)
    stats = scaling.fit_minmax(readings, FEATURES)
    (model,) = [m for m in linear.load_models(_coefficients(spark, data_dir), [FAILURE_MODEL], [version])]
    # One reading per (unit_id, cycle); differing readings of one key (dirty data) keep the
    # smallest by value, so the pick does not depend on partitioning.
    first = readings.groupBy("unit_id", "cycle").agg(F.min(F.struct(*FEATURES)).alias("_r")).select("unit_id", "cycle", "_r.*")
    distinct = scaling.scale_columns(first, stats)
    score = model.score(telemetry_features())
    p = linear.sigmoid(F.col("score"))
    return distinct.select("unit_id", "cycle", score.alias("score")).select(
        "unit_id", "cycle", "score", p.alias("probability"), metrics.threshold(p).alias("prediction")
    )


def score_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every telemetry model on every evaluation unit, in one scan."""
    s = scored_units(spark, data_dir)
    is_cls = F.col("model_name") == F.lit(FAILURE_MODEL)
    return s.select(
        "model_name", "version", "unit_id",
        F.when(is_cls, linear.sigmoid(F.col("score"))).otherwise(F.col("score")).alias("prediction"),
        F.when(is_cls, F.col("label")).otherwise(F.col("rul")).cast("double").alias("actual"),
    )


def report_for_versions(spark: SparkSession, data_dir: str, versions: list[int]) -> DataFrame:
    """Classification report rows of several failure classifier versions, one pass."""
    return metrics.classification_report(_classified(spark, data_dir, versions), "label", "prediction", ["version"])


def mae_for_versions(spark: SparkSession, data_dir: str, model_name: str, versions: list[int]) -> DataFrame:
    s = scored_units(spark, data_dir, [model_name], versions)
    return s.groupBy("version").agg(F.count(F.lit(1)).alias("units"),
                                    F.avg(F.abs(F.col("rul").cast("double") - F.col("score"))).alias("mae"))


def _promotion_job(spark: SparkSession, data_dir: str, model_name: str, evaluate, columns: list[str]) -> DataFrame:
    folder = run_folder(spark, f"promotion_{model_name}")
    evaluate_on_promotion(spark, f"{data_dir.rstrip('/')}/registry_events.parquet", model_name, evaluate,
                          f"{folder}/evaluation_log", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/evaluation_log").withColumn("version", F.col("version").cast("bigint")).select(*columns)


def evaluate_on_promotion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the registry log; each promoted failure classifier version is evaluated once and logged."""
    return _promotion_job(spark, data_dir, FAILURE_MODEL, lambda vs: report_for_versions(spark, data_dir, vs),
                          ["version", "class", "metric", "value"])


def evaluate_on_promotion_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the registry log; each promoted RUL regressor version gets its test MAE logged once."""
    return _promotion_job(spark, data_dir, "turbofan_rul_reg",
                          lambda vs: mae_for_versions(spark, data_dir, "turbofan_rul_reg", vs), ["version", "units", "mae"])


def classification_report(spark: SparkSession, data_dir: str, version: int = REPORT_VERSION) -> DataFrame:
    """Accuracy, per-class and averaged precision, recall, F1 and support of one classifier version."""
    return metrics.classification_report(_classified(spark, data_dir, [version]), "label", "prediction", []).select(
        "class", "metric", "value"
    )


def confusion_matrix(spark: SparkSession, data_dir: str, version: int = REPORT_VERSION) -> DataFrame:
    """Label by prediction counts of one classifier version, shares of the predicted-class total."""
    return metrics.confusion_matrix(_classified(spark, data_dir, [version]), "label", "prediction", [])


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of every version of every RUL regressor."""
    coefficients = _coefficients(spark, data_dir)
    names = [n for n in telemetry_model_names(coefficients) if n not in (FAILURE_MODEL, DIGIT_MODEL)]
    s = scored_units(spark, data_dir, names)
    return metrics.regression_metrics(s, "rul", "score", ["model_name", "version"])


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the failing class at threshold 0.5 for every classifier version."""
    return metrics.binary_f1(_classified(spark, data_dir), "label", "prediction", ["version"])


def best_threshold(spark: SparkSession, data_dir: str, version: int = REPORT_VERSION) -> DataFrame:
    """F1 at thresholds 0.10 .. 0.89 for one classifier version; the best one marked."""
    return metrics.f1_by_threshold(_classified(spark, data_dir, [version]), "label", "probability")


def version_average(spark: SparkSession, data_dir: str, model_name: str = "rul_loss_50",
                    first: int = 38, last: int = 67) -> DataFrame:
    """Mean, minimum and maximum test MAE over a run of consecutive versions of one regressor."""
    s = scored_units(spark, data_dir, [model_name], list(range(first, last + 1)))
    per_version = metrics.regression_metrics(s, "rul", "score", ["model_name", "version"])
    return per_version.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("versions"), F.avg("mae").alias("avg_mae"),
        F.min("mae").alias("min_mae"), F.max("mae").alias("max_mae"),
    )


def promotion_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every promotion of a telemetry model to Production, beside the version promoted before it.

    ``value`` is the accuracy of a failure classifier and the mean absolute error of
    a regressor on the evaluation units; ``improved`` is null where one is unknown.
    """
    is_classifier = F.col("model_name") == F.lit(FAILURE_MODEL)
    right = ((F.col("score") > 0) == (F.col("rul") <= FAILURE_HORIZON)).cast("double")
    values = scored_units(spark, data_dir).groupBy("model_name", "version").agg(
        F.avg(F.when(is_classifier, right).otherwise(F.abs(F.col("rul") - F.col("score")))).alias("value"))
    promoted = registry.distinct_events(read_table(spark, data_dir, "registry_events")).where(
        (F.col("event_type") == "transition") & (F.col("stage") == "Production") & (F.col("model_name") != DIGIT_MODEL))
    in_order = Window.partitionBy("model_name").orderBy("event_ts", "event_id")
    gain = F.when(is_classifier, F.col("value") > F.col("previous_value")).otherwise(F.col("value") < F.col("previous_value"))
    return promoted.join(values, ["model_name", "version"], "left").select(
        "model_name", F.row_number().over(in_order).cast("bigint").alias("promotion"), "version", "value",
        F.lag("version").over(in_order).alias("previous_version"), F.lag("value").over(in_order).alias("previous_value"),
    ).withColumn("improved", gain)


COMPARED_VERSIONS = [("rul_loss_0", 5), ("rul_loss_15", 57), ("rul_loss_25", 47), ("rul_loss_15", 45)]


def compare_models(spark: SparkSession, data_dir: str, chosen: list[tuple[str, int]] | None = None) -> DataFrame:
    """RUL predictions of chosen model versions side by side with the truth, one row per unit."""
    chosen = chosen or COMPARED_VERSIONS
    coefficients = _coefficients(spark, data_dir)
    models = []
    for name, version in chosen:
        models += [m for m in linear.load_models(coefficients, [name], [version]) if m.class_index is None]
    by_key = {(m.name, m.version): m for m in models}
    feats = telemetry_features()
    cols = [
        (by_key[(n, v)].score(feats) if (n, v) in by_key else F.lit(None).cast("double")).alias(f"{n}_v{v}")
        for n, v in chosen
    ]
    wide = _units(spark, data_dir).select("unit_id", "rul", *cols)
    names = [f"{n}_v{v}" for n, v in chosen]
    any_score = F.col(names[0]).isNotNull()
    for c in names[1:]:
        any_score = any_score | F.col(c).isNotNull()
    return wide.where(any_score)


def prediction_trace(spark: SparkSession, data_dir: str, model_name: str = "rul_loss_0", version: int = 16,
                     first: int = 1000, count: int = 1000) -> DataFrame:
    """Predictions beside truth for a slice of window positions of the all-windows test set.

    A window closes at each reading after the first 25 of a unit; its
    prediction uses the reading just before it.  Windows are ordered by
    (unit_id, cycle) and only the requested slice is taken, with a top-k.
    """
    readings = read_table(spark, data_dir, "test_readings", READING_COLUMNS)
    truth = read_table(spark, data_dir, "rul_truth", ["unit_id", "more"])
    stats = scaling.fit_minmax(readings, FEATURES)
    (model,) = [m for m in linear.load_models(_coefficients(spark, data_dir), [model_name], [version])]
    pos = sequences.unit_positions(readings, tiebreak=sequences.reading_tiebreak(),
                                   unit_info=sequences.truth_by_unit(truth), dedupe=True)
    scaled = scaling.scale_columns(pos, stats)
    scored = scaled.withColumn("_prediction", model.score(telemetry_features())).withColumn(
        "rul", F.col("last_cycle") + F.col("more") - F.col("cycle")
    )
    # Wrapped in an array so a null prediction survives collect_list.
    prev = sequences.sliding_windows(scored, F.array("_prediction"), 1)
    windows = prev.where(F.col("pos") > F.lit(WINDOW_LENGTH)).select(
        "unit_id", "cycle", "pos", "rul", F.col("seq")[0][0].alias("prediction")
    )
    page = windows.orderBy("unit_id", "cycle", "pos").offset(first).limit(count)
    # The page is at most ``count`` rows, so numbering it in one partition is bounded.
    in_page = Window.orderBy("unit_id", "cycle", "pos")
    return page.select(
        (F.lit(first) + F.row_number().over(in_page) - 1).cast("bigint").alias("position"),
        "unit_id", "cycle", "rul", "prediction",
    )


# ---------------------------------------------------------------- log loss


_LOSS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
])


def digit_log_loss(images: DataFrame, models: linear.ClassModelSet) -> DataFrame:
    """Mean cross-entropy of every version of a digit model over all images.

    Each Arrow batch is scored by every version with one matrix product per
    version and folded to one partial sum per version; the weight tensor is
    broadcast once per executor.
    """
    sc = images.sparkSession.sparkContext
    shared = sc.broadcast(models)

    def fold(batches):
        m = shared.value
        n = 0
        sums = np.zeros(len(m.versions))
        for pdf in batches:
            if pdf.empty:
                continue
            x = linear.stack_arrays(pdf["pixels"], PIXELS, 255.0)
            y = pdf["label"].to_numpy(dtype=np.int64)
            n += len(y)
            for i in range(len(m.versions)):
                p = linear.softmax(m.scores(x, i))[np.arange(len(y)), y]
                sums[i] += float(-np.log(np.clip(p, metrics.LOG_CLIP, 1 - metrics.LOG_CLIP)).sum())
        if n:
            yield pd.DataFrame({"model_name": m.name, "version": m.versions, "n": n, "loss_sum": sums})

    partial = images.select("pixels", "label").mapInPandas(fold, _LOSS_SCHEMA)
    return partial.groupBy("model_name", "version").agg(
        F.sum("n").alias("n"), (F.sum("loss_sum") / F.sum("n")).alias("logloss")
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of every failure classifier version on test units and every digit model on the images.

    Digit models are loaded a slice of versions at a time, and each slice's losses are written before the next.
    """
    losses = metrics.binary_log_loss(_classified(spark, data_dir), "label", "probability", ["model_name", "version"])
    coefficients = _coefficients(spark, data_dir)
    images = read_table(spark, data_dir, "digit_images", ["pixels", "label"])
    folder = run_folder(spark, "digit_log_loss")
    for k, versions in enumerate(linear.version_slices(coefficients, [DIGIT_MODEL])):
        found = digit_log_loss(images, linear.load_class_models(coefficients, DIGIT_MODEL, PIXELS, versions=versions))
        found.write.parquet(f"{folder}/{k}")
        losses = losses.unionByName(spark.read.schema(found.schema).parquet(f"{folder}/{k}"))
    return losses


# ---------------------------------------------------------------- reference SQL

_UNITS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM test_readings),
st AS ({minmax_select('test_readings')}),
u AS (SELECT unit_id, count(DISTINCT cycle) AS readings, max(cycle) AS last_cycle FROM d GROUP BY unit_id),
lastrow AS (SELECT d.* FROM d JOIN u ON d.unit_id = u.unit_id AND d.cycle = u.last_cycle WHERE u.readings >= 25),
ev AS (SELECT l.unit_id, t.more AS rul, CASE WHEN t.more <= 30 THEN 1 ELSE 0 END AS label,
              CAST(l.cycle AS DOUBLE) AS cycle, {scaled_columns('l', 'st')}
       FROM lastrow l JOIN rul_truth t USING (unit_id), st WHERE t.more IS NOT NULL),
feat AS (SELECT unit_id, term, x FROM ev UNPIVOT INCLUDE NULLS (x FOR term IN ({', '.join(TELEMETRY_TERMS)}))),
coef AS (SELECT DISTINCT model_name, version, term, weight FROM model_coefficients WHERE class_index IS NULL),
icpt AS (SELECT model_name, version, weight FROM coef WHERE term = 'intercept'),
used AS (SELECT c.model_name, c.version, f.unit_id,
                CASE WHEN count(*) FILTER (WHERE f.x IS NULL) > 0 THEN NULL ELSE sum(c.weight * f.x) END AS s
         FROM coef c JOIN feat f ON c.term = f.term GROUP BY ALL),
scores AS (SELECT u.model_name, u.version, u.unit_id, e.rul, e.label,
                  coalesce(i.weight, 0) + u.s AS score, 1 / (1 + exp(-(coalesce(i.weight, 0) + u.s))) AS p
           FROM used u JOIN ev e USING (unit_id) LEFT JOIN icpt i USING (model_name, version)
           WHERE u.s IS NOT NULL)"""

SCORE_VERSIONS_SQL = _UNITS_SQL + """
SELECT model_name, version, unit_id,
       CASE WHEN model_name = 'turbofan_failure_cls' THEN p ELSE score END AS prediction,
       CAST(CASE WHEN model_name = 'turbofan_failure_cls' THEN label ELSE rul END AS DOUBLE) AS actual
FROM scores
"""

PROMOTION_GAIN_SQL = _UNITS_SQL + """,
worth AS (SELECT model_name, version,
                 CASE WHEN model_name = 'turbofan_failure_cls' THEN avg(CAST((score > 0) = (rul <= 30) AS INTEGER))
                      ELSE avg(abs(rul - score)) END AS value
          FROM scores GROUP BY model_name, version),
promoted AS (SELECT model_name, version, event_ts, min(event_id) AS event_id FROM registry_events
             WHERE event_type = 'transition' AND stage = 'Production' AND model_name <> 'digit_cls'
             GROUP BY model_name, version, event_ts, archive_existing, description, run_id),
gains AS (SELECT p.model_name, row_number() OVER w AS promotion, p.version, value,
                 lag(p.version) OVER w AS previous_version, lag(value) OVER w AS previous_value
          FROM promoted p LEFT JOIN worth USING (model_name, version)
          WINDOW w AS (PARTITION BY p.model_name ORDER BY event_ts, event_id))
SELECT *, CASE WHEN model_name = 'turbofan_failure_cls' THEN value > previous_value ELSE value < previous_value END AS improved
FROM gains
"""

_COUNTS_SQL = _UNITS_SQL + """,
cls AS (SELECT version, label, CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS pred FROM scores
        WHERE model_name = 'turbofan_failure_cls'),
cnt AS (SELECT version, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
               count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
               count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
               count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn FROM cls GROUP BY version)"""

BINARY_F1_SQL = _COUNTS_SQL + """
SELECT version, tp, fp, fn, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM cnt
"""

CONFUSION_MATRIX_SQL = _COUNTS_SQL + """,
c AS (SELECT * FROM cnt WHERE version = 70),
cells AS (SELECT 0 AS label, 0 AS prediction, tn AS units, tn + fn AS col FROM c
          UNION ALL SELECT 0, 1, fp, fp + tp FROM c
          UNION ALL SELECT 1, 0, fn, tn + fn FROM c
          UNION ALL SELECT 1, 1, tp, fp + tp FROM c)
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, units,
       CASE WHEN col = 0 THEN 0.0 ELSE units / col END AS share FROM cells
"""

_REPORT_ROWS_SQL = _COUNTS_SQL + """,
c AS (SELECT version, tp, fp, fn, tn, tp + fp + fn + tn AS n FROM cnt),
k AS (SELECT version, 'Broken' AS class, tp AS t, fp AS f, fn AS m, tp + fn AS support, n FROM c
      UNION ALL SELECT version, 'Normal', tn, fn, fp, tn + fp, n FROM c),
pr AS (SELECT version, class, support, n, CASE WHEN t + f = 0 THEN 0.0 ELSE t / (t + f) END AS precision,
              CASE WHEN t + m = 0 THEN 0.0 ELSE t / (t + m) END AS recall FROM k),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr),
rows AS (
  SELECT version, 'all' AS class, 'accuracy' AS metric, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS value FROM c
  UNION ALL SELECT version, class, 'precision', precision FROM f
  UNION ALL SELECT version, class, 'recall', recall FROM f
  UNION ALL SELECT version, class, 'f1', f1 FROM f
  UNION ALL SELECT version, class, 'support', support FROM f
  UNION ALL SELECT version, 'macro avg', 'precision', avg(precision) FROM f GROUP BY version
  UNION ALL SELECT version, 'macro avg', 'recall', avg(recall) FROM f GROUP BY version
  UNION ALL SELECT version, 'macro avg', 'f1', avg(f1) FROM f GROUP BY version
  UNION ALL SELECT version, 'macro avg', 'support', max(n) FROM f GROUP BY version
  UNION ALL SELECT version, 'weighted avg', 'precision', CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(precision * support) / max(n) END FROM f GROUP BY version
  UNION ALL SELECT version, 'weighted avg', 'recall', CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(recall * support) / max(n) END FROM f GROUP BY version
  UNION ALL SELECT version, 'weighted avg', 'f1', CASE WHEN max(n) = 0 THEN 0.0 ELSE sum(f1 * support) / max(n) END FROM f GROUP BY version
  UNION ALL SELECT version, 'weighted avg', 'support', max(n) FROM f GROUP BY version)"""

CLASSIFICATION_REPORT_SQL = _REPORT_ROWS_SQL + """
SELECT class, metric, CAST(value AS DOUBLE) AS value FROM rows WHERE version = 70
"""

_ANNOUNCED_SQL = """,
ann AS (SELECT DISTINCT version FROM registry_events
        WHERE model_name = '{model}' AND event_type = 'transition' AND stage = 'Production')"""

EVALUATE_ON_PROMOTION_CLASSIFIER_SQL = _REPORT_ROWS_SQL + _ANNOUNCED_SQL.format(model="turbofan_failure_cls") + """
SELECT version, class, metric, CAST(value AS DOUBLE) AS value FROM rows WHERE version IN (SELECT version FROM ann)
"""

EVALUATE_ON_PROMOTION_REGRESSOR_SQL = _UNITS_SQL + _ANNOUNCED_SQL.format(model="turbofan_rul_reg") + """
SELECT version, count(*) AS units, avg(abs(rul - score)) AS mae FROM scores
WHERE model_name = 'turbofan_rul_reg' AND version IN (SELECT version FROM ann) GROUP BY version
"""

REGRESSION_METRICS_SQL = _UNITS_SQL + """,
r AS (SELECT model_name, version, rul, score, rul - score AS e,
             avg(rul) OVER (PARTITION BY model_name, version) AS mean_rul
      FROM scores WHERE model_name NOT IN ('turbofan_failure_cls', 'digit_cls'))
SELECT model_name, version, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       CASE WHEN sum((rul - mean_rul) * (rul - mean_rul)) = 0 THEN NULL
            ELSE 1 - sum(e * e) / sum((rul - mean_rul) * (rul - mean_rul)) END AS r2
FROM r GROUP BY model_name, version
"""

BEST_THRESHOLD_SQL = _UNITS_SQL + """,
cls AS (SELECT label, p FROM scores WHERE model_name = 'turbofan_failure_cls' AND version = 70),
g AS (SELECT i / 100.0 AS threshold FROM range(10, 90) t(i)),
cnt AS (SELECT g.threshold, count(*) FILTER (WHERE label = 1 AND p > g.threshold) AS tp,
               count(*) FILTER (WHERE label = 0 AND p > g.threshold) AS fp,
               count(*) FILTER (WHERE label = 1 AND NOT p > g.threshold) AS fn
        FROM g LEFT JOIN cls ON TRUE GROUP BY g.threshold),
f AS (SELECT threshold, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM cnt)
SELECT threshold, f1, threshold = (SELECT min(threshold) FROM f WHERE f1 = (SELECT max(f1) FROM f)) AS best FROM f
"""

VERSION_AVERAGE_SQL = _UNITS_SQL + """,
m AS (SELECT model_name, version, avg(abs(rul - score)) AS mae FROM scores
      WHERE model_name = 'rul_loss_50' AND version BETWEEN 38 AND 67 GROUP BY ALL)
SELECT model_name, count(*) AS versions, avg(mae) AS avg_mae, min(mae) AS min_mae, max(mae) AS max_mae
FROM m GROUP BY model_name
"""

COMPARE_MODELS_SQL = _UNITS_SQL + """,
w AS (SELECT unit_id, rul,
             max(score) FILTER (WHERE model_name = 'rul_loss_0' AND version = 5) AS rul_loss_0_v5,
             max(score) FILTER (WHERE model_name = 'rul_loss_15' AND version = 57) AS rul_loss_15_v57,
             max(score) FILTER (WHERE model_name = 'rul_loss_25' AND version = 47) AS rul_loss_25_v47,
             max(score) FILTER (WHERE model_name = 'rul_loss_15' AND version = 45) AS rul_loss_15_v45
      FROM scores GROUP BY unit_id, rul)
SELECT * FROM w WHERE coalesce(rul_loss_0_v5, rul_loss_15_v57, rul_loss_25_v47, rul_loss_15_v45) IS NOT NULL
"""

LOG_LOSS_SQL = _UNITS_SQL + """,
fail AS (SELECT model_name, version, count(*) AS n,
                avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15))
                      + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS logloss
         FROM scores WHERE model_name = 'turbofan_failure_cls' GROUP BY ALL),
img AS (SELECT image_id, label, unnest(pixels) AS px, generate_subscripts(pixels, 1) - 1 AS i FROM digit_images),
dc AS (SELECT DISTINCT model_name, version, class_index, term, weight FROM model_coefficients WHERE model_name = 'digit_cls'),
lin AS (SELECT dc.version, dc.class_index, img.image_id, sum(dc.weight * img.px / 255.0) AS s
        FROM dc JOIN img ON dc.term = 'p' || img.i GROUP BY ALL),
cs AS (SELECT l.version, l.class_index, l.image_id, l.s + coalesce(i.weight, 0) AS s
       FROM lin l LEFT JOIN dc i ON i.term = 'intercept' AND i.version = l.version AND i.class_index = l.class_index),
mx AS (SELECT version, image_id, max(s) AS m FROM cs GROUP BY ALL),
den AS (SELECT cs.version, cs.image_id, sum(exp(cs.s - mx.m)) AS z FROM cs JOIN mx USING (version, image_id) GROUP BY ALL),
pl AS (SELECT cs.version, cs.image_id, exp(cs.s - mx.m) / den.z AS p
       FROM cs JOIN mx USING (version, image_id) JOIN den USING (version, image_id)
       JOIN digit_images d ON d.image_id = cs.image_id AND d.label = cs.class_index),
dig AS (SELECT 'digit_cls' AS model_name, version, count(*) AS n,
               avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS logloss FROM pl GROUP BY version)
SELECT * FROM fail UNION ALL SELECT * FROM dig
"""

SCORE_READINGS_SQL = f"""
WITH d AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, cycle ORDER BY
             {', '.join(f + ' NULLS FIRST' for f in FEATURES)}) AS k FROM test_readings) WHERE k = 1),
st AS ({minmax_select('test_readings')}),
s AS (SELECT d.unit_id, d.cycle, CAST(d.cycle AS DOUBLE) AS cycle_x, {scaled_columns('d', 'st')} FROM d, st),
feat AS (SELECT unit_id, cycle, term, x FROM (SELECT * EXCLUDE (cycle), cycle_x AS cyc, cycle FROM s)
         UNPIVOT INCLUDE NULLS (x FOR term IN (cyc, {', '.join(FEATURES)}))),
coef AS (SELECT DISTINCT term, weight FROM model_coefficients WHERE model_name = 'turbofan_failure_cls' AND version = 70),
sc AS (SELECT f.unit_id, f.cycle,
              CASE WHEN count(*) FILTER (WHERE f.x IS NULL) > 0 THEN NULL ELSE sum(c.weight * f.x) END
              + coalesce((SELECT weight FROM coef WHERE term = 'intercept'), 0) AS score
       FROM feat f JOIN coef c ON c.term = CASE WHEN f.term = 'cyc' THEN 'cycle' ELSE f.term END GROUP BY ALL)
SELECT unit_id, cycle, score, 1 / (1 + exp(-score)) AS probability,
       CAST(CASE WHEN score IS NULL THEN NULL WHEN 1 / (1 + exp(-score)) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM sc
"""

PREDICTION_TRACE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM test_readings),
st AS ({minmax_select('test_readings')}),
p AS (SELECT d.*, row_number() OVER (PARTITION BY unit_id ORDER BY {tiebreak_order()}) AS pos,
             max(cycle) OVER (PARTITION BY unit_id) AS last_cycle FROM d),
s AS (SELECT p.unit_id, p.cycle, p.pos, p.last_cycle, CAST(p.cycle AS DOUBLE) AS cyc, {scaled_columns('p', 'st')} FROM p, st),
feat AS (SELECT unit_id, pos, term, x FROM s UNPIVOT INCLUDE NULLS (x FOR term IN (cyc, {', '.join(FEATURES)}))),
coef AS (SELECT DISTINCT term, weight FROM model_coefficients WHERE model_name = 'rul_loss_0' AND version = 16),
sc AS (SELECT f.unit_id, f.pos,
              CASE WHEN count(*) FILTER (WHERE f.x IS NULL) > 0 THEN NULL ELSE sum(c.weight * f.x) END
              + coalesce((SELECT weight FROM coef WHERE term = 'intercept'), 0) AS score
       FROM feat f JOIN coef c ON c.term = CASE WHEN f.term = 'cyc' THEN 'cycle' ELSE f.term END GROUP BY ALL),
w AS (SELECT s.unit_id, s.cycle, s.pos, s.last_cycle + t.more - s.cycle AS rul,
             lag(sc.score) OVER (PARTITION BY s.unit_id ORDER BY s.pos) AS prediction
      FROM s JOIN sc USING (unit_id, pos) LEFT JOIN rul_truth t USING (unit_id)),
o AS (SELECT *, row_number() OVER (ORDER BY unit_id, cycle, pos) - 1 AS position FROM w WHERE pos > 25)
SELECT position, unit_id, cycle, rul, prediction FROM o WHERE position BETWEEN 1000 AND 1999
"""
