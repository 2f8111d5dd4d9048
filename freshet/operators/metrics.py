"""Exact evaluation metrics as grouped aggregates: one pass per metric family, any grouping.

Every function takes the grouping columns (model name, version, ...) so that
many model versions are evaluated in a single aggregation, with partial
aggregation before the exchange.  Ratios with a zero denominator are 0 where
the convention says so, through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_CLIP = 1e-15
CLASS_NAMES = {0: "Normal", 1: "Broken"}


def ratio0(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold(prob: Column, t: float = 0.5) -> Column:
    """Class 1 when the probability is strictly above ``t``."""
    return (prob > F.lit(t)).cast("int")


def binary_counts(df: DataFrame, label: str, pred: str, groups: list[str]) -> DataFrame:
    """tp, fp, fn, tn with class 1 positive, per group."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio0(2 * tp, 2 * tp + fp + fn)


def binary_f1(df: DataFrame, label: str, pred: str, groups: list[str]) -> DataFrame:
    counts = binary_counts(df, label, pred, groups)
    return counts.select(*groups, "tp", "fp", "fn", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def confusion_matrix(df: DataFrame, label: str, pred: str, groups: list[str]) -> DataFrame:
    """Four rows per group, (label, prediction) in {0,1}^2: units, and units over the predicted-class total."""
    c = binary_counts(df, label, pred, groups)
    cells = [(0, 0, "tn", "fn"), (0, 1, "fp", "tp"), (1, 0, "fn", "tn"), (1, 1, "tp", "fp")]
    structs = [
        F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"), F.col(cell).alias("units"),
                 ratio0(F.col(cell), F.col(cell) + F.col(other)).alias("share"))
        for y, p, cell, other in cells
    ]
    return c.select(*groups, F.inline(F.array(*structs)))


def classification_report(df: DataFrame, label: str, pred: str, groups: list[str]) -> DataFrame:
    """Accuracy; precision, recall, f1 and support per class; macro and weighted averages."""
    c = binary_counts(df, label, pred, groups)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    per_class = {
        1: (ratio0(tp, tp + fp), ratio0(tp, tp + fn), tp + fn),
        0: (ratio0(tn, tn + fn), ratio0(tn, tn + fp), tn + fp),
    }
    rows = [("all", "accuracy", ratio0(tp + tn, n))]
    f1 = {}
    for k in (0, 1):
        p, r, s = per_class[k]
        f1[k] = ratio0(2 * p * r, p + r)
        rows += [(CLASS_NAMES[k], "precision", p), (CLASS_NAMES[k], "recall", r), (CLASS_NAMES[k], "f1", f1[k]),
                 (CLASS_NAMES[k], "support", s.cast("double"))]
    s0, s1 = per_class[0][2].cast("double"), per_class[1][2].cast("double")
    for metric, i in (("precision", 0), ("recall", 1)):
        a, b = per_class[0][i], per_class[1][i]
        rows += [("macro avg", metric, (a + b) / 2), ("weighted avg", metric, ratio0(a * s0 + b * s1, n))]
    rows += [("macro avg", "f1", (f1[0] + f1[1]) / 2), ("weighted avg", "f1", ratio0(f1[0] * s0 + f1[1] * s1, n)),
             ("macro avg", "support", n.cast("double")), ("weighted avg", "support", n.cast("double"))]
    structs = [F.struct(F.lit(k).alias("class"), F.lit(m).alias("metric"), v.cast("double").alias("value")) for k, m, v in rows]
    return c.select(*groups, F.inline(F.array(*structs)))


def regression_metrics(df: DataFrame, actual: str, pred: str, groups: list[str]) -> DataFrame:
    """n, MAE, RMSE and R-squared (null when the actuals do not vary), row by row errors."""
    e = F.col(actual).cast("double") - F.col(pred)
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(actual).cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") == 0, F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.select(*groups, "n", "mae", "rmse", r2.alias("r2"))


def clip_probability(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(LOG_CLIP)), F.lit(1.0 - LOG_CLIP))


def binary_log_loss(df: DataFrame, label: str, prob: str, groups: list[str]) -> DataFrame:
    p = clip_probability(F.col(prob))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("logloss"))


def threshold_grid(start_pct: int = 10, stop_pct: int = 89) -> Column:
    """Thresholds start/100 .. stop/100 in steps of 0.01."""
    return F.transform(F.sequence(F.lit(start_pct), F.lit(stop_pct)), lambda i: i.cast("double") / F.lit(100.0))


def f1_by_threshold(df: DataFrame, label: str, prob: str, grid: Column | None = None) -> DataFrame:
    """F1 at each threshold (class 1 when p > t); ``best`` marks the lowest threshold of the highest F1.

    Each row meets the fixed grid once (a constant fan-out), and partial
    aggregation folds it to one row per threshold before the exchange.
    """
    grid = threshold_grid() if grid is None else grid
    y, p = F.col(label), F.col(prob)
    exploded = df.select(y.alias("_y"), p.alias("_p"), F.explode(grid).alias("threshold"))
    hit = F.col("_p") > F.col("threshold")
    counts = exploded.groupBy("threshold").agg(
        F.count_if((F.col("_y") == 1) & hit).alias("tp"),
        F.count_if((F.col("_y") == 0) & hit).alias("fp"),
        F.count_if((F.col("_y") == 1) & ~hit).alias("fn"),
    )
    # thresholds come from the grid, so they are all there without a single row, too
    rows = df.sparkSession.range(1).select(F.explode(grid).alias("threshold"))
    counts = rows.join(counts, "threshold", "left").fillna(0, ["tp", "fp", "fn"])
    scored = counts.select("threshold", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    # The grid is a fixed handful of rows, so one window over all of them is cheap.
    whole_grid = Window.partitionBy()
    best = F.min_by("threshold", F.struct(-F.col("f1"), F.col("threshold"))).over(whole_grid)
    return scored.select("threshold", "f1", (F.col("threshold") == best).alias("best"))
