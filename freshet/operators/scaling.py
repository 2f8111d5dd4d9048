"""Min-max scaling fitted in one aggregate and applied as literal arithmetic.

The fitted statistics are a few numbers per feature, so they come back to the
driver and are applied as constants: the scaled projection stays inside
whole-stage code generation and needs no join.  A constant feature scales to
0 (not MLlib's 0.5), values outside the fitted range are not clipped, and
nulls stay null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class MinMaxStats:
    """Per-feature minimum, maximum and null count, in feature order."""

    features: tuple[str, ...]
    mins: dict[str, float | None] = field(default_factory=dict)
    maxs: dict[str, float | None] = field(default_factory=dict)
    nulls: dict[str, int] = field(default_factory=dict)

    def scaled(self, name: str, value: Column | None = None) -> Column:
        """``(x - min) / (max - min)``; 0 when the feature is constant; null when unfitted."""
        x = F.col(name) if value is None else value
        lo, hi = self.mins.get(name), self.maxs.get(name)
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        return (x.cast("double") - F.lit(lo)) / F.lit(hi - lo)

    def to_rows(self) -> list[tuple]:
        return [
            (
                f,
                self.mins.get(f),
                self.maxs.get(f),
                int(self.nulls.get(f, 0)),
                None if self.mins.get(f) is None else self.mins.get(f) == self.maxs.get(f),
            )
            for f in self.features
        ]


STATS_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("nulls", T.LongType()),
        T.StructField("constant", T.BooleanType()),
    ]
)


def fit_minmax(df: DataFrame, features: list[str]) -> MinMaxStats:
    """Fit minimum, maximum and null count of every feature in one pass.

    Repeated rows do not change a minimum or maximum, so the fit runs on the
    table as stored, with partial aggregation before the single-row exchange.
    """
    aggs = []
    for f in features:
        aggs += [
            F.min(F.col(f).cast("double")).alias(f"min_{f}"),
            F.max(F.col(f).cast("double")).alias(f"max_{f}"),
            F.count_if(F.col(f).isNull()).alias(f"nulls_{f}"),
        ]
    row = df.agg(*aggs).first()
    return MinMaxStats(
        features=tuple(features),
        mins={f: row[f"min_{f}"] for f in features},
        maxs={f: row[f"max_{f}"] for f in features},
        nulls={f: row[f"nulls_{f}"] for f in features},
    )


def stats_frame(spark: SparkSession, stats: MinMaxStats) -> DataFrame:
    """The statistics as a table: feature, min_value, max_value, nulls, constant."""
    return spark.createDataFrame(stats.to_rows(), STATS_SCHEMA)


def stats_from_frame(df: DataFrame) -> MinMaxStats:
    """Load statistics saved by :func:`save_stats` (a feature-per-row table)."""
    rows = df.collect()
    return MinMaxStats(
        features=tuple(r["feature"] for r in rows),
        mins={r["feature"]: r["min_value"] for r in rows},
        maxs={r["feature"]: r["max_value"] for r in rows},
        nulls={r["feature"]: r["nulls"] for r in rows},
    )


def save_stats(spark: SparkSession, stats: MinMaxStats, path: str) -> None:
    stats_frame(spark, stats).coalesce(1).write.mode("overwrite").parquet(path)


def load_stats(spark: SparkSession, path: str) -> MinMaxStats:
    return stats_from_frame(spark.read.parquet(path).orderBy("feature"))


def scale_columns(df: DataFrame, stats: MinMaxStats, features: list[str] | None = None) -> DataFrame:
    """Replace each feature column by its scaled value; other columns pass through."""
    names = set(features or stats.features)
    return df.select(*[stats.scaled(c).alias(c) if c in names else F.col(c) for c in df.columns])
