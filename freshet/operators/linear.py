"""Fixed linear models kept as coefficient rows, and scoring with them.

``model_coefficients`` holds one row per (model_name, version, class_index,
term) with a weight; a score is the ``intercept`` weight plus the sum of
weight x feature over the other terms, an absent term weighing 0.  One model's
coefficients are its parameters, bounded by its size and not by the data, so
they are loaded to the driver and applied as literal expressions: scoring is a
projection that stays in generated code.  Dense many-class models (the digit
classifier) are applied with NumPy on Arrow batches instead, with the weight
matrices broadcast.  Versions pile up over time, so jobs over all of them load
a slice of versions at a time (:func:`version_slices`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"
#: Coefficients that are loaded and broadcast in one go.
COEFFICIENTS_AT_ONCE = 1_000_000
#: Scores that a task holds in memory at a time.
SCORES_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class LinearModel:
    name: str
    version: int
    weights: dict[str, float]
    class_index: int | None = None

    @property
    def intercept(self) -> float:
        return self.weights.get(INTERCEPT, 0.0)

    def score(self, features: dict[str, Column]) -> Column:
        """Intercept + sum of weight x feature; null when a used feature is null."""
        expr = F.lit(float(self.intercept))
        for term, w in sorted(self.weights.items()):
            if term == INTERCEPT:
                continue
            if term not in features:
                raise KeyError(f"{self.name} v{self.version} uses unknown feature {term}")
            expr = expr + F.lit(float(w)) * features[term].cast("double")
        return expr


def version_slices(coefficients: DataFrame, names: list[str], versions: list[int] | None = None,
                   most: int | None = None) -> Iterator[list[int]]:
    """The versions of the named models in order, cut where a slice would pass ``most`` coefficients."""
    most = most or COEFFICIENTS_AT_ONCE
    chosen = coefficients.where(F.col("model_name").isin(names))
    if versions is not None:
        chosen = chosen.where(F.col("version").isin(versions))
    held, size = [], 0
    for row in chosen.groupBy("version").agg(F.count(F.lit(1)).alias("n")).orderBy("version").toLocalIterator():
        if held and size + row["n"] > most:
            yield held
            held, size = [], 0
        held.append(row["version"])
        size += row["n"]
    if held:
        yield held


def load_models(
    coefficients: DataFrame,
    names: list[str] | None = None,
    versions: list[int] | None = None,
) -> list[LinearModel]:
    """Load the chosen models' coefficients (repeated rows are copies and count once)."""
    df = coefficients
    if names is not None:
        df = df.where(F.col("model_name").isin(names))
    if versions is not None:
        df = df.where(F.col("version").isin(versions))
    df = df.select("model_name", "version", "class_index", "term", "weight").dropDuplicates(
        ["model_name", "version", "class_index", "term"]
    )
    grouped: dict[tuple, dict[str, float]] = {}
    for r in df.collect():
        grouped.setdefault((r["model_name"], r["version"], r["class_index"]), {})[r["term"]] = float(r["weight"])
    return [LinearModel(n, int(v), w, c) for (n, v, c), w in sorted(grouped.items(), key=lambda kv: (kv[0][0], kv[0][1], kv[0][2] or 0))]


def score_all(df: DataFrame, models: list[LinearModel], features: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per input row and model: ``keep`` columns, model_name, version, score (null kept).

    For a few models: literal expressions, fanned out with ``inline`` in the same scan.
    """
    structs = [
        F.struct(F.lit(m.name).alias("model_name"), F.lit(m.version).cast("bigint").alias("version"),
                 m.score(features).alias("score"))
        for m in models
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def score_many(df: DataFrame, models: list[LinearModel], terms: list[str], keep: list[str]) -> DataFrame:
    """Score every input row with every model; rows whose score would be null are left out.

    Hundreds of models as literal expressions would overflow generated code,
    so the models become one weight matrix (terms x models), broadcast once,
    and each Arrow batch is scored with a single matrix product.  A score is
    null, and its row dropped, when a feature the model uses is null.
    ``keep`` columns must be non-null.  ``df`` must hold the ``terms`` columns.
    """
    keep_fields = [df.schema[k] for k in keep]
    schema = T.StructType(keep_fields + [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ])
    if not models:
        return df.sparkSession.createDataFrame([], schema)
    w = np.array([[m.weights.get(t, 0.0) for t in terms] for m in models]).T
    used = np.array([[t in m.weights for t in terms] for m in models], dtype=np.float64).T
    b = np.array([m.intercept for m in models])
    names = np.array([m.name for m in models], dtype=object)
    versions = np.array([m.version for m in models], dtype=np.int64)
    shared = df.sparkSession.sparkContext.broadcast((w, used, b, names, versions))

    def score_batches(batches):
        w, used, b, names, versions = shared.value
        for pdf in batches:
            x = pdf[terms].to_numpy(dtype=np.float64, na_value=np.nan)
            missing = np.isnan(x)
            x = np.where(missing, 0.0, x)
            step = max(1, SCORES_AT_ONCE // max(1, len(x)))
            for start in range(0, len(b), step):
                some = slice(start, start + step)
                scores = x @ w[:, some] + b[some]
                ok = (missing.astype(np.float64) @ used[:, some]) == 0
                rows, cols = np.nonzero(ok)
                out = {k: pdf[k].to_numpy()[rows] for k in keep}
                out["model_name"] = names[some][cols]
                out["version"] = versions[some][cols]
                out["score"] = scores[rows, cols]
                yield pd.DataFrame(out)

    return df.select(*keep, *[F.col(t).cast("double").alias(t) for t in terms]).mapInPandas(score_batches, schema)


def sigmoid(score: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


# ---------------------------------------------------------------- dense class models


@dataclass(frozen=True)
class ClassModelSet:
    """Weight matrices of several versions of one many-class linear model over an array input."""

    name: str
    versions: np.ndarray  # (V,)
    weights: np.ndarray  # (V, K, D)
    intercepts: np.ndarray  # (V, K)

    def scores(self, x: np.ndarray, version_index: int) -> np.ndarray:
        return x @ self.weights[version_index].T + self.intercepts[version_index]


def load_class_models(coefficients: DataFrame, name: str, dims: int, prefix: str = "p",
                      versions: list[int] | None = None) -> ClassModelSet:
    """Gather versions of a many-class model into dense arrays, terms ``<prefix>0..``; none found gives an empty set."""
    models = [m for m in load_models(coefficients, [name], versions) if m.class_index is not None]
    found = sorted({m.version for m in models})
    k = max((m.class_index for m in models), default=-1) + 1
    w = np.zeros((len(found), k, dims))
    b = np.zeros((len(found), k))
    pos = {v: i for i, v in enumerate(found)}
    for m in models:
        i = pos[m.version]
        for term, weight in m.weights.items():
            if term == INTERCEPT:
                b[i, m.class_index] = weight
            elif term.startswith(prefix):
                w[i, m.class_index, int(term[len(prefix):])] = weight
    return ClassModelSet(name, np.array(found, dtype=np.int64), w, b)


def softmax(scores: np.ndarray) -> np.ndarray:
    z = scores - scores.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def stack_arrays(series, dims: int, scale: float = 1.0) -> np.ndarray:
    """A pandas Series of equal-length arrays as an (n, dims) float matrix."""
    if len(series) == 0:
        return np.zeros((0, dims))
    return np.stack([np.asarray(a, dtype=np.float64) for a in series]) / scale
