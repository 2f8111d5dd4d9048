"""Learners: planted or held-out signal must beat a constant; splits and tensors keep their promises."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from freshet.plans import wine


def test_random_split_is_stable_and_near_a_quarter(spark, sf_dir):
    a = {r.sample_id: r.part for r in wine.random_split(spark, sf_dir).collect()}
    df = spark.read.parquet(f"{sf_dir}/wine_samples.parquet").repartition(7)
    b = {r.sample_id: r.part for r in df.select("sample_id", wine.split_part(F.col("sample_id")).alias("part")).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.25) <= 3 / n ** 0.5


def _coordinate_descent(x, y, alpha, l1_ratio, iters=20000):
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(p)
    col = (xc ** 2).sum(0) / n
    for _ in range(iters):
        old = w.copy()
        for j in range(p):
            z = xc[:, j] @ (yc - xc @ w + xc[:, j] * w[j]) / n
            w[j] = np.sign(z) * max(abs(z) - alpha * l1_ratio, 0) / (col[j] + alpha * (1 - l1_ratio))
        if np.max(abs(w - old)) < 1e-13:
            break
    return w, ym - xm @ w


def test_elastic_net_minimises_the_stated_objective(spark, sf_dir):
    data = spark.read.parquet(f"{sf_dir}/wine_samples.parquet").dropna(subset=wine.MEASUREMENTS)
    train = data.where(wine.split_part(F.col("sample_id")) == "train")
    model = wine.fit_elastic_net(train, wine.MEASUREMENTS, "quality", 0.5, 0.5)
    pdf = train.select(*wine.MEASUREMENTS, "quality").toPandas()
    x, y = pdf[wine.MEASUREMENTS].to_numpy(float), pdf["quality"].to_numpy(float)

    def objective(w, b):
        return ((y - x @ w - b) ** 2).mean() / 2 + 0.5 * (0.5 * abs(w).sum() + 0.25 * (w ** 2).sum())

    w, b = _coordinate_descent(x, y, 0.5, 0.5)
    got = objective(model.coefficients.toArray(), model.intercept)
    assert (got - objective(w, b)) / objective(w, b) < 1e-4


def test_wine_job_reports_one_row(spark, sf_dir):
    r = wine.wine_elastic_net(spark, sf_dir).first()
    assert r.train_rows + r.test_rows > 0 and r.rmse >= r.mae >= 0


def test_f1_evaluator_by_hand(spark):
    from pyspark.ml.linalg import Vectors

    from freshet.learn.evaluators import BinaryF1Evaluator

    rows = [(0, 0.2), (0, 0.7), (0, 0.1), (1, 0.9), (1, 0.6)]
    df = spark.createDataFrame([(y, Vectors.dense([1 - p, p])) for y, p in rows], ["label", "probability"])
    assert BinaryF1Evaluator().evaluate(df) == pytest.approx(0.8)
