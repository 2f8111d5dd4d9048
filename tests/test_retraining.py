"""Retraining on small made-up feeds: a job resumes from its state folder, announces, and serves what it trained."""

from __future__ import annotations

import datetime as dt
import json
import random
import threading

import pytest
from pyspark.sql import functions as F

from freshet.functions.telemetry import FEATURES
from freshet.learn.tracking import Tracker
from freshet.plans import wine

START = dt.datetime(2024, 1, 1)


def _unit(unit: int, cycles: int, rng: random.Random) -> list[tuple]:
    """Readings whose features rise as the unit nears its end."""
    return [(unit, c, *(c / cycles + rng.random() / 20 for _ in FEATURES)) for c in range(1, cycles + 1)]


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _feed(bursts: int, rng: random.Random) -> list[tuple]:
    """One new unit in each burst, a minute apart."""
    out = []
    for b in range(bursts):
        for k, row in enumerate(_unit(100 + b, 60, rng)):
            at = START + dt.timedelta(minutes=b, milliseconds=10 * k)
            out.append((len(out), "rig-a", at, " ".join(map(str, row))))
    return out


@pytest.fixture()
def telemetry(spark, tmp_path):
    rng = random.Random(3)
    readings = "unit_id bigint, cycle bigint, " + ", ".join(f"{f} double" for f in FEATURES)
    _write(spark, tmp_path, "engine_readings", [r for u in range(1, 5) for r in _unit(u, 60 + u, rng)], readings)
    full = {u: _unit(u, 60, rng) for u in range(1, 9)}
    left = {u: 5 if u % 2 else 32 for u in full}
    _write(spark, tmp_path, "test_readings", [r for u, rows in full.items() for r in rows[: 60 - left[u]]], readings)
    _write(spark, tmp_path, "rul_truth", list(left.items()), "unit_id bigint, more bigint")
    return tmp_path


def test_run_history_lists_the_runs_of_other_jobs(spark, sf_dir, tmp_path):
    Tracker(spark, str(tmp_path / "other")).log_run("other_job", {"solver": "auto"}, {"mae": 0.5}, {"loss": [2.0, 1.0]})
    rows = wine.run_history(spark, sf_dir, alphas=(0.5,))
    assert {"other_job", "wine_quality"} <= {r.experiment for r in rows.select("experiment").distinct().collect()}
    other = rows.where(F.col("experiment") == "other_job").select("kind", "key", "step", "value", "text").collect()
    assert {tuple(r) for r in other} == {("param", "solver", None, None, "auto"), ("metric", "mae", None, 0.5, None),
                                         ("curve", "loss", 1, 2.0, None), ("curve", "loss", 2, 1.0, None)}
