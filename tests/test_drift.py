"""Drift of new readings: against plain Python on small tables, and against reference SQL."""

from __future__ import annotations

import random

import pytest

from conftest import assert_same_rows, duck_for
from freshet.operators.distribution import distribution_distance
from freshet.plans import drift


def plain_distance(old, new):
    return max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in {*old, *new})


def test_distance_equals_plain_python(spark):
    mixer = random.Random(4)
    old = {"a": [1.0, 2.0, 3.0, 4.0], "b": [mixer.gauss(0, 1) for _ in range(300)], "c": [5.0] * 90, "d": []}
    new = {("r", "a"): [3.0, 4.0], ("r", "b"): [round(mixer.gauss(1, 1), 1) for _ in range(80)], ("s", "b"): old["b"][:150] * 2,
           ("r", "c"): [5.0] * 7, ("s", "c"): [5.0, 6.0], ("s", "a"): [-1.0], ("s", "d"): [0.0]}
    history = [(f, v) for f, values in old.items() for v in values] + [("a", None), ("a", float("nan"))]
    arrived = [(s, f, v) for (s, f), values in new.items() for v in values] + [("r", "a", None), ("t", "a", float("nan"))]
    got = distribution_distance(spark.createDataFrame(history, "feature string, value double"),
                                spark.createDataFrame(arrived, "source string, feature string, value double"), "source").collect()
    assert {(r.source, r.feature) for r in got} == set(new)
    for r in got:
        values = new[r.source, r.feature]
        assert (r.history_values, r.new_values) == (len(old[r.feature]), len(values))
        assert r.distance == (pytest.approx(plain_distance(old[r.feature], values)) if old[r.feature] else None)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_feature_drift_equals_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(drift.feature_drift(spark, path), duck_for(path), drift.FEATURE_DRIFT_SQL)
