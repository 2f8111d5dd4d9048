"""Scoring, metrics and registry replay: hand-worked cases and the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from freshet.operators import linear, metrics, registry as reg_ops
from freshet.plans import evaluation, registry

EVAL_JOBS = [
    "score_readings", "score_versions", "classification_report", "confusion_matrix", "regression_metrics",
    "binary_f1", "log_loss", "best_threshold", "version_average", "compare_models", "prediction_trace",
    "promotion_gain",
]


@pytest.mark.parametrize("name", EVAL_JOBS)
def test_evaluation_job_matches_sql(spark, sf_dir, name):
    assert_same_rows(getattr(evaluation, name)(spark, sf_dir), duck_for(sf_dir), getattr(evaluation, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["score_readings", "prediction_trace", "score_versions", "log_loss"])
def test_evaluation_job_matches_sql_on_dirty_tables(spark, odd_dir, name):
    assert_same_rows(getattr(evaluation, name)(spark, odd_dir), duck_for(odd_dir), getattr(evaluation, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["model_stages", "resolve_model"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_registry_job_matches_sql(spark, request, name, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(registry, name)(spark, d), duck_for(d), getattr(registry, name.upper() + "_SQL"))


def test_stages_equal_a_replay_of_one_event_after_another(spark, sf_dir):
    events = reg_ops.distinct_events(spark.read.parquet(f"{sf_dir}/registry_events.parquet")).collect()
    known = {(e.model_name, e.version) for e in events if e.event_type == "register"}
    held = {}

    def move(key, stage, at):
        if key not in held or held[key][0] != stage:
            held[key] = (stage, at)

    for e in sorted(events, key=lambda e: (e.event_ts, e.event_id)):
        key = (e.model_name, e.version)
        if key not in known or e.event_type == "describe":
            continue
        if e.event_type == "transition" and e.archive_existing:
            for other in [k for k, (stage, _) in held.items() if k != key and k[0] == key[0] and stage == e.stage]:
                move(other, "Archived", e.event_ts)
        move(key, "None" if e.event_type == "register" else e.stage, e.event_ts)
    got = {(r.model_name, r.version): (r.stage, r.changed_at) for r in registry.model_stages(spark, sf_dir).collect()}
    assert got == held


def test_slices_of_versions_change_no_score(spark, sf_dir, monkeypatch):
    whole = evaluation.log_loss(spark, sf_dir).orderBy("model_name", "version").collect()
    monkeypatch.setattr(linear, "COEFFICIENTS_AT_ONCE", 20_000)
    cut = list(linear.version_slices(spark.read.parquet(f"{sf_dir}/model_coefficients.parquet"), ["digit_cls"]))
    assert len(cut) > 1
    parts = evaluation.log_loss(spark, sf_dir).orderBy("model_name", "version").collect()
    assert [tuple(r)[:3] for r in parts] == [tuple(r)[:3] for r in whole]
    assert [r.logloss for r in parts] == pytest.approx([r.logloss for r in whole])


def _pairs(spark, labels, preds):
    return spark.createDataFrame([Row(label=y, prediction=p) for y, p in zip(labels, preds)])


def test_confusion_matrix_by_hand(spark):
    df = _pairs(spark, [0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    got = {(r.label, r.prediction): (r.units, r.share) for r in metrics.confusion_matrix(df, "label", "prediction", []).collect()}
    assert got[(0, 0)] == (2, 1.0) and got[(1, 0)] == (0, 0.0)
    assert got[(0, 1)][1] == pytest.approx(1 / 3) and got[(1, 1)][1] == pytest.approx(2 / 3)


def test_report_and_f1_by_hand(spark):
    df = _pairs(spark, [0, 0, 0, 1, 1], [0, 0, 1, 1, 1])
    rep = {(r["class"], r.metric): r.value for r in metrics.classification_report(df, "label", "prediction", []).collect()}
    assert rep[("all", "accuracy")] == pytest.approx(0.8)
    assert rep[("Broken", "f1")] == pytest.approx(0.8)
    assert rep[("Normal", "support")] == 3 and rep[("weighted avg", "support")] == 5
    f1 = metrics.binary_f1(df, "label", "prediction", []).first()
    assert f1.f1 == pytest.approx(0.8)


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([Row(y=1, p=1.0), Row(y=2, p=2.0), Row(y=3, p=5.0)])
    r = metrics.regression_metrics(df, "y", "p", []).first()
    assert (r.mae, r.rmse, r.r2) == pytest.approx((2 / 3, (4 / 3) ** 0.5, -1.0))


def test_best_threshold_by_hand(spark):
    df = spark.createDataFrame([Row(label=0, p=0.2), Row(label=1, p=0.6), Row(label=1, p=0.9)])
    grid = F.array(*[F.lit(x) for x in (0.1, 0.2, 0.5, 0.6)])
    got = sorted((r.threshold, r.f1, r.best) for r in metrics.f1_by_threshold(df, "label", "p", grid).collect())
    assert [g[0] for g in got] == [0.1, 0.2, 0.5, 0.6]
    assert [g[1] for g in got] == pytest.approx([0.8, 1.0, 1.0, 2 / 3])
    assert [g[2] for g in got] == [False, True, False, False]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([Row(p=0.5), Row(p=0.50001)])
    assert [r[0] for r in df.select(metrics.threshold(F.col("p"))).collect()] == [0, 1]


def test_linear_scoring_nulls_and_absent_terms(spark):
    m = linear.LinearModel("m", 1, {"intercept": 1.0, "a": 2.0})
    df = spark.createDataFrame([Row(a=1.0, b=None), Row(a=None, b=3.0)], "a double, b double")
    got = [r[0] for r in df.select(m.score({"a": F.col("a"), "b": F.col("b")})).collect()]
    assert got == [3.0, None]
    many = linear.score_many(df.withColumn("k", F.monotonically_increasing_id()), [m], ["a", "b"], ["k"]).collect()
    assert [r.score for r in many] == [3.0]


def _event(i, version, kind, ts, stage=None, archive=None, description=None):
    return Row(event_id=i, model_name="m", version=version, event_type=kind, stage=stage, archive_existing=archive,
               description=description, run_id=f"run{version}", event_ts=dt.datetime(2026, 3, 2, 0, 0, ts))


def test_promotions_archive_earlier_versions(spark):
    events = [_event(1, 1, "register", 1), _event(2, 2, "register", 2), _event(3, 3, "register", 3),
              _event(4, 1, "transition", 4, "Production", True), _event(5, 2, "transition", 5, "Production", True),
              _event(6, 3, "transition", 6, "Production", True), _event(7, 3, "describe", 7, description="best"),
              _event(8, 3, "describe", 7, description="best")]
    df = spark.createDataFrame(events, "event_id long, model_name string, version long, event_type string, stage string, "
                                       "archive_existing boolean, description string, run_id string, event_ts timestamp")
    stages = reg_ops.version_stages(df)
    got = {r.version: (r.stage, r.changed_at.second, r.description) for r in stages.collect()}
    assert got == {1: ("Archived", 5, None), 2: ("Archived", 6, None), 3: ("Production", 6, "best")}
    assert reg_ops.resolve_version(stages, "m") == 3
    with pytest.raises(LookupError):
        reg_ops.resolve_version(stages, "m", 9)
