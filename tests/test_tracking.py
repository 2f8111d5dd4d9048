"""Run history and model versions: next versions, promotion, and one version per trigger."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.regression import LinearRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from freshet.learn.tracking import Tracker, shared_tracker
from freshet.operators import registry
from freshet.session import checkpoint_root, run_folder


def _model(spark):
    df = spark.createDataFrame([(Vectors.dense([float(x)]), 2.0 * x + 1) for x in range(5)], ["features", "label"])
    return LinearRegression(maxIter=5).fit(df)


def test_versions_rise_and_promotion_archives_the_previous(spark, tmp_path):
    tracker = Tracker(spark, str(tmp_path / "t"))
    model = _model(spark)
    run = tracker.log_run("exp", {"a": 1}, {"mae": 0.5}, {"loss": [3.0, 2.0, 1.0]})
    assert [tracker.register("m", model, f"v{i}", run) for i in range(3)] == [1, 2, 3]
    stages = {r.version: r.stage for r in registry.version_stages(tracker.events().drop("trigger_key")).collect()}
    assert stages == {1: "Archived", 2: "Archived", 3: "Production"}
    curve = sorted((r.step, r.value) for r in tracker.curves().where(F.col("run_id") == run).collect())
    assert curve == [(1, 3.0), (2, 2.0), (3, 1.0)]


def test_a_trigger_registers_once(spark, tmp_path):
    tracker = Tracker(spark, str(tmp_path / "t"))
    model = _model(spark)
    first = tracker.register("m", model, "burst", trigger_key="rig-a@1")
    again = tracker.register("m", model, "burst", trigger_key="rig-a@1")
    other = tracker.register("m", model, "burst", trigger_key="rig-a@2")
    assert (first, again, other) == (1, 1, 2)
    assert tracker.events().where(F.col("event_type") == "register").count() == 2


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_jobs_that_register_at_once_get_different_versions(spark, tmp_path):
    tracker = Tracker(spark, str(tmp_path / "t"))
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda k: tracker.register("m", None, f"job {k}"), range(4)))
    assert sorted(versions) == [1, 2, 3, 4]
    assert tracker.events().where("event_type = 'register'").select("version").distinct().count() == 4


def test_training_runs_share_one_registry(spark):
    first = shared_tracker(spark).register("shared", None, "one run")
    assert shared_tracker(spark).register("shared", None, "the next run") == first + 1
    stages = registry.version_stages(shared_tracker(spark).events().drop("trigger_key")).where("model_name = 'shared'")
    assert {r.version: r.stage for r in stages.collect()} == {first: "Archived", first + 1: "Production"}
