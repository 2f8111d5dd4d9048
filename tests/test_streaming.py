"""Streams equal their batch twins over several micro-batches, and a restart repeats nothing."""

from __future__ import annotations

from freshet.plans import evaluation
from freshet.streaming.promotion import evaluate_on_promotion


def _split_copy(spark, src, dst, parts, order):
    df = spark.read.parquet(src)
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(dst)


def test_promotion_stream_evaluates_each_version_once(spark, sf_dir, tmp_path):
    src = str(tmp_path / "registry")
    _split_copy(spark, f"{sf_dir}/registry_events.parquet", src, 3, "event_ts")
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    calls = []

    def evaluate(versions):
        calls.append(list(versions))
        return evaluation.mae_for_versions(spark, sf_dir, "turbofan_rul_reg", versions)

    evaluate_on_promotion(spark, src, "turbofan_rul_reg", evaluate, log, ckpt, max_files_per_trigger=1)
    first = sorted(tuple(r) for r in spark.read.parquet(log).select("version", "units", "mae").collect())
    want = evaluation.mae_for_versions(spark, sf_dir, "turbofan_rul_reg", sorted({v for c in calls for v in c}))
    assert first == sorted(tuple(r) for r in want.select("version", "units", "mae").collect())
    flat = [v for c in calls for v in c]
    assert len(flat) == len(set(flat))
    evaluate_on_promotion(spark, src, "turbofan_rul_reg", evaluate, log, ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in spark.read.parquet(log).select("version", "units", "mae").collect()) == first


def _split_log(spark, sf_dir, dst, parts):
    """Write the log as ``parts`` files one after another, so file order is offset order (as in a broker)."""
    import time

    log = spark.read.parquet(f"{sf_dir}/topic_messages.parquet")
    top = log.agg({"msg_offset": "max"}).first()[0] + 1
    step = top // parts + 1
    for i in range(parts):
        log.where((log.msg_offset >= i * step) & (log.msg_offset < (i + 1) * step)).coalesce(1).write.mode(
            "append").parquet(dst)
        time.sleep(1.1)
