"""Telemetry labels, scaling and windows: hand-worked cases, properties and the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from freshet.functions.telemetry import line_problem, line_tokens, parse_reading_line
from freshet.operators import scaling, sequences
from freshet.plans import telemetry as jobs

SQL_JOBS = [
    "rul_run_to_failure",
    "rul_from_truth",
    "unit_lifetimes",
    "fit_minmax_stats",
    "apply_minmax_scaler",
    "retain_latest_units",
    "min_length_units",
    "build_train_sequences",
    "build_test_sequences_all",
    "build_test_sequences_last",
]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, sf_dir, name):
    con = duck_for(sf_dir)
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), con, getattr(jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["rul_run_to_failure", "rul_from_truth", "unit_lifetimes", "build_test_sequences_last", "min_length_units"])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name):
    con = duck_for(odd_dir)
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), con, getattr(jobs, name.upper() + "_SQL"))


def _series(spark, rows):
    return spark.createDataFrame([Row(unit_id=u, cycle=c, x=float(x)) for u, c, x in rows])


def test_rul_and_label_by_hand(spark):
    df = _series(spark, [(1, c, 0) for c in range(1, 6)])
    got = sorted(tuple(r) for r in sequences.rul_to_failure(df, horizon=1).collect())
    assert got == [(1, 1, 4, 0), (1, 2, 3, 0), (1, 3, 2, 0), (1, 4, 1, 1), (1, 5, 0, 1)]


def test_rul_from_truth_by_hand(spark):
    df = _series(spark, [(1, c, 0) for c in range(1, 4)])
    truth = spark.createDataFrame([Row(unit_id=1, more=10), Row(unit_id=9, more=3)])
    got = sorted((r.cycle, r.rul) for r in sequences.rul_from_truth(df, truth).collect())
    assert got == [(1, 12), (2, 11), (3, 10)]


def _windows(spark, rows, length, chunk=8192):
    pos = sequences.unit_positions(_series(spark, rows))
    w = sequences.sliding_windows(pos, F.array("x"), length, chunk=chunk)
    return sorted((r.unit_id, r.cycle, [s[0] for s in r.seq]) for r in w.collect())


def test_sliding_windows_by_hand(spark):
    rows = [(1, c, 10 * c) for c in range(1, 6)]
    assert _windows(spark, rows, 3) == [(1, 4, [10.0, 20.0, 30.0]), (1, 5, [20.0, 30.0, 40.0])]


def test_windows_span_missing_cycles(spark):
    rows = [(1, c, c) for c in (1, 2, 5, 6)]
    assert _windows(spark, rows, 3) == [(1, 6, [1.0, 2.0, 5.0])]


def test_short_units_give_no_window(spark):
    rows = [(1, 1, 1), (1, 2, 2), (2, 1, 1), (2, 2, 2), (2, 3, 3)]
    assert _windows(spark, rows, 3) == []
    pos = sequences.unit_positions(_series(spark, rows))
    last = sequences.last_windows(pos, F.array("x"), 3, carry=["cycle"]).collect()
    assert [(r.unit_id, r.cycle, [s[0] for s in r.seq]) for r in last] == [(2, 3, [1.0, 2.0, 3.0])]


def test_windows_cross_chunks_and_buckets_like_brute_force(spark):
    # One long unit cut into many position chunks and cycle buckets, one short unit.
    rows = [(7, c, c * 1.5) for c in range(1, 200) if c % 17] + [(3, c, -c) for c in range(1, 9)]
    pos = sequences.unit_positions(_series(spark, rows), bucket_width=16)
    got = sorted(
        (r.unit_id, r.cycle, tuple(s[0] for s in r.seq))
        for r in sequences.sliding_windows(pos, F.array("x"), 5, chunk=6).collect()
    )
    want = []
    for unit in (3, 7):
        series = sorted((c, x) for u, c, x in rows if u == unit)
        for i in range(5, len(series)):
            want.append((unit, series[i][0], tuple(float(x) for _, x in series[i - 5:i])))
    assert got == sorted(want)
    assert len(got) == sum(max(n - 5, 0) for n in (8, len([1 for u, *_ in rows if u == 7])))


def test_positions_survive_repartitioning(spark):
    rows = [(u, c, c) for u in range(5) for c in range(1, 40)]
    df = _series(spark, rows)
    a = sorted(tuple(r) for r in sequences.unit_positions(df).select("unit_id", "cycle", "pos").collect())
    b = sorted(tuple(r) for r in sequences.unit_positions(df.repartition(7)).select("unit_id", "cycle", "pos").collect())
    assert a == b
    assert all(pos == cycle for _, cycle, pos in a)


def test_minmax_fit_and_apply_by_hand(spark):
    train = spark.createDataFrame([Row(a=2.0, k=5.0), Row(a=4.0, k=5.0), Row(a=6.0, k=5.0)])
    stats = scaling.fit_minmax(train, ["a", "k"])
    got = [tuple(r) for r in scaling.scale_columns(train.union(spark.createDataFrame([Row(a=8.0, k=9.0)])), stats).collect()]
    assert got == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0), (1.5, 0.0)]


def test_stats_round_trip(spark, tmp_path):
    train = spark.createDataFrame([Row(a=2.0, b=None), Row(a=4.0, b=1.0)], "a double, b double")
    stats = scaling.fit_minmax(train, ["a", "b"])
    scaling.save_stats(spark, stats, str(tmp_path / "stats"))
    assert scaling.load_stats(spark, str(tmp_path / "stats")) == stats


def test_unit_selection_by_hand(spark):
    df = spark.createDataFrame([Row(unit_id=u, cycle=1) for u in (3, 1, 7, 5, 7)])
    assert sorted(r.unit_id for r in sequences.smallest_units(df, 2).collect()) == [1, 3]
    assert sorted(r.unit_id for r in sequences.largest_units(df, 2).collect()) == [5, 7, 7]


def test_seed_lines_parse_back_to_the_same_values(spark, sf_dir):
    out = jobs.seed_training_set(spark, sf_dir, k=5)
    raw = jobs._readings(spark, sf_dir, "engine_readings")
    ids = [r.unit_id for r in raw.select("unit_id").distinct().orderBy("unit_id").limit(5).collect()]
    want = sorted((tuple(r) for r in raw.where(F.col("unit_id").isin(ids)).collect()), key=repr)
    got = sorted((tuple(r) for r in out.select(*parse_reading_line(F.col("line"))).collect()), key=repr)
    assert got == want


def test_line_parser_by_hand(spark):
    good = "7 3 " + " ".join(["0.5"] * 24) + "  "
    lines = [good, "\t" + good.strip() + "\r\n", "complete", "7 3 nan" + " 1" * 23, "7 3.0 " + " ".join(["1"] * 24), ""]
    df = spark.createDataFrame([(x,) for x in lines], "payload string")
    problems = [r[0] for r in df.select(line_problem(line_tokens(F.col("payload")))).collect()]
    assert problems[0] is None and problems[1] is None
    assert all(p is not None for p in problems[2:])
