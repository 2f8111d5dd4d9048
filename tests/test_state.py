"""State between runs, redelivered requests, and values at the edge of their formats; all rows are made up."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from freshet.functions.telemetry import line_problem, line_tokens
from freshet.operators import linear, metrics
from freshet.sources import messages as msg
from freshet.sources.state import read_state
from freshet.streaming.requests import count_trigger

LOG = "msg_offset bigint, topic string, topic_partition int, ts timestamp, value string"


def _request(name):
    return json.dumps({"request_id": name, "data": [0.5] * msg.PIXELS, "label": 1})


def test_missing_state_is_none_and_damaged_state_fails(spark, tmp_path):
    assert read_state(spark, f"{tmp_path}/none", "a bigint") is None
    os.makedirs(tmp_path / "bad")
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet|corrupt|footer|read"):
        read_state(spark, f"{tmp_path}/bad", "a bigint").collect()


def test_first_deliveries_count_whatever_the_order_of_files(spark, tmp_path):
    first = [(k, msg.REQUEST_TOPIC, 0, None, _request(f"r{k}")) for k in range(6)]
    again = [(1000 + k, msg.REQUEST_TOPIC, 0, None, _request(f"r{k}")) for k in range(6)]
    log = f"{tmp_path}/log"
    for rows in (again, first):
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(log)
    count_trigger(spark, log, f"{tmp_path}/out", f"{tmp_path}/checkpoint", every=2)
    orders = spark.read.parquet(f"{tmp_path}/out/orders").select("batch_id", "last_offset").collect()
    assert sorted(map(tuple, orders)) == [(0, 1), (1, 3), (2, 5)]
    # a later redelivery changes nothing
    spark.createDataFrame(again, LOG).write.mode("append").parquet(log)
    count_trigger(spark, log, f"{tmp_path}/out", f"{tmp_path}/checkpoint", every=2)
    assert spark.read.parquet(f"{tmp_path}/out/orders").count() == 3


def test_only_one_whole_json_object_is_a_message(spark):
    values = ['{"request_id": "a", "prediction": 1}', '{"request_id": "a", "prediction": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}] {}',
              '{"request_id": 7, "prediction": 1}', "[1]", "7", ""]
    rows = [(k, msg.REQUEST_TOPIC, 0, None, v) for k, v in enumerate(values)]
    got = msg.decode(spark.createDataFrame(rows, LOG)).orderBy("msg_offset").select("corrupt", "request_id").collect()
    assert [r["corrupt"] for r in got] == [False, True, True, True, False, True, True, True]
    assert got[0]["request_id"] == "a" and got[4]["request_id"] is None


def test_pixels_stay_out_of_counting(spark):
    decoded = msg.decode(spark.createDataFrame([(0, msg.REQUEST_TOPIC, 0, None, _request("a"))], LOG))
    assert "data" not in msg.valid_requests(decoded, data=False).columns


def test_numbers_beyond_double_are_no_readings(spark):
    lines = [" ".join(["1", "2", *["0.5"] * 23, last]) for last in ("1e308", "1e999", "-1e999")]
    rows = spark.createDataFrame([(x,) for x in lines], "payload string").select(line_problem(line_tokens(F.col("payload")))).collect()
    assert [r[0] is None for r in rows] == [True, False, False]


def test_empty_inputs_keep_their_shape(spark):
    none = spark.createDataFrame([], "y int, p double")
    grid = metrics.f1_by_threshold(none, "y", "p").collect()
    assert len(grid) == 80 and all(r["f1"] == 0 for r in grid) and sum(r["best"] for r in grid) == 1
    rows = spark.createDataFrame([(1, 0.5)], "unit_id bigint, s1 double")
    assert linear.score_many(rows, [], ["s1"], ["unit_id"]).count() == 0
