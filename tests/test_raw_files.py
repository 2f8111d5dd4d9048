"""Raw text files read into tables; all texts here are made up for the tests."""

from __future__ import annotations

import pytest

from freshet.operators.profile import column_profile
from freshet.sources import raw_files

TEXTS = ["plain", " outer spaces ", "", None, 'a "quoted" word', "a,b;c", "two\nlines", "three\n\n\"lines\",\n", "é é", "\\", '"', "a\rb", "\n"]


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_csv_keeps_texts_exactly_in_blocks_of_any_size(spark, tmp_path, block):
    rows = spark.createDataFrame([(i, t, float(i) if i % 3 else None, t) for i, t in enumerate(TEXTS * 3)], "id long, a string, x double, b string")
    rows.coalesce(2).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "t"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        table, rejected = raw_files.read_csv(spark, str(tmp_path / "t"), "id long, a string, x double, b string")
        assert rejected.collect() == []
        assert sorted(table.collect()) == sorted(rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_follows_the_header_and_names_bad_lines(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('b,a\nx,1\n"y\nz",2\nw,two\nv,3,4\nu,5\n"open,6\nt,7\n')
    table, rejected = raw_files.read_csv(spark, str(path), "a long, b string")
    assert sorted(map(tuple, table.collect())) == [(1, "x"), (2, "y\nz"), (5, "u")]
    assert sorted((r.file.rsplit("/", 1)[1], r.line) for r in rejected.collect()) == [("t.csv", n) for n in (5, 6, 8, 9)]
    with pytest.raises(ValueError):
        raw_files.read_csv(spark, str(path), "a long, c string")


def test_readings_truth_and_json(spark, tmp_path):
    full = " ".join(["7", "1", *["0.5"] * 24])
    gaps = " ".join(["7", "2", "", *["0.5"] * 22, ""])
    (tmp_path / "train.txt").write_text(f"{full}  \n{gaps}  \n7 3 0.5\n{full} 9\n")
    table, rejected = raw_files.read_readings(spark, str(tmp_path / "train.txt"))
    assert sorted((r.cycle, r.setting1, r.s20, r.s21) for r in table.collect()) == [(1, 0.5, 0.5, 0.5), (2, None, 0.5, None)]
    assert sorted(r.line for r in rejected.collect()) == [3, 4]
    (tmp_path / "truth.txt").write_text("112 \n \nx \n69 \n")
    table, rejected = raw_files.read_truth(spark, str(tmp_path / "truth.txt"))
    assert sorted(map(tuple, table.collect())) == [(1, 112), (2, None), (4, 69)]
    assert [r.line for r in rejected.collect()] == [3]
    (tmp_path / "t.jsonl").write_text('{"a": 1, "b": ""}\n{"a": 2\n{"a": "x"}\n{"b": "c"}\n')
    table, rejected = raw_files.read_json_table(spark, str(tmp_path / "t.jsonl"), "a long, b string")
    assert sorted(map(tuple, table.collect()), key=repr) == [(1, ""), (None, "c")]
    assert sorted(r.line for r in rejected.collect()) == [2, 3]


def test_profile_by_hand(spark):
    df = spark.createDataFrame([(0.0, "ab"), (-0.0, ""), (2.5, None), (None, "ab")], "x double, t string")
    assert sorted(map(tuple, column_profile(df).collect())) == [("t", 4, 1, 2, 4.0), ("x", 4, 1, 2, 2.5)]
    assert sorted(map(tuple, column_profile(df.limit(0)).collect())) == [("t", 0, 0, 0, None), ("x", 0, 0, 0, None)]


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "t.txt").write_text("a\nb\nc\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        found = raw_files.numbered_lines(spark, str(tmp_path / "t.txt"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
        assert [(r.line, r.value) for r in found.orderBy("line").collect()] == [(1, "a"), (2, "b"), (3, "c")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
