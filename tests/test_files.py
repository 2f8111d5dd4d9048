"""Text formats round-trip: telemetry lines, truth files, CSV and JSON lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from freshet.functions.telemetry import READING_COLUMNS
from freshet.sources import files


def test_telemetry_text_round_trip(spark, sf_dir, tmp_path):
    readings = spark.read.parquet(f"{sf_dir}/engine_readings.parquet").select(*READING_COLUMNS).dropna()
    files.write_readings_text(readings, str(tmp_path / "train"))
    back, bad = files.read_telemetry_text(spark, str(tmp_path / "train"))
    assert bad.count() == 0
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in readings.collect())


def test_truth_lines_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "truth.txt"
    path.write_text("112 \n98 \n69 \n")
    got = [tuple(r) for r in files.read_truth_text(spark, str(path)).orderBy("unit_id").collect()]
    assert got == [(1, 112), (2, 98), (3, 69)]


def test_csv_and_json_lines(spark, sf_dir, tmp_path):
    wine = spark.read.parquet(f"{sf_dir}/wine_samples.parquet")
    files.write_delimited(wine, str(tmp_path / "wine"), sep=";", header=True)
    back = files.read_csv_table(spark, str(tmp_path / "wine"), sep=";", schema=wine.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wine.collect()), key=repr)
    (tmp_path / "rows.json").write_text('{"a": 1, "b": "x"}\n{"a": 2, "b"\n')
    rows = files.read_json_lines(spark, str(tmp_path / "rows.json"), "a bigint, b string").collect()
    assert rows[0].a == 1 and rows[1]._corrupt is not None
