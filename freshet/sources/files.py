"""Text file formats: headerless telemetry lines, truth files, CSV tables, JSON lines, delimited output.

Telemetry text is read as lines and parsed with the same tokenizer as the
line feed, so dirty lines (tabs, doubled or trailing spaces, ``nan``) are
quarantined instead of failing the read.  A truth file gives one value per
line; its unit is the line number, which ``zipWithIndex`` assigns across
partitions in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.functions.telemetry import READING_COLUMNS, format_reading, line_problem, line_tokens, reading_values


def read_telemetry_text(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(readings, rejected lines with a reason) from headerless space-separated telemetry files."""
    lines = spark.read.text(path).withColumn("_t", line_tokens(F.col("value")))
    lines = lines.withColumn("reason", line_problem(F.col("_t")))
    readings = lines.where(F.col("reason").isNull()).select(
        *[v.alias(n) for v, n in zip(reading_values(F.col("_t")), READING_COLUMNS)])
    return readings, lines.where(F.col("reason").isNotNull()).select("value", "reason")


def read_truth_text(spark: SparkSession, path: str) -> DataFrame:
    """``unit_id`` (line number from 1) and ``more`` from a file holding one count per line."""
    raw = spark.read.text(path)
    numbered = raw.rdd.zipWithIndex().map(lambda pair: (pair[1] + 1, pair[0][0]))
    df = spark.createDataFrame(numbered, "unit_id bigint, value string")
    first = F.split(F.trim(F.col("value")), r"\s+")[0]
    return df.select("unit_id", first.try_cast("bigint").alias("more"))


def read_csv_table(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV table with a header; types from ``schema`` when given, else inferred once."""
    reader = spark.read.option("header", True).option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """One JSON object per line with an explicit schema; unparsable lines land in ``_corrupt``."""
    s = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    s = T.StructType(list(s.fields) + [T.StructField("_corrupt", T.StringType())])
    return spark.read.schema(s).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt").json(path)


def write_readings_text(readings: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one space-separated line per reading (a null is an empty field)."""
    from freshet.functions.telemetry import FEATURES

    line = format_reading(F.col("unit_id"), F.col("cycle"), [F.col(f) for f in FEATURES])
    readings.select(line.alias("value")).write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = " ", header: bool = False) -> None:
    """Overwrite ``path`` with the table as delimited text."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)
