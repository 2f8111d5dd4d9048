"""Raw text files as typed tables, with every line accounted for.

Each reader returns (table, rejected): what doesn't parse is set aside with
its file, the number of its line in the file, and its text.  Large files are
read in blocks by many tasks, also CSV files whose quoted values have line
breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.functions.telemetry import READING_COLUMNS, parse_reading_line

#: Stands for a null while a CSV record is parsed, so that a quoted empty text stays a text.
_NULL = "\u0000null\u0000"
_PLACE = ["file", "line", "value"]


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """value, file, block, line (from 1 in its file) and row (from 1 over all files by name).

    Ids rise line by line within a block of a file, so only the blocks, one row each, are put in order.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"))
    blocks = raw.groupBy("file", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))

    def before(order: Window) -> Column:
        return F.coalesce(F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    starts = blocks.select("file", "block", "_first", before(Window.partitionBy("file").orderBy("block")).alias("_in_file"),
                           before(Window.orderBy("file", "block")).alias("_overall"))
    nth = F.col("_id") - F.col("_first") + 1
    # One row for each block: sent to the lines, which then stay where they are read.
    return raw.join(F.broadcast(starts), ["file", "block"]).select(
        "value", "file", "block", (F.col("_in_file") + nth).alias("line"), (F.col("_overall") + nth).alias("row"))


def _split(parsed: DataFrame, bad: Column, columns: list[Column]) -> tuple[DataFrame, DataFrame]:
    return parsed.where(~bad).select(*columns), parsed.where(bad).select(*_PLACE)


def read_readings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Telemetry without a header: 26 fields with one space between them, an empty field for a null, spaces at the end."""
    fields = F.split("value", " ")
    # Up to two spaces may follow the last field.
    size = F.size(fields).between(len(READING_COLUMNS), len(READING_COLUMNS) + 2)
    ends = F.forall(F.slice(fields, len(READING_COLUMNS) + 1, 2), lambda x: x == "")
    numbers = F.forall(F.slice(fields, 3, len(READING_COLUMNS) - 2), lambda x: (x == "") | x.try_cast("double").isNotNull())
    ids = F.forall(F.slice(fields, 1, 2), lambda x: x.try_cast("bigint").isNotNull())
    lines = numbered_lines(spark, path).withColumn("_bad", ~(size & ends & numbers & ids))
    # Missing fields of a rejected line must not be looked up.
    return _split(lines, F.col("_bad"), parse_reading_line(F.when(~F.col("_bad"), F.col("value"))))


def read_truth(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """One count of cycles left a line; the unit is the line's number."""
    text = F.nullif(F.trim("value"), F.lit(""))
    more = text.try_cast("bigint")
    return _split(numbered_lines(spark, path), text.isNotNull() & more.isNull(), [F.col("row").alias("unit_id"), more.alias("more")])


def read_json_table(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """One JSON object a line; a key that is missing gives a null."""
    parsed = numbered_lines(spark, path).where(F.trim("value") != "").withColumn(
        "_r", F.from_json("value", f"{schema}, _bad string", {"columnNameOfCorruptRecord": "_bad"}))
    names = T._parse_datatype_string(schema).names
    return _split(parsed, F.col("_r").isNull() | F.col("_r._bad").isNotNull(), [F.col(f"_r.{c}").alias(c) for c in names])


def csv_records(lines: DataFrame, max_lines: int) -> DataFrame:
    """Lines joined to records where a quoted value has line breaks; ``unclosed`` marks lines of a quote that doesn't end.

    A line with an odd number of quotes opens such a value or closes it.  Those are counted
    by block, so no task reads a whole file.  An open quote may go on for ``max_lines`` lines.
    """
    d = lines.withColumn("_odd", F.length(F.regexp_replace("value", '[^"]', "")) % 2)
    totals = d.groupBy("file", "block").agg(F.sum("_odd").alias("_t"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", "block", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("file", "block").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    d = d.join(F.broadcast(totals), ["file", "block"]).withColumn("_before", F.col("_before") + F.coalesce(F.sum("_odd").over(within), F.lit(0)))
    d = d.withColumn("_quote", F.floor(F.col("_before") / 2))
    broken = (F.col("_odd") == 1) | (F.col("_before") % 2 == 1)
    whole = d.where(~broken).select(*_PLACE, F.lit(False).alias("unclosed"))
    parts = d.where(broken)
    spans = parts.groupBy("file", "_quote").agg((F.count(F.lit(1)).alias("_n")), F.sum("_odd").alias("_ends"))
    parts = parts.join(spans.select("file", "_quote", ((F.col("_n") > max_lines) | (F.col("_ends") < 2)).alias("unclosed")), ["file", "_quote"])
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line", "value"))), lambda x: x["value"]), "\n")
    joined = parts.where("not unclosed").groupBy("file", "_quote").agg(F.min("line").alias("line"), text.alias("value"))
    return whole.unionByName(joined.select(*_PLACE, F.lit(False).alias("unclosed"))).unionByName(
        parts.where("unclosed").select(*_PLACE, "unclosed"))


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",", max_lines: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """A CSV table whose header names the columns of ``schema`` in any order.

    An empty field is null and a quoted empty one an empty text; a quote within quotes is doubled.
    """
    lines = numbered_lines(spark, path)
    header = lines.where("line = 1").select("value").first()
    fields = {f.name: f for f in T._parse_datatype_string(schema).fields}
    order = [name.strip('"') for name in header["value"].rstrip("\r").split(sep)] if header else list(fields)
    if sorted(order) != sorted(fields):
        raise ValueError(f"{path} has the columns {order}, not {list(fields)}")
    typed = ", ".join(f"`{name}` {fields[name].dataType.simpleString()}" for name in order)
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": _NULL, "emptyValue": "", "multiLine": "true", "lineSep": "\n",
               "columnNameOfCorruptRecord": "_bad"}
    records = csv_records(lines, max_lines).where("line > 1 and value != ''")
    parsed = records.withColumn("_r", F.from_csv("value", f"{typed}, _bad string", options))
    return _split(parsed, F.col("unclosed") | F.col("_r._bad").isNotNull(), [F.col(f"_r.{c}").alias(c) for c in fields])
