"""Judging URLs by host and path rules with a sort-merge range join.

A rule stands for all keys that start with its own, a key being the host's
labels from the top one down and then the path: an interval.  Intervals either
nest or lie apart.  Rules' starts and ends and the URLs' keys are sorted
together and swept once; the rule opened last at the current depth is the
innermost one that covers a URL.  The order is cut into ranges for many tasks;
what is open where a range begins comes from a table with a few rows a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.storage import stored


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """A URL's host (A to Z lower-cased) and path; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _key(labels: Column, path: Column) -> Column:
    """Labels in reverse, an end mark and the path, as bytes."""
    return F.encode(F.concat(F.array_join(F.reverse(labels), "."), F.lit("\x00"), path), "UTF-8")


def apply_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``urls``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule holds for its host and
    all hosts under it if the URL's path starts with the rule's.  The longest host
    wins, then the longest path; of two verdicts for one rule the larger by name.
    Where no rule holds, ``rule`` is null and the verdict is ``default``.  Null URLs
    have an empty host and path.
    """
    rules = rules.dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("labels", F.split("host", r"\."))
    deepest = rules.agg(F.max(F.size("labels"))).first()[0] or 0
    host, path = host_and_path(url)
    base = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    targets = base.select("host", "path").distinct().withColumn("labels", F.split("host", r"\."))
    # a rule names a host or one above it, so each URL is looked up once for each of these
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(deepest, 1))))
    points = targets.select("host", "path", "labels", F.explode(depths).alias("n")).select(
        _key(F.slice("labels", -F.col("n"), F.col("n")), F.col("path")).alias("key"), F.lit(1).alias("turn"),
        F.lit(0).alias("change"), F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"), "host", "path", "n",
    )
    start = _key(F.col("labels"), F.col("path"))
    nothing = [F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), F.lit(None).cast("int").alias("n")]
    opened = F.struct(F.concat("host", "path").alias("rule"), "verdict").alias("opened")
    starts = rules.select(start.alias("key"), F.lit(0).alias("turn"), F.lit(1).alias("change"), opened, *nothing)
    ends = rules.select(F.concat(start, F.unhex(F.lit("FF"))).alias("key"), F.lit(0).alias("turn"), F.lit(-1).alias("change"),
                        F.lit(None).cast("struct<rule:string,verdict:string>").alias("opened"), *nothing)
    events = points.union(starts).union(ends).repartitionByRange("key", "turn", "host", "path")
    events = stored(events.withColumn("range", F.spark_partition_id()), "url-events")

    sweep = Window.partitionBy("range").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("range").agg(F.sum("change").alias("c")).select(
        "range", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("before")
    )
    swept = events.withColumn("depth", F.sum("change").over(sweep)).join(before, "range").withColumn(
        "depth", F.col("depth") + F.col("before")
    )
    # an end leaves the depth it returns to as it was, so only starts set what is open at a depth
    level = Window.partitionBy("range", "depth").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = swept.withColumn("inner", F.last("opened", ignorenulls=True).over(level))
    last = swept.where("opened is not null").groupBy("range", "depth").agg(F.max_by("opened", "key").alias("opened"))
    asked = swept.where("turn = 1 and depth > 0").select("range", "depth")
    ranges = asked.union(last.select("range", "depth")).distinct()
    carried = Window.partitionBy("depth").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    outer = ranges.join(last, ["range", "depth"], "left").select(
        "range", "depth", F.last("opened", ignorenulls=True).over(carried).alias("outer")
    )
    found = swept.where("turn = 1 and depth > 0").join(outer, ["range", "depth"], "left").select(
        "host", "path", "n", F.coalesce("inner", "outer").alias("opened")
    )
    chosen = found.groupBy("host", "path").agg(F.max_by("opened", "n").alias("opened"))
    out = base.join(chosen, ["host", "path"], "left")
    return out.select(*base.columns, F.col("opened.rule").alias("rule"),
                      F.coalesce("opened.verdict", F.lit(default)).alias("verdict"))
