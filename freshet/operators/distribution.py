"""How far apart two distributions are, without sorting a whole column in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.session import run_folder


def distribution_distance(history: DataFrame, new: DataFrame, by: str) -> DataFrame:
    """The largest gap between the shares of values up to any number, of all history and of each new group.

    ``history`` has ``feature`` and ``value``, ``new`` also the group ``by``;
    null and NaN values are ignored.  Returns ``by``, ``feature``,
    ``history_values``, ``new_values`` and ``distance`` for each group and
    feature with a new value: 0 for equal distributions, 1 for those that don't
    overlap, null if there is no history.

    Equal values are counted together first.  The counts are cut into ranges of
    values and added up within a range; what lies below a range comes from a table
    with one row for each of them.  The gap is widest at a new value or just below one.
    """
    spark = history.sparkSession
    group = new.schema[by].dataType
    old = history.select(F.lit(None).cast(group).alias("group"), "feature", "value", F.lit(1).alias("old"), F.lit(0).alias("new"))
    both = old.union(new.select(F.col(by).alias("group"), "feature", "value", F.lit(0), F.lit(1)))
    counts = both.where("value is not null and not isnan(value)").groupBy("group", "feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    path = f"{run_folder(spark, 'distributions')}/counts"  # ranges are drawn by sampling, so they are written down once
    counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    def below(keys: list[str], column: str) -> DataFrame:
        """For each range, how many values lie in earlier ones, and how many there are in all."""
        totals = counts.groupBy(*keys, "range").agg(F.sum(column).alias("n"))
        every = Window.partitionBy(*keys)
        earlier = every.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        return totals.select(*keys, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{column}_below"),
                             F.sum("n").over(every).alias(f"{column}_values"))

    upto = Window.partitionBy("feature", "range").orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("feature", "range", "value")
    mine = Window.partitionBy("feature", "range", "group").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"old_at": F.sum("old").over(same), "old_upto": F.sum("old").over(upto)}).where("new > 0")
    ranked = ranked.withColumn("new_upto", F.sum("new").over(mine))
    ranked = ranked.join(below(["feature"], "old"), ["feature", "range"]).join(
        below(["group", "feature"], "new").where("new_values > 0"), ["group", "feature", "range"])

    def gap(less_old, less_new):
        shares = ((F.col("old_below") + F.col("old_upto") - less_old) / F.nullif("old_values", F.lit(0)),
                  (F.col("new_below") + F.col("new_upto") - less_new) / F.col("new_values"))
        return F.abs(shares[0] - shares[1])

    widest = F.greatest(gap(F.lit(0), F.lit(0)), gap(F.col("old_at"), F.col("new")))
    return ranked.groupBy(F.col("group").alias(by), "feature").agg(
        F.max("old_values").alias("history_values"), F.max("new_values").alias("new_values"), F.max(widest).alias("distance"))
