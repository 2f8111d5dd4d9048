"""As-of lookup of the value in force at each row of an ordered log.

Announcements (a model version at an offset) are few next to the rows that
need them, but both grow with the log, so neither side is collected.  Each
announcement becomes an interval up to the next one; intervals and rows are
cut into offset ranges of fixed width and equi-joined on (partition, range),
with the interval bounds as a join condition.  A row meets only the
intervals overlapping its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 1 << 20


def in_force(rows: DataFrame, announcements: DataFrame, value: str, partition: str = "topic_partition",
             order: str = "msg_offset", width: int = RANGE_WIDTH) -> DataFrame:
    """Add ``value`` and ``announced_at`` from the latest announcement with a lower ``order``
    in the same ``partition``; both null before the first one."""
    nxt = Window.partitionBy(partition).orderBy(order)
    intervals = announcements.select(
        F.col(partition).alias("_part"), F.col(order).alias("_start"),
        F.lead(order).over(nxt).alias("_end"), F.col(value).alias("_value"),
    )
    top = rows.agg(F.max(order)).first()[0]
    if top is None:
        return rows.withColumn(value, F.lit(None).cast("bigint")).withColumn("announced_at", F.lit(None).cast("bigint"))
    last = F.coalesce(F.col("_end"), F.lit(top + 1))
    spans = intervals.where(F.col("_start") < F.lit(top)).withColumn(
        "_range", F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor(last / width)))
    )
    keyed = rows.withColumn("_range", F.floor(F.col(order) / width))
    cond = (
        (keyed[partition] == spans["_part"]) & (keyed["_range"] == spans["_range"])
        & (keyed[order] > spans["_start"]) & (spans["_end"].isNull() | (keyed[order] < spans["_end"]))
    )
    joined = keyed.join(spans, cond, "left")
    return joined.select(*rows.columns, F.col("_value").alias(value), F.col("_start").alias("announced_at"))
