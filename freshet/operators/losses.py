"""Readings lost or repeated on their way from a rig."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR = 3600


def burst_losses(readings: DataFrame, bursts: DataFrame) -> DataFrame:
    """One row a burst and unit: its first and last cycle, and how many between them came, failed to come or came again.

    Takes ``source``, ``arrival_ts``, ``unit_id`` and ``cycle``, and the ``source``, ``session_start`` and ``last_arrival``
    of each burst.  Both meet by source and hour, so that a source's readings aren't compared with all of its bursts.
    """
    hours = F.sequence(F.floor(F.unix_seconds("session_start") / HOUR), F.floor(F.unix_seconds("last_arrival") / HOUR))
    spread = bursts.select("source", "session_start", "last_arrival", F.explode(hours).alias("_hour"))
    timed = readings.withColumn("_hour", F.floor(F.unix_seconds("arrival_ts") / HOUR))
    held = timed.join(spread, ["source", "_hour"]).where(F.col("arrival_ts").between(F.col("session_start"), F.col("last_arrival")))
    cycles = held.groupBy("source", "session_start", "unit_id", "cycle").agg(F.count(F.lit(1)).alias("_n"))
    units = cycles.groupBy("source", "session_start", "unit_id").agg(
        F.min("cycle").alias("first_cycle"), F.max("cycle").alias("last_cycle"), F.count(F.lit(1)).alias("received"),
        F.sum(F.col("_n") - 1).alias("repeated"))
    lost = F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("received")
    return units.select("source", "session_start", "unit_id", "first_cycle", "last_cycle", "received", lost.alias("lost"), "repeated",
                        (lost / (F.col("received") + lost)).alias("loss_rate"))
