"""Evaluate each model version when it is promoted, reading the registry log as a stream.

Every micro-batch picks the versions of one model with a transition to
Production, drops those already in the evaluation log, evaluates the rest
together (the announced version, not whatever is Production by then) and
writes their rows into the log partitioned by version.  A replayed batch
finds its versions in the log, or rewrites the same partitions, so a restart
evaluates no version twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.sources.state import read_state
from freshet.streaming.ingest import stream_source

REGISTRY_SCHEMA = ("event_id bigint, model_name string, version bigint, event_type string, stage string, "
                   "archive_existing boolean, description string, run_id string, event_ts timestamp")


def _logged_versions(spark: SparkSession, log: str) -> set[int]:
    logged = read_state(spark, log, "version bigint")
    return set() if logged is None else {int(r[0]) for r in logged.distinct().collect()}


def evaluate_on_promotion(spark: SparkSession, registry: str, model_name: str,
                          evaluate: Callable[[list[int]], DataFrame], log: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    reader = spark.readStream.schema(REGISTRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = stream_source(reader, registry)

    def handle(batch: DataFrame, batch_id: int) -> None:
        promoted = batch.where((F.col("model_name") == model_name) & (F.col("event_type") == "transition")
                               & (F.col("stage") == "Production")).select("version").distinct()
        versions = sorted({int(r[0]) for r in promoted.collect()} - _logged_versions(spark, log))
        if not versions:
            return
        rows = evaluate(versions)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version")
         .parquet(log))

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
