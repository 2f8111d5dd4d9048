"""Streams over the message log: count-triggered retrain orders and online scoring with replies.

Both consume the log in offset order (one file or broker partition order),
keep the first delivery of each request id (the lowest offset of a batch, if
no earlier batch had the id), and carry a small running state between
micro-batches: the number of requests counted so far, and the model version last announced per topic
partition.  That state is written per batch id next to the outputs; a batch
reads the state left by the batch before it, so a replayed batch recomputes
the same rows and overwrites them, and a restart neither restarts the count
nor replies twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.operators import ranking
from freshet.sources import messages as msg
from freshet.sources.state import read_state
from freshet.sources.topics import publish, read_topics


def _state_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> list:
    """Rows of the latest state written by a batch before ``batch_id``."""
    state = read_state(spark, path, f"{schema}, batch bigint")
    if state is None:
        return []
    earlier = state.where(F.col("batch") < batch_id)
    last = earlier.agg(F.max("batch")).first()[0]
    return [] if last is None else earlier.where(F.col("batch") == last).drop("batch").collect()


def _first_deliveries(requests: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The lowest offset of each request id in a micro-batch, without ids that an earlier batch had.

    The batch's new ids are written under ``seen`` for later ones.
    """
    spark = requests.sparkSession
    others = [c for c in requests.columns if c != "request_id"]
    firsts = requests.groupBy("request_id").agg(F.min_by(F.struct(*others), "msg_offset").alias("_r")).select("request_id", "_r.*")
    earlier = read_state(spark, seen, "request_id string, batch bigint")
    if earlier is not None:
        firsts = firsts.join(earlier.where(F.col("batch") < batch_id), "request_id", "left_anti")
    firsts = firsts.cache()
    firsts.select("request_id").write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
    return firsts


def _write_state(spark: SparkSession, rows: list[tuple], schema: str, path: str, batch_id: int) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _new_requests(spark: SparkSession, source: str | None, max_files_per_trigger: int | None,
                  bootstrap_servers: str | None) -> DataFrame:
    return msg.decode(read_topics(spark, source, bootstrap_servers, [msg.REQUEST_TOPIC, msg.CONTROL_TOPIC], max_files_per_trigger))


def count_trigger(spark: SparkSession, source: str | None, out: str, checkpoint: str, every: int = 200,
                  max_files_per_trigger: int | None = None, bootstrap_servers: str | None = None,
                  available_now: bool = True):
    """Emit ``{retrain: true, batch_id}`` after every ``every`` first-delivered valid requests.

    Reads and orders on a broker if ``bootstrap_servers`` is given, and runs until stopped unless ``available_now``.
    """
    decoded = _new_requests(spark, source, max_files_per_trigger, bootstrap_servers)
    requests = decoded.where((F.col("kind") == "request") & F.col("request_id").isNotNull() & F.col("data").isNotNull())
    requests = requests.select("request_id", "msg_offset")

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = _first_deliveries(batch, f"{out}/seen", batch_id)
        before = _state_before(spark, f"{out}/counter", batch_id, "counted bigint")
        counted = before[0]["counted"] if before else 0
        # The micro-batch's new requests, numbered after the running count in offset order.
        numbered = ranking.global_rank(firsts.select("msg_offset"), "msg_offset", "_k").select(
            "msg_offset", (F.lit(counted) + F.col("_k")).alias("n")).cache()
        total = numbered.agg(F.max("n")).first()[0] or counted
        orders = numbered.where(F.col("n") % every == 0).select(
            (F.col("n") / every - 1).cast("bigint").alias("batch_id"), F.col("msg_offset").alias("last_offset"),
            F.lit(every).cast("bigint").alias("requests"))
        orders.write.mode("overwrite").parquet(f"{out}/orders/batch={batch_id}")
        publish(orders.select(F.lit(msg.CONTROL_TOPIC).alias("topic"),
                              F.to_json(F.struct(F.lit(True).alias("retrain"), "batch_id")).alias("value")),
                f"{out}/published/batch={batch_id}", bootstrap_servers)
        _write_state(spark, [(int(total),)], "counted bigint", f"{out}/counter", batch_id)
        numbered.unpersist()
        firsts.unpersist()

    _run(requests, handle, checkpoint, available_now)


def online_scorer(spark: SparkSession, source: str | None, coefficients: DataFrame, default_version: int | None,
                  out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  bootstrap_servers: str | None = None, available_now: bool = True):
    """Score each first-delivered request with the version in force and publish ``{request_id, prediction}``.

    The version in force comes from completion messages with a lower offset in
    the same topic partition, carried across batches; a swap takes effect
    between rows in offset order, exactly as announced.  Each batch loads the
    versions that it needs from ``coefficients``.

    Reads and answers on a broker if ``bootstrap_servers`` is given, and runs
    until stopped unless ``available_now``.
    """
    from freshet.operators import asof
    from freshet.plans.messages import predict_digits, reply_messages

    decoded = _new_requests(spark, source, max_files_per_trigger, bootstrap_servers)
    valid = (F.col("kind") == "request") & F.col("request_id").isNotNull() & F.col("data").isNotNull()
    completed = (F.col("kind") == "completed") & F.col("model_version").isNotNull()
    relevant = decoded.where(valid | completed).select(
        "msg_offset", "topic_partition", "kind", "request_id", "data", "model_version")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = _state_before(spark, f"{out}/versions", batch_id, "topic_partition int, model_version bigint")
        carried = spark.createDataFrame([(r["topic_partition"], -1, r["model_version"]) for r in before],
                                        "topic_partition int, msg_offset bigint, model_version bigint")
        announcements = batch.where(F.col("kind") == "completed").select("topic_partition", "msg_offset", "model_version")
        announcements = announcements.unionByName(carried).cache()
        reqs = _first_deliveries(
            batch.where(F.col("kind") == "request").select("request_id", "msg_offset", "topic_partition", "data"),
            f"{out}/seen", batch_id)
        found = asof.in_force(reqs, announcements, "model_version")
        found = found.withColumn("model_version", F.coalesce("model_version", F.lit(default_version).cast("bigint")))
        # Replies come from the written scores, so the model runs once per batch.
        scored = predict_digits(found, coefficients, f"{out}/scored/batch={batch_id}")
        publish(reply_messages(scored), f"{out}/replies/batch={batch_id}", bootstrap_servers)
        latest = announcements.groupBy("topic_partition").agg(F.max_by("model_version", "msg_offset").alias("model_version"))
        _write_state(spark, [tuple(r) for r in latest.collect()], "topic_partition int, model_version bigint",
                     f"{out}/versions", batch_id)
        for frame in (announcements, reqs, batch):
            frame.unpersist()

    _run(relevant, handle, checkpoint, available_now)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> None:
    """Run to the end of the input, or until stopped."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()
