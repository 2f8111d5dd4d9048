"""JSON message log: decode payloads into typed columns and tell message kinds apart.

A message's kind is told by its topic and by which keys it has; a key counts
as present even when its value is null, so presence comes from the object's
key list, not from null checks.  Values are typed where they have the right
JSON type and null otherwise (field-level partial results).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUEST_TOPIC = "digit_app"
CONTROL_TOPIC = "digit_train"
PIXELS = 784

PAYLOAD_SCHEMA = (
    "request_id string, data array<double>, label int, prediction double, "
    "retrain boolean, batch_id bigint, training_completed boolean, model_version bigint"
)


def object_keys(value: Column) -> Column:
    """Keys of a text that is one JSON object; null for anything else, also if something follows the object."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.when(alone, F.json_object_keys(value))


def has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def decode(messages: DataFrame, value: str = "value", topic: str = "topic") -> DataFrame:
    """Add ``kind``, ``corrupt`` and typed payload fields to every message.

    kind: ``request`` (request_id and data, no prediction key), ``reply``
    (request_id and prediction), ``retrain`` (retrain = true), ``completed``
    (training_completed = true), else ``other``; a value that is not one JSON
    object is ``other`` and ``corrupt``.
    """
    keys = object_keys(F.col(value))
    p = F.from_json(F.col(value), PAYLOAD_SCHEMA)
    t = F.col(topic)
    d = messages.withColumn("_keys", keys).withColumn("_p", p)
    k = F.col("_keys")
    kind = (
        F.when(k.isNull(), F.lit("other"))
        .when((t == REQUEST_TOPIC) & has_key(k, "request_id") & has_key(k, "data") & ~has_key(k, "prediction"), F.lit("request"))
        .when((t == REQUEST_TOPIC) & has_key(k, "request_id") & has_key(k, "prediction"), F.lit("reply"))
        .when((t == CONTROL_TOPIC) & F.coalesce(F.col("_p.retrain"), F.lit(False)), F.lit("retrain"))
        .when((t == CONTROL_TOPIC) & F.coalesce(F.col("_p.training_completed"), F.lit(False)), F.lit("completed"))
        .otherwise(F.lit("other"))
    )
    data = F.col("_p.data")
    return d.select(
        *messages.columns,
        kind.alias("kind"),
        k.isNull().alias("corrupt"),
        F.when(F.col(value).rlike(r'"request_id"\s*:\s*"'), F.col("_p.request_id")).alias("request_id"),
        F.col("_p.label").alias("label"),
        F.json_array_length(F.get_json_object(F.col(value), "$.data")).alias("n_values"),
        F.col("_p.prediction").alias("prediction"),
        F.col("_p.batch_id").alias("batch_id"),
        F.col("_p.model_version").alias("model_version"),
        F.when((F.size(data) == PIXELS) & F.forall(data, lambda x: x.isNotNull()), data).alias("data"),
    )


def valid_requests(decoded: DataFrame, data: bool = True) -> DataFrame:
    """Requests with an id and 784 numbers; the lowest offset of each request_id counts.

    Returns request_id, msg_offset, topic_partition, label and, if asked for, data:
    jobs that only count or match requests don't shuffle their pixels.
    """
    columns = ["msg_offset", "topic_partition", "label"] + ["data"] * data
    reqs = decoded.where((F.col("kind") == "request") & F.col("request_id").isNotNull() & F.col("data").isNotNull())
    first = reqs.groupBy("request_id").agg(
        F.min_by(F.struct(*columns), "msg_offset").alias("_r")
    )
    return first.select("request_id", "_r.*")


def replies(decoded: DataFrame) -> DataFrame:
    """The matching reply per request_id: the lowest offset with a non-null prediction."""
    r = decoded.where((F.col("kind") == "reply") & F.col("prediction").isNotNull() & F.col("request_id").isNotNull())
    best = r.groupBy("request_id").agg(F.min_by(F.struct("msg_offset", "prediction"), "msg_offset").alias("_r"))
    return best.select("request_id", F.col("_r.msg_offset").alias("reply_offset"), F.col("_r.prediction").alias("prediction"))


def completions(decoded: DataFrame) -> DataFrame:
    """Announcements of a new model version: training_completed true with a model_version."""
    return decoded.where((F.col("kind") == "completed") & F.col("model_version").isNotNull()).select(
        "topic_partition", "msg_offset", "model_version"
    )


def retrain_orders(decoded: DataFrame) -> DataFrame:
    """Retrain orders with a batch id; the lowest offset per batch_id counts."""
    o = decoded.where((F.col("kind") == "retrain") & F.col("batch_id").isNotNull())
    return o.groupBy("batch_id").agg(F.min("msg_offset").alias("order_offset"))
