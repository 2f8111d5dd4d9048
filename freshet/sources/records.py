"""New tabular records arriving as JSON lines, checked against a base table's schema.

Each payload must be one JSON object holding every base column; values must
be readable as the column's type (numbers written as digit strings count),
extra keys are dropped.  Lines that fail are kept aside with a reason, and a
record id already seen (in the base table or an earlier line) is a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.sources.messages import object_keys


def _typed(raw: Column, dtype: T.DataType) -> Column:
    return raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)


def parse_records(lines: DataFrame, schema: T.StructType, payload: str = "payload", key: str = "record_id") -> DataFrame:
    """Every line with ``reason`` (null when accepted) and the schema's columns, typed."""
    keys = object_keys(F.col(payload)).alias("_keys")
    values = F.from_json(F.col(payload), T.MapType(T.StringType(), T.StringType())).alias("_m")
    # The parse runs inside a generator: filters on its output cannot be pushed
    # below it, so the payload is parsed once per line rather than once per check.
    keep = [c for c in lines.columns if c != payload]
    d = lines.select(*keep, F.inline(F.array(F.struct(keys, values))))
    reason = F.when(F.col("_keys").isNull(), F.lit("not one JSON object"))
    for f in schema.fields:
        reason = reason.when(~F.array_contains("_keys", F.lit(f.name)), F.lit(f"missing {f.name}"))
    for f in schema.fields:
        raw = F.col("_m")[f.name]
        reason = reason.when(raw.isNotNull() & _typed(raw, f.dataType).isNull(), F.lit(f"unreadable {f.name}"))
    reason = reason.when(F.col("_m")[key].isNull(), F.lit(f"{key} is null"))
    cols = [_typed(F.col("_m")[f.name], f.dataType).alias(f.name) for f in schema.fields]
    # The checks also run inside a generator, so a filter on ``reason`` stays a
    # single null test instead of a large condition for the optimizer to propagate.
    passthrough = [c for c in keep if c not in schema.fieldNames()]
    return d.select(*passthrough, F.inline(F.array(F.struct(reason.alias("reason"), *cols))))


def accepted_records(lines: DataFrame, base: DataFrame, order: str = "line_no", key: str = "record_id") -> tuple[DataFrame, DataFrame]:
    """(accepted new records, rejected lines with reasons); repeats of a known id are dropped."""
    parsed = parse_records(lines, base.schema, key=key)
    ok = parsed.where(F.col("reason").isNull()).drop("reason")
    first = ok.groupBy(key).agg(F.min_by(F.struct(*ok.columns), order).alias("_r")).select("_r.*")
    fresh = first.join(base.select(key), key, "left_anti")
    rejected = parsed.where(F.col("reason").isNotNull()).select(order, "reason")
    return fresh.select(order, *base.columns), rejected
