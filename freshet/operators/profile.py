"""What each column of a table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _kind(dtype: T.DataType) -> str:
    """The type that a column's values are compared in; numbers aren't written out as texts for it."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "double"
    return "bigint" if isinstance(dtype, T.IntegralType) else "string"


def column_profile(df: DataFrame) -> DataFrame:
    """column_name, rows, nulls, distinct_values and total, the sum of a column's numbers or of its texts' lengths.

    Equal values are counted together before they are told apart, so a value
    that fills most of a column costs no more than any other.
    """
    kinds = [_kind(field.dataType) for field in df.schema.fields]
    keys = sorted(set(kinds))
    cells = []
    for nth, (field, kind) in enumerate(zip(df.schema.fields, kinds)):
        value = F.col(field.name)
        number = F.length(value) if isinstance(field.dataType, T.StringType) else value
        if kind == "double":
            value = value + F.lit(0.0)  # makes -0 a 0
        cells.append(F.struct(F.lit(nth).alias("nth"), *[(value if k == kind else F.lit(None)).cast(k).alias(k) for k in keys],
                              number.cast("double").alias("number")))
    values = df.select(F.inline(F.array(*cells))).groupBy("nth", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("total"))
    known = F.coalesce(*[F.when(F.col(k).isNotNull(), 1) for k in keys])
    found = values.groupBy("nth").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known.isNull(), F.col("n"))).alias("nulls"),
        F.count(known).alias("distinct_values"), F.sum("total").alias("total"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "nth int, column_name string")
    return names.join(found, "nth", "left").drop("nth").fillna(0, ["rows", "nulls", "distinct_values"])
