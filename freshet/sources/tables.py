"""Loading the Parquet tables a job reads, pruned to the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; selecting columns lets the scan prune the rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
