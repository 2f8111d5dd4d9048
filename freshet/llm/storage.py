"""Intermediate tables kept in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from freshet.session import run_folder

#: Encoded bytes that a task gathers before it writes them, and that a reader takes at once.
ROW_GROUP_BYTES = 16 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The plan that made it ends here: later steps read the files, on any executor.
    A row may hold megabytes, so sizes are looked at after each row: by default Parquet
    gathers a hundred rows first, and a task's memory would grow with its input.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    sizes = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size.row.check.min": 1}
    df.write.options(**sizes).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
