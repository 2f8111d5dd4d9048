"""Intermediate tables: the same rows come back, and long rows don't pile up in memory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from freshet.llm.storage import ROW_GROUP_BYTES, stored


def test_long_rows_are_written_a_few_at_a_time(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(250_000)), lambda k: F.xxhash64("id", k))
    kept = stored(spark.range(0, 40, 1, 1).select("id", numbers.alias("numbers")), "long-rows")
    files = [pq.ParquetFile(Path(unquote(urlparse(f).path))).metadata for f in kept.inputFiles()]
    sizes = [f.row_group(k).total_byte_size for f in files for k in range(f.num_row_groups)]
    assert max(sizes) < 2 * ROW_GROUP_BYTES
    assert kept.agg(F.count("*"), F.sum(F.size("numbers"))).first() == (40, 40 * 250_000)
