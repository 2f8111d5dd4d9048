"""Tables that a job leaves for its next run or batch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_state(spark: SparkSession, path: str, schema: StructType | str, nested: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path yet.

    Any other failure is raised: a state that can't be read must stop the job,
    not restart it from nothing.  Spark looks the path up, so it may be in any
    store that the cluster reads.  With ``nested`` the table is made of folders,
    one for each write.
    """
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
