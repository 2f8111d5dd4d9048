"""Run history and model versions kept as append-only Parquet tables.

``runs`` holds one row per run (experiment, parameters, metrics) and
``curves`` one row per (run, key, step) of a loss curve; all jobs share them.
``model_events`` mirrors a registry log (register, describe, transition), so
jobs that follow such a log also follow it.  Model artifacts are
saved with MLlib's writers under ``models/<name>/<version>``.  A version is
written (model first, then its events) under a key such as the trigger that
produced it, so a replayed trigger finds its version instead of adding one.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshet.session import checkpoint_root
from freshet.sources.state import read_state

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
])
CURVE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("archive_existing", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("trigger_key", T.StringType()),
])


class Tracker:
    """Model versions under a root folder, and the runs and loss curves of all jobs.

    Runs go to ``history``, by default one folder under the session's
    checkpoint root; each is a folder of its own, so jobs can log side by side.
    """

    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = (history or f"{checkpoint_root(spark)}/freshet/run_log").rstrip("/")

    def _read(self, path: str, schema: T.StructType, nested: bool = False) -> DataFrame:
        found = read_state(self.spark, path, schema, nested)
        return self.spark.createDataFrame([], schema) if found is None else found

    def log_run(self, experiment: str, params: dict, metrics: dict, curves: dict[str, list[float]] | None = None) -> str:
        run_id = uuid.uuid4().hex
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (run_id, experiment, now, {k: str(v) for k, v in params.items()},
               {k: float(v) for k, v in metrics.items() if v is not None})
        self.spark.createDataFrame([row], RUN_SCHEMA).write.parquet(f"{self.log}/runs/{run_id}")
        points = [(run_id, k, i + 1, float(v)) for k, values in (curves or {}).items() for i, v in enumerate(values)]
        if points:
            self.spark.createDataFrame(points, CURVE_SCHEMA).write.parquet(f"{self.log}/curves/{run_id}")
        return run_id

    def runs(self) -> DataFrame:
        return self._read(f"{self.log}/runs", RUN_SCHEMA, nested=True)

    def curves(self) -> DataFrame:
        return self._read(f"{self.log}/curves", CURVE_SCHEMA, nested=True)

    def history(self) -> DataFrame:
        """All parameters, metrics and loss curves as one long table.

        ``kind`` is param, metric or curve; a parameter's ``text`` is as logged, and
        its ``value`` is null unless it is a number.
        """
        runs = self.runs()
        no_step, no_text = F.lit(None).cast("bigint").alias("step"), F.lit(None).cast("string").alias("text")
        params = runs.select("experiment", "run_id", F.lit("param").alias("kind"), F.explode("params").alias("key", "text"))
        params = params.select("experiment", "run_id", "kind", "key", no_step, F.col("text").try_cast("double").alias("value"), "text")
        scores = runs.select("experiment", "run_id", F.lit("metric").alias("kind"), F.explode("metrics").alias("key", "value"))
        scores = scores.select("experiment", "run_id", "kind", "key", no_step, "value", no_text)
        curves = self.curves().join(runs.select("run_id", "experiment"), "run_id").select(
            "experiment", "run_id", F.lit("curve").alias("kind"), "key", "step", "value", no_text)
        return params.unionByName(scores).unionByName(curves)

    @property
    def events_path(self) -> str:
        return f"{self.root}/model_events"

    def events(self) -> DataFrame:
        return self._read(self.events_path, EVENT_SCHEMA).select(EVENT_SCHEMA.names)

    def model_path(self, name: str, version: int) -> str:
        return f"{self.root}/models/{name}/{version}"

    def load(self, name: str, version: int):
        """The model registered as ``version`` of ``name``."""
        return DefaultParamsReader.loadParamsInstance(f"{self.model_path(name, version)}/model", self.spark)

    def version_for(self, name: str, trigger_key: str) -> int | None:
        row = self.events().where((F.col("model_name") == name) & (F.col("trigger_key") == trigger_key)).agg(F.max("version")).first()
        return None if row is None or row[0] is None else int(row[0])

    def _claim(self, name: str) -> int:
        """The next free version number of ``name``, taken by making a file that only one job can make."""
        jvm = self.spark._jvm
        latest = self.events().where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        version = int(latest or 0) + 1
        while True:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/claims/{name}/{version}")
            try:
                if path.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(path):
                    return version
            except Py4JJavaError as error:  # another job made it just now
                if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                    raise
            version += 1

    def register(self, name: str, model, description: str, run_id: str | None = None, trigger_key: str | None = None,
                 promote: bool = True, extra: dict[str, DataFrame] | None = None) -> int:
        """Save ``model`` as the next version of ``name`` and make it Production (archiving the previous).

        With a ``trigger_key`` already registered, returns that version and writes nothing.
        Jobs that register at the same time get different numbers; that of a job
        which stops before it has written its events stays unused.
        """
        if trigger_key is not None:
            known = self.version_for(name, trigger_key)
            if known is not None:
                return known
        version = self._claim(name)
        path = self.model_path(name, version)
        if model is not None:
            model.write().overwrite().save(f"{path}/model")
        for key, frame in (extra or {}).items():
            frame.write.mode("overwrite").parquet(f"{path}/{key}")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        base = int(now.timestamp() * 1_000_000) * 10
        rows = [(base, name, version, "register", None, None, None, run_id, now, trigger_key),
                (base + 1, name, version, "describe", None, None, description, run_id, now, trigger_key)]
        if promote:
            rows.append((base + 2, name, version, "transition", "Production", True, None, run_id,
                         now + dt.timedelta(microseconds=1), trigger_key))
        self.spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.parquet(f"{self.events_path}/claim={name}-{version}")
        return version


def shared_tracker(spark: SparkSession) -> Tracker:
    """The registry that training jobs share: version numbers go on from one run to the next."""
    return Tracker(spark, f"{checkpoint_root(spark)}/freshet/registry")


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True, default=str)
