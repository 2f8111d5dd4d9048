"""Model registry replay: current stage, description and run of every model version.

The registry is an append-only event log (``register``, ``describe``,
``transition``).  Replaying it one event at a time would be a sequential
scan; instead the states are derived with set operations.  A version moves by
its own ``register`` and ``transition`` events, and to ``Archived`` when
another version enters its stage with ``archive_existing`` before its own next
move.  Those events are found with one ordered window per (model name, stage),
so no pairs of versions are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NAME, VERSION = "model_name", "version"


def distinct_events(events: DataFrame) -> DataFrame:
    """Events that agree in every column but ``event_id`` count once (the lowest id stays)."""
    cols = [c for c in events.columns if c != "event_id"]
    return events.groupBy(*cols).agg(F.min("event_id").alias("event_id"))


def version_stages(events: DataFrame) -> DataFrame:
    """One row per registered (model_name, version): stage, changed_at, description, run_id."""
    ev = distinct_events(events).withColumn("_key", F.struct("event_ts", "event_id"))
    registered = ev.where(F.col("event_type") == "register").groupBy(NAME, VERSION).agg(
        F.min_by("run_id", "_key").alias("run_id"), F.min("_key").alias("_registered")
    )
    ev = ev.join(registered.select(NAME, VERSION), [NAME, VERSION], "left_semi")

    # Each version's own moves, and the next of them
    of_version = Window.partitionBy(NAME, VERSION).orderBy("_key")
    own = ev.where(F.col("event_type").isin("register", "transition")).select(
        NAME, VERSION, "_key", F.when(F.col("event_type") == "register", F.lit("None")).otherwise(F.col("stage")).alias("stage"),
        F.lit(False).alias("_archives"),
    ).withColumn("_next", F.lead("_key").over(of_version))
    archiving = ev.where((F.col("event_type") == "transition") & F.coalesce(F.col("archive_existing"), F.lit(False))).select(
        NAME, "stage", "_key", F.lit(True).alias("_archives"))
    # Latest first, so that the rows before one are later events.  At an equal key the archiving
    # copy of a version's own event comes second and never counts as later for that version.
    later = Window.partitionBy(NAME, "stage").orderBy(F.desc("_key"), "_archives").rowsBetween(Window.unboundedPreceding, -1)
    archived = F.last(F.when(F.col("_archives"), F.col("_key")), ignorenulls=True).over(later)
    moves = own.unionByName(archiving, allowMissingColumns=True).withColumn("_archived", archived).where(~F.col("_archives"))
    out = (F.col("stage") != "Archived") & F.col("_archived").isNotNull() & (
        F.col("_next").isNull() | (F.col("_archived") < F.col("_next")))
    steps = moves.select(NAME, VERSION, F.explode(F.array_compact(F.array(
        F.struct("_key", "stage"),
        F.when(out, F.struct(F.col("_archived").alias("_key"), F.lit("Archived").alias("stage"))),
    ))).alias("_s")).select(NAME, VERSION, "_s.*")
    # A move to the stage that a version already has changes nothing
    before = F.lag(F.struct("stage")).over(of_version)
    changes = steps.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.stage").eqNullSafe(F.col("stage")))
    state = changes.groupBy(NAME, VERSION).agg(
        F.max_by(F.struct("stage", F.col("_key.event_ts").alias("changed_at")), "_key").alias("_s")).select(NAME, VERSION, "_s.*")
    described = ev.where(F.col("event_type") == "describe").groupBy(NAME, VERSION).agg(
        F.max_by("description", "_key").alias("description")
    )
    return (
        state.join(described, [NAME, VERSION], "left")
        .join(registered.select(NAME, VERSION, "run_id"), [NAME, VERSION])
        .select(NAME, VERSION, "stage", "changed_at", "description", "run_id")
    )


def resolve_versions(stages: DataFrame) -> DataFrame:
    """Per model name: the Production version a lookup without a version returns, the newest, and the count."""
    return stages.groupBy(NAME).agg(
        F.max(F.when(F.col("stage") == "Production", F.col(VERSION))).alias("production_version"),
        F.max(VERSION).alias("latest_version"),
        F.count(F.lit(1)).alias("versions"),
    )


def resolve_version(stages: DataFrame, model_name: str, version: int | None = None) -> int:
    """The version a lookup returns: the named one if registered, else the Production one."""
    rows = stages.where(F.col(NAME) == model_name)
    if version is not None:
        if rows.where(F.col(VERSION) == version).limit(1).count() == 0:
            raise LookupError(f"{model_name} has no registered version {version}")
        return version
    found = resolve_versions(rows).first()
    if found is None or found["production_version"] is None:
        raise LookupError(f"{model_name} has no Production version")
    return int(found["production_version"])


def announced_versions(events: DataFrame, model_name: str) -> DataFrame:
    """Versions of one model with a transition to Production, with the first such event."""
    ev = distinct_events(events).where(
        (F.col(NAME) == model_name) & (F.col("event_type") == "transition") & (F.col("stage") == "Production")
    )
    return ev.groupBy(VERSION).agg(F.min(F.struct("event_ts", "event_id")).alias("announced"))
