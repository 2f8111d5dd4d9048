"""Registry jobs: replay the model registry log into current stages and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freshet.operators import registry
from freshet.sources.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_events")


def model_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered model version with its current stage, last stage change, description and run."""
    return registry.version_stages(_events(spark, data_dir))


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model name: the Production version a lookup without a version returns, and the newest."""
    return registry.resolve_versions(registry.version_stages(_events(spark, data_dir)))


_STAGES_SQL = """
WITH ev AS (SELECT model_name, version, event_type, stage, archive_existing, description, run_id, event_ts,
                   min(event_id) AS event_id
            FROM registry_events GROUP BY ALL),
reg AS (SELECT model_name, version, run_id FROM (
          SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts, event_id) AS k
          FROM ev WHERE event_type = 'register') WHERE k = 1),
own AS (SELECT e.model_name, e.version, CASE WHEN e.event_type = 'register' THEN 'None' ELSE e.stage END AS stage,
               {'t': e.event_ts, 'i': e.event_id} AS k,
               lead({'t': e.event_ts, 'i': e.event_id}) OVER (
                 PARTITION BY e.model_name, e.version ORDER BY e.event_ts, e.event_id) AS following
        FROM ev e JOIN reg USING (model_name, version) WHERE e.event_type IN ('register', 'transition')),
arch AS (SELECT e.model_name, e.stage, {'t': e.event_ts, 'i': e.event_id} AS k
         FROM ev e JOIN reg USING (model_name, version) WHERE e.event_type = 'transition' AND e.archive_existing),
steps AS (SELECT model_name, version, stage, k FROM own
          UNION ALL
          SELECT o.model_name, o.version, 'Archived', min(a.k)
          FROM own o JOIN arch a ON a.model_name = o.model_name AND a.stage = o.stage AND a.k > o.k
                                    AND (o.following IS NULL OR a.k < o.following)
          WHERE o.stage <> 'Archived' GROUP BY o.model_name, o.version, o.k),
moved AS (SELECT *, lag({'s': stage}) OVER (PARTITION BY model_name, version ORDER BY k) AS before FROM steps),
changed AS (SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY k DESC) AS back
            FROM moved WHERE before IS NULL OR before.s IS DISTINCT FROM stage),
descr AS (SELECT model_name, version, description FROM (
            SELECT *, row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts DESC, event_id DESC) AS k
            FROM ev WHERE event_type = 'describe') WHERE k = 1),
stages AS (
  SELECT c.model_name, c.version, c.stage, c.k.t AS changed_at, d.description, r.run_id
  FROM changed c JOIN reg r USING (model_name, version) LEFT JOIN descr d USING (model_name, version) WHERE c.back = 1)"""

MODEL_STAGES_SQL = _STAGES_SQL + "\nSELECT * FROM stages\n"

RESOLVE_MODEL_SQL = _STAGES_SQL + """
SELECT model_name, max(version) FILTER (WHERE stage = 'Production') AS production_version,
       max(version) AS latest_version, count(*) AS versions
FROM stages GROUP BY model_name
"""
