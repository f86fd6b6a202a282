"""Jobs that keep lead activity current as the event log arrives.

Each returns the table once the log has been consumed. State and progress live
below the session's shared checkpoint folder, so reruns with the same ``run_id``
resume instead of recounting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.plans.event_queries import HISTORY_SQL_PRELUDE
from pitlane.session import job_dir
from pitlane.sources import loader
from pitlane.sources.tables import TEST_LEADS_SCHEMA, TRAIN_LEADS_SCHEMA
from pitlane.streaming import activity


def feature_store_upsert(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Lead-keyed activity table, put together from what arrived on each day."""
    return activity.upsert_activity(spark, data_dir, run_id)


def latest_score_merge(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One current score per (lead, model): the latest logged row of each pair."""
    return activity.merge_latest_scores(spark, data_dir, run_id)


def streaming_lead_activity(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Per-lead count, recency and decayed activity kept by a Structured Streaming query."""
    return activity.stream_lead_activity(spark, data_dir, run_id=run_id)


def streaming_cutoff_snapshot(spark: SparkSession, data_dir: str, run_id: str | None = None, log_complete: bool = False) -> DataFrame:
    """Each lead's history as it had arrived by its assignment, emitted once, for the leads that the log has passed.

    With ``log_complete`` the others get their row too.
    """
    return activity.stream_cutoff_snapshots(spark, data_dir, run_id=run_id, log_complete=log_complete)


# DuckDB statements of the final tables, over the stored tables.
FEATURE_STORE_UPSERT_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id, count(*)::BIGINT AS event_count, min(h) AS event_recency_hours,
       max(h) AS event_oldest_hours, max(event_id) AS last_event_id
FROM hist GROUP BY lead_id
"""

LATEST_SCORE_MERGE_SQL = """
SELECT lead_id, model_seed, max_by(score, scored_at) AS score, max(scored_at) AS scored_at
FROM model_scores GROUP BY lead_id, model_seed
"""

STREAMING_LEAD_ACTIVITY_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id, count(*)::BIGINT AS event_count, min(h) AS event_recency_hours,
       sum(pow(2.0, -h / 24.0)) AS event_decay_24h
FROM hist GROUP BY lead_id
"""

STREAMING_CUTOFF_SNAPSHOT_SQL = HISTORY_SQL_PRELUDE + """
, seen AS (
    SELECT lead_id, count(*) AS n, min(h) AS r FROM hist
    WHERE logged_at < assignment_ts GROUP BY lead_id
)
SELECT c.lead_id, coalesce(s.n, 0)::BIGINT AS seen_count, s.r AS seen_recency_hours
FROM cutoffs c LEFT JOIN seen s USING (lead_id)
"""


def load_lead_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, NaN-free, deduplicated copies of the inputs, with a row report.

    Without ``out_dir`` the copies go to a folder below the shared checkpoint
    root that is fixed for the input folder, so a rerun replaces them.
    """
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    target = out_dir or job_dir(spark, "typed_inputs", key)
    return loader.load_typed(spark, data_dir, target)


def _nan_sql(schema, table: str) -> str:
    doubles = [f.name for f in schema.fields if f.dataType.simpleString() == "double"]
    return " + ".join(f"count_if(isnan({c}))" for c in doubles) + f" FROM {table}"


LOAD_LEAD_INPUTS_SQL = """
SELECT 'train_leads' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written,
       (SELECT {tn})::BIGINT AS nan_to_null FROM train_leads
UNION ALL
SELECT 'test_leads', count(*), count(*), (SELECT {sn}) FROM test_leads
UNION ALL
SELECT 'lead_events', count(*), count(DISTINCT event_id),
       count_if(isnan(item_price_log)) + count_if(isnan(src_slot)) FROM lead_events
""".format(tn=_nan_sql(TRAIN_LEADS_SCHEMA, "train_leads"), sn=_nan_sql(TEST_LEADS_SCHEMA, "test_leads"))
