"""Laws of the jobs that follow a growing log.

The final tables must not depend on how the log is cut, on replays, or on a stop and restart; each is
checked against the SQL result.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import diff_rows
from pitlane.plans import stream_queries as ST
from pitlane.sources import tables
from pitlane.streaming import activity, event_store


def new_run():
    return "test-" + os.urandom(6).hex()


def split_log(spark, data_dir, parts):
    """The log in ``parts`` files in order of arrival."""
    folder, staging = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    events = tables.read_table(spark, data_dir, "lead_events")
    first, last = events.agg(F.min("logged_at"), F.max("logged_at")).first()
    edges = [first + (last - first) * k / parts for k in range(parts)] + [last + dt.timedelta(microseconds=1)]
    paths = []
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        events.where((F.col("logged_at") >= low) & (F.col("logged_at") < high)).coalesce(1).write.parquet(f"{staging}/{k}")
        (part,) = [n for n in os.listdir(f"{staging}/{k}") if n.endswith(".parquet")]
        paths.append(f"{folder}/part-{k:03d}.parquet")
        os.rename(f"{staging}/{k}/{part}", paths[-1])
    return folder, paths


def arrived(paths, folder):
    for path in paths:
        os.rename(path, f"{folder}/{os.path.basename(path)}")


def assert_same(df, sql, data_dir):
    _, bad = diff_rows(df, sql, data_dir)
    assert not bad, bad[:3]


def days_of(spark, data_dir, table, column):
    rows = tables.read_table(spark, data_dir, table).select(F.to_date(column)).distinct().collect()
    return sorted(r[0] for r in rows)


@pytest.mark.parametrize(
    "job, sql, table, column",
    [
        (activity.upsert_activity, ST.FEATURE_STORE_UPSERT_SQL, "lead_events", "logged_at"),
        (activity.merge_latest_scores, ST.LATEST_SCORE_MERGE_SQL, "model_scores", "scored_at"),
    ],
)
def test_days_in_any_order_and_again(spark, odd_dir, job, sql, table, column):
    days, run = days_of(spark, odd_dir, table, column), new_run()
    job(spark, odd_dir, run, days[1::2])
    job(spark, odd_dir, run, days[1:4])
    assert_same(job(spark, odd_dir, run), sql, odd_dir)
    assert_same(job(spark, odd_dir, run), sql, odd_dir)


def test_resumed_tables_take_what_a_grown_log_adds(spark, small_dir, tmp_path):
    half, run = f"{tmp_path}/half", new_run()
    for name in ("train_leads", "test_leads", "lead_events", "model_scores"):
        rows = tables.read_table(spark, small_dir, name)
        if name == "lead_events":
            first, last = rows.agg(F.min("logged_at"), F.max("logged_at")).first()
            rows = rows.where(F.col("logged_at") <= F.lit(first + (last - first) / 2))
        if name == "model_scores":  # the missing ones are of any time
            rows = rows.where(F.xxhash64("lead_id") % 2 == 0)
        rows.write.parquet(f"{half}/{name}.parquet")
    assert activity.upsert_activity(spark, half, run).count() > 0
    assert_same(activity.upsert_activity(spark, small_dir, run), ST.FEATURE_STORE_UPSERT_SQL, small_dir)
    activity.merge_latest_scores(spark, half, run)
    assert_same(activity.merge_latest_scores(spark, small_dir, run), ST.LATEST_SCORE_MERGE_SQL, small_dir)


def test_stream_of_many_files_and_restart(spark, odd_dir):
    _, paths = split_log(spark, odd_dir, 5)
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run()
    arrived(paths[:3], folder)
    activity.stream_lead_activity(spark, odd_dir, folder, run, files_at_once=2)
    arrived(paths[3:], folder)
    assert_same(activity.stream_lead_activity(spark, odd_dir, folder, run, files_at_once=1), ST.STREAMING_LEAD_ACTIVITY_SQL, odd_dir)


def test_snapshots_are_written_once_the_log_has_passed(spark, small_dir):
    _, paths = split_log(spark, small_dir, 16)
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run()
    arrived(paths[:14], folder)
    first = activity.stream_cutoff_snapshots(spark, small_dir, folder, run, files_at_once=7).collect()
    arrived(paths[14:], folder)
    found = activity.stream_cutoff_snapshots(spark, small_dir, folder, run)
    assert 0 < len(first) < found.count() and set(first) <= set(found.collect())
    assert_same(found, ST.STREAMING_CUTOFF_SNAPSHOT_SQL, small_dir)


def test_leads_that_the_log_never_passes(spark, small_dir):
    _, paths = split_log(spark, small_dir, 16)
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run()
    arrived(paths[:13], folder)
    some = activity.stream_cutoff_snapshots(spark, small_dir, folder, run).count()
    every = activity.stream_cutoff_snapshots(spark, small_dir, folder, run, log_complete=True)
    assert some < every.count() == every.select("lead_id").distinct().count() == activity._leads(spark, small_dir).count()


def test_event_store_takes_deliveries_in_any_order(spark, odd_dir, tmp_path):
    events, store = tables.read_declared(spark, odd_dir, "lead_events"), f"{tmp_path}/store"
    deliveries = [events.where(F.xxhash64("lead_id") % 3 == k) for k in (-2, -1, 0, 1, 2)]
    for delivery in (deliveries[3], deliveries[0], deliveries[1], deliveries[0], deliveries[4], deliveries[2]):
        event_store.add_delivery(spark, store, delivery)
    stored = event_store.read_events(spark, store)
    once = events.dropDuplicates(["event_id"])
    assert stored.count() == once.count()
    assert stored.select("event_id", "event_ts", "logged_at").exceptAll(once.select("event_id", "event_ts", "logged_at")).isEmpty()
    day = events.agg(F.to_date(F.max("event_ts"))).first()[0]
    late = event_store.add_delivery(spark, store, events.limit(1).withColumns({"event_id": F.lit(-1).cast("long"), "event_ts": F.lit(day).cast("timestamp_ntz")}))
    assert late == [day]
    some = event_store.read_events(spark, store, [day, None])
    assert some.where((F.col("event_date") == day) | F.col("event_ts").isNull()).count() == some.count() > 1
