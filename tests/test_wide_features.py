"""Wide feature blocks on hand-made events, with values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitlane.functions.columns import hours_between
from pitlane.operators.event_features import wide_event_features
from pitlane.operators import history as history_operators
from pitlane.operators.history import point_in_time_history
from pitlane.plans import check_queries, event_queries
from pitlane.session import stored
from pitlane.sources import tables

CUTOFF = dt.datetime(2026, 4, 10, 12)


def history_of(spark, events):
    rows = [
        (k, "LD1", "u", CUTOFF - dt.timedelta(hours=hours), kind, price, 2.0, ctx, CUTOFF)
        for k, (hours, kind, price, ctx) in enumerate(events)
    ]
    log = spark.createDataFrame(rows, tables.LEAD_EVENTS_SCHEMA)
    leads = spark.createDataFrame([("LD1", CUTOFF)], "lead_id string, assignment_ts timestamp_ntz")
    return point_in_time_history(log, leads)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_ages_do_not_depend_on_the_session_zone(spark, zone):
    """The first pair spans the hour that New York's clocks skip."""
    pairs = [("2026-03-08T02:30:00", "2026-03-08T03:00:00"), ("2026-01-01T00:00:00.000001", "2026-05-01T00:00:00")]
    rows = [tuple(map(dt.datetime.fromisoformat, p)) for p in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = [r.h for r in df.select(hours_between("a", "b").alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [0.5, (120 * 24 * 3_600_000_000 - 1) / 3.6e9]


def test_a_type_mismatch_between_tables_is_refused(spark, small_dir, tmp_path):
    tables.read_table(spark, small_dir, "train_leads").write.parquet(f"{tmp_path}/train_leads.parquet")
    test = tables.read_table(spark, small_dir, "test_leads")
    test.withColumn("item_views_1d", F.col("item_views_1d").cast("string")).write.parquet(f"{tmp_path}/test_leads.parquet")
    with pytest.raises(ValueError):
        check_queries.train_test_schema_check(spark, str(tmp_path))
    assert check_queries.train_test_schema_check(spark, small_dir).count() > 100


def test_strict_submission_check_refuses_a_bad_file(spark, small_dir):
    assert not check_queries.submission_check(spark, small_dir).first().passed
    with pytest.raises(ValueError):
        check_queries.submission_check(spark, small_dir, strict=True)


def test_event_features_read_the_log_once(spark, small_dir):
    files = event_queries.event_history_features(spark, small_dir).inputFiles()
    assert files and all("/history/" in f for f in files)  # the stored history, not the event log


def test_rows_stored_together_share_a_file(spark):
    rows = spark.range(400).select((F.col("id") % 20).alias("k")).repartition(8)
    placed = stored(rows, "together", together="k").select("k", F.input_file_name().alias("file"))
    places = placed.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("file").alias("files"))
    assert {(r["n"], r["files"]) for r in places.collect()} == {(20, 1)}


def test_partitions_of_the_history_grow_in_number_with_the_log_not_in_size(spark, monkeypatch):
    leads = spark.range(7).selectExpr("concat('l', id) AS lead_id", "TIMESTAMP_NTZ'2024-01-02' AS assignment_ts")
    log = spark.range(300).selectExpr("concat('e', id div 2) AS event_id", "concat('l', (id div 2) % 7) AS lead_id", "TIMESTAMP_NTZ'2024-01-01' AS event_ts")
    few = point_in_time_history(log, leads)
    monkeypatch.setattr(history_operators, "ROWS_PER_PARTITION", 10)
    many = point_in_time_history(log, leads)
    assert many.rdd.getNumPartitions() == 30 > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 150
