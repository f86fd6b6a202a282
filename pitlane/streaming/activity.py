"""Lead activity and scores kept current while their logs arrive.

Batch jobs summarise the log for each day of arrival. The summaries are a table split by that day; a day is
summarised anew whenever the log holds another number of rows for it, and the current table is put together
from all days. So the cut into runs, replays and restarts don't matter.

Streaming jobs leave the state to Structured Streaming: it drops events that were delivered before and keeps
a running total for each lead. Every micro-batch writes the totals that it changed as a part of its own,
which a replay replaces, and the latest total of a lead counts. For large logs, choose the RocksDB state
store in ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import decay_weight, hours_between
from pitlane.operators.history import lead_cutoffs, require_unique_leads
from pitlane.session import job_dir
from pitlane.sources import tables
from pitlane.sources.files import exists, is_folder, read_parts, write_parts

ACTIVITY = "lead_id string, event_count bigint, event_recency_hours double, event_decay_24h double"
SNAPSHOT = "lead_id string, seen_count bigint, seen_recency_hours double"


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = tables.train_leads(spark, data_dir), tables.test_leads(spark, data_dir)
    require_unique_leads(train, test)
    return lead_cutoffs(train, test)


def _latest(rows: DataFrame, key: list[str], values: list[str], order: str) -> DataFrame:
    found = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(order)).alias("_latest"))
    return found.select(*key, *(F.col(f"_latest.{c}").alias(c) for c in values))


# ------------------------------------------------------------ by day of arrival


def summarise_days(
    log: DataFrame, arrival: str, path: str, summary: Callable[[DataFrame], DataFrame], days: list[dt.date] | None = None
) -> None:
    """Bring the summaries at ``path`` up to date with a log, for the given days of arrival or for all.

    ``summary`` gets the rows of the days with the columns ``arrival_day`` and ``log_rows``, the day's number of
    rows, and must keep both.
    """
    log = log.withColumn("arrival_day", F.to_date(arrival))
    counts = log.groupBy("arrival_day").agg(F.count("*").alias("log_rows"))
    if days is not None:
        counts = counts.where(F.col("arrival_day").isin(days))
    if exists(log.sparkSession, path):
        counts = counts.join(log.sparkSession.read.parquet(path).select("arrival_day", "log_rows"), ["arrival_day", "log_rows"], "left_anti")
    changed = {r.arrival_day: r.log_rows for r in counts.collect()}  # one row for each calendar day
    if changed:
        span = F.col(arrival).between(F.lit(min(changed)), F.lit(max(changed) + dt.timedelta(days=1)))
        known = log.sparkSession.createDataFrame(list(changed.items()), "arrival_day date, log_rows bigint")
        write_parts(summary(log.where(span).join(F.broadcast(known), "arrival_day")), path, "arrival_day")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def upsert_activity(spark: SparkSession, data_dir: str, run_id: str | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """The table of each lead's history so far: number of events, youngest and oldest age, largest event id.

    ``run_id`` names the table's folder, where a later run takes in what the log has gained. ``days`` takes in
    only what arrived on those days. Copies of an event arrive with the same time, so they meet in one day.
    """
    cutoffs, folder = _leads(spark, data_dir), job_dir(spark, "lead_activity", run_id)

    def summary(rows: DataFrame) -> DataFrame:
        rows = rows.dropDuplicates(["event_id"]).join(cutoffs, "lead_id", "left")
        age = F.when(F.col("event_ts") < F.col("assignment_ts"), hours_between("event_ts", "assignment_ts"))
        rows = rows.withColumn("lead_id", F.when(age.isNotNull(), F.col("lead_id"))).withColumn("age", age)
        return rows.groupBy("arrival_day", "log_rows", "lead_id").agg(
            F.count("age").alias("event_count"),
            F.min("age").alias("event_recency_hours"),
            F.max("age").alias("event_oldest_hours"),
            F.max("event_id").alias("last_event_id"),
        )

    summarise_days(tables.raw_events(spark, data_dir), "logged_at", f"{folder}/days", summary, days)
    if not exists(spark, f"{folder}/days"):
        return spark.createDataFrame([], "lead_id string, event_count bigint, event_recency_hours double, event_oldest_hours double, last_event_id bigint")
    leads = spark.read.parquet(f"{folder}/days").where("lead_id is not null").groupBy("lead_id").agg(
        F.sum("event_count").alias("event_count"),
        F.min("event_recency_hours").alias("event_recency_hours"),
        F.max("event_oldest_hours").alias("event_oldest_hours"),
        F.max("last_event_id").alias("last_event_id"),
    )
    return _written(leads, f"{folder}/leads")


def merge_latest_scores(spark: SparkSession, data_dir: str, run_id: str | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """The latest logged score of each lead and model; ``run_id`` and ``days`` work as in ``upsert_activity``."""
    folder, key, values = job_dir(spark, "latest_scores", run_id), ["lead_id", "model_seed"], ["score", "scored_at"]
    scores = tables.read_declared(spark, data_dir, "model_scores")
    summarise_days(scores, "scored_at", f"{folder}/days", lambda rows: _latest(rows, ["arrival_day", "log_rows", *key], values, "scored_at"), days)
    if not exists(spark, f"{folder}/days"):
        return scores.select(*key, *values).limit(0)
    return _written(_latest(spark.read.parquet(f"{folder}/days"), key, values, "scored_at"), f"{folder}/scores")


# ------------------------------------------------------------ streams


def event_stream(spark: SparkSession, data_dir: str, source: str | None, files_at_once: int | None) -> DataFrame:
    """The event log as a stream of Parquet files, each event once, NaN as NULL.

    ``source`` is a folder that files arrive in; by default the stored log, which may be one file.
    """
    path = source or tables.table_path(data_dir, "lead_events")
    if not is_folder(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"  # a pattern, since a stream doesn't take a file's name
    reader = spark.readStream.schema(tables.LEAD_EVENTS_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", files_at_once) if files_at_once else reader
    return tables.clean_doubles(reader.parquet(path)).dropDuplicates(["event_id"])


def _drain(totals: DataFrame, folder: str, then: Callable[[int], None] = lambda batch: None) -> None:
    """Take in all that has arrived; each micro-batch writes the totals that it changed below ``folder``."""

    def handle(changed: DataFrame, batch: int) -> None:
        write_parts(changed.withColumn("batch", F.lit(batch)), f"{folder}/changes", "batch")
        then(batch)

    writer = totals.writeStream.outputMode("update").foreachBatch(handle)
    writer.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()


def _totals(changes: DataFrame) -> DataFrame:
    """The latest total of each lead."""
    return _latest(changes, ["lead_id"], [c for c in changes.columns if c not in ("lead_id", "batch")], "batch")


def stream_lead_activity(
    spark: SparkSession, data_dir: str, source: str | None = None, run_id: str | None = None, files_at_once: int | None = None
) -> DataFrame:
    """Number of events, youngest age and 24-hour decayed activity of each lead's history, kept by a stream.

    Returns the table once all that has arrived is taken in; a later run with the same ``run_id`` goes on there.
    """
    folder = job_dir(spark, "streaming_lead_activity", run_id)
    rows = event_stream(spark, data_dir, source, files_at_once).join(_leads(spark, data_dir), "lead_id")
    rows = rows.where(F.col("event_ts") < F.col("assignment_ts")).withColumn("age", hours_between("event_ts", "assignment_ts"))
    totals = rows.groupBy("lead_id").agg(
        F.count("*").alias("event_count"),
        F.min("age").alias("event_recency_hours"),
        F.sum(decay_weight("age", 24.0)).alias("event_decay_24h"),
    )
    _drain(totals, folder)
    return _totals(read_parts(spark, f"{folder}/changes", f"{ACTIVITY}, batch int"))


def stream_cutoff_snapshots(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    run_id: str | None = None,
    files_at_once: int | None = None,
    log_complete: bool = False,
) -> DataFrame:
    """One snapshot per lead of the history that had arrived by its assignment.

    Events count if both their time and their arrival are before the assignment. The log comes in order of
    arrival. Once it has passed a lead's assignment, nothing can count any more, and the lead's snapshot is
    written, once and for all. Other leads wait for a later run with the same ``run_id``, unless the caller says
    that the log is complete.
    """
    folder, leads = job_dir(spark, "streaming_cutoff_snapshot", run_id), _leads(spark, data_dir).persist()
    snapshots = f"{folder}/snapshots"
    rows = event_stream(spark, data_dir, source, files_at_once).join(leads, "lead_id", "left")
    seen = (F.col("event_ts") < F.col("assignment_ts")) & (F.col("logged_at") < F.col("assignment_ts"))
    age = F.when(seen, hours_between("event_ts", "assignment_ts"))
    totals = rows.groupBy("lead_id").agg(F.count(age).alias("seen_count"), F.min(age).alias("seen_recency_hours"), F.max("logged_at").alias("logged_to"))

    def changes() -> DataFrame:
        return read_parts(spark, f"{folder}/changes", f"{SNAPSHOT}, logged_to timestamp_ntz, batch int")

    def emit(name: str, due: Column, changes: DataFrame) -> None:
        before = read_parts(spark, snapshots, f"{SNAPSHOT}, emitted string").where(F.col("emitted") != name)
        rows = leads.where(due).join(before, "lead_id", "left_anti").join(_totals(changes), "lead_id", "left")
        rows = rows.select("lead_id", F.coalesce("seen_count", F.lit(0)).alias("seen_count"), "seen_recency_hours", F.lit(name).alias("emitted"))
        write_parts(rows, snapshots, "emitted")

    def emit_passed(batch: int) -> None:
        so_far = changes().where(F.col("batch") <= batch)
        passed = so_far.agg(F.max("logged_to")).first()[0]
        if passed is not None:
            emit(f"batch {batch}", F.col("assignment_ts") <= F.lit(passed), so_far)

    _drain(totals, folder, emit_passed)
    if log_complete:
        emit("log complete", F.lit(True), changes())
    leads.unpersist()
    return read_parts(spark, snapshots, f"{SNAPSHOT}, emitted string").drop("emitted")
