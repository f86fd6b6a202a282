"""The event log as a stored table split by event day, one row for each event.

Deliveries are added as they come, in any order and any number of times. A delivery rewrites only the days
that it has new events for, so jobs over a few days read only those, and an interrupted delivery is
completed by adding it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources.files import exists, write_parts
from pitlane.sources.tables import LEAD_EVENTS_SCHEMA

DAY = "event_date"
SCHEMA = T.StructType([*LEAD_EVENTS_SCHEMA.fields, T.StructField(DAY, T.DateType())])


def read_events(spark: SparkSession, store: str, days: list | None = None) -> DataFrame:
    """The stored events with their ``event_date``, of some days or of all; None stands for events without a time.

    Only the folders of the wanted days are looked at.
    """
    reader = spark.read.schema(SCHEMA).option("basePath", store)
    if days is None:
        return reader.parquet(store)
    folders = [f"{store}/{DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days]
    folders = [folder for folder in folders if exists(spark, folder)]
    return reader.parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def add_delivery(spark: SparkSession, store: str, delivery: DataFrame) -> list:
    """Add a delivery's events to their days, each event once; returns the days, which are the ones rewritten."""
    new = delivery.select(*LEAD_EVENTS_SCHEMA.names, F.to_date("event_ts").alias(DAY))
    days = [r[0] for r in new.select(DAY).distinct().collect()]
    if days:
        events = read_events(spark, store, days).unionByName(new).dropDuplicates(["event_id"])
        write_parts(events.hint("rebalance", F.col(DAY)), store, DAY)
    return days


def days_report(events: DataFrame) -> DataFrame:
    """Per event day: events, the days they were logged on, how many were logged on a later day, and the latest arrival.

    Events without a time are one day, and none of them is late.
    """
    logged = F.to_date("logged_at")
    return events.groupBy(DAY).agg(
        F.count("*").alias("n_events"),
        F.size(F.collect_set(logged)).cast("long").alias("n_deliveries"),
        F.count_if(logged > F.col(DAY)).alias("n_late"),
        F.max("logged_at").alias("last_logged_at"),
    )
