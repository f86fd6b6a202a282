"""Site visits: stretches of a lead's history without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import hours_between, micros_between
from pitlane.operators.history import sequence
from pitlane.spec import DEFAULT_EVENT_SPEC, EventSpec

PAUSE_MINUTES = 30
#: A lead's events are numbered in blocks of so many, so that a very active lead takes more than one task.
BLOCK_EVENTS = 10_000


def visits(
    history: DataFrame,
    contact_types: tuple[str, ...],
    pause_minutes: int = PAUSE_MINUTES,
    spec: EventSpec = DEFAULT_EVENT_SPEC,
) -> DataFrame:
    """One row for each visit: its number within the lead from 1 on, first and last event, and number of events.

    An event begins a visit if more than ``pause_minutes`` have passed since the lead's event before it.
    ``n_contacts`` counts the events of ``contact_types``.
    """
    key, time = spec.key, spec.event_time
    rows = sequence(history, spec, carry=())
    pause = micros_between(f"prev_{time}", time)
    begins = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True)).cast("long")
    rows = rows.select(key, time, spec.event_type, spec.cutoff, "seq", begins.alias("begins"))
    rows = rows.withColumn("block", F.floor((F.col("seq") - 1) / BLOCK_EVENTS))
    blocks = rows.groupBy(key, "block").agg(F.sum("begins").alias("begun"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "block", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("begins").over(Window.partitionBy(key, "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("own", so_far).join(blocks, [key, "block"])
    found = numbered.groupBy(key, (F.col("before") + F.col("own")).alias("visit_no")).agg(
        F.min(time).alias("visit_start"),
        F.max(time).alias("visit_end"),
        F.count("*").alias("n_events"),
        F.count_if(F.col(spec.event_type).isin(*contact_types)).alias("n_contacts"),
        F.max(spec.cutoff).alias("_cutoff"),
    )
    return found.withColumn("hours_before_assignment", hours_between("visit_end", "_cutoff")).drop("_cutoff")
