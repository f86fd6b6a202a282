"""Point-in-time history: each lead's events strictly before its cutoff.

The cutoff table is the union of train and test assignments. Events join it
on the lead key and only rows with ``event_ts < assignment_ts`` survive, so
no feature can see the lead's own assignment or anything after it.

Order-dependent features (previous event, position in the history) are
computed without a window over a whole lead: one lead may hold a large share
of all rows. Rows are windowed per (lead, time bucket) instead, and each
bucket's offset and predecessor come from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import hours_between, micros_between
from pitlane.spec import DEFAULT_EVENT_SPEC, EventSpec

HOURS = "hours_before_assignment"
#: Events that one task sorts or groups at a time, some 200 MB.
ROWS_PER_PARTITION = 500_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """The frame by ``keys`` in partitions of bounded size, where ``rows`` events are too many for the session's number."""
    partitions = -(-rows // ROWS_PER_PARTITION)
    return df.repartition(partitions, *keys) if partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def lead_cutoffs(train: DataFrame, test: DataFrame, with_split: bool = False) -> DataFrame:
    """lead_id and assignment_ts of both lead tables, repeats kept."""
    cols = ["lead_id", "assignment_ts", "assignment_date"]
    a = train.select(*cols, F.lit("train").alias("split"))
    b = test.select(*cols, F.lit("test").alias("split"))
    out = a.unionByName(b)
    return out if with_split else out.select("lead_id", "assignment_ts")


def duplicate_lead_ids(train: DataFrame, test: DataFrame) -> DataFrame:
    """Lead ids occurring in more than one row of the two lead tables together."""
    both = train.select("lead_id", F.lit(1).alias("t"), F.lit(0).alias("s")).unionByName(
        test.select("lead_id", F.lit(0).alias("t"), F.lit(1).alias("s"))
    )
    return (
        both.groupBy("lead_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("t").cast("long").alias("in_train"),
            F.sum("s").cast("long").alias("in_test"),
        )
        .where(F.col("occurrences") > 1)
    )


def require_unique_leads(train: DataFrame, test: DataFrame) -> None:
    """Stop before any feature is built when a lead id repeats."""
    dupes = duplicate_lead_ids(train, test).limit(5).collect()
    if dupes:
        ids = ", ".join(repr(r["lead_id"]) for r in dupes)
        raise ValueError(f"lead_id must be unique across train and test; repeated: {ids}")


def point_in_time_history(
    events: DataFrame,
    cutoffs: DataFrame,
    spec: EventSpec = DEFAULT_EVENT_SPEC,
    dedup: bool = True,
) -> DataFrame:
    """Events of known leads strictly before the lead's cutoff, with their age in hours.

    ``cutoffs`` holds unique keys with their cutoff. Rows without a time drop
    out. With ``dedup``, redelivered copies (same tiebreak id) count once;
    copies are identical, so filtering first and deduplicating after is exact.
    """
    k, t = spec.key, spec.event_time
    rows = events.count()
    c = dealt(cutoffs.select(k, spec.cutoff), rows, k)  # the join deals the events alike
    joined = events.join(c, k)
    hist = joined.where(F.col(t) < F.col(spec.cutoff)).withColumn(HOURS, hours_between(t, spec.cutoff))
    if dedup:
        hist = dealt(hist, rows, spec.tiebreak).dropDuplicates([spec.tiebreak])
    return hist


def _bucket(spec: EventSpec) -> Column:
    micros = micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01'"), spec.event_time)
    return F.floor(micros / F.lit(spec.bucket_seconds * 1_000_000)).cast("long")


def sequence(
    history: DataFrame,
    spec: EventSpec = DEFAULT_EVENT_SPEC,
    carry: tuple[str, ...] = ("event_type",),
) -> DataFrame:
    """Each history row with its position and its predecessor within the lead.

    Adds ``seq`` (1-based position ordered by event time, then tiebreak),
    ``lead_rows`` (the lead's history size) and ``prev_{c}`` for each carried
    column (NULL on the first row). The window runs per (lead, time bucket);
    bucket offsets and the last row of the previous bucket come from a
    per-bucket summary whose size is bounded by the lead's time span.
    """
    k, t, tb = spec.key, spec.event_time, spec.tiebreak
    order_cols = [t, tb]
    fields = list(dict.fromkeys([*carry, t]))
    rows = history.withColumn("_bucket", _bucket(spec))
    w = Window.partitionBy(k, "_bucket").orderBy(*order_cols)
    rows = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in fields],
    )
    summary = (
        history.withColumn("_bucket", _bucket(spec))
        .groupBy(k, "_bucket")
        .agg(
            F.count("*").alias("_bn"),
            F.max_by(F.struct(*fields), F.struct(*order_cols)).alias("_last"),
        )
    )
    ws = Window.partitionBy(k).orderBy("_bucket")
    summary = summary.select(
        k,
        "_bucket",
        F.coalesce(F.sum("_bn").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.lag("_last").over(ws).alias("_prev_last"),
        F.sum("_bn").over(Window.partitionBy(k)).alias("lead_rows"),
    )
    out = rows.join(summary, [k, "_bucket"])
    first_in_bucket = F.col("_rn") == 1
    prev = [
        F.when(first_in_bucket, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in fields
    ]
    keep = [c for c in history.columns]
    return out.select(
        *keep,
        (F.col("_start") + F.col("_rn")).cast("long").alias("seq"),
        F.col("lead_rows").cast("long").alias("lead_rows"),
        *prev,
    )
