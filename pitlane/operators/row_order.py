"""The order of rows in files: global row numbers, and where two lists differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import cut_lineage

ROWS_PER_PART = 33  # bits of a generated row id that count within a partition


def numbered(df: DataFrame, *order: str | Column) -> DataFrame:
    """Adds ``position``, the row's place from 1 on in the whole table by ``order``.

    The table is sorted by ranges; a row's place is its place in its range plus the sizes of the ranges
    before, so no task sees all rows.
    """
    rows = cut_lineage(df.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", ROWS_PER_PART).alias("_part")
    sizes = rows.groupBy(part).agg(F.count("*").alias("_size"))  # one row for each range
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_id") - F.shiftleft(F.col("_part"), ROWS_PER_PART) + 1
    return rows.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*df.columns, place.alias("position"))


def order_differences(expected: DataFrame, submitted: DataFrame) -> DataFrame:
    """Every ``position`` where two numbered lists of ``lead_id`` differ; past the end of a list its id is NULL.

    Ids compare as exact text. A missing row shifts all later ones.
    """
    a = expected.select("position", F.col("lead_id").alias("expected_lead_id"))
    b = submitted.select("position", F.col("lead_id").alias("submitted_lead_id"))
    return a.join(b, "position", "full_outer").where(~F.col("expected_lead_id").eqNullSafe(F.col("submitted_lead_id")))


def require_same_order(expected: DataFrame, submitted: DataFrame) -> None:
    """Raise if two numbered lists differ anywhere."""
    first = order_differences(expected, submitted).orderBy("position").limit(1).collect()
    if first:
        raise ValueError("wrong order at row {}: expected {!r}, found {!r}".format(*first[0]))
