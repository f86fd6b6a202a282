"""Small frame-level helpers shared by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row through a constant key.

    The one-row side is broadcast, so the large side is not shuffled.
    """
    left = df.withColumn("_one", F.lit(0))
    right = F.broadcast(one_row.withColumn("_one", F.lit(0)))
    return left.join(right, "_one").drop("_one")


def unpivot_structs(df: DataFrame, keep: list[str], structs: list) -> DataFrame:
    """Turn a list of struct expressions per row into one row per struct."""
    return df.select(*keep, F.inline(F.array(*structs)))
