"""Preprocessing statistics learned from training rows, applied as expressions.

Exact medians, population standard deviations, modes and one-hot
vocabularies are computed with aggregates rather than MLlib's approximate
``Imputer`` and sample-deviation ``StandardScaler``. Columns are unpivoted to
(column, value) pairs and reduced to distinct values first, so no single task
holds all values of a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.ranking import prefix_totals


def _clean(c: str, dtype: T.DataType) -> Column:
    x = F.col(f"`{c}`").cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = F.when(~F.isnan(F.col(f"`{c}`")), x)
    return x


def median_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median, n_missing): exact median of non-NULL, non-NaN values.

    Even counts take the mean of the two middle values. A column with no
    value gets a NULL median.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _clean(c, types[c]).alias("value")) for c in columns]))
    )
    missing = long.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
        F.count("value").alias("_n"),
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("_c"))
    cum = prefix_totals(counts, ["column_name"], "value", ["_c"]).join(missing.select("column_name", "_n"), "column_name")
    lo = ((F.col("_n") + 1) / 2).cast("long")  # floor((n + 1) / 2)
    hi = (F.col("_n") / 2).cast("long") + 1  # floor(n / 2) + 1
    start = F.col("cum__c") - F.col("_c")
    picks = cum.where(((start < lo) & (F.col("cum__c") >= lo)) | ((start < hi) & (F.col("cum__c") >= hi)))
    picks = picks.select(
        "column_name",
        F.when((start < lo) & (F.col("cum__c") >= lo), F.col("value")).alias("_lo"),
        F.when((start < hi) & (F.col("cum__c") >= hi), F.col("value")).alias("_hi"),
    )
    med = picks.groupBy("column_name").agg(((F.max("_lo") + F.max("_hi")) / 2.0).alias("median"))
    return missing.join(med, "column_name", "left").select("column_name", "median", "n_missing")


def scale_stats(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """(column_name, mean, std, scale) of median-filled columns; scale is 1 for constants."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [c for c, m in medians.items() if m is not None]
    filled = {c: F.coalesce(_clean(c, types[c]), F.lit(float(medians[c]))) for c in cols}
    wide = df.agg(
        *[F.avg(filled[c]).alias(f"m|{c}") for c in cols],
        *[F.stddev_pop(filled[c]).alias(f"s|{c}") for c in cols],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"`m|{c}`").alias("mean"),
            F.col(f"`s|{c}`").alias("std"),
            F.when(F.col(f"`s|{c}`") == 0, F.lit(1.0)).otherwise(F.col(f"`s|{c}`")).alias("scale"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def mode_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mode, mode_count, n_missing): the most frequent value, smallest on ties."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns]))
    )
    missing = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("_c"))
    best = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("_c")).alias("k"), F.col("value").alias("v"))).alias("_b"))
    modes = best.select("column_name", F.col("_b.v").alias("mode"), (-F.col("_b.k")).alias("mode_count"))
    return missing.join(modes, "column_name", "left").select("column_name", "mode", "mode_count", "n_missing")


def one_hot_vocabulary(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """(column_name, value, index, n_train) over mode-filled values, in binary text order."""
    cols = list(modes)
    long = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"`{c}`"), F.lit(modes[c])).alias("value"))
                    for c in cols
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n_train"))
    w = Window.partitionBy("column_name").orderBy("value")
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("index"), "n_train")


@dataclass
class LinearPrep:
    """Fitted statistics of the linear baseline's preprocessing."""

    numeric: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    categorical: list[str]
    modes: dict[str, str | None]
    levels: dict[str, list[str]]

    def columns(self) -> list[Column]:
        """Prepared feature columns: scaled numerics, then one indicator per level."""
        out = []
        for c in self.numeric:
            x = F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")), F.lit(self.medians[c]))
            out.append(((x - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(f"num__{c}"))
        for c in self.categorical:
            filled = F.coalesce(F.col(f"`{c}`"), F.lit(self.modes[c]))
            for i, v in enumerate(self.levels[c]):
                out.append(F.when(filled == F.lit(v), 1.0).otherwise(0.0).alias(f"cat__{c}__{i}"))
        return out

    def names(self) -> list[str]:
        return [f"num__{c}" for c in self.numeric] + [
            f"cat__{c}__{i}" for c in self.categorical for i in range(len(self.levels[c]))
        ]


def fit_linear_prep(train: DataFrame, numeric: list[str], categorical: list[str]) -> LinearPrep:
    """Learn medians, scales, modes and levels from the fitting rows only.

    The statistics are small (a few numbers per column, the levels per text
    column) and are collected to build the preparation expressions.
    """
    med = {r["column_name"]: r["median"] for r in median_stats(train, numeric).collect()}
    kept = [c for c in numeric if med.get(c) is not None]
    sc = {r["column_name"]: r for r in scale_stats(train, {c: med[c] for c in kept}).collect()}
    modes = {r["column_name"]: r["mode"] for r in mode_stats(train, categorical).collect()} if categorical else {}
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    if categorical:
        for r in one_hot_vocabulary(train, modes).orderBy("column_name", "index").collect():
            levels[r["column_name"]].append(r["value"])
    return LinearPrep(
        numeric=kept,
        medians={c: float(med[c]) for c in kept},
        means={c: float(sc[c]["mean"]) for c in kept},
        scales={c: float(sc[c]["scale"]) for c in kept},
        categorical=list(categorical),
        modes=modes,
        levels=levels,
    )
