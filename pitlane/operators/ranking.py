"""Within-group ranks, cumulative totals and rank blending.

Ranks and Average Precision both need, for each distinct score of a group,
totals over all scores below (or above) it. A plain window over the group
would put a whole day in one task. Instead, scores are first reduced to their
distinct values, split into quantile buckets per group, and each bucket adds
the totals of the buckets before it. Only the per-bucket table (groups x
buckets rows) is windowed over a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def prefix_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    descending: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``cum_{v}``: the sum of v over rows of the group ordered at or before this one.

    ``df`` holds one row per (group, order value); ascending order by default,
    descending when asked. Ties share a bucket, so they are never split.
    """
    key = -F.col(order_col) if descending else F.col(order_col)
    base = df.withColumn("_key", key)
    groups = list(group_cols)
    if not groups:
        base = base.withColumn("_g", F.lit(0))
        groups = ["_g"]
    if n_buckets > 1:
        fractions = [i / n_buckets for i in range(1, n_buckets)]
        bounds = base.groupBy(*groups).agg(F.percentile_approx("_key", fractions, 10_000).alias("_bounds"))
        bucketed = base.join(bounds, groups).withColumn(
            "_b", F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col("_key"))), F.lit(0))
        ).drop("_bounds")
    else:
        bucketed = base.withColumn("_b", F.lit(0))
    per_bucket = bucketed.groupBy(*groups, "_b").agg(*[F.sum(v).alias(f"_bt_{v}") for v in value_cols])
    wb = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *groups, "_b", *[F.coalesce(F.sum(f"_bt_{v}").over(wb), F.lit(0)).alias(f"_before_{v}") for v in value_cols]
    )
    wr = Window.partitionBy(*groups, "_b").orderBy("_key").rangeBetween(Window.unboundedPreceding, 0)
    inner = bucketed.select("*", *[F.sum(v).over(wr).alias(f"_in_{v}") for v in value_cols])
    out = inner.join(per_bucket, [*groups, "_b"])
    out = out.select(
        *df.columns, *[(F.col(f"_before_{v}") + F.col(f"_in_{v}")).alias(f"cum_{v}") for v in value_cols]
    )
    return out


def within_group_rank(
    df: DataFrame,
    group_cols: list[str],
    score_col: str,
    out_col: str = "pct_rank",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Continuous percentile rank (L + (T + 1) / 2) / n within each group.

    L counts rows of the group with a lower score, T rows with an equal score
    (the row itself included) and n the group's rows with a score. Ranks lie
    in (0, 1]; rows with a NULL score or group get a NULL rank.
    """
    scored = df.where(F.col(score_col).isNotNull())
    for g in group_cols:
        scored = scored.where(F.col(g).isNotNull())
    counts = scored.groupBy(*group_cols, score_col).agg(F.count("*").alias("_t"))
    totals = scored.groupBy(*group_cols).agg(F.count("*").alias("_n")) if group_cols else None
    ranked = prefix_totals(counts, group_cols, score_col, ["_t"], n_buckets=n_buckets)
    if totals is not None:
        ranked = ranked.join(totals, group_cols)
    else:
        ranked = ranked.withColumn("_n", F.lit(scored.count()))
    ranked = ranked.select(
        *group_cols,
        score_col,
        ((F.col("cum__t") - F.col("_t") + (F.col("_t") + 1) / 2.0) / F.col("_n")).alias(out_col),
    )
    return df.join(ranked, [*group_cols, score_col], "left")


def blend_ranks(
    ranked: DataFrame,
    key_cols: list[str],
    model_col: str,
    rank_col: str,
    n_models: int,
    out_col: str = "blend_score",
    require_all: bool = True,
) -> DataFrame:
    """Mean of each key's per-model ranks, and how many models ranked it.

    The ranks are summed before dividing, so equal sums stay equal. With
    ``require_all`` the blend is NULL unless every model ranked the key.
    """
    agg = ranked.groupBy(*key_cols).agg(
        F.countDistinct(model_col).cast("int").alias("n_models"),
        F.sum(rank_col).alias("_rank_sum"),
        F.count(rank_col).alias("_ranks"),
    )
    blend = F.col("_rank_sum") / F.col("_ranks")
    if require_all:
        blend = F.when(F.col("n_models") == n_models, F.col("_rank_sum") / F.lit(float(n_models)))
    return agg.select(*key_cols, "n_models", blend.alias(out_col))
