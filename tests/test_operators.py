"""Ranking and metric operators against brute-force versions on small built rows."""

import datetime as dt
import random

import pandas as pd
import pytest
from pitlane.operators.ranking import blend_ranks, within_group_rank


def brute_ap(rows):
    """AP with tied scores as one threshold, straight from the definition."""
    positives = sum(y for _, y in rows)
    if positives == 0:
        return 0.0
    total = 0.0
    for t in sorted({s for s, _ in rows}, reverse=True):
        at = sum(y for s, y in rows if s == t)
        above = [(s, y) for s, y in rows if s >= t]
        total += at / positives * sum(y for _, y in above) / len(above)
    return total


def _rows(seed, n, groups):
    rng = random.Random(seed)
    # Scores on a coarse grid so that ties are common.
    return [(g, round(rng.random(), 1), int(rng.random() < 0.3)) for g in groups for _ in range(n)]


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_within_group_rank_is_average_percentile(spark, buckets):
    data = [(g, s) for g, s, _ in _rows(3, 50, ["x", "y"])] + [("x", None), (None, 0.3)]
    df = spark.createDataFrame(data, "g string, score double")
    got = within_group_rank(df, ["g"], "score", n_buckets=buckets).toPandas()
    frame = pd.DataFrame([d for d in data if d[0] is not None and d[1] is not None], columns=["g", "score"])
    frame["want"] = frame.groupby("g")["score"].rank(method="average", pct=True)
    merged = got.dropna().merge(frame.drop_duplicates(), on=["g", "score"])
    assert len(merged) == len(got.dropna())
    assert (merged["pct_rank"] - merged["want"]).abs().max() < 1e-12
    assert got[got["score"].isna() | got["g"].isna()]["pct_rank"].isna().all()


def test_blend_ranks_mean_and_missing_models(spark):
    ranked = spark.createDataFrame(
        [("a", 1, 0.5), ("a", 2, 1.0), ("b", 1, 0.25)], "lead_id string, model_seed int, r double"
    )
    strict = {r["lead_id"]: r["s"] for r in blend_ranks(ranked, ["lead_id"], "model_seed", "r", 2, "s").collect()}
    loose = {
        r["lead_id"]: r["s"]
        for r in blend_ranks(ranked, ["lead_id"], "model_seed", "r", 2, "s", require_all=False).collect()
    }
    assert strict == {"a": 0.75, "b": None}
    assert loose == {"a": 0.75, "b": 0.25}
