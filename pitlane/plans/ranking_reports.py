"""Reports on how well logged scores rank the training leads.

They judge the blend of the three models' within-day ranks, over the leads that all three scored. Each job
takes a SparkSession and the folder holding the tables. The ``*_SQL`` constants state the same results in
DuckDB SQL over the stored tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import spec as S
from pitlane.functions.frames import attach_scalar
from pitlane.operators import splits
from pitlane.operators.metrics import average_precision
from pitlane.operators.ranking import prefix_totals
from pitlane.plans.metric_queries import PCT_RANK_SQL, labelled_scores, seed_ranks
from pitlane.session import cut_lineage
from pitlane.sources import tables

ALL = "__ALL__"
DEPTHS = range(10, 101, 10)


def blended_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, target, blend and each model's score (``model_<seed>``) of every training lead that all models scored.

    Blends that differ only by rounding are made equal.
    """
    scores = labelled_scores(spark, data_dir, *S.SEEDS)
    complete = scores.groupBy("lead_id").agg(F.countDistinct("model_seed").alias("_k")).where(F.col("_k") == len(S.SEEDS))
    ranked = seed_ranks(scores.join(complete.select("lead_id"), "lead_id", "left_semi"))
    blended = ranked.groupBy("lead_id", "assignment_date").agg(
        F.max("target").alias("target"),
        F.round(F.sum("pct_rank") / F.lit(float(len(S.SEEDS))), 12).alias("blend"),
        *(F.max(F.when(F.col("model_seed") == seed, F.col("score"))).alias(f"model_{seed}") for seed in S.SEEDS),
    )
    return cut_lineage(blended)


BLENDED_LEADS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed IN (42, 2026, 17)),
j AS (SELECT s.lead_id, s.model_seed, s.score, t.assignment_date, t.target FROM s JOIN train_leads t USING (lead_id)),
complete AS (SELECT lead_id FROM j GROUP BY lead_id HAVING count(DISTINCT model_seed) = 3),
r AS (SELECT *, {PCT_RANK_SQL.format(g='model_seed, assignment_date', s='score')} AS pr FROM j JOIN complete USING (lead_id)),
b AS (SELECT lead_id, assignment_date, max(target) AS target, round(sum(pr) / 3.0, 12) AS blend,
             max(score) FILTER (WHERE model_seed = 42) AS model_42, max(score) FILTER (WHERE model_seed = 2026) AS model_2026,
             max(score) FILTER (WHERE model_seed = 17) AS model_17
      FROM r GROUP BY lead_id, assignment_date)
"""


def backtest_given_scores_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Average Precision of the blend on the backtest's validation days, per car segment, region and pair of both.

    ``__ALL__`` stands for all segments or regions, ``__MISSING__`` for a missing one. Leads are ranked among
    all of their day before they are grouped.
    """
    train = tables.train_leads(spark, data_dir)
    first_day = splits.fold_bounds(splits.distinct_dates(train))[0][3]
    places = train.select("lead_id", *(F.coalesce(c, F.lit(S.MISSING_TOKEN)).alias(c) for c in ("car_segment", "region")))
    leads = blended_leads(spark, data_dir).where(F.col("assignment_date") >= F.lit(first_day)).join(places, "lead_id")
    group = lambda segment, region: F.struct(segment.alias("car_segment"), region.alias("region"))
    segment, region, both = F.col("car_segment"), F.col("region"), F.lit(ALL)
    groups = F.array(group(segment, both), group(both, region), group(segment, region))
    grouped = leads.select("assignment_date", "target", "blend", F.inline(groups))
    days = average_precision(grouped, ["car_segment", "region", "assignment_date"], "target", "blend")
    return days.groupBy("car_segment", "region").agg(
        F.sum("n_rows").alias("n_leads"),
        F.sum("n_positive").alias("n_positive"),
        F.count("*").alias("n_days"),
        F.count_if(F.col("n_positive") > 0).alias("n_days_positive"),
        F.avg("ap").alias("daily_ap"),
    )


BACKTEST_GIVEN_SCORES_BY_SEGMENT_SQL = BLENDED_LEADS_SQL + """,
d AS (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i
      FROM (SELECT DISTINCT assignment_date FROM train_leads)),
v AS (SELECT b.*, coalesce(car_segment, '__MISSING__') AS cs, coalesce(region, '__MISSING__') AS rg
      FROM b JOIN train_leads USING (lead_id) WHERE b.assignment_date >= (SELECT assignment_date FROM d WHERE i = 6)),
g AS (SELECT cs, '__ALL__' AS rg, assignment_date, target, blend FROM v
      UNION ALL SELECT '__ALL__', rg, assignment_date, target, blend FROM v
      UNION ALL SELECT cs, rg, assignment_date, target, blend FROM v),
t AS (SELECT cs, rg, assignment_date, blend, count(*) AS n, sum(target) AS pos FROM g GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY cs, rg, assignment_date ORDER BY blend DESC) AS cn,
             sum(pos) OVER (PARTITION BY cs, rg, assignment_date ORDER BY blend DESC) AS cp FROM t),
p AS (SELECT cs, rg, assignment_date, sum(n) AS n, sum(pos) AS pos, coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS ap
      FROM c GROUP BY cs, rg, assignment_date)
SELECT cs AS car_segment, rg AS region, sum(n)::BIGINT AS n_leads, sum(pos)::BIGINT AS n_positive, count(*)::BIGINT AS n_days,
       count(*) FILTER (WHERE pos > 0)::BIGINT AS n_days_positive, avg(ap) AS daily_ap
FROM p GROUP BY cs, rg
"""


def call_list_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions caught by calling the best tenth, two tenths and so on of each day's leads, best blend first.

    Leads with equal blends are called together, if the depth is not yet reached before them. ``lift`` compares
    the share of conversions among the called with that among all leads.
    """
    leads = blended_leads(spark, data_dir)
    ties = leads.groupBy("assignment_date", "blend").agg(F.count("*").alias("n"), F.sum("target").cast("long").alias("pos"))
    ties = prefix_totals(ties, ["assignment_date"], "blend", ["n"], descending=True)
    days = leads.groupBy("assignment_date").agg(F.count("*").alias("day_n"))
    depths = F.explode(F.array(*map(F.lit, DEPTHS))).alias("depth_pct")
    ties = ties.join(days, "assignment_date").select("*", depths)
    called = (F.col("cum_n") - F.col("n")) * 100 < F.col("depth_pct") * F.col("day_n")
    totals = leads.agg(F.count("*").alias("all_n"), F.sum("target").alias("all_pos"))
    gain = ties.where(called).groupBy("depth_pct").agg(F.sum("n").alias("n_called"), F.sum("pos").alias("n_caught"))
    gain = attach_scalar(gain, totals).withColumn("positive_rate", F.col("n_caught") / F.col("n_called"))
    return gain.select(
        *("depth_pct", "n_called", "n_caught"),
        F.try_divide("n_caught", "all_pos").alias("capture_share"),
        "positive_rate",
        F.try_divide(F.col("positive_rate"), F.col("all_pos") / F.col("all_n")).alias("lift"),
    )


CALL_LIST_GAIN_SQL = BLENDED_LEADS_SQL + """,
h AS (SELECT *, rank() OVER (PARTITION BY assignment_date ORDER BY blend DESC) - 1 AS higher,
             count(*) OVER (PARTITION BY assignment_date) AS n FROM b),
t AS (SELECT count(*) AS n, sum(target) AS pos FROM b),
g AS (SELECT depth, count(*) AS called, sum(target) AS caught
      FROM h, (SELECT unnest(range(10, 101, 10)) AS depth) WHERE higher * 100 < depth * n GROUP BY depth)
SELECT depth::INTEGER AS depth_pct, called::BIGINT AS n_called, caught::BIGINT AS n_caught,
       caught / nullif(t.pos, 0) AS capture_share, caught / called AS positive_rate,
       (caught / called) / nullif(t.pos / t.n, 0) AS lift
FROM g, t
"""


def compare_models_and_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Average Precision of each model and of the blend on the same leads, and what the blend gains over the days."""
    leads = blended_leads(spark, data_dir)
    names = [*(f"model_{seed}" for seed in S.SEEDS), "blend"]
    scores = F.array(*(F.struct(F.lit(c).alias("contender"), F.col(c).alias("score")) for c in names))
    days = average_precision(leads.select("assignment_date", "target", F.inline(scores)), ["contender", "assignment_date"])
    days = cut_lineage(days.select("contender", "assignment_date", "ap"))
    blend = F.max(F.when(F.col("contender") == "blend", F.col("ap"))).alias("blend_ap")
    days = days.join(days.groupBy("assignment_date").agg(F.max("ap").alias("best_ap"), blend), "assignment_date")
    gain, own = F.col("blend_ap") - F.col("ap"), F.col("contender") == "blend"
    report = days.groupBy("contender").agg(
        F.count("*").alias("n_days"),
        F.avg("ap").alias("daily_ap"),
        F.count_if(F.col("ap") >= F.col("best_ap") - 1e-9).alias("days_best"),
        F.avg(gain).alias("blend_gain"),
        F.stddev_samp(gain).alias("deviation"),
    )
    error = F.when(own, F.lit(0.0)).otherwise(F.col("deviation") / F.sqrt("n_days"))
    return report.select("contender", "n_days", "daily_ap", "days_best", "blend_gain", error.alias("blend_gain_se"))


COMPARE_MODELS_AND_BLEND_SQL = BLENDED_LEADS_SQL + """,
l AS (UNPIVOT (SELECT assignment_date, target, blend, model_42, model_2026, model_17 FROM b)
      ON blend, model_42, model_2026, model_17 INTO NAME contender VALUE score),
t AS (SELECT contender, assignment_date, score, count(*) AS n, sum(target) AS pos FROM l GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS cn, sum(pos) OVER w AS cp FROM t
      WINDOW w AS (PARTITION BY contender, assignment_date ORDER BY score DESC)),
p AS (SELECT contender, assignment_date, coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS ap FROM c GROUP BY ALL),
d AS (SELECT *, max(ap) OVER (PARTITION BY assignment_date) AS best,
             max(ap) FILTER (WHERE contender = 'blend') OVER (PARTITION BY assignment_date) AS blend_ap FROM p)
SELECT contender, count(*)::BIGINT AS n_days, avg(ap) AS daily_ap, count(*) FILTER (WHERE ap >= best - 1e-9)::BIGINT AS days_best,
       avg(blend_ap - ap) AS blend_gain,
       CASE WHEN contender = 'blend' THEN 0.0 ELSE stddev_samp(blend_ap - ap) / sqrt(count(*)) END AS blend_gain_se
FROM d GROUP BY contender
"""


def holdout_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out leads come from buyers that training already knows, per backtest fold and for the test leads.

    A buyer's status depends only on the first day they have a lead, and the first day of one that converted.
    """
    train, test = tables.train_leads(spark, data_dir), tables.test_leads(spark, data_dir)
    buyers = train.groupBy("user_id").agg(
        F.min("assignment_date").alias("seen"), F.min(F.when(F.col("target") == 1, F.col("assignment_date"))).alias("converted")
    )
    bounds = [(f"fold_{b[0]}", b[3], b[4]) for b in splits.fold_bounds(splits.distinct_dates(train))]
    folds = spark.createDataFrame(bounds, "holdout string, since date, until date")
    held = train.join(F.broadcast(folds), F.col("assignment_date").between(F.col("since"), F.col("until")))
    held = held.select("user_id", "holdout", "since", "target")
    everything = F.lit("9999-12-31").cast("date").alias("since")
    held = held.union(test.select("user_id", F.lit("test"), everything, F.lit(None).cast("int")))
    status = F.when(F.col("converted") < F.col("since"), "converted").when(F.col("seen") < F.col("since"), "seen").otherwise("new")
    counts = held.join(buyers, "user_id", "left").groupBy("holdout", status.alias("buyer_status"))
    counts = counts.agg(F.count("*").alias("n_leads"), F.sum("target").alias("n_positive"))
    return counts.withColumn("positive_rate", F.col("n_positive") / F.col("n_leads"))


HOLDOUT_BUYER_OVERLAP_SQL = """
WITH d AS (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i
           FROM (SELECT DISTINCT assignment_date FROM train_leads)),
f AS (SELECT 'fold_1' AS holdout, 6 AS s, 8 AS e UNION ALL SELECT 'fold_2', 9, 11
      UNION ALL SELECT 'fold_3', 12, (SELECT max(i) FROM d)),
h AS (SELECT holdout, a.assignment_date AS since, t.user_id, t.target
      FROM f JOIN d a ON a.i = f.s JOIN d z ON z.i = f.e JOIN train_leads t ON t.assignment_date BETWEEN a.assignment_date AND z.assignment_date
      UNION ALL SELECT 'test', DATE '9999-12-31', user_id, NULL FROM test_leads),
s AS (SELECT h.*, CASE WHEN EXISTS (SELECT 1 FROM train_leads t WHERE t.user_id = h.user_id AND t.assignment_date < since AND t.target = 1)
                       THEN 'converted'
                       WHEN EXISTS (SELECT 1 FROM train_leads t WHERE t.user_id = h.user_id AND t.assignment_date < since) THEN 'seen'
                       ELSE 'new' END AS buyer_status FROM h)
SELECT holdout, buyer_status, count(*)::BIGINT AS n_leads, sum(target)::BIGINT AS n_positive, sum(target) / count(*) AS positive_rate
FROM s GROUP BY holdout, buyer_status
"""
