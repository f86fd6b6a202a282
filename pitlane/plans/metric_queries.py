"""Ranking metrics, rank blending and splits over logged model scores.

Each job takes a SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import spec as S
from pitlane.functions.frames import attach_scalar
from pitlane.operators import checks, splits
from pitlane.operators.metrics import average_precision, daily_average_precision
from pitlane.operators.ranking import blend_ranks, within_group_rank
from pitlane.session import cut_lineage, job_dir
from pitlane.sources import sinks, tables

# DuckDB form of the within-group percentile rank of a score column.
PCT_RANK_SQL = (
    "(rank() OVER (PARTITION BY {g} ORDER BY {s}) - 1 + (count(*) OVER (PARTITION BY {g}, {s}) + 1) / 2.0)"
    " / count(*) OVER (PARTITION BY {g})"
)


def _scores_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated logged scores of known leads, with their assignment date and split."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    leads = train.select("lead_id", "assignment_date", "target", F.lit("train").alias("split")).unionByName(
        test.select("lead_id", "assignment_date", F.lit(None).cast("int").alias("target"), F.lit("test").alias("split"))
    )
    return tables.model_scores(spark, data_dir).join(leads, "lead_id")


def labelled_scores(spark: SparkSession, data_dir: str, *seeds: int) -> DataFrame:
    """The seeds' scores of training leads; fails where a label, score or date is missing."""
    wanted = F.col("model_seed").isin(*seeds)
    logged = tables.model_scores(spark, data_dir).where(wanted)
    checks.require_metric_inputs(checks.metric_input_report(logged, tables.train_leads(spark, data_dir)))
    return _scores_with_dates(spark, data_dir).where((F.col("split") == "train") & wanted)


def within_day_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-42 scores ranked within their assignment date, ties at their average rank."""
    scores = _scores_with_dates(spark, data_dir).where(F.col("model_seed") == 42)
    ranked = within_group_rank(scores, ["assignment_date"], "score", "pct_rank")
    return ranked.select("lead_id", "assignment_date", "score", "pct_rank")


WITHIN_DAY_PERCENTILE_RANK_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed = 42),
leads AS (SELECT lead_id, assignment_date FROM train_leads UNION ALL SELECT lead_id, assignment_date FROM test_leads),
j AS (SELECT s.lead_id, l.assignment_date, s.score FROM s JOIN leads l USING (lead_id))
SELECT lead_id, assignment_date, score, {PCT_RANK_SQL.format(g='assignment_date', s='score')} AS pct_rank FROM j
"""


def seed_ranks(scores: DataFrame) -> DataFrame:
    """Each seed's scores ranked within (seed, assignment date)."""
    return within_group_rank(scores, ["model_seed", "assignment_date"], "score", "pct_rank")


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean within-day rank over the three seeds; NULL unless all three scored the lead."""
    scores = _scores_with_dates(spark, data_dir).where(F.col("model_seed").isin(*S.SEEDS))
    blended = blend_ranks(seed_ranks(scores), ["lead_id", "assignment_date"], "model_seed", "pct_rank", len(S.SEEDS))
    return blended.select("lead_id", "assignment_date", "n_models", "blend_score")


RANK_BLEND_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed IN (42, 2026, 17)),
leads AS (SELECT lead_id, assignment_date FROM train_leads UNION ALL SELECT lead_id, assignment_date FROM test_leads),
j AS (SELECT s.lead_id, s.model_seed, l.assignment_date, s.score FROM s JOIN leads l USING (lead_id)),
r AS (SELECT *, {PCT_RANK_SQL.format(g='model_seed, assignment_date', s='score')} AS pr FROM j)
SELECT lead_id, assignment_date, CAST(count(DISTINCT model_seed) AS INTEGER) AS n_models,
       CASE WHEN count(DISTINCT model_seed) = 3 THEN sum(pr) / 3.0 END AS blend_score
FROM r GROUP BY lead_id, assignment_date
"""


def average_precision_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average Precision of model-42 scores over all training leads."""
    scores = labelled_scores(spark, data_dir, 42)
    return average_precision(scores, [], "target", "score")


AVERAGE_PRECISION_POOLED_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed = 42),
j AS (SELECT t.target, s.score FROM s JOIN train_leads t USING (lead_id)),
d AS (SELECT score, count(*) AS n, sum(target) AS pos FROM j GROUP BY score),
c AS (SELECT n, pos, sum(n) OVER (ORDER BY score DESC) AS cn, sum(pos) OVER (ORDER BY score DESC) AS cp FROM d)
SELECT CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_positive,
       coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS ap
FROM c
"""


def daily_average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP of model-42 scores per training date, and the unweighted mean over dates."""
    scores = labelled_scores(spark, data_dir, 42)
    return daily_average_precision(scores, "assignment_date", "target", "score").select(
        "assignment_date", "n_rows", "n_positive", "ap", "daily_mean"
    )


DAILY_AVERAGE_PRECISION_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed = 42),
j AS (SELECT t.assignment_date, t.target, s.score FROM s JOIN train_leads t USING (lead_id)),
d AS (SELECT assignment_date, score, count(*) AS n, sum(target) AS pos FROM j GROUP BY assignment_date, score),
c AS (
    SELECT assignment_date, n, pos,
           sum(n) OVER (PARTITION BY assignment_date ORDER BY score DESC) AS cn,
           sum(pos) OVER (PARTITION BY assignment_date ORDER BY score DESC) AS cp
    FROM d
), per_day AS (
    SELECT assignment_date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(pos) AS BIGINT) AS n_positive,
           coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS ap
    FROM c GROUP BY assignment_date
)
SELECT *, avg(ap) OVER () AS daily_mean FROM per_day
"""


def expanding_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three expanding folds over sorted distinct training dates, with their sizes."""
    train = tables.train_leads(spark, data_dir)
    bounds = splits.fold_bounds(splits.distinct_dates(train))
    folds = F.broadcast(splits.fold_table(spark, bounds))
    per_day = train.groupBy("assignment_date").agg(F.count("*").alias("_n"))
    joined = folds.join(per_day, per_day["assignment_date"] <= folds["valid_to"])
    sizes = joined.groupBy("fold").agg(
        F.sum(F.when(F.col("assignment_date") < F.col("valid_from"), F.col("_n")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("assignment_date") >= F.col("valid_from"), F.col("_n")).otherwise(0)).cast("long").alias("n_valid"),
    )
    return folds.join(sizes, "fold").select(
        "fold", "train_from", "train_to", "valid_from", "valid_to", "n_train", "n_valid"
    )


EXPANDING_DATE_FOLDS_SQL = """
WITH d AS (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i
           FROM (SELECT DISTINCT assignment_date FROM train_leads)),
n AS (SELECT max(i) AS last FROM d),
f AS (
    SELECT 1 AS fold, 6 AS s, 8 AS e UNION ALL SELECT 2, 9, 11 UNION ALL SELECT 3, 12, (SELECT last FROM n)
), b AS (
    SELECT f.fold, (SELECT assignment_date FROM d WHERE i = 0) AS train_from,
           (SELECT assignment_date FROM d WHERE i = f.s - 1) AS train_to,
           (SELECT assignment_date FROM d WHERE i = f.s) AS valid_from,
           (SELECT assignment_date FROM d WHERE i = f.e) AS valid_to
    FROM f
)
SELECT CAST(b.fold AS INTEGER) AS fold, b.train_from, b.train_to, b.valid_from, b.valid_to,
       CAST((SELECT count(*) FROM train_leads t WHERE t.assignment_date < b.valid_from) AS BIGINT) AS n_train,
       CAST((SELECT count(*) FROM train_leads t WHERE t.assignment_date BETWEEN b.valid_from AND b.valid_to) AS BIGINT)
         AS n_valid
FROM b
"""


def date_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fifth of distinct training dates becomes validation."""
    train = tables.train_leads(spark, data_dir)
    cutoff = splits.holdout_cutoff(splits.distinct_dates(train))
    return train.select(
        "lead_id",
        "assignment_date",
        F.when(F.col("assignment_date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("valid")).alias("part"),
        F.lit(cutoff).alias("cutoff_date"),
    )


DATE_HOLDOUT_SPLIT_SQL = """
WITH d AS (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i
           FROM (SELECT DISTINCT assignment_date FROM train_leads)),
c AS (SELECT assignment_date AS cutoff_date FROM d WHERE i = (SELECT floor(0.8 * count(*)) FROM d))
SELECT lead_id, assignment_date, CASE WHEN assignment_date < cutoff_date THEN 'train' ELSE 'valid' END AS part,
       cutoff_date
FROM train_leads, c
"""


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split within each label, seed 42, exact validation size."""
    train = tables.train_leads(spark, data_dir).select("lead_id", "target")
    return splits.stratified_split(train, "target", "lead_id", 0.2, 42).select("lead_id", "target", "part")


def fold_report_given_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and pooled AP of the logged three-seed blend on each backtest fold."""
    train = tables.train_leads(spark, data_dir)
    bounds = splits.fold_bounds(splits.distinct_dates(train))
    folds = F.broadcast(splits.fold_table(spark, bounds).select("fold", "valid_from", "valid_to"))
    scores = labelled_scores(spark, data_dir, *S.SEEDS)
    complete = scores.groupBy("lead_id").agg(F.countDistinct("model_seed").alias("_k")).where(
        F.col("_k") == len(S.SEEDS)
    )
    scores = scores.join(complete.select("lead_id"), "lead_id", "left_semi")
    valid = scores.join(
        folds, (F.col("assignment_date") >= F.col("valid_from")) & (F.col("assignment_date") <= F.col("valid_to"))
    )
    ranked = within_group_rank(valid, ["fold", "model_seed", "assignment_date"], "score", "pct_rank")
    blend = ranked.groupBy("fold", "lead_id", "assignment_date").agg(
        F.round(F.sum("pct_rank") / F.lit(float(len(S.SEEDS))), 12).alias("blend"), F.max("target").alias("target")
    )
    # One row per (fold, lead), read by both metrics: written once so the
    # ranking plan is not rerun by each of them.
    blend = cut_lineage(blend)
    per_day = daily_average_precision(blend, "assignment_date", "target", "blend", extra_groups=["fold"])
    daily = per_day.groupBy("fold").agg(
        F.count("*").alias("n_days"), F.first("daily_mean").alias("daily_ap"), F.sum("n_rows").alias("n_valid")
    )
    pooled = average_precision(blend, ["fold"], "target", "blend").select("fold", F.col("ap").alias("pooled_ap"))
    report = daily.join(pooled, "fold")
    means = report.agg(
        F.avg("daily_ap").alias("mean_of_folds"),
        (F.sum(F.col("daily_ap") * F.col("n_days")) / F.sum("n_days")).alias("day_weighted_mean"),
    )
    return attach_scalar(report, means).select(
        F.col("fold").cast("int").alias("fold"),
        F.col("n_valid").cast("long").alias("n_valid"),
        F.col("n_days").cast("long").alias("n_days"),
        "daily_ap",
        "pooled_ap",
        "mean_of_folds",
        "day_weighted_mean",
    )


FOLD_REPORT_GIVEN_SCORES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed IN (42, 2026, 17)),
j AS (SELECT s.lead_id, s.model_seed, s.score, t.assignment_date, t.target FROM s JOIN train_leads t USING (lead_id)),
complete AS (SELECT lead_id FROM j GROUP BY lead_id HAVING count(DISTINCT model_seed) = 3),
d AS (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i
      FROM (SELECT DISTINCT assignment_date FROM train_leads)),
n AS (SELECT max(i) AS last FROM d),
f AS (SELECT 1 AS fold, 6 AS s, 8 AS e UNION ALL SELECT 2, 9, 11 UNION ALL SELECT 3, 12, (SELECT last FROM n)),
fb AS (SELECT f.fold, (SELECT assignment_date FROM d WHERE i = f.s) AS vf,
              (SELECT assignment_date FROM d WHERE i = f.e) AS vt FROM f),
v AS (SELECT fb.fold, j.* FROM j JOIN complete USING (lead_id) JOIN fb ON j.assignment_date BETWEEN fb.vf AND fb.vt),
r AS (SELECT *, {PCT_RANK_SQL.format(g='fold, model_seed, assignment_date', s='score')} AS pr FROM v),
b AS (SELECT fold, lead_id, assignment_date, max(target) AS target, round(sum(pr) / 3.0, 12) AS blend
      FROM r GROUP BY fold, lead_id, assignment_date),
dd AS (SELECT fold, assignment_date, blend, count(*) AS n, sum(target) AS pos FROM b GROUP BY fold, assignment_date, blend),
dc AS (SELECT *, sum(n) OVER (PARTITION BY fold, assignment_date ORDER BY blend DESC) AS cn,
              sum(pos) OVER (PARTITION BY fold, assignment_date ORDER BY blend DESC) AS cp FROM dd),
pday AS (SELECT fold, assignment_date, coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS ap, sum(n) AS nr
         FROM dc GROUP BY fold, assignment_date),
pd AS (SELECT fold, blend, count(*) AS n, sum(target) AS pos FROM b GROUP BY fold, blend),
pc AS (SELECT *, sum(n) OVER (PARTITION BY fold ORDER BY blend DESC) AS cn,
              sum(pos) OVER (PARTITION BY fold ORDER BY blend DESC) AS cp FROM pd),
pooled AS (SELECT fold, coalesce(sum(pos * cp / cn) / nullif(sum(pos), 0), 0.0) AS pooled_ap FROM pc GROUP BY fold),
rep AS (SELECT fold, sum(nr) AS n_valid, count(*) AS n_days, avg(ap) AS daily_ap FROM pday GROUP BY fold)
SELECT CAST(fold AS INTEGER) AS fold, CAST(n_valid AS BIGINT) AS n_valid, CAST(n_days AS BIGINT) AS n_days,
       daily_ap, pooled_ap, avg(daily_ap) OVER () AS mean_of_folds,
       sum(daily_ap * n_days) OVER () / sum(n_days) OVER () AS day_weighted_mean
FROM rep JOIN pooled USING (fold)
"""


def blend_and_write_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Submission of blended within-day ranks from logged scores, checked, then written as CSV."""
    test = tables.test_leads(spark, data_dir)
    scores = tables.model_scores(spark, data_dir).where(F.col("model_seed").isin(*S.SEEDS))
    scores = scores.join(test.select("lead_id", "assignment_date"), "lead_id")
    blended = blend_ranks(seed_ranks(scores), ["lead_id"], "model_seed", "pct_rank", len(S.SEEDS), "score", False)
    submission = test.select("lead_id").join(blended.select("lead_id", "score"), "lead_id", "left")
    checks.require_valid_submission(submission, test)
    path = out_dir or job_dir(spark, "submission")
    sinks.write_submission(submission, path)
    return submission


BLEND_AND_WRITE_SUBMISSION_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE model_seed IN (42, 2026, 17)),
j AS (SELECT s.lead_id, s.model_seed, t.assignment_date, s.score FROM s JOIN test_leads t USING (lead_id)),
r AS (SELECT *, {PCT_RANK_SQL.format(g='model_seed, assignment_date', s='score')} AS pr FROM j)
SELECT t.lead_id, avg(r.pr) AS score
FROM test_leads t LEFT JOIN r USING (lead_id) GROUP BY t.lead_id
"""
