"""Input checks and table reports run before features are built.

Each job takes a SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import spec as S
from pitlane.functions.columns import hours_between
from pitlane.operators import checks
from pitlane.operators.history import duplicate_lead_ids, lead_cutoffs
from pitlane.sources import tables


def lead_id_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead ids repeated across both lead tables; raises when there are any."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    dupes = duplicate_lead_ids(train, test)
    if dupes.limit(1).count() > 0:
        raise ValueError("lead_id repeats across train_leads and test_leads")
    return dupes


LEAD_ID_UNIQUENESS_CHECK_SQL = """
WITH both_tables AS (
    SELECT lead_id, 1 AS t, 0 AS s FROM train_leads UNION ALL SELECT lead_id, 0, 1 FROM test_leads
)
SELECT lead_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(sum(t) AS BIGINT) AS in_train,
       CAST(sum(s) AS BIGINT) AS in_test
FROM both_tables GROUP BY lead_id HAVING count(*) > 1
"""


def train_test_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns of both tables by name, position and type; raises on a mismatch."""
    train = tables.read_table(spark, data_dir, "train_leads")
    test = tables.read_table(spark, data_dir, "test_leads")
    report = checks.schema_comparison(spark, train, test)
    checks.require_matching_schemas(report)
    return report


def submission_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Violation counts of the candidate submission against the test leads.

    With ``strict`` a submission that fails raises; otherwise its counts are
    returned whatever they are.
    """
    sub = tables.submission_candidates(spark, data_dir)
    test = tables.read_table(spark, data_dir, "test_leads")
    if strict:
        checks.require_valid_submission(sub, test)
    return checks.submission_report(sub, test)


SUBMISSION_CHECK_SQL = """
WITH per_id AS (SELECT lead_id, count(*) AS k FROM submission_candidates GROUP BY lead_id),
ids AS (SELECT p.k, t.lead_id AS tid FROM per_id p FULL OUTER JOIN test_leads t USING (lead_id)),
rowc AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS null_scores,
           count(*) FILTER (WHERE score < 0 OR score > 1) AS out_of_range
    FROM submission_candidates
),
idc AS (
    SELECT count(*) FILTER (WHERE k IS NULL) AS missing_ids,
           count(*) FILTER (WHERE tid IS NULL) AS unknown_ids,
           count(*) FILTER (WHERE k > 1) AS duplicate_ids,
           count(*) FILTER (WHERE tid IS NOT NULL) AS n_test
    FROM ids
)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_test AS BIGINT) AS n_test, CAST(missing_ids AS BIGINT) AS missing_ids,
       CAST(unknown_ids AS BIGINT) AS unknown_ids, CAST(duplicate_ids AS BIGINT) AS duplicate_ids,
       CAST(null_scores AS BIGINT) AS null_scores, CAST(out_of_range AS BIGINT) AS out_of_range,
       true AS columns_ok,
       (n_rows = n_test AND missing_ids = 0 AND unknown_ids = 0 AND duplicate_ids = 0
        AND null_scores = 0 AND out_of_range = 0) AS passed
FROM rowc, idc
"""


def metric_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seed, gaps in the labels, scores and dates a metric would read; raises on any."""
    scores = tables.model_scores(spark, data_dir)
    train = tables.train_leads(spark, data_dir)
    report = checks.metric_input_report(scores, train)
    checks.require_metric_inputs(report)
    return report


METRIC_INPUT_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores)
SELECT s.model_seed, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE t.target IS NULL) AS BIGINT) AS null_target,
       CAST(count(*) FILTER (WHERE s.score IS NULL OR isnan(s.score)) AS BIGINT) AS null_score,
       CAST(count(*) FILTER (WHERE t.assignment_date IS NULL) AS BIGINT) AS null_date,
       (count(*) FILTER (WHERE t.target IS NULL) = 0 AND count(*) FILTER (WHERE s.score IS NULL OR isnan(s.score)) = 0
        AND count(*) FILTER (WHERE t.assignment_date IS NULL) = 0) AS passed
FROM s JOIN train_leads t USING (lead_id)
GROUP BY s.model_seed
"""


def counter_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter cells that cannot be right: negative, or smaller than the next shorter window."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    return checks.counter_consistency(train, "train_leads").unionByName(
        checks.counter_consistency(test, "test_leads")
    )


def _counter_consistency_sql() -> str:
    parts = []
    for table in ("train_leads", "test_leads"):
        for base in S.COUNTER_BASES:
            prev = None
            for w in S.COUNTER_WINDOWS:
                c = f"{base}_{w}d"
                shrink = f"count(*) FILTER (WHERE {c} < {prev})" if prev else "0"
                parts.append(
                    f"SELECT '{table}' AS table_name, '{base}' AS base, CAST({w} AS INTEGER) AS window_days, "
                    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
                    f"CAST(count(*) FILTER (WHERE {c} < 0) AS BIGINT) AS n_negative, "
                    f"CAST({shrink} AS BIGINT) AS n_shrinking FROM {table}"
                )
                prev = c
    return "\nUNION ALL\n".join(parts)


COUNTER_CONSISTENCY_CHECK_SQL = _counter_consistency_sql()


def event_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id with every column unchanged, and its delivery count.

    Groups by event id, so the rows spread evenly whatever the lead skew.
    """
    events = tables.read_declared(spark, data_dir, "lead_events")
    others = [c for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count("*").alias("copies")
    )


EVENT_LOG_DEDUP_SQL = """
SELECT event_id, any_value(lead_id) AS lead_id, any_value(user_id) AS user_id, any_value(event_ts) AS event_ts,
       any_value(event_type) AS event_type, any_value(item_price_log) AS item_price_log,
       any_value(src_slot) AS src_slot, any_value(ctx_seq) AS ctx_seq, any_value(logged_at) AS logged_at,
       CAST(count(*) AS BIGINT) AS copies
FROM lead_events GROUP BY event_id
"""


def leakage_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead table and day: events the point-in-time filter keeps and removes."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    leads = lead_cutoffs(train, test, with_split=True)
    events = tables.dedup_events(tables.raw_events(spark, data_dir)).select("lead_id", "event_ts")
    joined = events.join(leads, "lead_id")
    t, cut = F.col("event_ts"), F.col("assignment_ts")
    per_day = joined.groupBy("split", "assignment_date").agg(
        F.count_if(t < cut).cast("long").alias("kept"),
        F.count_if(t == cut).cast("long").alias("at_cutoff"),
        F.count_if(t > cut).cast("long").alias("after_cutoff"),
        F.count_if(t.isNull()).cast("long").alias("null_time"),
    )
    n_leads = leads.groupBy("split", "assignment_date").agg(F.count("*").alias("n_leads"))
    out = n_leads.join(per_day, ["split", "assignment_date"], "left")
    return out.select(
        "split",
        "assignment_date",
        "n_leads",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("kept", "at_cutoff", "after_cutoff", "null_time")],
    )


LEAKAGE_FILTER_AUDIT_SQL = """
WITH leads AS (
    SELECT lead_id, assignment_ts, assignment_date, 'train' AS split FROM train_leads
    UNION ALL SELECT lead_id, assignment_ts, assignment_date, 'test' FROM test_leads
), ev AS (SELECT DISTINCT event_id, lead_id, event_ts FROM lead_events),
per_lead AS (
    SELECT l.split, l.assignment_date,
           count(e.event_id) FILTER (WHERE e.event_ts < l.assignment_ts) AS kept,
           count(e.event_id) FILTER (WHERE e.event_ts = l.assignment_ts) AS at_cutoff,
           count(e.event_id) FILTER (WHERE e.event_ts > l.assignment_ts) AS after_cutoff,
           count(e.event_id) FILTER (WHERE e.event_id IS NOT NULL AND e.event_ts IS NULL) AS null_time
    FROM leads l LEFT JOIN ev e USING (lead_id)
    GROUP BY l.split, l.assignment_date, l.lead_id
)
SELECT split, assignment_date, CAST(count(*) AS BIGINT) AS n_leads, CAST(sum(kept) AS BIGINT) AS kept,
       CAST(sum(at_cutoff) AS BIGINT) AS at_cutoff, CAST(sum(after_cutoff) AS BIGINT) AS after_cutoff,
       CAST(sum(null_time) AS BIGINT) AS null_time
FROM per_lead GROUP BY split, assignment_date
"""


def orphan_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, events whose lead id is in neither lead table."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    known = lead_cutoffs(train, test).select("lead_id")
    events = tables.dedup_events(tables.raw_events(spark, data_dir)).select("lead_id", "event_ts")
    orphans = events.join(known, "lead_id", "left_anti")
    return orphans.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("orphan_events"),
        F.countDistinct("lead_id").alias("orphan_leads"),
    )


ORPHAN_EVENT_REPORT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, lead_id, event_ts FROM lead_events),
known AS (SELECT lead_id FROM train_leads UNION ALL SELECT lead_id FROM test_leads)
SELECT CAST(event_ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS orphan_events,
       CAST(count(DISTINCT lead_id) AS BIGINT) AS orphan_leads
FROM ev WHERE lead_id NOT IN (SELECT lead_id FROM known)
GROUP BY CAST(event_ts AS DATE)
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, positive rate and date span of both lead tables.

    ``preview_rows`` gives the few-row look a person would print; it is not
    part of the result.
    """
    frames = []
    for name in ("train_leads", "test_leads"):
        df = tables.read_table(spark, data_dir, name)
        rate = F.avg(F.col("target").cast("double")) if "target" in df.columns else F.lit(None).cast("double")
        frames.append(
            df.agg(
                F.count("*").alias("n_rows"),
                rate.alias("positive_rate"),
                F.countDistinct("assignment_date").alias("n_days"),
                F.min("assignment_date").alias("first_date"),
                F.max("assignment_date").alias("last_date"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                "positive_rate",
                "n_days",
                "first_date",
                "last_date",
            )
        )
    return frames[0].unionByName(frames[1])


def preview_rows(spark: SparkSession, data_dir: str, name: str, n: int = 5) -> DataFrame:
    return tables.read_table(spark, data_dir, name).limit(n)


TABLE_PROFILE_SQL = """
SELECT 'train_leads' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'train_leads') AS INTEGER) AS n_columns,
       avg(target) AS positive_rate, CAST(count(DISTINCT assignment_date) AS BIGINT) AS n_days,
       min(assignment_date) AS first_date, max(assignment_date) AS last_date
FROM train_leads
UNION ALL
SELECT 'test_leads', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'test_leads') AS INTEGER),
       CAST(NULL AS DOUBLE), CAST(count(DISTINCT assignment_date) AS BIGINT), min(assignment_date), max(assignment_date)
FROM test_leads
"""


def target_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    train = tables.train_leads(spark, data_dir)
    return train.groupBy("assignment_date").agg(
        F.count("*").alias("n_leads"),
        F.count_if(F.col("target") == 1).cast("long").alias("n_positive"),
        (F.count_if(F.col("target") == 1) / F.count("*")).alias("positive_rate"),
    )


TARGET_RATE_BY_DAY_SQL = """
SELECT assignment_date, CAST(count(*) AS BIGINT) AS n_leads,
       CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE target = 1) / count(*) AS positive_rate
FROM train_leads GROUP BY assignment_date
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events reach the log, per event day."""
    events = tables.dedup_events(tables.raw_events(spark, data_dir)).where(F.col("event_ts").isNotNull())
    delay = hours_between("event_ts", "logged_at")
    return events.groupBy(F.to_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("n_events"),
        F.count_if(delay > 1).cast("long").alias("late_1h"),
        F.count_if(delay > 24).cast("long").alias("late_1d"),
        F.count_if(delay < 0).cast("long").alias("negative_delay"),
        F.max(delay).alias("max_delay_hours"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH ev AS (
    SELECT DISTINCT event_id, event_ts, logged_at FROM lead_events WHERE event_ts IS NOT NULL
), d AS (
    SELECT CAST(event_ts AS DATE) AS event_date, date_diff('microsecond', event_ts, logged_at) / 3600000000.0 AS delay
    FROM ev
)
SELECT event_date, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE delay > 1) AS BIGINT) AS late_1h,
       CAST(count(*) FILTER (WHERE delay > 24) AS BIGINT) AS late_1d,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS negative_delay,
       max(delay) AS max_delay_hours
FROM d GROUP BY event_date
"""


def approx_daily_active_leads(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per event day: exact distinct events, approximate distinct leads and buyers.

    The distinct leads and buyers use HyperLogLog++ sketches (relative error
    ``rsd``), which merge on the map side; copies of an event do not change a
    distinct count, so the log is read without deduplication for them.
    """
    events = tables.raw_events(spark, data_dir).where(F.col("event_ts").isNotNull())
    day = F.to_date("event_ts").alias("event_date")
    approx = events.groupBy(day).agg(
        F.approx_count_distinct("lead_id", rsd).alias("active_leads"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"),
    )
    exact = events.select("event_id", "event_ts").dropDuplicates(["event_id"]).groupBy(day).agg(
        F.count("*").alias("n_events")
    )
    return exact.join(approx, "event_date").select("event_date", "n_events", "active_leads", "active_users")


def categorical_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and value: rows in train and test, and values new in test."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)

    def long(df: DataFrame, is_train: int) -> DataFrame:
        structs = [
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(S.MISSING_TOKEN)).alias("value"))
            for c in S.LEAD_CATEGORICALS
        ]
        return df.select(F.inline(F.array(*structs))).withColumn("_train", F.lit(is_train))

    both = long(train, 1).unionByName(long(test, 0))
    agg = both.groupBy("column_name", "value").agg(
        F.count_if(F.col("_train") == 1).cast("long").alias("n_train"),
        F.count_if(F.col("_train") == 0).cast("long").alias("n_test"),
    )
    return agg.withColumn("unseen_in_train", (F.col("n_train") == 0) & (F.col("n_test") > 0))


def _categorical_level_drift_sql() -> str:
    parts = []
    for table, flag in (("train_leads", 1), ("test_leads", 0)):
        for c in S.LEAD_CATEGORICALS:
            parts.append(f"SELECT '{c}' AS column_name, coalesce({c}, '{S.MISSING_TOKEN}') AS value, {flag} AS tr FROM {table}")
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({union})
SELECT column_name, value, CAST(count(*) FILTER (WHERE tr = 1) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE tr = 0) AS BIGINT) AS n_test,
       (count(*) FILTER (WHERE tr = 1) = 0 AND count(*) FILTER (WHERE tr = 0) > 0) AS unseen_in_train
FROM v GROUP BY column_name, value
"""


CATEGORICAL_LEVEL_DRIFT_SQL = _categorical_level_drift_sql()
