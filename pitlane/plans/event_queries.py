"""Jobs over each lead's point-in-time history.

Every job takes a SparkSession and the folder holding the tables, and returns
a DataFrame. History is each known lead's events with a time strictly before
its assignment, one row per event id; its age ``h`` is in fractional hours.
The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import decay_weight
from pitlane.operators import event_features as EF
from pitlane.operators.history import (
    HOURS,
    dealt,
    lead_cutoffs,
    point_in_time_history,
    require_unique_leads,
)
from pitlane.operators.ranking import within_group_rank
from pitlane.operators.visits import visits
from pitlane.session import job_dir, stored
from pitlane.sources import tables

# Shared DuckDB prelude: cutoffs of both lead tables, the deduplicated log
# with NaN as NULL, and the history with its age h in hours.
HISTORY_SQL_PRELUDE = """
WITH cutoffs AS (
    SELECT lead_id, assignment_ts, assignment_date, 'train' AS split FROM train_leads
    UNION ALL
    SELECT lead_id, assignment_ts, assignment_date, 'test' AS split FROM test_leads
), ev AS (
    SELECT event_id, lead_id, user_id, event_ts, event_type,
           CASE WHEN isnan(item_price_log) THEN NULL ELSE item_price_log END AS item_price_log,
           CASE WHEN isnan(src_slot) THEN NULL ELSE src_slot END AS src_slot,
           ctx_seq, logged_at
    FROM lead_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), hist AS (
    SELECT e.*, c.assignment_ts,
           date_diff('microsecond', e.event_ts, c.assignment_ts) / 3600000000.0 AS h
    FROM ev e JOIN cutoffs c USING (lead_id)
    WHERE e.event_ts < c.assignment_ts
)
"""


def load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train leads, test leads and the history; fails when a lead id repeats."""
    train = tables.train_leads(spark, data_dir)
    test = tables.test_leads(spark, data_dir)
    require_unique_leads(train, test)
    events = tables.raw_events(spark, data_dir)
    history = point_in_time_history(events, lead_cutoffs(train, test))
    return train, test, history


def load_stored_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``load_history``, with what the feature blocks read of the history written once for all of them."""
    train, test, history = load_history(spark, data_dir)
    return train, test, store_history(history)


def store_history(history: DataFrame) -> DataFrame:
    return stored(history.drop("user_id", "logged_at", "assignment_ts"), "history", together="lead_id")


def all_leads(train: DataFrame, test: DataFrame, *cols: str) -> DataFrame:
    return train.select("lead_id", *cols).unionByName(test.select("lead_id", *cols))


# ------------------------------------------------------------ the history


def point_in_time_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history rows themselves, with position and size within the lead."""
    _, _, history = load_history(spark, data_dir)
    seq = EF.sequence(history, carry=())
    return seq.select(
        "event_id",
        "lead_id",
        "event_ts",
        "event_type",
        "item_price_log",
        "src_slot",
        "ctx_seq",
        "assignment_ts",
        HOURS,
        "seq",
        "lead_rows",
    )


POINT_IN_TIME_HISTORY_SQL = HISTORY_SQL_PRELUDE + """
SELECT event_id, lead_id, event_ts, event_type, item_price_log, src_slot, ctx_seq, assignment_ts,
       h AS hours_before_assignment,
       row_number() OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS seq,
       count(*) OVER (PARTITION BY lead_id) AS lead_rows
FROM hist
"""


def daily_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who was most active just before assignment, ranked within each day.

    Count, recency and 24-hour decayed activity per lead (NULL without
    history), and the decay's continuous percentile rank among the same
    day's leads, after rounding the decay to 9 decimals so near-equal sums tie.
    """
    train, test, history = load_history(spark, data_dir)
    agg = history.groupBy("lead_id").agg(
        F.count("*").alias("event_count"),
        F.min(HOURS).alias("event_recency_hours"),
        F.sum(decay_weight(HOURS, 24)).alias("event_decay_24h"),
    )
    leads = all_leads(train, test, "assignment_date")
    feats = leads.join(agg, "lead_id", "left").withColumn("_d", F.round("event_decay_24h", 9))
    ranked = within_group_rank(feats, ["assignment_date"], "_d", "decay_rank")
    return ranked.select(
        "lead_id", "assignment_date", "event_count", "event_recency_hours", "event_decay_24h", "decay_rank"
    )


DAILY_ACTIVITY_RANK_SQL = HISTORY_SQL_PRELUDE + """
, agg AS (
    SELECT lead_id, count(*) AS event_count, min(h) AS event_recency_hours,
           sum(exp(-ln(2) / 24 * h)) AS event_decay_24h
    FROM hist GROUP BY lead_id
), base AS (
    SELECT c.lead_id, c.assignment_date, a.event_count, a.event_recency_hours, a.event_decay_24h,
           round(a.event_decay_24h, 9) AS d
    FROM cutoffs c LEFT JOIN agg a USING (lead_id)
)
SELECT lead_id, assignment_date, CAST(event_count AS BIGINT) AS event_count, event_recency_hours,
       event_decay_24h,
       CASE WHEN d IS NULL THEN NULL ELSE
         (rank() OVER (PARTITION BY assignment_date ORDER BY d NULLS LAST) - 1
          + (count(*) OVER (PARTITION BY assignment_date, d) + 1) / 2.0)
         / count(d) OVER (PARTITION BY assignment_date) END AS decay_rank
FROM base
"""


# --------------------------------------------------------- per-lead blocks


def lead_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """History size and extent for every lead; NULL for leads without history."""
    train, test, history = load_history(spark, data_dir)
    return all_leads(train, test).join(EF.activity_summary(history), "lead_id", "left")


LEAD_ACTIVITY_SUMMARY_SQL = HISTORY_SQL_PRELUDE + """
, agg AS (
    SELECT lead_id, count(*) AS event_count, min(h) AS event_recency_hours, max(h) AS event_oldest_hours,
           count(DISTINCT CAST(event_ts AS DATE)) AS event_active_days
    FROM hist GROUP BY lead_id
)
SELECT c.lead_id, CAST(a.event_count AS BIGINT) AS event_count, a.event_recency_hours, a.event_oldest_hours,
       a.event_oldest_hours - a.event_recency_hours AS event_active_span_hours,
       CAST(a.event_active_days AS BIGINT) AS event_active_days
FROM cutoffs c LEFT JOIN agg a USING (lead_id)
"""


def event_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.distinct_counts(history)


EVENT_DISTINCT_COUNTS_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id,
       CAST(count(DISTINCT event_type) AS BIGINT) AS event_type_nunique,
       CAST(count(DISTINCT ctx_seq) AS BIGINT) AS event_ctx_nunique,
       CAST(count(DISTINCT src_slot) AS BIGINT) AS event_src_nunique
FROM hist GROUP BY lead_id
"""


def event_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.value_stats(history)


EVENT_VALUE_STATS_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id,
       avg(item_price_log) AS event_price_mean, stddev_samp(item_price_log) AS event_price_std,
       min(item_price_log) AS event_price_min, max(item_price_log) AS event_price_max,
       avg(src_slot) AS event_src_mean, stddev_samp(src_slot) AS event_src_std,
       min(src_slot) AS event_src_min, max(src_slot) AS event_src_max
FROM hist GROUP BY lead_id
"""


def event_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    # Each lead's rows meet before they are counted, so a task keeps a few counts for each of its leads.
    return EF.entropy(dealt(history.select("lead_id", "event_type", "ctx_seq", "src_slot"), tables.raw_events(spark, data_dir).count(), "lead_id"))


EVENT_ENTROPY_SQL = HISTORY_SQL_PRELUDE + """
, tagged AS (
    SELECT lead_id, 'type' AS c, event_type AS v FROM hist
    UNION ALL SELECT lead_id, 'ctx', ctx_seq FROM hist
    UNION ALL SELECT lead_id, 'src', CAST(src_slot AS VARCHAR) FROM hist
), counts AS (
    SELECT lead_id, c, v, count(*) AS n FROM tagged GROUP BY lead_id, c, v
), totals AS (
    SELECT lead_id, c, sum(n) AS total FROM counts GROUP BY lead_id, c
), ent AS (
    SELECT k.lead_id, k.c, greatest(-sum((k.n / t.total) * ln(k.n / t.total)), 0.0) AS e
    FROM counts k JOIN totals t USING (lead_id, c) GROUP BY k.lead_id, k.c
)
SELECT lead_id,
       max(e) FILTER (WHERE c = 'type') AS event_type_entropy,
       max(e) FILTER (WHERE c = 'ctx') AS event_ctx_entropy,
       max(e) FILTER (WHERE c = 'src') AS event_src_entropy
FROM ent GROUP BY lead_id
"""


def last_event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.last_event(history)


LAST_EVENT_LOOKUP_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id, event_id AS last_event_id, event_type AS last_event_type, ctx_seq AS last_event_ctx,
       printf('%.1f', src_slot) AS last_event_src, item_price_log AS last_event_price
FROM hist
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) = 1
"""


def price_vs_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and last history price against the lead's own item price."""
    train, test, history = load_history(spark, data_dir)
    prices = history.groupBy("lead_id").agg(
        F.avg("item_price_log").alias("_mean"),
        F.max_by("item_price_log", F.struct("event_ts", "event_id")).alias("_last"),
    )
    leads = all_leads(train, test, F.col("item_price_log").alias("_own"))
    return leads.join(prices, "lead_id", "left").select(
        "lead_id",
        (F.col("_mean") - F.col("_own")).alias("event_price_minus_item"),
        (F.col("_last") - F.col("_own")).alias("last_event_price_minus_item"),
    )


PRICE_VS_ITEM_SQL = HISTORY_SQL_PRELUDE + """
, own AS (
    SELECT lead_id, CASE WHEN isnan(item_price_log) THEN NULL ELSE item_price_log END AS own
    FROM (SELECT lead_id, item_price_log FROM train_leads UNION ALL SELECT lead_id, item_price_log FROM test_leads)
), latest AS (
    SELECT lead_id, item_price_log AS last_price FROM hist
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) = 1
), agg AS (
    SELECT lead_id, avg(item_price_log) AS mean_price, max(l.last_price) AS last_price
    FROM hist JOIN latest l USING (lead_id) GROUP BY lead_id
)
SELECT o.lead_id, a.mean_price - o.own AS event_price_minus_item, a.last_price - o.own AS last_event_price_minus_item
FROM own o LEFT JOIN agg a USING (lead_id)
"""


# ------------------------------------------------------ per-category blocks


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.type_breakdown(history)


EVENT_TYPE_BREAKDOWN_SQL = HISTORY_SQL_PRELUDE + """
, totals AS (SELECT lead_id, count(*) AS total FROM hist GROUP BY lead_id)
SELECT h.lead_id, h.event_type, CAST(count(*) AS BIGINT) AS event_count, count(*) / max(t.total) AS share,
       min(h.h) AS recency_hours, avg(h.item_price_log) AS price_mean,
       CAST(nullif(count(*) FILTER (WHERE h.h <= 24), 0) AS BIGINT) AS count_1d,
       CAST(nullif(count(*) FILTER (WHERE h.h <= 72), 0) AS BIGINT) AS count_3d,
       CAST(nullif(count(*) FILTER (WHERE h.h <= 168), 0) AS BIGINT) AS count_7d,
       CAST(nullif(count(*) FILTER (WHERE h.h <= 336), 0) AS BIGINT) AS count_14d,
       CAST(nullif(count(*) FILTER (WHERE h.h <= 720), 0) AS BIGINT) AS count_30d
FROM hist h JOIN totals t USING (lead_id)
WHERE h.event_type IS NOT NULL
GROUP BY h.lead_id, h.event_type
"""


def event_context_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.context_breakdown(history)


EVENT_CONTEXT_BREAKDOWN_SQL = HISTORY_SQL_PRELUDE + """
, totals AS (SELECT lead_id, count(*) AS total FROM hist GROUP BY lead_id)
SELECT h.lead_id, h.ctx_seq, CAST(count(*) AS BIGINT) AS event_count, count(*) / max(t.total) AS share,
       min(h.h) AS recency_hours
FROM hist h JOIN totals t USING (lead_id)
WHERE h.ctx_seq IS NOT NULL
GROUP BY h.lead_id, h.ctx_seq
"""


def hour_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.hour_window_counts(history)


HOUR_WINDOW_COUNTS_SQL = HISTORY_SQL_PRELUDE + """
, w AS (SELECT unnest([1, 6, 12, 48, 120, 240, 504]) AS window_hours),
rows_in AS (
    SELECT h.lead_id, h.event_type, w.window_hours FROM hist h JOIN w ON h.h <= w.window_hours
)
SELECT lead_id, '*' AS event_type, CAST(window_hours AS INTEGER) AS window_hours, CAST(count(*) AS BIGINT) AS n_events
FROM rows_in GROUP BY lead_id, window_hours
UNION ALL
SELECT lead_id, event_type, CAST(window_hours AS INTEGER), CAST(count(*) AS BIGINT)
FROM rows_in WHERE event_type IS NOT NULL GROUP BY lead_id, event_type, window_hours
"""


def decayed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.decayed_activity(history)


DECAYED_ACTIVITY_SQL = HISTORY_SQL_PRELUDE + """
, hl AS (SELECT unnest([6, 24, 72, 168, 336, 720]) AS half_life_hours),
scoped AS (
    SELECT lead_id, 'all' AS scope, '*' AS value, h FROM hist
    UNION ALL SELECT lead_id, 'type', event_type, h FROM hist WHERE event_type IS NOT NULL
    UNION ALL SELECT lead_id, 'context', ctx_seq, h FROM hist WHERE ctx_seq IS NOT NULL
)
SELECT s.lead_id, s.scope, s.value, CAST(hl.half_life_hours AS INTEGER) AS half_life_hours,
       sum(exp(-ln(2) / hl.half_life_hours * s.h)) AS decay
FROM scoped s, hl
GROUP BY s.lead_id, s.scope, s.value, hl.half_life_hours
"""


def type_context_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.type_context_cross(history)


TYPE_CONTEXT_CROSS_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id, coalesce(event_type, 'nan') AS pair_type, coalesce(ctx_seq, 'nan') AS pair_ctx,
       CAST(count(*) AS BIGINT) AS event_count, min(h) AS recency_hours
FROM hist GROUP BY lead_id, coalesce(event_type, 'nan'), coalesce(ctx_seq, 'nan')
"""


# ------------------------------------------------------ order dependent


def inter_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.inter_event_gaps(EF.with_sequence(history))


INTER_EVENT_GAPS_SQL = HISTORY_SQL_PRELUDE + """
, g AS (
    SELECT lead_id,
           date_diff('microsecond', lag(event_ts) OVER (PARTITION BY lead_id ORDER BY event_ts, event_id), event_ts)
             / 3600000000.0 AS gap
    FROM hist
)
SELECT lead_id, avg(gap) AS event_gap_mean_hours, stddev_samp(gap) AS event_gap_std_hours, min(gap) AS event_gap_min_hours
FROM g GROUP BY lead_id
"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.type_transitions(EF.with_sequence(history))


TYPE_TRANSITIONS_SQL = HISTORY_SQL_PRELUDE + """
, s AS (
    SELECT lead_id, lag(event_type) OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS prev_type,
           event_type AS cur_type
    FROM hist
)
SELECT lead_id, prev_type, cur_type, CAST(count(*) AS BIGINT) AS n_transitions
FROM s WHERE prev_type IS NOT NULL AND cur_type IS NOT NULL
GROUP BY lead_id, prev_type, cur_type
"""


def type_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.type_change_count(EF.with_sequence(history))


TYPE_CHANGE_COUNT_SQL = HISTORY_SQL_PRELUDE + """
, s AS (
    SELECT lead_id, lag(event_type) OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS prev_type,
           event_type AS cur_type
    FROM hist
)
SELECT lead_id,
       CAST(count(*) FILTER (WHERE prev_type IS NOT NULL AND cur_type IS DISTINCT FROM prev_type) AS BIGINT)
         AS event_type_change_count
FROM s GROUP BY lead_id
"""


def recent_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, history = load_history(spark, data_dir)
    return EF.recent_events(history)


RECENT_EVENT_SEQUENCE_SQL = HISTORY_SQL_PRELUDE + """
, r AS (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) AS lag FROM hist
)
SELECT lead_id, CAST(lag AS INTEGER) AS lag, event_id, event_type, ctx_seq, printf('%.1f', src_slot) AS src,
       h AS recency_hours, item_price_log AS price
FROM r WHERE lag <= 5
"""


# ------------------------------------------------------------ vocabulary


def event_vocabulary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted distinct types, contexts, observed pairs and transitions of the history.

    Saved as Parquet in ``out_dir``, by default a new folder of the shared
    store; ``matrix.read_vocabulary`` gives it to scoring runs.
    """
    _, _, history = load_history(spark, data_dir)
    path = out_dir or f"{job_dir(spark, 'event_vocabulary')}/vocabulary"
    EF.vocabulary(EF.with_sequence(history)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


EVENT_VOCABULARY_SQL = HISTORY_SQL_PRELUDE + """
, s AS (
    SELECT *, lag(event_type) OVER (PARTITION BY lead_id ORDER BY event_ts, event_id) AS prev_type FROM hist
), items AS (
    SELECT 'type' AS kind, event_type AS value FROM s WHERE event_type IS NOT NULL
    UNION SELECT 'context', ctx_seq FROM s WHERE ctx_seq IS NOT NULL
    UNION SELECT 'pair', coalesce(event_type, 'nan') || '__' || coalesce(ctx_seq, 'nan') FROM s
    UNION SELECT 'transition', prev_type || '__' || event_type FROM s
      WHERE prev_type IS NOT NULL AND event_type IS NOT NULL
)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM items
"""


def vocabulary_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary items of test leads' history that training history never shows."""
    train, test, history = load_history(spark, data_dir)
    items = EF.vocabulary_items(EF.with_sequence(history))
    split = lead_cutoffs(train, test, with_split=True).select("lead_id", "split")
    tagged = items.join(split, "lead_id")
    train_vocab = tagged.where(F.col("split") == "train").select("kind", "value").distinct()
    test_counts = tagged.where(F.col("split") == "test").groupBy("kind", "value").agg(
        F.count("*").alias("n_test_events")
    )
    return test_counts.join(train_vocab, ["kind", "value"], "left_anti")


VOCABULARY_DRIFT_REPORT_SQL = HISTORY_SQL_PRELUDE + """
, s AS (
    SELECT h.*, c.split, lag(h.event_type) OVER (PARTITION BY h.lead_id ORDER BY h.event_ts, h.event_id) AS prev_type
    FROM hist h JOIN cutoffs c USING (lead_id)
), items AS (
    SELECT split, 'type' AS kind, event_type AS value FROM s WHERE event_type IS NOT NULL
    UNION ALL SELECT split, 'context', ctx_seq FROM s WHERE ctx_seq IS NOT NULL
    UNION ALL SELECT split, 'pair', coalesce(event_type, 'nan') || '__' || coalesce(ctx_seq, 'nan') FROM s
    UNION ALL SELECT split, 'transition', prev_type || '__' || event_type FROM s
      WHERE prev_type IS NOT NULL AND event_type IS NOT NULL
)
SELECT kind, value, CAST(count(*) AS BIGINT) AS n_test_events
FROM items i WHERE split = 'test'
  AND NOT EXISTS (SELECT 1 FROM items j WHERE j.split = 'train' AND j.kind = i.kind AND j.value = i.value)
GROUP BY kind, value
"""


# ----------------------------------------------------------- lead coverage


def leads_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads with no usable event before assignment, and their events at any time."""
    train, test, history = load_history(spark, data_dir)
    leads = lead_cutoffs(train, test, with_split=True)
    with_hist = history.select("lead_id").distinct()
    lonely = leads.join(with_hist, "lead_id", "left_anti")
    any_events = (
        tables.dedup_events(tables.raw_events(spark, data_dir))
        .groupBy("lead_id")
        .agg(F.count("*").alias("n_events_any"))
    )
    return lonely.join(any_events, "lead_id", "left").select(
        "lead_id", "split", "assignment_date", F.coalesce("n_events_any", F.lit(0)).cast("long").alias("n_events_any")
    )


LEADS_WITHOUT_HISTORY_SQL = HISTORY_SQL_PRELUDE + """
, anyev AS (SELECT lead_id, count(*) AS n FROM ev GROUP BY lead_id)
SELECT c.lead_id, c.split, c.assignment_date, CAST(coalesce(a.n, 0) AS BIGINT) AS n_events_any
FROM cutoffs c LEFT JOIN anyev a USING (lead_id)
WHERE c.lead_id NOT IN (SELECT lead_id FROM hist)
"""


def hot_lead_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 leads with the largest histories, which dominate per-lead work.

    A top-k report: history sizes are counted with a partial aggregate and
    only the 20 largest reach the final sort.
    """
    _, _, history = load_history(spark, data_dir)
    sizes = history.groupBy("lead_id").agg(F.count("*").alias("history_rows"))
    total = history.agg(F.count("*").alias("_all_history"))
    top = sizes.orderBy(F.col("history_rows").desc(), F.col("lead_id").asc()).limit(20)
    all_rows = (
        tables.dedup_events(tables.raw_events(spark, data_dir))
        .join(top.select("lead_id"), "lead_id", "left_semi")
        .groupBy("lead_id")
        .agg(F.count("*").alias("all_rows"))
    )
    from pyspark.sql import Window

    w = Window.orderBy(F.col("history_rows").desc(), F.col("lead_id").asc())
    from pitlane.functions.frames import attach_scalar

    out = attach_scalar(top.join(all_rows, "lead_id", "left"), total)
    return out.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "lead_id",
        "history_rows",
        F.coalesce("all_rows", F.lit(0)).cast("long").alias("all_rows"),
        (F.col("history_rows") / F.col("_all_history")).alias("share_of_history"),
    )


HOT_LEAD_SKEW_REPORT_SQL = HISTORY_SQL_PRELUDE + """
, sizes AS (SELECT lead_id, count(*) AS history_rows FROM hist GROUP BY lead_id),
total AS (SELECT count(*) AS t FROM hist),
anyev AS (SELECT lead_id, count(*) AS all_rows FROM ev GROUP BY lead_id),
ranked AS (
    SELECT s.lead_id, s.history_rows, a.all_rows, s.history_rows / (SELECT t FROM total) AS share_of_history,
           row_number() OVER (ORDER BY s.history_rows DESC, s.lead_id COLLATE "C" ASC) AS rank
    FROM sizes s LEFT JOIN anyev a USING (lead_id)
)
SELECT CAST(rank AS INTEGER) AS rank, lead_id, CAST(history_rows AS BIGINT) AS history_rows,
       CAST(all_rows AS BIGINT) AS all_rows, share_of_history
FROM ranked WHERE rank <= 20
"""


def as_logged_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full history against what had reached the log by the cutoff."""
    _, _, history = load_history(spark, data_dir)
    seen = F.col("logged_at") < F.col("assignment_ts")
    agg = history.groupBy("lead_id").agg(
        F.count("*").alias("full_count"),
        F.count_if(seen).cast("long").alias("seen_count"),
        F.min(F.when(seen, F.col(HOURS))).alias("seen_recency_hours"),
    )
    return agg.select(
        "lead_id",
        "full_count",
        "seen_count",
        (F.col("full_count") - F.col("seen_count")).alias("late_count"),
        "seen_recency_hours",
    )


AS_LOGGED_HISTORY_COUNTS_SQL = HISTORY_SQL_PRELUDE + """
SELECT lead_id, CAST(count(*) AS BIGINT) AS full_count,
       CAST(count(*) FILTER (WHERE logged_at < assignment_ts) AS BIGINT) AS seen_count,
       CAST(count(*) - count(*) FILTER (WHERE logged_at < assignment_ts) AS BIGINT) AS late_count,
       min(h) FILTER (WHERE logged_at < assignment_ts) AS seen_recency_hours
FROM hist GROUP BY lead_id
"""


def approx_history_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of history age per event type.

    ``percentile_approx`` merges fixed-size sketches, so a type with most of
    the rows costs no more memory than any other.
    """
    _, _, history = load_history(spark, data_dir)
    agg = history.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        F.percentile_approx(HOURS, [0.25, 0.5, 0.75, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "event_type",
        "n_events",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


def event_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full wide event block for every lead with history."""
    from pitlane.plans.matrix import learn_vocabulary

    _, _, history = load_stored_history(spark, data_dir)
    vocab = learn_vocabulary(history)
    return EF.wide_event_features(history, vocab)


def lead_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lead's history as site visits, split where the buyer paused for more than 30 minutes."""
    _, _, history = load_history(spark, data_dir)
    return visits(history, ("chat_open", "call_click"))


LEAD_VISITS_SQL = HISTORY_SQL_PRELUDE + """
, p AS (SELECT *, lag(event_ts) OVER w AS before FROM hist WINDOW w AS (PARTITION BY lead_id ORDER BY event_ts, event_id)),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR event_ts - before > INTERVAL 30 MINUTE)
                OVER (PARTITION BY lead_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS visit_no FROM p)
SELECT lead_id, visit_no, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE event_type IN ('chat_open', 'call_click'))::BIGINT AS n_contacts, min(h) AS hours_before_assignment
FROM n GROUP BY lead_id, visit_no
"""

FUNNEL_STAGES = {"view_share": "item_view", "favorite_share": "favorite", "chat_share": "chat_open", "call_share": "call_click"}


def lead_event_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignment date, the shares of leads whose history has a view, a favorite, a chat and a call."""
    train, test, history = load_history(spark, data_dir)
    reached = [F.max((F.col("event_type") == kind).cast("int")).alias(stage) for stage, kind in FUNNEL_STAGES.items()]
    leads = all_leads(train, test, "assignment_date").join(history.groupBy("lead_id").agg(*reached), "lead_id", "left")
    shares = [F.avg(F.coalesce(stage, F.lit(0))).alias(stage) for stage in FUNNEL_STAGES]
    return leads.groupBy("assignment_date").agg(F.count("*").alias("n_leads"), *shares)


LEAD_EVENT_FUNNEL_BY_DAY_SQL = HISTORY_SQL_PRELUDE + ", k AS (SELECT lead_id, " + ", ".join(
    f"max((event_type = '{kind}')::INT) AS {stage}" for stage, kind in FUNNEL_STAGES.items()
) + " FROM hist GROUP BY lead_id) SELECT assignment_date, count(*)::BIGINT AS n_leads, " + ", ".join(
    f"avg(coalesce({stage}, 0)) AS {stage}" for stage in FUNNEL_STAGES
) + " FROM cutoffs LEFT JOIN k USING (lead_id) GROUP BY assignment_date"
