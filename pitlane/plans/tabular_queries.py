"""Jobs that derive features from each lead's own row, and the full matrix.

Each job takes a SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables and serve as reference checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane import spec as S
from pitlane.operators import event_features as EF
from pitlane.operators import tabular
from pitlane.plans.event_queries import HISTORY_SQL_PRELUDE, load_history, load_stored_history
from pitlane.plans.matrix import build_feature_matrices
from pitlane.sources import tables


def _both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lead tables with the columns they share, stored values as they are."""
    train = tables.read_declared(spark, data_dir, "train_leads").drop("target")
    test = tables.read_declared(spark, data_dir, "test_leads")
    return train.unionByName(test)


_BOTH_SQL = "(SELECT * EXCLUDE (target) FROM train_leads UNION ALL BY NAME SELECT * FROM test_leads)"


def assignment_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir).select("lead_id", *tabular.time_of_day())


ASSIGNMENT_TIME_OF_DAY_SQL = f"""
WITH b AS (SELECT lead_id, CAST(hour(assignment_ts) * 60 + minute(assignment_ts) AS INTEGER) AS m FROM {_BOTH_SQL})
SELECT lead_id, m AS assignment_minute_of_day, sin(2 * pi() * m / 1440) AS assignment_hour_sin,
       cos(2 * pi() * m / 1440) AS assignment_hour_cos
FROM b
"""


def numeric_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or NaN) raw numeric feature values per lead."""
    frames = []
    for name in ("train_leads", "test_leads"):
        df = tables.read_declared(spark, data_dir, name)
        frames.append(df.select("lead_id", tabular.numeric_missing_count(df.schema)))
    return frames[0].unionByName(frames[1])


def _numeric_missing_sql() -> str:
    from pitlane.sources.tables import TEST_LEADS_SCHEMA
    from pyspark.sql import types as T

    flags = []
    for f in TEST_LEADS_SCHEMA.fields:
        if f.name in S.KEY_COLUMNS or isinstance(f.dataType, T.StringType):
            continue
        if isinstance(f.dataType, T.DoubleType):
            flags.append(f"CASE WHEN {f.name} IS NULL OR isnan({f.name}) THEN 1 ELSE 0 END")
        else:
            flags.append(f"CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END")
    total = " + ".join(flags)
    return f"SELECT lead_id, CAST({total} AS INTEGER) AS numeric_missing_count FROM {_BOTH_SQL}"


NUMERIC_MISSING_COUNT_SQL = _numeric_missing_sql()


def feature_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every stored lead-table column, and its counter family if any."""
    rows = []
    for name in ("train_leads", "test_leads"):
        rows += tabular.column_roles(name, tables.read_table(spark, data_dir, name).schema)
    schema = (
        "table_name string, column_name string, position int, role string, base string, "
        "window_days int, in_family boolean"
    )
    return spark.createDataFrame(rows, schema)


FEATURE_COLUMN_ROLES_SQL = """
WITH c AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position, data_type,
           CASE WHEN regexp_full_match(column_name, '(.+)_([0-9]+)d')
                THEN regexp_extract(column_name, '^(.+)_([0-9]+)d$', 1) END AS base,
           CASE WHEN regexp_full_match(column_name, '(.+)_([0-9]+)d')
                THEN CAST(regexp_extract(column_name, '^(.+)_([0-9]+)d$', 2) AS INTEGER) END AS window_days
    FROM information_schema.columns WHERE table_name IN ('train_leads', 'test_leads')
), fam AS (
    SELECT table_name, base FROM c WHERE window_days IN (1, 3, 7, 14, 30, 90)
    GROUP BY table_name, base HAVING count(DISTINCT window_days) = 6
)
SELECT c.table_name, c.column_name, c.position,
       CASE WHEN c.column_name IN ('lead_id', 'user_id', 'assignment_ts', 'assignment_date', 'target') THEN 'excluded'
            WHEN c.data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role,
       c.base, c.window_days,
       (f.base IS NOT NULL) AS in_family
FROM c LEFT JOIN fam f ON f.table_name = c.table_name AND f.base = c.base
"""


def counter_share_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.long_share_and_rate(_both(spark, data_dir))


def _share_rate_sql() -> str:
    parts = []
    for base in S.COUNTER_BASES:
        for s, l in S.WINDOW_PAIRS:
            xs, xl = f"{base}_{s}d", f"{base}_{l}d"
            parts.append(
                f"SELECT lead_id, '{base}' AS base, '{s}_{l}' AS pair, "
                f"({xs} + 0.5) / NULLIF({xl} + 1.0, 0) AS share, "
                f"{xs} / {s}.0 - {xl} / {l}.0 AS rate_delta FROM b"
            )
    return f"WITH b AS {_BOTH_SQL}\n" + "\nUNION ALL\n".join(parts)


COUNTER_SHARE_AND_RATE_SQL = _share_rate_sql()


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.long_increments(_both(spark, data_dir))


def _increments_sql() -> str:
    parts = []
    for base in S.COUNTER_BASES:
        for prev, cur in zip(S.COUNTER_WINDOWS[:-1], S.COUNTER_WINDOWS[1:]):
            parts.append(
                f"SELECT lead_id, '{base}' AS base, '{prev}_{cur}' AS step, "
                f"CAST({base}_{cur}d - {base}_{prev}d AS BIGINT) AS increment FROM b"
            )
    return f"WITH b AS {_BOTH_SQL}\n" + "\nUNION ALL\n".join(parts)


COUNTER_INCREMENTS_SQL = _increments_sql()


def funnel_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.long_funnel(_both(spark, data_dir))


def _funnel_sql() -> str:
    parts = []
    for name, num, den in S.FUNNEL_RATIOS:
        for w in S.COUNTER_WINDOWS:
            parts.append(
                f"SELECT lead_id, '{name}' AS ratio, CAST({w} AS INTEGER) AS window_days, "
                f"({num}_{w}d + 0.5) / NULLIF({den}_{w}d + 1.0, 0) AS value FROM b"
            )
    return f"WITH b AS {_BOTH_SQL}\n" + "\nUNION ALL\n".join(parts)


FUNNEL_RATIOS_SQL = _funnel_sql()


def engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.long_engagement(_both(spark, data_dir))


def _engagement_sql() -> str:
    parts = []
    for w in S.COUNTER_WINDOWS:
        cols = [f"{b}_{w}d" for b in S.ENGAGEMENT_BASES]
        all_null = " AND ".join(f"{c} IS NULL" for c in cols)
        total = " + ".join(f"coalesce({c}, 0)" for c in cols)
        parts.append(
            f"SELECT lead_id, CAST({w} AS INTEGER) AS window_days, "
            f"CAST(CASE WHEN {all_null} THEN NULL ELSE {total} END AS BIGINT) AS engagement_total FROM b"
        )
    return f"WITH b AS {_BOTH_SQL}\n" + "\nUNION ALL\n".join(parts)


ENGAGEMENT_TOTALS_SQL = _engagement_sql()


def categorical_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled text features per lead: lead categoricals and the last event's fields."""
    train, test, history = load_history(spark, data_dir)
    cats = list(S.LEAD_CATEGORICALS)
    leads = train.select("lead_id", *cats).unionByName(test.select("lead_id", *cats))
    last = EF.last_event(history).select("lead_id", "last_event_type", "last_event_ctx", "last_event_src")
    wide = leads.join(last, "lead_id", "left")
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(S.MISSING_TOKEN)).alias("value"))
        for c in cats
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(S.NO_EVENT_TOKEN)).alias("value"))
        for c in ("last_event_type", "last_event_ctx", "last_event_src")
    ]
    return wide.select("lead_id", F.inline(F.array(*structs)))


def _categorical_fill_sql() -> str:
    lead_parts = [
        f"SELECT lead_id, '{c}' AS column_name, coalesce({c}, '{S.MISSING_TOKEN}') AS value FROM {_BOTH_SQL}"
        for c in S.LEAD_CATEGORICALS
    ]
    ev_parts = [
        f"SELECT c.lead_id, '{name}' AS column_name, coalesce(l.{expr}, '{S.NO_EVENT_TOKEN}') AS value "
        f"FROM cutoffs c LEFT JOIN latest l USING (lead_id)"
        for name, expr in (("last_event_type", "t"), ("last_event_ctx", "x"), ("last_event_src", "s"))
    ]
    return (
        HISTORY_SQL_PRELUDE
        + """
, latest AS (
    SELECT lead_id, event_type AS t, ctx_seq AS x, printf('%.1f', src_slot) AS s FROM hist
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_ts DESC, event_id DESC) = 1
)
"""
        + "\nUNION ALL\n".join(lead_parts + ev_parts)
    )


CATEGORICAL_FILL_SQL = _categorical_fill_sql()


def tabular_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabular features of every lead: raw columns, time of day, missing count,
    counter dynamics, funnel ratios, engagement totals and filled categoricals."""
    train = tables.train_leads(spark, data_dir).drop("target")
    test = tables.test_leads(spark, data_dir)
    return tabular.tabular_features(train).unionByName(tabular.tabular_features(test))


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test matrices with one schema, stacked with a ``split`` column."""
    train, test, history = load_stored_history(spark, data_dir)
    m = build_feature_matrices(train, test, history)
    a = m.train.drop("target").withColumn("split", F.lit("train"))
    b = m.test.withColumn("split", F.lit("test"))
    return a.unionByName(b)
