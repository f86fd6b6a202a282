"""Declared schemas and readers for the lead tables, the event log and score logs.

Every reader takes the folder that holds the tables; the tables are Parquet
files named ``{table}.parquet`` (a file or a folder of parts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane import spec
from pitlane.functions.columns import nan_to_null


def _lead_fields(with_target: bool) -> list[T.StructField]:
    fields = [
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("assignment_ts", T.TimestampNTZType(), False),
        T.StructField("assignment_date", T.DateType(), False),
    ]
    if with_target:
        fields.append(T.StructField("target", T.IntegerType(), True))
    fields += [T.StructField(c, T.StringType(), True) for c in spec.LEAD_CATEGORICALS]
    fields += [T.StructField(c, T.IntegerType(), True) for c in spec.ASSIGNMENT_CONTEXT]
    fields += [T.StructField(c, T.LongType(), True) for c in spec.LEAD_LONG_SCALARS]
    fields += [T.StructField(c, T.DoubleType(), True) for c in spec.LEAD_DOUBLE_SCALARS]
    fields += [
        T.StructField(f"{base}_{w}d", T.LongType(), True)
        for base in spec.COUNTER_BASES
        for w in spec.COUNTER_WINDOWS
    ]
    return fields


TRAIN_LEADS_SCHEMA = T.StructType(_lead_fields(with_target=True))
TEST_LEADS_SCHEMA = T.StructType(_lead_fields(with_target=False))

LEAD_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_ts", T.TimestampNTZType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("item_price_log", T.DoubleType(), True),
        T.StructField("src_slot", T.DoubleType(), True),
        T.StructField("ctx_seq", T.StringType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), False),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("model_seed", T.IntegerType(), False),
        T.StructField("score", T.DoubleType(), False),
        T.StructField("scored_at", T.TimestampNTZType(), False),
    ]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.StringType(), False),
        T.StructField("score", T.DoubleType(), True),
    ]
)

SCHEMAS = {
    "train_leads": TRAIN_LEADS_SCHEMA,
    "test_leads": TEST_LEADS_SCHEMA,
    "lead_events": LEAD_EVENTS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "submission_candidates": SUBMISSION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is, with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a stored schema and a declared one, by name and type.

    Nullability is not compared: storage may mark any column nullable.
    """
    problems = []
    stored = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    return problems


def read_declared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and fail unless it carries the declared columns and types.

    Returns the declared columns in declared order.
    """
    declared = SCHEMAS[name]
    df = read_table(spark, data_dir, name)
    problems = schema_mismatches(df.schema, declared)
    if problems:
        raise ValueError(f"{name} does not match its declared schema: " + "; ".join(problems))
    return df.select([f.name for f in declared.fields])


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column."""
    return df.select(
        [
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def train_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_doubles(read_declared(spark, data_dir, "train_leads"))


def test_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_doubles(read_declared(spark, data_dir, "test_leads"))


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as delivered, copies included, NaN turned into NULL."""
    return clean_doubles(read_declared(spark, data_dir, "lead_events"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical, so any one is kept.

    Shuffles by event_id, which spreads rows evenly whatever the lead skew.
    """
    return events.dropDuplicates(["event_id"])


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores with repeated identical rows counted once."""
    return read_declared(spark, data_dir, "model_scores").dropDuplicates()


def submission_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submission_candidates")


def lead_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train leads, test leads and the deduplicated event log."""
    return (
        train_leads(spark, data_dir),
        test_leads(spark, data_dir),
        dedup_events(raw_events(spark, data_dir)),
    )
