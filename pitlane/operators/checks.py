"""Data checks. Each returns its violation counts as a DataFrame; ``require_*`` raises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane import spec as S
from pitlane.functions.frames import unpivot_structs


def feature_columns(schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if f.name not in S.KEY_COLUMNS]


def schema_comparison(spark: SparkSession, train: DataFrame, test: DataFrame) -> DataFrame:
    """Feature columns of both tables by name, position and type."""
    a = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(feature_columns(train.schema))}
    b = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(feature_columns(test.schema))}
    names = list(a) + [n for n in b if n not in a]
    rows = []
    for n in names:
        pa, ta = a.get(n, (None, None))
        pb, tb = b.get(n, (None, None))
        rows.append((n, pa, pb, ta, tb, pa is not None and pa == pb and ta is not None and ta == tb))
    schema = "column_name string, position_train int, position_test int, type_train string, type_test string, matches boolean"
    return spark.createDataFrame(rows, schema)


def require_matching_schemas(report: DataFrame) -> None:
    bad = report.where(~F.col("matches")).limit(5).collect()
    if bad:
        raise ValueError("train and test feature columns differ: " + ", ".join(r["column_name"] for r in bad))


def submission_report(submission: DataFrame, test: DataFrame) -> DataFrame:
    """One row of violation counts for a submission against the test leads.

    Ids compare as exact text. A full outer join of per-id counts finds
    missing, unknown and repeated ids in one pass.
    """
    columns_ok = submission.columns == ["lead_id", "score"]
    score = F.col("score").cast("double") if "score" in submission.columns else F.lit(None).cast("double")
    sub = submission.select("lead_id", score.alias("score"))
    per_id = sub.groupBy("lead_id").agg(F.count("*").alias("_k"))
    ids = per_id.join(test.select("lead_id", F.lit(True).alias("_in_test")), "lead_id", "full_outer")
    id_counts = ids.agg(
        F.count_if(F.col("_k").isNull()).cast("long").alias("missing_ids"),
        F.count_if(F.col("_in_test").isNull()).cast("long").alias("unknown_ids"),
        F.count_if(F.col("_k") > 1).cast("long").alias("duplicate_ids"),
        F.count_if(F.col("_in_test").isNotNull()).cast("long").alias("n_test"),
    )
    row_counts = sub.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("score").isNull() | F.isnan("score")).cast("long").alias("null_scores"),
        F.count_if((F.col("score") < 0) | (F.col("score") > 1)).cast("long").alias("out_of_range"),
    )
    from pitlane.functions.frames import attach_scalar

    both = attach_scalar(row_counts, id_counts)
    passed = (
        F.lit(columns_ok)
        & (F.col("n_rows") == F.col("n_test"))
        & (F.col("missing_ids") == 0)
        & (F.col("unknown_ids") == 0)
        & (F.col("duplicate_ids") == 0)
        & (F.col("null_scores") == 0)
        & (F.col("out_of_range") == 0)
    )
    return both.select(
        "n_rows",
        "n_test",
        "missing_ids",
        "unknown_ids",
        "duplicate_ids",
        "null_scores",
        "out_of_range",
        F.lit(columns_ok).alias("columns_ok"),
        passed.alias("passed"),
    )


def require_valid_submission(submission: DataFrame, test: DataFrame) -> DataFrame:
    report = submission_report(submission, test)
    row = report.first()
    if not row["passed"]:
        raise ValueError(f"submission check failed: {row.asDict()}")
    return report


def metric_input_report(scores: DataFrame, train: DataFrame) -> DataFrame:
    """Per model seed: joined rows and missing labels, scores or dates."""
    joined = scores.join(train.select("lead_id", "target", "assignment_date"), "lead_id")
    agg = joined.groupBy("model_seed").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("target").isNull()).cast("long").alias("null_target"),
        F.count_if(F.col("score").isNull() | F.isnan("score")).cast("long").alias("null_score"),
        F.count_if(F.col("assignment_date").isNull()).cast("long").alias("null_date"),
    )
    return agg.withColumn(
        "passed", (F.col("null_target") == 0) & (F.col("null_score") == 0) & (F.col("null_date") == 0)
    )


def require_metric_inputs(report: DataFrame) -> None:
    bad = report.where(~F.col("passed")).collect()
    if bad:
        raise ValueError("metric inputs have gaps for seeds " + ", ".join(str(r["model_seed"]) for r in bad))


def counter_consistency(leads: DataFrame, table_name: str) -> DataFrame:
    """Per (base, window): NULL cells, negative values and shrinking windows.

    One aggregate over the table covers all 96 counters.
    """
    aggs = []
    for base in S.COUNTER_BASES:
        prev = None
        for w in S.COUNTER_WINDOWS:
            c = F.col(f"{base}_{w}d")
            aggs.append(F.count_if(c.isNull()).cast("long").alias(f"{base}|{w}|null"))
            aggs.append(F.count_if(c < 0).cast("long").alias(f"{base}|{w}|neg"))
            shrink = F.count_if(c < prev).cast("long") if prev is not None else F.lit(0).cast("long")
            aggs.append(shrink.alias(f"{base}|{w}|shrink"))
            prev = c
    wide = leads.agg(*aggs)
    structs = [
        F.struct(
            F.lit(base).alias("base"),
            F.lit(w).cast("int").alias("window_days"),
            F.col(f"`{base}|{w}|null`").alias("n_null"),
            F.col(f"`{base}|{w}|neg`").alias("n_negative"),
            F.col(f"`{base}|{w}|shrink`").alias("n_shrinking"),
        )
        for base in S.COUNTER_BASES
        for w in S.COUNTER_WINDOWS
    ]
    return unpivot_structs(wide.withColumn("table_name", F.lit(table_name)), ["table_name"], structs)
