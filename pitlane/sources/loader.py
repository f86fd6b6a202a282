"""Typed copies of the lead and event tables, and import of tables delivered as CSV.

Reading with the declared schemas fails on a missing column or a stored
type that differs; NaN in double columns becomes NULL; the event log keeps
one row per event id. Each run replaces its output folder's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources import tables

LOADED = ("train_leads", "test_leads", "lead_events")


def nan_cells(df: DataFrame) -> F.Column:
    """Number of NaN cells over the frame's double columns, as one aggregate."""
    counts = [
        F.count_if(F.isnan(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)
    ]
    return reduce(lambda a, b: a + b, counts, F.lit(0).cast("long"))


def load_typed(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed, cleaned copies below ``out_dir`` and report rows per table."""
    report = []
    for name in LOADED:
        raw = tables.read_declared(spark, data_dir, name)
        rows_read, nans = raw.agg(F.count("*"), nan_cells(raw)).first()
        clean = tables.clean_doubles(raw)
        if name == "lead_events":
            clean = tables.dedup_events(clean)
        target = f"{out_dir.rstrip('/')}/{name}"
        clean.write.mode("overwrite").parquet(target)
        rows_written = spark.read.parquet(target).count()
        report.append((name, int(rows_read), int(rows_written), int(nans)))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, nan_to_null bigint"
    )


def read_csv(spark: SparkSession, csv_dir: str, name: str) -> DataFrame:
    """A table from ``{name}.csv``, a UTF-8 file or a folder of them, with its declared columns and types.

    The header names the declared columns in their order. Cells with quotes, commas or line breaks stand in
    quotes, and quotes in them are doubled; all text is kept as it is. An empty cell or text is NULL. A header
    that differs, or a cell that does not fit its column's type, raises. As cells may have line breaks, a file
    is read by one task: deliver large tables in several files.
    """
    schema = tables.SCHEMAS[name]
    reader = spark.read.schema(schema).options(header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, escape='"')
    rows = reader.csv(f"{csv_dir.rstrip('/')}/{name}.csv")
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})


def import_csv(spark: SparkSession, csv_dir: str, data_dir: str, names: tuple[str, ...] = LOADED, replace: bool = False) -> None:
    """Write the CSV files of each table, read by ``read_csv``, as the Parquet table that every job reads.

    Importing over an existing table raises, unless it may be replaced.
    """
    for name in names:
        read_csv(spark, csv_dir, name).write.mode("overwrite" if replace else "error").parquet(tables.table_path(data_dir, name))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, missing cells and exact number of distinct values of every column.

    All columns are counted in one pass: cells are grouped by column and value before they are shuffled.
    """
    value = lambda f: F.col(f.name) + 0.0 if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
    cells = [F.struct(F.lit(k).alias("position"), value(f).cast("string").alias("value")) for k, f in enumerate(df.schema.fields, 1)]
    counts = df.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count("*").alias("n"))
    profile = counts.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_missing"),
        F.count("value").alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(table_name, c, k) for k, c in enumerate(df.columns, 1)], "table_name string, column_name string, position int")
    counted = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_rows", "n_missing", "n_distinct")]
    return names.join(profile, "position", "left").select("table_name", "column_name", "position", *counted)


def load_csv_tables(spark: SparkSession, csv_dir: str, data_dir: str) -> DataFrame:
    """Import the lead and event tables, replacing earlier ones, and profile every column of the typed tables."""
    import_csv(spark, csv_dir, data_dir, replace=True)
    profiles = [column_profile(tables.read_table(spark, data_dir, name), name) for name in LOADED]
    return reduce(DataFrame.unionByName, profiles)
