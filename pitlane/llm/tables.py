"""Reading the corpus tables and walking sorted Arrow rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).alias("text")


def hash_fraction(column: Column, seed: int) -> Column:
    """A repeatable number from 0 up to 1 for a row, from the hash of its key."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by the hash of ``key``; all of them if there are fewer."""
    total = df.count()
    return df if total <= rows else df.where(hash_fraction(F.col(key), seed) < rows / total)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for callers that turn them into Python objects."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def light_batches(rows: Iterable[dict], heavy: str, schema: pa.Schema, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches that end once their ``heavy`` values hold ``most_bytes``, however many rows that is."""
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row[heavy])
        if size >= most_bytes or len(out) >= 10_000:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups and the first row of each group; the rows must come sorted by ``key``.

    Holds an Arrow batch and the rows of one key, so a caller bounds the size of a group.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest else table
        keys = table.column(key).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(keys) and len(cuts) > 1:
            yield table.slice(0, cuts[-1]).combine_chunks(), cuts[:-1]
        rest = table.slice(cuts[-1]) if len(keys) else rest
    if rest:
        yield rest.combine_chunks(), np.array([0])
