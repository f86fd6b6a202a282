"""Document fingerprints that tell how much of one text is in another.

A fingerprint keeps the shingle hashes of its text below a fixed threshold, the same for all texts. So two
fingerprints can be merged or compared whatever the sizes of their texts, and they grow with the text. The
fraction of hashes below the threshold trades size for accuracy; texts of a few words feel it most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.shingles import ShingleHasher
from pitlane.llm.tables import read, whole_text

#: One in so many hashes is kept. With 1 all are, and likeness is exact.
SCALE = 2


def sketch(hashes: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The hashes up to the threshold, or the smallest one if none is; ``hashes`` are sorted.

    The sketch of two sketches' union is the sketch of the two texts' union.
    """
    kept = hashes[: np.searchsorted(hashes, np.uint64(((1 << 64) - 1) // scale), side="right")]
    return kept if len(kept) else hashes[:1]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sketches; texts without words resemble each other alone."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Share of the first sketch that is in the second: how much of a short text a long one holds."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def as_text(kept: np.ndarray) -> str:
    return kept.astype(">u8").tobytes().hex()


def with_following(df: DataFrame) -> DataFrame:
    """Puts the documents in ascending order, in groups, each with the row that follows its last one.

    Returns ``doc_id``, ``text``, ``part`` (the group) and ``extra``, true for the row that follows. The
    groups are ranges of ``doc_id``; only each range's first row is copied, to the range before it. After
    the last document comes the first. Rows without a ``doc_id`` come first.
    """
    spark = df.sparkSession
    text = df.select("doc_id", whole_text()).withColumn("_at", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = text.where("doc_id is not null").approxQuantile("_at", [k / parts for k in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        text = Bucketizer(splits=splits, inputCol="_at", outputCol="_part").transform(text)
    else:
        text = text.withColumn("_part", F.lit(0.0))
    # One row for each range, so no more than ``parts``.
    firsts = text.groupBy("_part").agg(F.min("_at").alias("first")).orderBy("_part").collect()
    before = [(row.first, firsts[k - 1]._part) for k, row in enumerate(firsts)]
    before = spark.createDataFrame(before, "_first double, _before double")
    rows = text.join(F.broadcast(before), F.col("_at") == F.col("_first"), "left")
    place = lambda part, extra: F.struct(part.cast("int").alias("part"), F.lit(extra).alias("extra"))
    places = F.array(place(F.col("_part"), False), F.when(F.col("_before").isNotNull(), place(F.col("_before"), True)))
    rows = rows.select("doc_id", "text", F.inline(F.array_compact(places)))
    return rows.repartition("part").sortWithinPartitions("part", "extra", "doc_id", "text")


def fingerprint_edits(df: DataFrame, share: int = 4, scale: int = SCALE) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and how near the edit and the next text are.

    The copy's last characters, one in ``share``, give way to as many first ones of the next document.
    Fingerprints keep one shingle hash in ``scale``.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``. A missing text counts as empty. Rows that share a ``doc_id`` follow
    each other by text.
    """
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher()
        part, held = None, None
        for batch in rows:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("part", "extra", "doc_id", "text"))
            for own, extra, doc_id, text in zip(*columns):
                if own != part:
                    part, held = own, None
                    kept = sketch(hasher.hashes(text), scale)
                elif held is None:  # a second row that follows the group
                    continue
                else:
                    kept = sketch(hasher.hashes(text), scale)
                    last_id, last, last_kept = held
                    cut = len(last) // share
                    edited = last[: len(last) - cut] + text[:cut]
                    edited_kept = sketch(hasher.hashes(edited), scale)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = resemblance(last_kept, edited_kept), resemblance(last_kept, kept)
                    out.append((last_id, len(last), digest, as_text(last_kept), as_text(edited_kept), *near))
                held = None if extra else (doc_id, text, kept)
            names = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    return with_following(df).mapInArrow(batches, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fingerprint_edits`` of the documents table."""
    return fingerprint_edits(read(spark, data_dir, "documents"))
