"""Near copies among embeddings, found through learned binary codes.

Iterative quantisation learns rotations after which the signs of a vector's components are a balanced
binary code that keeps close vectors close. The code is cut into parts, and a table for each part lists
the vectors that agree in it. Vectors that meet in a table and have few other bits apart are compared by
their original components. Equal vectors are joined before, so a group of copies is looked up once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.components import components
from pitlane.llm.tables import bounded_sample, read, sorted_groups
from pitlane.session import cut_lineage

SIMILARITY = 0.98
#: Share of the pairs at the threshold that must meet in a table; closer pairs meet more often.
RECALL = 0.9995
#: The rotations are learned from a sample of at most so many numbers.
SAMPLE_VALUES = 2_000_000
#: A part of the code has as many bits as leave about so many of all rows together.
ROWS_TOGETHER = 64
BUCKET_ROWS = 1024


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; missing components of shorter lists are 0."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Codes:
    """A learned code of ``tables`` parts with ``bits`` bits each."""

    centre: np.ndarray
    rotation: np.ndarray
    bits: int
    #: The most bits in which the codes of two vectors at the threshold differ.
    reach: int = 0

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """One whole number for each part of the code of each unit vector."""
        signs = (vectors - self.centre) @ self.rotation > 0
        return signs.reshape(len(vectors), -1, self.bits) @ (1 << np.arange(self.bits))


def quantising_rotation(vectors: np.ndarray, rng: np.random.Generator, turns: int = 30) -> np.ndarray:
    """The rotation that brings vectors near the corners of a cube, from a random start."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(turns):
        corners = np.where(vectors @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ corners)
        rotation = left @ right
    return rotation


def learn_codes(sample: np.ndarray, rows: int, seed: int = 7) -> Codes:
    """Codes for a table of so many rows, from a sample of its unit vectors.

    Pairs made at the threshold measure how often a table misses them. Where centring the vectors would
    cost matches, as when most of them lie close together, they are not centred.
    """
    rng, width = np.random.default_rng(seed), sample.shape[1]
    bits = min(width, 30, max(4, math.ceil(math.log2(max(rows, 1) / ROWS_TOGETHER + 1))))
    agree = (1 - math.acos(SIMILARITY) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - agree)) + 1
    own = width // bits
    aside = rng.normal(size=sample.shape)
    aside = unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample + 1e-12)
    near = SIMILARITY * sample + math.sqrt(1 - SIMILARITY**2) * aside
    for centre in (sample.mean(axis=0), np.zeros(width)):
        rotations = [quantising_rotation(sample - centre, rng)[:, : own * bits] for _ in range(-(-tables // own))]
        codes = Codes(centre, np.hstack(rotations)[:, : tables * bits], bits)
        both = codes.parts(sample), codes.parts(near)
        if (both[0] == both[1]).any(axis=1).mean() >= RECALL - 0.001:
            break
    apart = np.bitwise_count(both[0] ^ both[1]).sum(axis=1)
    codes.reach = math.ceil(apart.mean() + 6 * apart.std() + 1)
    return codes


def _coded(rows: DataFrame, codes: Codes) -> DataFrame:
    """``vec_id``, ``key`` (equal for equal labels and vectors), ``label``, ``vector`` and ``parts`` of every row."""
    width = len(codes.centre)

    def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, labels = padded(batch.column("vector"), width), batch.column("label")
            keys = [hashlib.blake2b(v.tobytes() + str(x).encode(), digest_size=16).digest() for v, x in zip(vectors, labels.to_pylist())]
            parts = codes.parts(unit(vectors)).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1], pa.array(parts.ravel()))
            columns = [batch.column("vec_id"), pa.array(keys, pa.binary()), labels, batch.column("vector"), lists]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "key", "label", "vector", "parts"])

    return rows.mapInArrow(batches, "vec_id bigint, key binary, label string, vector array<double>, parts array<int>")


def _buckets(sets: DataFrame) -> DataFrame:
    """A row for each bucket of each vector: ``bucket``, ``part`` (the table's number), ``own`` and the columns of ``sets``.

    A bucket with more than ``BUCKET_ROWS`` vectors is dealt to chunks, and every two chunks meet in a bucket
    of their own, as does each chunk with itself; ``own`` is a vector's chunk.
    """
    rows = sets.select("key", "label", "parts", F.posexplode("parts").alias("part", "code"))
    rows = rows.withColumn("bucket", F.xxhash64("label", "part", "code")).drop("code")
    large = cut_lineage(rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS))
    chunks = F.coalesce(F.ceil(F.col("count") * 2 / BUCKET_ROWS), F.lit(1)).cast("long")
    rows = rows.join(large, "bucket", "left").withColumn("chunks", chunks).withColumn("own", F.pmod(F.xxhash64("key"), "chunks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    split = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    return rows.withColumn("bucket", F.when(F.col("chunks") > 1, split).otherwise(F.col("bucket"))).drop("count", "chunks", "other")


def _meet_here(group: pa.Table, parts: np.ndarray) -> np.ndarray:
    """Which two vectors of a bucket are compared in it: those that agree in no earlier table and, in a bucket of two chunks, come from both."""
    own, labels, number = group.column("own").to_numpy(), group.column("label").to_pandas().to_numpy(), group.column("part").to_numpy()
    meet = (labels[:, None] == labels[None]) & (number[:, None] == number[None]) & ~np.eye(len(own), dtype=bool)
    if (own != own[0]).any():
        meet &= own[:, None] != own[None]
    for part in range(number.max()):
        meet &= (parts[:, None, part] != parts[None, :, part]) | (number <= part)
    return meet


def _groups(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Every bucket with two vectors or more, and their codes."""
    for table, cuts in sorted_groups(rows, "bucket"):
        parts = table.column("parts").combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        for start, end in zip(cuts, [*cuts[1:], len(table)]):
            if end - start > 1:
                yield table.slice(start, end - start), parts[start:end]


def _candidates(reach: int):
    """The rows of each bucket whose code is near another's that they are compared with there."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, parts in _groups(rows):
            apart = np.zeros((len(parts),) * 2, np.int16)
            for part in parts.T:
                apart += np.bitwise_count(part[:, None] ^ part[None])
            near = apart <= reach
            if near.sum() > len(parts):
                kept = (near & _meet_here(group, parts)).any(axis=1)
                yield from group.filter(pa.array(kept)).select(["bucket", "key", "part", "own"]).to_batches()

    return batches


def _links(width: int):
    """For each vector of a bucket with links: how many rows they lead to, and the first vector of a chain that joins it to them."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, parts in _groups(rows):
            vectors = padded(group.column("vector").combine_chunks(), width)
            norms = np.linalg.norm(vectors, axis=1)
            linked = (vectors @ vectors.T / (norms[:, None] * norms[None]) >= SIMILARITY) & _meet_here(group, parts)
            roots = np.arange(len(parts))
            while True:
                lower = np.minimum(roots, np.where(linked, roots[None], len(parts)).min(axis=1))
                if (lower == roots).all():
                    break
                roots = lower
            links, keys = linked @ group.column("copies").to_numpy(), group.column("key").combine_chunks()
            own = np.flatnonzero(links)
            columns = [keys.take(pa.array(own)), pa.array(links[own]), keys.take(pa.array(roots[own]))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "links", "root"])

    return batches


def comparable(vector: str, label: str) -> Column:
    """Whether a row can have links: it has a label, and its vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(df: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``df``.

    Rows with equal labels are linked if the cosine of their embeddings is 0.98 or more. ``n_links`` counts
    the other rows that one is linked with, ``component_id`` is the smallest id it can reach by links, and
    ``kept`` marks the row with that id. Missing components of shorter vectors count as 0. Rows without a
    label, or whose vector is null, zero or has a null or non-finite component, have no links. Rows that
    repeat are copies of each other. Other columns are ignored, whatever their names.
    """
    df = df.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = df.where(comparable("vector", "label"))
    alone = df.where(~comparable("vector", "label")).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return alone.withColumn("kept", F.lit(True))
    sample = bounded_sample(rows, "vec_id", max(1, SAMPLE_VALUES // width), 11).select("vector").toArrow().column(0).combine_chunks()
    codes = learn_codes(unit(padded(sample, width)), count)

    coded = cut_lineage(_coded(rows, codes))
    first = [F.any_value(c).alias(c) for c in ("label", "vector", "parts")]
    sets = cut_lineage(coded.groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *first))
    buckets = _buckets(sets).repartition("bucket").sortWithinPartitions("bucket")
    found = buckets.mapInArrow(_candidates(codes.reach), "bucket bigint, key binary, part int, own bigint")
    compared = found.join(sets.drop("first_id"), "key").repartition("bucket").sortWithinPartitions("bucket")
    linked = cut_lineage(compared.mapInArrow(_links(width), "key binary, links bigint, root binary"))

    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(linked.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    classes = sets.select("key", "first_id", "copies").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(lowest, "root").join(links, "key", "left")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    found = coded.select("vec_id", "key").join(classes.select("key", n_links.alias("n_links"), "component_id"), "key").drop("key")
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``near_vectors`` of the embeddings table."""
    return near_vectors(read(spark, data_dir, "embeddings"))
