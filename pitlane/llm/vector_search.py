"""Exact search for the vectors of highest inner product, through a bit-sliced index.

An index block keeps the high bits of every component as slices: one bitmap over the block's rows for
each bit. For a query the slices are added up with bitmap arithmetic, which gives every row's rough
score as slices again. Going down from the highest slice finds the k-th best rough score; the few rows
that rounding could still lift to the top are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import read

SLICES = 6
BLOCK_ROWS = 16_384
QUERY_ROWS = 64
#: With more index blocks than this, a task takes several, one after the other.
MOST_TASKS = 20_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """The last axis packed into 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), np.uint8)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _masks(numbers: np.ndarray, bit: int) -> np.ndarray:
    """For each number a column of all ones where it has the bit, else of zeros."""
    return np.where((numbers >> bit) & 1, ALL, np.uint64(0))[:, None]


class SlicedBlock:
    """Slices of the components of some rows, and their exact values."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        lifted = values - values.min(axis=0, initial=0)
        self.shift = max(0, int(lifted.max(initial=0)).bit_length() - SLICES)
        high = (lifted >> self.shift).T
        self.slices = np.stack([_bitmaps((high >> b) & 1) for b in range(SLICES)], axis=1) if len(ids) else None
        self.rows = _bitmaps(np.ones((1, len(ids)), np.uint8))
        self.most_alike = int(np.unique(ids, return_counts=True)[1].max(initial=0))

    def rough_scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of the sum over components of weight times high bits.

        A negative weight takes the complement of the bits, which only adds a constant to a query.
        """
        weights, negative = np.abs(queries), np.where(queries < 0, ALL, np.uint64(0))
        waiting: list[list[np.ndarray]] = []

        def add(place: int, bitmap: np.ndarray) -> None:
            while len(waiting) <= place:
                waiting.append([])
            waiting[place].append(bitmap)
            if len(waiting[place]) == 3:  # a full adder for every row at once
                a, b, c = waiting[place]
                either = a ^ b
                waiting[place] = [either ^ c]
                add(place + 1, (a & b) | (either & c))

        for d in range(queries.shape[1]):
            sliced = [s[None, :] ^ negative[:, d, None] for s in self.slices[d]]
            for bit in range(int(weights[:, d].max()).bit_length()):
                mask = _masks(weights[:, d], bit)
                for b, bitmap in enumerate(sliced):
                    add(bit + b, bitmap & mask)
        place = 0
        while place < len(waiting):
            if len(waiting[place]) == 2:
                a, b = waiting[place]
                waiting[place] = [a ^ b]
                add(place + 1, a & b)
            place += 1
        return [w[0] if w else np.zeros((len(queries), self.rows.shape[1]), np.uint64) for w in waiting]

    def contenders(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query a row of flags: which rows can be among its ``k`` best."""
        scores = self.rough_scores(queries)
        level = np.zeros(len(queries), np.int64)
        better, equal = np.zeros_like(self.rows), np.broadcast_to(self.rows, (len(queries), self.rows.shape[1]))
        count = np.zeros(len(queries), np.int64)
        for bit in reversed(range(len(scores))):
            ones = equal & scores[bit]
            n = np.bitwise_count(ones).sum(axis=1, dtype=np.int64)
            high = count + n >= k
            level |= high.astype(np.int64) << bit
            count += np.where(high, 0, n)
            equal = np.where(high[:, None], ones, equal & ~scores[bit])
        level = np.maximum(level - np.abs(queries).sum(axis=1), 0)  # what the low bits can make up for
        better, equal = np.zeros_like(equal), np.broadcast_to(self.rows, equal.shape)
        for bit in reversed(range(len(scores))):
            wanted = _masks(level, bit)
            better = better | (equal & scores[bit] & ~wanted)
            equal = equal & ~(scores[bit] ^ wanted)
        return np.unpackbits((better | equal).view(np.uint8), axis=1, bitorder="little")[:, : len(self.ids)]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """Query id, row id and exact score of each query's ``k`` best rows with another id."""
        found = []
        if not len(self.ids) or not queries.shape[1]:
            return [(int(q), int(i), 0) for q in query_ids for i in np.sort(self.ids[self.ids != q])[:k]]
        for query_id, query, flags in zip(query_ids, queries, self.contenders(queries, k + self.most_alike)):
            rows = np.flatnonzero(flags)
            rows = rows[self.ids[rows] != query_id]
            scores = self.values[rows] @ query
            order = np.lexsort((self.ids[rows], -scores))[:k]
            found += [(int(query_id), int(self.ids[rows[i]]), int(scores[i])) for i in order]
        return found


def whole_vectors(df: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` rounded down.

    Rows without an id, and vectors that are null or hold a null or non-finite component, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.where("vec_id is not null and embedding is not null").where(F.forall("embedding", finite))
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: list, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_matches(df: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` rows of highest inner product, ties to the smaller id, without its own id.

    Both have ``vec_id`` and ``vector`` (whole numbers; missing components of shorter vectors count as 0).
    Queries that share an id count once. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    Every block of the index goes to one task once, and all queries follow it there in groups; only a
    block's best go on.
    """
    blocks = max(1, -(-df.count() // BLOCK_ROWS))
    rows = df.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    together = F.collect_list(F.struct("vec_id", "vector")).alias("vectors")
    queries = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("_group")).agg(together)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asked"), "vectors")
    index = rows.groupBy("block").agg(together).select("block", F.lit(False).alias("asked"), "vectors")

    def batches(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = None, None
        for batch in groups:
            for number, asked, vectors in zip(*(batch.column(c) for c in ("block", "asked", "vectors"))):
                number, vectors = number.as_py(), vectors.as_py()
                ids, values = np.array([v["vec_id"] for v in vectors]), [v["vector"] for v in vectors]
                if not asked.as_py():
                    held, block = number, SlicedBlock(ids, _matrix(values, max(map(len, values))))
                    continue
                if number != held:  # no row of the index fell into this block
                    continue
                width = block.values.shape[1]
                found = block.best(ids, _matrix([v[:width] for v in values], width), k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    tasks = min(blocks, MOST_TASKS)
    each = index.union(asked).repartitionById(tasks, F.pmod("block", F.lit(tasks))).sortWithinPartitions("block", "asked")
    best = each.mapInArrow(batches, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"), 1024)
    return best_matches(vectors, vectors.where("vec_id % 100 = 0"))
