"""Token ids of a corpus in compact files, in document order.

The files are Parquet, so any store that Spark writes to can hold them and any row can be read alone.
A row holds the ids of consecutive documents, cut into blocks of 256. A block stores its minimum and
each id's distance from it in so many bits as nine tenths of the distances need; the high bits of the
others stand in an exception list. The start of every block is kept, so one block can be read alone. A
shard is what one task wrote; its rows say how many ids of the shard come before them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read, whole_text
from pitlane.llm.word_encoder import encoder, text_slices
from pitlane.session import job_dir

BLOCK = 256
#: Share of a block's ids that the common width must hold.
COMMON = 0.9
SCHEMA = (
    "shard int, first bigint, doc_ids array<bigint>, sizes array<bigint>, minimums binary, widths binary, "
    "block_starts binary, words binary, exception_places binary, exception_bits binary"
)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values in ``width`` 64-bit words each, the lowest bits first."""
    words = np.zeros((len(values), width), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        words[:, word] |= values[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, k] >> np.uint64(64 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    values = np.zeros((len(words), 64), np.uint64)
    for k in range(64):
        word, shift = divmod(k * width, 64)
        values[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of ids with a minimum, a width, a start and exceptions; the last block is filled up."""
    blocks = np.full(-(-len(ids) // BLOCK) * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    blocks[: len(ids)] = ids
    blocks = blocks.reshape(-1, BLOCK)
    minimums = blocks.min(axis=1, initial=1 << 32)
    blocks -= minimums[:, None]
    common = np.partition(blocks, int(COMMON * BLOCK), axis=1)[:, int(COMMON * BLOCK)]
    widths = np.ceil(np.log2(common.astype(float) + 1)).astype(np.int64)
    places = np.flatnonzero(blocks >> widths.astype(np.uint64)[:, None])
    high = blocks.ravel()[places] >> widths[places // BLOCK].astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 64))])
    words = np.zeros(starts[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        those = np.flatnonzero(widths == width)
        low = blocks[those] & np.uint64((1 << int(width)) - 1)
        size = int(width) * (BLOCK // 64)
        words[starts[those][:, None] + np.arange(size)] = _pack(low.reshape(-1, 64), int(width)).reshape(-1, size)
    return {
        "minimums": minimums.astype("<u4").tobytes(),
        "widths": widths.astype("u1").tobytes(),
        "block_starts": starts[:-1].astype("<u4").tobytes(),
        "words": words.astype("<u8").tobytes(),
        "exception_places": places.astype("<u4").tobytes(),
        "exception_bits": high.astype("<u4").tobytes(),
    }


def unpack_ids(row: dict[str, bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack_ids`` made."""
    minimums = np.frombuffer(row["minimums"], "<u4").astype(np.uint64)
    widths = np.frombuffer(row["widths"], "u1").astype(np.int64)
    starts = np.frombuffer(row["block_starts"], "<u4").astype(np.int64)
    words = np.frombuffer(row["words"], "<u8")
    blocks = np.zeros((len(widths), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]):
        those = np.flatnonzero(widths == width)
        size = int(width) * (BLOCK // 64)
        packed = words[starts[those][:, None] + np.arange(size)]
        blocks[those] = _unpack(packed.reshape(-1, int(width)), int(width)).reshape(-1, BLOCK)
    places = np.frombuffer(row["exception_places"], "<u4").astype(np.int64)
    high = np.frombuffer(row["exception_bits"], "<u4").astype(np.uint64)
    blocks.ravel()[places] |= high << widths[places // BLOCK].astype(np.uint64)
    return (blocks + minimums[:, None]).ravel()[:count].astype("<u4")


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending ``doc_id`` order.

    A missing text counts as empty and leaves its end id alone. Rows without a ``doc_id`` come first;
    rows that share one follow each other by text. An empty table gives files without rows.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        model = source.read()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, first = encoder(model), TaskContext.get().partitionId(), 0
        for batch in rows:
            texts, doc_ids = batch.column("text").to_pylist(), batch.column("doc_id")
            for start, end in text_slices(texts):
                ids, sizes = words.encode(texts[start:end])
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                row = {"shard": shard, "first": first, "doc_ids": doc_ids.slice(start, end - start).to_pylist(), "sizes": sizes}
                yield pa.RecordBatch.from_pylist([row | pack_ids(ids)], schema=arrow_schema)
                first += len(ids)

    spark = df.sparkSession
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(spark.createDataFrame([], SCHEMA).schema)
    ordered = df.select("doc_id", whole_text()).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(batches, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers, the end id included).
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda total, x: total + x)
    # One total for each task that wrote.
    shards = files.groupBy("shard").agg(F.sum(size).alias("size")).orderBy("shard").collect()
    before = dict(zip((r.shard for r in shards), accumulate((r.size for r in shards), initial=0)))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                ids = unpack_ids(row, ends[-1])
                each = [x.tobytes() for x in np.split(ids, ends[:-1])]
                starts = before[row["shard"]] + row["first"] + ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(each, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return files.mapInArrow(batches, "doc_id bigint, start bigint, ids binary")


def token_file_index(df: DataFrame, path: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token files to ``path`` and return what reading them back gives."""
    write_token_files(df, path, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(df.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_file_index`` of the documents table, with files in a new folder of the shared store."""
    return token_file_index(read(spark, data_dir, "documents"), f"{job_dir(spark, 'token_files')}/ids")
