"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a file of byte strings and their ranks. It becomes a tokenizer of the tokenizers
library, which encodes Arrow batches. Decoding puts the bytes of the ids together before it reads
characters, so a character split over several ids comes back whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import read, whole_text
from pitlane.llm.word_encoder import encoder, text_slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others take the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge yields a token; None for one that merging never reaches."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A tokenizer that gives the ids of merging by rank within each match of the split pattern."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    table = byte_characters()
    named = {token: "".join(table[b] for b in token) for token in ranks}
    pairs = (last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    model = models.BPE(
        vocab={named[token]: rank for token, rank in ranks.items()},
        merges=[(named[a], named[b]) for a, b in filter(None, pairs)],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


class ByteTable:
    """Bytes of each id: decodes ids and maps them to characters of the text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = sorted(ranks, key=ranks.get)
        size = max(ranks.values(), default=-1) + 1
        ids = [ranks[t] for t in tokens]
        self.sizes = np.zeros(size, np.int64)
        self.sizes[ids] = [len(t) for t in tokens]
        self.starts = np.zeros(size, np.int64)
        self.starts[ids] = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        #: Characters that begin in each token, and whether it begins inside one.
        self.begins = np.zeros(size, np.int64)
        self.begins[ids] = [sum(b & 0xC0 != 0x80 for b in t) for t in tokens]
        self.inside = np.zeros(size, bool)
        self.inside[ids] = [t[0] & 0xC0 == 0x80 for t in tokens]

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.bytes[np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()

    def offsets(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each id and the one after its last; parts of one character share it."""
        ends = np.cumsum(self.begins[ids])
        return ends - self.begins[ids] - self.inside[ids], ends


Batches = Iterator[pa.RecordBatch]


def _encoding(model: str, keep: list[str], table: ByteTable | None = None, most_words: int = 1_000_000) -> Callable[[Batches], Batches]:
    added = ["ids", "starts", "ends"] if table else ["ids"]

    def batches(rows: Batches) -> Batches:
        words = encoder(model, most_words)
        for batch in rows:
            texts = batch.column("_text").to_pylist()
            for start, end in text_slices(texts):
                ids, sizes = words.encode(texts[start:end])
                each = np.split(ids, np.cumsum(sizes)[:-1])
                columns = [[x.tobytes() for x in each]]
                if table:
                    spans = [table.offsets(x) for x in each]
                    columns += [[s[side].astype("<u4").tobytes() for s in spans] for side in (0, 1)]
                kept = [batch.column(c).slice(start, end - start) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.binary()) for c in columns)], [*keep, *added])

    return batches


def _decoding(table: ByteTable, keep: list[str]) -> Callable[[Batches], Batches]:
    def batches(rows: Batches) -> Batches:
        for batch in rows:
            found = [table.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else b"" for x in batch.column("ids")]
            kept = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], [*keep, "decoded"])

    return batches


def encode(df: DataFrame, ranks: dict[bytes, int], keep: list[str], offsets: bool = False, most_words: int = 1_000_000) -> DataFrame:
    """The token ids of each row's whole text, as little-endian unsigned 32-bit integers.

    Returns the ``keep`` columns and ``ids`` (binary); with ``offsets`` also ``starts`` and ``ends``,
    the ids' character ranges in the same format. A missing text counts as empty and has no ids.
    Rows are neither dropped nor merged; other columns of ``df`` are ignored, whatever their names.
    A Python worker remembers up to ``most_words`` distinct words, which costs it some 200 bytes for each.
    """
    source = df.select(*keep, whole_text().alias("_text"))
    added = [F.lit(b"").alias(c) for c in (["ids", "starts", "ends"] if offsets else ["ids"])]
    table = ByteTable(ranks) if offsets else None
    return source.mapInArrow(_encoding(tokenizer_json(ranks), keep, table, most_words), source.select(*keep, *added).schema)


def decode(df: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The bytes that each row's ``ids`` stand for, as ``decoded`` (binary) beside the ``keep`` columns.

    For ids of a whole text they are its UTF-8 bytes. Missing ids count as none.
    """
    schema = df.select(*keep, F.lit(b"").alias("decoded")).schema
    return df.select(*{*keep, "ids"}).mapInArrow(_decoding(ByteTable(ranks), keep), schema)


def multilingual_ranks() -> dict[bytes, int]:
    """The multilingual ranks in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_and_decoded(df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document, in one pass over the texts.

    ``ranks_path`` defaults to the multilingual ranks.
    """
    ranks = read_ranks(ranks_path) if ranks_path else multilingual_ranks()
    encoding = _encoding(tokenizer_json(ranks), ["doc_id"])
    decoding = _decoding(ByteTable(ranks), ["doc_id", "ids"])
    source = df.select("doc_id", whole_text().alias("_text"))
    schema = source.select("doc_id", F.lit(b"").alias("ids"), F.lit(b"").alias("decoded")).schema
    return source.mapInArrow(lambda rows: decoding(encoding(rows)), schema)


def token_digests(df: DataFrame) -> DataFrame:
    """Count and digest of each document's ids, and the digest of what they decode to."""
    return encoded_and_decoded(df).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token_digests`` of the documents table."""
    return token_digests(read(spark, data_dir, "documents"))
