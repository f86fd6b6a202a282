"""Runs of periodically repeated words in texts, caught by dyadic blocks.

Words are appended to one stream. Whenever a block whose size is a power of two is complete, a catcher
holds it and compares it with the suffix of the stream at every later word, up to the distance of the
periods it is in charge of: a square (the same words twice in a row) has such a block in its first half,
and finds it again one period later. A match is advanced word by word to both sides, and what it reaches
is a run if it holds the period twice. All catchers of a size work at once, from small sizes to large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.shingles import mixed
from pitlane.llm.tables import whole_text

#: A run has at least so many words.
SHORTEST = 12
#: Texts are put into one stream up to so many bytes together; a longer text has its own.
STREAM_BYTES = 4_000_000
COMPARED_AT_ONCE = 1_000_000


def block_sizes(periods: np.ndarray, shortest: int) -> np.ndarray:
    """For each period the largest power of two so that a block of that size fits into every repeated stretch, wherever blocks begin."""
    repeated = np.maximum(shortest - periods, periods)
    return 1 << np.floor(np.log2((repeated + 1) / 2)).astype(int)


def _catch(names: np.ndarray, blocks: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that come again at a distance from ``low`` to ``high``, and that distance."""
    later = np.lib.stride_tricks.sliding_window_view(np.append(names, np.zeros(high + 1, np.uint64)), high - low + 1)
    step = max(1, COMPARED_AT_ONCE // (high - low + 1))
    found = [(np.empty(0, int), np.empty(0, int))]
    for start in range(0, len(blocks), step):
        part = blocks[start : start + step]
        held, distance = np.nonzero(later[part + low] == names[part, None])
        found.append((part[held], distance + low))
    return tuple(map(np.concatenate, zip(*found)))


def _advance(words: np.ndarray, at: np.ndarray, periods: np.ndarray, step: int) -> np.ndarray:
    """Move each place on while the word there is the same one period later."""
    at, going = at.copy(), np.arange(len(at))
    while len(going):
        place = at[going]
        inside = (place >= 0) & (place + periods[going] < len(words))
        going, place = going[inside], place[inside]
        going = going[words[place] == words[place + periods[going]]]
        at[going] += step
    return at


def _within_run(runs: np.ndarray, size: int, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Which stretches only repeat a run of a much shorter period; of such runs, one at most holds a stretch."""
    runs = runs[(runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= 3 * size - 1)]
    if not len(runs):
        return np.zeros(len(starts), bool)
    runs = runs[np.argsort(runs[:, 0])]
    start, end, period = runs[np.searchsorted(runs[:, 0], starts, "right") - 1].T
    return (start <= starts) & (ends <= end) & (periods % period == 0)


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Rows of start, end and smallest period of all runs in a stream of word numbers, by start, then period.

    ``longest`` bounds the length of a run. A run holds its period twice or more and at least ``shortest``
    words, and cannot be extended.
    """
    runs = np.empty((0, 3), int)
    periods = np.arange(1, max(longest, 0) // 2 + 1)
    if not len(periods):
        return runs
    sizes, size = block_sizes(periods, shortest), 1
    names = mixed(words.astype(np.uint64) + np.uint64(1))
    while size <= sizes.max():
        own = periods[sizes == size]
        if len(own):
            blocks, period = _catch(names, np.arange(0, len(names) - own[0], size), own[0], own[-1])
            wanted = sizes[period - 1] == size
            order = np.lexsort((blocks[wanted], period[wanted]))
            blocks, period = blocks[wanted][order], period[wanted][order]
            joined = (np.diff(blocks) == size) & (np.diff(period) == 0)
            first, last = np.append(True, ~joined)[: len(blocks)], np.append(~joined, True)[: len(blocks)]
            start, end, period = blocks[first], blocks[last] + size, period[first]
            new = ~_within_run(runs, size, start, end + period, period)
            start, end, period = start[new], end[new], period[new]
            start, end = _advance(words, start - 1, period, -1) + 1, _advance(words, end, period, 1) + period
            whole = end - start >= np.maximum(shortest, 2 * period)
            runs = np.vstack([runs, np.stack([start, end, period], axis=1)[whole]])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
        if len(names) <= size:
            break
        names = mixed(names[:-size] * np.uint64(0x9E3779B97F4A7C15) + names[size:])
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = lists.flatten(), np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    filled = pc.not_equal(words, "")
    return words.filter(filled), np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def runs_of_texts(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its text without repetitions."""
    words, counts = _words(texts)
    begins = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    stream = -2 - np.arange(len(texts) + len(words))  # a number of its own between two texts
    stream[np.arange(len(words)) + owner] = words.dictionary_encode().indices.to_numpy()
    start, end, period = find_runs(stream, int(counts.max(initial=0)), shortest).T
    text = np.searchsorted(begins + np.arange(len(texts)), start, "right") - 1
    edges = np.zeros(len(words) + 1, int)  # how many runs repeat a word
    np.add.at(edges, start + period - text, 1)
    np.add.at(edges, end - text, -1)
    kept = np.cumsum(edges)[:-1] == 0
    fields = [pa.array(x, pa.int64()) for x in (start - text - begins[text], end - start, period)]
    runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    left = _lists(words.filter(pa.array(kept)), np.bincount(owner[kept], minlength=len(texts)))
    return _lists(runs, np.bincount(text, minlength=len(texts))), pc.binary_join(left, " ")


def repeated_runs(df: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row of ``df``.

    A run is a stretch of at least ``shortest`` words that repeats its first ``period`` words at least twice,
    where no shorter period fits and no neighbouring word extends it; ``start`` counts words from 0.
    ``collapsed`` has the words that are in no run, or in the first period of every run they are in, with
    single spaces between them. Words end at ASCII white space. A missing text counts as empty and has no
    runs. Rows are neither dropped nor merged; other columns are ignored, whatever their names.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            stream = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // STREAM_BYTES
            cuts = np.flatnonzero(np.diff(stream, prepend=-1, append=-1))
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                columns = [part.column("doc_id"), *runs_of_texts(part.column("text"), shortest)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return df.select("doc_id", whole_text()).mapInArrow(batches, schema)


def run_digests(df: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, for every document.

    Of equally long runs the first counts, then the one of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    rows = repeated_runs(df).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
