"""Text quality from pooled word vectors.

Random indexing gives the vectors: every word has a fixed random index vector, and its own vector is the
mean of its neighbours' in the training texts, beside its own. A document is the mean and spread of its words' vectors; a
network of two layers turns that into a probability, whose temperature is set on texts held back.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import bounded_sample, read, small_batches, whole_text

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Labelled texts to learn from, at most about so many.
TRAINING_TEXTS = 6_000
DIMENSIONS = 64
#: Index vectors; a word's hash chooses one, which also stands for words not seen in training.
INDEX = 1 << 14
WINDOW = 2
HIDDEN = 32
SEED = 42


class WordVectors:
    """Random-indexing vectors of the words that occur at least ``least`` times in some texts."""

    def __init__(self, texts: list[str], least: int = 3) -> None:
        random = np.random.default_rng(SEED)
        self.vectors = random.choice([-1.0, 0.0, 1.0], (INDEX, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)
        counts = Counter(word for text in texts for word in TOKEN.findall(text))
        learned = {word: INDEX + n for n, word in enumerate(sorted(w for w, n in counts.items() if n >= least))}
        self.words = dict(learned)
        sums = np.zeros((len(learned), DIMENSIONS), np.float32)
        for words in map(TOKEN.findall, texts):  # found again, since all at once would fill the memory
            own = np.array([learned.get(w, -1) for w in words], np.int64)
            index = self.vectors[[self._index(w) for w in words]].reshape(-1, DIMENSIONS)
            near = np.zeros_like(index)
            for gap in range(1, WINDOW + 1):
                near[gap:] += index[:-gap]
                near[:-gap] += index[gap:]
            known = np.flatnonzero(own >= 0)
            if len(known):
                order = known[np.argsort(own[known], kind="stable")]
                places, starts = np.unique(own[order], return_index=True)
                sums[places - INDEX] += np.add.reduceat(near[order], starts)
        # What all words have in common would hide their differences; a word's own index vector adds to them.
        often = np.array([counts[w] for w in learned], np.float32)[:, None]
        sums = sums / np.maximum(often, 1) - sums.sum(axis=0) / max(often.sum(), 1)
        sums += self.vectors[[self._index(w) for w in learned]].reshape(-1, DIMENSIONS)
        self.vectors = np.concatenate([self.vectors, sums])
        self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1e-6)

    @staticmethod
    def _index(word: str) -> int:
        return zlib.crc32(word.encode()) % INDEX

    def pooled(self, texts: list[str]) -> np.ndarray:
        """Mean and standard deviation of the vectors of each text's words, and how alike neighbours are.

        A text without words has zeros.
        """
        out = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
        known = self.words
        for row, text in zip(out, texts):
            words = TOKEN.findall(text)
            if words:
                found = self.vectors[[known[w] if w in known else self._index(w) for w in words]]
                row[:DIMENSIONS] = found.mean(axis=0)
                row[DIMENSIONS:-1] = found.std(axis=0)
                row[-1] = np.einsum("ij,ij->", found[1:], found[:-1]) / len(words)
        return out


class QualityModel:
    """Probability that a text's label is 1."""

    def __init__(self, texts: list[str], labels: np.ndarray, steps: int = 600) -> None:
        self.vectors = WordVectors(texts)
        x, y = self.vectors.pooled(texts), np.asarray(labels, np.float32)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.centre) / self.scale
        held = np.arange(len(x)) % 5 == 0
        random = np.random.default_rng(SEED)
        shapes = ((x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, 1), (1,))
        self.layers = [random.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
        self.temperature = 1.0
        self._fit(x[~held], y[~held], steps)
        logits, known = self._logits(x[held])[1], y[held]
        loss = lambda t: np.logaddexp(0, -(2 * known - 1) * logits / t).mean()
        self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, bias, second, last = self.layers
        hidden = np.maximum(x @ first + bias, 0)
        return hidden, (hidden @ second + last)[:, 0]

    def _fit(self, x: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.01, decay: float = 1e-3) -> None:
        """Gradient descent with Adam's step sizes on the mean logistic loss."""
        means, squares = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        for step in range(1, steps + 1):
            hidden, logits = self._logits(x)
            error = ((1 / (1 + np.exp(-logits)) - y) / len(y))[:, None]
            back = (error @ self.layers[2].T) * (hidden > 0)
            slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for k, slope in enumerate(slopes):
                slope = slope + decay * self.layers[k] / len(self.layers)
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                self.layers[k] -= rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)

    def scores(self, texts: list[str]) -> np.ndarray:
        logits = self._logits((self.vectors.pooled(texts) - self.centre) / self.scale)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def learn(documents: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> QualityModel | None:
    """A model from ``quality`` labels of documents, on about ``most_texts`` of them at most.

    Documents without a label, or with two different ones, are left out. None if nothing is left.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
    known = bounded_sample(known.where("quality = _most"), "doc_id", most_texts, SEED)
    rows = documents.select("doc_id", whole_text()).join(F.broadcast(known), "doc_id").select("doc_id", "text", "quality")
    found = rows.distinct().toPandas().sort_values(["doc_id", "text"])
    return QualityModel(list(found.text), found.quality.to_numpy()) if len(found) else None


def score_quality(df: DataFrame, model: QualityModel | None, name: str = "score") -> DataFrame:
    """Adds a score to every row as column ``name``, in place of a column of that name, from its whole text.

    A missing text counts as empty, and an empty one gets a score too. Without a model all score 1.
    """
    if model is None:
        return df.withColumn(name, F.lit(1.0))
    source = df.drop(name)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(rows):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            score = pa.array(shared.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, name])

    return source.mapInArrow(batches, source.withColumn(name, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents by a model that never saw the labels of the held-out third."""
    documents, held_out = read(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn(documents, read(spark, data_dir, "labels").where(~held_out))
    scored = score_quality(documents.select("doc_id", "text"), model)
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
