"""Document quality from random-indexing vectors and a small neural network.

Every word, and the shape and ending it is written with, has a fixed sparse
random index vector, derived from a hash, so no vocabulary is kept.  A word's
vector is the sum of the index vectors of its contexts: itself, its shape and
whether it repeats the word before.  The mean over a document feeds a two-layer
network; a temperature fitted on held-back rows calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import PLAIN, SLICE_BYTES, hash_words, in_share, mix, slices

DIMENSIONS = 256
NONZERO = 4
HIDDEN = 32
EPOCHS = 60
LEARNING_RATE = 0.003
DECAY = 1e-4
SAMPLE_ROWS = 20_000

# Lower-case, upper-case, digit, non-ASCII, and a kind of its own for every sign.
_KINDS = np.arange(256)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 1


def _contexts(words) -> list[np.ndarray]:
    """Hashes of what describes each word: itself, its borders' shape, repetition."""
    kind = _KINDS[words.data].astype(np.uint64)
    first, last = kind[words.start], kind[words.end - 1]
    before_last = kind[np.maximum(words.end - 2, words.start)]
    shape = mix(first * np.uint64(1 << 32) + last * np.uint64(1 << 16) + before_last + np.uint64(1 << 50))
    same = np.zeros(len(words.hashes), dtype=np.uint64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    return [words.hashes, shape, mix(same + np.uint64(1 << 51))]


def document_vectors(texts: pa.Array) -> np.ndarray:
    """Pooled vectors, one row per text; the last two columns are length and log word count."""
    out = []
    for a, b in slices(texts, SLICE_BYTES // 4):
        words = hash_words(texts.slice(a, b - a), PLAIN)
        owner, size, counts = words.text_of_word(), b - a, words.counts()
        sums = np.zeros(size * DIMENSIONS)
        if len(owner):
            for context in _contexts(words):
                for i in range(NONZERO):
                    value = mix(context + np.uint64(i + 1))
                    at = owner * DIMENSIONS + (value % np.uint64(DIMENSIONS)).astype(np.int64)
                    sign = np.where(value >> np.uint64(63), 1.0, -1.0)
                    sums += np.bincount(at, weights=sign, minlength=len(sums))
        pooled = sums.reshape(size, DIMENSIONS) / np.maximum(counts, 1)[:, None]
        length = np.sqrt((pooled**2).sum(axis=1, keepdims=True))
        out.append(np.hstack([pooled, length, np.log1p(counts)[:, None]]).astype(np.float32))
    return np.concatenate(out) if out else np.zeros((0, DIMENSIONS + 2), dtype=np.float32)


@dataclass
class QualityNetwork:
    """Weights of the network, the scaling of its inputs and its temperature."""

    center: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        x = (vectors - self.center) / self.scale
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias[0]

    def score(self, vectors: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(vectors) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train_network(vectors: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityNetwork:
    """Fit with Adam on nine tenths of the rows; the rest set the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    cut = max(1, len(order) * 9 // 10)
    x, y = vectors[order].astype(np.float64), labels[order].astype(np.float64)
    net = QualityNetwork(
        x[:cut].mean(axis=0), x[:cut].std(axis=0) + 1e-3,
        rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1))
    scaled = (x[:cut] - net.center) / net.scale
    weights = [net.hidden, net.hidden_bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(cut), max(1, cut // 128)):
            inside = scaled[rows] @ net.hidden + net.hidden_bias
            active = np.maximum(inside, 0)
            error = (_sigmoid(active @ net.out + net.out_bias[0]) - y[rows]) / len(rows)
            back = np.outer(error, net.out) * (inside > 0)
            slopes = [scaled[rows].T @ back + DECAY * net.hidden, back.sum(axis=0),
                      active.T @ error + DECAY * net.out, np.array([error.sum()])]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if cut < len(y):
        logits, held = net.logits(x[cut:]), y[cut:]
        losses = {}
        for t in np.geomspace(0.25, 8, 41):
            p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
            losses[float(t)] = -np.mean(held * np.log(p) + (1 - held) * np.log(1 - p))
        net.temperature = min(losses, key=losses.get)
    return net


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> QualityNetwork:
    """Fit on about ``sample_rows`` of the rows with a label (0 or 1), chosen by a hash of the text.

    A null text counts as empty.  At least one row of each label is needed.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    chosen = rows.where(in_share("text", share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = document_vectors(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.tobytes() for v in vectors], pa.binary()), batch.column("label")], names=["vector", "label"])

    found = chosen.mapInArrow(run, "vector binary, label int").toPandas().sort_values(["vector", "label"])
    if found["label"].nunique() < 2:
        raise ValueError("quality labels of both kinds are needed")
    return train_network(np.stack([np.frombuffer(v, dtype=np.float32) for v in found["vector"]]), found["label"].to_numpy())


def score_quality(docs: DataFrame, network: QualityNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score (likelihood of label 1) and predicted (score of 0.5 or more).

    Null texts are scored as empty ones; other input columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(document_vectors(batch.column("text")).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
