"""Language of documents that may mix several, by mixture inference.

Every word is taken to come from one language.  Byte trigram statistics of each
language give the likelihood of each word; expectation-maximisation then finds
the share of each language in a document, and a language only joins the
document's set when it raises the likelihood by more than a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import SLICE_BYTES, WordRule, hash_words, in_share, slices

UNKNOWN = "und"
SAMPLE_DOCS = 20_000
TABLE_BITS = 17
STEPS = 8
PENALTY = 6.0
SMOOTHING = 0.1

_inside = np.zeros(256, dtype=bool)
_inside[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
# ASCII letters and every byte of a non-ASCII character.
LETTERS = WordRule(_inside, np.arange(256, dtype=np.uint64))
_lower = np.where(_inside, np.arange(256), 32).astype(np.int64)
_lower[65:91] += 32
_LETTER = re.compile(r"[^\W\d_]")


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Table entry of the trigram that ends at each byte; signs and digits count as a space."""
    codes = np.concatenate([[32, 32], _lower[data]])
    value = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * 0x9E3779B1
    return (value >> 12) & ((1 << TABLE_BITS) - 1)


def count_trigrams(docs: DataFrame, label_col: str) -> DataFrame:
    """label, gram, n over the texts of ``docs`` (columns ``text`` and the label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch.column(label_col).to_pylist(), batch.column("text")):
                grams = _trigrams(np.frombuffer(text.as_py().encode(), dtype=np.uint8))
                total = counts.setdefault(label, np.zeros(1 << TABLE_BITS, dtype=np.int64))
                total += np.bincount(grams, minlength=len(total))
        for label, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                names=["label", "gram", "n"])

    return docs.select(label_col, "text").mapInArrow(run, "label string, gram long, n long").groupBy(
        "label", "gram").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram (rows) in each language.

    Fitted on about ``sample_docs`` of the rows with a text and a language,
    chosen by a hash of the text; all are used when there are fewer.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    share = min(1.0, sample_docs / max(1, rows.count()))
    chosen = rows.where(in_share("text", share))
    found = count_trigrams(chosen, "lang").toPandas()
    names = sorted(found["label"].unique())
    counts = np.zeros((1 << TABLE_BITS, len(names)))
    counts[found["gram"], found["label"].map({name: i for i, name in enumerate(names)})] = found["n"]
    counts += SMOOTHING
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _mixture(likelihood: np.ndarray, owner: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log-likelihood they reach."""
    n = len(allowed)
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for step in range(STEPS + 1):
        joint = likelihood * shares[owner]
        total = joint.sum(axis=1)
        if step == STEPS:
            return shares, np.bincount(owner, weights=np.log(total), minlength=n)
        joint /= total[:, None]
        sums = np.stack([np.bincount(owner, weights=joint[:, k], minlength=n) for k in range(joint.shape[1])], axis=1)
        shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)
    raise AssertionError


def mixtures(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Share of each language in each text; all zero for a text without words."""
    out = []
    for a, b in slices(texts, SLICE_BYTES // 4):
        words = hash_words(texts.slice(a, b - a), LETTERS)
        owner, size = words.text_of_word(), b - a
        shares = np.zeros((size, table.shape[1]))
        if len(owner):
            grams = _trigrams(np.append(words.data, 32).astype(np.uint8))
            # A word's trigrams include the one that ends behind its last byte.
            sums = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[grams], axis=0, dtype=np.float64)])
            score = sums[np.minimum(words.end + 1, len(grams))] - sums[words.start]
            likelihood = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -60))
            base = np.stack([np.bincount(owner, weights=np.log(likelihood[:, k]), minlength=size)
                             for k in range(table.shape[1])], axis=1)
            chosen = np.zeros_like(shares)
            chosen[np.arange(size), base.argmax(axis=1)] = 1
            shares, best = chosen.copy(), base.max(axis=1)
            order = np.argsort(-_mixture(likelihood, owner, np.ones_like(shares))[0], axis=1, kind="stable")
            growing = np.ones(size, dtype=bool)
            for k in range(table.shape[1]):
                # Languages join in the order of their share while each pays for itself.
                rows = np.flatnonzero(growing & (chosen[np.arange(size), order[:, k]] == 0))
                if not len(rows):
                    continue
                chosen[rows, order[rows, k]] = 1
                place = np.full(size, -1)
                place[rows] = np.arange(len(rows))
                own = place[owner] >= 0
                tried, reached = _mixture(likelihood[own], place[owner[own]], chosen[rows])
                better = reached > best[rows] + PENALTY
                shares[rows[better]], best[rows[better]] = tried[better], reached[better]
                chosen[rows[~better], order[rows[~better], k]] = 0
                growing[rows[~better]] = False
            shares[words.counts() == 0] = 0
        out.append(shares)
    return np.concatenate(out) if out else np.zeros((0, table.shape[1]))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, lang_pred, score, languages.

    ``languages`` maps each language of the document to its share of the words;
    ``lang_pred`` has the largest share (the first by name in a tie), which is
    the score.  A null text or one without letters gives ``und`` and score 0.
    Other input columns are ignored.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = mixtures(batch.column("text"), shared.value)
            best = shares.argmax(axis=1)
            known = [s > 0 and bool(_LETTER.search(t.as_py())) for s, t in zip(shares.max(axis=1), batch.column("text"))]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                pa.array([[(names[i], float(row[i])) for i in np.flatnonzero(row)] if k else []
                          for row, k in zip(shares, known)], pa.map_(pa.string(), pa.float64())),
            ], names=["doc_id", "lang_pred", "score", "languages"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, languages map<string, double>")
