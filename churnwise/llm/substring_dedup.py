"""Removal of word runs that occur more than once, found through difference-cover anchors.

Every repeated run of ``window`` words contains, at the same offset in both
places, a shorter run that starts at a position whose remainder modulo 21 lies
in a difference cover, so only those anchors (5 of 21 positions) are compared
across the corpus.  Around anchors that repeat, the full windows are compared.

Documents are dealt into slices of a few megabytes, which stay the same through
all steps.  A slice settles repeats among its own documents and sends each
distinct hash once to the bucket of that hash, so a passage that millions of
documents share arrives there once per slice; the bucket answers with one bit
per hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import PLAIN, hash_words, slices

WINDOW = 35
# Differences of these remainders give every remainder modulo 21.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)
SLICE_TEXT_BYTES = 8 << 20

QUESTION = "slice long, bucket long, hashes binary, repeated binary, marks binary"
ANSWER = "slice long, bucket long, repeated binary, marks binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class _Slice:
    """Word hashes of the documents of one slice, in an order that every step repeats."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"].to_pylist()
        texts = table["text"].combine_chunks()
        self.texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        parts = [hash_words(self.texts.slice(a, b - a), PLAIN) for a, b in slices(self.texts)]
        self.counts = np.concatenate([p.counts() for p in parts])
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.parts = parts

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes, base = [], [], 0
        for part in self.parts:
            at, hashed = part.windows(size, seed)
            starts.append(at + base)
            hashes.append(hashed)
            base += len(part.hashes)
        return np.concatenate(starts), np.concatenate(hashes)

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        at, hashed = self.windows(size)
        offset = at - np.repeat(self.first[:-1], self.counts)[at]
        covered = np.isin(offset % PERIOD, COVER)
        return at[covered], hashed[covered]


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=size).astype(bool)


def _by_bucket(hashes: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bucket: distinct hashes, which of them repeat here, and where each occurrence stands."""
    order = np.argsort(bucket, kind="stable")
    sorted_bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(sorted_bucket)) + 1
    for rows in np.split(order, cuts) if len(order) else []:
        distinct, place, n = np.unique(hashes[rows], return_inverse=True, return_counts=True)
        yield int(bucket[rows[0]]), distinct, n > 1, (rows, place)


def _ask(number: int, hashes: np.ndarray, bucket: np.ndarray, marks: bytes | None) -> pa.Table:
    rows = [(number, b, distinct.tobytes(), _bits(repeated), None)
            for b, distinct, repeated, _ in _by_bucket(hashes, bucket)]
    if marks is not None:
        rows.append((number, -1 - number, b"", b"", marks))
    columns = list(zip(*rows)) if rows else [[]] * 5
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["slice", "bucket", "hashes", "repeated", "marks"])


def _settled(answers: pa.Table, hashes: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Which occurrences have a hash that repeats anywhere."""
    told = dict(zip(answers["bucket"].to_pylist(), answers["repeated"].to_pylist()))
    found = np.zeros(len(hashes), dtype=bool)
    for b, distinct, _, (rows, place) in _by_bucket(hashes, bucket):
        found[rows] = _flags(told[b], len(distinct))[place]
    return found


def _answer(table: pa.Table) -> pa.Table:
    """In one bucket: which hashes of each slice repeat, in it or in another slice."""
    asked = [np.frombuffer(x, dtype=np.uint64) for x in table["hashes"].to_pylist()]
    local = [_flags(bits, len(h)) for bits, h in zip(table["repeated"].to_pylist(), asked)]
    _, place, n = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
    repeated = (n > 1) | (np.bincount(place, weights=np.concatenate(local), minlength=len(n)) > 0)
    parts = np.split(repeated[place], np.cumsum([len(h) for h in asked])[:-1])
    return pa.table([table["slice"], table["bucket"], pa.array([_bits(p) for p in parts], pa.binary()),
                     table["marks"]], names=["slice", "bucket", "repeated", "marks"])


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window: int = WINDOW, slice_bytes: int = SLICE_TEXT_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept text.

    Words are runs of anything but ASCII white space.  A word goes when a run
    of ``window`` words that covers it also starts anywhere else, in the same
    document too, judged on the input; all occurrences go.  Kept words are
    joined by single spaces.  Null and empty texts have no words.  Rows that
    repeat are separate documents; a null id is an id like any other.  Other
    input columns are ignored.  Runs are equal when their hashes of 64 bits and
    their bucket, taken from a second hash, are.
    """
    anchor = window - PERIOD + 1
    if anchor < 1:
        raise ValueError(f"window must be at least {PERIOD}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = max(1, -(-size // slice_bytes))
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(pieces)))

    def number(table: pa.Table) -> int:
        return table["slice"][0].as_py()

    def anchor_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(pieces)).astype(np.int64)

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, hashes = _Slice(table).anchors(anchor)
        return _ask(number(table), hashes, anchor_bucket(hashes), None)

    def window_hashes(part: _Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = part.windows(window)
        return at, hashes, (part.windows(window, seed=1)[1] % np.uint64(pieces)).astype(np.int64)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Slice(table)
        at, hashes = part.anchors(anchor)
        hit = np.zeros(part.first[-1] + 1, dtype=np.int64)
        hit[at[_settled(answers, hashes, anchor_bucket(hashes))] + 1] = 1
        seen = np.cumsum(hit)
        at, hashes, bucket = window_hashes(part)
        chosen = seen[at + window - anchor + 1] > seen[at]
        return _ask(number(table), hashes[chosen], bucket[chosen], _bits(chosen))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Slice(table)
        at, hashes, bucket = window_hashes(part)
        marks = next((m for m in answers["marks"].to_pylist() if m is not None), b"")
        chosen = _flags(marks, len(at))
        change = np.zeros(part.first[-1] + 1, dtype=np.int64)
        starts = at[chosen][_settled(answers, hashes[chosen], bucket[chosen])]
        change[starts] += 1
        np.add.at(change, starts + window, -1)
        kept = np.cumsum(change)[:-1] == 0
        removed, digests, left = [], [], []
        for i in range(len(part.ids)):
            keep = kept[part.first[i]:part.first[i + 1]]
            words = part.texts[i].as_py().encode().split()
            text = b" ".join(words if keep.all() else compress(words, keep.tolist()))
            removed.append(len(keep) - int(keep.sum()))
            digests.append(hashlib.sha256(text).hexdigest())
            left.append(text)
        return pa.table([
            pa.array(part.ids, pa.int64()), pa.array(part.counts, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(digests, pa.string()), pa.array(left, pa.binary()).cast(pa.string()),
        ], names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    by_slice = sliced.groupBy("slice")
    anchors = by_slice.applyInArrow(ask_anchors, QUESTION).groupBy("bucket").applyInArrow(_answer, ANSWER)
    windows = (
        by_slice.cogroup(anchors.groupBy("slice")).applyInArrow(ask_windows, QUESTION)
        .groupBy("bucket").applyInArrow(_answer, ANSWER)
    )
    return by_slice.cogroup(windows.groupBy("slice")).applyInArrow(remove, RESULT + ", text string")
