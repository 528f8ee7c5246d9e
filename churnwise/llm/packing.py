"""Packing of tokenised documents into training sequences of balanced cost.

A document costs its length plus the square of its length, weighted as in a
transformer layer.  In blocks of about a million tokens, documents are taken by
falling length, and each goes to the cheapest sequence that still has room for
it whole; one that fits nowhere is cut.  The sequences of a block hold exactly
its tokens: what does not fill a whole sequence fills shorter ones whose lengths
are powers of two, so nothing is padded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from churnwise.llm.bpe import RARE, byte_letters

BYTE_FILE = "byte_bpe_50k.json"
SEQUENCE = 2048
END_ID = 1
HIDDEN_SIZE = 768
BLOCK_TOKENS = 1 << 20
PART_LENGTH = 1 << 20
# How the tokenizer splits words; a single space between two letters always starts one.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_BORDER = regex.compile(r"(?<=[A-Za-z])(?= [A-Za-z])")

SCHEMA = pa.schema({
    "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
    "offset": pa.int64(), "cost": pa.float64(), "ids": pa.binary()})


def attention_cost(length, hidden_size: int = HIDDEN_SIZE):
    """Work for ``length`` tokens that attend to each other, in units of one token's linear work."""
    return length + length * length / (6 * hidden_size)


def sequence_lengths(total: int, capacity: int) -> np.ndarray:
    """Whole sequences, then powers of two, that together hold ``total`` tokens."""
    rest = total % capacity
    return np.array([capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1])


def balance(lengths: np.ndarray, capacity: int = SEQUENCE, hidden_size: int = HIDDEN_SIZE) -> list[tuple[int, ...]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences of one block."""
    room = sequence_lengths(int(lengths.sum()), capacity)
    filled, cost = np.zeros_like(room), np.zeros(len(room))
    pieces, whole = [], 0

    def put(doc: int, start: int, length: int, at: int) -> None:
        pieces.append((doc, start, length, at, int(filled[at])))
        filled[at] += length
        room[at] -= length
        cost[at] += attention_cost(length, hidden_size)

    for doc in np.flatnonzero(lengths >= capacity):
        for start in range(0, int(lengths[doc]) // capacity * capacity, capacity):
            put(int(doc), start, capacity, whole)
            whole += 1
    rests = lengths % capacity
    for doc in np.argsort(-rests, kind="stable")[:np.count_nonzero(rests)]:
        start, left = int(lengths[doc] - rests[doc]), int(rests[doc])
        while left:
            at = int(np.where(room >= left, cost, np.inf).argmin())
            if room[at] < left:
                at = int(room.argmax())
            length = min(left, int(room[at]))
            put(int(doc), start, length, at)
            start, left = start + length, left - length
    return pieces


class ByteEncoder:
    """Token ids of a saved byte-level tokenizer whose ids follow the order of its merges."""

    def __init__(self, saved: str) -> None:
        """``saved``: the JSON text of the tokenizer file."""
        spec = json.loads(saved)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = Encoding("saved", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_str(saved)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit numbers.

        The libraries' Unicode tables may differ in which rare characters are
        letters, so texts that have any are left to the tokenizer's own library.
        """
        if RARE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encode_long(self, text: str, end_id: int) -> np.ndarray:
        """Ids of a text of any length, encoded in parts, with ``end_id`` behind them."""
        found, at = [], 0
        while at < len(text):
            border = WORD_BORDER.search(text, at + PART_LENGTH) if len(text) > at + PART_LENGTH else None
            to = border.start() if border else len(text)
            found.append(self.encode(text[at:to]))
            at = to
        return np.concatenate([*found, np.array([end_id], dtype="<u4")])


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE, end_id: int = END_ID, hidden_size: int = HIDDEN_SIZE) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, cost, ids.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers.
    Every document ends in ``end_id``; a null or empty text has that id alone.
    Rows that repeat an id or have none are packed each; other input columns are
    ignored.  ``tokenizer_path`` is read by the launching process and defaults to
    ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.  Each task packs
    the rows it reads, so nothing is shuffled.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_FILE)
    with open(path, encoding="utf-8") as file:
        saved = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ByteEncoder(saved.value)
        next_sequence = TaskContext.get().partitionId() << 33
        names, block, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            pieces = balance(np.array([len(ids) for ids in block]), capacity, hidden_size)
            doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            columns = [
                start, length, np.array([len(ids) for ids in block])[doc], sequence + next_sequence, offset,
                attention_cost(length, hidden_size), [block[d][s:s + n].tobytes() for d, s, n, _, _ in pieces]]
            next_sequence += int(sequence.max()) + 1
            ids = pa.concat_arrays(names).take(pa.array(doc))
            return pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c, f.type) for c, f in zip(columns, SCHEMA))], names=["doc_id", *SCHEMA.names])

        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                ids = encoder.encode_long(text.as_py(), end_id)
                names.append(batch.column("doc_id").slice(i, 1))
                block.append(ids)
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield packed()
                    names, block, size = [], [], 0
        if block:
            yield packed()

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                "offset long, cost double, ids binary")
