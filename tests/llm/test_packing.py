"""Packed pieces put together again give each document's token ids."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import packing
from churnwise.llm.packing import attention_cost, balance, pack_documents, sequence_lengths

# Made-up texts with odd ones among them.
TEXTS = [f"Text {i} says " + "so much, " * (i % 50 * 7) for i in range(300)] + [
    None, "", " ", "twice the same", "twice the same", "é ½ 🙂 <|endoftext|> end", "long words " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.BYTE_FILE))


def test_sequences_hold_exactly_the_tokens():
    for total in (0, 1, 2047, 2048, 2049, 100_003):
        lengths = sequence_lengths(total, 2048)
        assert lengths.sum() == total
        assert all(n == 2048 or n & (n - 1) == 0 for n in lengths.tolist())


def test_cost_is_balanced():
    lengths = np.random.default_rng(3).integers(1, 600, 2000)
    pieces = balance(lengths)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += attention_cost(length)
    whole = [cost[i] for i in range(lengths.sum() // 2048)]
    in_order = np.add.reduceat(attention_cost(lengths), np.searchsorted(lengths.cumsum(), np.arange(len(whole)) * 2048))
    assert np.std(whole) < np.std(in_order) / 3
    assert len(pieces) <= len(lengths) + len(cost)


def test_pieces_give_back_every_document(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PART_LENGTH", 10_000)
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20_000)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string")
    rows = pack_documents(docs).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4")
        assert len(ids) == row.length > 0
        pieces[row.doc_id].append((row.start, ids.tolist(), row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        parts = sorted(pieces[i])
        found = [token for _, ids, _ in parts for token in ids]
        assert found == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts[:-1])]).tolist()
        assert {p[2] for p in parts} == {len(found)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at & (at - 1) == 0


def test_ids_are_those_of_the_tokenizer(tokenizer):
    rng = random.Random(8)
    letters = [chr(c) for c in range(0x500)] + list("\u2019\u20ac\u4e2d\U0001f642\u2028") + ["<|endoftext|>"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.BYTE_FILE), encoding="utf-8") as file:
        encoder = packing.ByteEncoder(file.read())
    for _ in range(3000):
        text = "".join(rng.choice(letters if rng.random() < 0.2 else "aeinrst'  \n1") for _ in range(rng.randrange(60)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")
    assert [r.doc_id for r in pack_documents(docs).collect()] == [None, None]
    assert pack_documents(docs.limit(0)).count() == 0
