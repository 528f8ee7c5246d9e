"""Byte-pair encoding and decoding of whole documents with a saved tokenizer file.

Inside a word, two neighbouring bytes that stand side by side in no vocabulary
token can never be merged into one token.  Such pairs are certain cuts: the
fragments between them are encoded on their own and joined, so the merge loop
only ever sees short pieces, and equal words are encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_FILE = "word_bpe_49k.json"
REMEMBERED = 400_000
# Separators that Python alone takes for white space, and characters beyond Latin,
# Greek, Cyrillic and common punctuation.
RARE = regex.compile(r"[^\x00-\x1B\x20-\u036F\u0390-\u0481\u2010-\u2027\u2030-\u203A\u20AC]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Memo(dict):
    """Values by key, worked out when first asked for and forgotten when there are too many."""

    def __init__(self, work) -> None:
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.work(key)
        return value


class WordEncoder:
    """Encodes and decodes texts with the rules of one saved word-end tokenizer."""

    def __init__(self, saved: str) -> None:
        """``saved``: the JSON text of a tokenizer file (byte-level BPE with a word-end mark)."""
        spec = json.loads(saved)
        model = spec["model"]
        end = model["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**ids, **self.special}.items()}
        # (left id, right id) as one number -> (rank, merged id).
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left] << 32 | ids[right]] = (rank, ids[left + right])
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self.inner = [ids[letter] for letter in byte_of]
        self.final = [ids[letter + end] for letter in byte_of]
        self.joined = {(byte_of[a], byte_of[b]) for token in ids for a, b in pairwise(token.removesuffix(end))}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.library = Tokenizer.from_str(saved)
        self.of_word = _Memo(self._word)
        self.of_run = _Memo(self._run)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: cut where no token reaches across, merge each fragment, join."""
        letters = word.encode()
        parts = [self.inner[b] for b in letters]
        parts[-1] = self.final[letters[-1]]
        cuts = [0, *(i for i, pair in enumerate(pairwise(letters), 1) if pair not in self.joined), len(letters)]
        return [i for a, b in pairwise(cuts) for i in self._merge(parts[a:b])]

    def _merge(self, parts: list[int]) -> list[int]:
        known, never = self.merges.get, (len(self.merges), -1)
        steps = [known(a << 32 | b, never) for a, b in pairwise(parts)]
        while steps:
            step = min(steps)
            if step is never:
                break
            at = steps.index(step)
            parts[at:at + 2] = [step[1]]
            del steps[at]
            if at:
                steps[at - 1] = known(parts[at - 1] << 32 | parts[at], never)
            if at < len(steps):
                steps[at] = known(parts[at] << 32 | parts[at + 1], never)
        return parts

    def _word(self, word: str) -> tuple[str, str]:
        ids = self.encode_word(word)
        return " ".join(map(str, ids)), self.decode(ids)

    def _run(self, run: str) -> tuple[str, str]:
        """What a run of anything but white space gives; no word reaches beyond it."""
        return self._joined([self.of_word[word] for word in self.words.findall(run)])

    @staticmethod
    def _joined(parts: list[tuple[str, str]]) -> tuple[str, str]:
        return " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts])

    def _plain(self, text: str) -> list[tuple[str, str]]:
        """(ids, tokens) of the parts of a text without special tokens."""
        if not RARE.search(text):
            # Letters are lowered one by one: a final capital sigma becomes the ordinary small one.
            lowered = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
            return [*map(self.of_run.__getitem__, lowered.split())]
        # The tokenizer's own Unicode tables, which may be older than Python's, tell letters from signs.
        normal = self.library.normalizer.normalize_str(text)
        return [self.of_word[normal[a:b]] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def render(self, text: str) -> tuple[str, str]:
        """The ids and the tokens of a text, each joined by single spaces."""
        at, parts = 0, []
        for found in self.specials.finditer(text):
            parts += [*self._plain(text[at:found.start()]), (str(self.special[found[0]]), found[0])]
            at = found.end()
        return self._joined(parts + self._plain(text[at:]))

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.render(text)[0].split()]

    def decode(self, ids: Iterable[int]) -> str:
        """Tokens joined by one space, special tokens included; word-end marks stay."""
        return " ".join([self.tokens[i] for i in ids])


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256, and ``ids`` on request.

    The digests are those of the decimal ids joined by one space and of the
    decoded text.  Null and empty texts have no tokens; other input columns are
    ignored and repeated rows are encoded each.  ``tokenizer_path`` is a file
    that the launching process can read; its text is sent to the tasks.  It
    defaults to ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_FILE)
    with open(path, encoding="utf-8") as file:
        saved = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(saved.value)
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                ids, tokens = encoder.render(text.as_py())
                columns[0].append(ids.count(" ") + 1 if ids else 0)
                columns[1].append(hashlib.sha256(ids.encode()).hexdigest())
                columns[2].append(hashlib.sha256(tokens.encode()).hexdigest())
                if with_ids:
                    columns[3].append(np.array(ids.split(), dtype=np.int32))
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())][:3 + with_ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:4 + with_ids])

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + (", ids array<int>" if with_ids else ""))
