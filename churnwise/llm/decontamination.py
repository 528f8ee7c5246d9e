"""Search for benchmark passages in documents with shift tables over words.

All passages of one length are searched together (Wu and Manber's method with
words in place of letters).  A table gives, for the last two words under the
search window, how far the window can move without missing a passage, so most
words are never compared; where the table allows no move, the passages that end
in the same two words are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import ALPHANUMERIC, hash_words, mix, slices

WINDOW = 13
BLOCK_BYTES = 16 << 20
TABLE_BITS = 20
STRIDE = 128


class PassageSearch:
    """Finds every occurrence of passages of ``size`` words in hashed text."""

    def __init__(self, passages: np.ndarray) -> None:
        """``passages``: distinct rows of word hashes."""
        self.size = passages.shape[1]
        self.block = min(2, self.size)
        self.longest = self.size - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.longest, dtype=np.int64)
        for at in range(self.size - self.block + 1):
            blocks = self.slot(passages[:, at:at + self.block].T)
            np.minimum.at(self.shift, blocks, self.size - self.block - at)
        suffix = self.slot(passages[:, self.size - self.block:].T)
        self.order = np.argsort(suffix, kind="stable")
        self.passages, self.suffix = passages[self.order], suffix[self.order]

    @staticmethod
    def slot(words: np.ndarray) -> np.ndarray:
        """Table entry of one or two neighbouring words."""
        value = words[0] if len(words) == 1 else words[0] * np.uint64(3) + words[1]
        return (mix(value) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and passage number of each occurrence; text i owns words first[i]:first[i+1]."""
        last = first[1:] - self.size
        pieces = np.maximum(0, (last - first[:-1]) // STRIDE + 1)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = first[:-1][owner] + nth * STRIDE
        stop = np.minimum(at + STRIDE, last[owner] + 1)
        found, which = [], []
        while len(at):
            end = at + self.size - self.block
            slot = self.slot(np.stack([words[end + i] for i in range(self.block)]))
            move = self.shift[slot]
            still = move == 0
            if still.any():
                place, number = self._confirm(words, at[still], slot[still])
                found.append(place)
                which.append(number)
            at = at + np.maximum(move, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        if not found:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return np.concatenate(found), np.concatenate(which)

    def _confirm(self, words: np.ndarray, at: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.searchsorted(self.suffix, slot), np.searchsorted(self.suffix, slot, side="right")
        n = high - low
        place = np.repeat(at, n)
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        for i in range(self.size):
            same = words[place + i] == self.passages[number, i]
            place, number = place[same], number[same]
        return place, self.order[number]


def build_searches(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[tuple[PassageSearch, list]]:
    """One search per passage length, each with the item ids of its passages.

    An item shorter than ``window`` words is one passage; an item without words has none.
    """
    words = hash_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
    passages: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for i, (item, _) in enumerate(items):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            passages[size][tuple(own[at:at + size].tolist())].add(item)
    return [(PassageSearch(np.array(list(of), dtype=np.uint64).reshape(-1, size)), list(of.values()))
            for size, of in passages.items()]


def _hits(texts: pa.Array, searches: list) -> Iterator[tuple[int, list[int], list[str]]]:
    """For each text: number of words, positions of hit words, ids of items found."""
    for a, b in slices(texts):
        words = hash_words(texts.slice(a, b - a), ALPHANUMERIC)
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: dict[int, set] = defaultdict(set)
        for search, owners in searches:
            place, number = search.find(words.hashes, words.first)
            np.add.at(hit, place, 1)
            np.add.at(hit, place + search.size, -1)
            for text, which in zip(np.searchsorted(words.first, place, side="right") - 1, number):
                items[text] |= owners[which]
        covered = np.cumsum(hit)[:-1] > 0
        for i, n in enumerate(words.counts()):
            at = np.flatnonzero(covered[words.first[i]:words.first[i + 1]]).tolist() if i in items else []
            yield int(n), at, sorted(x for x in items.get(i, ()) if x is not None)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters.  A word is hit when it lies inside an occurrence of ``window``
    consecutive words of a benchmark item, or of a whole shorter item.  A
    document is contaminated when at least one word and a twentieth of its
    words are hit.  Item ids are compared as text; an item without an id still
    hits words but is not counted.  Null and empty texts have no words.  Other
    input columns are ignored.

    The benchmark is sent to the tasks in blocks of about ``block_bytes`` of
    text, each searched against all documents.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    tests = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = (tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        chosen = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else tests
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in chosen.collect()])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = build_searches(shared.value, window)
            for batch in batches:
                found = list(_hits(batch.column("text"), searches))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array([x[0] for x in found], pa.int64()),
                    pa.array([x[1] for x in found], pa.list_(pa.int32())),
                    pa.array([x[2] for x in found], pa.list_(pa.string())),
                ], names=["doc_id", "n_words", "hit", "items"])

        return rows.mapInArrow(run, f"doc_id {id_type}, n_words long, hit array<int>, items array<string>")

    found = search(0)
    if blocks > 1:
        for block in range(1, blocks):
            found = found.unionByName(search(block))
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    n_hit = F.size("hit").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "items")
