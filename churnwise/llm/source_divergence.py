"""How much the sources of a language differ in the words they use.

Per language, each source has a column of counts over the shared vocabulary.
The vocabulary is ordered so that terms with equal counts lie side by side, and
each column is stored as runs of equal counts.  Two sources are compared run by
run: between two borders both counts are constant, so the difference of one term
is multiplied by the length of the stretch.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.words import mix
from churnwise.session import scratch_dir

# ASCII letters and every byte of a non-ASCII character.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
# Counted terms held by one task before they are passed on, counts of one
# vocabulary block, and sources of one tile.
HELD_TERMS = 1_000_000
BLOCK_COUNTS = 500_000
TILE = 64

# The same result in DuckDB SQL, over a view named documents.
REFERENCE_SQL = Path(__file__).with_name("source_divergence.sql")

_COUNTED = ["lang", "source", "term", "n", "docs"]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per group, and one row without a term per group."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *n]
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, n)], pa.int64())], names=_COUNTED)
        counts.clear()

    held = 0
    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text").cast(pa.binary())):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            terms = TERM.findall(text.as_py().lower())
            before = len(n)
            n.update(terms)
            docs.update(set(terms))
            held += len(n) - before
            if held >= HELD_TERMS:
                yield from counted()
                held = 0
    yield from counted()


def _share(n: str, total: str, size: str) -> str:
    """SQL for a smoothed share of ``total`` in billionths, exact at any size."""
    wide = f"cast({n} as decimal(19, 0)) + {SMOOTHING}"
    return f"1 + ({UNIT} * ({wide})) div (cast({total} as decimal(19, 0)) + {SMOOTHING} * {size})"


def _run_columns(table: pa.Table) -> pa.Table:
    """The counts of one vocabulary block as one row of runs per source."""
    term, n = table["term"].combine_chunks().dictionary_encode(), table["n"].to_numpy()
    source = table["source"].combine_chunks().dictionary_encode()
    of_term, of_source = term.indices.to_numpy(), source.indices.to_numpy()
    size = len(term.dictionary)
    # Equal counts in the same sources give equal marks.
    marks, totals = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.int64)
    np.add.at(marks, of_term, mix(mix(of_source.astype(np.uint64)) + n.astype(np.uint64)))
    np.add.at(totals, of_term, n)
    place = np.empty(size, dtype=np.int64)
    place[np.lexsort((marks, totals))] = np.arange(size)
    order = np.lexsort((place[of_term], of_source))
    at, n, of_source = place[of_term][order], n[order], of_source[order]
    starts, counts = [], []
    for a, b in zip(*(np.searchsorted(of_source, np.arange(len(source.dictionary)), side) for side in ("left", "right"))):
        column = np.zeros(size, dtype=np.int64)
        column[at[a:b]] = n[a:b]
        borders = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
        starts.append(borders)
        counts.append(column[borders])
    same = [pa.repeat(table[name][0], len(starts)) for name in ("lang", "block")]
    return pa.table([*same, source.dictionary, pa.array([size] * len(starts), pa.int64()),
                     pa.array(starts, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                    names=["lang", "block", "source", "size", "starts", "counts"])


def run_distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> int:
    """Summed difference of two columns of ``size`` terms, each given as (starts of its runs, their values)."""
    borders = np.union1d(a[0], b[0])
    left, right = (values[np.searchsorted(starts, borders, side="right") - 1] for starts, values in (a, b))
    return int((np.abs(left - right) * np.diff(borders, append=size)).sum())


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Distances of all sources of one tile to those of another, over one vocabulary block."""
    size = max(s or 0 for s in table["size"].to_pylist())
    first, second = table["first"][0], table["second"][0]
    columns = [(tile, source.as_py(), (starts.values.to_numpy(), shares.values.to_numpy()))
               for tile, source, starts, shares in zip(*(table[c] for c in ("tile", "source", "starts", "shares")))]
    left, right = ([column[1:] for column in columns if column[0] == tile] for tile in (first, second))
    pairs = combinations(left, 2) if first == second else product(left, right)
    found = [(*sorted((a, b)), run_distance(x, y, size) if size else 0) for (a, x), (b, y) in pairs]
    lang = pa.repeat(table["lang"][0], len(found))
    return pa.table([lang, *(pa.array([f[i] for f in found], t) for i, t in enumerate([pa.string(), pa.string(), pa.int64()]))],
                    names=["lang", "a", "b", "value"])


def _pair_distances(counted: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language."""
    blocks = f"n_counts div {BLOCK_COUNTS} + 1"
    placed = counted.where("n > 0").join(groups.select("lang", "source", "n_counts"), ["lang", "source"]).select(
        "lang", F.expr(f"pmod(xxhash64(term), {blocks})").alias("block"), "source", "term", "n")
    runs = placed.groupBy("lang", "block").applyInArrow(
        _run_columns, "lang string, block long, source string, size long, starts array<long>, counts array<long>")
    tiles = f"n_sources div {TILE} + 1"
    # A source without a count in a block has one run of zeros there.
    columns = (
        groups.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
        .join(runs, ["lang", "block", "source"], "left")
        .withColumn("tile", F.expr(f"pmod(xxhash64(source), {tiles})"))
        .withColumn("other", F.explode(F.expr(f"sequence(0L, {tiles} - 1)")))
        .select("lang", "block", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"),
                "tile", "source", "size", F.coalesce("starts", F.array(F.lit(0).cast("long"))).alias("starts"),
                F.expr("transform(coalesce(counts, array(0L)), c -> "
                       f"{_share('c', 'n_terms', 'greatest(n_vocabulary, 1)')})").alias("shares"))
    )
    sums = columns.groupBy("lang", "block", "first", "second").applyInArrow(
        _compare_tiles, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    return sums.select("lang", "value", F.explode(F.expr(
        "array(struct(a as source, b as item), struct(b as source, a as item))")).alias("pair")).select(
        "lang", "pair.source", "pair.item", "value")


def _ranked(frame: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: what sets each source of a language apart.

    Part ``pair`` holds the distance to every other source of the language, and
    part ``term`` the ``top_terms`` terms that the source uses more than the
    language as a whole.  Terms are runs of letters (ASCII case ignored) in at
    least ``min_docs`` documents of the language; values are differences of
    smoothed shares in billionths.  Null texts, languages and sources count as
    empty strings; repeated rows count each; other columns are ignored.  A
    source without terms is compared like the others, and an empty table gives
    no rows.  Intermediate tables go to the session's shared checkpoint folder.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "source_divergence")
    same_term = Window.partitionBy("lang", "term")
    rows = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    (
        found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"docs": F.sum("docs").over(same_term), "n_lang": F.sum("n").over(same_term),
                      "first": F.min("source").over(same_term) == F.col("source")})
        .where(F.col("term").isNull() | (F.col("docs") >= min_docs)).write.parquet(f"{folder}/counted")
    )
    counted = spark.read.parquet(f"{folder}/counted")
    langs = counted.groupBy("lang").agg(
        F.sum("n").alias("n_lang_terms"), F.count("term").alias("n_counts"), F.count_if(F.col("term").isNull()).alias("n_sources"),
        F.count_if(F.col("first") & F.col("term").isNotNull()).alias("n_vocabulary"))
    counted.groupBy("lang", "source").agg(F.sum("n").alias("n_terms")).join(langs, "lang").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    p, q = _share("n", "n_terms", "n_vocabulary"), _share("n_lang", "n_lang_terms", "n_vocabulary")
    terms = counted.where("n > 0").join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.expr(f"({p}) - ({q})").alias("value")).where("value > 0")
    return _ranked(_pair_distances(counted, groups), "pair").unionByName(
        _ranked(terms, "term").where(F.col("rank") <= top_terms))
