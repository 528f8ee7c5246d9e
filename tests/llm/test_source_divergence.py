"""Source distances against the same computation in SQL and with small blocks."""

import random

import duckdb
import numpy as np
import pytest

from churnwise.llm import source_divergence as sd
from churnwise.llm.source_divergence import REFERENCE_SQL, compare_sources


def rows_of(frame):
    return sorted(tuple(row) for row in frame.collect())


def expected(table):
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.sql(REFERENCE_SQL.read_text()).fetchall())


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: one source with most rows, one without words, one language without common terms."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghij" for b in ("x", "Yé", "zß", "")]
    rows = []
    for i in range(900):
        source = rng.choice(["hot", "hot", "s1", "s2", "s3", None])
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(0, 30)))
        rows.append((i, text, rng.choice(["en", "fr", None]), source, "extra"))
    rows += [(1, "123 ... 4", "en", "silent", ""), (2, None, "en", "silent", ""), (3, "rare", "xx", "a", ""), (4, "", "xx", "b", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string")


@pytest.mark.parametrize("counts, tile, held", [(sd.BLOCK_COUNTS, sd.TILE, sd.HELD_TERMS), (7, 2, 10)])
def test_matches_sql(docs, monkeypatch, counts, tile, held):
    monkeypatch.setattr(sd, "BLOCK_COUNTS", counts)
    monkeypatch.setattr(sd, "TILE", tile)
    monkeypatch.setattr(sd, "HELD_TERMS", held)
    found = rows_of(compare_sources(docs))
    assert found == expected(docs.toArrow())
    assert ("xx", "a", "pair", "b", 0, 1) in found
    assert ("en", "silent") in {row[:2] for row in found if row[2] == "pair"}


def test_empty_table(docs):
    assert compare_sources(docs.limit(0)).count() == 0


def test_run_distance_equals_term_by_term():
    rng = np.random.default_rng(2)
    a, b = np.sort(rng.integers(0, 5, 200)), rng.integers(0, 3, 200)

    def runs(column):
        starts = np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1])
        return starts, column[starts]

    assert sd.run_distance(runs(a), runs(b), 200) == np.abs(a - b).sum()
