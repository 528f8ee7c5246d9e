"""The conversation trie against a brute-force version.  All turns are made up."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from churnwise.llm import prefix_trie
from churnwise.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members[node]) - 1) * words
    return sorted((
        m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, m in members.items())


def made(kind: str) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(kind)
    turn = lambda choices: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "two words", "a\tb  c"][:choices]))
    if kind == "chain":
        return {7: [("user", f"turn {i}") for i in range(70)]}
    if kind == "comb":
        spine = [("user", f"turn {i}") for i in range(40)]
        return {i: spine[:i] + [("user", f"leaf {i}")] for i in range(40)}
    if kind == "copies":
        same = [("user", "hello there"), ("assistant", "hello")]
        return {i * 9: same for i in range(300)} | {5: same[:1]}
    return {i: [turn(4) for _ in range(rng.randrange(1, 7))] for i in range(200)}


@pytest.mark.parametrize("kind", ["random", "chain", "comb", "copies"])
def test_matches_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(prefix_trie, "SPAN", 16)
    conversations = made(kind)
    rows = [(c, None if i == 0 else i * 3, role or None, text or None, "extra")
            for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    empty = spark.createDataFrame([(1000,), (1001,), (None,), (7,)], "conv_id long")
    found = conversation_trie(turns, empty).collect()
    assert sorted((tuple(row) for row in found), key=lambda r: r[:2]) == expected(
        {1000: [], 1001: [], 7: [], **conversations})


def test_odd_tables(spark):
    none = spark.createDataFrame([], TURNS)
    assert conversation_trie(none).count() == 0
    rows = [(None, 0, "user", "lost", ""), (1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", ""),
            (2, 0, "user", "b", "")]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2)]
