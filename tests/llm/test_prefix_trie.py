"""The conversation trie against a brute-force version; all conversations are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from basketry.llm.prefix_trie import conversation_trie, described_nodes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node: tuple) -> list[tuple]:
        return [node] + [below for child in children[node] for below in subtree(child)]

    rows = []
    for node, ids in members.items():
        below = subtree(node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


TALKS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    3: [("user", "hi"), ("assistant", "hello")],
    4: [("user", "hi"), ("assistant", "what?"), ("user", "é🙂"), ("assistant", "")],
    5: [("user", "hello")],
    6: [("assistant", "hi")],
    -7: [("", ""), ("user", "hi"), ("assistant", "hello")],
    10_000: [("user", "hi")],
    10_001: [("user", "word " * 5_000)] * 40,
    10_002: [],
}


@pytest.mark.parametrize("max_width", [1, 1 << 20], ids=["nothing screened", "tails screened"])
def test_nodes_match_brute_force(spark, max_width):
    rows = [(c, i, role or None, text or None, "x") for c, turns in TALKS.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, role, text, x) for c, i, role, text, x in rows]  # null comes first
    turns = spark.createDataFrame(rows[::-1] + [(None, 0, "user", "hi", "x")], SCHEMA)
    trie = conversation_trie(turns, spark.createDataFrame([(c,) for c in TALKS], "conv_id long"), max_width)
    found = sorted((tuple(r) for r in described_nodes(trie).collect()), key=lambda r: r[:2])
    assert found == brute_force(TALKS)


def test_screening_keeps_tails_from_the_shuffle(spark):
    rows = [(c, i, "user", "same" if i == 0 else f"{c} {i}", None) for c in range(50) for i in range(6)]
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA))
    assert trie.ends.count() < 5  # the ends of tails stay where they are
    assert trie.nodes.where("n_convs = 1").count() == 250


def test_no_conversations(spark):
    assert described_nodes(conversation_trie(spark.createDataFrame([], SCHEMA))).count() == 0


def test_repeated_rows_are_repeated_turns(spark):
    trie = conversation_trie(spark.createDataFrame([(1, 0, "user", "a", None)] * 3, SCHEMA))
    assert sorted(r.depth for r in trie.nodes.collect()) == [0, 1, 2, 3]
