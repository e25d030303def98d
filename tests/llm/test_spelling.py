"""Spelling variants against a comparison of every two words; all words are made up."""

from __future__ import annotations

import random

import pytest

from basketry.llm.spelling import count_words, group_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int], factor: int) -> list[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= factor * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def some_counts() -> dict[str, int]:
    pick, counts = random.Random(4), {"": 3, "a": 7, "b": 90, "aab": 2, "ab": 2000, "aaab": 1, "ÿ": 1, "x" * 3000: 500, "x" * 2999 + "y": 4}
    for word in ("harbour", "lanterns", "Ünder".replace("Ü", "ü"), "meadows"):
        counts[word] = 3000
        for _ in range(60):
            letters = list(word)
            for _ in range(pick.randint(1, 3)):
                at = pick.randrange(len(letters))
                letters[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "é", "z"])
                letters = letters or ["a"]
            counts.setdefault("".join(letters), pick.choice([1, 1, 30, 299, 300]))
    return counts


@pytest.mark.parametrize("max_bits", [1 << 26, 2048], ids=["one pass", "several passes"])
def test_variants_match_brute_force(spark, max_bits):
    counts = some_counts()
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert sorted(map(tuple, group_variants(words, 10, max_bits).collect())) == brute_force(counts, 10)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Harbour, harbour! HARBOUR2harbour", "été-ÉTÉ harbours", "short harbou", "harbours " * 9_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert dict(map(tuple, count_words(docs).collect())) == {"harbour": 4, "harbours": 9_001}


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
