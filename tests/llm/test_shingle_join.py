"""Similar documents against a comparison of every two; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from basketry.llm.shingle_join import similar_documents

from .rows import documents, odd_rows, prose


def shingles(text: str | None, k: int) -> frozenset:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def brute_force(rows: list[tuple], k: int, percent: int) -> list[tuple]:
    sets = [(i, shingles(text, k)) for i, text, _ in rows]
    up = {i: i for i, _ in sets}

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and None not in (i, j) and 100 * len(a & b) >= percent * len(a | b):
                up[max(top(i), top(j))] = min(top(i), top(j))
    return sorted(((i, len(s), None if i is None else top(i)) for i, s in sets), key=str)


def edited(words: list[str], pick: random.Random, n_edits: int) -> str:
    words = list(words)
    for _ in range(n_edits):
        words[pick.randrange(len(words))] = pick.choice(["new", "other", f"w{pick.randrange(10**6)}"])
    return " ".join(words)


def families() -> list[tuple]:
    """Near copies of long and short texts, some of them just under and over the limit, and chains of small edits."""
    pick, texts = random.Random(3), []
    for seed, (size, copies) in enumerate([(40, 30), (120, 60), (300, 40), (12, 20)]):
        base = prose(seed, size).split()
        texts += [edited(base, pick, pick.randint(0, max(1, size // 25))) for _ in range(copies)]
        for _ in range(8):
            base = edited(base, pick, 1).split()
            texts.append(" ".join(base))
    texts += [prose(7, 100) + " " + prose(100 + i, 8) for i in range(30)]  # a common passage with a little text of its own
    pick.shuffle(texts)
    return [(i * 3 - 50, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("percent", "part_size"), [(90, 4096), (90, 7), (80, 50)])
def test_classes_match_brute_force(spark, percent, part_size):
    rows = families()
    found = similar_documents(documents(spark, rows), 3, percent, part_size).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 3, percent)


def test_odd_rows(spark):
    rows = odd_rows()
    assert sorted(map(tuple, similar_documents(documents(spark, rows)).collect()), key=str) == brute_force(rows, 3, 90)


def test_no_documents(spark):
    assert similar_documents(documents(spark, [(1, None, None)])).collect() == [(1, 0, 1)]
    assert similar_documents(documents(spark, [(1, None, None)]).limit(0)).count() == 0
