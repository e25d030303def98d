"""Small document tables for tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quay ridge shore tide".split()


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n_words))


def documents(spark, rows):
    """A table of (id, text, source) rows, with a column whose name the operators use inside."""
    full = [(i, text, None, source, None, "extra") for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA + ", size string")


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, a very long one, copies, an exactly repeated row and a row without an id."""
    long = prose(1, 30_000)
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, long, "a"), (5, long, "b"), (6, "ß é 🙂", "b"), (7, prose(2, 90), None),
        (8, prose(2, 90), "a"), (8, prose(2, 90), "a"), (None, prose(3, 40), "b"), (-9, "one", "b"), (10, "a" * 5000, "a"),
    ]
