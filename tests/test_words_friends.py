"""Word frequencies and common friends against expected-result SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from basketry.operators import text


def test_tokenizer_keeps_symbols_and_splits_on_punctuation(spark):
    docs = spark.createDataFrame([("Don't foo_bar a+b=c $100 abc123def ÉTÉ",)], "text string")
    got = [r.word for r in text.tokenize(docs).orderBy("pos").collect()]
    assert got == ["don", "foo", "bar", "a+b=c", "abc", "def", "été"]
