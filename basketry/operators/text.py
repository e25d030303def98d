"""Word frequencies over a corpus of text lines.

Tokens come from :mod:`basketry.functions.tokens`.  Counting is a ``groupBy``
with partial aggregation before the shuffle, so a very frequent word costs one
partial row per map task.  Stop words are removed with a left-anti join on the
exact word; Spark broadcasts the stop list when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import token_array
from .ranking import rank_top, rank_top_per_group


def tokenize(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = (), min_len: int = 3) -> DataFrame:
    """One row per kept token: ``keep`` columns, ``pos`` (1-based among kept tokens) and ``word``."""
    exploded = docs.select(*keep, F.posexplode(token_array(text_col, min_len)).alias("pos0", "word"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")


def words(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = (), min_len: int = 3) -> DataFrame:
    """One row per kept token (no position), the cheaper form for counting."""
    return docs.select(*keep, F.explode(token_array(text_col, min_len)).alias("word"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame | None) -> DataFrame:
    """Drop tokens equal to a stop word (exact match, no case folding or trimming)."""
    if stop_words is None:
        return tokens
    stop = stop_words.select(F.col("word")).where(F.col("word").isNotNull()).distinct()
    return tokens.join(stop, "word", "left_anti")


def word_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per word (and per ``by`` group)."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(docs: DataFrame, stop_words: DataFrame | None = None, k: int = 100, text_col: str = "text") -> DataFrame:
    """The k most frequent non-stop words, ties by word, ranked 1..k."""
    counts = word_counts(remove_stop_words(words(docs, text_col), stop_words))
    return rank_top(counts, "n", "word", k)


def top_words_per_group(
    docs: DataFrame, group: str, stop_words: DataFrame | None = None, k: int = 10, text_col: str = "text"
) -> DataFrame:
    """Within each ``group`` value, the k most frequent non-stop words."""
    counts = word_counts(remove_stop_words(words(docs, text_col, keep=[group]), stop_words), by=[group])
    return rank_top_per_group(counts, group, "n", "word", k)
