"""Ranked search over an inverted index of a document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.tokens import token_array
from .parts import dealt
from .text import words


def word_index(docs: DataFrame) -> DataFrame:
    """One row per document and word: ``doc_id``, ``word``, its occurrences ``f``, and the document's number of words.

    Documents without text aren't indexed; those without words have one row with null ``word``.
    Texts are dealt out whole, so a task counts the words of a bounded share of them and
    no word is exchanged.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    characters = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    dealt_out = dealt(texts, characters // 6, "doc_id", per_part=2_000_000).select("doc_id", token_array("text").alias("words"))
    found = dealt_out.select("doc_id", F.posexplode_outer("words").alias("place", "word"))
    begins = F.coalesce("place", F.lit(0)) == 0
    counted = found.groupBy("doc_id", "word").agg(F.count("word").alias("f"), F.count_if(begins).alias("texts"))
    document = Window.partitionBy("doc_id")
    every = counted.withColumns({"n_words": F.sum("f").over(document), "texts": F.sum("texts").over(document)}).where("word IS NOT NULL OR n_words = 0")
    # an id that several texts share stands for all of them, once for each
    return every.select("doc_id", "n_words", "word", F.nullif("f", F.lit(0)).alias("f"), F.explode(F.array_repeat(F.lit(0), F.col("texts").cast("int")))).drop("col")


def collection_size(index: DataFrame) -> DataFrame:
    """Number of documents and their mean number of words."""
    lengths = index.groupBy("doc_id").agg(F.first("n_words").alias("n_words"))
    return lengths.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("n_words").alias("mean_words"))


def search(index: DataFrame, size: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text of ``searches`` (``item_id``, ``text``), ties to the smaller id.

    A document scores for every word it shares with the search: more for a rare word,
    for further occurrences, and in a short text.  Scores have six decimals.  A document's
    words stay together, so only the best of each task are exchanged; the searches, few
    beside the documents, go to every task.
    """
    wanted = words(searches, keep=["item_id"]).distinct()
    found_in = index.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.col("n_docs") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = wanted.join(found_in, "word").crossJoin(F.broadcast(size)).select("item_id", "word", rarity.alias("rarity"), "mean_words")
    weight = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n_words") / F.col("mean_words"))
    n_scores = (size.first()["n_docs"] or 0) * searches.count()
    scores = dealt(index, n_scores, "doc_id", per_part=2_000_000).join(F.broadcast(weighed), "word").groupBy("item_id", "doc_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
