"""From raw documents to packed training sequences, one stored stage after the other.

``STAGES`` lists each stage's name and function.  A function takes the session, the
documents that the stage before it kept, and the data folder.  All but the last
return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact_dedup, language, mixing, near_dedup, packing
from basketry.llm.tables import read_corpus_table
from basketry.sources.sinks import stored


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in some language."""
    return language.drop_unidentified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_dedup.drop_near_copies(docs, shingle=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, the better written ones first."""
    return mixing.mixed_documents(docs, read_corpus_table(spark, sf_dir, "labels"), weights=(5, 2, 1), share=1.5, cap=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing what each returns."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
