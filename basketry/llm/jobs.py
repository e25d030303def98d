"""Corpus jobs: each reads its tables from a data folder and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import chat, exact_dedup, language, mixing, near_dedup, nearest, packing, personal_data, repeats, secret_scan, shingle_join
from .tables import read_corpus_table


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document, over 4-word shingles and up to 4 differing bits."""
    classes = near_dedup.near_components(read_corpus_table(spark, data_dir, "documents"), shingle=4, max_distance=4)
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document under links between those that share 90% of their 3-word shingles."""
    return shingle_join.similar_documents(read_corpus_table(spark, data_dir, "documents"), shingle=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language, its share, and all languages of every document."""
    return language.identify_languages(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 or more bytes that stand earlier in the corpus."""
    left = repeats.remove_repeats(read_corpus_table(spark, data_dir, "documents"), length=100)
    n_removed = F.col("n_bytes") - F.octet_length("content")
    return left.select("doc_id", "n_bytes", n_removed.cast("long").alias("n_removed"), "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_dedup.mark_copies(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"), weights=(5, 2, 1), share=1.5, cap=2.0)


def _joined(spans: str) -> F.Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def corpus_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of known formats, and all spans, discovered ones included."""
    found = personal_data.find_identifiers(read_corpus_table(spark, data_dir, "documents"))
    counts = [_number("known", kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("known"), 256).alias("base_sha256"), _joined("found").alias("spans"))


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and a digest of those in plain text, and all spans, encoded ones included."""
    found = secret_scan.scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    counts = [_number("plain", kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined("plain"), 256).alias("base_sha256"), _joined("secrets").alias("spans"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    return chat.conversation_digests(chat.format_conversations(messages))
