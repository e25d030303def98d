"""Word-frequency jobs over the corpus of text lines and the stop-word list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import run_dir
from ..functions import formats
from ..operators import text
from ..sources.sinks import stored, write_report
from ..sources.tables import read_table


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def _stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept token of every line with its file, line number and 1-based position."""
    return text.tokenize(_corpus(spark, data_dir), keep=["file_name", "line_no"])


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole corpus."""
    return text.word_counts(text.words(_corpus(spark, data_dir)))


def filtered_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word after removing the stop words."""
    tokens = text.remove_stop_words(text.words(_corpus(spark, data_dir)), _stop(spark, data_dir))
    return text.word_counts(tokens)


def top_corpus_words(spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k most frequent non-stop words, with the ranked report written.

    Report lines read ``<rank>\\tword:<word> times:<n>``.
    """
    ranked = stored(text.top_words(_corpus(spark, data_dir), _stop(spark, data_dir), k), "ranking")
    write_report(
        ranked.withColumn("line", formats.word_line()), out_dir or run_dir(spark, "top_corpus_words"), order_by="rank", single_file=True
    )
    return ranked


def word_rank_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The word ranking as report lines: one (rank, line) row per rank."""
    ranked = text.top_words(_corpus(spark, data_dir), _stop(spark, data_dir), k)
    return ranked.select("rank", formats.word_line().alias("line"))


def top_words_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent non-stop words of each file."""
    return text.top_words_per_group(_corpus(spark, data_dir), "file_name", _stop(spark, data_dir), k)


_TOKENS = r"""
  SELECT file_name, line_no,
         list_filter(regexp_extract_all(lower(text), '[^\p{P}0-9 \t\n\r\f]+'), lambda x: length(x) >= 3) AS toks
  FROM corpus_lines
"""

TOKENIZE_CORPUS_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
FROM ({_TOKENS})
"""

CORPUS_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(toks) AS word FROM ({_TOKENS})) GROUP BY word
"""

FILTERED_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (SELECT unnest(toks) AS word FROM ({_TOKENS}))
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY word
"""

TOP_CORPUS_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({FILTERED_WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 100
"""

WORD_RANK_REPORT_SQL = f"""
SELECT rank, CAST(rank AS VARCHAR) || chr(9) || 'word:' || word || ' times:' || CAST(n AS VARCHAR) AS line
FROM ({TOP_CORPUS_WORDS_SQL})
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, rank, word, n FROM (
  SELECT file_name, word, n, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank
  FROM (SELECT file_name, word, CAST(count(*) AS BIGINT) AS n
        FROM (SELECT file_name, unnest(toks) AS word FROM ({_TOKENS}))
        WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
        GROUP BY file_name, word))
WHERE rank <= 10
"""
