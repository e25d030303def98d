"""Searching the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import run_dir
from ..operators import search
from ..sources.tables import read_table


def search_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten documents that match each benchmark text best.

    The word index and the collection's size are kept under ``out_dir`` for further searches.
    """
    out_dir = out_dir or run_dir(spark, "search_documents")
    search.word_index(read_table(spark, data_dir, "documents")).write.parquet(f"{out_dir}/index")
    index = spark.read.parquet(f"{out_dir}/index")
    search.collection_size(index).write.parquet(f"{out_dir}/size")
    return search.search(index, spark.read.parquet(f"{out_dir}/size"), read_table(spark, data_dir, "benchmark"))


SEARCH_DOCUMENTS_SQL = r"""
WITH tokens AS (SELECT doc_id, unnest(list_filter(regexp_extract_all(lower(text), '[^\p{P}0-9 \t\n\r\f]+'), lambda w: length(w) >= 3)) AS word FROM documents),
     counts AS (SELECT doc_id, word, count(*) AS f FROM tokens GROUP BY ALL),
     lengths AS (SELECT d.doc_id, coalesce(sum(f), 0) AS l FROM documents d LEFT JOIN counts USING (doc_id) WHERE d.text IS NOT NULL GROUP BY ALL),
     size AS (SELECT count(*) AS n_docs, avg(l) AS a FROM lengths),
     held AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
     wanted AS (SELECT DISTINCT item_id, unnest(list_filter(regexp_extract_all(lower(text), '[^\p{P}0-9 \t\n\r\f]+'), lambda w: length(w) >= 3)) AS word FROM benchmark),
     scores AS (SELECT item_id, doc_id, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / a)), 6) AS score
                FROM wanted JOIN held USING (word) JOIN counts USING (word) JOIN lengths USING (doc_id) CROSS JOIN size GROUP BY ALL),
     ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score FROM scores)
SELECT * FROM ranked WHERE rank <= 10
"""
