"""Language identification as a mixture: which languages a text holds, and in what proportions.

Each language is a distribution over byte trigrams.  Expectation-maximisation finds
the proportions under which a text's trigrams are most likely, and a language is
only added to the set if the likelihood gains more than a penalty per language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored

UNKNOWN = "und"
#: Trigrams are hashed to this many slots.
_SLOTS = 1 << 16
#: Hashed ids are counted in 2 to the power of this many blocks.
_BLOCK_BITS = 12
_OTHER = str.maketrans(dict.fromkeys(string.punctuation + string.digits + string.whitespace, " "))


def trigrams(text: str) -> np.ndarray:
    """Slots of the byte trigrams of a lower-cased text; marks, digits and blanks count as one blank."""
    content = " ".join(["", *text.lower().translate(_OTHER).split(), ""]).encode()
    codes = np.frombuffer(content, np.uint8).astype(np.uint32)
    grams = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


class LanguageModel:
    """Trigram likelihoods of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.1) -> None:
        self.languages = languages
        self._likely = (counts + smoothing) / (counts.sum(1, keepdims=True) + smoothing * _SLOTS) if languages else counts

    @staticmethod
    def _fit(likely: np.ndarray, n: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and the log-likelihood they reach."""
        share = np.full(len(likely), 1 / len(likely))
        if len(likely) > 1:
            for _ in range(rounds):
                share *= likely @ (n / (share @ likely)) / n.sum()
        return share, float(n @ np.log(share @ likely))

    def mixture(self, text: str, rounds: int = 12, penalty: float = 1.0) -> dict[str, float]:
        """Languages of a text with their proportions, largest first; empty without letters or languages.

        Languages are tried in the order of their share in the full mixture.  Each must
        raise the log-likelihood by ``penalty`` times the logarithm of the trigram count.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return {}
        slots, n = np.unique(trigrams(text), return_counts=True)
        if not len(slots):
            return {}
        likely = self._likely[:, slots]
        order = np.argsort(-self._fit(likely, n, rounds)[0], kind="stable")
        chosen, (share, best) = order[:1], self._fit(likely[order[:1]], n, rounds)
        for size in range(2, len(order) + 1):
            wider, reached = self._fit(likely[order[:size]], n, rounds)
            if reached - best <= penalty * np.log(n.sum() + 1):
                break
            chosen, share, best = order[:size], wider, reached
        return {self.languages[chosen[i]]: float(min(1.0, share[i])) for i in np.argsort(-share, kind="stable")}


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if lang not in counts:
                counts[lang] = np.zeros(_SLOTS, np.int64)
            counts[lang] += np.bincount(trigrams(text.as_py()), minlength=_SLOTS)
    for lang, n in counts.items():
        slots = np.flatnonzero(n)
        yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(n[slots])], names=["lang", "slot", "n"])


def train_language_model(labelled: DataFrame, texts_per_language: int = 1000) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without text or language teach nothing.

    The sample is bounded: of each language, the ``texts_per_language`` documents
    whose hashed ids come first.  Counts per block of hashes tell which blocks hold
    them, so only those are sorted.  The model takes 512 KB per language.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    hashed = F.xxhash64("doc_id")
    ids = stored(usable.select("doc_id", "lang", hashed.alias("hash"), F.shiftright(hashed, 64 - _BLOCK_BITS).alias("block")), "labelled_ids")
    blocks = ids.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("block")) - F.col("n")
    needed = blocks.withColumn("before", before).where(F.col("before") < texts_per_language).select("lang", "block")
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    first = ids.join(needed, ["lang", "block"], "left_semi").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= texts_per_language)
    sample = usable.select("doc_id", "lang", "text").join(F.broadcast(first.select("doc_id").distinct()), "doc_id", "left_semi")
    counted = sample.select("lang", "text").mapInArrow(_count_trigrams, "lang string, slot long, n long")
    found = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), _SLOTS))
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["slot"].to_numpy(np.int64)] = found["n"]
    return LanguageModel(languages, counts)


def identified(text: str, model: LanguageModel) -> F.Column:
    """Column with a text's main language ``lang``, its share ``score``, and all its ``languages``, largest first.

    The language is ``und``, with score 0, if the text is null or has no letters.
    """

    @F.arrow_udf("lang string, score double, languages array<string>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.mixture(t.as_py() or "") for t in texts]
        columns = [[next(iter(m), UNKNOWN) for m in found], [next(iter(m.values()), 0.0) for m in found], [list(m) for m in found]]
        types = [pa.string(), pa.float64(), pa.list_(pa.string())]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["lang", "score", "languages"])

    return identify(F.col(text))


def held_out() -> F.Column:
    """Whether a document is kept for testing: its id's checksum leaves remainder 2 when divided by 4."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, texts_per_language: int = 1000) -> DataFrame:
    """Learn from the documents not held out and predict every one.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``languages``.
    """
    model = train_language_model(docs.where(~held_out()), texts_per_language)
    rows = docs.select("doc_id", held_out().alias("held_out"), identified("text", model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def drop_unidentified(docs: DataFrame, texts_per_language: int = 1000) -> DataFrame:
    """``docs`` without the rows whose text has no language: null texts and those without letters.

    This also holds if no document is labelled, so that there is no language to learn.
    """
    model = train_language_model(docs.where(~held_out()), texts_per_language)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identified("text", model)["lang"] != UNKNOWN)
