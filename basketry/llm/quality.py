"""How well written a text is, learned from labelled documents by the style of their texts."""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored

_DIGITS, _MARKS = string.digits.encode(), string.punctuation.encode()


def style(content: bytes) -> list[float]:
    """Measures of a UTF-8 text that tell prose from junk: marks and digits, length, and how much repeats."""
    words, lines, size = content.lower().split(), content.split(b"\n"), max(1, len(content))
    n_words, stops = max(1, len(words)), content.count(b".") + content.count(b",")
    return [
        (len(content) - len(content.translate(None, _DIGITS))) / size,
        (len(content) - len(content.translate(None, _MARKS)) - stops) / size,
        stops / n_words,
        math.log1p(len(words)),
        len(set(words)) / n_words,
        size / n_words / 10,
        len(set(lines)) / len(lines),
        len(lines) / n_words,
    ]


class QualityModel:
    """Probability of good quality by a logistic function of the style; without weights, every text is good."""

    def __init__(self, weights: np.ndarray | None = None, intercept: float = 0.0) -> None:
        self._weights, self._intercept = weights, intercept

    def quality(self, content: bytes) -> float:
        if self._weights is None:
            return 1.0
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, float(self._weights @ style(content)) + self._intercept))))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Learn from documents (``doc_id``, ``text``) whose ``quality`` in ``labels`` is 0 or 1.

    About ``sample_rows`` labels are used, chosen by hashed id.  Null texts count as
    empty.  If only one quality occurs, there is nothing to learn and all texts are good.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([style(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("of"), F.col("quality").cast("double").alias("label"))
    part = -(-known.count() // sample_rows) or 1
    chosen = known.where(F.pmod(F.xxhash64("of"), F.lit(part)) == 0)
    texts = docs.join(chosen, F.col("doc_id") == F.col("of")).select("label", measured(F.col("text").cast("binary")).alias("style"))
    sample = stored(texts, "quality_sample").select("label", array_to_vector("style").alias("features"))
    if sample.select("label").distinct().count() < 2:
        return QualityModel()
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(sample)
    return QualityModel(fitted.coefficients.toArray(), fitted.intercept)
