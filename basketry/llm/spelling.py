"""Grouping spelling variants: words one edit apart, and the common word each rare one stands for.

Every word's edits are hashed without being written out and probed against a Bloom
filter of the vocabulary, which has a shard of blocks for each word length.  Only the
edits that pass are shuffled, to meet the vocabulary itself, where the filter's false
positives drop out.  Two words one edit apart are found from one side: the longer one
loses a letter, or the greater letter is replaced by the smaller.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored
from .counters import count_cells, mixed

#: Letters of words: a-z and the accented Latin-1 range, as code points.
LETTERS = (*range(0x61, 0x7B), *range(0xC0, 0x100))
#: Most bits of a filter; a larger vocabulary is probed in several passes, each with its own slice of all hashes.
MAX_BITS = 1 << 26
_BITS_PER_WORD, _BLOCK, _HASHES, _SHARDS = 16, 512, 5, 64
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``, in at least ``min_count`` places.

    Words are unbroken runs of Latin letters, A-Z in lower case, with at least
    ``min_length`` of them.  Null texts hold none; repeated rows count again.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


class _Spelt:
    """Many words as one array of letters, with hashes that follow an edit without a new pass over the word."""

    def __init__(self, words: pa.Array) -> None:
        spelt = [w.encode("latin-1") for w in words.to_pylist()]
        self.sizes = np.fromiter(map(len, spelt), np.int64, len(spelt))
        self.letters = np.frombuffer(b"".join(spelt), np.uint8).astype(np.uint64)
        self.word = np.repeat(np.arange(len(spelt)), self.sizes)
        starts = np.cumsum(self.sizes) - self.sizes
        place = np.arange(len(self.letters)) - starts[self.word]
        powers = np.multiply.accumulate(np.full(self.sizes.max(initial=0) + 1, _BASE, np.uint64))
        self.weight = powers[place]
        terms = self.letters * self.weight
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        self.hashes = sums[starts + self.sizes] - sums[starts]
        self._before = sums[:-1] - sums[starts][self.word]
        self._after = self.hashes[self.word] - self._before - terms

    def keys(self) -> np.ndarray:
        return _key(self.hashes, self.sizes)

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each word with a letter left out, or with a smaller letter in a place: word, length and key."""
        # of equal letters in a row, leaving out the last stands for all
        last = np.flatnonzero((np.diff(self.letters, append=0) != 0) | (np.diff(self.word, append=-1) != 0))
        word = self.word[last]
        yield word, self.sizes[word] - 1, _key(self._before[last] + self._after[last] * np.uint64(_UNBASE), self.sizes[word] - 1)
        for letter in LETTERS:
            at = np.flatnonzero(self.letters > letter)
            if not len(at):
                return
            word = self.word[at]
            yield word, self.sizes[word], _key(self.hashes[word] - (self.letters[at] - np.uint64(letter)) * self.weight[at], self.sizes[word])


def _key(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mixed(hashes + sizes.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class ShardedFilter:
    """Where the bits of a word stand: a shard by its length, there a block of 512 bits, in it five bits."""

    def __init__(self, words_by_length: dict[int, int], slices: int) -> None:
        words = np.zeros(_SHARDS, np.int64)
        for size, n in words_by_length.items():
            words[min(size, _SHARDS - 1)] += n
        self._blocks = -(-words * _BITS_PER_WORD // (slices * _BLOCK)) + 1
        self._first = np.cumsum(self._blocks) - self._blocks
        self.n_bits = int(self._blocks.sum()) * _BLOCK

    def bits(self, keys: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
        """The first bit of every key, then the second, and so on."""
        shard = np.minimum(sizes, _SHARDS - 1)
        start = (self._first[shard] + ((keys >> np.uint64(32)) % self._blocks[shard].astype(np.uint64)).astype(np.int64)) * _BLOCK
        spread = keys * np.uint64(_BASE)
        for i in range(_HASHES):
            yield start + ((spread >> np.uint64(55 - 9 * i)) & np.uint64(_BLOCK - 1)).astype(np.int64)


def _near_words(words: DataFrame, max_bits: int) -> DataFrame:
    """Every two words one edit apart, once: ``word``, ``n``, ``other``, ``other_n``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _Spelt(batch.column(0)).keys().view(np.int64)
            yield pa.record_batch([*batch.columns, pa.array(keys)], names=["word", "n", "key"])

    vocabulary = stored(words.select("word", "n").mapInArrow(keyed, "word string, n long, key long"), "vocabulary")
    lengths = vocabulary.groupBy(F.least(F.length("word"), F.lit(_SHARDS)).alias("size")).count().collect()
    n_words = sum(row["count"] for row in lengths)
    slices = -(-n_words * _BITS_PER_WORD // max_bits) or 1
    shards = ShardedFilter({row["size"]: row["count"] for row in lengths}, slices)
    dealt = vocabulary.select("word", "n").repartition(n_words // 20_000 + 1, "word")
    positives = None
    for part in range(slices):

        def in_slice(keys: np.ndarray, part: int = part) -> np.ndarray:
            return np.flatnonzero(keys % np.uint64(slices) == part)

        def known(batch: pa.RecordBatch, in_slice=in_slice) -> np.ndarray:
            keys, sizes = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            chosen = in_slice(keys)
            return np.concatenate(list(shards.bits(keys[chosen], sizes[chosen])))

        table = np.packbits(count_cells(vocabulary.select("key", F.length("word").cast("long")), known, shards.n_bits, limit=1))

        def probe(batches: Iterator[pa.RecordBatch], in_slice=in_slice, table=table) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for word, sizes, keys in _Spelt(batch.column(0)).edits():
                    chosen = in_slice(keys)
                    word, sizes, keys = word[chosen], sizes[chosen], keys[chosen]
                    passed = np.ones(len(keys), bool)
                    for bit in shards.bits(keys, sizes):
                        passed &= (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                    rows = batch.take(pa.array(word[passed]))
                    yield pa.record_batch([*rows.columns, pa.array(keys[passed].view(np.int64))], names=["word", "n", "edit"])

        found = dealt.mapInArrow(probe, "word string, n long, edit long")
        positives = found if positives is None else positives.unionByName(found)
    others = vocabulary.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return positives.join(others, F.col("edit") == F.col("key")).where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def group_variants(words: DataFrame, factor: int = 10, max_bits: int = MAX_BITS) -> DataFrame:
    """For each distinct ``word`` with its count ``n``, the more usual spelling it is taken for.

    Words are near if one inserted, deleted or replaced letter tells them apart.  Returns
    ``word``, ``form`` (the near word with the largest count, ties to the first in
    code-point order, if that is at least ``factor`` times its own; else null),
    ``root`` (where following forms ends), ``n``, ``n_near`` and ``form_n``.  Words may
    have the letters a-z and those from U+00C0 to U+00FF, any number of them.  An
    empty table gives none.
    """
    pairs = stored(_near_words(words, max_bits), "near_words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    near = both.groupBy("word").agg(F.first("n").alias("own_n"), F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.minus_n") >= factor * F.col("own_n")
    near = near.select(F.col("word").alias("of"), "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.minus_n")).alias("form_n"))
    near = stored(near, "spelling_forms")
    # counts grow with every step, so that a chain of forms is short; each round doubles the steps taken
    roots = near.where("form IS NOT NULL").select("of", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(factor) + 1))):
        further = roots.select(F.col("of").alias("at"), F.col("root").alias("next"))
        roots = stored(roots.join(further, F.col("root") == F.col("at"), "left").select("of", F.coalesce("next", "root").alias("root")), "spelling_roots")
    described = words.select("word", "n").join(near, F.col("word") == F.col("of"), "left").drop("of").join(roots, F.col("word") == F.col("of"), "left")
    return described.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
