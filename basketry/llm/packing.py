"""Packing tokenized documents into fixed-length training sequences with little padding.

Documents are cut into full sequences and one remainder.  Remainders are packed by
first-fit decreasing: longest first, each into the first sequence with room, which
a tournament tree over the free space finds in logarithmic time.  Packing runs in
randomised groups of documents, so groups are alike in size and content and no
task needs more than its group.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents per packing group, on average.
GROUP_DOCS = 4096
_WORDS_HELD = 1_000_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PACKED = f"{_PIECES}, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids of blank-separated words as little-endian unsigned 32-bit integers.

    The tokenizer drops white space and never merges across it, so a text's ids are
    those of its words in order.  Words repeat far more often than texts, and each
    is tokenized once.  ASCII letters are keyed in lower case, as the tokenizer
    folds case.  Only its special strings are told apart by case: texts are cut there
    first, and the strings are keyed with a blank before them, which no word has.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = {b" " + t.content.encode(): i.to_bytes(4, "little") for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._cut = re.compile(b"(" + b"|".join(re.escape(s[1:]) for s in self._special) + b")") if self._special else None
        # what is left of a text after that has none of them, but for other case
        self._tokenizer.encode_special_tokens = True
        self.update(self._special)

    def words(self, text: bytes) -> list[bytes]:
        """The keys of a text's words and special strings, in order."""
        if not self._cut or not self._cut.search(text):
            return text.lower().split()
        parts = self._cut.split(text)
        return [word for i, part in enumerate(parts) for word in ([b" " + part] if i % 2 else part.lower().split())]

    def learn(self, words: set[bytes]) -> None:
        """Tokenize those of ``words`` that are new."""
        if len(self) > _WORDS_HELD:
            self.clear()
            self.update(self._special)
        missing = [w for w in words if w not in self]
        # a full stop or comma after an ASCII letter or digit is a token of its own
        stems = {w[:-1] if w[-1:] in b".," and w[-2:-1].isalnum() else w for w in missing} | {b".", b","}
        new = [w for w in stems if w not in self]
        encoded = self._tokenizer.encode([w.decode() for w in new], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(new)), "right") if new else []
        start = 0
        for word, end in zip(new, ends):
            self[word] = ids[start:end].tobytes()
            start = end
        for word in missing:
            if word not in self:
                self[word] = self[word[:-1]] + self[word[-1:]]


@functools.lru_cache(1)
def _word_tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def token_ids(texts: list[bytes], tokenizer_file: str, batch_bytes: int = 4 << 20) -> Iterator[bytes]:
    """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
    known, at = _word_tokens(tokenizer_file), 0
    while at < len(texts):
        split, size = [], 0
        while at < len(texts) and size < batch_bytes:
            split.append(known.words(texts[at]))
            size += len(texts[at])
            at += 1
        known.learn(set().union(*split))
        for words in split:
            yield b"".join(map(known.__getitem__, words))


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    end = end_id.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1).to_pylist(), tokenizer_file)):
            ids += end
            total = len(ids) // 4
            rows += [(doc_id, at, min(length, total - at), zlib.crc32(ids[4 * at : 4 * (at + length)]), total) for at in range(0, total, length)]
        if rows:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


class TournamentTree:
    """Free space of a row of bins; each inner node holds the larger space of its two children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(0, n_bins - 1).bit_length()
        self._free = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room: the bin, and its free space before."""
        free, node = self._free, 1
        while node < self._leaves:
            node *= 2
            if free[node] < size:
                node += 1
        room = free[node]
        free[node] = room - size
        at = node
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
        return node - self._leaves, room


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece; ties keep their order."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths == capacity).sum())
    bins[order[:full]] = np.arange(full)
    tree = TournamentTree(len(lengths) - full, capacity)
    for at in order[full:].tolist():
        found, room = tree.place(int(lengths[at]))
        bins[at], offsets[at] = full + found, capacity - room
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1, group_docs: int = GROUP_DOCS) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Null text counts as empty; each document ends with ``end_id``.  Returns
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  Repeated rows are packed each.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    n_groups = max(1, -(-docs.count() // group_docs))

    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.drop_columns(["pack_group"]).sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), length)
        return pieces.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins)).append_column("offset", pa.array(offsets))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("content"))
    pieces = texts.mapInArrow(lambda batches: _pieces(batches, tokenizer_file, length, end_id), _PIECES)
    # by document and first content, so that rows without an id spread as well
    group = F.pmod(F.xxhash64("doc_id", "doc_tokens", F.when(F.col("doc_id").isNull(), F.col("ids_crc32"))), F.lit(n_groups))
    return pieces.withColumn("pack_group", group).groupBy("pack_group").applyInArrow(pack, _PACKED)
