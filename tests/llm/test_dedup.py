"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.llm import exact_dedup, near_dedup, repeats
from basketry.operators.components import components
from tests.llm.rows import documents, odd_rows, prose


def _record(text: bytes, top: int):
    return xxhash.xxh64_intdigest(text), text, top, 1, 1


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=3), max_size=60), st.integers(1, 600))
def test_grace_hashing_finds_every_group_however_small_its_tables(texts, table_bytes):
    records = [_record(t, i) for i, t in enumerate(texts)]
    found = {r[1]: (r[2], r[4]) for r in exact_dedup.merge_all(exact_dedup.combine(records, table_bytes), table_bytes)}
    assert found == {t: (max(i for i, x in enumerate(texts) if x == t), texts.count(t)) for t in texts}


def test_texts_with_one_hash_stay_apart():
    same_hash = [(7, b"one", 1, 1, 1), (7, b"two", 2, 1, 1), (7, b"one", 3, 1, 1)]
    assert sorted(r[1:3] for r in exact_dedup.merge_all(same_hash)) == [(b"one", 3), (b"two", 2)]


def test_marked_copies_of_odd_rows(spark):
    rows = odd_rows()
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[text or ""].append(i)
    got = exact_dedup.mark_copies(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    text_of = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    for r in got:
        ids = groups[text_of[r.text_sha256]]
        top = max((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (top, len(ids), r.doc_id == top)
    left = exact_dedup.drop_copies(documents(spark, rows))
    assert left.columns == documents(spark, rows).columns
    assert sorted(r.text or "" for r in left.collect()) == sorted(groups)


def test_empty_tables(spark):
    none = documents(spark, [])
    for result in (
        exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), near_dedup.near_components(none), near_dedup.drop_near_copies(none),
        repeats.remove_repeats(none),
    ):
        assert result.count() == 0


def test_tree_search_finds_all_pairs_within_the_radius():
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 1 << 62, 40)
    prints = np.unique(np.concatenate([centres, *(centres ^ (1 << b) ^ (1 << pick.integers(0, 60)) for b in range(20))]))
    shards = np.sort(pick.integers(0, 3, len(prints)))
    found = {(a, b) for x, y in near_dedup.TreeForest(shards, prints).search(4) for a, b in zip(x.tolist(), y.tolist())}
    unsigned = prints.view(np.uint64)
    near = (np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4) & (shards[:, None] == shards) & ~np.eye(len(prints), dtype=bool)
    assert found == set(zip(*(c.tolist() for c in np.nonzero(near))))


@pytest.mark.parametrize("shard_size", [3, 4096])
def test_split_shards_lose_no_link(spark, shard_size):
    prints = [0, 1, 3, 7, 15, 1 << 40, (1 << 40) + (1 << 20), -1, -2] + [(1 << 50) + i for i in range(40)]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    leader = {r.a: r.b for r in components(near_dedup.linked_fingerprints(table, 4, shard_size), "test").collect()}
    got = defaultdict(set)
    for p in prints:
        got[leader.get(p, p)].add(p)
    left, want = set(prints), []
    while left:
        group, work = set(), [left.pop()]
        while work:
            group.add(p := work.pop())
            near = {q for q in left if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4}
            left -= near
            work += near
        want.append(group)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want))


def test_components_of_a_chain(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    found = components(chain, "test").collect()
    assert {r.a: r.b for r in found} == {i: 0 for i in range(1, 61)}


def test_near_copies_of_odd_rows(spark):
    text = prose(5, 4000)
    rows = odd_rows() + [(20, text, "a"), (21, text.replace("amber", "AMBER", 3), "a"), (22, text + " end", "b")]
    got = {r.doc_id: r for r in near_dedup.near_components(documents(spark, rows)).collect()}
    assert got[1].fingerprint == got[2].fingerprint == got[3].fingerprint == 0 and got[3].component_id == 1
    assert got[4].component_id == got[5].component_id == 4
    assert got[20].fingerprint == got[21].fingerprint and got[22].component_id == 20
    left = [r.doc_id for r in near_dedup.drop_near_copies(documents(spark, rows)).collect()]
    assert len(left) == len(set(left)) and 20 in left and not {2, 3, 5, 21, 22} & set(left)


def _brute_repeats(texts: dict, length: int):
    seen, out = set(), {}
    for i in sorted(texts):
        covered = bytearray(len(texts[i]))
        for a in range(len(texts[i]) - length + 1):
            window = texts[i][a : a + length]
            if window in seen:
                covered[a : a + length] = b"\1" * length
            seen.add(window)
        kept = bytes(c for c, gone in zip(texts[i], covered) if not gone)
        out[i] = (kept, len([p for p in bytes(covered).split(b"\0") if p]))
    return out


def test_repeated_passages_match_brute_force(spark):
    shared = [prose(s, 40) for s in (11, 12)]
    rows = [(i, " ".join([prose(100 + i, i), shared[i % 2], prose(200 + i, 9), shared[0][: 60 + i]]), "a") for i in range(30)]
    rows += [(40, None, "a"), (41, "x" * 700, "a"), (42, "é" * 300, "b"), (43, rows[3][1], "b"), (44, "", "b")]
    want = _brute_repeats({i: (t or "").encode() for i, t, _ in rows}, 100)
    got = {r.doc_id: (bytes(r.content), r.n_spans) for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert got == want


def test_large_groups_are_compared_window_by_window(spark):
    shared = prose(13, 30)
    rows = [(i, f"{prose(300 + i, 8)} {shared} {prose(400 + i, 8)}", "a") for i in range(12)]
    want = _brute_repeats({i: t.encode() for i, t, _ in rows}, 100)
    got = {r.doc_id: (bytes(r.content), r.n_spans) for r in repeats.remove_repeats(documents(spark, rows), large_group=1).collect()}
    assert got == want


def test_common_windows_of_large_groups_fill_no_index(spark, monkeypatch):
    def refuse(length):
        def task(batches):
            for batch in batches:
                assert not len(batch), "one row per document of a common window"
                yield batch.select(["doc_id", "start", "n_windows"])

        return task

    monkeypatch.setattr(repeats, "_index_task", refuse)
    common = prose(70, 30)
    rows = [(i, f"{prose(100 + i, 20)} {common} {prose(200 + i, 20)}", "a") for i in range(40)]
    want = _brute_repeats({i: t.encode() for i, t, _ in rows}, 100)
    got = {r.doc_id: (bytes(r.content), r.n_spans) for r in repeats.remove_repeats(documents(spark, rows), large_group=0).collect()}
    assert got == want and sum(n for _, n in got.values()) == 39


def test_passages_of_most_documents_are_dealt_over_many_tasks(spark):
    common = prose(71, 40)
    rows = [(i, f"{prose(1000 + i, 9)} {common if i % 7 else common[:150]} {prose(9000 + i, 9)}", "a") for i in range(2500)]
    docs = documents(spark, rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("content"))
    assert not repeats._common_anchors(texts, 100).isEmpty()
    want = _brute_repeats({i: t.encode() for i, t, _ in rows}, 100)
    for large_group in (repeats.LARGE_GROUP, 100):
        got = {r.doc_id: (bytes(r.content), r.n_spans) for r in repeats.remove_repeats(docs, large_group=large_group).collect()}
        assert got == want


def test_repeated_rows_and_rows_without_an_id_stay_whole(spark):
    text = prose(14, 60)
    got = repeats.remove_repeats(documents(spark, [(1, text, "a"), (1, text, "a"), (None, text, "a")])).collect()
    assert [bytes(r.content).decode() for r in got] == [text] * 3


def test_fingerprints_match_the_bits_counted_one_by_one():
    for text, k in [("", 4), (" \n", 4), ("One two", 4), ("A b\tC d é", 4), (prose(4, 300), 4), ("same " * 50, 3)]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_dedup.shingle_fingerprint(text.encode(), k) & (1 << 64) - 1 == want


def test_near_copies_of_documents_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, prose(1, 50), 7, "a"), (2, prose(1, 50), 8, "b"), (3, prose(9, 50), 9, "c")], "doc_id long, text string, head_id long, count string")
    assert sorted(map(tuple, near_dedup.drop_near_copies(docs).select("doc_id", "head_id", "count").collect())) == [(1, 7, "a"), (3, 9, "c")]


def test_index_of_usual_size_sorts_plain_numbers(monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.integers(97, 100, 300, np.uint8).tobytes()
    texts = [base[a : a + 130] for a in (0, 7, 7, 40, 150)]
    expected, seen = [], set()
    for i, text in enumerate(texts):
        windows = [text[j : j + 100] for j in range(31)]
        expected += [(i, j) for j, w in enumerate(windows) if w in seen or w in windows[:j]]
        seen.update(windows)
    monkeypatch.setattr(np, "unique", None)
    ids, starts = repeats.repeated_windows(np.arange(5), np.zeros(5, np.int64), np.full(5, 31), texts, 100)
    assert sorted(zip(ids.tolist(), starts.tolist())) == expected
