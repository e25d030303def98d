"""Packing, mixing, nearest vectors and the whole pipeline."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm import mixing, nearest, packing
from basketry.sources.sinks import stored
from tests.llm.rows import documents, odd_rows, prose


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=80))
def test_first_fit_decreasing_matches_a_plain_search(lengths):
    bins, offsets = packing.first_fit_decreasing(np.array(lengths), 16)
    used = []
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        place = next((b for b, n in enumerate(used) if n + lengths[at] <= 16), len(used))
        used += [0] * (place == len(used))
        assert (bins[at], offsets[at]) == (place, used[place])
        used[place] += lengths[at]


def test_every_token_is_packed_once(spark):
    rows = odd_rows() + [(30, "Don't STOP, it's 5.30 (really). ÀÉ É. x.. a.,", "a")]
    special = ["a<|endoftext|>b", "<|startoftext|><|endoftext|>", "A <|ENDOFTEXT|> <|StartOfText|>.", "<|endoftext|", "x.<|endoftext|>, Y", "<<|endoftext|>>"]
    rows += [(40 + i, text, "b") for i, text in enumerate(special)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text, _ in rows}
    got = packing.pack_documents(documents(spark, rows), group_docs=5).collect()
    assert sum(r.length for r in got) == sum(len(ids[i]) for i, _, _ in rows)
    sequences = defaultdict(list)
    for r in got:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(documents(spark, [])).count() == 0


def _targets(sizes: dict, weights=(5, 2, 1), share=1.5, cap=2.0) -> dict:
    """Shares by weight; what is over a cap is shared anew until nothing is."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in sizes if s not in full) or 1)
        over = {s for s in sizes if s not in full and level * weight[s] > cap * sizes[s]}
        if not over:
            return {s: cap * sizes[s] if s in full else level * weight[s] for s in sizes}
        full |= over


def test_sources_reach_their_targets(spark):
    rows = [(i, prose(i, 1 + i % 37), [None, "a", "b", "c", "é"][min(i % 11, 4)]) for i in range(300)] + [(900, None, "a"), (901, "", "empty")]
    got = mixing.mix_sources(documents(spark, rows)).collect()
    source, size, taken = {i: s for i, _, s in rows}, defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    want = _targets(size)
    for r in got:
        assert r.target == pytest.approx(want[source[r.doc_id]]) and r.source_size == size[source[r.doc_id]]
    assert all(abs(taken[s] - want[s]) <= 1 for s in size)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(documents(spark, rows).repartition(3)).collect()))


def test_better_documents_are_sampled_more_often(spark):
    good = [(i, prose(i, 40).capitalize() + ".", "ab"[i % 2]) for i in range(300)]
    junk = [(1000 + i, "### ".join(prose(i, 40).split()) + " $$ 77", "ab"[i % 2]) for i in range(300)]
    docs = documents(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _, _ in (good + junk)[::7]] + [(5, None), (9999, 1)], "doc_id long, quality int")
    got = mixing.mix_sources(docs, labels, weights=(1,), share=0.5).collect()
    taken = {True: 0, False: 0}
    for r in got:
        taken[r.doc_id < 1000] += r.taken
    assert taken[True] > 5 * taken[False]
    for name in "ab":
        of = [r for r in got if "ab"[r.doc_id % 2] == name]
        assert abs(sum(r.taken for r in of) - of[0].target) <= 1


def test_quality_is_learned_on_held_out_documents(spark, sf_mid):
    from basketry.llm.quality import train_quality_model
    from basketry.llm.tables import read_corpus_table

    docs, labels = (read_corpus_table(spark, sf_mid, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where("doc_id % 4 != 2"))
    held = docs.join(labels.where("doc_id % 4 = 2 AND quality IS NOT NULL"), "doc_id").collect()
    right = [(model.quality((r.text or "").encode()) > 0.5) == bool(r.quality) for r in held]
    assert np.mean(right) > 0.93
    assert train_quality_model(docs, labels.where("quality = 1")).quality(b"$$$") == 1.0


def test_mixing_odd_rows(spark):
    assert mixing.mix_sources(documents(spark, odd_rows())).count() == len(odd_rows())
    mixed = mixing.mixed_documents(documents(spark, odd_rows()))
    assert mixed.columns == documents(spark, []).columns and {r.doc_id for r in mixed.collect()} <= {i for i, _, _ in odd_rows()}
    assert mixing.mix_sources(documents(spark, [])).count() == mixing.mixed_documents(documents(spark, [])).count() == 0


def test_nearest_vectors_have_high_recall_and_exact_scores(spark):
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * pick.standard_normal(16)).astype(np.float32).tolist()) for i in range(1500)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, [1.0]), (5020, rows[0][1]), (5021, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20, index_rows=600).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = dict(rows + odd[-2:])
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()), float)
    assert set(found) == {i for i in usable if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        scores = matrix @ np.array(usable[query], float)
        best = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:20]
        hits += len(set(best) & {i for i, _ in got})
        of = dict(zip(ids.tolist(), scores))
        assert len(got) == 20 and all(abs(of[i] - s) < 1e-9 for i, s in got)
    assert hits >= 0.9 * 20 * len(found)
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_most_parts_are_skipped_for_clustered_vectors():
    pick = np.random.default_rng(2)
    centres = 3 * pick.standard_normal((64, 32))
    vectors = centres[pick.integers(0, 64, 20_000)] + 0.3 * pick.standard_normal((20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    places = vectors @ pick.standard_normal((32, 8))
    part = nearest.PartSplits(places[::4], 6).part(places)
    assert np.bincount(part).max() < 2 * np.bincount(part).mean()
    low, high = (np.array([f(places[part == p], axis=0) for p in range(64)]) for f in (np.min, np.max))
    boxes, limit = nearest.PartBoxes(low, high, np.ones(64)), nearest.chi_square_quantile(0.9, 8)
    visited, hits = 0, 0
    for i in range(0, 20_000, 200):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        own = part == boxes.nearest(places[i])
        floor = np.sort(scores[own])[-20]
        parts = boxes.others(places[i], 1.0, floor, limit)
        visited += len(parts)
        hits += np.isin(part[np.argsort(-scores)[:20]], [boxes.nearest(places[i]), *parts]).sum()
    assert visited < 0.25 * 63 * 100 and hits >= 0.9 * 20 * 100


def test_very_many_equal_vectors_are_spread_over_several_indexes(spark):
    rows = [(i, [1.0, 0.0]) for i in range(500)] + [(1000 + i, [0.5, i / 100]) for i in range(50)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id IN (7, 400)"), k=3, dimensions=2, index_rows=50).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(7, 1, 0), (7, 2, 1), (7, 3, 2), (400, 1, 0), (400, 2, 1), (400, 3, 2)]


def test_stages_hand_on_documents(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert packed.count() > 0


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    text = prose(1, 200)
    rows = [(1, text, "a"), (2, text, "a"), (3, text + " end", "b"), (4, prose(2, 200), "b"), (5, None, "a"), (6, "12 34 !", "a"), (7, prose(3, 200), None)]
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = documents(spark, rows).drop("size"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept["language"] == [1, 2, 3, 4, 7]
    assert kept["exact_copies"] == [2, 3, 4, 7]
    assert kept["near_copies"] == [2, 4, 7]
    assert set(kept["mixture"]) <= {2, 4, 7} and len(kept["mixture"]) >= 3
    assert set(kept["packing"]) == set(kept["mixture"])
