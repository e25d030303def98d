"""Generated inputs checked against brute-force Python versions of each rule."""

from __future__ import annotations

import itertools
import re
import string
from collections import Counter, defaultdict

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketry.operators import cells as C
from basketry.operators import popularity, text
from basketry.sources import feed
from basketry.sources.points import parse_points

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

LOG = "user_id long, item_id long, cat_id long, merchant_id long, brand_id long, time_stamp int, action_type int"

log_rows = st.lists(
    st.tuples(
        st.integers(1, 4), st.integers(1, 3), st.just(1), st.just(1), st.none(), st.sampled_from([1111, 1110]), st.integers(0, 3)
    ),
    max_size=40,
)


@SETTINGS
@given(rows=log_rows, parts=st.integers(1, 5))
def test_popularity_equals_brute_force_and_ignores_partitioning(spark, rows, parts):
    want = defaultdict(int)
    carts, favs = set(), set()
    for user, item, _, _, _, day, action in rows:
        if day != 1111 or action == 0:
            continue
        if action == 2:
            want[item] += 1
        elif action == 1 and (item, user) not in carts:
            carts.add((item, user))
            want[item] += 1
        elif action == 3 and (item, user) not in favs:
            favs.add((item, user))
            want[item] += 1
    log = spark.createDataFrame(rows, LOG).repartition(parts)
    got = {r.item_id: r.popularity for r in popularity.key_popularity(log, "item_id").collect()}
    assert got == dict(want)


ids = st.sampled_from(["1", "2", "10", "9", "a", "b"])
blanks = st.sampled_from([" ", "  ", "\t", " \r", ""])


@st.composite
def friend_line(draw):
    person = draw(ids)
    friends = draw(st.lists(ids, max_size=5))
    sep = draw(st.sampled_from([",", ", ", " ,  "]))
    return draw(blanks) + person + sep + " ".join(f + draw(blanks) for f in friends) + draw(st.sampled_from(["", "\r", " "]))


alphabet = string.ascii_letters + string.digits + " \t\n\r\f.,;:!?'\"()-_+$=€éÉßøÅ—…«»/@#%&*"


@SETTINGS
@given(texts=st.lists(st.text(alphabet=alphabet, max_size=60), min_size=1, max_size=6))
def test_tokenizer_equals_regex_module(spark, texts):
    pattern = regex.compile(r"[^\p{P}0-9 \t\n\r\f]+")
    want = Counter(t for x in texts for t in pattern.findall(x.lower()) if len(t) >= 3)
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    got = {r.word: r.n for r in text.word_counts(text.words(df)).collect()}
    assert got == dict(want)


field = st.sampled_from(["", "0", "7", "0012", "-1", " 3", "1.5", "x", "９", "99999999999", "9223372036854775808", "2147483648"])


def _valid(line: str, fields: tuple) -> bool:
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(",")
    if len(parts) != len(fields):
        return False
    for raw, f in zip(parts, fields):
        if raw == "":
            if f.required:
                return False
            continue
        if not re.fullmatch(r"[0-9]+", raw):
            return False
        limit = 2**63 - 1 if f.dtype == "bigint" else 2**31 - 1
        if int(raw) > limit:
            return False
    return True


@SETTINGS
@given(
    lines=st.lists(
        st.tuples(st.lists(field, min_size=1, max_size=8), st.sampled_from(["", "\r", "\r\r", ";"])), max_size=15
    )
)
def test_line_validation_equals_brute_force(spark, lines):
    raw = [",".join(parts) + end for parts, end in lines]
    rows = [("d_log.csv", i, line) for i, line in enumerate(raw)] + [("d_info.csv", i, line) for i, line in enumerate(raw)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for record, name in ((feed.LOG_RECORD, "d_log.csv"), (feed.PROFILE_RECORD, "d_info.csv")):
        want = {i for i, line in enumerate(raw) if _valid(line, record.fields)}
        got = {r.line_no for r in feed.parse_records(df, record).collect()}
        assert got == want, name
    rejected = {(r.file_name, r.line_no) for r in feed.rejected_lines(df).collect()}
    assert len(rejected) == 2 * len(raw) - sum(_valid(x, feed.LOG_RECORD.fields) for x in raw) - sum(
        _valid(x, feed.PROFILE_RECORD.fields) for x in raw
    )


number = st.sampled_from(["0", "-3", "12.5", "007.25", "-0.5", "1.", ".5", "NaN", "1e3", "x"])


@SETTINGS
@given(
    parts=st.lists(
        st.tuples(number, st.sampled_from([",", " , ", " ", "   ", ";", ",,"]), number, st.sampled_from(["", " ", "\t", ",3"])),
        max_size=12,
    )
)
def test_point_parsing_equals_brute_force(spark, parts):
    lines = [(i, " " + a + sep + b + tail) for i, (a, sep, b, tail) in enumerate(parts)]
    num = r"-?[0-9]+(?:\.[0-9]+)?"
    want = {}
    for i, line in lines:
        m = re.fullmatch(rf"[ \t]*({num})(?: *, *| +)({num})[ \t]*", line)
        if m:
            want[i] = [float(m.group(1)), float(m.group(2))]
    points, rejected = parse_points(spark.createDataFrame(lines, "point_id long, line string"))
    assert {r.point_id: r.features for r in points.collect()} == want
    assert rejected.count() == len(lines) - len(want)


cell = st.tuples(st.sampled_from(["r1", "r2"]), st.just("f"), st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", "z"]), st.integers(1, 3))


@SETTINGS
@given(stored=st.lists(cell, max_size=6), batches=st.lists(st.lists(cell, max_size=5), max_size=4))
def test_batched_upserts_equal_one_merge(spark, stored, batches):
    schema = "row_key string, family string, qualifier string, value string, version long"
    # stored cells are unique per (cell, version)
    stored = list({(r, f, q, v): (r, f, q, x, v) for r, f, q, x, v in stored}.values())
    base = spark.createDataFrame(stored, schema)
    everything = [c for b in batches for c in b]
    one_merge = C.put_cells(base, spark.createDataFrame(everything, schema))
    winners = [C.newest_writes(spark.createDataFrame(b, schema)) for b in batches]
    applied = spark.createDataFrame([], schema)
    for w in reversed(winners):
        applied = applied.unionByName(w)
    batched = C.put_cells(base, applied)
    assert sorted(map(tuple, batched.collect())) == sorted(map(tuple, one_merge.collect()))


coords = st.integers(-3, 3)


@SETTINGS
@given(
    pts=st.lists(st.tuples(coords, coords), min_size=1, max_size=30),
    centres=st.lists(st.tuples(coords, coords), min_size=1, max_size=4),
)
def test_kmeans_round_equals_brute_force(spark, pts, centres):
    from basketry.operators import clustering as K

    def nearest(p):
        dists = [((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2, i) for i, c in enumerate(centres)]
        return min(dists)

    want_assign = {i: nearest(p) for i, p in enumerate(pts)}
    groups = defaultdict(list)
    for i, p in enumerate(pts):
        groups[want_assign[i][1]].append(p)
    want_centres = {c: (len(g), (sum(x for x, _ in g) / len(g), sum(y for _, y in g) / len(g))) for c, g in groups.items()}

    df = spark.createDataFrame([(i, [float(x), float(y)]) for i, (x, y) in enumerate(pts)], "point_id long, features array<double>")
    init = [K.Centre(i, (float(x), float(y))) for i, (x, y) in enumerate(centres)]
    got = {r.point_id: (r.dist_sq, r.cluster_id) for r in K.assign_clusters(df, init).collect()}
    assert got == {i: (float(d), c) for i, (d, c) in want_assign.items()}
    run = K.kmeans(df, init, 1)
    assert {c.cluster_id: (c.n_points, c.center) for c in run.centres} == {
        c: (n, pytest.approx(xy)) for c, (n, xy) in want_centres.items()
    }
