"""Visits, what came before an error, and abandoned carts, in batches and as streams; all events are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest

from basketry.operators import visits
from basketry.plans import visits as V
from basketry.streaming import jobs as S
from tests.oracle import assert_matches_sql, normalise

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
START = dt.datetime(2024, 3, 31, 0, 0)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def events(spark, rows):
    """Events of (id, minute, user, type)."""
    return spark.createDataFrame([(i, None if m is None else at(m), user, kind, None, None) for i, m, user, kind in rows], SCHEMA)


def sessions(spark, rows):
    return visits.with_end(visits.merge_spans(visits.event_spans(events(spark, rows), {"n_purchases": "purchase"})))


@pytest.mark.parametrize("data", ["sf_small", "sf_mid", "odd_dir"])
def test_jobs_match_sql(spark, request, data):
    d = request.getfixturevalue(data)
    assert assert_matches_sql(V.last_event_before_error(spark, d), V.LAST_EVENT_BEFORE_ERROR_SQL, d)
    assert assert_matches_sql(V.overlapping_sessions(spark, d), V.OVERLAPPING_SESSIONS_SQL, d)
    assert assert_matches_sql(V.error_rate_by_load(spark, d), V.ERROR_RATE_BY_LOAD_SQL, d)


def test_a_gap_of_exactly_thirty_minutes_ends_a_visit(spark):
    found = sessions(spark, [(1, 0, 7, "view"), (2, 29.99, 7, "purchase"), (3, 59.99, 7, None), (4, None, 7, "view"), (5, 1, None, "view")])
    assert sorted(map(tuple, found.collect())) == [(7, at(0), at(59.99), 2, 1), (7, at(59.99), at(89.99), 1, 0)]


def test_long_visit_is_one_and_counts_each_other_visit_once(spark):
    rows = [(i, i * 20, 1, "view") for i in range(100)]  # one visit over 33 hours
    rows += [(1000 + i, i * 100, 2, "view") for i in range(10)] + [(2000, 5000, 3, "view")]
    found = visits.count_overlapping(sessions(spark, rows)).collect()
    assert {(r.user_id, r.n_overlapping) for r in found} == {(1, 10), (2, 1), (3, 0)}
    assert len(found) == 12


def test_error_rates_by_load_hand_case(spark):
    rows = spark.createDataFrame([(0, 0), (0, 2), (1, 0), (2, 1), (3, 0), (4, 5)], "n_overlapping long, n_errors long")
    assert sorted(map(tuple, visits.errors_by_load(rows).collect())) == [(0, 2, 1, 0.5), (1, 1, 0, 0.0), (2, 2, 1, 0.5), (4, 1, 1, 1.0)]
    assert visits.errors_by_load(rows.limit(0)).isEmpty()


def test_visits_that_touch_do_not_overlap(spark):
    found = visits.count_overlapping(sessions(spark, [(1, 0, 1, "view"), (2, 30, 2, "view"), (3, 59, 3, "view")]))
    assert sorted((r.user_id, r.n_overlapping) for r in found.collect()) == [(1, 0), (2, 1), (3, 1)]


@pytest.mark.parametrize("minutes", [1, 17, 1440])
def test_last_event_matches_brute_force_for_a_very_active_user(spark, minutes):
    pick = random.Random(minutes)
    rows = [(pick.randint(0, 400), pick.randint(0, 300) / 2, pick.choice([1, 1, 1, 2, None]), pick.choice(["error", "view", "click", None])) for _ in range(600)]
    want = []
    for i, m, user, kind in rows:
        if kind == "error" and user is not None:
            before = [(n, j, k) for j, n, u, k in rows if u == user and n < m and k not in ("error", None)]
            last = max(before, default=(None, None, None))
            want.append((i, user, at(m), last[1], last[2], None if last[0] is None else at(last[0])))
    found = visits.last_before_errors(events(spark, rows), minutes=minutes).collect()
    assert normalise(map(tuple, found)) == normalise(want)


def _deliver(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(f"{folder}/.staging_{name}")
    (part,) = glob.glob(f"{folder}/.staging_{name}/*.parquet")
    os.rename(part, f"{folder}/{name}.parquet")


def _forget_last_commit(job: str) -> None:
    """As if the job had died before it recorded its last batch."""
    last = max(glob.glob(f"{job}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    for path in (last, os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")):
        if os.path.exists(path):
            os.remove(path)


def test_late_event_joins_two_streamed_visits(spark, tmp_path):
    folder, job = str(tmp_path), str(tmp_path / "job")
    _deliver(events(spark, [(1, 0, 7, "view"), (2, 40, 7, "purchase"), (3, 0, 8, "view")]), folder, "events_part0")
    assert S.stream_user_sessions(spark, folder, job).count() == 3
    _deliver(events(spark, [(4, 20, 7, "view")]), folder, "events_part1")
    want = [(7, at(0), at(70), 3, 1), (8, at(0), at(30), 1, 0)]
    assert sorted(map(tuple, S.stream_user_sessions(spark, folder, job).collect())) == want
    _forget_last_commit(job)
    assert sorted(map(tuple, S.stream_user_sessions(spark, folder, job).collect())) == want


def test_streams_match_sql(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        assert assert_matches_sql(S.stream_user_sessions(spark, d), V.USER_SESSIONS_SQL, d)
        assert assert_matches_sql(S.stream_abandoned_carts(spark, d), S.STREAM_ABANDONED_CARTS_SQL, d)


def test_late_purchase_withdraws_an_abandoned_cart(spark, tmp_path):
    folder, job = str(tmp_path), str(tmp_path / "job")
    log = "user_id long, item_id long, cat_id long, merchant_id long, brand_id long, time_stamp int, action_type int"

    def deliver(name, rows):
        _deliver(spark.createDataFrame([(user, 1, 1, merchant, None, day, action) for user, merchant, day, action in rows], log), folder, name)

    def carts():
        return sorted(map(tuple, S.stream_abandoned_carts(spark, folder, job).collect()))

    # a week after 30 October is 6 November; a cart is judged only when that day is over
    deliver("user_log_part0", [(1, 5, 1030, 1), (1, 5, 1030, 1), (2, 5, 1030, 1), (2, 5, 1107, 2), (3, 5, 1031, 1), (4, 5, 1030, 1), (4, 6, 1101, 2), (1, 9, 1107, 0)])
    assert carts() == [(1, 5, 1030), (2, 5, 1030), (4, 5, 1030)]
    deliver("user_log_part1", [(1, 5, 1106, 2), (5, 5, 1108, 0)])
    assert carts() == [(2, 5, 1030), (3, 5, 1031), (4, 5, 1030)]
    _forget_last_commit(job)
    assert carts() == [(2, 5, 1030), (3, 5, 1031), (4, 5, 1030)]
