"""Approximate aggregates within their error bounds; catalog registration and preview."""

from __future__ import annotations

import pytest

from basketry.plans import activity as AC
from tests.oracle import assert_matches_sql, duck_rows


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_distinct_estimates_within_five_percent(spark, request, data):
    d = request.getfixturevalue(data)
    _, exact = duck_rows("SELECT merchant_id, count(DISTINCT user_id) FROM user_log WHERE action_type = 2 GROUP BY 1", d)
    got = {r.merchant_id: r.approx_buyers for r in AC.approx_merchant_buyers(spark, d).collect()}
    assert set(got) == {m for m, _ in exact}
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in exact)
    _, exact = duck_rows("SELECT time_stamp, count(DISTINCT user_id) FROM user_log GROUP BY 1", d)
    got = {r.time_stamp: r.approx_users for r in AC.approx_daily_active_users(spark, d).collect()}
    assert set(got) == {t for t, _ in exact}
    assert all(abs(got[t] - n) <= 0.05 * n for t, n in exact)


def test_quantiles_within_rank_error(spark, sf_mid):
    _, rows = duck_rows("SELECT action_type, user_id, count(*) FROM user_log GROUP BY 1, 2", sf_mid)
    counts = {}
    for a, _, n in rows:
        counts.setdefault(a, []).append(n)
    got = AC.approx_activity_quantiles(spark, sf_mid).collect()
    assert {(r.action_type, r.q) for r in got} == {(a, q) for a in counts for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = counts[r.action_type]
        n = len(values)
        assert r.value in values
        assert sum(v < r.value for v in values) <= r.q * n + 0.01 * n
        assert sum(v <= r.value for v in values) >= r.q * n - 0.01 * n


def test_register_and_preview(spark, sf_mid):
    out = AC.register_log_tables(spark, sf_mid, database="t_retail")
    assert_matches_sql(out, AC.REGISTER_LOG_TABLES_SQL, sf_mid)
    again = AC.register_log_tables(spark, sf_mid, database="t_retail")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    assert spark.sql("SELECT count(*) FROM t_retail.user_info WHERE gender IS NULL").first()[0] >= 0
    assert_matches_sql(AC.preview_user_log(spark, sf_mid), AC.PREVIEW_USER_LOG_SQL, sf_mid)
