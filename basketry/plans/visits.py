"""Jobs over the event stream table: visits, how many go on at once, and the steps that lead to errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import visits
from ..sources.sinks import stored
from ..sources.tables import read_table


def last_event_before_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every error, what the same user did last before it."""
    return visits.last_before_errors(read_table(spark, data_dir, "events"))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every visit, how many other users' visits went on at the same time, and its errors."""
    spans = visits.event_spans(read_table(spark, data_dir, "events"), {"n_errors": "error"})
    sessions = stored(visits.with_end(visits.merge_spans(spans)), "sessions")
    return visits.count_overlapping(sessions).select("user_id", "session_start", "session_end", "n_overlapping", "n_errors")


def error_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of visits with an error, by how many other visits went on at the same time."""
    return visits.errors_by_load(overlapping_sessions(spark, data_dir))


LAST_EVENT_BEFORE_ERROR_SQL = """
SELECT e.event_id, e.user_id, e.ts AS error_ts, l.o.event_id AS last_event_id, l.o.event_type AS last_type, l.o.ts AS last_ts
FROM events e LEFT JOIN LATERAL (
    SELECT max({'ts': o.ts, 'event_id': o.event_id, 'event_type': o.event_type}) AS o
    FROM events o WHERE o.user_id = e.user_id AND o.ts < e.ts AND o.event_type <> 'error') l ON true
WHERE e.event_type = 'error' AND e.user_id IS NOT NULL AND e.ts IS NOT NULL
"""

_SESSIONS = """
WITH marked AS (
    SELECT *, ts < lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS goes_on
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (WHERE goes_on IS NOT true) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked),
sessions AS (
    SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_events,
           count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases, count(*) FILTER (WHERE event_type = 'error') AS n_errors
    FROM numbered GROUP BY user_id, visit)
"""

USER_SESSIONS_SQL = _SESSIONS + "SELECT user_id, session_start, session_end, n_events, n_purchases FROM sessions"

ERROR_RATE_BY_LOAD_SQL = _SESSIONS + """
, loads AS (
    SELECT n_errors, (SELECT count(*) FROM sessions o WHERE o.user_id <> s.user_id AND o.session_start < s.session_end AND o.session_end > s.session_start) AS n
    FROM sessions s)
SELECT CASE WHEN n > 0 THEN CAST(1 AS BIGINT) << CAST(length(bin(n)) - 1 AS BIGINT) ELSE 0 END AS at_least,
       count(*) AS n_visits, count(*) FILTER (WHERE n_errors > 0) AS n_with_errors, count(*) FILTER (WHERE n_errors > 0) / count(*) AS error_rate
FROM loads GROUP BY at_least
"""

OVERLAPPING_SESSIONS_SQL = _SESSIONS + """
SELECT user_id, session_start, session_end,
       (SELECT count(*) FROM sessions o WHERE o.user_id <> s.user_id AND o.session_start < s.session_end AND o.session_end > s.session_start) AS n_overlapping,
       n_errors
FROM sessions s
"""
