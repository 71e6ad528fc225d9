"""Default run parameters of the shipped deployment.

Jobs take every date as a parameter; these are the values used when a caller
gives none. The busy span is the 28 days whose logs the deployment holds;
daily runs start on its first day with empty standings.
"""

import datetime as dt

SPAN_START = dt.date(2026, 3, 2)
SPAN_END = dt.date(2026, 3, 29)
DAY = dt.date(2026, 3, 15)
"""Default day ``D`` for single-day jobs."""

LOADED = dt.datetime(2026, 3, 15, 23, 0)
NOW = dt.datetime(2026, 3, 20, 0, 0)
FRESHNESS_NOW = dt.datetime(2026, 3, 20, 12, 0)

LAST_CLOSED = dt.date(2026, 3, 20)
KEEP_DAY = dt.date(2026, 3, 17)

SNAPSHOT_KEEP = 4
"""Snapshots kept before the current day (five days in all)."""

TOP_K = 20
QUORUM = 2
MIN_CLIENT = 8014
EXPORT_PROJECT = 25


def span_days(start=SPAN_START, end=SPAN_END):
    """Every day from ``start`` to ``end`` inclusive."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)]
