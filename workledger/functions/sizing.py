"""Broadcast hints behind a measured size.

A broadcast side is copied whole to every executor, so a hint is only safe
for a table whose size is known. Dimension tables (projects, domain rules)
are small by nature, but nothing in a folder of tables promises it; here the
rows are counted once per table and the hint is given only under a bound.
Above it the table is returned unhinted and adaptive execution picks the
join from measured sizes.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
"""Largest dimension (in rows) that is broadcast by hint."""

_counted: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def row_count(table: DataFrame) -> int:
    """Rows of ``table``, counted once per DataFrame object."""
    try:
        return _counted[table]
    except (KeyError, TypeError):
        pass
    n = table.count()
    try:
        _counted[table] = n
    except TypeError:
        pass
    return n


def broadcast_if_small(derived: DataFrame, table: DataFrame,
                       max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``derived`` (a projection or filter of ``table``, so no larger) with a
    broadcast hint when ``table`` has at most ``max_rows`` rows."""
    if row_count(table) <= max_rows:
        return F.broadcast(derived)
    return derived
