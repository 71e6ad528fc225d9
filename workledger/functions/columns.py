"""Column expressions shared by the jobs.

Everything here is a plain ``pyspark.sql.Column`` built from built-in
functions, so it runs inside whole-stage code generation with no Python in
the hot path. ANSI mode is on in current Spark, so every parse uses a
``try_*`` form that yields NULL instead of failing the task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from workledger.schemas import WORK

# Feed names, written in file names as a prefix. The longer name comes first, so
# that the first match is the longest prefix.
FEEDS = ("ogrng", "ogr", "rc572", "rc564")
FEED_PATTERN = r"^(ogrng|ogr|rc572|rc564)"

# Project type of each feed, as stored in the projects table (compared
# without case).
FEED_PROJECT_TYPE = {"ogr": "ogr", "ogrng": "ogrng", "rc572": "rc5", "rc564": "rc5-64"}

RULER_FEEDS = ("ogr", "ogrng")
"""Feeds whose work units are Golomb-ruler stubs ``NN/a-b-c``."""


def lit_date(value) -> Column:
    """A DATE literal from a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def lit_ts(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO string."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def feed_of(file_name: Column) -> Column:
    """Longest known feed name that starts the file name, else NULL."""
    return F.coalesce(*[F.when(file_name.startswith(feed), F.lit(feed)) for feed in FEEDS])


def log_date_of(file_name: Column) -> Column:
    """The ``YYYYMMDD`` stamp that follows the feed name, as a DATE."""
    digits = F.regexp_extract(file_name, FEED_PATTERN + r"(\d{8})", 2)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def log_hour_of(file_name: Column) -> Column:
    """The two-digit hour after ``-`` that follows the date; NULL for a
    daily-only file."""
    hour = F.regexp_extract(file_name, FEED_PATTERN + r"\d{8}-(\d{2})", 2)
    return F.when(hour != "", hour.try_cast("int"))


def node_of(file_name: Column) -> Column:
    """The part of the file name after the date and hour stamp (``n00`` in
    ``ogr20260302-05.n00.log.gz``): files of one feed and node form one
    ordered sequence."""
    return F.regexp_extract(file_name, FEED_PATTERN + r"\d{8}(-\d{2})?\.([^.]+)", 3)


def project_type_of(feed: Column) -> Column:
    """Project type fed by a feed (lower case)."""
    expr = None
    for name, ptype in FEED_PROJECT_TYPE.items():
        expr = (F.when(feed == name, F.lit(ptype)) if expr is None
                else expr.when(feed == name, F.lit(ptype)))
    return expr


def file_stamp(log_date: Column, log_hour: Column) -> Column:
    """Stamp of a log file: its date plus its hour, or 23:00 for a
    daily-only file."""
    hours = F.coalesce(log_hour, F.lit(23))
    return (log_date.cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), hours, F.lit(0), F.lit(0)))


def is_integer_text(text: Column) -> Column:
    """True for an optionally signed decimal integer written in full."""
    return F.coalesce(text.rlike(r"^-?[0-9]+$"), F.lit(False))


def _castable(text: Column) -> Column:
    """False where a cast would take text that is no integer written in full:
    with a plus sign or spaces around it. Text from a digit or minus to a digit
    has neither, which spares nearly all fields the slower pattern."""
    starts = ((text >= "0") & (text < ":")) | text.startswith("-")
    return (starts & F.substring(text, -1, 1).between("0", "9")) | is_integer_text(text)


def to_int(text: Column) -> Column:
    """Integer value of a field that is written in full as an integer."""
    return F.when(_castable(text), text.try_cast("int"))


def to_long(text: Column) -> Column:
    return F.when(_castable(text), text.try_cast("bigint"))


def work(value: Column) -> Column:
    """Exact work units: sums of DECIMAL(22,0) widen, so cast them back."""
    return value.cast(WORK)


def int_div(numerator: str, denominator: str) -> Column:
    """Exact integer division of two named integer columns, truncating
    toward zero (SQL ``div``); NULL when the denominator is 0. Spark's ``/``
    is fractional, which would move thresholds such as "ratio > 2"."""
    return F.expr(
        f"CASE WHEN `{denominator}` <> 0 THEN `{numerator}` div `{denominator}` END")


def email_key(email: Column) -> Column:
    """Addresses are compared without case."""
    return F.lower(email)


def domain_of(email: Column) -> Column:
    """Text after the last ``@`` of an address, lower-cased."""
    return F.lower(F.regexp_extract(email, r"@([^@]*)$", 1))
