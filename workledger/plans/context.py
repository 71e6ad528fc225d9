"""Shared lazily-built views over one folder of input tables.

A ``Ledger`` holds the tables and the intermediate DataFrames most jobs start
from (parsed lines, normalized rows, cleaned rows). Nothing is computed until
an action runs; the views only share plan fragments, so Catalyst can still
prune columns and reuse exchanges across them.

A ledger opened for one log day (``day=...``) reads only the lines of the
files listed for that day. Single-day jobs count nothing else, and the parse
is fenced so that later filters cannot reach below it; restricting the lines
first keeps their cost proportional to one day rather than to the whole store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import clean, parse
from workledger.session import materialize
from workledger.sources.tables import Tables


class Ledger:
    def __init__(self, spark: SparkSession, tables_dir: str,
                 fallback: str = clean.DEFAULT_FALLBACK, day=None, since=None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.fallback = fallback
        self.day = None if day is None else C.as_date(day)
        self.since = None if since is None else C.as_date(since)

    @cached_property
    def lines(self) -> DataFrame:
        """The raw lines this ledger reads: all of them, those of the files
        dated ``since`` to ``day``, or one day's files.

        A day's file names are a bounded list (feeds x nodes x 25 hours), so
        they go to the scan as a literal IN filter, where Parquet row-group
        statistics on ``file_name`` skip the other days.
        """
        if self.day is None:
            return self.t.log_lines
        if self.since is not None:
            files = self.t.log_files.filter(
                F.col("log_date").between(C.lit_date(self.since), C.lit_date(self.day)))
            return self.t.log_lines.join(files.select("file_name"), "file_name", "left_semi")
        names = [r.file_name for r in self.t.log_files
                 .filter(F.col("log_date") == C.lit_date(self.day))
                 .select("file_name").collect()]
        return self.t.log_lines.filter(F.col("file_name").isin(names))

    @cached_property
    def parsed(self) -> DataFrame:
        return parse.parse_lines(self.lines)

    @cached_property
    def normalized(self) -> DataFrame:
        return parse.normalize_logs(None, parsed=self.parsed)

    @cached_property
    def sanitized(self) -> DataFrame:
        return clean.sanitize_emails(self.normalized, self.fallback)

    @cached_property
    def clamped(self) -> DataFrame:
        return clean.clamp_platforms(self.sanitized, self.t.cpu_types, self.t.os_types)

    @cached_property
    def file_work(self) -> DataFrame:
        """The cleaned rows, parsed once and stored for several sums."""
        return materialize(self.clamped.select("file_name", "project_id", "time_stamp", "email", "cpu", "os", "ver",
                                               "work_units"), "rows")
