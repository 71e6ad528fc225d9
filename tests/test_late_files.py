"""Log files that land after their day was closed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from workledger.operators import ingest
from workledger.operators.kept import KeptTables
from workledger.plans import close, defaults


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_file_is_late_once_its_feed_closed_the_day(spark):
    day, hour = dt.date(2026, 3, 2), dt.timedelta(hours=1)
    at = dt.datetime(2026, 3, 2, 20)
    listed = [("ogr20260302-22.a.log.gz", 22, 5), ("ogr20260302-23.a.log.gz", 23, 4), ("ogr20260302.a.log.bz2", None, 6),
              ("ogr20260302-01.a.log.gz", 1, 4), ("rc57220260302-22.a.log.gz", 22, 9)]
    files = spark.createDataFrame([(name, day, h, at + n * hour) for name, h, n in listed],
                                  "file_name string, log_date date, log_hour int, landed_at timestamp_ntz")
    late = {r.file_name for r in ingest.mark_late_files(files).filter("late").collect()}
    assert late == {"ogr20260302-22.a.log.gz", "ogr20260302.a.log.bz2"}
    assert ingest.mark_late_files(files.limit(0)).count() == 0


def test_late_files_leave_what_a_close_of_all_files_would(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    first = rows(close.restate_late_files(spark, tables, scratch))
    kept = KeptTables(spark, scratch, close.KEPT)
    whole = close.closed(spark, tables, defaults.SPAN_END, revise=False).kept
    for name in ("daily_summary", "load_ledger", "platform_history", "measures"):
        assert rows(kept.read(name)) == rows(whole.read(name)), name
    # New accounts are numbered as they arrive, so ids may differ.
    for name in ("person_history", "people", "members", "teams"):
        columns = [c for c in kept.read(name).columns if c not in ("id", "credit_id")]
        assert rows(kept.read(name).select(columns)) == rows(whole.read(name).select(columns)), name
    accounts = kept.read("accounts")
    assert accounts.count() == accounts.select("id").distinct().count() == accounts.select("email").distinct().count()
    assert accounts.join(kept.read("person_history").filter(F.col("work_units") > 0).select("id"), "id", "left_anti").count() == 0

    assert rows(close.restate_late_files(spark, tables, scratch)) == first
    assert KeptTables(spark, scratch, close.KEPT).version == kept.version


def test_a_revising_close_takes_no_late_files(spark, data_dir):
    ledger = close.Ledger(spark, os.path.join(data_dir, "sf0.001"))
    books = close.DailyClose(spark, ledger.t, close.work_path(spark, "books"))
    with pytest.raises(ValueError, match="does not revise"):
        books.restate(ledger, ledger.t.log_files)
