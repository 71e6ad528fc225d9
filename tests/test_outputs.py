"""What jobs leave behind: queued lines, kept progress, exports, side tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from workledger.operators.kept import KeptTables
from workledger.plans import credit, history, ingest, verification


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_lines_go_once_the_slowest_consumer_is_done(spark, scratch):
    days = [dt.date(2026, 3, n) for n in (2, 3, 4)]
    kept = KeptTables(spark, scratch, history.QUEUE)
    lines = spark.createDataFrame([(f"f{d.day}", "x", d) for d in days], "file_name string, line string, date date")

    def record(day, *progress):
        done = spark.createDataFrame(progress, "consumer string, done_through date")
        kept.switch([kept.write_day("progress", day, done)])
        history.purge_queue(kept, ["a", "b"])
        return kept.days("lines")

    kept.switch(kept.write_days("lines", lines, days).values())
    assert record(days[0], ("a", days[1])) == days
    assert record(days[1], ("b", None), ("a", days[1])) == days
    assert record(days[2], ("b", days[0]), ("a", days[2]), ("other", None)) == days[1:]
    assert rows(kept.read("lines").select("file_name")) == ["Row(file_name='f3')", "Row(file_name='f4')"]


def test_purging_keeps_later_days(spark, tables):
    left = history.purge_consumed(spark, tables)
    lines = ingest.read_logs(spark, tables)
    first = left.agg(F.min("date")).first()[0]
    assert rows(left.select("file_name", "line")) == rows(lines.filter(F.col("log_date") >= first).select("file_name", "line"))


def test_progress_is_kept_once_a_day(spark, tables, scratch):
    first = verification.verification_progress(spark, tables, "2026-03-10", scratch)
    other = verification.verification_progress(spark, tables, "2026-03-11", scratch)
    again = verification.verification_progress(spark, tables, "2026-03-10", scratch)
    assert rows(first) == rows(again) != rows(other)
    assert spark.read.parquet(scratch).count() == first.count() + other.count()


def test_export_is_compressed_text(spark, tables, scratch):
    stubs = verification.export_confirmed(spark, tables, out_dir=f"{scratch}/out")
    run = verification.verification_run(spark, tables).filter("project_id = 25")
    assert rows(stubs) == rows(run.select("stub_marks").distinct())
    assert any(name.endswith(".txt.gz") for name in os.listdir(f"{scratch}/out"))


def test_hourly_ingest_writes_its_side_tables(spark, tables, scratch):
    out = ingest.run_hourly_ingest(spark, tables, scratch)
    person = spark.read.parquet(out["person_day"])
    totals = ingest.hourly_ingest(spark, tables)
    assert rows(person.select(totals.columns)) == rows(totals)
    known = credit.identity_lookup(spark, tables).select("id")
    assert rows(spark.read.parquet(out["new_participants"]).select("id")) == rows(person.join(known, "id", "left_anti").select("id").distinct())
    routed = ingest.route_late_rows(spark, tables).filter("class != 'on time'")
    assert spark.read.parquet(out["routed"]).count() == routed.count()
    assert spark.read.parquet(out["quarantine"]).count() == ingest.quarantine_logs(spark, tables).count()
    with pytest.raises(ValueError, match="dated before"):
        ingest.run_hourly_ingest(spark, tables, f"{scratch}/strict", strict=True)
    assert not os.path.exists(f"{scratch}/strict")
