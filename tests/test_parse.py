"""Line parsing: layouts, date forms, comma repair, rejection reasons.

All addresses and lines below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from workledger.operators import clean, parse


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_ogr_line_normalizes_os_version_and_project(spark):
    df = lines(spark, [("ogr20240115-09.n00.log.gz",
                        "01/15/24 09:00:00,192.0.2.1,ana@example.org,26/3-5-9,7000000000,43,43,90120555,2")])
    r = one(parse.normalize_logs(df))
    assert r.time_stamp == dt.date(2024, 1, 15)
    assert r.email == "ana@example.org"
    assert r.project_id == 25
    assert r.work_units == Decimal(7000000000)
    assert (r.os, r.cpu, r.ver) == (27, 43, 9012)


def test_ogrng_keeps_project_26(spark):
    df = lines(spark, [("ogrng20240115-09.n00.log.gz",
                        "01/15/24 09:00:00,192.0.2.1,ana@example.org,26/3-5-9,7000000000,43,43,90120555,2")])
    assert one(parse.normalize_logs(df)).project_id == 26


def test_comma_in_email_is_recovered(spark):
    df = lines(spark, [("ogr20240115-09.n00.log.gz",
                        "2024-01-15 09:00:00,192.0.2.1,bo,b@example.org,24/1-4,50,2,1,8014,0")])
    r = one(parse.normalize_logs(df))
    assert r.email == "bo.b@example.org"
    assert r.project_id == 24
    rec = one(parse.recover_ragged(df))
    assert rec.recovered and rec.unit == "24/1-4" and rec.status == 0


def test_status_rules_by_feed(spark):
    line = "2024-01-15 09:00:00,192.0.2.1,cy@example.org,24/1-4,50,2,1,8014,-1"
    ogr = lines(spark, [("ogr20240115-09.n00.log.gz", line)])
    assert one(parse.quarantine_logs(ogr)).reason == "bad status"
    p2 = parse.normalize_logs(ogr, dialects={"ogr": "ogrp2"})
    assert p2.count() == 1


def test_negative_status_in_ragged_line_fails_tail(spark):
    df = lines(spark, [("ogr20240115-09.n00.log.gz",
                        "2024-01-15 09:00:00,192.0.2.1,c,y@example.org,24/1-4,50,2,1,8014,-1")])
    assert one(parse.quarantine_logs(df)).reason == "short numeric tail"


def test_rc564_year_pivot(spark):
    df = lines(spark, [("rc56420240115.n00.log.bz2",
                        "12/31/97 23:59:59,192.0.2.1,di@example.org,0A1B2C3D,4,1,1,7100"),
                       ("rc56420240115.n00.log.bz2",
                        "12/31/96 23:59:59,192.0.2.1,di@example.org,0A1B2C3D,4,1,1,7100")])
    got = sorted(r.time_stamp for r in parse.normalize_logs(df).collect())
    assert got == [dt.date(1997, 12, 31), dt.date(2096, 12, 31)]
    assert {r.project_id for r in parse.normalize_logs(df).collect()} == {205}


def test_rc572_cmc_ok_must_be_0_or_1(spark):
    df = lines(spark, [("rc57220240115-09.n00.log.gz",
                        "01/15/24 09:00:00,192.0.2.1,ed@example.org,AB:00000001:00000000,8,2,1,9100,3,x,1,2"),
                       ("rc57220240115-09.n00.log.gz",
                        "01/15/24 09:00:00,192.0.2.1,ed@example.org,AB:00000001:00000000,8,2,1,9100,3")])
    q = parse.quarantine_logs(df).collect()
    assert [r.reason for r in q] == ["bad status"]
    assert parse.normalize_logs(df).count() == 1


def test_reason_order_and_every_line_accounted(spark):
    rows = [
        ("ogr20240115-09.n00.log.gz", ""),
        ("ogr20240115-09.n00.log.gz", "2026-3-x 1:00,192.0.2.1,a@example.org"),
        ("ogr20240115-09.n00.log.gz", "13/45/26 09:00:00,192.0.2.1,a@example.org,24/1,5,1,1,8014,0"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,192.0.2.1"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,192.0.2.1,a@example.org,24/1,x,1,1,8014,0"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,192.0.2.1,a@example.org,24/1,5,1,1,8014,0"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,192.0.2.1,a@example.org,24/1,5,1,1,8014,0"),
    ]
    df = lines(spark, rows)
    reasons = [r.reason for r in parse.quarantine_logs(df).collect()]
    assert sorted(reasons) == sorted(["date format", "date format", "date range",
                                      "no comma after date", "no comma after ip", "bad number"])
    # repeated lines are kept, and every line lands on exactly one side
    assert parse.normalize_logs(df).count() == 2
    assert parse.normalize_logs(df).count() + len(reasons) == len(rows)


def test_numbers_are_taken_only_as_written_in_full(spark):
    numbers = {"5": 5, "-5": -5, "007": 7, "5\r": 5, "+5": None, " 5": None, "5 ": None, "5.0": None, "1e5": None, "": None,
               "99999999999": None}
    df = lines(spark, [("ogr20240115-09.n00.log.gz", f"2024-01-15 09:00:00,192.0.2.1,a@example.org,24/1,9,{n},1,8014,0")
                       for n in numbers])
    assert [r.os for r in parse.parse_lines(df).collect()] == list(numbers.values())


def test_each_line_is_split_once(spark):
    df = parse.parse_lines(lines(spark, [("ogr20240115-09.n00.log.gz", "")]))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("split(line") == 1


def test_detail_keeps_raw_codes_and_ignores_status(spark):
    df = lines(spark, [("ogr20240115-09.n00.log.gz",
                        "01/15/24 09:00:00,192.0.2.1,ana@example.org,24/3-5-9,7000000000,43,43,90120555,5")])
    r = one(parse.detail_logs(df))
    assert (r.os_type, r.version, r.ogr_status) == (43, 90120555, 5)
    assert r.workunit_tid == "3-5-9" and r.real_project_id == 9
    assert r.ogr_nodecount == 7000000000 and r.rc5_iter is None


def test_filter_results_rules(spark):
    rows = [
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,1.2.3.4, ana@example.org,24/1-2,10,2,1,8014,0"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,1.2.3.4,ana@example.org,24/1-2,10,1,1,8012,0"),
        ("ogr20240115-09.n00.log.gz", "2024-01-15 09:00:00,1.2.3.4,ana@example.org,27/1-2,10,2,1,8014,0"),
        ("ogrng20240115-09.n00.log.gz", "2024-01-15 09:00:00,1.2.3.4,ana@example.org,25/1-2,10,2,1,8014"),
        ("rc57220240115-09.n00.log.gz", "2024-01-15 09:00:00,1.2.3.4,ana@example.org,AB:1:2,10,2,1,8014,0"),
    ]
    got = parse.filter_results(lines(spark, rows)).collect()
    assert len(got) == 4
    assert [r.accepted for r in got] == [True, False, False, False]
    assert got[0].email == "ana@example.org"


def test_sanitize_emails_keeps_work(spark):
    rows = spark.createDataFrame(
        [("f", dt.date(2024, 1, 15), e, 24, Decimal(5), 1, 1, 8014)
         for e in ["  ok@example.org", "no-at", "a@b@c", "@lead", "trail@", "x[ <>]y@z", None]],
        "file_name string, time_stamp date, email string, project_id int, "
        "work_units decimal(22,0), os int, cpu int, ver int")
    out = clean.sanitize_emails(rows, "fb@example.invalid").collect()
    assert [r.email for r in out] == ["ok@example.org"] + ["fb@example.invalid"] * 6
    assert sum(r.work_units for r in out) == Decimal(35)


def test_clamp_platforms(spark):
    rows = spark.createDataFrame(
        [("f", dt.date(2024, 1, 15), "a@b", 24, Decimal(1), os_, cpu, 1)
         for os_, cpu in [(27, 2), (48, 23), (49, 24), (-1, 0)]],
        "file_name string, time_stamp date, email string, project_id int, "
        "work_units decimal(22,0), os int, cpu int, ver int")
    cpus = spark.createDataFrame([(0, "u"), (3, "x")], "cpu int, name string")
    oses = spark.createDataFrame([(0, "u"), (28, "x")], "os int, name string")
    out = [(r.os, r.cpu) for r in clean.clamp_platforms(rows, cpus, oses).collect()]
    assert out == [(27, 2), (48, 23), (0, 0), (0, 0)]
    empty = spark.createDataFrame([], "cpu int, name string")
    kept = [(r.os, r.cpu) for r in clean.clamp_platforms(rows, empty, oses).collect()]
    assert kept[1] == (48, 23) and kept[2] == (0, 24)
