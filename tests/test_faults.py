"""Stubs to reissue, faulty clients, shared addresses, repeated credit and
lasting accounts, on small made-up tables and the smallest sample."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workledger.operators import ingest as operators
from workledger.operators import verify
from workledger.plans import credit, ingest, verification

DAY = dt.date(2026, 3, 5)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_reasons_to_reissue(spark):
    summary = spark.createDataFrame([
        (1, 5, 2, 8014), (2, 5, 2, 8010), (2, 6, 1, 8014), (3, 5, 1, 8014), (3, 6, 1, 8000), (4, 5, 1, 8014), (5, 1, 3, 8020)],
        "stub_id bigint, nodecount bigint, participants bigint, max_client int")
    catalog = spark.createDataFrame([(i, f"{p}/1-{i}", 25) for i, p in enumerate([25, 25, 24, 25, 25, 24, 27], 1)],
                                    "stub_id bigint, stub_marks string, project_id int")
    got = verify.unconfirmed_stubs(summary, catalog).orderBy("stub_id").collect()
    assert [(r.stub_id, r.reason, r.answers, r.people, r.max_client) for r in got] == [
        (2, "old client", 2, 2, 8014), (3, "disputed", 2, 1, 8014), (4, "one person", 1, 1, 8014),
        (6, "unanswered", 0, 0, None), (7, "not verified", 0, 0, None)]


def test_clients_are_judged_by_single_confirmed_answers(spark):
    summary = spark.createDataFrame([(1, 5, 2, 8014), (1, 6, 1, 8014), (2, 5, 2, 8014), (2, 6, 2, 8014), (3, 5, 1, 8014)],
                                    "stub_id bigint, nodecount bigint, participants bigint, max_client int")
    results = spark.createDataFrame(
        [(9, 1, 5, 1, 1, 8014, 3), (8, 1, 6, 1, 1, 8014, 1), (8, 2, 6, 1, 1, 8014, 5), (8, 3, 5, 2, 1, 8014, 7)],
        "id bigint, stub_id bigint, nodecount bigint, os_type int, cpu_type int, version int, return_count bigint")
    assert {tuple(r) for r in verify.client_faults(results, summary).collect()} == {
        (1, 1, 8014, 9, 4, 1, 0.25), (2, 1, 8014, 7, 0, 0, None)}


def test_people_behind_one_address_count_once(spark):
    pick = random.Random(2)
    witnesses = [(s, 1, pick.randint(1, 12), f"1.2.3.{pick.randint(1, 14)}") for s in range(12) for _ in range(10)]
    witnesses += [(50, 1, i + k, f"1.1.1.{i}") for i in range(30) for k in (0, 1)]  # one long chain
    witnesses += [(51, 1, 1, "unknown"), (51, 1, 2, "unknown"), (51, 1, 3, None), (51, 2, 1, "1.1.1.1"), (51, 1, 1, "1.1.1.1")]
    people = defaultdict(dict)
    for stub, answer, person, _ in witnesses:
        people[stub, answer][person] = person

    def head(group, p):
        return p if group[p] == p else head(group, group[p])

    for stub, answer, person, address in witnesses:
        for s, a, other, where in witnesses:
            if (s, a, where) == (stub, answer, address) and address and address != "unknown":
                group = people[stub, answer]
                one, two = sorted((head(group, person), head(group, other)))
                group[two] = one
    confirmed = spark.createDataFrame([(*k, 25, len(g)) for k, g in people.items()],
                                      "stub_id bigint, nodecount bigint, project_id int, people bigint")
    table = spark.createDataFrame(witnesses * 2, "stub_id bigint, nodecount bigint, person bigint, address string")
    got = {(r.stub_id, r.nodecount): (r.independent, r.still_confirmed) for r in verify.independent_witnesses(table, confirmed).collect()}
    expected = {k: sum(g[p] == p for p in g) for k, g in people.items()}
    assert got == {k: (n, n >= 2) for k, n in expected.items()}
    assert expected[50, 1] == 1 and expected[51, 1] == 3


def test_only_the_largest_return_of_a_unit_is_no_repeat(spark):
    files = spark.createDataFrame([("f", DAY), ("g", DAY)], "file_name string, log_date date")
    projects = spark.createDataFrame([(25, "OGR", "O", Decimal(10)), (26, "OGR", "C", Decimal(1))],
                                     "project_id int, project_type string, status string, work_unit_import_multiplier decimal(22,0)")
    lines = spark.createDataFrame(
        [("f", DAY, "A@x", 25, Decimal(3), "1-2"), ("g", DAY, "a@x", 25, Decimal(5), "1-2"), ("g", DAY, "a@x", 25, Decimal(5), "1-2"),
         ("f", DAY, "a@x", 25, Decimal(7), "1-3"), ("f", DAY, "b@x", 25, Decimal(7), "1-3"), ("f", DAY, "b@x", 26, Decimal(7), "1-3"),
         ("f", DAY - dt.timedelta(days=1), "b@x", 25, Decimal(7), "1-3")],
        "file_name string, time_stamp date, email string, project_id int, work_units decimal(22,0), unit string")
    got = operators.repeated_credit(lines, files, projects).collect()
    assert {(r.email, r.lines, r.units, int(r.work_units), int(r.repeated_work)) for r in got} == {
        ("a@x", 4, 2, 200, 80), ("b@x", 1, 1, 70, 0)}


def test_samples_add_up(spark, tables):
    people = ingest.hourly_ingest(spark, tables).groupBy("project_id", "email").agg(
        F.sum("lines").alias("lines"), F.sum("work_units").cast("decimal(22,0)").alias("work_units"))
    assert rows(ingest.repeated_credit(spark, tables).select(people.columns)) == rows(people)
    stubs = verification.reissue_stubs(spark, tables).select("stub_id").unionByName(
        verification.confirmed_stubs(spark, tables).select("stub_id"))
    catalog = verification.Verification(spark, tables).t.stub_catalog.select("stub_id")
    assert rows(stubs) == rows(catalog)
    returns = verification.merge_results(spark, tables).agg(F.sum("return_count")).first()[0]
    assert verification.client_faults(spark, tables).agg(F.sum("returns")).first()[0] == returns
    run, apart = verification.verification_run(spark, tables), verification.independent_witnesses(spark, tables)
    assert rows(apart.select("stub_id", "nodecount", "people")) == rows(run.select("stub_id", "nodecount", "people"))
    assert apart.filter("independent < 1 OR independent > people").count() == 0


def test_accounts_are_enrolled_once_and_stay(spark, tables, scratch):
    early = {(r.project_id, r.email_key): r for r in ingest.enroll_newcomers(spark, tables, "2026-03-10", scratch).collect()}
    late = ingest.enroll_newcomers(spark, tables, out_dir=scratch)
    grown = {(r.project_id, r.email_key): r for r in late.collect()}
    assert early and set(early) < set(grown)
    assert all((grown[k].id, grown[k].created, grown[k].team_id) == (r.id, r.created, r.team_id) for k, r in early.items())
    accounts = spark.read.parquet(f"{scratch}/participants")
    assert rows(ingest.enroll_newcomers(spark, tables)) == rows(late) == rows(ingest.enroll_newcomers(spark, tables, out_dir=scratch))
    assert spark.read.parquet(f"{scratch}/participants").count() == accounts.count() == len({r.id for r in grown.values()})
    last = credit.accumulate_day(spark, tables, "2026-03-29").select("project_id", "id").collect()
    assert {r.id for r in last} & {r.id for r in grown.values()}
