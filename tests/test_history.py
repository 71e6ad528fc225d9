"""Team history rewriting, boards under later merges and new account ids, on
small hand-worked tables; platform and rebuilt totals on the smallest sample."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workledger.operators import identity, ingest, standings, teams
from workledger.plans import credit, history
from workledger.plans import ingest as jobs

D = dt.date(2024, 1, 15)
HISTORY = "project_id int, date date, id bigint, team_id bigint, work_units decimal(22,0)"
JOINS = "participant_id bigint, team_id bigint, join_date date, last_date date"
PEOPLE = "id bigint, email string, listmode int, retire_to bigint, retire_date date, created date"


def day(n):
    return D + dt.timedelta(days=n)


def people(spark, *rows):
    return spark.createDataFrame([(i, f"p{i}@x", mode, to, when, day(-30)) for i, mode, to, when in rows], PEOPLE)


def test_joins_claim_earlier_teamless_work(spark):
    past = spark.createDataFrame([
        (8, day(-5), 1, None, Decimal(10)),  # before the first join
        (8, day(-3), 1, 4, Decimal(20)),     # has a team
        (8, day(-1), 1, None, Decimal(30)),  # between the joins
        (8, day(0), 1, None, Decimal(40)),   # not before any join
        (8, day(-1), 2, None, Decimal(50)),  # both it and its target join on day 0
        (8, day(-1), 3, None, Decimal(60)),  # retired into itself
        (8, day(-1), 9, None, Decimal(70)),  # never joins
        (8, day(1), 9, None, Decimal(80)),   # after the last day
    ], HISTORY)
    joins = spark.createDataFrame([
        (1, 4, day(-4), day(-2)), (1, 7, day(0), None), (1, 6, day(0), day(-1)), (2, 5, day(0), None),
        (3, 9, day(0), None), (3, 8, day(0), None), (9, 0, day(0), None), (9, 3, day(1), None)], JOINS)
    got = teams.claim_teamless(past, joins, people(spark, (1, 0, 0, None), (2, 0, 1, day(5)), (3, 0, 3, D)), D)
    assert {(r.id, r.date): (r.team_id, r.claimed_on, int(r.work_units)) for r in got.collect()} == {
        (1, day(-5)): (4, day(-4), 10), (1, day(-3)): (4, None, 20), (1, day(-1)): (7, D, 30),
        (1, D): (None, None, 40), (2, day(-1)): (7, D, 50), (3, day(-1)): (8, D, 60),
        (9, day(-1)): (None, None, 70)}
    assert got.count() == 7


def test_boards_credit_work_done_before_a_merge(spark):
    past = spark.createDataFrame([
        (8, day(-5), 2, 4, Decimal(10)), (8, day(0), 1, 4, Decimal(5)), (8, day(-1), 1, 6, Decimal(1)),
        (8, day(-1), 3, 4, Decimal(20)), (8, day(-2), 5, 4, Decimal(99)), (8, day(-2), 3, None, Decimal(2)),
        (8, day(-2), 6, 11, Decimal(7))], HISTORY)
    who = people(spark, (1, 0, 0, None), (2, 0, 1, day(-1)), (3, 0, 0, None), (5, 10, 0, None), (6, 0, 0, None))
    named = spark.createDataFrame([(4, "a", 0), (11, "b", 10)], "team_id bigint, name string, listmode int")
    made = standings.boards(standings.credited_as_of(past, who, identity.block_entry(who), D), named, D)
    members = {(r.team_id, r.id): (int(r.work_total), int(r.work_today), r.first_date, r.overall_rank, r.day_rank)
               for r in made["members"].collect()}
    assert members == {(4, 1): (15, 5, day(-5), 2, 1), (4, 3): (20, 0, day(-1), 1, 2), (6, 1): (1, 0, day(-1), 1, 1)}
    ranks = {r.id: (int(r.work_total), r.overall_rank) for r in made["people"].collect()}
    assert ranks == {3: (22, 1), 1: (16, 2), 6: (7, 3)}
    assert {r.team_id: int(r.work_total) for r in made["teams"].collect()} == {4: 35, 6: 1}


@pytest.mark.parametrize("taken, given", [
    ([1_000_003], [999_999, 1_000_000, 1_000_001, 1_000_002, 1_000_004]),
    ([1_000_000, 1_000_001, 1_000_003, 1_000_003 + 2 ** 33], [999_999, 1_000_002, 1_000_004, 1_000_005, 1_000_006]),
    ([2_000_000], [999_999, 1_000_000, 1_000_001, 1_000_002, 1_000_003])])
def test_new_ids_follow_first_day_and_skip_taken_ones(spark, taken, given):
    who = people(spark, (999_998, 0, 0, None), *((i, 0, 0, None) for i in taken))
    seen = spark.createDataFrame([("b@x", day(0)), ("c@x", day(-1)), ("a@x", day(1)), ("b@x", day(2)), ("d@x", day(3)),
                                  ("e@x", day(3)), ("p999998@x", day(0))], "email string, date date")
    got = {r.email: r.id for r in ingest.address_ids(seen, who).collect()}
    assert got == {"p999998@x": 999_998, **dict(zip(["c@x", "b@x", "a@x", "d@x", "e@x"], given))}


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def sums(rows, *keys):
    return {tuple(r[:-1]): r[-1] for r in rows.groupBy(*keys).agg(F.sum("work_total")).collect()}


def test_person_platforms_add_up_to_platforms(spark, tables):
    keys = ["project_id", "cpu", "os", "ver"]
    per_person = jobs.person_platforms(spark, tables)
    assert sums(per_person, *keys) == sums(credit.platform_summary(spark, tables), *keys)


def test_an_address_keeps_its_id_on_every_day(spark, tables):
    days = ("2026-03-08", "2026-03-15")
    both = credit.credits(spark, tables).day_work
    for d in days:
        want = {(r.project_id, r.id, r.work_units) for r in both.filter(F.col("date") == d).collect()}
        got = {(r.project_id, r.id, r.work_units) for r in credit.accumulate_day(spark, tables, d).collect()}
        assert got == want


def test_rewriting_and_rebuilding_twice_change_nothing(spark, tables, scratch):
    def stored(job, name):
        return sorted(map(str, job(spark, tables, out_dir=f"{scratch}/{name}").collect()))

    for job, name in ((history.rewrite_team_history, "history"), (history.rebuild_standings, "standings")):
        assert stored(job, name) == stored(job, name) != []


def test_standings_are_rebuilt_from_lines_parsed_once(spark, data_dir, monkeypatch):
    made = []
    whole = history.credits
    monkeypatch.setattr(history, "credits", lambda *a, **k: made.append(whole(*a, **k)) or made[-1])
    history.rebuild_standings(spark, os.path.join(data_dir, "sf0.001"))
    assert not [f for f in made[0].platform_days.inputFiles() if "log_lines" in f]
