"""Blocks, credit, teams, merges and ranks on small hand-built tables."""

import datetime as dt
from decimal import Decimal

import pytest

from workledger.functions.numbering import dense_number
from workledger.functions.ranking import rank_desc
from workledger.operators import history, identity, standings, teams

D = dt.date(2024, 1, 15)
P_SCHEMA = ("id bigint, email string, listmode int, retire_to bigint, retire_date date, "
            "created date")


def people(spark, rows):
    return spark.createDataFrame(rows, P_SCHEMA)


def test_three_step_blocks_are_not_a_closure(spark):
    before = D - dt.timedelta(days=5)
    p = people(spark, [
        (1, "a@x", 0, 0, None, before),
        (2, "b@x", 10, 1, before, before),
        (3, "c@x", 0, 1, before, before),
        (4, "d@x", 0, 3, before, before),
        (5, "e@x", 0, 1, D + dt.timedelta(days=1), before),
    ])
    entry = identity.block_entry(p)
    got = sorted(r.id for r in identity.propagate_blocks(entry, D).collect())
    assert got == [1, 2, 3]
    later = sorted(r.id for r in identity.propagate_blocks(entry, D + dt.timedelta(days=1)).collect())
    assert later == [1, 2, 3, 5]
    sync = {r.id: r.block_date for r in
            identity.sync_blocked_participants(entry, D + dt.timedelta(days=1), D).collect()}
    assert sync == {1: D, 2: D, 3: D, 5: D + dt.timedelta(days=1)}


def test_credit_follows_one_hop_and_null_dates(spark):
    before = D - dt.timedelta(days=5)
    p = people(spark, [
        (1, "a@x", 0, 0, None, before),
        (2, "b@x", 0, 1, before, before),
        (3, "c@x", 0, 2, before, before),
        (4, "d@x", 0, 1, None, before),
        (5, "e@x", 0, 1, D + dt.timedelta(days=1), before),
    ])
    work = spark.createDataFrame([(24, i, Decimal(1)) for i in (1, 2, 3, 4, 5, 99)],
                                 "project_id int, id bigint, work_units decimal(22,0)")
    entry = identity.block_entry(p)
    got = {r.id: r.credit_id for r in identity.assign_credit(work, p, entry, D).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1, 5: 5, 99: 99}


def test_team_interval_is_inclusive_and_prefers_latest_join(spark):
    tj = spark.createDataFrame([
        (7, 1, D - dt.timedelta(days=30), D),
        (7, 2, D + dt.timedelta(days=1), None),
        (8, 3, D - dt.timedelta(days=9), None),
        (8, 4, D - dt.timedelta(days=2), None),
        (8, 1, D - dt.timedelta(days=2), None),
    ], "participant_id bigint, team_id bigint, join_date date, last_date date")
    rows = spark.createDataFrame([(24, 7, 7, Decimal(1)), (24, 8, 8, Decimal(1))],
                                 "project_id int, id bigint, credit_id bigint, work_units decimal(22,0)")
    on_d = {r.id: r.team_id for r in teams.assign_team(rows, tj, D).collect()}
    nxt = {r.id: r.team_id for r in teams.assign_team(rows, tj, D + dt.timedelta(days=1)).collect()}
    assert on_d == {7: 1, 8: 1}
    assert nxt == {7: 2, 8: 1}


def test_backfill_moves_only_teamless_work(spark):
    hist = spark.createDataFrame([
        (24, D - dt.timedelta(days=3), 10, None, Decimal(10)),
        (24, D - dt.timedelta(days=2), 10, 5, Decimal(5)),
        (24, D - dt.timedelta(days=1), 11, None, Decimal(3)),
    ], "project_id int, date date, id bigint, team_id bigint, work_units decimal(22,0)")
    tj = spark.createDataFrame([(10, 6, D, None)],
                               "participant_id bigint, team_id bigint, join_date date, last_date date")
    p = people(spark, [(10, "a@x", 0, 0, None, D), (11, "b@x", 0, 10, None, D)])
    r = teams.backfill_team(hist, tj, p, D).collect()
    assert len(r) == 1
    assert (r[0].id, r[0].team_id, r[0].work_units) == (10, 6, Decimal(13))
    assert (r[0].first_date, r[0].last_date) == (D - dt.timedelta(days=3), D - dt.timedelta(days=1))


def test_backfill_counts_a_self_retired_joiner_once(spark):
    hist = spark.createDataFrame([(24, D - dt.timedelta(days=3), 10, None, Decimal(10))],
                                 "project_id int, date date, id bigint, team_id bigint, work_units decimal(22,0)")
    tj = spark.createDataFrame([(10, 6, D, None)],
                               "participant_id bigint, team_id bigint, join_date date, last_date date")
    p = people(spark, [(10, "a@x", 0, 10, D, D)])
    assert [r.work_units for r in teams.backfill_team(hist, tj, p, D).collect()] == [Decimal(10)]


def test_newcomers_count_on_their_first_date_only(spark):
    later = D + dt.timedelta(days=1)
    facts = spark.createDataFrame([(8, later, 1), (8, D, 1), (8, later, 2), (24, later, 1), (8, D, 1)],
                                  "project_id int, date date, credit_id bigint")
    got = {tuple(r) for r in standings.newcomers(facts, "credit_id").collect()}
    assert got == {(8, D, 1), (8, later, 1), (24, later, 1)}


def test_merge_retired_folds_into_target(spark):
    p = people(spark, [(1, "a@x", 0, 0, None, D), (2, "b@x", 0, 1, D, D)])
    st = spark.createDataFrame([
        (24, 1, D - dt.timedelta(days=4), D - dt.timedelta(days=1), Decimal(0), Decimal(70)),
        (24, 2, D - dt.timedelta(days=9), D - dt.timedelta(days=2), Decimal(0), Decimal(30)),
    ], "project_id int, id bigint, first_date date, last_date date, "
       "work_today decimal(22,0), work_total decimal(22,0)")
    out = standings.merge_retired(st, p, identity.block_entry(p), D).collect()
    assert len(out) == 1
    assert (out[0].id, out[0].work_total, out[0].first_date) == (1, Decimal(100), D - dt.timedelta(days=9))


@pytest.mark.parametrize("values,ranks", [([9, 7, 7, 1], [1, 2, 2, 4]), ([0, 0, 0], [1, 1, 1])])
def test_competition_rank(spark, values, ranks):
    df = spark.createDataFrame([(24, i, Decimal(v)) for i, v in enumerate(values)],
                               "project_id int, id bigint, work decimal(22,0)")
    got = {r.id: r.rank for r in rank_desc(df, ["project_id"], "work", "rank").collect()}
    assert [got[i] for i in range(len(values))] == ranks


def test_rank_matches_window_rank_on_many_groups(spark):
    import random
    rnd = random.Random(7)
    rows = [(g, i, Decimal(rnd.randint(0, 20))) for g in range(5) for i in range(300)]
    df = spark.createDataFrame(rows, "project_id int, id bigint, work decimal(22,0)")
    got = {(r.project_id, r.id): r.rank for r in
           rank_desc(df, ["project_id"], "work", "rank").collect()}
    for g in range(5):
        vals = [(i, w) for gg, i, w in rows if gg == g]
        for i, w in vals:
            assert got[(g, i)] == 1 + sum(1 for _, w2 in vals if w2 > w)


def test_dense_number_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)][::-1], "k string")
    out = dense_number(keys, ["k"], "n", start=11).collect()
    got = sorted((r.k, r.n) for r in out)
    assert [n for _, n in got] == list(range(11, 511))


def test_standings_fold_step(spark):
    st = spark.createDataFrame([(24, 1, D, D, Decimal(5), Decimal(5))],
                               "project_id int, id bigint, first_date date, last_date date, "
                               "work_today decimal(22,0), work_total decimal(22,0)")
    nxt = D + dt.timedelta(days=1)
    work = spark.createDataFrame([(24, 2, Decimal(4))],
                                 "project_id int, id bigint, work_units decimal(22,0)")
    out = {r.id: r for r in history.advance(st, work, ["project_id", "id"], nxt).collect()}
    assert (out[1].work_today, out[1].work_total, out[1].last_date) == (0, 5, D)
    assert (out[2].first_date, out[2].work_total) == (nxt, 4)


def test_member_counts_need_a_live_membership(spark):
    before = D - dt.timedelta(days=3)
    days = spark.createDataFrame([(8, 1, 4, D), (8, 1, 4, before), (8, 2, 4, before), (8, 3, 4, before),
                                  (8, 5, 4, D + dt.timedelta(days=1))],
                                 "project_id int, credit_id bigint, team_id bigint, date date")
    joins = spark.createDataFrame([(1, 4, before, None), (2, 6, before, D), (2, 4, before, before), (3, 4, before, before),
                                   (5, 4, before, None)],
                                  "participant_id bigint, team_id bigint, join_date date, last_date date")
    got = teams.member_counts(days, joins, D).collect()
    assert [tuple(r) for r in got] == [(8, 4, 2, 1, 1)]  # 3 left every team; 2 is in another one now


def test_blocked_members_take_their_work_off_the_team(spark):
    standing = spark.createDataFrame([(8, 4, D, D, Decimal(50)), (8, 5, D, D, Decimal(9)), (8, 6, D, D, Decimal(7))],
                                     "project_id int, team_id bigint, first_date date, last_date date, "
                                     "work_total decimal(22,0)")
    members = spark.createDataFrame([(8, 1, 4, Decimal(20)), (8, 2, 4, Decimal(30)), (8, 1, 5, Decimal(9))],
                                    "project_id int, id bigint, team_id bigint, work_total decimal(22,0)")
    out = standings.remove_blocked(standing, members, spark.createDataFrame([(1,)], "id bigint"),
                                   spark.createDataFrame([(6,)], "team_id bigint"))
    assert {r.team_id: int(r.work_total) for r in out.collect()} == {4: 30, 5: 0}


def test_newcomers_take_todays_ranks_as_previous(spark):
    ranked = "project_id int, id bigint, first_date date, day_rank int, overall_rank int"
    old = D - dt.timedelta(days=2)
    today = spark.createDataFrame([(8, 1, old, 2, 1), (8, 2, D, 1, 3), (8, 3, old, 3, 2)], ranked)
    yesterday = spark.createDataFrame([(8, 1, old, 1, 2), (8, 2, D, 9, 9)], ranked)
    got = {r.id: (r.day_rank_previous, r.overall_rank_previous)
           for r in standings.previous_ranks(today, yesterday, "id", D).collect()}
    assert got == {1: (1, 2), 2: (1, 3), 3: (3, 2)}
