"""Confirmations over time against a recount of every single day."""

import datetime as dt
import random

from workledger.operators import verify

START = dt.date(2026, 3, 2)
DAYS = 12


def recount(returns, people, last):
    days = {}
    for n in range((last - START).days + 1):
        d = START + dt.timedelta(days=n)
        seen = {}
        for stub, answer, account, version, date in returns:
            if date <= d:
                to, when = people.get(account, (0, None))
                person = to if to and to >= 1 and (when is None or when <= d) else account
                persons, top = seen.setdefault((stub, answer), (set(), []))
                persons.add(person)
                top.append(version)
        for key, (persons, top) in seen.items():
            days.setdefault(key, []).append((d, len(persons) >= 2 and max(top) >= 8014, len(persons), max(top)))
    found = set()
    for key, states in days.items():
        good = [d for d, ok, _, _ in states if ok]
        if good:
            found.add((*key, 25, good[0], good[-1], states[-1][1], *states[-1][2:]))
    return found


def test_merges_undo_and_returns_restore_confirmations(spark):
    pick = random.Random(11)
    people = {i: (pick.choice([0, 0, None, i, pick.randint(1, 8)]), pick.choice([None, START - dt.timedelta(days=3)] + [
        START + dt.timedelta(days=n) for n in range(DAYS)])) for i in range(1, 9)}
    returns = [(pick.randint(1, 150), 1, pick.randint(1, 9), pick.choice([8010, 8014, 8020]),
                START + dt.timedelta(days=pick.randrange(DAYS))) for _ in range(500)]
    table = spark.createDataFrame(returns, "stub_id bigint, nodecount bigint, id bigint, version int, date date")
    accounts = spark.createDataFrame([(i, *p) for i, p in people.items()], "id bigint, retire_to bigint, retire_date date")
    catalog = spark.createDataFrame([(i, 25) for i in range(1, 151)], "stub_id bigint, project_id int")
    for last in (START + dt.timedelta(days=DAYS - 1), START + dt.timedelta(days=5)):
        expected = recount(returns, people, last)
        got = [tuple(r) for r in verify.confirmation_history(table, accounts, catalog, last).collect()]
        assert len(got) == len(expected) and set(got) == expected
        assert any(not row[5] for row in expected)


def test_a_merge_undoes_and_a_third_person_restores(spark):
    day = [START + dt.timedelta(days=n) for n in range(6)]
    rows = [(1, 7, 1, 8014, day[0]), (1, 7, 2, 8010, day[1]), (1, 7, 3, 8010, day[4])]
    table = spark.createDataFrame(rows, "stub_id bigint, nodecount bigint, id bigint, version int, date date")
    accounts = spark.createDataFrame([(2, 1, day[3])], "id bigint, retire_to bigint, retire_date date")
    catalog = spark.createDataFrame([(1, 24)], "stub_id bigint, project_id int")
    got = [verify.confirmation_history(table, accounts, catalog, day[n]).collect() for n in (2, 3, 5)]
    assert [tuple(r[0])[3:6] for r in got] == [(day[1], day[2], True), (day[1], day[2], False), (day[1], day[5], True)]
