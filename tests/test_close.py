"""The daily close into kept tables: on the smallest sample against the jobs
that compute single days, and on small hand-worked tables."""

import datetime as dt
import os
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from workledger.operators import audit
from workledger.operators.kept import KeptTables
from workledger.plans import close, credit, history, ingest

START = dt.date(2026, 3, 2)
END = dt.date(2026, 3, 8)
PEOPLE = "id bigint, email string, listmode int, retire_to bigint, retire_date date, created date"
JOINS = "participant_id bigint, team_id bigint, join_date date, last_date date"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def books(spark, tables):
    return close.closed(spark, tables, END)


def test_boards_hold_the_days_visible_work(spark, tables, books):
    visible = credit.credits(spark, tables).visible.filter(F.col("date") == END)
    for board, work in (("people", visible), ("teams", visible.filter("team_visible"))):
        today = books.board(board, END).groupBy("project_id").agg(F.sum("work_today").alias("w")).filter("w > 0")
        assert rows(today) == rows(work.groupBy("project_id").agg(F.sum("work_units").alias("w")))


def test_final_boards_are_keyed_and_ranked(books):
    for name, keys in (("people", ["project_id", "id"]), ("teams", ["project_id", "team_id"])):
        ranked = books.ranked(name, END)
        assert ranked.count() == ranked.select(keys).distinct().count() == books.board(name, END).count() > 0
        best = ranked.groupBy("project_id").agg(F.max("work_total").alias("w"))
        assert rows(ranked.filter("overall_rank = 1").select("project_id", F.col("work_total").alias("w")).distinct()) == rows(best)


def test_kept_history_is_that_of_each_day(spark, tables, books):
    kept = books.kept
    platforms = kept.read("platform_history", END, END).select("project_id", "cpu", "os", "ver", "work_units")
    assert rows(platforms) == rows(ingest.rollup_platforms(spark, tables, END))
    people = close.append_history(spark, tables, END)
    assert rows(kept.read("person_history", END, END).select(people.columns)) == rows(people)
    summary = credit.daily_summary(spark, tables, END)
    assert rows(kept.read("daily_summary", END, END).select(summary.columns)) == rows(summary)
    assert [len(kept.days(t)) for t in ("person_history", "people", "open_people")] == [7, 5, 0]


def test_team_history_adds_up_to_members(spark, tables, books):
    for day in (START + close.ONE_DAY, END):
        members = history.update_members_ranked(spark, tables, day).groupBy("project_id").agg(F.sum("work_total").alias("w"))
        measured = books.kept.read("measures", day, day).select("project_id", F.col("team_history_so_far").alias("w"))
        assert rows(measured.filter("w > 0")) == rows(members)


def test_a_broken_off_close_ends_the_same(spark, tables, books):
    resumed = close.resume_close(spark, tables, END, broken=START + 3 * close.ONE_DAY)
    for name in ("person_history", "platform_history", "daily_summary"):
        held = books.kept.read(name).groupBy(F.lit(name), "project_id", "date").agg(F.count(F.lit(1)), F.sum("work_units"))
        assert sorted(map(tuple, resumed.filter(F.col("table_name") == name).collect())) == sorted(map(tuple, held.collect()))


def test_rolling_back_restores_the_day_and_refuses_others(spark, tables):
    keep = END - 2 * close.ONE_DAY
    assert rows(close.roll_back(spark, tables, END, keep)) == rows(credit.update_participants(spark, tables, keep).select(close.PERSON))
    assert rows(close.rerun_after_rollback(spark, tables, END, keep)) == rows(credit.update_participants(spark, tables, END).select(close.PERSON))
    for missing in (END - 5 * close.ONE_DAY, END + close.ONE_DAY):
        with pytest.raises(ValueError, match="no snapshot"):
            close.roll_back(spark, tables, END, missing)


def small(spark, people, joins, work, kind=close.DailyClose, **tables):
    """A close over made-up tables; ``work`` has project, day, account and work."""
    t = SimpleNamespace(
        participants=spark.createDataFrame(people, PEOPLE), team_joins=spark.createDataFrame(joins, JOINS),
        teams=spark.createDataFrame([(5, "e", 0), (6, "f", 0)], "team_id bigint, name string, listmode int"),
        projects=spark.createDataFrame([(8, "O"), (9, "C")], "project_id int, status string"))
    books = kind(spark, t, close.work_path(spark, "books"), start=START)
    done = spark.createDataFrame(work, "project_id int, date date, id bigint, work_units decimal(22,0)")
    platforms = done.groupBy("project_id", "date", F.lit(1).alias("cpu"), F.lit(1).alias("os"), F.lit(1).alias("ver")).agg(
        F.sum("work_units").alias("work_units"))
    logs = done.select("project_id", "date", F.lit("f").alias("file_name"), "work_units")
    days = [START + i * close.ONE_DAY for i in range(3)]
    books.open(days, done, platforms, logs)
    books.run(days[-1])
    return books


def test_work_moves_once_when_alias_and_target_join_on_different_days(spark):
    first, second, third = (START + i * close.ONE_DAY for i in range(3))
    books = small(
        spark, [(1, "a@x", 0, 0, None, first), (2, "b@x", 0, 1, second, first)],
        [(2, 5, second, None), (1, 6, third, None)],
        [(8, first, 2, Decimal(10)), (8, first, 1, Decimal(3)), (8, third, 1, Decimal(4))])
    assert {r.team_id: int(r.work_total) for r in books.board("teams", third).collect()} == {5: 10, 6: 7}
    assert {(r.id, r.team_id): int(r.work_total) for r in books.board("members", third).collect()} == {(1, 5): 10, (1, 6): 7}
    assert {r.id: int(r.work_total) for r in books.board("people", third).collect()} == {1: 17}
    assert audit.checks(books.kept.read("measures")).filter("NOT ok").count() == 0


@pytest.mark.parametrize("table, failing", [
    ("person_history", {1, 4, 5, 8}), ("platform_history", {3, 5}), ("daily_summary", {4, 6}),
    ("people", {8, 9}), ("members", {10, 12}), ("teams", {11, 13})])
def test_damage_to_one_table_fails_its_checks_alone(spark, table, failing):
    """Work of the second day is doubled, on purpose, as it is stored in
    ``table``. Summary and standings are made from the stored person history,
    so they agree with it even then."""
    second, third = START + close.ONE_DAY, START + 2 * close.ONE_DAY

    class Damaging(KeptTables):
        def _spoil(self, name, rows):
            if name != table:
                return rows
            return rows.withColumns({c: F.when(F.col("date") == second, F.col(c) * 2).otherwise(F.col(c)).cast("decimal(22,0)")
                                     for c in rows.columns if c.startswith("work")})

        def write_day(self, name, day, rows):
            return super().write_day(name, day, self._spoil(name, rows.withColumn("date", F.lit(day))))

        def write_days(self, name, rows, days):
            return super().write_days(name, self._spoil(name, rows), days)

    class Damaged(close.DailyClose):
        def __init__(self, spark, tables, root, **more):
            super().__init__(spark, tables, root, **more)
            self.kept = Damaging(spark, root, close.KEPT)

    books = small(spark, [(1, "a@x", 0, 0, None, START)], [(1, 5, START, None)],
                  [(8, START + i * close.ONE_DAY, 1, Decimal(4)) for i in range(3)], Damaged)
    found = audit.checks(books.kept.read("measures")).filter("NOT ok").collect()
    assert {r.check for r in found if r.date == second} == failing
    assert {r.date for r in found} <= {second, third}
    assert books.kept.read("people", second, second).count() == 0 < books.board("people", second).count()
    assert books.kept.read("people", START, START).count() == 1


def test_unseen_parts_change_nothing_and_all_change_at_once(spark, scratch):
    schema = {"a": "project_id int, date date", "b": "project_id int, date date"}
    one = spark.createDataFrame([(8,), (9,)], "project_id int")
    kept = KeptTables(spark, scratch, schema)
    first = [kept.write_day(t, START, one) for t in "ab"]
    assert KeptTables(spark, scratch, schema).read("a").count() == 0
    kept.switch(first)
    kept.write_day("a", START, one.limit(0))
    again = KeptTables(spark, scratch, schema)
    assert [again.read(t).count() for t in "ab"] == [2, 2]
    assert again.read("a").columns == ["project_id", "date"]
    kept.switch(kept.write_days("a", one.withColumn("date", F.lit(END)), [END, START]).values(), drop=lambda p: p.table == "b")
    again = KeptTables(spark, scratch, schema)
    assert [again.read("a", START, START).count(), again.read("a").count(), again.read("b").count()] == [0, 2, 0]
    kept.switch([], drop=lambda p: True)
    assert KeptTables(spark, scratch, schema).parts == ()
