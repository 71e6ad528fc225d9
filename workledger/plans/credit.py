"""The credited history and the standings entry points built on it.

``Credits`` holds every day of the span at once; an address without an account
has one id on all of them. ``day_chain`` is one day of it, credited on its own.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import identity, ingest, standings, summaries, teams
from workledger.plans import defaults
from workledger.plans.context import Ledger
from workledger.session import work_path


def _prev(day) -> dt.date:
    return C.as_date(day) - dt.timedelta(days=1)


class Credits:
    """Lazily built span history for one folder of tables. With ``stored``,
    the log lines are parsed once and kept, for jobs that sum them both by
    person and by platform."""

    def __init__(self, lg: Ledger, start=defaults.SPAN_START, stored: bool = False):
        self.lg = lg
        self.stored = stored
        self.t = lg.t
        self.start = C.as_date(start)

    @cached_property
    def entry(self) -> DataFrame:
        return identity.block_entry(self.t.participants)

    @cached_property
    def day_work(self) -> DataFrame:
        """Per project, day and participant id: the day's work."""
        files = self.t.log_files.filter(F.col("log_date") >= C.lit_date(self.start))
        rows = self.lg.file_work if self.stored else self.lg.sanitized
        totals = ingest.ingest_totals(rows, files, self.t.projects,
                                      self.t.participants)
        return (totals.groupBy("project_id", F.col("log_date").alias("date"), "id")
                .agg(C.work(F.sum("work_units")).alias("work_units")))

    @cached_property
    def history(self) -> DataFrame:
        """Credited history: raw id, credited id and team per project and day."""
        credited = identity.assign_credit(self.day_work, self.t.participants, self.entry)
        h = teams.assign_team(credited, self.t.team_joins)
        h = h.select("project_id", "date", "id", "credit_id", "team_id", "work_units")
        # The fact table every standings job reads: written once to the
        # shared checkpoint folder rather than recomputed from the lines.
        return h.checkpoint(eager=True)

    @cached_property
    def visible(self) -> DataFrame:
        return standings.visible_facts(self.history, self.entry, self.t.teams)

    @cached_property
    def platform_days(self) -> DataFrame:
        rows = self.lg.file_work if self.stored else self.lg.clamped
        p = ingest.day_platform_totals(rows, self.t.log_files, self.t.projects)
        return p.filter(F.col("log_date") >= C.lit_date(self.start))

    def persons(self, day) -> DataFrame:
        return standings.update_participants(self.visible, day)

    def teams(self, day) -> DataFrame:
        return standings.update_teams(self.visible, day)

    def members(self, through) -> DataFrame:
        return standings.member_totals(self.visible, through)


def day_accumulated(lg: Ledger, day) -> DataFrame:
    """The open-day person table of ``D`` after all its files. Its new ids
    are those of the span if ``lg`` reads the span's files up to ``D``."""
    return ingest.accumulate_day(Credits(lg).day_work, day)


def credit_day(lg: Ledger, acc: DataFrame, day) -> DataFrame:
    """An open-day person table credited and stamped with teams."""
    t = lg.t
    credited = identity.assign_credit(acc.drop("credit_id", "team_id"), t.participants,
                                      identity.block_entry(t.participants), day)
    return teams.assign_team(credited, t.team_joins, day)


def day_chain(lg: Ledger, day) -> DataFrame:
    """Day ``D`` as the hourly ingest leaves it, credited and with teams:
    ``project_id, id, credit_id, team_id, work_units``."""
    return credit_day(lg, day_accumulated(lg, day), day)


# -------------------------------------------------------------- entry points

def _through(spark: SparkSession, tables_dir: str, day) -> Ledger:
    return Ledger(spark, tables_dir, day=day, since=defaults.SPAN_START)


def accumulate_day(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    return day_accumulated(_through(spark, tables_dir, day), day)


def credits(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END, stored: bool = False) -> Credits:
    """The credited history to ``day``. Later files can't change it, so they
    are not read."""
    through = _through(spark, tables_dir, day) if C.as_date(day) < defaults.SPAN_END else Ledger(spark, tables_dir)
    return Credits(through, stored=stored)


def propagate_blocks(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return identity.propagate_blocks(c.entry, day)


def sync_blocked_participants(spark: SparkSession, tables_dir: str,
                              day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return identity.sync_blocked_participants(c.entry, day, c.start)


def sync_blocked_teams(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return identity.sync_blocked_teams(c.t.teams, day, c.start)


def assign_credit(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    chain = day_chain(_through(spark, tables_dir, day), day)
    return chain.select("project_id", "id", "credit_id", "work_units")


def assign_team(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    chain = day_chain(_through(spark, tables_dir, day), day)
    return chain.select("project_id", "id", "credit_id", "team_id", "work_units")


def visible_work(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    lg = _through(spark, tables_dir, day)
    rows = day_chain(lg, day).withColumn("date", C.lit_date(day))
    v = standings.visible_facts(rows, identity.block_entry(lg.t.participants), lg.t.teams)
    return standings.visible_work(v, day)


def identity_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.identity_lookup(Ledger(spark, tables_dir).t.participants)


def apply_identity_changes(spark: SparkSession, tables_dir: str, day=defaults.DAY,
                           out_dir: str | None = None) -> DataFrame:
    """The accounts created or retired on ``day``, once the identity lookup
    stored in ``out_dir`` (a new folder of the shared checkpoint storage if not
    given) is brought up to date with them."""
    changes = identity.apply_identity_changes(Ledger(spark, tables_dir).t.participants, day)
    identity.update_lookup(changes, out_dir or work_path(spark, "lookup"))
    return changes


def backfill_team(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return teams.backfill_team(c.history, c.t.team_joins, c.t.participants, day)


def update_participants(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    return credits(spark, tables_dir, day).persons(day)


def update_teams(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    return credits(spark, tables_dir, day).teams(day)


def merge_retired(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return standings.merge_retired(c.persons(_prev(day)), c.t.participants, c.entry, day)


def merge_retired_members(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return standings.merge_retired_members(c.members(_prev(day)), c.t.participants, c.entry,
                                           day)


def remove_blocked(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    blocked = identity.sync_blocked_participants(c.entry, day, c.start)
    bteams = identity.sync_blocked_teams(c.t.teams, day, c.start)
    return standings.remove_blocked(c.teams(_prev(day)), c.members(_prev(day)), blocked, bteams)


def apply_backfill(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    moved = teams.backfill_team(c.history, c.t.team_joins, c.t.participants, day)
    moved = moved.join(identity.propagate_blocks(c.entry, day), "id", "left_anti")
    return standings.apply_backfill(c.teams(_prev(day)), moved)


def _ranked_people(c: Credits, day) -> DataFrame:
    return standings.rank_standings(c.persons(day))


def _ranked_teams(c: Credits, day) -> DataFrame:
    return standings.rank_standings(c.teams(day))


def rank_participants(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    r = _ranked_people(credits(spark, tables_dir, day), day)
    return r.select("project_id", "id", "work_today", "work_total", "day_rank", "overall_rank")


def rank_teams(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    r = _ranked_teams(credits(spark, tables_dir, day), day)
    return r.select("project_id", "team_id", "work_today", "work_total", "day_rank",
                    "overall_rank")


def previous_ranks(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return standings.previous_ranks(_ranked_people(c, day), _ranked_people(c, _prev(day)),
                                    "id", day)


def daily_leaders(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return standings.daily_leaders(_ranked_people(c, day), _ranked_teams(c, day))


def member_counts(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    days = c.visible.filter("team_visible").select("project_id", "credit_id", "team_id", "date")
    return teams.member_counts(days, c.t.team_joins, day)


def top_participants(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K,
                     day=defaults.SPAN_END) -> DataFrame:
    c = credits(spark, tables_dir, day)
    top = standings.top_k(_ranked_people(c, day), k)
    emails = c.t.participants.select("id", "email")
    return top.join(emails, "id", "left").select(
        "project_id", "id", "email", "work_total", "overall_rank")


def top_teams(spark: SparkSession, tables_dir: str, k: int = defaults.TOP_K,
              day=defaults.SPAN_END) -> DataFrame:
    c = credits(spark, tables_dir, day)
    top = standings.top_k(_ranked_teams(c, day), k)
    names = c.t.teams.select("team_id", "name")
    return top.join(names, "team_id", "left").select(
        "project_id", "team_id", "name", "work_total", "overall_rank")


def platform_summary(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    c = credits(spark, tables_dir, day)
    return summaries.platform_summary(c.platform_days, day)


def daily_summary_series(spark: SparkSession, tables_dir: str, start=defaults.SPAN_START,
                         end=defaults.SPAN_END) -> DataFrame:
    c = credits(spark, tables_dir)
    return summaries.daily_summary_series(c.history, c.visible, c.t.projects, start, end)


def daily_summary(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    c = credits(spark, tables_dir, day)
    d = C.as_date(day)
    s = summaries.daily_summary_series(c.history.filter(F.col("date") == C.lit_date(d)),
                                       c.visible, c.t.projects, d, d)
    return s


def blocked_work(spark: SparkSession, tables_dir: str, start=defaults.SPAN_START,
                 end=defaults.SPAN_END) -> DataFrame:
    c = credits(spark, tables_dir)
    return summaries.blocked_work(c.history, c.entry, start, end)


# Reference SQL (DuckDB, tables registered as views under their names).

PROPAGATE_BLOCKS_SQL = r"""
WITH e AS (
  SELECT id AS src, retire_to AS dst FROM participants
  WHERE retire_to >= 1 AND retire_date IS NOT NULL AND retire_date <= DATE '2026-03-15'),
s0 AS (SELECT id FROM participants WHERE listmode >= 10),
s1 AS (SELECT id FROM s0 UNION SELECT src FROM e WHERE dst IN (SELECT id FROM s0)),
s2 AS (SELECT id FROM s1 UNION SELECT dst FROM e WHERE src IN (SELECT id FROM s1)),
s3 AS (SELECT id FROM s2 UNION SELECT src FROM e WHERE dst IN (SELECT id FROM s2))
SELECT id FROM s3
"""

IDENTITY_LOOKUP_SQL = r"""
SELECT id, lower(email) AS email,
       CASE WHEN retire_to IS NOT NULL AND retire_to <> 0 THEN retire_to ELSE id END AS stats_id,
       retire_date, created
FROM participants
"""

APPLY_IDENTITY_CHANGES_SQL = r"""
SELECT id, 'created' AS change,
       CASE WHEN retire_to IS NOT NULL AND retire_to <> 0 THEN retire_to ELSE id END AS stats_id,
       CAST(NULL AS BIGINT) AS old_stats_id
FROM participants WHERE created = DATE '2026-03-15'
UNION ALL
SELECT id, 'retired', retire_to, id FROM participants
WHERE retire_date = DATE '2026-03-15' AND retire_to >= 1
"""

SYNC_BLOCKED_TEAMS_SQL = r"""
SELECT team_id, DATE '2026-03-02' AS block_date FROM teams WHERE listmode >= 10
"""
