"""The thirteen equalities between the tables that a daily close keeps.

Sums over all history are kept as changes by day and added up over time, so
that every day is audited from one pass over the history. A row of history
counts for a team from its own day, or from the day a team join claimed it,
and stops counting when its account is merged into a blocked one; each of
these is a dated change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import identity, standings, summaries, teams

NEVER = dt.date(9999, 12, 31)
DAMAGE = (1, 2, 3, 4, 5, 6, 8, 12, 13)
"""Checks that fail only if a table is damaged. Unusual merges, such as one
into an account that is blocked later, can fail the others."""

TODAY = ("open_people", "history", "open_platforms", "platforms", "summary", "by_credit", "by_raw", "team_work",
         "participants")
SO_FAR = ("history", "platforms", "summary", "blocked", "team_history")
BOARDS = ("people", "members", "teams")
MEASURES = (*TODAY, *(f"{m}_so_far" for m in SO_FAR), *(f"{b}_{w}" for b in BOARDS for w in ("today", "total")))
"""What is measured for each project and day: work that the day has in the
open-day tables, histories and summary, or that blocks hide by credited and by
raw account; team work and active participants; sums over all history; and the
standings' sums."""


def hidden_from(participants: DataFrame, entry: DataFrame) -> DataFrame:
    """``id, hidden``: the first day on which the account credited with the
    work of ``id`` is blocked. Accounts that stay visible are left out."""
    merged = participants.filter(F.col("retire_to") >= 1).select(
        "id", F.col("retire_to").alias("_to"), F.coalesce("retire_date", F.lit(identity.ALWAYS)).alias("_since"))
    through = (merged.join(entry.withColumnRenamed("id", "_to"), "_to")
               .select("id", F.greatest("_since", "entered").alias("entered")))
    return entry.select("id", "entered").unionByName(through).groupBy("id").agg(F.min("entered").alias("hidden"))


def day_sums(open_people: DataFrame, open_platforms: DataFrame, history: DataFrame, platforms: DataFrame,
             summary: DataFrame, participants: DataFrame, team_joins: DataFrame, named: DataFrame,
             projects: DataFrame, entry: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per open project and day, the measures in ``TODAY`` and what those in
    ``SO_FAR`` add up to by then."""
    def part(rows: DataFrame, measure: str, amount: str = "work_units", date: str = "date") -> DataFrame:
        return rows.select("project_id", F.col(date).alias("date"), F.lit(measure).alias("measure"),
                           F.col(amount).alias("amount"))

    blocked = summaries.blocked_work(history, entry, start, end)
    visible = standings.visible_facts(history, entry, named).filter("team_visible")
    hidden = F.coalesce("hidden", F.lit(NEVER))
    past = (teams.claim_teamless(history, team_joins, participants, end)
            .join(hidden_from(participants, entry), "id", "left")
            .join(identity.blocked_teams(named).withColumn("_barred", F.lit(True)), "team_id", "left")
            .withColumns({"stops": F.greatest("date", hidden), "counts": F.coalesce("claimed_on", "date")}))
    for_team = past.filter((F.col("team_id") >= 1) & F.col("_barred").isNull() & (F.col("counts") < hidden))
    parts = [part(open_people, "open_people"), part(open_platforms, "open_platforms"), part(history, "history"),
             part(platforms, "platforms"), part(summary, "summary"), part(blocked, "by_credit", "by_credit"),
             part(blocked, "by_raw", "by_raw"), part(visible, "team_work"),
             part(summary, "participants", "participants"),
             part(past, "blocked", date="stops"), part(for_team, "team_history", date="counts"),
             part(for_team.withColumn("work_units", -F.col("work_units")), "team_history", date="stops")]
    amounts = parts[0]
    for more in parts[1:]:
        amounts = amounts.unionByName(more)
    measures = dict.fromkeys(TODAY + SO_FAR)
    wide = amounts.groupBy("project_id", "date").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("amount"))).alias(m) for m in measures])
    slots = (projects.filter(F.col("status") == "O")
             .select("project_id", F.explode(F.sequence(C.lit_date(start), C.lit_date(end))).alias("date")))
    by_day = Window.partitionBy("project_id").orderBy("date")  # one row for each day
    filled = slots.join(wide, ["project_id", "date"], "left").fillna(0, list(measures))
    return filled.select("project_id", "date", *[C.work(F.col(m)).alias(m) for m in TODAY],
                         *[C.work(F.sum(m).over(by_day)).alias(f"{m}_so_far") for m in SO_FAR])


def measures(sums: DataFrame, boards: dict[str, DataFrame]) -> DataFrame:
    """``project_id, date`` and all ``MEASURES``, from one day's ``day_sums``
    and standings."""
    for name in BOARDS:
        sums = sums.join(boards[name].groupBy("project_id").agg(
            F.sum("work_today").alias(f"{name}_today"), F.sum("work_total").alias(f"{name}_total")), "project_id", "left")
    return sums.select("project_id", "date", *[C.work(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURES])


def checks(measured: DataFrame) -> DataFrame:
    """``project_id, date, check, lhs, rhs, ok``: the thirteen checks."""
    m = {name: F.col(name) for name in MEASURES}
    sides = [
        (m["open_people"], m["history"]), (m["open_people"], m["open_platforms"]),
        (m["open_people"], m["platforms"]), (m["open_people"], m["summary"]),
        (m["history_so_far"], m["platforms_so_far"]), (m["history_so_far"], m["summary_so_far"]),
        (m["by_credit"], m["by_raw"]),
        (m["open_people"], m["by_credit"] + m["people_today"]),
        (m["history_so_far"], m["blocked_so_far"] + m["people_total"]),
        (m["team_history_so_far"], m["members_total"]), (m["team_history_so_far"], m["teams_total"]),
        (m["team_work"], m["members_today"]), (m["team_work"], m["teams_today"])]
    rows = F.array(*[F.struct(F.lit(n).alias("check"), C.work(lhs).alias("lhs"), C.work(rhs).alias("rhs"))
                     for n, (lhs, rhs) in enumerate(sides, 1)])
    return measured.select("project_id", "date", F.inline(rows)).withColumn("ok", F.col("lhs") == F.col("rhs"))
