"""Leaderboards: visible work, standings folds, retire merges, blocks, ranks.

The credited history (``project_id, date, id, credit_id, team_id,
work_units``; one row per project, day and raw account) is the fact table.
Standings through a day are one grouped fold over it, so a single job serves
any day and no state is carried between days. The operators that only make
sense as a step from one day to the next (merges, block removal, backfill)
take yesterday's standings and today's changes and return today's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.functions.ranking import rank_desc
from workledger.operators import identity
from workledger.session import materialize


def visible_facts(history: DataFrame, entry: DataFrame, teams: DataFrame) -> DataFrame:
    """History rows whose credited account is not blocked on the row's day,
    with ``team_visible`` (a real, unblocked team)."""
    e = entry.select(F.col("id").alias("credit_id"), F.col("entered").alias("_entered"))
    bt = identity.blocked_teams(teams).withColumn("_team_blocked", F.lit(True))
    rows = (history.join(e, "credit_id", "left")
            .filter(F.col("_entered").isNull() | (F.col("_entered") > F.col("date")))
            .join(bt, "team_id", "left"))
    visible_team = (F.col("team_id") >= 1) & F.col("_team_blocked").isNull()
    return rows.select("project_id", "date", "id", "credit_id", "team_id", "work_units",
                       F.coalesce(visible_team, F.lit(False)).alias("team_visible"))


def visible_work(visible: DataFrame, day) -> DataFrame:
    """One day's visible work per project, credited account and team."""
    return (visible.filter(F.col("date") == C.lit_date(day))
            .groupBy("project_id", "credit_id", "team_id")
            .agg(F.first("team_visible").alias("team_visible"),
                 C.work(F.sum("work_units")).alias("work_units")))


def fold(rows: DataFrame, keys: list[str], day) -> DataFrame:
    """Standings through ``day`` of whoever ``keys`` name, from dated work."""
    d = C.lit_date(day)
    return rows.filter(F.col("date") <= d).groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        C.work(F.coalesce(F.sum(F.when(F.col("date") == d, F.col("work_units"))),
                          F.lit(0))).alias("work_today"),
        C.work(F.sum("work_units")).alias("work_total"))


def update_participants(visible: DataFrame, day) -> DataFrame:
    """Person standings through ``day``: first and last active day, today's
    work (0 when idle) and the total, per project and credited account."""
    rows = visible.withColumnRenamed("id", "_raw").withColumnRenamed("credit_id", "id")
    return fold(rows, ["project_id", "id"], day)


def update_teams(visible: DataFrame, day) -> DataFrame:
    """Team standings through ``day`` from visible team work."""
    return fold(visible.filter("team_visible"), ["project_id", "team_id"], day)


def member_totals(visible: DataFrame, through) -> DataFrame:
    """Per project, member and team: dates and total of visible team work."""
    rows = (visible.filter(F.col("team_visible") & (F.col("date") <= C.lit_date(through)))
            .groupBy("project_id", F.col("credit_id").alias("id"), "team_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 C.work(F.sum("work_units")).alias("work_total")))
    return rows


def credited_as_of(history: DataFrame, participants: DataFrame, entry: DataFrame,
                   day) -> DataFrame:
    """History through ``day`` under the accounts credited on ``day``: work
    done before a merge belongs to the target. Blocked accounts drop out.
    ``id`` becomes the credited account."""
    rows = history.filter(F.col("date") <= C.lit_date(day)).drop("credit_id")
    credited = (identity.assign_credit(rows, participants, entry, day)
                .drop("id").withColumnRenamed("credit_id", "id"))
    return credited.join(identity.propagate_blocks(entry, day), "id", "left_anti")


def boards(credited: DataFrame, teams: DataFrame, day) -> dict[str, DataFrame]:
    """Person, member and team standings from ``credited_as_of`` rows;
    people are ranked in their project, members in their team."""
    team_rows = (credited.filter(F.col("team_id") >= 1)
                 .join(identity.blocked_teams(teams), "team_id", "left_anti"))
    members = fold(team_rows, ["project_id", "team_id", "id"], day)
    return {"people": rank_standings(fold(credited, ["project_id", "id"], day)),
            "members": rank_standings(members, ["project_id", "team_id"]),
            "teams": rank_standings(fold(team_rows, ["project_id", "team_id"], day))}


def _retiring(participants: DataFrame, entry: DataFrame, day) -> DataFrame:
    """Accounts retiring on ``day`` into a real account, with whether they
    are blocked that day (blocked ones vanish instead of merging)."""
    d = C.lit_date(day)
    r = participants.filter((F.col("retire_date") == d) & (F.col("retire_to") >= 1)) \
        .select("id", F.col("retire_to").alias("_target"))
    blocked = identity.propagate_blocks(entry, day).withColumn("_blocked", F.lit(True))
    return r.join(blocked, "id", "left").select(
        "id", "_target", F.coalesce("_blocked", F.lit(False)).alias("_blocked"))


def newcomers(facts: DataFrame, who: str) -> DataFrame:
    """``project_id, date, n``: how many ``who`` have their first day then."""
    return (facts.groupBy("project_id", who).agg(F.min("date").alias("date"))
            .groupBy("project_id", "date").agg(F.count(F.lit(1)).alias("n")))


def merge_retired(standings: DataFrame, participants: DataFrame, entry: DataFrame,
                  day) -> DataFrame:
    """Fold accounts retired on ``day`` into their targets: totals and
    today's work add, first date least, last date greatest. Blocked retirees
    are dropped; a missing target row is created."""
    s = (standings.join(_retiring(participants, entry, day), "id", "left")
         .filter(~F.coalesce(F.col("_blocked"), F.lit(False)))
         .withColumn("id", F.coalesce("_target", "id")))
    return s.groupBy("project_id", "id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        C.work(F.sum("work_today")).alias("work_today"),
        C.work(F.sum("work_total")).alias("work_total"))


def merge_retired_members(members: DataFrame, participants: DataFrame, entry: DataFrame,
                          day) -> DataFrame:
    """As ``merge_retired`` within each team, so work stays with the team
    that earned it."""
    s = (members.join(_retiring(participants, entry, day), "id", "left")
         .filter(~F.coalesce(F.col("_blocked"), F.lit(False)))
         .withColumn("id", F.coalesce("_target", "id")))
    return s.groupBy("project_id", "id", "team_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        C.work(F.sum("work_total")).alias("work_total"))


def remove_blocked(team_standings: DataFrame, members: DataFrame, blocked_ids: DataFrame,
                   blocked_team_ids: DataFrame) -> DataFrame:
    """Drop blocked teams and subtract blocked members' totals from the
    others; team dates stay. Unblocking restores nothing."""
    lost = (members.join(blocked_ids.select("id"), "id", "left_semi")
            .groupBy("project_id", "team_id").agg(F.sum("work_total").alias("_lost")))
    t = (team_standings.join(blocked_team_ids.select("team_id"), "team_id", "left_anti")
         .join(lost, ["project_id", "team_id"], "left"))
    return t.select("project_id", "team_id", "first_date", "last_date",
                    C.work(F.col("work_total") - F.coalesce(F.col("_lost"), F.lit(0)))
                    .alias("work_total"))


def drop_blocked_people(standings: DataFrame, blocked_ids: DataFrame) -> DataFrame:
    """Person or member standings without blocked people."""
    return standings.join(blocked_ids.select("id"), "id", "left_anti")


def apply_backfill(team_standings: DataFrame, moved: DataFrame) -> DataFrame:
    """Add moved work to team totals, widen their date ranges and count the
    people moving work in; teams first reached this way get a row."""
    m = moved.groupBy("project_id", "team_id").agg(
        C.work(F.sum("work_units")).alias("_moved"),
        F.min("first_date").alias("_mfirst"), F.max("last_date").alias("_mlast"),
        F.countDistinct("id").alias("moved_members"))
    t = team_standings.select("project_id", "team_id", "first_date", "last_date", "work_total")
    j = t.join(m, ["project_id", "team_id"], "full_outer")
    return j.select(
        "project_id", "team_id",
        F.least("first_date", "_mfirst").alias("first_date"),
        F.greatest("last_date", "_mlast").alias("last_date"),
        C.work(F.coalesce(F.col("work_total"), F.lit(0))
               + F.coalesce(F.col("_moved"), F.lit(0))).alias("work_total"),
        F.coalesce(F.col("moved_members"), F.lit(0)).cast("bigint").alias("moved_members"))


def apply_backfill_members(members: DataFrame, moved: DataFrame) -> DataFrame:
    """Add moved work to member standings, creating missing members."""
    m = moved.select("project_id", "id", "team_id",
                     F.col("work_units").alias("_moved"),
                     F.col("first_date").alias("_mfirst"), F.col("last_date").alias("_mlast"))
    j = members.join(m, ["project_id", "id", "team_id"], "full_outer")
    return j.select(
        "project_id", "id", "team_id",
        F.least("first_date", "_mfirst").alias("first_date"),
        F.greatest("last_date", "_mlast").alias("last_date"),
        C.work(F.coalesce(F.col("work_total"), F.lit(0))
               + F.coalesce(F.col("_moved"), F.lit(0))).alias("work_total"))


def rank_standings(standings: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Day and overall competition ranks per project, or per group of the
    columns ``within`` (ties share a rank; idle rows tie for the last day
    rank)."""
    group = within or ["project_id"]
    standings = materialize(standings, "standings")  # each rank reads them twice
    r = rank_desc(standings, group, "work_today", "day_rank")
    return rank_desc(r, group, "work_total", "overall_rank")


def previous_ranks(today: DataFrame, yesterday: DataFrame, key: str, day) -> DataFrame:
    """Today's ranks with yesterday's beside them; newcomers (first active
    today, or absent yesterday) take today's ranks as previous."""
    y = yesterday.select("project_id", key, F.col("day_rank").alias("_pd"),
                         F.col("overall_rank").alias("_po"))
    j = today.join(y, ["project_id", key], "left")
    new = (F.col("first_date") == C.lit_date(day)) | F.col("_pd").isNull()
    return j.select(
        "project_id", key, "day_rank", "overall_rank",
        F.when(new, F.col("day_rank")).otherwise(F.col("_pd")).alias("day_rank_previous"),
        F.when(new, F.col("overall_rank")).otherwise(F.col("_po")).alias("overall_rank_previous"))


def _leaders(ranked: DataFrame, key: str, prefix: str) -> DataFrame:
    top_all = F.col("overall_rank") == 1
    top_day = F.col("day_rank") == 1
    return ranked.groupBy("project_id").agg(
        F.min(F.when(top_all, F.col(key))).alias(f"top_{prefix}_overall_id"),
        F.min(F.when(top_all, F.col("work_total"))).alias(f"top_{prefix}_overall_work"),
        F.min(F.when(top_day, F.col(key))).alias(f"top_{prefix}_day_id"),
        F.min(F.when(top_day, F.col("work_total"))).alias(f"top_{prefix}_day_work"))


def daily_leaders(people: DataFrame, teams: DataFrame) -> DataFrame:
    """Per project: least id and least lifetime total among rank-1 people
    and teams, overall and for the day. On ties, id and work may come from
    different rows; the day leader's work is still their lifetime total."""
    return _leaders(people, "id", "person").join(
        _leaders(teams, "team_id", "team"), "project_id", "full_outer")


def top_k(ranked: DataFrame, k: int) -> DataFrame:
    """Rows ranked ``k`` or better overall; ties at the cut are all kept."""
    return ranked.filter(F.col("overall_rank") <= k)
