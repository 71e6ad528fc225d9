"""Team membership: interval joins, backfill of teamless work, member counts.

Membership is a set of intervals per participant (``join_date`` to
``last_date``, both inclusive, NULL = open). Interval joins are written as an
equi-join on the participant followed by a range filter, so Spark plans a
hash or sort-merge join on the id and never a nested loop. The left side is
always reduced to distinct ``(id, day)`` pairs first: one lookup per person
and day, whatever the number of projects or rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C


def team_on(pairs: DataFrame, team_joins: DataFrame) -> DataFrame:
    """For distinct ``(credit_id, date)`` pairs, the team whose interval
    contains the date: the latest join, then the least team id."""
    tj = team_joins.select(F.col("participant_id").alias("credit_id"),
                           F.col("team_id").alias("_team"), "join_date", "last_date")
    inside = ((F.col("join_date") <= F.col("date"))
              & (F.col("last_date").isNull() | (F.col("last_date") >= F.col("date"))))
    hits = pairs.join(tj, "credit_id").filter(inside)
    return hits.groupBy("credit_id", "date").agg(
        F.max_by("_team", F.struct(F.col("join_date"), -F.col("_team"))).alias("team_id"))


def assign_team(credited: DataFrame, team_joins: DataFrame, day=None) -> DataFrame:
    """Add ``team_id``: the credited account's team on the row's day (NULL
    when it has none). ``credited`` has ``credit_id`` and ``date`` unless a
    fixed ``day`` is given."""
    rows = credited if day is None else credited.withColumn("date", C.lit_date(day))
    pairs = rows.select("credit_id", "date").distinct()
    teams = team_on(pairs, team_joins)
    out = rows.join(teams, ["credit_id", "date"], "left")
    return out if day is None else out.drop("date")


def backfill_team(history: DataFrame, team_joins: DataFrame, participants: DataFrame,
                  day) -> DataFrame:
    """Teamless history that moves to the team a person joins on ``day``.

    Joiners are people joining a real team (id >= 1) on ``day`` (the least
    team if several). Their own teamless rows and those of accounts retired
    into them move, when dated after every earlier join of the person.
    ``history`` has ``project_id, date, id, team_id, work_units``.
    """
    d = C.lit_date(day)
    joiners = (team_joins.filter((F.col("join_date") == d) & (F.col("team_id") >= 1))
               .groupBy(F.col("participant_id").alias("person"))
               .agg(F.min("team_id").alias("new_team")))
    earlier = (team_joins.filter(F.col("join_date") < d)
               .groupBy(F.col("participant_id").alias("person"))
               .agg(F.max("join_date").alias("last_join")))
    aliases = participants.filter(F.col("retire_to") >= 1) \
        .select(F.col("id"), F.col("retire_to").alias("person"))
    owners = (joiners.select("person", F.col("person").alias("id"))
              .unionByName(aliases.join(joiners.select("person"), "person"))
              .distinct())  # an account may be retired into itself
    rows = (history.filter(F.col("team_id").isNull() & (F.col("date") < d))
            .join(owners, "id")
            .join(joiners, "person")
            .join(earlier, "person", "left")
            .filter(F.col("last_join").isNull() | (F.col("date") > F.col("last_join"))))
    return rows.groupBy("project_id", F.col("person").alias("id")).agg(
        F.first("new_team").alias("team_id"),
        C.work(F.sum("work_units")).alias("work_units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def claim_teamless(history: DataFrame, team_joins: DataFrame, participants: DataFrame,
                   day) -> DataFrame:
    """History through ``day`` after its team joins, with ``claimed_on``.

    Whoever joins a team brings along the earlier teamless work of their own
    account and of those retired into it. The first join after a row claims
    it; of several on one day, that of the account's retire target, then the
    least team. Work done for a team never moves. ``history`` has
    ``project_id, date, id, team_id, work_units``.
    """
    d = C.lit_date(day)
    joins = team_joins.filter(
        (F.col("join_date") <= d) & (F.col("team_id") >= 1)
        & (F.col("last_date").isNull() | (F.col("last_date") >= F.col("join_date")))
    ).select(F.col("participant_id").alias("person"), F.col("join_date").alias("claimed_on"),
             F.col("team_id").alias("_team"))
    aliases = participants.filter(F.col("retire_to") >= 1) \
        .select("id", F.col("retire_to").alias("person"))
    claims = (joins.withColumnRenamed("person", "id").withColumn("_own", F.lit(1))
              .unionByName(joins.join(aliases, "person").drop("person").withColumn("_own", F.lit(0))))
    rows = history.filter(F.col("date") <= d)
    claimed = (rows.filter(F.col("team_id").isNull()).select("id", "date").distinct()
               .join(claims, "id").filter(F.col("claimed_on") > F.col("date"))
               .groupBy("id", "date").agg(F.min(F.struct("claimed_on", "_own", "_team")).alias("_claim")))
    moves = F.col("team_id").isNull()
    return rows.join(claimed, ["id", "date"], "left").select(
        "project_id", "date", "id",
        F.coalesce("team_id", "_claim._team").alias("team_id"),
        F.when(moves, F.col("_claim.claimed_on")).alias("claimed_on"), "work_units")


def member_counts(member_days: DataFrame, team_joins: DataFrame, day) -> DataFrame:
    """Per project and team on ``day``: members overall, active today and
    currently on this team.

    ``member_days`` are visible team-work rows ``(project_id, credit_id,
    team_id, date)`` up to ``day``. A member counts only while they have
    some membership interval containing ``day``.
    """
    d = C.lit_date(day)
    live = team_joins.filter((F.col("join_date") <= d)
                             & (F.col("last_date").isNull() | (F.col("last_date") >= d)))
    anyteam = live.select(F.col("participant_id").alias("credit_id")).distinct()
    current = live.select(F.col("participant_id").alias("credit_id"), "team_id") \
        .distinct().withColumn("_current", F.lit(True))
    members = (member_days.filter(F.col("date") <= d)
               .groupBy("project_id", "team_id", "credit_id")
               .agg(F.max(F.col("date") == d).alias("_today")))
    counted = (members.join(anyteam, "credit_id", "left_semi")
               .join(current, ["credit_id", "team_id"], "left"))
    return counted.groupBy("project_id", "team_id").agg(
        F.count(F.lit(1)).alias("members_overall"),
        F.count_if(F.col("_today")).alias("members_today"),
        F.count_if(F.coalesce(F.col("_current"), F.lit(False))).alias("members_current"))
