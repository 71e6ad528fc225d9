"""Accounts: blocks, retire merges and the identity used for verification.

An account may be *retired* into another (``retire_to``, from
``retire_date``); it may be *blocked* (``listmode >= 10``), which hides it and
the accounts linked to it by retire edges from every leaderboard.

Blocks for every day at once
----------------------------
The blocked set of day ``D`` is built in three fixed steps from the blocked
accounts (not a transitive closure): add accounts retired into the set, then
retire targets of the set, then again accounts retired into it. An edge
counts from its retire date on. Because the participant table is one
snapshot, edges only ever switch on, so membership is monotone in ``D``:
once in, an id stays in. ``block_entry`` therefore computes, per id, the
first day it is in the set -- a min/max path computation of three joins
and three aggregates -- and every day's set is ``entered <= D``. No loop
over days, and no per-day copy of the participant table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators.history import write_days
from workledger.session import materialize, read_written

ALWAYS = dt.date(1900, 1, 1)
"""Entry day of accounts blocked outright: before any day processed."""

BLOCKED_LISTMODE = 10


def day_col(day) -> Column:
    """A day given as a date, an ISO string or a DATE column."""
    return day if isinstance(day, Column) else C.lit_date(day)


def retire_edges(participants: DataFrame) -> DataFrame:
    """Dated retire edges ``src -> dst`` with a real target and a date."""
    return participants.filter((F.col("retire_to") >= 1) & F.col("retire_date").isNotNull()) \
        .select(F.col("id").alias("src"), F.col("retire_to").alias("dst"),
                F.col("retire_date").alias("rd"))


def block_entry(participants: DataFrame) -> DataFrame:
    """Per id, the first day it belongs to the three-step blocked set."""
    edges = retire_edges(participants)
    s0 = participants.filter(F.col("listmode") >= BLOCKED_LISTMODE) \
        .select("id", F.lit(ALWAYS).alias("entered"))

    def merge(prev: DataFrame, step: DataFrame) -> DataFrame:
        return prev.unionByName(step).groupBy("id").agg(F.min("entered").alias("entered"))

    def into(s: DataFrame) -> DataFrame:  # sources of edges into s
        return edges.join(s.withColumnRenamed("id", "dst"), "dst") \
            .select(F.col("src").alias("id"), F.greatest("rd", "entered").alias("entered"))

    def out_of(s: DataFrame) -> DataFrame:  # targets of edges out of s
        return edges.join(s.withColumnRenamed("id", "src"), "src") \
            .select(F.col("dst").alias("id"), F.greatest("rd", "entered").alias("entered"))

    s1 = merge(s0, into(s0))
    s2 = merge(s1, out_of(s1))
    return merge(s2, into(s2))


def propagate_blocks(entry: DataFrame, day) -> DataFrame:
    """Ids in the blocked set of ``day``."""
    return entry.filter(F.col("entered") <= day_col(day)).select("id")


def sync_blocked_participants(entry: DataFrame, day, start) -> DataFrame:
    """The shared block list after daily runs from ``start`` through ``day``:
    each id with the day it entered the list (no earlier than ``start``)."""
    s = C.lit_date(start)
    return entry.filter((F.col("entered") <= day_col(day)) & (day_col(day) >= s)) \
        .select("id", F.greatest("entered", s).alias("block_date"))


def blocked_teams(teams: DataFrame) -> DataFrame:
    return teams.filter(F.col("listmode") >= BLOCKED_LISTMODE).select("team_id")


def sync_blocked_teams(teams: DataFrame, day, start) -> DataFrame:
    """Blocked teams with the day they entered the list; teams are not
    linked to anything, so every blocked team enters on ``start``."""
    s = C.lit_date(start)
    return blocked_teams(teams).filter(day_col(day) >= s).select(
        "team_id", s.alias("block_date"))


def assign_credit(work: DataFrame, participants: DataFrame, entry: DataFrame,
                  day=None) -> DataFrame:
    """Add ``credit_id``: the retire target when it is a real account, the
    retire date is unknown or not after the day, and the account is not
    blocked that day; else the id itself. One hop only.

    ``work`` has ``id`` and either a ``date`` column or a fixed ``day``.
    """
    d = F.col("date") if day is None else C.lit_date(day)
    p = participants.select("id", "retire_to", "retire_date")
    e = entry.select("id", F.col("entered").alias("_entered"))
    j = work.join(p, "id", "left").join(e, "id", "left")
    moves = ((F.col("retire_to") >= 1)
             & (F.col("retire_date").isNull() | (F.col("retire_date") <= d))
             & ~F.coalesce(F.col("_entered") <= d, F.lit(False)))
    return j.withColumn("credit_id", F.when(moves, F.col("retire_to")).otherwise(F.col("id"))) \
        .drop("retire_to", "retire_date", "_entered")


def identity_lookup(participants: DataFrame) -> DataFrame:
    """Each account with the person it counts as: its retire target, or
    itself when it has none. Dates are ignored."""
    rt = F.col("retire_to")
    stats_id = F.when(rt.isNotNull() & (rt != 0), rt).otherwise(F.col("id"))
    return participants.select("id", F.lower("email").alias("email"),
                               stats_id.alias("stats_id"), "retire_date", "created")


def apply_identity_changes(participants: DataFrame, day) -> DataFrame:
    """Accounts created on ``day`` (to insert into the lookup) and accounts
    retired on it (to repoint to their new person)."""
    d = C.lit_date(day)
    lookup = identity_lookup(participants)
    created = lookup.filter(F.col("created") == d).select(
        "id", F.lit("created").alias("change"), "stats_id",
        F.lit(None).cast("bigint").alias("old_stats_id"))
    retired = participants.filter((F.col("retire_date") == d) & (F.col("retire_to") >= 1)).select(
        "id", F.lit("retired").alias("change"), F.col("retire_to").alias("stats_id"),
        F.col("id").alias("old_stats_id"))
    return created.unionByName(retired)


BUCKETS = 64
"""Parts of the stored lookup, by a hash of the account."""


def update_lookup(changes: DataFrame, path: str) -> DataFrame:
    """Bring the lookup stored at ``path`` (``id, stats_id``) up to date with
    ``apply_identity_changes`` rows and return it.

    New accounts are inserted and retired ones point to their new person. Only
    the buckets that hold a changed account are rewritten, and the same changes
    can be applied again.
    """
    spark, schema = changes.sparkSession, "id bigint, stats_id bigint, bucket int"
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    news = changes.select("id", "stats_id", F.when(F.col("change") == "retired", 2).otherwise(1).alias("_news"), bucket)
    touched = [r["bucket"] for r in news.select("bucket").distinct().collect()]  # at most BUCKETS
    stored = read_written(spark, path, schema).filter(F.col("bucket").isin(touched)).withColumn("_news", F.lit(0))
    merged = (stored.unionByName(news).groupBy("bucket", "id")
              .agg(F.max_by("stats_id", "_news").alias("stats_id")))
    write_days(materialize(merged, "lookup"), path, ["bucket"])
    return read_written(spark, path, schema).select("id", "stats_id")
