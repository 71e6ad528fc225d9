"""Per-project summaries: platforms, daily figures and blocked work.

Each summary is computed for every day of a span in one job: the day is a
grouping column, never a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.functions.sizing import broadcast_if_small


def platform_summary(platform_days: DataFrame, day) -> DataFrame:
    """Per project and platform through ``day``: first and last day with
    work, the total, and the work on the project's latest day with any
    platform row (0 for platforms idle that day).

    ``platform_days`` has ``project_id, log_date, cpu, os, ver, work_units``.
    """
    d = C.lit_date(day)
    rows = platform_days.filter(F.col("log_date") <= d)
    latest = Window.partitionBy("project_id")
    agg = rows.groupBy("project_id", "cpu", "os", "ver").agg(
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
        F.max_by(F.struct("log_date", "work_units"), "log_date").alias("_last"),
        C.work(F.sum("work_units")).alias("work_total"))
    # Latest day per project: one value per project over the platform
    # aggregates (a few rows per project), not over the raw rows.
    agg = agg.withColumn("_latest", F.max("last_date").over(latest))
    today = F.when(F.col("last_date") == F.col("_latest"), F.col("_last.work_units"))
    return agg.select("project_id", "cpu", "os", "ver", "first_date", "last_date",
                      C.work(F.coalesce(today, F.lit(0))).alias("work_today"), "work_total")


def daily_summary_series(history: DataFrame, visible: DataFrame, projects: DataFrame,
                         start, end) -> DataFrame:
    """Per open project and day with work: the day's work, distinct credited
    accounts and teams (blocked ones included), and people and teams whose
    first visible day it is.

    ``history`` is the credited history; ``visible`` its visible part.
    """
    s, e = C.lit_date(start), C.lit_date(end)
    h = history.filter(F.col("date").between(s, e))
    open_p = broadcast_if_small(projects.filter(F.col("status") == "O").select("project_id"),
                                projects)
    day = (h.join(open_p, "project_id")
           .groupBy("project_id", "date").agg(
               C.work(F.sum("work_units")).alias("work_units"),
               F.countDistinct("credit_id").alias("participants"),
               F.countDistinct("team_id").alias("teams")))
    v = visible.filter(F.col("date") <= e)
    people_first = (v.groupBy("project_id", "credit_id").agg(F.min("date").alias("date"))
                    .groupBy("project_id", "date").agg(F.count(F.lit(1)).alias("participants_new")))
    teams_first = (v.filter("team_visible").groupBy("project_id", "team_id")
                   .agg(F.min("date").alias("date"))
                   .groupBy("project_id", "date").agg(F.count(F.lit(1)).alias("teams_new")))
    out = (day.join(people_first, ["project_id", "date"], "left")
           .join(teams_first, ["project_id", "date"], "left"))
    return out.select(
        "project_id", "date", "work_units",
        F.col("participants").cast("bigint").alias("participants"),
        F.coalesce("participants_new", F.lit(0)).cast("bigint").alias("participants_new"),
        F.col("teams").cast("bigint").alias("teams"),
        F.coalesce("teams_new", F.lit(0)).cast("bigint").alias("teams_new"))


def blocked_work(history: DataFrame, entry: DataFrame, start, end) -> DataFrame:
    """Per project and day: all work, work hidden because the credited
    account is blocked, and work whose raw account is blocked."""
    s = C.lit_date(start)
    e_credit = entry.select(F.col("id").alias("credit_id"), F.col("entered").alias("_ec"))
    e_raw = entry.select("id", F.col("entered").alias("_er"))
    h = (history.filter(F.col("date").between(s, C.lit_date(end)))
         .join(e_credit, "credit_id", "left").join(e_raw, "id", "left"))
    zero = F.lit(0)
    return h.groupBy("project_id", "date").agg(
        C.work(F.sum("work_units")).alias("day_total"),
        C.work(F.coalesce(F.sum(F.when(F.col("_ec") <= F.col("date"), F.col("work_units"))), zero))
        .alias("by_credit"),
        C.work(F.coalesce(F.sum(F.when(F.col("_er") <= F.col("date"), F.col("work_units"))), zero))
        .alias("by_raw"))
