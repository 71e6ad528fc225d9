"""Team history, rebuilt standings, the quick audit of one day, purging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.functions.sizing import broadcast_if_small
from workledger.operators import history as H
from workledger.operators import ingest, standings, summaries, teams
from workledger.operators.kept import KeptTables
from workledger.plans import defaults
from workledger.plans.context import Ledger
from workledger.plans.credit import Credits, credits, credit_day, day_accumulated
from workledger.session import read_written, work_path


def _claimed(c: Credits, day) -> DataFrame:
    return teams.claim_teamless(c.history, c.t.team_joins, c.t.participants, day)


def _boards(c: Credits, history: DataFrame, day) -> dict[str, DataFrame]:
    rows = standings.credited_as_of(history, c.t.participants, c.entry, day)
    return standings.boards(rows, c.t.teams, day)


def rewrite_team_history(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END,
                         out_dir: str | None = None) -> DataFrame:
    """Person history through ``day`` with teamless work moved to the teams
    joined later. The history stored in ``out_dir`` (a new folder of the
    shared checkpoint storage if not given) has its days replaced."""
    path = out_dir or work_path(spark, "team-history")
    H.write_days(_claimed(credits(spark, tables_dir, day), day), path, ["date"])
    stored = read_written(spark, path, "project_id int, date date, id bigint, team_id bigint, claimed_on date, "
                                       "work_units decimal(22,0)")
    return (stored.filter(F.col("date") <= C.lit_date(day))
            .select("project_id", "date", "id", "team_id", "claimed_on", "work_units"))


def update_members_ranked(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """Members of every team through ``day``, merged aliases included, with
    their rank inside the team."""
    c = credits(spark, tables_dir, day)
    return _boards(c, _claimed(c, day), day)["members"].select(
        "project_id", "team_id", "id", "first_date", "last_date", "work_today", "work_total",
        "day_rank", "overall_rank")


def update_members(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """Per project, member and team through ``day``: first and last day,
    today's work and total. An alias's team work counts for the account it
    was merged into."""
    return update_members_ranked(spark, tables_dir, day).select(
        "project_id", "id", "team_id", "first_date", "last_date", "work_today", "work_total")


def rebuild_standings(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END,
                      out_dir: str | None = None) -> DataFrame:
    """Recover all standings from the history under the merges and blocks of
    ``day``: people, members, teams and platforms replace those in ``out_dir``
    (a new folder of the shared checkpoint storage if not given). Returns the
    ranked people. The history stays as it is."""
    c = credits(spark, tables_dir, day, stored=True)
    out = (out_dir or work_path(spark, "standings")).rstrip("/")
    boards = _boards(c, c.history, day)
    boards["platforms"] = summaries.platform_summary(c.platform_days, day)
    for name, board in boards.items():
        board.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/people").select(
        "project_id", "id", "first_date", "last_date", "work_today", "work_total",
        "day_rank", "overall_rank")


# ---------------------------------------------------------------- audit

def audit_checks(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """Per open project with work on ``day``: open-day person work (a),
    person history for the day (b), platform work (c) and the day's summary
    (d) must agree: checks 1 a=b, 2 b=c, 3 c=d, 4 a=d."""
    lg = Ledger(spark, tables_dir, day=day)
    t = lg.t
    acc = day_accumulated(lg, day)
    a = acc.groupBy("project_id").agg(F.sum("work_units").alias("a"))
    # The history append and the day's summary both take the credited,
    # team-stamped day (the summary keeps only open projects); neither needs
    # the rest of the span.
    chain = credit_day(lg, acc, day)
    b = chain.groupBy("project_id").agg(F.sum("work_units").alias("b"))
    pc = ingest.rollup_platforms(lg.clamped, t.log_files, t.projects, day) \
        .groupBy("project_id").agg(F.sum("work_units").alias("c"))
    s = chain.join(broadcast_if_small(t.projects.filter(F.col("status") == "O")
                                      .select("project_id"), t.projects), "project_id") \
        .groupBy("project_id").agg(F.sum("work_units").alias("d"))
    m = a.join(b, "project_id", "full_outer").join(pc, "project_id", "full_outer") \
        .join(s, "project_id", "full_outer")
    z = {k: C.work(F.coalesce(F.col(k), F.lit(0))) for k in "abcd"}
    checks = F.array(*[F.struct(F.lit(n).alias("check"), lhs.alias("lhs"), rhs.alias("rhs"))
                       for n, lhs, rhs in ((1, z["a"], z["b"]), (2, z["b"], z["c"]),
                                           (3, z["c"], z["d"]), (4, z["a"], z["d"]))])
    out = m.select("project_id", F.inline(checks))
    return out.select("project_id", "check", "lhs", "rhs",
                      F.col("lhs").eqNullSafe(F.col("rhs")).alias("ok"))


QUEUE = {"lines": "file_name string, line string, date date",
         "progress": "consumer string, done_through date, date date"}
FOREVER = dt.date(9999, 12, 31)


def purge_queue(kept: KeptTables, consumers: list[str]) -> None:
    """Drop the queued lines of all days that every one of ``consumers`` is
    done with. One without any recorded progress keeps everything."""
    progress = (kept.read("progress").groupBy("consumer").agg(F.max_by("done_through", "date").alias("done"))
                .filter(F.col("consumer").isin(consumers)).collect())  # one row for each consumer
    done = {r["consumer"]: r["done"] for r in progress}
    if consumers and all(done.get(c) for c in consumers):
        slowest = min(done.values())
        kept.switch([], drop=lambda part: part.table == "lines" and part.date <= slowest)


def purge_consumed(spark: SparkSession, tables_dir: str, now=defaults.FRESHNESS_NOW,
                   out_dir: str | None = None) -> DataFrame:
    """Queue all log lines by day in ``out_dir`` (a new folder of the shared
    checkpoint storage if not given), record how far each project type has been
    closed by ``now``, and return the lines that are left after the purge."""
    t = Ledger(spark, tables_dir).t
    kept = KeptTables(spark, out_dir or work_path(spark, "queue"), QUEUE)
    lines = t.log_lines.withColumn("date", F.coalesce(C.log_date_of(F.col("file_name")), F.lit(FOREVER)))
    days = {r["date"] for r in lines.select("date").distinct().collect()}
    marks = ingest.freshness(t.log_files, t.projects, now).select(
        F.col("project_type").alias("consumer"), F.col("last_closed").alias("done_through"))
    today = now.date()
    kept.switch([*kept.write_days("lines", lines, days).values(), kept.write_day("progress", today, marks)])
    purge_queue(kept, [r["consumer"] for r in marks.select("consumer").collect()])
    return kept.read("lines")


def load_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the import text files under ``path``."""
    return H.load_delimited(spark, path)
