"""The daily close into kept tables, its audit, its snapshots and its undoing.

Work is first loaded into open-day tables. Closing a day stores its person and
platform history and its summary, brings the standings of people, members and
teams up to date, audits them all, and shows them together; then the open day is
cleared. Standings of the last five days stay as snapshots, and any of these
days can be returned to. A close that breaks off is simply run again: it goes on
after the last day that was shown. Log files that land after their day was
closed are worked into what is stored for it.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import audit, identity, ingest, standings, summaries, teams
from workledger.operators.history import advance
from workledger.operators.kept import KeptTables, Part
from workledger.plans import defaults
from workledger.plans.context import Ledger
from workledger.plans.ingest import SANITIZE_EMAILS_SQL
from workledger.session import materialize, work_path

log = logging.getLogger(__name__)

WORK = "work_units decimal(22,0), date date"
STANDING = "first_date date, last_date date, work_today decimal(22,0), work_total decimal(22,0), date date"
KEPT = {
    "open_people": f"project_id int, id bigint, {WORK}",
    "open_platforms": f"project_id int, cpu int, os int, ver int, {WORK}",
    "open_logs": f"project_id int, file_name string, {WORK}",
    "person_history": f"project_id int, id bigint, credit_id bigint, team_id bigint, {WORK}",
    "platform_history": f"project_id int, cpu int, os int, ver int, {WORK}",
    "load_ledger": f"project_id int, file_name string, {WORK}",
    "accounts": "id bigint, email string, date date",
    "daily_summary": "project_id int, participants bigint, participants_new bigint, teams bigint, "
                     f"teams_new bigint, {WORK}",
    "people": f"project_id int, id bigint, {STANDING}",
    "members": f"project_id int, team_id bigint, id bigint, {STANDING}",
    "teams": f"project_id int, team_id bigint, {STANDING}",
    "measures": f"project_id int, {', '.join(f'{m} decimal(22,0)' for m in audit.MEASURES)}, date date",
}
OPEN_DAY = {"open_people": "person_history", "open_platforms": "platform_history", "open_logs": "load_ledger"}
"""Open-day tables and the history that each becomes. ``accounts`` has the ids
given to addresses without an account, by the day they were first seen."""
BOARDS = {"people": ["project_id", "id"], "members": ["project_id", "team_id", "id"],
          "teams": ["project_id", "team_id"]}
ONE_DAY = dt.timedelta(days=1)


class DailyClose:
    """Closes days into the tables under ``root``.

    With ``revise``, each day's merges, blocks and team joins also change what
    was credited before. Without it totals stay with whoever had the credit
    on the day itself; standings are then needed for the snapshot days only.
    ``tables`` has ``participants, teams, team_joins`` and ``projects``.
    """

    def __init__(self, spark: SparkSession, tables, root: str, revise: bool = True, start=defaults.SPAN_START):
        self.t = tables
        self.kept = KeptTables(spark, root, KEPT)
        self.revise = revise
        self.start = C.as_date(start)
        self.entry = materialize(identity.block_entry(tables.participants), "blocks")

    # ------------------------------------------------------------- open days

    def load(self, ledger: Ledger, last: dt.date, files: DataFrame | None = None) -> None:
        """Fill the open-day tables of all days to ``last`` that are neither
        closed nor loaded, from ``files`` of the listing or all listed ones.
        The log lines are read and parsed once."""
        known = set(self.kept.days("daily_summary")) | set(self.kept.days("open_people"))
        days = [d for d in defaults.span_days(self.start, last) if d not in known]
        if days:
            files = ledger.t.log_files if files is None else files
            self.open(days, *self._day_tables(ledger, files.filter(F.col("log_date").isin(days))))

    def account_ids(self, participants: DataFrame) -> DataFrame:
        """``id, email`` of all accounts, those given by earlier loads too."""
        return participants.select("id", "email").unionByName(self.kept.read("accounts").select("id", "email"))

    def _day_tables(self, ledger: Ledger, files: DataFrame) -> list[DataFrame]:
        """What ``files`` bring to the open-day tables, and the new accounts
        for addresses that have none yet."""
        t, rows = ledger.t, ledger.file_work
        known = self.account_ids(t.participants)
        people = materialize(ingest.ingest_totals(rows, files, t.projects, known), "day-people")
        new = (people.join(ingest.participant_keys(known).select(F.col("email_key").alias("email")), "email", "left_anti")
               .groupBy("id", "email").agg(F.min("log_date").alias("date")))
        platforms = ingest.day_platform_totals(rows, files, t.projects)
        logs = ingest.batch_totals(rows, files, t.projects).select("project_id", "file_name", "log_date", "work_units")
        return [people.groupBy("project_id", F.col("log_date").alias("date"), "id")
                .agg(C.work(F.sum("work_units")).alias("work_units")),
                platforms.withColumnRenamed("log_date", "date"), logs.withColumnRenamed("log_date", "date"), new]

    def open(self, days: list[dt.date], *tables: DataFrame) -> None:
        """Show ``tables`` as the open-day tables of ``days``, and as their new
        accounts if there are any."""
        wanted = F.col("date").isin(days)
        parts = [self.kept.write_days(name, rows.filter(wanted), days) for name, rows in zip((*OPEN_DAY, "accounts"), tables)]
        self.kept.switch(p for part in parts for p in part.values())

    # --------------------------------------------------------------- closing

    def run(self, last: dt.date) -> None:
        """Close all loaded days to ``last`` that are still open, in order."""
        days = [d for d in self.kept.days("open_people") if d <= last]
        if not days:
            return
        self.ready = self.append_history(days, {name: self.kept.read(name, days[0], days[-1]) for name in OPEN_DAY})
        self._prepare(days, self.kept.read("open_people"), self.kept.read("open_platforms"))
        if not self.revise:
            early, days = days[:-1 - defaults.SNAPSHOT_KEEP], days[-1 - defaults.SNAPSHOT_KEEP:]
            self._show(early, [])
        for day in days:
            self._close(day)
            log.info("closed %s", day)

    def append_history(self, days: list[dt.date], opened: dict[str, DataFrame]) -> dict[str, dict[dt.date, Part]]:
        """Store what the open-day tables of ``days`` become in person and
        platform history and in the load ledger, still unseen: credited
        accounts and teams are those of each day."""
        credited = identity.assign_credit(opened["open_people"], self.t.participants, self.entry)
        stored = {**opened, "open_people": teams.assign_team(credited, self.t.team_joins)}
        return {OPEN_DAY[name]: self.kept.write_days(OPEN_DAY[name], rows.filter(F.col("date").isin(days)), days)
                for name, rows in stored.items()}

    def _prepare(self, days: list[dt.date], open_people: DataFrame, open_platforms: DataFrame) -> None:
        """Write the summaries of ``days``, still unseen, and what the days'
        closes need to know of all history."""
        t, kept, first, last = self.t, self.kept, days[0], days[-1]

        def whole(table: str) -> DataFrame:
            others = [p for p in kept.parts if p.table == table and p.date not in self.ready[table]]
            return kept.open([*others, *self.ready[table].values()], table)

        self.history = whole("person_history")
        visible = standings.visible_facts(self.history, self.entry, t.teams)
        self.ready["daily_summary"] = kept.write_days(
            "daily_summary", summaries.daily_summary_series(self.history, visible, t.projects, first, last), days)
        self.sums = materialize(audit.day_sums(
            open_people, open_platforms, self.history, whole("platform_history"),
            whole("daily_summary"), t.participants, t.team_joins, t.teams, t.projects, self.entry,
            self.start, last), "sums")
        if self.revise:
            joined = (teams.claim_teamless(self.history, t.team_joins, t.participants, last)
                      .filter(F.col("claimed_on") >= C.lit_date(first))
                      .join(identity.blocked_teams(t.teams), "team_id", "left_anti"))
            self.claimed = materialize(joined, "claimed")
            retired = t.participants.filter(F.col("retire_to") >= 1).select(F.col("retire_date").alias("date"))
            changes = (retired.select(F.lit("merge").alias("what"), "date")
                       .unionByName(self.entry.select(F.lit("block").alias("what"), F.greatest(
                           F.col("entered"), C.lit_date(self.start)).alias("date")))
                       .unionByName(self.claimed.select(F.lit("join").alias("what"), F.col("claimed_on").alias("date"))))
            between = F.col("date").between(C.lit_date(first), C.lit_date(last))
            self.changes = {tuple(r) for r in changes.filter(between).distinct().collect()}  # at most three a day

    def _close(self, day: dt.date) -> None:
        self._show([day], self._audited(day, self._boards(day)))

    def _audited(self, day: dt.date, made: dict[str, DataFrame]) -> list[Part]:
        """Write the standings of ``day`` and what the audit measures, still
        unseen. Projects that fail are withheld from the standings."""
        with ThreadPoolExecutor(len(made)) as pool:  # three small jobs that don't fill a cluster
            parts = pool.map(lambda name: self.kept.write_day(name, day, made[name]), made)
            boards = dict(zip(made, parts))
        measured = self.kept.write_day("measures", day, audit.measures(
            self.sums.filter(F.col("date") == C.lit_date(day)),
            {name: self.kept.open([part], name) for name, part in boards.items()}))
        failed = audit.checks(self.kept.open([measured], "measures")).filter(~F.col("ok"))
        if not self.revise:
            failed = failed.filter(F.col("check").isin(*audit.DAMAGE))
        withheld = tuple(sorted({r["project_id"] for r in failed.collect()}))
        if withheld:
            log.warning("no snapshot of %s for projects %s", day, withheld)
        return [measured, *(Part(p.table, day, p.path, withheld) for p in boards.values())]

    def _show(self, days: list[dt.date], parts: list[Part]) -> None:
        """Show closed days, clear them as open days and drop old snapshots."""
        if days:
            oldest = days[-1] - defaults.SNAPSHOT_KEEP * ONE_DAY
            self.kept.switch([*(table[day] for table in self.ready.values() for day in days), *parts],
                             drop=lambda p: (p.table in OPEN_DAY and p.date in days)
                             or (p.table in BOARDS and p.date < oldest))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return (standings.visible_facts(rows, self.entry, self.t.teams)
                .drop("id").withColumnRenamed("credit_id", "id"))

    def _before(self, day: dt.date) -> dict[str, DataFrame]:
        """The standings at the end of the day before ``day``."""
        eve = day - ONE_DAY
        stored = {p.table: p for p in self.kept.parts if p.table in BOARDS and p.date == eve}
        if stored or self.revise:
            return {name: self.kept.open([stored[name]] if stored else [], name) for name in BOARDS}
        return self._folded(eve)

    def _folded(self, day: dt.date) -> dict[str, DataFrame]:
        """The standings at the end of ``day`` from all history to it."""
        rows = self._visible(self.history.filter(F.col("date") <= C.lit_date(day)))
        return {name: standings.fold(rows if name == "people" else rows.filter("team_visible"), keys, day)
                for name, keys in BOARDS.items()}

    def _boards(self, day: dt.date) -> dict[str, DataFrame]:
        boards = self._before(day)
        return self._advanced(self._revised(boards, day) if self.revise else boards, day)

    def _advanced(self, boards: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
        """``boards`` of the day before with the work of ``day``."""
        work = self._visible(self.history.filter(F.col("date") == C.lit_date(day)))
        return {name: advance(boards[name], work if name == "people" else work.filter("team_visible"), keys, day)
                for name, keys in BOARDS.items()}

    def _revised(self, boards: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
        """Standings of the day before under the merges, blocks and team joins of ``day``."""
        people, members, board = boards["people"], boards["members"], boards["teams"]
        t, entry = self.t, self.entry
        if ("merge", day) in self.changes:
            people = standings.merge_retired(people, t.participants, entry, day)
            members = standings.merge_retired_members(members, t.participants, entry, day)
        if ("block", day) in self.changes:
            blocked = identity.propagate_blocks(entry, day)
            board = standings.remove_blocked(board, members, blocked, identity.blocked_teams(t.teams))
            people, members = (standings.drop_blocked_people(b, blocked) for b in (people, members))
        if ("join", day) in self.changes:
            rows = standings.credited_as_of(self.claimed.filter(F.col("claimed_on") == C.lit_date(day)),
                                            t.participants, entry, day)
            moved = rows.groupBy("project_id", "id", "team_id").agg(
                C.work(F.sum("work_units")).alias("work_units"),
                F.min("date").alias("first_date"), F.max("date").alias("last_date"))
            board = standings.apply_backfill(board, moved)
            members = standings.apply_backfill_members(members, moved)
        return {"people": people, "members": members, "teams": board}

    # ------------------------------------------------------------ late files

    def restate(self, ledger: Ledger, files: DataFrame) -> list[dt.date]:
        """Work ``files`` of days already closed into the kept tables, and
        return their days. Files taken in before are passed over.

        Only these days get new history. From the first of them on, summaries,
        snapshots and audit are renewed, and all is shown in one step. A close
        that revises earlier credit cannot do this: its standings also depend
        on what was credited on each day between.
        """
        if self.revise:
            raise ValueError("late files can be added only to a close that does not revise earlier credit")
        kept = self.kept
        closed = kept.days("daily_summary")
        files = materialize(files.filter(F.col("log_date").isin(closed))
                            .join(kept.read("load_ledger").select("file_name"), "file_name", "left_anti"), "late-files")
        *tables, accounts = self._day_tables(ledger, files)
        late = {name: materialize(rows, name) for name, rows in zip(OPEN_DAY, tables)}
        days = sorted(r["date"] for r in late["open_logs"].select("date").distinct().collect())
        if not days:
            return []
        opened = {}
        for name, rows in late.items():
            both = kept.read(OPEN_DAY[name], days[0]).select(rows.columns).unionByName(rows)
            opened[name] = both.groupBy(*[c for c in rows.columns if c != "work_units"]).agg(
                C.work(F.sum("work_units")).alias("work_units"))
        self.ready = self.append_history(days, opened)
        self._prepare([d for d in closed if d >= days[0]], opened["open_people"], opened["open_platforms"])
        before = kept.read("accounts").filter(F.col("date").isin(days))
        self.ready["accounts"] = kept.write_days("accounts", before.unionByName(accounts), days)
        new, boards = [], None
        for day in (d for d in kept.days("people") if d >= days[0]):
            parts = self._audited(day, self._folded(day) if boards is None else self._advanced(boards, day))
            boards = {p.table: kept.open([p], p.table) for p in parts if p.table in BOARDS}
            new += parts
        kept.switch([*(part for table in self.ready.values() for part in table.values()), *new])
        log.info("restated %s", ", ".join(map(str, days)))
        return days

    # --------------------------------------------------------------- results

    def board(self, name: str, day: dt.date) -> DataFrame:
        """The standings at the end of ``day``, of withheld projects too."""
        return self.kept.open([p for p in self.kept.parts if (p.table, p.date) == (name, day)], name).drop("date")

    def ranked(self, name: str, day: dt.date) -> DataFrame:
        """The standings of ``day`` with ranks, and those of the day before."""
        today, eve = (standings.rank_standings(self.board(name, d)) for d in (day, day - ONE_DAY))
        key = BOARDS[name][-1]
        ranks = standings.previous_ranks(today, eve, key, day).drop("day_rank", "overall_rank")
        return today.join(ranks, ["project_id", key])

    def run_state(self) -> DataFrame:
        """Per open project: the last closed day, and the logs and work that
        the open-day tables hold."""
        logs = self.kept.read("open_logs").groupBy("project_id").agg(F.count(F.lit(1)).alias("logs_for_day"))
        work = self.kept.read("open_people").groupBy("project_id").agg(F.sum("work_units").alias("work_for_day"))
        last = max(self.kept.days("daily_summary"), default=None)
        return (self.t.projects.filter(F.col("status") == "O")
                .join(logs, "project_id", "left").join(work, "project_id", "left")
                .select("project_id", F.lit(last).cast("date").alias("last_date"),
                        F.coalesce("logs_for_day", F.lit(0)).cast("long").alias("logs_for_day"),
                        C.work(F.coalesce("work_for_day", F.lit(0))).alias("work_for_day")))

    # --------------------------------------------------------------- undoing

    def roll_back(self, keep_day: dt.date) -> None:
        """Return to the end of ``keep_day``: its standings hold again, and
        nothing recorded later is left. Refused, with no change, if no snapshot
        of that day is kept."""
        kept = self.kept.days("people")
        if keep_day not in kept:
            raise ValueError(f"no snapshot kept for {keep_day}; kept days are {', '.join(map(str, kept)) or 'none'}")
        self.kept.switch([], drop=lambda p: p.date > keep_day or p.table in OPEN_DAY)


def closed(spark: SparkSession, tables_dir: str, last, root: str | None = None, revise: bool = True) -> DailyClose:
    """A close run to the end of ``last``, into ``root`` or, if not given, a
    new folder of the shared checkpoint storage."""
    last = C.as_date(last)
    ledger = Ledger(spark, tables_dir, day=last, since=defaults.SPAN_START)
    books = DailyClose(spark, ledger.t, root or work_path(spark, "books"), revise)
    books.load(ledger, last)
    books.run(last)
    return books


# ---------------------------------------------------------------- entry points

def close_day_audit(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """Both sides of all thirteen checks for each open project and day."""
    return audit.checks(closed(spark, tables_dir, day).kept.read("measures"))


def audit_measures(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """What the audit of ``day`` measured for each open project."""
    day = C.as_date(day)
    return closed(spark, tables_dir, day).kept.read("measures", day, day)


def daily_close(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """The summary of each closed day and project with the checks it failed."""
    kept = closed(spark, tables_dir, day).kept
    failed = (audit.checks(kept.read("measures")).groupBy("project_id", "date")
              .agg(F.array_sort(F.collect_list(F.when(~F.col("ok"), F.col("check")))).alias("failed_checks")))
    return kept.read("daily_summary").join(failed, ["project_id", "date"])


def close_all_days(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """Ranked person standings after closing every day to ``day``."""
    return closed(spark, tables_dir, day).ranked("people", C.as_date(day))


def team_close(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """Ranked team standings after closing every day to ``day``, with member counts."""
    books = closed(spark, tables_dir, day)
    members = books.board("members", C.as_date(day)).select(
        "project_id", F.col("id").alias("credit_id"), "team_id", F.col("last_date").alias("date"))
    counts = teams.member_counts(members, books.t.team_joins, day)
    return books.ranked("teams", C.as_date(day)).join(counts, ["project_id", "team_id"], "left")


def append_history(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """Store the person and platform history of ``day``, in place of what was
    stored for it before, and return the stored person history."""
    day = C.as_date(day)
    ledger = Ledger(spark, tables_dir, day=day, since=defaults.SPAN_START)
    books = DailyClose(spark, ledger.t, work_path(spark, "books"))
    books.load(ledger, day)
    opened = {name: books.kept.read(name, day, day) for name in OPEN_DAY}
    books.kept.switch(part[day] for part in books.append_history([day], opened).values())
    return books.kept.read("person_history", day, day).select("project_id", "date", "id", "team_id", "work_units")


def clear_day(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """The run state that the close of ``day`` leaves: its open-day tables are
    empty, and its date is kept."""
    day = C.as_date(day)
    ledger = Ledger(spark, tables_dir, day=day)
    books = DailyClose(spark, ledger.t, work_path(spark, "books"), revise=False, start=day)
    books.load(ledger, day)
    books.run(day)
    return books.run_state()


PERSON = ["project_id", "id", "first_date", "last_date", "work_today", "work_total"]


def snapshot_standings(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    """The person standings kept as snapshots once ``day`` is closed."""
    kept = closed(spark, tables_dir, day, revise=False).kept
    return kept.read("people").select(F.col("date").alias("as_of"), *PERSON)


def _undone(spark: SparkSession, tables_dir: str, last_closed, keep_day) -> DailyClose:
    last, keep = C.as_date(last_closed), C.as_date(keep_day)
    if not max(last - defaults.SNAPSHOT_KEEP * ONE_DAY, defaults.SPAN_START) <= keep <= last:
        raise ValueError(f"no snapshot is kept for {keep} once {last} is closed")
    books = closed(spark, tables_dir, last, revise=False)
    books.roll_back(keep)
    return books


def roll_back(spark: SparkSession, tables_dir: str, last_closed=defaults.LAST_CLOSED,
              keep_day=defaults.KEEP_DAY) -> DataFrame:
    """Person standings after closing all days to ``last_closed`` and
    returning to ``keep_day``."""
    return _undone(spark, tables_dir, last_closed, keep_day).board("people", C.as_date(keep_day)).select(*PERSON)


def rerun_after_rollback(spark: SparkSession, tables_dir: str, last_closed=defaults.LAST_CLOSED,
                         keep_day=defaults.KEEP_DAY) -> DataFrame:
    """The same, with the later days loaded and closed once more."""
    books, last = _undone(spark, tables_dir, last_closed, keep_day), C.as_date(last_closed)
    books.load(Ledger(spark, tables_dir, day=last, since=defaults.SPAN_START), last)
    books.run(last)
    return books.board("people", last).select(*PERSON)


def resume_close(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END, broken=defaults.DAY) -> DataFrame:
    """A drill: the close breaks off while the tables of ``broken`` are half
    written, and is started again. Returns what the kept tables then hold."""
    class BrokenOff(Exception):
        pass

    class Breaking(DailyClose):
        def _boards(self, day: dt.date) -> dict[str, DataFrame]:
            boards = super()._boards(day)
            if day == C.as_date(broken):
                self.kept.write_day("people", day, boards["people"])
                raise BrokenOff
            return boards

    last, root = C.as_date(day), work_path(spark, "books")
    ledger = Ledger(spark, tables_dir, day=last, since=defaults.SPAN_START)
    first = Breaking(spark, ledger.t, root)
    first.load(ledger, last)
    try:
        first.run(last)
    except BrokenOff:
        log.info("broke off while closing %s", broken)
    kept = closed(spark, tables_dir, last, root).kept
    tables = [kept.read(name).groupBy(F.lit(name).alias("table_name"), "project_id", "date")
              .agg(F.count(F.lit(1)).alias("row_count"), C.work(F.sum("work_units")).alias("work_units"))
              for name in ("person_history", "platform_history", "daily_summary")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def restate_late_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whose totals change when late log files are worked into closed days.

    All listed days are closed without the files that landed after their feed
    had closed the day; then these are added. For each address with work in
    them: what the day had without them, what they bring, and what is stored
    now. Run again on the same ``root``, nothing changes.
    """
    ledger = Ledger(spark, tables_dir)
    t = ledger.t
    files = materialize(ingest.mark_late_files(t.log_files), "files")
    first, last = files.agg(F.min("log_date"), F.max("log_date")).first()
    books = DailyClose(spark, t, root or work_path(spark, "books"), revise=False, start=first or defaults.SPAN_START)
    if last:
        books.load(ledger, last, files.filter("NOT late"))
        books.run(last)
        books.restate(ledger, files.filter("late"))
    brought = ingest.late_work(ledger.file_work, files.filter("late"), t.projects)
    ids = ingest.participant_keys(books.account_ids(t.participants)).withColumnRenamed("email_key", "email")
    stored = books.kept.read("person_history").select("project_id", F.col("date").alias("log_date"), "id", "work_units")
    return (brought.join(ids, "email").join(stored, ["project_id", "log_date", "id"])
            .select("project_id", "log_date", "email", C.work(F.col("work_units") - F.col("work_late")).alias("work_closed"),
                    "work_late", "work_units", "late_files"))


# Reference SQL (DuckDB, tables registered as views under their names).
RESTATE_LATE_FILES_SQL = f"""
WITH rows AS ({SANITIZE_EMAILS_SQL}),
files AS (
  SELECT file_name, log_date,
         coalesce(landed_at > min(CASE WHEN log_hour = 23 OR log_hour IS NULL THEN landed_at END)
                    OVER (PARTITION BY regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)'), log_date), false) AS late
  FROM log_files),
counted AS (
  SELECT r.project_id, f.log_date, lower(r.email) AS email, f.file_name, f.late,
         r.work_units * p.work_unit_import_multiplier AS work
  FROM rows r JOIN files f ON f.file_name = r.file_name AND f.log_date = r.time_stamp
  JOIN projects p ON p.project_id = r.project_id AND p.status = 'O')
SELECT project_id, log_date, email,
       CAST(coalesce(sum(work) FILTER (NOT late), 0) AS DECIMAL(22,0)) AS work_closed,
       CAST(sum(work) FILTER (late) AS DECIMAL(22,0)) AS work_late,
       CAST(sum(work) AS DECIMAL(22,0)) AS work_units,
       count(DISTINCT file_name) FILTER (late) AS late_files
FROM counted GROUP BY project_id, log_date, email HAVING bool_or(late)
"""
