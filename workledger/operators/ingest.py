"""Hourly ingest: per-file checks and day roll-ups of normalized rows.

Row-level inputs are the normalized import rows (``operators.parse``), after
``sanitize_emails``. Dimension inputs are the file listing, the projects and
the code tables. ``projects`` is a fixed, tiny table (one row per contest),
so it is broadcast; every other join is left to adaptive execution, which
turns it into a broadcast only when the runtime size allows.

Roll-ups of one file or one day aggregate before they join, so that the join
moves few rows. Those of many days join the file listing first, which is short,
and deal the rows out only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.functions.numbering import dense_number
from workledger.functions.sizing import broadcast_if_small
from workledger.session import ensure_checkpoint_dir

NEW_ID_CEILING = 1_000_000
"""New participant ids continue after the largest id below this bound; ids
at or above it are reserved for special accounts."""


# ---------------------------------------------------------------- dimensions

def project_dim(projects: DataFrame, status: str | None = "O") -> DataFrame:
    """Projects with a lower-cased type; ``status='O'`` keeps open ones,
    ``status='closed'`` keeps the others, ``None`` keeps all."""
    p = projects.select(
        "project_id", F.lower("project_type").alias("project_type"), "status",
        F.col("work_unit_import_multiplier").alias("multiplier"))
    if status == "O":
        p = p.filter(F.col("status") == "O")
    elif status == "closed":
        p = p.filter(F.col("status") != "O")
    return broadcast_if_small(p, projects)


def file_dim(log_files: DataFrame) -> DataFrame:
    """File listing with the feed and the project type it feeds."""
    feed = C.feed_of(F.col("file_name"))
    return log_files.select(
        "file_name", "log_date", "log_hour", "landed_at", "codec",
        feed.alias("feed"), C.project_type_of(feed).alias("project_type"))


def file_slots(log_files: DataFrame, projects: DataFrame, status: str = "O") -> DataFrame:
    """One row per listed file and project of its feed's type."""
    return file_dim(log_files).join(project_dim(projects, status), "project_type")


# ------------------------------------------------------------- file checks

def batch_totals(rows: DataFrame, log_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per file and open project of its feed's type: earliest row date, row
    count and scaled work; files without rows for a project get the file's
    date and zeros."""
    per_file = rows.groupBy("file_name", "project_id").agg(
        F.min("time_stamp").alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("work_units").alias("_work"))
    slots = file_slots(log_files, projects, "O")
    return slots.join(per_file, ["file_name", "project_id"], "left").select(
        "file_name", "project_id",
        F.coalesce("_first", "log_date").alias("first_date"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
        C.work(F.coalesce(F.col("_work"), F.lit(0)) * F.col("multiplier")).alias("work_units"),
        "log_date")


def skipped_rows(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Per file and closed project of the feed's type: accepted rows aimed
    at it (they are counted, never loaded)."""
    typed = rows.select("file_name", "project_id",
                        C.project_type_of(C.feed_of(F.col("file_name"))).alias("project_type"))
    return (typed.join(project_dim(projects, "closed"), ["project_id", "project_type"])
            .groupBy("file_name", "project_id")
            .agg(F.count(F.lit(1)).alias("skipped")))


def check_batch_dates(totals: DataFrame) -> DataFrame:
    """Files whose earliest row for an open project is not the file's date.
    Only the earliest date is compared; later-dated rows do not trigger it."""
    return totals.filter((F.col("row_count") > 0) & (F.col("first_date") != F.col("log_date"))) \
        .select("file_name", "project_id", "first_date", "log_date")


def check_row_counts(parsed: DataFrame, log_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per file: raw, accepted, counted (open projects of the type) and
    skipped (closed ones) rows. What is left over names unknown projects.

    One scan and one aggregate over the parsed lines, then a join to the
    file listing so that files without lines show zeros.
    """
    ptype = C.project_type_of(F.col("feed"))
    all_p = project_dim(projects, None).select("project_id", F.col("project_type").alias("_pt"),
                                                  F.col("status").alias("_st"))
    lines = (parsed.select("file_name", "feed", "project_id",
                           F.col("reason").isNull().alias("_acc"))
             .join(all_p, "project_id", "left"))
    same_type = F.col("_pt") == ptype
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("_acc")).alias("accepted"),
        F.count_if(F.col("_acc") & same_type & (F.col("_st") == "O")).alias("counted"),
        F.count_if(F.col("_acc") & same_type & (F.col("_st") != "O")).alias("skipped"))
    out = log_files.select("file_name").join(per_file, "file_name", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
         for c in ("raw_lines", "accepted", "counted", "skipped")]
    out = out.select("file_name", *z)
    unknown = F.col("accepted") - F.col("counted") - F.col("skipped")
    return out.select("*", unknown.alias("unknown"), (unknown == 0).alias("ok"))


def load_ledger(totals: DataFrame, log_files: DataFrame) -> DataFrame:
    """One ledger row per file and open project, even for an empty file,
    plus the project's run state for the file's day (logs and work so far).
    A daily-only file is stamped at 00:00 of its own date with no hour."""
    f = log_files.select("file_name", "log_hour")
    day = Window.partitionBy("project_id", "log_date")
    stamp = F.col("log_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.coalesce(F.col("log_hour"), F.lit(0)), F.lit(0), F.lit(0))
    return totals.join(f, "file_name").select(
        "file_name", "project_id", stamp.alias("log_timestamp"), "log_hour",
        "work_units", F.col("row_count").alias("lines"),
        (F.col("first_date") != F.col("log_date")).alias("error"),
        F.count(F.lit(1)).over(day).alias("logs_for_day"),
        C.work(F.sum("work_units").over(day)).alias("work_for_day"))


def freshness(log_files: DataFrame, projects: DataFrame, now) -> DataFrame:
    """Per project type with a feed: the latest loaded file stamp and the
    latest day whose closing file (hour 23 or daily-only) has landed."""
    f = file_dim(log_files).filter(F.col("landed_at") <= C.lit_ts(now))
    closing = (F.col("log_hour") == 23) | F.col("log_hour").isNull()
    marks = f.groupBy("project_type").agg(
        F.max(C.file_stamp(F.col("log_date"), F.col("log_hour"))).alias("last_hour"),
        F.max(F.when(closing, F.col("log_date"))).alias("last_closed"))
    fed = set(C.FEED_PROJECT_TYPE.values())
    types = (projects.select(F.lower("project_type").alias("project_type"))
             .filter(F.col("project_type").isin(*fed)).distinct())
    return types.join(marks, "project_type", "left")


def check_day_gaps(log_files: DataFrame, fatal: bool = False) -> DataFrame:
    """Days where a feed's next log day does not directly follow its last."""
    days = log_files.select(C.feed_of(F.col("file_name")).alias("feed"), "log_date").distinct()
    w = Window.partitionBy("feed").orderBy("log_date")
    gaps = days.select("feed", F.lag("log_date").over(w).alias("previous_date"), "log_date")
    gap = F.datediff("log_date", "previous_date")
    return gaps.filter(gap > 1).select(
        "feed", "previous_date", "log_date", gap.cast("int").alias("gap_days"),
        F.lit(bool(fatal)).alias("fatal"))


def pending_logs(log_files: DataFrame, loaded, now) -> DataFrame:
    """Per feed, files due for loading after the ``loaded`` stamp, oldest
    first, with the feed's backlog. A due file still being written
    (codec ``none``) holds its feed: it and later files wait."""
    f = file_dim(log_files).withColumn("stamp", C.file_stamp(F.col("log_date"), F.col("log_hour")))
    now_ts = C.lit_ts(now)
    due = f.filter((F.col("stamp") > C.lit_ts(loaded))
                   & (F.col("stamp") <= now_ts - F.expr("INTERVAL 1 HOUR"))
                   & (F.col("landed_at") <= now_ts))
    order = Window.partitionBy("feed").orderBy("stamp", "file_name")
    held = F.max(F.when(F.col("codec") == "none", 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    due = due.select("feed", "file_name", "stamp", held.alias("_held")).filter(F.col("_held") == 0)
    return due.select(
        "feed", "file_name", "stamp",
        F.row_number().over(order).cast("int").alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("feed")).cast("int").alias("backlog"))


def route_late_rows(rows: DataFrame, log_files: DataFrame) -> DataFrame:
    """Label accepted rows: in a late file, dated before their file's date,
    after it, or on time.

    A file is late when a file of the same feed and node with a later stamp
    landed before it. That is decided per file (a window over one node's
    files) and joined back to the rows, so the rows are never sorted.
    """
    f = file_dim(log_files).select(
        "file_name", "log_date", "landed_at", "feed",
        C.node_of(F.col("file_name")).alias("node"),
        F.unix_timestamp(C.file_stamp(F.col("log_date"), F.col("log_hour"))).alias("_stamp"))
    later = (Window.partitionBy("feed", "node").orderBy(F.col("_stamp").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    f = f.select("file_name", "log_date", "landed_at",
                 F.coalesce(F.col("landed_at") > F.min("landed_at").over(later),
                            F.lit(False)).alias("late"))
    out = rows.join(f, "file_name")
    cls = (F.when(F.col("late"), F.lit("late file"))
           .when(F.col("time_stamp") < F.col("log_date"), F.lit("early"))
           .when(F.col("time_stamp") > F.col("log_date"), F.lit("after"))
           .otherwise(F.lit("on time")))
    return out.select("file_name", "time_stamp", "log_date", "email", "project_id",
                      "work_units", cls.alias("class"))


def mark_late_files(log_files: DataFrame) -> DataFrame:
    """The listing with ``late``: whether a file landed after its feed had
    closed its day. A feed closes a day when the first file of its last hour,
    or of the whole day, lands."""
    closing = F.when((F.col("log_hour") == 23) | F.col("log_hour").isNull(), F.col("landed_at"))
    day = Window.partitionBy(C.feed_of(F.col("file_name")), "log_date")
    return log_files.withColumn("late", F.coalesce(F.col("landed_at") > F.min(closing).over(day), F.lit(False)))


def late_work(rows: DataFrame, late: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project, log day and lower-cased address: the work that counts in
    the ``late`` files, and how many of them have any."""
    return (rows.join(late.select("file_name", "log_date"), "file_name")
            .filter(F.col("time_stamp") == F.col("log_date"))
            .join(project_dim(projects, "O").select("project_id", "multiplier"), "project_id")
            .groupBy("project_id", "log_date", C.email_key(F.col("email")).alias("email"))
            .agg(C.work(F.sum(F.col("work_units") * F.col("multiplier"))).alias("work_late"),
                 F.countDistinct("file_name").alias("late_files")))


# ------------------------------------------------------------------ roll-ups

def rows_of_day(rows: DataFrame, log_files: DataFrame, projects: DataFrame, day) -> DataFrame:
    """Rows of files dated ``day`` that are themselves dated ``day`` and aimed
    at an open project, with work scaled by the project's multiplier."""
    d = C.lit_date(day)
    files = log_files.filter(F.col("log_date") == d).select("file_name")
    return (rows.filter(F.col("time_stamp") == d)
            .join(files, "file_name", "left_semi")
            .join(project_dim(projects, "O").select("project_id", "multiplier"), "project_id")
            .withColumn("work_units", F.col("work_units") * F.col("multiplier"))
            .drop("multiplier"))


def rollup_emails(rows: DataFrame, log_files: DataFrame, projects: DataFrame, day) -> DataFrame:
    """Scaled work of one log day per open project and address (without
    case); the greatest spelling by byte order names the address."""
    r = rows_of_day(rows, log_files, projects, day)
    return r.groupBy("project_id", C.email_key(F.col("email")).alias("email_key")).agg(
        F.max("email").alias("email"),
        C.work(F.sum("work_units")).alias("work_units"))


def rollup_platforms(rows: DataFrame, log_files: DataFrame, projects: DataFrame, day) -> DataFrame:
    """Scaled work of one log day per open project and (cpu, os, version);
    ``rows`` should already be clamped."""
    r = rows_of_day(rows, log_files, projects, day)
    return r.groupBy("project_id", "cpu", "os", "ver").agg(
        C.work(F.sum("work_units")).alias("work_units"))


def participant_keys(participants: DataFrame) -> DataFrame:
    """Lower-cased address to the least participant id using it."""
    return participants.groupBy(C.email_key(F.col("email")).alias("email_key")) \
        .agg(F.min("id").alias("id"))


def resolve_ids(rollup: DataFrame, participants: DataFrame) -> DataFrame:
    """Attach participant ids by case-insensitive address; NULL if unknown."""
    return rollup.join(participant_keys(participants), "email_key", "left")


def number_new(addresses: DataFrame, order_by: list[str], participants: DataFrame) -> DataFrame:
    """Give each row a new ``id``, in order: the next ids that no participant
    has, after the largest one below the reserved range.

    The ``i``-th id taken above that one has a known number of free ids below
    it, so numbering new rows and taken ids together in this order skips
    exactly the taken ones. That is done only where one is in the way.
    """
    below = F.col("id") < NEW_ID_CEILING
    base, above = participants.agg(F.max(F.when(below, F.col("id"))), F.min(F.when(~below, F.col("id")))).first()
    base = base or 0
    numbered = dense_number(addresses, order_by, "_k")
    if above is None or numbered.count() < above - base:
        return numbered.withColumn("id", F.col("_k") + base).drop("_k")
    taken = dense_number(participants.filter(~below).select("id").distinct(), ["id"], "_i")
    both = numbered.withColumn("_place", 2 * F.col("_k")).unionByName(
        taken.select(F.col("id").alias("_taken"), (2 * (F.col("id") - base - F.col("_i")) + 1).alias("_place")),
        allowMissingColumns=True)
    return (dense_number(both, ["_place", "_taken"], "id", start=base + 1).filter("_taken IS NULL")
            .drop("_k", "_place", "_taken"))


def address_ids(seen: DataFrame, participants: DataFrame) -> DataFrame:
    """``email, id`` of every lower-cased address in ``seen`` (``email, date``).

    Unknown addresses get new ids in order of the first date they were seen,
    then address, so a later day never changes an id.
    """
    firsts = seen.groupBy("email").agg(F.min("date").alias("_first"))
    keys = participant_keys(participants).withColumnRenamed("email_key", "email")
    new = number_new(firsts.join(keys, "email", "left_anti"), ["_first", "email"], participants)
    return (firsts.join(keys, "email").select("email", "id")
            .unionByName(new.select("email", "id")))


def register_participants(resolved: DataFrame, participants: DataFrame, day) -> DataFrame:
    """New participant rows for the day's unknown addresses: consecutive ids
    after the largest id below one million, in address order."""
    unknown = (resolved.filter(F.col("id").isNull())
               .groupBy("email_key").agg(F.max("email").alias("email")))
    return number_new(unknown, ["email_key"], participants).select(
        "id", "email", "email_key",
        C.lit_date(day).alias("created"),
        F.lit(0).alias("listmode"),
        F.lit(0).cast("bigint").alias("retire_to"),
        F.lit(None).cast("date").alias("retire_date"))


def accumulate_day(day_work: DataFrame, day) -> DataFrame:
    """The open-day person table: work per project and participant id, with
    credit starting at the id and no team yet. ``day_work`` has ``project_id,
    date, id, work_units``."""
    r = day_work.filter(F.col("date") == C.lit_date(day))
    return r.groupBy("project_id", "id").agg(C.work(F.sum("work_units")).alias("work_units")) \
        .select("project_id", "id", F.col("id").alias("credit_id"),
                F.lit(None).cast("bigint").alias("team_id"), "work_units")


def auto_join_teams(candidates: DataFrame, team_joins: DataFrame, domain_rules: DataFrame,
                    day) -> DataFrame:
    """Team joins for submitters whose address domain has a rule and who have
    never been in a team. ``candidates`` has ``id`` and ``email``."""
    rules = broadcast_if_small(domain_rules.groupBy(F.lower("domain").alias("domain"))
                               .agg(F.min("team_id").alias("team_id")), domain_rules)
    c = candidates.select(F.col("id").alias("participant_id"),
                          C.domain_of(F.col("email")).alias("domain"))
    ever = team_joins.select("participant_id")
    return (c.join(rules, "domain")
            .join(ever, "participant_id", "left_anti")
            .groupBy("participant_id").agg(F.min("team_id").alias("team_id"))
            .select("participant_id", "team_id", C.lit_date(day).alias("join_date"),
                    F.lit(None).cast("date").alias("last_date")))


# ---------------------------------------------------------- multi-day ingest

def counted_sums(rows: DataFrame, log_files: DataFrame, projects: DataFrame, keys: list, sums: dict) -> DataFrame:
    """``project_id, log_date``, ``keys`` and ``sums`` of all rows that count for
    their day: dated as their file and aimed at an open project. ``sums`` has
    ``_work``, which comes out scaled by the project's multiplier.

    The listing has one short row for each file, so it is joined first: rows are
    then dealt out once, by the keys of the result.
    """
    totals = (rows.join(log_files.select("file_name", "log_date"), "file_name")
              .filter(F.col("time_stamp") == F.col("log_date"))
              .groupBy("project_id", "log_date", *keys).agg(*[total.alias(name) for name, total in sums.items()]))
    return (totals.join(project_dim(projects, "O").select("project_id", "multiplier"), "project_id")
            .withColumn("_work", F.col("_work") * F.col("multiplier")).drop("multiplier"))


def day_rows(rows: DataFrame, log_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Work and lines that count for their day, per open project, log day and
    lower-cased address."""
    return counted_sums(rows, log_files, projects, [C.email_key(F.col("email")).alias("email")],
                        {"_work": F.sum("work_units"), "_lines": F.count(F.lit(1))})


def ingest_totals(rows: DataFrame, log_files: DataFrame, projects: DataFrame,
                  participants: DataFrame) -> DataFrame:
    """Per project, log day and lower-cased address: id, work and lines.

    An unknown address has one new id on all days and in all projects
    (``address_ids``).
    """
    totals = day_rows(rows, log_files, projects).groupBy("project_id", "log_date", "email").agg(
        C.work(F.sum("_work")).alias("work_units"),
        F.sum("_lines").cast("bigint").alias("lines"))
    # The day totals feed both the numbering of new addresses and the final
    # join; writing them once to the checkpoint folder keeps the line scan
    # and parse from running twice.
    ensure_checkpoint_dir(totals.sparkSession)
    totals = totals.checkpoint(eager=True)
    ids = address_ids(totals.select("email", F.col("log_date").alias("date")), participants)
    return totals.join(ids, "email").select("project_id", "log_date", "email", "id",
                                            "work_units", "lines")


def repeated_credit(lines: DataFrame, log_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project and address: the lines that count, their distinct units,
    all work, and the part of it that comes from returning a unit again.

    ``lines`` has ``file_name, time_stamp, email, project_id, work_units,
    unit``. Only a unit's largest return is not repeated work. Returns are
    summed by unit first, so that a busy address brings its units, not its
    lines, to one task.
    """
    counted = (lines.join(log_files.select("file_name", "log_date"), "file_name")
               .filter(F.col("time_stamp") == F.col("log_date"))
               .join(project_dim(projects, "O").select("project_id", "multiplier"), "project_id")
               .withColumn("_work", F.col("work_units") * F.col("multiplier")))
    per_unit = counted.groupBy("project_id", C.email_key(F.col("email")).alias("email"), "unit").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_work").alias("_all"), F.max("_work").alias("_once"))
    return per_unit.groupBy("project_id", "email").agg(
        F.sum("n").cast("long").alias("lines"), F.count(F.lit(1)).alias("units"),
        C.work(F.sum("_all")).alias("work_units"), C.work(F.sum(F.col("_all") - F.col("_once"))).alias("repeated_work"))


def enroll(totals: DataFrame, participants: DataFrame, team_joins: DataFrame, domain_rules: DataFrame
           ) -> tuple[DataFrame, DataFrame]:
    """New accounts for the unknown addresses of ``totals`` (``email,
    log_date``), created on the first day seen, and their joins to the team of
    their address's domain. Both have the columns of the tables they extend."""
    keys = participant_keys(participants).withColumnRenamed("email_key", "email")
    new = (totals.groupBy("email").agg(F.min("log_date").alias("created")).join(keys, "email", "left_anti"))
    accounts = number_new(new, ["created", "email"], participants).select(
        "id", "email", F.lit(0).alias("listmode"), F.lit(0).cast("long").alias("retire_to"),
        F.lit(None).cast("date").alias("retire_date"), "created")
    joins = (auto_join_teams(accounts, team_joins, domain_rules, "1970-01-01").drop("join_date")
             .join(accounts.select(F.col("id").alias("participant_id"), F.col("created").alias("join_date")), "participant_id"))
    return accounts, joins.select("participant_id", "team_id", "join_date", "last_date")


def person_platforms(rows: DataFrame, log_files: DataFrame, projects: DataFrame,
                     participants: DataFrame) -> DataFrame:
    """Per project, account and platform: first and last day with work, and
    all work. ``rows`` are clamped. Work is summed per address and platform
    before addresses are matched to accounts."""
    pre = rows.groupBy("file_name", "project_id", "time_stamp", "cpu", "os", "ver",
                       C.email_key(F.col("email")).alias("email")).agg(F.sum("work_units").alias("_work"))
    used = (pre.join(log_files.select("file_name", "log_date"), "file_name")
            .filter(F.col("time_stamp") == F.col("log_date"))
            .join(project_dim(projects, "O").select("project_id", "multiplier"), "project_id")
            .groupBy("project_id", "email", "cpu", "os", "ver")
            .agg(F.min("log_date").alias("date"), F.max("log_date").alias("last_date"),
                 F.sum(F.col("_work") * F.col("multiplier")).alias("_work")))
    ensure_checkpoint_dir(used.sparkSession)
    used = used.checkpoint(eager=True)  # read by the numbering and by the final join
    return (used.join(address_ids(used.select("email", "date"), participants), "email")
            .groupBy("project_id", "id", "cpu", "os", "ver")
            .agg(F.min("date").alias("first_date"), F.max("last_date").alias("last_date"),
                 C.work(F.sum("_work")).alias("work_total")))


def day_platform_totals(rows: DataFrame, log_files: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project, log day and platform: scaled work of the rows that count
    for their day (``rows`` already clamped)."""
    return (counted_sums(rows, log_files, projects, ["cpu", "os", "ver"], {"_work": F.sum("work_units")})
            .groupBy("project_id", "log_date", "cpu", "os", "ver")
            .agg(C.work(F.sum("_work")).alias("work_units")))
