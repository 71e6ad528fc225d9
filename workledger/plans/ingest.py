"""Entry points of the ingest jobs: ``(spark, tables_dir, **params) -> DataFrame``.

Each function reads the tables under ``tables_dir`` and returns its result
lazily; the caller decides whether to collect, count or write it. The hourly
ingest as a whole, with its side tables, is ``run_hourly_ingest``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import clean, ingest, parse
from workledger.plans import defaults
from workledger.plans.context import Ledger
from workledger.session import materialize, read_written, work_path
from workledger.sources.logs import read_logs as _read_logs


def read_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with its feed, log date and log hour from the file name."""
    return _read_logs(Ledger(spark, tables_dir).t.log_lines)


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_logs(Ledger(spark, tables_dir).t.log_lines)


def recover_ragged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.recover_ragged(Ledger(spark, tables_dir).t.log_lines)


def normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Ledger(spark, tables_dir).normalized


def quarantine_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return parse.quarantine_logs(None, parsed=lg.parsed)


def detail_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return parse.detail_logs(None, parsed=lg.parsed)


def filter_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.filter_results(Ledger(spark, tables_dir).t.log_lines)


def sanitize_emails(spark: SparkSession, tables_dir: str,
                    fallback: str = clean.DEFAULT_FALLBACK) -> DataFrame:
    return Ledger(spark, tables_dir, fallback).sanitized


def clamp_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return clean.clamp_platforms(lg.normalized, lg.t.cpu_types, lg.t.os_types)


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.batch_totals(lg.sanitized, lg.t.log_files, lg.t.projects).drop("log_date")


def skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.skipped_rows(lg.normalized, lg.t.projects)


def check_batch_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.check_batch_dates(ingest.batch_totals(lg.sanitized, lg.t.log_files, lg.t.projects))


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.check_row_counts(lg.parsed, lg.t.log_files, lg.t.projects)


def check_day_gaps(spark: SparkSession, tables_dir: str, fatal: bool = False) -> DataFrame:
    return ingest.check_day_gaps(Ledger(spark, tables_dir).t.log_files, fatal)


def load_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    totals = ingest.batch_totals(lg.sanitized, lg.t.log_files, lg.t.projects)
    return ingest.load_ledger(totals, lg.t.log_files)


def freshness(spark: SparkSession, tables_dir: str, now=defaults.FRESHNESS_NOW) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.freshness(lg.t.log_files, lg.t.projects, now)


def pending_logs(spark: SparkSession, tables_dir: str, loaded=defaults.LOADED,
                 now=defaults.NOW) -> DataFrame:
    return ingest.pending_logs(Ledger(spark, tables_dir).t.log_files, loaded, now)


def route_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = Ledger(spark, tables_dir)
    return ingest.route_late_rows(lg.normalized, lg.t.log_files)


def rollup_emails(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    lg = Ledger(spark, tables_dir, day=day)
    return ingest.rollup_emails(lg.sanitized, lg.t.log_files, lg.t.projects, day)


def rollup_platforms(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    lg = Ledger(spark, tables_dir, day=day)
    return ingest.rollup_platforms(lg.clamped, lg.t.log_files, lg.t.projects, day)


def _resolved(lg: Ledger, day) -> DataFrame:
    roll = ingest.rollup_emails(lg.sanitized, lg.t.log_files, lg.t.projects, day)
    return ingest.resolve_ids(roll, lg.t.participants)


def resolve_ids(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    return _resolved(Ledger(spark, tables_dir, day=day), day)


def register_participants(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    lg = Ledger(spark, tables_dir, day=day)
    return ingest.register_participants(_resolved(lg, day), lg.t.participants, day)


def auto_join_teams(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    lg = Ledger(spark, tables_dir, day=day)
    resolved = _resolved(lg, day)
    registered = ingest.register_participants(resolved, lg.t.participants, day)
    candidates = (resolved.filter(F.col("id").isNotNull()).select("id", "email")
                  .unionByName(registered.select("id", "email")))
    return ingest.auto_join_teams(candidates, lg.t.team_joins, lg.t.domain_rules, day)


def hourly_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project, log day and cleaned lower-case address: id, work, lines."""
    lg = Ledger(spark, tables_dir)
    return ingest.ingest_totals(lg.sanitized, lg.t.log_files, lg.t.projects, lg.t.participants)


def person_platforms(spark: SparkSession, tables_dir: str, start=defaults.SPAN_START,
                     end=defaults.SPAN_END) -> DataFrame:
    """Which platforms did each account's work from ``start`` to ``end``."""
    lg = Ledger(spark, tables_dir, day=end, since=start)
    files = lg.t.log_files.filter(F.col("log_date") >= C.lit_date(start))
    return ingest.person_platforms(lg.clamped, files, lg.t.projects, lg.t.participants)


def repeated_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each submitter's work comes from returning units again. The
    two digits that open a ruler unit do not tell units apart."""
    lg = Ledger(spark, tables_dir)
    unit = F.when(F.col("feed").isin(*C.RULER_FEEDS), F.regexp_replace("unit", "^[0-9]{2}/", "")).otherwise(F.col("unit"))
    lines = parse.accepted_lines(lg.parsed).select(
        "file_name", F.to_date("return_time").alias("time_stamp"), "email", "project_id",
        C.work(F.col("size")).alias("work_units"), unit.alias("unit"))
    return ingest.repeated_credit(clean.sanitize_emails(lines, lg.fallback), lg.t.log_files, lg.t.projects)


def enroll_newcomers(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END, out_dir: str | None = None) -> DataFrame:
    """Register the unknown addresses of all days to ``day`` for good, join
    them to their domains' teams, and return the work each brings.

    Accounts and joins are stored in ``out_dir`` (a new folder of the shared
    checkpoint storage if not given), by the day they are from. A later run
    finds the stored accounts and adds only those that are still missing.
    """
    out = out_dir or work_path(spark, "accounts")
    lg = Ledger(spark, tables_dir, day=day, since=defaults.SPAN_START)
    t = lg.t
    files = t.log_files.filter(F.col("log_date") >= C.lit_date(defaults.SPAN_START))
    totals = materialize(ingest.day_rows(lg.sanitized, files, t.projects).groupBy("project_id", "log_date", "email")
                         .agg(C.work(F.sum("_work")).alias("work_units")), "totals")
    accounts = read_written(spark, f"{out}/participants", t.participants.schema)
    joins = read_written(spark, f"{out}/team_joins", t.team_joins.schema)
    new, joined = ingest.enroll(totals, t.participants.unionByName(accounts), t.team_joins.unionByName(joins), t.domain_rules)
    new = materialize(new, "new-accounts")
    joined = materialize(joined, "new-joins")
    new.write.mode("append").partitionBy("created").parquet(f"{out}/participants")
    joined.write.mode("append").partitionBy("join_date").parquet(f"{out}/team_joins")
    accounts = read_written(spark, f"{out}/participants", t.participants.schema)
    joins = read_written(spark, f"{out}/team_joins", t.team_joins.schema).select(F.col("participant_id").alias("id"), "team_id")
    work = totals.groupBy("project_id", "email").agg(C.work(F.sum("work_units")).alias("work_units"))
    return (work.join(accounts.select("email", "id", "created"), "email").join(joins, "id", "left")
            .select("project_id", F.col("email").alias("email_key"), "id", "created", "team_id", "work_units"))


def run_hourly_ingest(spark: SparkSession, tables_dir: str, out_dir: str,
                      strict: bool = False) -> dict[str, str]:
    """The whole hourly ingest with its side tables, written under ``out_dir``.

    Writes: quarantined lines with reasons, rows routed off their day, the
    per-file load ledger, per-file date violations, platform day totals,
    newly registered participants, automatic team joins and the person day
    totals. With ``strict=True`` a file whose earliest row predates its date
    stops the run before anything is written.
    """
    lg = Ledger(spark, tables_dir)
    t = lg.t
    parsed = lg.parsed.persist()
    out = {name: f"{out_dir.rstrip('/')}/{name}" for name in (
        "quarantine", "routed", "ledger", "date_violations", "platform_day",
        "new_participants", "team_joins_added", "person_day")}
    totals = ingest.batch_totals(lg.sanitized, t.log_files, t.projects).persist()
    violations = ingest.check_batch_dates(totals)
    early = violations.filter(F.col("first_date") < F.col("log_date"))
    if strict and not early.isEmpty():
        raise ValueError("a log file has rows dated before the file's own date")
    parse.quarantine_logs(None, parsed=parsed).write.mode("overwrite").parquet(out["quarantine"])
    routed = ingest.route_late_rows(lg.normalized, t.log_files)
    routed.filter(F.col("class") != "on time").write.mode("overwrite").parquet(out["routed"])
    ingest.load_ledger(totals, t.log_files).write.mode("overwrite").parquet(out["ledger"])
    violations.write.mode("overwrite").parquet(out["date_violations"])
    platform = ingest.day_platform_totals(lg.clamped, t.log_files, t.projects)
    platform.write.mode("overwrite").partitionBy("project_id", "log_date").parquet(out["platform_day"])
    person = ingest.ingest_totals(lg.sanitized, t.log_files, t.projects, t.participants)
    person.write.mode("overwrite").partitionBy("project_id", "log_date").parquet(out["person_day"])
    person = spark.read.parquet(out["person_day"])
    known = ingest.participant_keys(t.participants).select("id")
    new = (person.join(known, "id", "left_anti")
           .groupBy("id").agg(F.max("email").alias("email"), F.min("log_date").alias("created"))
           .select("id", "email", "created", F.lit(0).alias("listmode"),
                   F.lit(0).cast("bigint").alias("retire_to"),
                   F.lit(None).cast("date").alias("retire_date")))
    new.write.mode("overwrite").parquet(out["new_participants"])
    first_seen = person.groupBy("id").agg(F.max("email").alias("email"),
                                          F.min("log_date").alias("join_date"))
    joins = ingest.auto_join_teams(first_seen, t.team_joins, t.domain_rules, defaults.SPAN_START)
    joins = (joins.drop("join_date").join(first_seen.select(F.col("id").alias("participant_id"),
                                                            "join_date"), "participant_id")
             .select("participant_id", "team_id", "join_date", "last_date"))
    joins.write.mode("overwrite").parquet(out["team_joins_added"])
    parsed.unpersist()
    totals.unpersist()
    return out


# Reference SQL (DuckDB, tables registered as views under their names) that
# states independently what some of the jobs above return.

READ_LOGS_SQL = r"""
SELECT file_name,
       nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)', 1), '') AS feed,
       CAST(try_strptime(nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)([0-9]{8})', 2), ''),
                         '%Y%m%d') AS DATE) AS log_date,
       TRY_CAST(nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)[0-9]{8}-([0-9]{2})', 2), '')
                AS INTEGER) AS log_hour,
       line
FROM log_lines
"""

CHECK_DAY_GAPS_SQL = r"""
WITH days AS (
  SELECT DISTINCT nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)', 1), '') AS feed, log_date
  FROM log_files),
pairs AS (
  SELECT feed, lag(log_date) OVER (PARTITION BY feed ORDER BY log_date) AS previous_date, log_date
  FROM days)
SELECT feed, previous_date, log_date, CAST(date_diff('day', previous_date, log_date) AS INTEGER) AS gap_days,
       false AS fatal
FROM pairs WHERE date_diff('day', previous_date, log_date) > 1
"""

FRESHNESS_SQL = r"""
WITH f AS (
  SELECT CASE nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)', 1), '')
           WHEN 'ogr' THEN 'ogr' WHEN 'ogrng' THEN 'ogrng' WHEN 'rc572' THEN 'rc5' WHEN 'rc564' THEN 'rc5-64'
         END AS project_type,
         log_date, log_hour
  FROM log_files WHERE landed_at <= TIMESTAMP '2026-03-20 12:00:00'),
m AS (
  SELECT project_type,
         max(CAST(log_date AS TIMESTAMP) + to_hours(coalesce(log_hour, 23))) AS last_hour,
         max(CASE WHEN log_hour = 23 OR log_hour IS NULL THEN log_date END) AS last_closed
  FROM f GROUP BY project_type),
t AS (
  SELECT DISTINCT lower(project_type) AS project_type FROM projects
  WHERE lower(project_type) IN ('ogr', 'ogrng', 'rc5', 'rc5-64'))
SELECT t.project_type, m.last_hour, m.last_closed FROM t LEFT JOIN m USING (project_type)
"""

PENDING_LOGS_SQL = r"""
WITH f AS (
  SELECT nullif(regexp_extract(file_name, '^(ogrng|ogr|rc572|rc564)', 1), '') AS feed, file_name, codec,
         CAST(log_date AS TIMESTAMP) + to_hours(coalesce(log_hour, 23)) AS stamp, landed_at
  FROM log_files),
due AS (
  SELECT * FROM f
  WHERE stamp > TIMESTAMP '2026-03-15 23:00:00' AND stamp <= TIMESTAMP '2026-03-19 23:00:00'
    AND landed_at <= TIMESTAMP '2026-03-20 00:00:00'),
held AS (
  SELECT *, max(CASE WHEN codec = 'none' THEN 1 ELSE 0 END)
              OVER (PARTITION BY feed ORDER BY stamp, file_name
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
  FROM due)
SELECT feed, file_name, stamp,
       CAST(row_number() OVER (PARTITION BY feed ORDER BY stamp, file_name) AS INTEGER) AS seq,
       CAST(count(*) OVER (PARTITION BY feed) AS INTEGER) AS backlog
FROM held WHERE h = 0
"""


def _sql_file(name: str) -> str:
    return (Path(__file__).parent / name).read_text()


# Feed of a file and the project type it loads into (DuckDB expressions).
_FEED = ("CASE WHEN file_name LIKE 'ogrng%' THEN 'ogrng' WHEN file_name LIKE 'ogr%' THEN 'ogr' "
         "WHEN file_name LIKE 'rc572%' THEN 'rc572' WHEN file_name LIKE 'rc564%' THEN 'rc564' END")
_FEED_TYPE = (f"CASE {_FEED} WHEN 'ogr' THEN 'ogr' WHEN 'ogrng' THEN 'ogrng' "
              "WHEN 'rc572' THEN 'rc5' WHEN 'rc564' THEN 'rc5-64' END")

NORMALIZE_LOGS_SQL = _sql_file("normalized_lines.sql")

SANITIZE_EMAILS_SQL = f"""
WITH normalized AS ({NORMALIZE_LOGS_SQL}),
trimmed AS (SELECT *, ltrim(email, ' ') AS e FROM normalized)
SELECT file_name, time_stamp,
       CASE WHEN e NOT LIKE '%@%' OR e LIKE '%@%@%' OR e LIKE '@%' OR e LIKE '%@'
                 OR contains(e, '[ <>]') THEN 'bad-address@fallback.invalid' ELSE e END AS email,
       project_id, work_units, os, cpu, ver
FROM trimmed
"""

CLAMP_PLATFORMS_SQL = f"""
WITH normalized AS ({NORMALIZE_LOGS_SQL}),
m AS (SELECT (SELECT max(cpu) FROM cpu_types) AS max_cpu, (SELECT max(os) FROM os_types) AS max_os)
SELECT file_name, time_stamp, email, project_id, work_units,
       CASE WHEN os < 0 OR os > coalesce(max_os + 20, os) THEN 0 ELSE os END AS os,
       CASE WHEN cpu < 0 OR cpu > coalesce(max_cpu + 20, cpu) THEN 0 ELSE cpu END AS cpu,
       ver
FROM normalized, m
"""

BATCH_TOTALS_SQL = f"""
WITH rows AS ({SANITIZE_EMAILS_SQL}),
slots AS (
  SELECT f.file_name, f.log_date, p.project_id, p.work_unit_import_multiplier AS mult
  FROM log_files f JOIN projects p
    ON lower(p.project_type) = {_FEED_TYPE.replace('file_name', 'f.file_name')} AND p.status = 'O'),
agg AS (
  SELECT file_name, project_id, min(time_stamp) AS first_date, count(*) AS row_count,
         sum(work_units) AS work
  FROM rows GROUP BY file_name, project_id)
SELECT s.file_name, s.project_id, coalesce(a.first_date, s.log_date) AS first_date,
       coalesce(a.row_count, 0) AS row_count,
       CAST(coalesce(a.work, 0) * s.mult AS DECIMAL(22,0)) AS work_units
FROM slots s LEFT JOIN agg a ON a.file_name = s.file_name AND a.project_id = s.project_id
"""

SKIPPED_ROWS_SQL = f"""
WITH rows AS ({NORMALIZE_LOGS_SQL})
SELECT r.file_name, r.project_id, count(*) AS skipped
FROM rows r JOIN projects p
  ON p.project_id = r.project_id AND p.status <> 'O'
 AND lower(p.project_type) = {_FEED_TYPE.replace('file_name', 'r.file_name')}
GROUP BY r.file_name, r.project_id
"""

CHECK_BATCH_DATES_SQL = f"""
WITH totals AS ({BATCH_TOTALS_SQL})
SELECT t.file_name, t.project_id, t.first_date, f.log_date
FROM totals t JOIN log_files f USING (file_name)
WHERE t.row_count > 0 AND t.first_date <> f.log_date
"""

CHECK_ROW_COUNTS_SQL = f"""
WITH raw AS (SELECT file_name, count(*) AS n FROM log_lines GROUP BY file_name),
acc AS (SELECT file_name, count(*) AS n FROM ({NORMALIZE_LOGS_SQL}) GROUP BY file_name),
cnt AS (SELECT file_name, sum(row_count) AS n FROM ({BATCH_TOTALS_SQL}) GROUP BY file_name),
skp AS (SELECT file_name, sum(skipped) AS n FROM ({SKIPPED_ROWS_SQL}) GROUP BY file_name),
j AS (
  SELECT f.file_name, coalesce(raw.n, 0) AS raw_lines, coalesce(acc.n, 0) AS accepted,
         CAST(coalesce(cnt.n, 0) AS BIGINT) AS counted, CAST(coalesce(skp.n, 0) AS BIGINT) AS skipped
  FROM log_files f LEFT JOIN raw USING (file_name) LEFT JOIN acc USING (file_name)
       LEFT JOIN cnt USING (file_name) LEFT JOIN skp USING (file_name))
SELECT file_name, raw_lines, accepted, counted, skipped, accepted - counted - skipped AS unknown,
       accepted - counted - skipped = 0 AS ok
FROM j
"""

ROLLUP_EMAILS_SQL = f"""
WITH rows AS ({SANITIZE_EMAILS_SQL})
SELECT r.project_id, lower(r.email) AS email_key, max(r.email) AS email,
       CAST(sum(r.work_units * p.work_unit_import_multiplier) AS DECIMAL(22,0)) AS work_units
FROM rows r JOIN log_files f USING (file_name)
JOIN projects p ON p.project_id = r.project_id AND p.status = 'O'
WHERE f.log_date = DATE '2026-03-15' AND r.time_stamp = DATE '2026-03-15'
GROUP BY r.project_id, lower(r.email)
"""

ROLLUP_PLATFORMS_SQL = f"""
WITH rows AS ({CLAMP_PLATFORMS_SQL})
SELECT r.project_id, r.cpu, r.os, r.ver,
       CAST(sum(r.work_units * p.work_unit_import_multiplier) AS DECIMAL(22,0)) AS work_units
FROM rows r JOIN log_files f USING (file_name)
JOIN projects p ON p.project_id = r.project_id AND p.status = 'O'
WHERE f.log_date = DATE '2026-03-15' AND r.time_stamp = DATE '2026-03-15'
GROUP BY r.project_id, r.cpu, r.os, r.ver
"""
