"""Entry points of the verification jobs and the verification run itself."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.operators import identity, parse, verify
from workledger.operators.ingest import participant_keys
from workledger.plans import defaults
from workledger.plans.context import Ledger
from workledger.session import ensure_checkpoint_dir, materialize, read_written, work_path


class Verification:
    """Lazily built verification views over one folder of tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, start=defaults.SPAN_START,
                 day=None):
        """``day`` limits the lines read to that log day's files, for jobs
        that count one day's returns only."""
        self.lg = Ledger(spark, tables_dir, day=day)
        self.t = self.lg.t
        self.start = C.as_date(start)

    @cached_property
    def filtered(self) -> DataFrame:
        return parse.filter_results(self.lg.lines)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.filtered.filter("accepted")

    @cached_property
    def lookup(self) -> DataFrame:
        return identity.identity_lookup(self.t.participants)

    @cached_property
    def rows(self) -> DataFrame:
        """Accepted returns from known accounts for catalogued stubs."""
        return verify.returns(self.accepted, self.t.participants, self.t.stub_catalog)

    @cached_property
    def dated_rows(self) -> DataFrame:
        return verify.dated(self.rows, self.t.log_files)

    def results(self, day) -> DataFrame:
        return verify.results_through(self.dated_rows, self.start, day)

    def summary(self, day) -> DataFrame:
        return verify.summarize_results(self.results(day), self.lookup, self.t.stub_catalog)


def day_results(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    return verify.day_results(Verification(spark, tables_dir, day=day).dated_rows, day)


def merge_results(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    return Verification(spark, tables_dir).results(day)


def flag_repeats(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    v = Verification(spark, tables_dir)
    today = verify.day_results(v.dated_rows, day)
    return verify.flag_repeats(today, v.results(verify.prev_day(day)), v.lookup)


def summarize_results(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    return Verification(spark, tables_dir).summary(day)


def update_summary(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """The summary kept day by day from empty: each day recounts only the
    stub and answer pairs it touched. Each day's state is checkpointed to
    shared storage, so the plan never holds more than one day."""
    v = Verification(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    per_day = (v.dated_rows.groupBy("date", *verify.RESULT_KEY)
               .agg(F.sum("return_count").alias("return_count"))
               .filter(F.col("date").between(C.lit_date(v.start), C.lit_date(day)))
               .checkpoint(eager=True))
    results = per_day.limit(0).drop("date")
    summary = verify.summarize_results(results, v.lookup, v.t.stub_catalog)
    for d in defaults.span_days(v.start, C.as_date(day)):
        today = per_day.filter(F.col("date") == C.lit_date(d)).drop("date")
        results = verify.merge_results(results, today).checkpoint(eager=True)
        summary = verify.update_summary(summary, today, results, v.lookup,
                                        v.t.stub_catalog).checkpoint(eager=True)
    return summary


def correct_for_retires(spark: SparkSession, tables_dir: str, day=defaults.DAY) -> DataFrame:
    v = Verification(spark, tables_dir)
    return verify.correct_for_retires(v.results(day), v.t.participants, day)


def confirmed_stubs(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END,
                    quorum: int = defaults.QUORUM, min_client: int = defaults.MIN_CLIENT
                    ) -> DataFrame:
    v = Verification(spark, tables_dir)
    return verify.confirmed_stubs(v.summary(day), v.t.stub_catalog, quorum, min_client)


def confirmation_history(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END,
                         quorum: int = defaults.QUORUM, min_client: int = defaults.MIN_CLIENT) -> DataFrame:
    """Every answer confirmed on some day to ``day``, and whether merges undid it."""
    v = Verification(spark, tables_dir)
    since = v.dated_rows.filter(F.col("date") >= C.lit_date(v.start))
    return verify.confirmation_history(since, v.t.participants, v.t.stub_catalog, day, quorum, min_client)


def reissue_stubs(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END, out_dir: str | None = None) -> DataFrame:
    """Stubs to send out again, with what each lacks. Writes one list of them
    for each project, as text, to ``out_dir`` (a new folder of the shared
    checkpoint storage if not given)."""
    v = Verification(spark, tables_dir)
    stubs = materialize(verify.unconfirmed_stubs(v.summary(day), v.t.stub_catalog), "reissue")
    (stubs.select("project_id", "stub_marks").write.mode("overwrite").partitionBy("project_id")
     .text(out_dir or work_path(spark, "reissue-lists")))
    return stubs


def client_faults(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    """Which client builds return wrong answers to stubs whose answer is known."""
    v = Verification(spark, tables_dir)
    return verify.client_faults(v.results(day), v.summary(day))


def independent_witnesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether confirmed answers still rest on two people once those behind
    one IP address count as one."""
    v = Verification(spark, tables_dir)
    accepted = parse.filter_results(v.lg.lines, with_address=True).filter("accepted")
    keys = participant_keys(v.t.participants)
    stubs = v.t.stub_catalog.select("stub_id", "stub_marks")
    rows = (accepted.select(C.email_key(F.col("email")).alias("email_key"), "stub_marks", "nodecount", "address").distinct()
            .join(keys, "email_key").join(stubs, "stub_marks"))
    rows = verify.with_person(rows, v.lookup).withColumnRenamed("stats_id", "person")
    return verify.independent_witnesses(rows, verification_run(spark, tables_dir))


def conflicting_results(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    v = Verification(spark, tables_dir)
    return verify.conflicting_results(v.results(day), v.t.participants, v.t.stub_catalog)


def submission_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verify.submission_profile(Verification(spark, tables_dir).rows)


def suspect_submitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = Verification(spark, tables_dir)
    return verify.suspect_submitters(verify.submission_profile(v.rows), v.t.participants)


def verification_progress(spark: SparkSession, tables_dir: str, day=defaults.DAY,
                          out_dir: str | None = None) -> DataFrame:
    """How far verification is on ``day``, per catalogue project. The rows are
    added to the progress kept in ``out_dir`` (a new folder of the shared
    checkpoint storage if not given)."""
    v = Verification(spark, tables_dir)
    summary = v.summary(day)
    confirmed = verify.confirmed_pairs(summary)
    any_account = verify.returns(v.accepted, v.t.participants, v.t.stub_catalog,
                                 need_account=False)
    day_returns = verify.dated(any_account, v.t.log_files).filter(
        F.col("date") == C.lit_date(day))
    progress = verify.verification_progress(v.t.stub_catalog, summary, confirmed, day_returns, day)
    return record_progress(progress, out_dir or work_path(spark, "progress"))


def record_progress(progress: DataFrame, history_path: str) -> DataFrame:
    """Append progress rows to the history at ``history_path``, keeping an
    existing row for the same day and project unchanged. Returns the kept rows
    of the days in ``progress``."""
    spark = progress.sparkSession
    old = read_written(spark, history_path)
    new = progress if old is None else progress.join(
        old.select("rundate", "project_id"), ["rundate", "project_id"], "left_anti")
    days = progress.select("rundate").distinct()
    materialize(new, "progress").write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path).join(days, "rundate", "left_semi").select(progress.columns)


def stub_lengths(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return verify.stub_lengths(Verification(spark, tables_dir).t.stub_catalog, n)


def geometric_mean(spark: SparkSession, tables_dir: str, day=defaults.SPAN_END) -> DataFrame:
    v = Verification(spark, tables_dir)
    lengths = verify.stub_lengths(v.t.stub_catalog).select("stub_id", "length")
    rows = v.summary(day).join(lengths, "stub_id")
    return rows.groupBy("length").agg(F.count(F.lit(1)).alias("answers"),
                                      verify.geometric_mean(F.col("nodecount")).alias("gmean"))


def stub_catalog_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = Verification(spark, tables_dir)
    return verify.extend_catalog(v.t.stub_catalog, v.accepted)


def verification_run(spark: SparkSession, tables_dir: str, quorum: int = defaults.QUORUM,
                     min_client: int = defaults.MIN_CLIENT) -> DataFrame:
    """Confirmed (stub, answer) pairs over every verification return."""
    v = Verification(spark, tables_dir)
    r = verify.with_person(v.rows, v.lookup)
    pairs = r.groupBy("stub_id", "nodecount").agg(
        F.countDistinct("stats_id").alias("people"), F.max("version").alias("max_client"))
    ok = pairs.filter((F.col("people") >= quorum) & (F.col("max_client") >= min_client))
    return ok.join(v.t.stub_catalog, "stub_id").select(
        "stub_id", "stub_marks", "project_id", "nodecount", "people", "max_client")


def export_confirmed(spark: SparkSession, tables_dir: str, project: int = defaults.EXPORT_PROJECT,
                     out_dir: str | None = None) -> DataFrame:
    """Write the confirmed stubs of one project as compressed text, one in a
    line and each once, to ``out_dir`` (a new folder of the shared checkpoint
    storage if not given), and return what was written."""
    path = out_dir or work_path(spark, "confirmed")
    run = verification_run(spark, tables_dir).filter(F.col("project_id") == project)
    run.select("stub_marks").distinct().write.mode("overwrite").option("compression", "gzip").text(path)
    return spark.read.text(path).select(F.col("value").alias("stub_marks"))


# Reference SQL (DuckDB, tables registered as views under their names).

STUB_LENGTHS_SQL = r"""
SELECT stub_id, stub_marks, project_id,
       CAST(list_sum(list_transform(string_split(regexp_replace(stub_marks, '^.*/', ''), '-'),
                                    lambda x: TRY_CAST(x AS INTEGER))) AS INTEGER) AS length
FROM stub_catalog
"""

# Accepted verification returns of ruler feeds, with the account and the
# catalogue stub they match (unknown addresses and stubs drop out).
_RETURNS_SQL = r"""
WITH lines AS (
  SELECT l.file_name, string_split(l.line, ',') AS f FROM log_lines l
  WHERE l.file_name LIKE 'ogr%'),
fields AS (
  SELECT file_name, ltrim(f[3], ' ') AS email, f[4] AS stub_marks,
         TRY_CAST(f[5] AS BIGINT) AS nodecount, TRY_CAST(f[6] AS INT) AS os_type,
         TRY_CAST(f[7] AS INT) AS cpu_type, TRY_CAST(f[8] AS INT) AS version, f AS raw
  FROM lines WHERE len(f) = 9),
accepted AS (
  SELECT * FROM fields
  WHERE regexp_full_match(raw[5], '-?[0-9]+') AND nodecount IS NOT NULL
    AND regexp_full_match(raw[6], '-?[0-9]+') AND os_type IS NOT NULL
    AND regexp_full_match(raw[7], '-?[0-9]+') AND cpu_type IS NOT NULL
    AND regexp_full_match(raw[8], '-?[0-9]+') AND version IS NOT NULL
    AND NOT (version <= 8012 AND os_type = 1)
    AND (stub_marks LIKE '24%' OR stub_marks LIKE '25%')),
accounts AS (SELECT lower(email) AS key, min(id) AS id FROM participants GROUP BY lower(email)),
people AS (
  SELECT id, CASE WHEN retire_to IS NOT NULL AND retire_to <> 0 THEN retire_to ELSE id END AS stats_id
  FROM participants)
SELECT a.file_name, fl.log_date, ac.id, pe.stats_id, s.stub_id, s.stub_marks, s.project_id,
       a.nodecount, a.os_type, a.cpu_type, a.version
FROM accepted a
JOIN accounts ac ON ac.key = lower(a.email)
JOIN stub_catalog s ON s.stub_marks = a.stub_marks
JOIN people pe ON pe.id = ac.id
LEFT JOIN log_files fl ON fl.file_name = a.file_name
"""


def _merged_sql(first: str, last: str) -> str:
    return f"""
SELECT id, stub_id, nodecount, os_type, cpu_type, version, count(*) AS return_count
FROM ({_RETURNS_SQL})
WHERE log_date BETWEEN DATE '{first}' AND DATE '{last}'
GROUP BY id, stub_id, nodecount, os_type, cpu_type, version
"""


DAY_RESULTS_SQL = _merged_sql("2026-03-15", "2026-03-15")

MERGE_RESULTS_SQL = _merged_sql("2026-03-02", "2026-03-29")

SUMMARIZE_RESULTS_SQL = f"""
WITH m AS ({MERGE_RESULTS_SQL}),
people AS (
  SELECT id, CASE WHEN retire_to IS NOT NULL AND retire_to <> 0 THEN retire_to ELSE id END AS stats_id
  FROM participants)
SELECT m.stub_id, m.nodecount, s.project_id, count(DISTINCT p.stats_id) AS participants,
       max(m.version) AS max_client
FROM m JOIN people p USING (id) JOIN stub_catalog s USING (stub_id)
GROUP BY m.stub_id, m.nodecount, s.project_id
"""

CONFIRMED_STUBS_SQL = f"""
SELECT s.stub_id, s.stub_marks, s.project_id FROM stub_catalog s
WHERE s.stub_id IN (SELECT stub_id FROM ({SUMMARIZE_RESULTS_SQL})
                    WHERE participants >= 2 AND max_client >= 8014)
"""

VERIFICATION_RUN_SQL = f"""
SELECT stub_id, stub_marks, project_id, nodecount, count(DISTINCT stats_id) AS people,
       max(version) AS max_client
FROM ({_RETURNS_SQL})
GROUP BY stub_id, stub_marks, project_id, nodecount
HAVING count(DISTINCT stats_id) >= 2 AND max(version) >= 8014
"""

SUBMISSION_PROFILE_SQL = f"""
SELECT id, count(*) AS returned, count(DISTINCT stub_id) AS uniq_stubs
FROM ({_RETURNS_SQL}) GROUP BY id
"""

SUSPECT_SUBMITTERS_SQL = f"""
SELECT p.id, lower(pa.email) AS email, p.returned, p.uniq_stubs, p.returned // p.uniq_stubs AS ratio
FROM ({SUBMISSION_PROFILE_SQL}) p JOIN participants pa USING (id)
WHERE p.returned > 100 AND p.returned // p.uniq_stubs > 2
"""

CONFLICTING_RESULTS_SQL = f"""
WITH m AS ({MERGE_RESULTS_SQL}),
multi AS (SELECT stub_id FROM m GROUP BY stub_id HAVING count(DISTINCT nodecount) >= 2)
SELECT m.stub_id, s.stub_marks, m.id, lower(pa.email) AS email, m.nodecount, m.os_type,
       m.cpu_type, m.version, m.return_count
FROM m JOIN multi USING (stub_id) JOIN stub_catalog s USING (stub_id)
JOIN participants pa ON pa.id = m.id
"""
