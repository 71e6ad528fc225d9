"""Each job that has reference SQL returns the same rows as that SQL run by
DuckDB over the same tables (the smallest sample)."""

import os

import duckdb
import pytest

from workledger.plans import close, credit, ingest, verification

TABLES = ("log_lines", "log_files", "participants", "teams", "team_joins", "projects",
          "cpu_types", "os_types", "domain_rules", "stub_catalog")

CASES = {
    "read_logs": (ingest.read_logs, ingest.READ_LOGS_SQL),
    "normalize_logs": (ingest.normalize_logs, ingest.NORMALIZE_LOGS_SQL),
    "sanitize_emails": (ingest.sanitize_emails, ingest.SANITIZE_EMAILS_SQL),
    "clamp_platforms": (ingest.clamp_platforms, ingest.CLAMP_PLATFORMS_SQL),
    "batch_totals": (ingest.batch_totals, ingest.BATCH_TOTALS_SQL),
    "skipped_rows": (ingest.skipped_rows, ingest.SKIPPED_ROWS_SQL),
    "check_batch_dates": (ingest.check_batch_dates, ingest.CHECK_BATCH_DATES_SQL),
    "check_row_counts": (ingest.check_row_counts, ingest.CHECK_ROW_COUNTS_SQL),
    "rollup_emails": (ingest.rollup_emails, ingest.ROLLUP_EMAILS_SQL),
    "rollup_platforms": (ingest.rollup_platforms, ingest.ROLLUP_PLATFORMS_SQL),
    "check_day_gaps": (ingest.check_day_gaps, ingest.CHECK_DAY_GAPS_SQL),
    "freshness": (ingest.freshness, ingest.FRESHNESS_SQL),
    "pending_logs": (ingest.pending_logs, ingest.PENDING_LOGS_SQL),
    "restate_late_files": (close.restate_late_files, close.RESTATE_LATE_FILES_SQL),
    "propagate_blocks": (credit.propagate_blocks, credit.PROPAGATE_BLOCKS_SQL),
    "identity_lookup": (credit.identity_lookup, credit.IDENTITY_LOOKUP_SQL),
    "apply_identity_changes": (credit.apply_identity_changes, credit.APPLY_IDENTITY_CHANGES_SQL),
    "sync_blocked_teams": (credit.sync_blocked_teams, credit.SYNC_BLOCKED_TEAMS_SQL),
    "stub_lengths": (verification.stub_lengths, verification.STUB_LENGTHS_SQL),
    "day_results": (verification.day_results, verification.DAY_RESULTS_SQL),
    "merge_results": (verification.merge_results, verification.MERGE_RESULTS_SQL),
    "summarize_results": (verification.summarize_results, verification.SUMMARIZE_RESULTS_SQL),
    "confirmed_stubs": (verification.confirmed_stubs, verification.CONFIRMED_STUBS_SQL),
    "verification_run": (verification.verification_run, verification.VERIFICATION_RUN_SQL),
    "submission_profile": (verification.submission_profile, verification.SUBMISSION_PROFILE_SQL),
    "suspect_submitters": (verification.suspect_submitters, verification.SUSPECT_SUBMITTERS_SQL),
    "conflicting_results": (verification.conflicting_results,
                            verification.CONFLICTING_RESULTS_SQL),
}


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def canonical(rows):
    return sorted(tuple(repr(v) for v in row) for row in rows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_dir, "sf0.001")
    cols, want = duck_rows(sql, tables_dir)
    df = job(spark, tables_dir)
    assert df.columns == cols
    assert canonical(df.collect()) == canonical(want)
