"""A ledger opened for one log day reads only that day's files; every
single-day job must give exactly what it gives over the whole store."""

import os

import pytest

from workledger.plans import credit
from workledger.plans.context import Ledger
from workledger.operators import ingest


@pytest.mark.parametrize("day", ["2026-03-02", "2026-03-15", "2026-03-29"])
def test_day_ledger_matches_full_store(spark, data_dir, day):
    tables = os.path.join(data_dir, "sf0.001")
    full, one = Ledger(spark, tables), Ledger(spark, tables, day=day)
    until = Ledger(spark, tables, day=day, since="2026-03-02")
    for part, make in ((until, lambda lg: credit.day_chain(lg, day)),
                       (one, lambda lg: ingest.rollup_platforms(lg.clamped, lg.t.log_files,
                                                                lg.t.projects, day))):
        a, b = make(full), make(part)
        assert a.exceptAll(b).count() == 0
        assert b.exceptAll(a).count() == 0


def test_day_ledger_reads_only_the_days_files(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    one = Ledger(spark, tables, day="2026-03-15")
    dates = {r.log_date.isoformat() for r in
             one.lines.join(one.t.log_files, "file_name").select("log_date").distinct().collect()}
    assert dates <= {"2026-03-15"}
