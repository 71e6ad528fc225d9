"""Log files without lines, as feeds send them, are ordinary input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from workledger import schemas
from workledger.plans import close, history
from workledger.sources.tables import Tables

DAY = dt.date(2026, 3, 5)


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """The smallest sample, with the listed files of one day, all of them empty."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = Tables(spark, os.path.join(data_dir, "sf0.001"))
    for name in schemas.TABLES:
        rows = given[name]
        if name == "log_lines":
            rows = rows.filter("false")
        if name == "log_files":
            rows = rows.filter(F.col("log_date") == F.lit(DAY))
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_history_and_close_without_work(spark, tables):
    assert history.rewrite_team_history(spark, tables).count() == 0
    audit = close.close_day_audit(spark, tables, "2026-03-04")
    assert audit.filter("ok AND lhs = 0").count() == audit.count() > 0
