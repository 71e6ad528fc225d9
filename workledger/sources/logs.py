"""Raw work-log sources.

Logs arrive as files named ``<feed>YYYYMMDD-HH.<node>.log.gz`` (hourly) or
``<feed>YYYYMMDD.<node>.log.bz2`` (daily-only). The file name carries the
feed, the log date and the hour; the lines carry no header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C


def read_logs(log_lines: DataFrame) -> DataFrame:
    """Each line with the feed, log date and log hour taken from its file's
    name. Lines are passed through unchanged, repeats kept."""
    name = F.col("file_name")
    return log_lines.select(
        "file_name",
        C.feed_of(name).alias("feed"),
        C.log_date_of(name).alias("log_date"),
        C.log_hour_of(name).alias("log_hour"),
        "line")
