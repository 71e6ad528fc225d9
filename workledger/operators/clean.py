"""Cleaning of normalized rows: submitter addresses and platform codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FALLBACK = "bad-address@fallback.invalid"
"""Account that receives work sent from unusable addresses, so no work is lost."""

CLAMP_MARGIN = 20
"""Codes up to this far above the largest known code are kept (new clients)."""


def bad_address(email):
    """True for an address that cannot identify a person: no ``@``, more
    than one, one at either end, or the literal text ``[ <>]``. The last test
    is a ``LIKE`` pattern whose brackets are literal text, not a class."""
    return (~email.like("%@%")
            | email.like("%@%@%")
            | email.like("@%")
            | email.like("%@")
            | email.contains("[ <>]"))


def sanitize_emails(rows: DataFrame, fallback: str = DEFAULT_FALLBACK) -> DataFrame:
    """Trim leading spaces and credit unusable addresses to ``fallback``.

    Row count and total work are unchanged; only ``email`` is rewritten.
    """
    trimmed = F.ltrim(F.col("email"))
    cleaned = F.when(F.coalesce(bad_address(trimmed), F.lit(True)), F.lit(fallback)) \
        .otherwise(trimmed)
    return rows.withColumn("email", cleaned)


def clamp_platforms(rows: DataFrame, cpus: DataFrame, oses: DataFrame,
                    margin: int = CLAMP_MARGIN) -> DataFrame:
    """Replace CPU and OS codes outside ``[0, largest known + margin]`` by 0.

    The largest known codes are scalar subqueries over the code tables, so
    the row side is never joined or shuffled. With an empty code table the
    bound is NULL and only negative codes are replaced.
    """
    max_cpu = cpus.select(F.max("cpu")).scalar()
    max_os = oses.select(F.max("os")).scalar()

    def clamp(col: str, top):
        c = F.col(col)
        inside = c.between(F.lit(0), top + margin)
        return F.when(F.coalesce(inside, c >= 0), c).otherwise(F.lit(0))

    return rows.withColumn("cpu", clamp("cpu", max_cpu)).withColumn("os", clamp("os", max_os))
