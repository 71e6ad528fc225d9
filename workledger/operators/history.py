"""Standings from day to day, tables written by day, and import text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.functions import columns as C
from workledger.schemas import IMPORT


def advance(standings: DataFrame, work: DataFrame, keys: list[str], day) -> DataFrame:
    """One day of the standings fold: everyone's ``work_today`` resets;
    accounts active today add their work, move ``last_date`` to the day and,
    if new, start on it. ``work`` has ``keys`` and ``work_units``."""
    d = C.lit_date(day)
    w = work.groupBy(*keys).agg(F.sum("work_units").alias("_w"))
    j = standings.select(*keys, "first_date", "last_date", "work_total").join(w, keys, "full_outer")
    active = F.col("_w").isNotNull()
    return j.select(
        *keys,
        F.coalesce(F.col("first_date"), d).alias("first_date"),
        F.when(active, d).otherwise(F.col("last_date")).alias("last_date"),
        C.work(F.coalesce(F.col("_w"), F.lit(0))).alias("work_today"),
        C.work(F.coalesce(F.col("work_total"), F.lit(0)) + F.coalesce(F.col("_w"), F.lit(0)))
        .alias("work_total"))


def write_days(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing exactly the
    partitions it contains (a rerun of a day overwrites, never adds)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_import_text(rows: DataFrame, path: str) -> None:
    """Write import rows as headerless, unquoted comma-separated text, dates
    as ``YYYY-MM-DD`` -- the form a bulk loader reads back."""
    cols = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in IMPORT.fields]
    rows.select(F.concat_ws(",", *cols).alias("value")).write.mode("overwrite").text(path)


def load_delimited(spark, path: str) -> DataFrame:
    """Typed load of headerless comma-separated import text, quoting off and
    an empty field read as NULL. A line that does not fit the declared
    seven-column schema (wrong count, or a value that is not of its type) is
    kept with ``bad`` true and its fields NULL."""
    f = F.split(F.col("value"), ",", -1)
    raw = spark.read.text(path).select(f.alias("_f"))

    def field(i: int):
        v = F.try_element_at(F.col("_f"), F.lit(i + 1))
        return F.when(v != "", v)

    typed, fits = [], [F.size(F.col("_f")) == len(IMPORT.fields)]
    for i, fld in enumerate(IMPORT.fields):
        text = field(i)
        if fld.dataType.typeName() == "date":
            value = F.try_to_date(text, "yyyy-MM-dd")
        elif fld.dataType.typeName() == "string":
            value = text
        else:
            value = text.try_cast(fld.dataType)
        typed.append((fld.name, value))
        fits.append(text.isNull() | value.isNotNull())
    ok = fits[0]
    for c in fits[1:]:
        ok = ok & c
    rows = raw.select(*[v.alias(n) for n, v in typed], F.coalesce(~ok, F.lit(True)).alias("bad"))
    return rows.select(*[F.when(~F.col("bad"), F.col(n)).alias(n) for n, _ in typed], "bad")
