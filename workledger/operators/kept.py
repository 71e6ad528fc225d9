"""Tables that are kept by day and change all at once.

Each table has one folder for each of its days. Which folders are valid is
named by a list that is written anew with every change; readers go by the
newest complete list. So a job first writes all folders of a day, unseen, and
then shows them together by writing the next list. Whatever a job leaves behind
that breaks off before is never seen. One job at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workledger.session import read_written

LIST = pa.schema([("table", pa.string()), ("date", pa.date32()), ("path", pa.string()),
                  ("withheld", pa.list_(pa.int32()))])


@dataclass(frozen=True)
class Part:
    """One day of a table. ``path`` is None for a day without rows; the rows
    of ``withheld`` projects are not shown to readers."""

    table: str
    date: dt.date
    path: str | None
    withheld: tuple[int, ...] = ()


class KeptTables:
    """The tables under ``root``; ``schemas`` has the columns of each, with
    ``date`` last."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        lists = read_written(spark, f"{self.root}/lists")
        self.version = 0 if lists is None else lists.agg(F.max("version")).first()[0]
        self.parts: tuple[Part, ...] = ()
        if self.version:
            rows = lists.filter(F.col("version") == self.version).collect()  # one for each table and day
            self.parts = tuple(Part(r["table"], r["date"], r["path"], tuple(r["withheld"]))
                               for r in rows if r["table"] is not None)

    def days(self, table: str) -> list[dt.date]:
        return sorted(p.date for p in self.parts if p.table == table)

    def write_day(self, table: str, day: dt.date, rows: DataFrame) -> Part:
        """Store ``rows`` as one day of ``table``, not yet seen by readers."""
        path = f"{self.root}/{table}/job={uuid.uuid4().hex[:12]}/date={day}"
        rows.select(*self._columns(table)).write.parquet(path)
        return Part(table, day, path)

    def write_days(self, table: str, rows: DataFrame, days: Iterable[dt.date]) -> dict[dt.date, Part]:
        """The same for several days at once, told apart by ``date``."""
        folder = f"{self.root}/{table}/job={uuid.uuid4().hex[:12]}"
        rows.select(*self._columns(table), "date").write.partitionBy("date").parquet(folder)
        written = self.spark.read.schema(self.schemas[table]).parquet(folder)
        filled = {r["date"] for r in written.select("date").distinct().collect()}
        return {d: Part(table, d, f"{folder}/date={d}" if d in filled else None) for d in days}

    def switch(self, new: Iterable[Part], drop: Callable[[Part], bool] = lambda part: False) -> None:
        """Show ``new`` parts, in place of those of the same table and day,
        and hide the parts that ``drop`` picks, all in one step."""
        new = tuple(new)
        replaced = {(p.table, p.date) for p in new}
        parts = tuple(p for p in self.parts if not drop(p) and (p.table, p.date) not in replaced) + new
        rows = [(p.table, p.date, p.path, list(p.withheld)) for p in parts] or [(None, None, None, [])]
        listed = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), LIST.types)], schema=LIST)
        (self.spark.createDataFrame(listed).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.root}/lists/version={self.version + 1}"))
        self.version, self.parts = self.version + 1, parts

    def read(self, table: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The valid rows of ``table``, from ``first`` to ``last`` if given."""
        parts = [p for p in self.parts if p.table == table
                 and (first is None or p.date >= first) and (last is None or p.date <= last)]
        rows = self.open(parts, table)
        for part in parts:
            if part.withheld:
                rows = rows.filter((F.col("date") != F.lit(part.date)) | ~F.col("project_id").isin(*part.withheld))
        return rows

    def open(self, parts: Iterable[Part], table: str) -> DataFrame:
        """All rows of these parts, seen or not."""
        paths = [p.path for p in parts if p.path]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return (self.spark.read.schema(self.schemas[table]).option("basePath", f"{self.root}/{table}")
                .parquet(*paths).drop("job"))

    def _columns(self, table: str) -> list[Column]:
        return [F.col(c.name).cast(c.dataType) for c in StructType.fromDDL(self.schemas[table]) if c.name != "date"]
