"""Typed access to the ledger's input tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads go through
the declared schema so that column pruning and filter pushdown reach the scan
and a changed layout fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger import schemas


ROW_TABLES = ("log_lines",)
"""Tables read row by row through heavy per-row expressions (parsing)."""


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A file written as a single Parquet row group is read by one task, so a
    parse over it would run on one core while the rest idle. When the scan
    has fewer partitions than the session's default parallelism, the rows
    are spread round-robin first. A large input already has many more splits
    than cores, so there this adds nothing and no shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


class Tables:
    """Lazy, declared-schema loader for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))
            if name in ROW_TABLES:
                df = spread(df)
            self._cache[name] = df
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
