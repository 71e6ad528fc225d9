"""Dense, repeatable numbering of keys without a single-partition window.

``row_number().over(Window.orderBy(k))`` sorts every row in one task. Here
the keys are range-partitioned instead; each partition numbers its own rows
and adds the count of all rows in earlier partitions. Only the per-partition
counts (one row per partition) are brought together. The result is 1, 2, 3...
in key order, independent of how many partitions were used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.session import ensure_checkpoint_dir


def dense_number(df: DataFrame, order_by: list[str], name: str = "seq",
                 start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order_by`` order (keys unique).

    ``start`` may be a literal or a scalar-subquery column (for example one
    more than the largest id in use).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .withColumn("_part", F.spark_partition_id()))
    # Cut the lineage so the range bounds (sampled) are fixed for both uses.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_by))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.coalesce(F.col("_before"), F.lit(0))
                               + F.col("_local") - 1).cast("bigint"))
            .drop("_part", "_local", "_before"))
