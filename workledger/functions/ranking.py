"""Competition ranking (1, 2, 2, 4) without sorting a whole group in one task.

``rank().over(Window.partitionBy(p).orderBy(desc(v)))`` puts every row of a
group in one task; with a handful of projects and millions of people per
project, that is a handful of huge sorts. Here the rank of a value is
1 + (number of rows with a larger value), computed from the *distinct*
values only:

1. count rows per (group, value) -- map-side combined, and idle people all
   share one value, so this collapses most rows;
2. range-partition those counts by (group, value desc) and take running
   sums inside each partition;
3. add, per partition and group, the total of earlier partitions (one row
   per partition and group; with many groups, such as teams, that is no small
   table, so the join is left to adaptive execution);
4. join the rank back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.session import ensure_checkpoint_dir


def rank_desc(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a larger
    ``value``. Rows with a NULL value get a NULL rank."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    counts = df.groupBy(*group, v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n, *group, F.col("_v").desc_nulls_last()) \
        .withColumn("_part", F.spark_partition_id())
    # The range bounds are sampled; writing the counts fixes them for both uses.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    local = Window.partitionBy("_part", *group).orderBy(F.col("_v").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
    part_tot = ranged.groupBy("_part", *group).agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*group).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select("_part", *group,
                              F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_off"))
    ranks = ranged.join(offsets, ["_part", *group]).select(
        *group, "_v", (F.col("_off") + F.col("_local_before") + 1).cast("int").alias(out))
    keyed = df.withColumn("_v", v)
    return keyed.join(ranks, [*group, "_v"], "left").drop("_v")
