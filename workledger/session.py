"""Session settings and shared-storage helpers.

Jobs never pick storage paths of their own on a cluster: lineage is cut by
writing to the folder named by ``spark.checkpoint.dir``, which the cluster
configures to point at shared storage. Only a session without that setting
(a laptop, a test) gets a scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "workledger") -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Only a session on one
    machine may name none and gets a local folder; executors elsewhere could
    not see that."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="workledger-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def read_written(spark: SparkSession, path: str, schema: str | StructType | None = None
                 ) -> DataFrame | None:
    """The table at ``path``. While it has no rows yet: an empty one with the
    columns of ``schema``, or None if that is not given. Any other failure to
    read is raised: taking it for an empty table could reissue ids or add a
    day twice."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None if schema is None else spark.createDataFrame([], schema)
        raise


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage.

    Used between the days of a multi-day fold so that one day's plan never
    contains the previous days' plans, and so that a lost executor recomputes
    from the written table instead of from the start of the span.
    """
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
