"""Session-level helpers: the time zone the jobs assume and where they may write scratch output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every time in the lending data is a UTC instant; rendering or truncating a timestamp
    (hour buckets, calendar days, ISO text) follows the session zone, so the jobs run in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or a folder set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder, so that tests and laptops work; a cluster session without a shared
    folder is an error, because executors could not see a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendflow-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    This cuts the lineage: later actions read the columnar copy instead of recomputing the
    plan, and the copy survives the loss of executors. Returns the frame and its folder, which
    the caller removes when done.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path
