"""Stores the history of the calls table, and reads the table as it stood after a past batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators import call_history as ops
from lendflow.operators.calls import validate_call_updates
from lendflow.session import materialize
from lendflow.sources.files import write_parquet
from lendflow.sources.fs import remove_tree


@dataclass(frozen=True)
class CallArchive:
    """A folder with the commit log of the calls table and every version of its rows."""

    root: str

    def commits(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/commits")

    def versions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/versions")

    def after_batch(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        """The calls table as it stood after ``batch_id``; None means after the load.

        A batch that was rejected, or never arrived, left the table as the accepted ones before it did.
        """
        done = F.col("batch_id").isNull() if batch_id is None else F.coalesce(F.col("batch_id") <= batch_id, F.lit(True))
        version = self.commits(spark).where(done).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
        return ops.calls_as_of(self.versions(spark), version)


def archive_calls(spark: SparkSession, loaded: DataFrame | None, updates: DataFrame, root: str) -> CallArchive:
    """Write the archive of a calls table that was ``loaded`` and then changed by all ``updates`` batches.

    ``loaded`` is None if the load was refused; the batches then start from an empty table. An earlier
    archive in the folder is replaced. Each change row is converted and checked once.
    """
    writes, staging = materialize(ops.batch_writes(validate_call_updates(updates)), "call-writes")
    try:
        archive = CallArchive(root)
        write_parquet(ops.commit_history(loaded, writes), f"{root}/commits")
        write_parquet(ops.call_versions(loaded, writes, archive.commits(spark)), f"{root}/versions")
    finally:
        remove_tree(spark, staging)
    return archive
