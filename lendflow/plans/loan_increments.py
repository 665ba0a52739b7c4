"""Incremental batch ingest of the loan topic: each run reads only the records added since the last one.

A ledger names, for each run and topic partition, the offsets that were read and the folder that holds
the flat rows they gave. Rows count only once the ledger names their folder, and a ledger version is
committed as a whole. So a run that fails at any point leaves the table as it was, and its repetition
neither loses nor doubles a row.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.operators.loans import decode_records, explode_documents
from lendflow.schemas import FLAT_LOAN
from lendflow.sources.topic import Topic, read_topic_after
from lendflow.sources.versioned import VersionedTable

PARTITION = ["topic", "topic_partition"]
LEDGER = T.StructType(
    [
        T.StructField("run", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("first_offset", T.LongType()),
        T.StructField("last_offset", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("flat_rows", T.LongType()),
        T.StructField("folder", T.StringType()),
    ]
)


@dataclass(frozen=True)
class IncrementalLoans:
    """The flat loan table at ``root``, made of the rows of every finished run."""

    root: str

    @property
    def _ledger(self) -> VersionedTable:
        return VersionedTable(f"{self.root}/ledger", LEDGER)

    def ledger(self, spark: SparkSession) -> DataFrame:
        """One row per run, topic and partition from which the run read any record."""
        return self._ledger.read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        folders = [row.folder for row in self.ledger(spark).select("folder").distinct().collect()]
        if not folders:
            return spark.createDataFrame([], FLAT_LOAN)
        return spark.read.schema(FLAT_LOAN).parquet(*(f"{self.root}/{folder}" for folder in folders))

    def run(self, spark: SparkSession, topic: Topic, until: dt.datetime | None = None) -> int | None:
        """Read what no finished run has read, add its flat rows, and return the run's number.

        With ``until``, each partition is read up to its first record logged at that time or later. A run
        that finds no record changes nothing and returns None. One run at a time is assumed.
        """
        before = self.ledger(spark)
        read = before.groupBy(*PARTITION).agg(F.max("last_offset").alias("offset")).collect()
        positions = {(row.topic, row.topic_partition): row.offset for row in read}
        new = read_topic_after(spark, topic, positions, until)
        # The topic may grow between the two reads, so the second one ends where the first one did.
        found = new.groupBy(*PARTITION).agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count("*").alias("records"),
        )
        bounds = found.collect()
        if not bounds:
            return None
        seen = spark.createDataFrame(bounds, found.schema)
        ends = seen.select(*PARTITION, "last_offset")
        records = new.join(F.broadcast(ends), PARTITION).where("log_offset <= last_offset")
        folder = f"flat/{uuid.uuid4().hex}"
        flat = explode_documents(decode_records(records, keep=PARTITION), keep=PARTITION)
        flat.write.parquet(f"{self.root}/{folder}")
        number = 1 + (before.agg(F.max("run")).first()[0] or 0)
        rows = spark.read.parquet(f"{self.root}/{folder}").groupBy(*PARTITION).agg(F.count("*").alias("flat_rows"))
        noted = seen.join(rows, PARTITION, "left").select(
            F.lit(number).alias("run"),
            *PARTITION,
            "first_offset",
            "last_offset",
            "records",
            F.coalesce("flat_rows", F.lit(0)).alias("flat_rows"),
            F.lit(folder).alias("folder"),
        )
        self._ledger.commit(spark, before.unionByName(noted).coalesce(1), operation=f"run {number}")
        return number
