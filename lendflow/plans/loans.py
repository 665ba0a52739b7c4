"""Loan event jobs: batch rebuild of the flat table, dashboard metrics, publishing and repairing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.loans import (
    DASHBOARD_METRICS,
    dashboard_metrics,
    encode_events,
    flatten_loan_events,
    preview,
)
from lendflow.operators.repairs import REPAIRED, repair_loan_messages
from lendflow.schemas import FLAT_LOAN_COLUMNS
from lendflow.session import shared_dir
from lendflow.sources.files import write_csv, write_parquet
from lendflow.sources.topic import Topic, read_topic, write_topic


def run_loan_batch(
    spark: SparkSession, topic: Topic, out: str, preview_out: str, preview_rows: int = 100
) -> DataFrame:
    """Rebuild the flat loan table from the whole topic, then write a CSV preview of it.

    The topic is read once, from the earliest offset. The preview is taken from the Parquet
    just written, never from a second read of the topic, so it is always a subset of it.
    Both outputs replace earlier ones. Returns the written flat table.
    """
    write_parquet(flatten_loan_events(read_topic(spark, topic)), out)
    written = spark.read.parquet(out)
    write_csv(preview(written, preview_rows), preview_out)
    return written


def reconcile_flat_loans(batch: DataFrame, stream: DataFrame, differences_out: str) -> DataFrame:
    """Compare two flat loan tables row by row and count the differences per region.

    Rows match copy by copy over all columns, NULL equal to NULL. Rows that one table holds more
    often are written to ``differences_out``, marked ``missing`` (from the stream's table) or
    ``extra``, with the number of ``copies``. Only that comparison shuffles whole rows.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tables = batch.select(*FLAT_LOAN_COLUMNS, one.alias("batch_rows"), none.alias("stream_rows")).unionByName(
        stream.select(*FLAT_LOAN_COLUMNS, none.alias("batch_rows"), one.alias("stream_rows"))
    )
    surplus = F.sum(F.col("batch_rows") - F.col("stream_rows"))
    different = tables.groupBy(*FLAT_LOAN_COLUMNS).agg(surplus.alias("surplus")).where("surplus <> 0")
    marked = different.select(
        *FLAT_LOAN_COLUMNS,
        F.when(F.col("surplus") > 0, "missing").otherwise("extra").alias("difference"),
        F.abs("surplus").alias("copies"),
    )
    write_parquet(marked, differences_out)
    differences = batch.sparkSession.read.parquet(differences_out)
    counted = tables.select("region", "batch_rows", "stream_rows", none.alias("missing_rows"), none.alias("extra_rows"))
    differing = differences.select(
        "region",
        none.alias("batch_rows"),
        none.alias("stream_rows"),
        F.when(F.col("difference") == "missing", F.col("copies")).otherwise(0).alias("missing_rows"),
        F.when(F.col("difference") == "extra", F.col("copies")).otherwise(0).alias("extra_rows"),
    )
    counts = ("batch_rows", "stream_rows", "missing_rows", "extra_rows")
    return counted.unionByName(differing).groupBy("region").agg(*(F.sum(c).alias(c) for c in counts))


def write_dashboard_metrics(flat: DataFrame, out: str) -> DataFrame:
    """Compute the five dashboard metrics in one pass and write each to ``out/<metric>``.

    The stacked metrics are a few dozen rows; they are checkpointed to the shared folder so
    the five writes do not recompute them. Each folder is replaced on rerun. Returns the
    metrics stacked as (metric, group_value, value), read back from the written folders.
    """
    spark = flat.sparkSession
    shared_dir(spark)
    stacked = dashboard_metrics(flat).checkpoint(eager=True)
    for metric, (group_col, value_col) in DASHBOARD_METRICS.items():
        value = F.col("value")
        if value_col == "applications_count":
            value = value.cast("long")
        rows = stacked.where(F.col("metric") == metric).select(
            F.col("group_value").alias(group_col), value.alias(value_col)
        )
        write_parquet(rows, f"{out}/{metric}")
    return read_dashboard_metrics(spark, out)


def read_dashboard_metrics(spark: SparkSession, out: str) -> DataFrame:
    stacked = None
    for metric, (group_col, value_col) in DASHBOARD_METRICS.items():
        df = spark.read.parquet(f"{out}/{metric}").select(
            F.lit(metric).alias("metric"),
            F.col(group_col).alias("group_value"),
            F.col(value_col).cast("double").alias("value"),
        )
        stacked = df if stacked is None else stacked.unionByName(df)
    return stacked


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish decoded loan events to ``topic`` as JSON values; a rerun appends duplicates."""
    write_topic(encode_events(events), topic)


def write_repaired_messages(records: DataFrame, out: str) -> DataFrame:
    """Write repaired messages and those set aside to ``out``, a folder for each; returns the repaired ones."""
    tried = repair_loan_messages(records)
    tried.write.mode("overwrite").partitionBy("outcome").parquet(out)
    # The schema is given because a run without faulty messages writes no file to infer it from.
    written = records.sparkSession.read.schema(tried.schema).parquet(out)
    return written.where(F.col("outcome") == REPAIRED).drop("outcome")
