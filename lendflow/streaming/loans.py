"""Loan topic streams: flat ingest, running region counts, latest state, hourly submissions.

All of them are checkpointed Structured Streaming queries run with an available-now trigger:
they process every record present, commit, and stop; a rerun with the same checkpoint takes
only records that arrived since.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.text import parse_instant
from lendflow.operators.loans import (
    LATEST_STATE_COLUMNS,
    decode_records,
    flatten_loan_events,
    latest_by_recency,
    latest_readable,
    rows_where,
)
from lendflow.schemas import FLAT_LOAN
from lendflow.sources import fs
from lendflow.sources.files import write_parquet
from lendflow.sources.topic import Topic, stream_topic
from lendflow.sources.versioned import VersionedTable
from lendflow.streaming.sinks import (
    drain,
    refuse_new_checkpoint,
    start_batches,
    start_parquet,
    state_partitions,
)


def run_loan_stream(spark: SparkSession, topic: Topic, out: str, checkpoint: str) -> DataFrame:
    """Ingest the topic into the flat Parquet table at ``out``; returns the table afterwards.

    The stream is stateless: each record is flattened when it arrives, whatever its
    submission time or lateness, so the table equals the batch flattening of all records.
    """
    flat = flatten_loan_events(stream_topic(spark, topic))
    drain(start_parquet(flat, out, checkpoint))
    return spark.read.schema(FLAT_LOAN).parquet(out)


def _overwrite_snapshot(out: str, batch: DataFrame, epoch_id: int) -> None:
    write_parquet(batch, out)


def run_streaming_loans_by_region(
    spark: SparkSession, topic: Topic, out: str, checkpoint: str, partitions: int | None = 8
) -> DataFrame:
    """Keep per-region counts of flat rows with an application id, from the topic stream.

    The running counts live in the query's checkpointed state; after each micro-batch the
    full current counts (a handful of rows) replace the snapshot at ``out``. A restart
    resumes from the state, so no record is counted twice. The state holds one row per
    region, so a few state partitions suffice whatever the data volume (records are
    counted map-side before the shuffle).
    """
    counts = (
        flatten_loan_events(stream_topic(spark, topic))
        .groupBy("region")
        .agg(F.count("application_id").alias("applications_count"))
    )
    with state_partitions(spark, partitions):
        query = start_batches(
            counts, partial(_overwrite_snapshot, out), checkpoint, output_mode="complete"
        )
    drain(query)
    return spark.read.parquet(out)


def _write_updates(updates_dir: str, written: list[str], batch: DataFrame, epoch_id: int) -> None:
    path = f"{updates_dir}/batch-{epoch_id:08d}"
    write_parquet(latest_readable(batch), path)
    written.append(path)


def merge_updates(spark: SparkSession, table: VersionedTable, updates_dir: str) -> None:
    """Make a new version of the table from its current one and all updates waiting beside it.

    Each application keeps its latest record, so updates may come in any order or twice.
    """
    waiting = [f"{updates_dir}/{name}" for name in fs.child_names(spark, updates_dir)]
    if not waiting:
        return
    states = spark.read.parquet(*waiting)
    if table.latest_version(spark) is not None:
        states = states.unionByName(table.read(spark).select(*states.columns))
    table.commit(spark, latest_by_recency(states), operation="stream upsert")


def run_loan_state_stream(
    spark: SparkSession, topic: Topic, table_root: str, checkpoint: str
) -> DataFrame:
    """Maintain the latest state per application id from the topic stream.

    Each micro-batch writes only its own latest record per application, in a folder named by the
    batch, so a replayed batch replaces its earlier output. At the end of the run all of them are
    merged into the table at once, and the run removes the folders it wrote. Folders that a run
    left behind when it failed are merged by the next one. A new checkpoint on a used table is
    refused. Returns the current table.
    """
    table, updates_dir = VersionedTable(table_root), f"{table_root}/updates"
    refuse_new_checkpoint(spark, table_root, checkpoint)
    written: list[str] = []
    drain(
        start_batches(
            stream_topic(spark, topic), partial(_write_updates, updates_dir, written), checkpoint
        )
    )
    merge_updates(spark, table, updates_dir)
    for path in written:
        fs.remove_tree(spark, path)
    return table.read(spark).select(*LATEST_STATE_COLUMNS)


def windowed_submissions(
    records: DataFrame, delay: str = "6 hours", window: str = "1 hour"
) -> DataFrame:
    """Hourly counts of applications submitted, by submission time, from a record stream.

    The watermark trails the newest submission time seen by ``delay``; records older than it
    are dropped, and a window is emitted once the watermark passes its end. Re-published
    copies and second messages of an application within the watermark count once.
    """
    decoded = decode_records(records)
    readable = ~F.col("corrupt") & F.col("application_id").isNotNull()
    events = rows_where(decoded, readable & parse_instant("submitted_at").isNotNull())
    timed = events.select("application_id", parse_instant("submitted_at").alias("submitted_time"))
    return (
        timed.withWatermark("submitted_time", delay)
        .dropDuplicatesWithinWatermark(["application_id"])
        .groupBy(F.window("submitted_time", window))
        .agg(F.count(F.lit(1)).alias("submissions"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "submissions",
        )
    )


def run_windowed_submissions(
    spark: SparkSession,
    topic: Topic,
    out: str,
    checkpoint: str,
    delay: str = "6 hours",
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Append finished hourly submission windows to the Parquet folder ``out``.

    ``partitions`` sizes the state (per-application de-duplication and per-hour counts) on
    the first start; by default the session's shuffle partition count is used.
    """
    stream = stream_topic(spark, topic, max_files_per_trigger=max_files_per_trigger)
    with state_partitions(spark, partitions):
        query = start_parquet(windowed_submissions(stream, delay), out, checkpoint)
    drain(query)
    return spark.read.parquet(out)

