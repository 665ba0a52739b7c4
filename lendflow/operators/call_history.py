"""The history of the calls table: what each commit changed, and every version of every call.

Commits are the load and then each accepted change batch in ascending batch_id. Their effects follow
from the batches that touch a call, so nothing is applied batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.calls import TYPED_COLUMNS, latest_per_key
from lendflow.operators.sequences import with_neighbour, with_running_totals

HISTORY_COLUMNS = ["version", "operation", "batch_id", "rows_inserted", "rows_updated", "row_count"]


def batch_writes(validated: DataFrame) -> DataFrame:
    """The call rows that each accepted batch leaves: per call and batch the last change."""
    accepted = validated.where("batch_ok").select(*TYPED_COLUMNS, "batch_id", "change_seq")
    return latest_per_key(accepted, ["call_id", "batch_id"], ["change_seq"]).drop("change_seq")


def commit_history(loaded: DataFrame | None, writes: DataFrame) -> DataFrame:
    """One row per commit: version, operation, batch, rows inserted and updated, and rows afterwards.

    ``loaded`` is the table as the load stored it, or None if the load was refused; ``writes`` comes from
    ``batch_writes``. A call is inserted by the first commit that holds it and updated by all others.
    """
    touched = writes.select("call_id", "batch_id", F.lit(False).alias("load"))
    if loaded is not None:
        load = loaded.select("call_id", F.lit(None).cast("long").alias("batch_id"), F.lit(True).alias("load"))
        touched = touched.unionByName(load)
    first = touched.groupBy("call_id").agg(F.max("load").alias("load"), F.min("batch_id").alias("batch_id"))
    inserted = first.where("NOT load").groupBy("batch_id").agg(F.count("*").alias("rows_inserted"))
    written = writes.groupBy("batch_id").agg(F.count("*").alias("rows"))
    batches = written.join(inserted, "batch_id", "left").select(
        "batch_id", "rows", F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"), F.lit(1).alias("commit")
    )
    counted = with_running_totals(batches, "batch_id", {"version": "commit", "row_count": "rows_inserted"})
    before = 0 if loaded is None else loaded.count()
    history = counted.select(
        (F.col("version") + int(loaded is not None)).alias("version"),
        F.lit("upsert").alias("operation"),
        "batch_id",
        "rows_inserted",
        (F.col("rows") - F.col("rows_inserted")).alias("rows_updated"),
        (F.col("row_count") + before).alias("row_count"),
    )
    if loaded is None:
        return history
    load_row = history.sparkSession.createDataFrame([(1, "load", None, before, 0, before)], history.schema)
    return load_row.unionByName(history)


def call_versions(loaded: DataFrame | None, writes: DataFrame, history: DataFrame) -> DataFrame:
    """Every version of every call with the commits that begin it and, unless current, the next one.

    A commit that writes a call without changing any column begins no version.
    """
    commits = history.where("operation = 'upsert'").select("batch_id", F.col("version").alias("from_version"))
    states = writes.join(commits, "batch_id").select(*TYPED_COLUMNS, "from_version", "batch_id")
    if loaded is not None:
        states = states.unionByName(
            loaded.select(*TYPED_COLUMNS, F.lit(1).cast("long").alias("from_version"), F.lit(None).cast("long").alias("batch_id"))
        )
    rows = states.withColumn("_row", F.struct(*TYPED_COLUMNS))
    seen = with_neighbour(rows, "call_id", "from_version", "_row", "_before")
    changed = seen.where(~F.col("_row").eqNullSafe(F.col("_before"))).drop("_row", "_before")
    ended = with_neighbour(changed, "call_id", "from_version", "from_version", "to_version", after=True)
    return ended.select(*TYPED_COLUMNS, "from_version", "to_version", "batch_id")


def calls_as_of(versions: DataFrame, version: int) -> DataFrame:
    """The calls table as it stood after the commit ``version``; empty before the first one."""
    ended = F.coalesce(F.col("to_version") > version, F.lit(True))
    return versions.where((F.col("from_version") <= version) & ended).select(*TYPED_COLUMNS)
