"""Calls table jobs: all-or-nothing load, batch upserts, literal upserts and snapshot export.

The calls table is a ``VersionedTable``: every job writes a complete new version and makes it
current only after the write succeeded, so a failed job leaves the earlier table in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.calls import (
    TYPED_COLUMNS,
    accepted_changes,
    calls_as_text,
    conform_calls,
    key_calls,
    load_problems,
    rejected_batches,
    upsert,
    validate_call_updates,
)
from lendflow.schemas import CALL_COLUMNS, CALL_KEY, CALLS
from lendflow.session import materialize, shared_dir
from lendflow.sources.fs import remove_tree
from lendflow.sources.files import literal_rows, read_csv_text, write_csv, write_parquet
from lendflow.sources.versioned import VersionedTable


class CallLoadError(ValueError):
    """The calls export cannot be loaded; nothing was stored."""

    def __init__(self, problems: dict[str, int]):
        self.problems = problems
        detail = ", ".join(f"{k}={v}" for k, v in problems.items() if v)
        super().__init__(f"calls load rejected: {detail}")


def load_calls(spark: SparkSession, text: DataFrame, table_root: str) -> int:
    """Load the text export into the keyed calls table at ``table_root``; returns its row count.

    Rows equal after conversion count once. A NULL call_id, a non-empty duration or time that
    does not convert, or a call_id with two different rows fails the whole load and stores
    nothing. The keyed rows and their problem flags are staged as Parquet in the shared
    folder, so the check (reading two flag columns) and the write share one scan and one
    shuffle of the export, and survive the loss of an executor.
    """
    keyed, staging = materialize(key_calls(conform_calls(text)), "calls-load-staging")
    try:
        problems = load_problems(keyed).first().asDict()
        if any(problems.values()):
            raise CallLoadError(problems)
        table = VersionedTable(table_root, CALLS)
        version = table.commit(spark, keyed.select(*TYPED_COLUMNS), operation="load")
    finally:
        remove_tree(spark, staging)
    return table.read(spark, version).count()


def load_calls_csv(
    spark: SparkSession, src: str, table_root: str, multiline: bool = False
) -> int:
    """Load a calls CSV export (header, every column text) into the keyed calls table.

    Exports written by ``export_calls`` may hold line breaks within fields: read them with
    ``multiline``. It stays off for others, since such files cannot be split.
    """
    return load_calls(spark, read_csv_text(spark, src, CALL_COLUMNS, multiline), table_root)


def apply_call_batches(
    spark: SparkSession, table_root: str, updates: DataFrame, rejected_out: str
) -> DataFrame:
    """Upsert change batches into the calls table in batch order; returns the new table.

    A batch holding any invalid row is rejected whole and its id recorded in ``rejected_out``.
    For each call the change that is last by (batch_id, change_seq) among accepted batches
    replaces every column, or inserts the call. The merged table becomes a new version.
    Applying the same batches again changes nothing.
    """
    table = VersionedTable(table_root, CALLS)
    current = table.read(spark)
    # The checked batches feed two outputs; staging them converts and checks each row once.
    validated, staging = materialize(validate_call_updates(updates), "call-batches-staging")
    try:
        write_parquet(rejected_batches(validated), rejected_out)
        merged = upsert(current, accepted_changes(validated), CALL_KEY)
        version = table.commit(spark, merged, operation="apply batches")
    finally:
        remove_tree(spark, staging)
    return table.read(spark, version)


class LiteralRowsError(ValueError):
    """Hand-written rows with a NULL or repeated call_id; nothing was changed."""


def upsert_literal_calls(spark: SparkSession, table_root: str, rows: list[tuple]) -> DataFrame:
    """Upsert a short list of typed call rows into the calls table; returns the new table.

    The rows are parameters, checked on the driver: a NULL or repeated call_id fails the job
    before anything is written. An empty list leaves the table as it is.
    """
    ids = [r[0] for r in rows]
    if any(i is None for i in ids) or len(set(ids)) != len(ids):
        raise LiteralRowsError("literal call rows need distinct, non-NULL call_id values")
    table = VersionedTable(table_root, CALLS)
    if not rows:
        return table.read(spark)
    changes = literal_rows(spark, rows, CALLS)
    version = table.commit(spark, upsert(table.read(spark), changes, CALL_KEY), operation="upsert")
    return table.read(spark, version)


def export_calls(spark: SparkSession, table_root: str, out: str) -> DataFrame:
    """Export the current calls table as CSV files with a header, replacing an earlier export.

    Times are written ``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC, durations as digits, flags as
    true/false; text is kept exactly (quotes, commas, padding, Unicode). NULL is an empty
    field. Returns the exported rows as text read back from the files, NULL shown as ''.
    """
    write_csv(calls_as_text(VersionedTable(table_root, CALLS).read(spark)), out)
    back = read_csv_text(spark, out, CALL_COLUMNS, multiline=True)
    return back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CALL_COLUMNS])


class ExportMismatchError(RuntimeError):
    """The exported files do not hold the rows of the table."""


def row_checksum(columns: list[str]) -> Column:
    """Sum of the rows' hashes, NULL read as empty text: it depends on every row, but not on their order."""
    row = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns))
    return F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("string")


def exported_files(spark: SparkSession, out: str) -> DataFrame:
    """``file_name, rows, checksum`` of every file of a calls export."""
    rows = read_csv_text(spark, out, CALL_COLUMNS, multiline=True).select("*", "_metadata.file_name")
    return rows.groupBy("file_name").agg(F.count("*").alias("rows"), row_checksum(CALL_COLUMNS).alias("checksum"))


def export_calls_with_manifest(spark: SparkSession, table_root: str, out: str, manifest_out: str) -> DataFrame:
    """Export the calls table and write a manifest of its files; returns the manifest.

    The manifest has one row per file with its row count and checksum. Their totals must equal those of the
    table itself; otherwise the export is refused and no manifest is written.
    """
    table = calls_as_text(VersionedTable(table_root, CALLS).read(spark))
    write_csv(table, out)
    shared_dir(spark)
    files = exported_files(spark, out).checkpoint()
    expected = table.agg(F.count("*"), row_checksum(CALL_COLUMNS)).first()
    total = F.coalesce(F.sum(F.col("checksum").cast("decimal(38,0)")), F.lit(0)).cast("string")
    written = files.agg(F.coalesce(F.sum("rows"), F.lit(0)), total).first()
    if tuple(written) != tuple(expected):
        raise ExportMismatchError(f"{out} holds {written[0]} rows, the table {expected[0]}, or their values differ")
    write_csv(files, manifest_out)
    return files


def check_export(spark: SparkSession, out: str, manifest: DataFrame) -> DataFrame:
    """The files of a received export that differ from its manifest: ``file_name, problem``.

    ``problem`` is missing_file, unknown_file, lost_rows, extra_rows or changed_rows. A file that lost some rows and
    gained as many counts as changed.
    """
    found = exported_files(spark, out).select("file_name", F.col("rows").alias("_rows"), F.col("checksum").alias("_sum"))
    both = manifest.join(found, "file_name", "full_outer")
    problem = (
        F.when(F.col("_rows").isNull(), "missing_file")
        .when(F.col("rows").isNull(), "unknown_file")
        .when(F.col("_rows") < F.col("rows").cast("long"), "lost_rows")
        .when(F.col("_rows") > F.col("rows").cast("long"), "extra_rows")
        .when(F.col("_sum") != F.col("checksum"), "changed_rows")
    )
    return both.select("file_name", problem.alias("problem")).where("problem IS NOT NULL")
