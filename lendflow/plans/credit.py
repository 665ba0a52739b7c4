"""Credit application jobs: reports, quarantine, CSV export, customer summaries and anonymous release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.operators.activity import daily_customer_summaries
from lendflow.operators.applications import (
    CREDIT_REPORTS,
    REPORT_KEYS,
    REPORT_MEASURES,
    clean_applications,
    credit_reports,
    rejected_applications,
    report_from_stack,
)
from lendflow.operators.release import anonymous_applications
from lendflow.session import shared_dir
from lendflow.sources.files import read_csv, write_csv, write_parquet

_REPORT_TYPES = {
    "applications_count": "bigint",
    "total_requested_amount": "bigint",
    "total_approved_amount": "bigint",
    "avg_credit_score": "double",
    "avg_processing_time_sec": "double",
}


def read_applications(
    spark: SparkSession, src: str, source_format: str = "csv", schema: T.StructType | None = None
) -> DataFrame:
    """The raw applications: a CSV export (types inferred unless a schema is given) or a table."""
    if source_format == "csv":
        return read_csv(spark, src, schema)
    reader = spark.read.format(source_format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(src)


def write_credit_reports(raw: DataFrame, out: str) -> None:
    """Clean ``raw`` and write the four reports as Parquet folders named after them.

    The reports are computed together in one scan and one shuffle; the few resulting rows are
    checkpointed to the shared folder so that the four writes do not read the input again.
    Each folder is replaced on rerun.
    """
    shared_dir(raw.sparkSession)
    stacked = credit_reports(clean_applications(raw)).checkpoint(eager=True)
    for name, _, _ in CREDIT_REPORTS:
        write_parquet(report_from_stack(stacked, name), f"{out}/{name}")


def read_credit_reports(spark: SparkSession, out: str) -> DataFrame:
    """The four written reports stacked, tagged by ``report``; columns a report lacks are NULL."""
    stacked = None
    for name, keys, measures in CREDIT_REPORTS:
        df = spark.read.parquet(f"{out}/{name}")
        cols = [F.lit(name).alias("report")]
        cols += [F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in REPORT_KEYS]
        cols += [
            (F.col(m) if m in measures else F.lit(None)).cast(_REPORT_TYPES[m]).alias(m)
            for m in REPORT_MEASURES
        ]
        df = df.select(*cols)
        stacked = df if stacked is None else stacked.unionByName(df)
    return stacked


def run_credit_reports(
    spark: SparkSession,
    src: str,
    out: str,
    source_format: str = "csv",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Applications export at ``src`` to four Parquet reports under ``out``; returns them stacked."""
    write_credit_reports(read_applications(spark, src, source_format, schema), out)
    return read_credit_reports(spark, out)


def quarantine_applications(raw: DataFrame, out: str) -> DataFrame:
    """Write the applications cleaning drops, with their failed checks, to ``out``."""
    write_parquet(rejected_applications(raw), out)
    return raw.sparkSession.read.parquet(out)


def export_applications_csv(raw: DataFrame, out: str) -> DataFrame:
    """Write applications as CSV with a header and read them back with inferred types.

    The CSV options keep NULL apart from the empty string, keep padding and case, and write
    timestamps with microseconds and an offset, so inference gives back the same values.
    """
    write_csv(raw, out)
    back = read_csv(raw.sparkSession, out, multiline=True)
    return back.select(*raw.columns)


def store_customer_summaries(raw: DataFrame, out: str) -> DataFrame:
    """Write one customer summary per region and day to ``out``, replacing earlier ones."""
    write_parquet(daily_customer_summaries(clean_applications(raw)), out)
    return raw.sparkSession.read.parquet(out)


def release_applications(raw: DataFrame, out: str, secret: bytes) -> DataFrame:
    """Write the cleaned applications without ids to ``out``, replacing an earlier release."""
    write_parquet(anonymous_applications(clean_applications(raw), secret), out)
    return raw.sparkSession.read.parquet(out)
