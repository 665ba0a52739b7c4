"""Queries that combine the calls, applications and loan datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendflow.operators.regions import region_activity
from lendflow.plans.profile import write_profile
from lendflow.queries import applications, calls, loans
from lendflow.queries.tables import raw_table
from lendflow.session import scratch_dir

RAW_TABLES = ("credit_applications", "call_log", "call_updates", "loan_messages")


def calls_and_loans_region_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_activity(
        calls.apply_call_batches(spark, tables_dir),
        applications.clean_applications(spark, tables_dir),
        loans.latest_loan_state(spark, tables_dir),
    )


def source_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written profile of every column of the four raw tables."""
    tables = {name: raw_table(spark, tables_dir, name) for name in RAW_TABLES}
    return write_profile(tables, scratch_dir(spark, "source_quality"))


CALLS_AND_LOANS_REGION_VIEW_SQL = f"""
WITH c AS (SELECT region_code, count(*) AS n FROM ({calls.APPLY_CALL_BATCHES_SQL}) GROUP BY 1),
a AS (SELECT region_code, count(*) AS n FROM ({applications.CLEAN_APPLICATIONS_SQL}) GROUP BY 1),
l AS (SELECT region AS region_code, count(*) AS n FROM ({loans.LATEST_LOAN_STATE_SQL}) GROUP BY 1),
s AS (
  SELECT region_code, n AS calls, 0 AS credit_applications, 0 AS loan_applications FROM c
  UNION ALL SELECT region_code, 0, n, 0 FROM a
  UNION ALL SELECT region_code, 0, 0, n FROM l)
SELECT region_code, sum(calls)::BIGINT AS calls, sum(credit_applications)::BIGINT AS credit_applications,
  sum(loan_applications)::BIGINT AS loan_applications
FROM s GROUP BY region_code
"""
