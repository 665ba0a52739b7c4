"""Credit application queries against the same results stated in SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from lendflow.queries import applications as q
from tests.compare import assert_same

CASES = {
    "clean_applications": (q.clean_applications, q.CLEAN_APPLICATIONS_SQL),
    "rejected_applications": (q.rejected_applications, q.REJECTED_APPLICATIONS_SQL),
    "applications_by_region": (q.applications_by_region, q.APPLICATIONS_BY_REGION_SQL),
    "applications_by_risk": (q.applications_by_risk, q.APPLICATIONS_BY_RISK_SQL),
    "decisions_by_product": (q.decisions_by_product, q.DECISIONS_BY_PRODUCT_SQL),
    "applications_by_channel": (q.applications_by_channel, q.APPLICATIONS_BY_CHANNEL_SQL),
    "credit_reports_job": (q.credit_reports_job, q.CREDIT_REPORTS_SQL),
    "duplicate_application_ids": (q.duplicate_application_ids, q.DUPLICATE_APPLICATION_IDS_SQL),
    "customer_application_summary": (q.customer_application_summary, q.CUSTOMER_APPLICATION_SUMMARY_SQL),
    "top_customers_by_requested": (q.top_customers_by_requested, q.TOP_CUSTOMERS_BY_REQUESTED_SQL),
    "application_totals_rollup": (q.application_totals_rollup, q.APPLICATION_TOTALS_ROLLUP_SQL),
    "score_band_decisions": (q.score_band_decisions, q.SCORE_BAND_DECISIONS_SQL),
    "approval_rate_by_region": (q.approval_rate_by_region, q.APPROVAL_RATE_BY_REGION_SQL),
    "daily_application_volume": (q.daily_application_volume, q.DAILY_APPLICATION_VOLUME_SQL),
    "application_bursts": (q.application_bursts, q.APPLICATION_BURSTS_SQL),
    "manual_review_peers": (q.manual_review_peers, q.MANUAL_REVIEW_PEERS_SQL),
    "processing_load": (q.processing_load, q.PROCESSING_LOAD_SQL),
    "applications_csv_roundtrip": (q.applications_csv_roundtrip, q.APPLICATIONS_CSV_ROUNDTRIP_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_keeps_types(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    raw = spark.read.parquet(f"{tables_dir}/credit_applications.parquet")
    assert q.applications_csv_roundtrip(spark, tables_dir).dtypes == raw.dtypes
