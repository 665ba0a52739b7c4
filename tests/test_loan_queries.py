"""Loan event queries against the same results stated in SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from lendflow.queries import loans as q
from tests.compare import assert_same

CASES = {
    "decode_loan_messages": (q.decode_loan_messages, q.DECODE_LOAN_MESSAGES_SQL),
    "flatten_loan_events": (q.flatten_loan_events, q.FLATTEN_LOAN_EVENTS_SQL),
    "loan_preview": (q.loan_preview, q.LOAN_PREVIEW_SQL),
    "loans_by_region": (q.loans_by_region, q.LOANS_BY_REGION_SQL),
    "loans_by_risk": (q.loans_by_risk, q.LOANS_BY_RISK_SQL),
    "loans_by_decision": (q.loans_by_decision, q.LOANS_BY_DECISION_SQL),
    "avg_amount_by_region": (q.avg_amount_by_region, q.AVG_AMOUNT_BY_REGION_SQL),
    "avg_score_by_risk": (q.avg_score_by_risk, q.AVG_SCORE_BY_RISK_SQL),
    "dashboard_metrics_job": (q.dashboard_metrics_job, q.DASHBOARD_METRICS_SQL),
    "document_status_summary": (q.document_status_summary, q.DOCUMENT_STATUS_SUMMARY_SQL),
    "topic_partition_summary": (q.topic_partition_summary, q.TOPIC_PARTITION_SUMMARY_SQL),
    "malformed_loan_messages": (q.malformed_loan_messages, q.MALFORMED_LOAN_MESSAGES_SQL),
    "dropped_loan_messages": (q.dropped_loan_messages, q.DROPPED_LOAN_MESSAGES_SQL),
    "republished_loan_messages": (q.republished_loan_messages, q.REPUBLISHED_LOAN_MESSAGES_SQL),
    "latest_loan_state": (q.latest_loan_state, q.LATEST_LOAN_STATE_SQL),
    "decision_by_risk_matrix": (q.decision_by_risk_matrix, q.DECISION_BY_RISK_MATRIX_SQL),
    "pending_documents_by_region": (q.pending_documents_by_region, q.PENDING_DOCUMENTS_BY_REGION_SQL),
    "submission_day_counts": (q.submission_day_counts, q.SUBMISSION_DAY_COUNTS_SQL),
    "customer_loan_exposure": (q.customer_loan_exposure, q.CUSTOMER_LOAN_EXPOSURE_SQL),
    "loan_decision_latency": (q.loan_decision_latency, q.LOAN_DECISION_LATENCY_SQL),
    "loan_portfolio_by_day": (q.loan_portfolio_by_day, q.LOAN_PORTFOLIO_BY_DAY_SQL),
    "loan_reconciliation_job": (q.loan_reconciliation_job, q.LOAN_RECONCILIATION_SQL),
    "loan_batch_job": (q.loan_batch_job, q.FLATTEN_LOAN_EVENTS_SQL),
    "loan_incremental_job": (q.loan_incremental_job, q.LOAN_INCREMENTAL_SQL),
    "loan_schema_drift": (q.loan_schema_drift, q.LOAN_SCHEMA_DRIFT_SQL),
    "loan_stream_job": (q.loan_stream_job, q.FLATTEN_LOAN_EVENTS_SQL),
    "streaming_loans_by_region": (q.streaming_loans_by_region, q.LOANS_BY_REGION_SQL),
    "loan_state_stream": (q.loan_state_stream, q.LATEST_LOAN_STATE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same(fn(spark, tables_dir), tables_dir, sql)
