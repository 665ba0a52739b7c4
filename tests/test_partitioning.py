"""Results do not depend on how the input is split or how many shuffle partitions there are."""

from __future__ import annotations

import pytest

from lendflow.operators import applications as app_ops
from lendflow.operators import calls as call_ops
from lendflow.operators import loans as loan_ops
from tests.compare import multiset

OPERATORS = {
    "latest_loan_state": ("loan_messages", loan_ops.latest_loan_state),
    "loan_decision_latency": ("loan_messages", loan_ops.loan_decision_latency),
    "flatten_loan_events": ("loan_messages", loan_ops.flatten_loan_events),
    "republished_loan_messages": ("loan_messages", loan_ops.republished_loan_messages),
    "dashboard_metrics": ("loan_messages", lambda r: loan_ops.dashboard_metrics(loan_ops.flatten_loan_events(r))),
    "credit_reports": ("credit_applications", lambda r: app_ops.credit_reports(app_ops.clean_applications(r))),
    "duplicate_application_ids": ("credit_applications", app_ops.duplicate_application_ids),
    "customer_application_summary": (
        "credit_applications", lambda r: app_ops.customer_application_summary(app_ops.clean_applications(r))
    ),
    "accepted_changes": ("call_updates", lambda r: call_ops.accepted_changes(call_ops.validate_call_updates(r))),
    "keyed_calls": ("call_log", lambda r: call_ops.key_calls(call_ops.conform_calls(r))),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_partitioning(spark, data_root, name):
    table, op = OPERATORS[name]
    raw = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    results = []
    for splits, shuffle in [(1, "1"), (7, "13")]:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        try:
            results.append(multiset(op(raw.repartition(splits)).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
