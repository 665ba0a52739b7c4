"""Physical plans: one JSON parse, no needless shuffles, pushed filters, pruned columns."""

from __future__ import annotations

import pytest

from lendflow.operators import applications as app_ops
from lendflow.operators import risk
from lendflow.queries import applications, calls, loans

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_parses_json_once_without_shuffle(spark, data_root):
    plan = _plan(loans.flatten_loan_events(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_latest_state_parses_json_once_and_shuffles_once(spark, data_root):
    plan = _plan(loans.latest_loan_state(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_cleaning_filters_reach_the_scan_and_columns_are_pruned(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(applications.applications_by_channel(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("IsNotNull(application_id)", "IsNotNull(customer_id)", "GreaterThan(requested_amount,0)"):
        assert pushed in plan
    read_schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "risk_level" not in read_schema and "processing_time_sec" in read_schema


def test_four_reports_share_one_shuffle(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/credit_applications.parquet")
    plan = _plan(app_ops.credit_reports(app_ops.clean_applications(raw)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan


def test_rollup_reads_the_input_once(spark, data_root):
    plan = _plan(applications.application_totals_rollup(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "query",
    [
        applications.clean_applications,
        applications.customer_application_summary,
        applications.daily_application_volume,
        loans.dropped_loan_messages,
        loans.republished_loan_messages,
        loans.pending_documents_by_region,
        calls.latest_call_update_per_key,
        calls.validate_call_updates,
    ],
)
def test_no_python_in_plans(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def _exploded_rows(node) -> int:
    """Rows that the generators below ``node`` made in the last run."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _exploded_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _exploded_rows(node.plan())
    own = node.metrics().apply("numOutputRows").value() if kind == "GenerateExec" else 0
    children = node.children()
    return own + sum(_exploded_rows(children.apply(i)) for i in range(children.size()))


def test_peers_take_a_few_rows_for_each_application(spark):
    # Made-up applications, each with its own score and amount; every second one is in manual review.
    rows = [(f"a{n}", "cash_loan", 600 + n, 1000 + n, ("manual_review", "approved")[n % 2]) for n in range(200)]
    names = "application_id string, product_type string, credit_score int, requested_amount int, decision_status string"
    peers = risk.manual_review_peers(spark.createDataFrame(rows, names))
    assert {row.application_id: row.peers for row in peers.collect()}["a100"] == 10
    assert 0 < _exploded_rows(peers._jdf.queryExecution().executedPlan()) <= 3 * len(rows)
