"""Cleaning, quarantine and reports on application rows built here."""

from __future__ import annotations

import datetime as dt

from lendflow.operators import applications as ops
from lendflow.schemas import APPLICATIONS
from tests.compare import multiset

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)


def _app(app_id="app_1", cust="cust_1", amount=1000, score=600, region="RG-NORTH", **kw):
    row = {
        "application_id": app_id, "event_time": T0, "customer_id": cust, "region_code": region,
        "product_type": "cash_loan", "requested_amount": amount, "term_months": 12,
        "credit_score": score, "risk_level": "low", "decision_status": "approved",
        "approved_amount": amount, "channel": "web", "employee_review_flag": False,
        "processing_time_sec": 10,
    }
    row.update(kw)
    return tuple(row[c] for c in APPLICATIONS.fieldNames())


def test_cleaning_bounds_and_reasons(spark):
    rows = [
        _app(score=300), _app(score=900), _app(amount=1),
        _app(score=299), _app(score=901), _app(score=None),
        _app(amount=0), _app(amount=-1), _app(amount=None),
        _app(app_id=None), _app(cust=None), _app(app_id=None, cust=None, amount=0, score=1000),
        _app(), _app(),
    ]
    df = spark.createDataFrame(rows, APPLICATIONS)
    clean = ops.clean_applications(df)
    rejected = ops.rejected_applications(df)
    assert clean.count() == 5
    assert rejected.count() == 9
    reasons = sorted(tuple(r.reasons) for r in rejected.collect())
    assert ("missing_application_id", "missing_customer_id", "bad_requested_amount",
            "bad_credit_score") in reasons
    assert all(len(r) == len(set(r)) > 0 for r in reasons)
    # clean + rejected (less reasons) is the input, as a multiset
    back = clean.unionByName(rejected.drop("reasons"))
    assert multiset(back.collect()) == multiset(df.collect())


def test_reports_group_null_and_case_apart(spark):
    rows = [_app(region="RG-NORTH"), _app(region="rg-north"), _app(region=None),
            _app(region="RG-NORTH ", processing_time_sec=None)]
    df = ops.clean_applications(spark.createDataFrame(rows, APPLICATIONS))
    got = {r.region_code: r for r in ops.applications_by_region(df).collect()}
    assert set(got) == {"RG-NORTH", "rg-north", None, "RG-NORTH "}
    assert got["RG-NORTH "].avg_processing_time_sec is None
    assert ops.applications_by_region(df.where("false")).count() == 0


def test_credit_reports_equal_the_single_reports(spark):
    rows = [_app(region=r, risk_level=k, channel=c, decision_status=d, score=s)
            for r, k, c, d, s in [("A", "low", "web", "approved", 610), ("B", None, None, None, 700),
                                  (None, "high", "web", "rejected", 301), ("A", "low", "mobile", "approved", 899)]]
    clean = ops.clean_applications(spark.createDataFrame(rows, APPLICATIONS))
    stacked = ops.credit_reports(clean)
    for name, single in [
        ("applications_by_region", ops.applications_by_region),
        ("applications_by_risk", ops.applications_by_risk),
        ("decisions_by_product", ops.decisions_by_product),
        ("applications_by_channel", ops.applications_by_channel),
    ]:
        assert multiset(ops.report_from_stack(stacked, name).collect()) == multiset(single(clean).collect())


def test_rollup_levels_and_empty_input(spark):
    rows = [_app(region="A", product_type="x"), _app(region="A", product_type="y"),
            _app(region=None, product_type="x", requested_amount=5)]
    clean = ops.clean_applications(spark.createDataFrame(rows, APPLICATIONS))
    out = ops.application_totals_rollup(clean).collect()
    levels = {(r.grouping_level, r.region_code, r.product_type, r.applications_count) for r in out}
    assert ("all", None, None, 3) in levels and ("region", None, None, 1) in levels
    empty = ops.application_totals_rollup(clean.where("false")).collect()
    assert [(r.grouping_level, r.applications_count, r.total_requested_amount) for r in empty] == [
        ("all", 0, None)
    ]


def test_score_bands_hold_900_in_the_top_band(spark):
    rows = [_app(score=s) for s in (300, 349, 350, 849, 850, 900)]
    bands = ops.score_band_decisions(ops.clean_applications(spark.createDataFrame(rows, APPLICATIONS)))
    got = sorted((r.band_low, r.band_high, r.applications_count, r.band_share) for r in bands.collect())
    assert got == [(300, 349, 2, 1.0), (350, 399, 1, 1.0), (800, 849, 1, 1.0), (850, 900, 2, 1.0)]


def test_top_customers_breaks_ties_by_id(spark):
    rows = [_app(cust=f"c{i}", amount=100) for i in range(12)] + [_app(cust="big", amount=500)]
    top = ops.top_customers_by_requested(spark.createDataFrame(rows, APPLICATIONS)).collect()
    assert [r.rank_no for r in top] == list(range(1, 11))
    assert [r.customer_id for r in top][:3] == ["big", "c0", "c1"]


def test_duplicate_ids_count_versions(spark):
    rows = [_app(app_id="d"), _app(app_id="d"), _app(app_id="d", score=None), _app(app_id="u"),
            _app(app_id=None), _app(app_id=None)]
    got = [tuple(r) for r in ops.duplicate_application_ids(spark.createDataFrame(rows, APPLICATIONS)).collect()]
    assert got == [("d", 3, 2)]
