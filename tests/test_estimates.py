"""Approximate counts, quantiles and the approval model, checked against exact answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from lendflow.queries import applications, calls, loans
from tests.compare import duckdb_rows


def _exact_distinct(tables_dir, sql):
    return {k: v for k, v in duckdb_rows(tables_dir, sql)[1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customer_estimates_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = _exact_distinct(
        tables_dir,
        f"SELECT region_code, count(DISTINCT customer_id) FROM ({applications.CLEAN_APPLICATIONS_SQL}) GROUP BY 1",
    )
    for r in applications.approx_customers_by_region(spark, tables_dir).collect():
        assert abs(r.distinct_customers_estimate - exact[r.region_code]) <= 0.05 * exact[r.region_code]
    exact = _exact_distinct(
        tables_dir,
        f"SELECT region, count(DISTINCT customer_id) FROM ({loans.FLATTEN_LOAN_EVENTS_SQL}) GROUP BY 1",
    )
    for r in loans.approx_loan_customers_by_region(spark, tables_dir).collect():
        assert abs(r.distinct_customers_estimate - exact[r.region]) <= 0.05 * exact[r.region] + 0.5


def _check_quantile(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    assert positions, (q, got)
    assert min(abs(p - target) for p in positions) <= 0.01 * n, (q, got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    _, rows = duckdb_rows(
        tables_dir, f"SELECT product_type, requested_amount FROM ({applications.CLEAN_APPLICATIONS_SQL})"
    )
    groups = pd.DataFrame(rows, columns=["k", "v"]).groupby("k", dropna=False)["v"].apply(list)
    for r in applications.requested_amount_quantiles(spark, tables_dir).collect():
        values = groups[r.product_type]
        assert r.applications_count == len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            _check_quantile(values, q, got)
        assert r.p50 <= r.p90 <= r.p99
    _, rows = duckdb_rows(
        tables_dir,
        f"SELECT risk_level, amount FROM ({loans.LATEST_LOAN_STATE_SQL}) WHERE amount IS NOT NULL",
    )
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in loans.loan_amount_quantiles_by_risk(spark, tables_dir).collect():
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            _check_quantile(groups[r.risk_level], q, got)


def test_call_duration_quantiles(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    _, rows = duckdb_rows(
        tables_dir,
        f"SELECT campaign_type, duration_sec FROM ({calls.LOADED_CALLS_SQL}) "
        "WHERE call_status = 'answered' AND duration_sec IS NOT NULL",
    )
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for r in calls.call_duration_quantiles(spark, tables_dir).collect():
        assert r.answered_calls == len(groups[r.campaign_type])
        _check_quantile(groups[r.campaign_type], 0.5, r.p50)
        _check_quantile(groups[r.campaign_type], 0.9, r.p90)


def _auc(labels, scores):
    df = pd.DataFrame({"y": labels, "s": scores})
    df["rank"] = df["s"].rank(method="average")
    pos = df["y"].sum()
    neg = len(df) - pos
    return (df.loc[df["y"] == 1, "rank"].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_approval_model_ranks_well(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    scored = applications.approval_model(spark, tables_dir).toPandas()
    _, (((expected,),)) = duckdb_rows(
        tables_dir,
        f"SELECT count(*) FROM ({applications.CLEAN_APPLICATIONS_SQL}) "
        "WHERE decision_status IN ('approved', 'rejected')",
    )
    assert len(scored) == expected
    assert scored["approval_probability"].between(0, 1).all()
    auc = _auc((scored["decision_status"] == "approved").astype(int), scored["approval_probability"])
    assert auc >= 0.8, auc


def test_model_ranks_held_out_applications_well(spark, data_root):
    # Fit on four fifths of the applications (chosen by a hash of the id), score the rest.
    from pyspark.sql import functions as F

    from lendflow.operators import model

    clean = applications.clean_applications(spark, f"{data_root}/sf0.01")
    features = model.approval_features(model.decided_applications(clean)).withColumn(
        "_held_out", F.pmod(F.xxhash64("application_id"), F.lit(5)) == 0
    )
    fitted = model.fit_approval_model(features.where(~F.col("_held_out")))
    scored = model.score_approvals(fitted, features.where(F.col("_held_out"))).toPandas()
    assert len(scored) > 1000
    auc = _auc((scored["decision_status"] == "approved").astype(int), scored["approval_probability"])
    assert auc >= 0.8, auc
