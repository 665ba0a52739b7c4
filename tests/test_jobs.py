"""End-to-end jobs on small inputs built here: CSV in, reports out, topics, previews, reruns."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lendflow.operators import loans as loan_ops
from lendflow.plans import credit, loans
from lendflow.schemas import APPLICATIONS
from tests.compare import multiset
from tests.helpers import event, records

HEADER = ",".join(APPLICATIONS.fieldNames())


def _csv(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")


ROW = "app_{i},2026-05-01 08:00:{i:02d},cust_{c},{region},cash_loan,{amount},12,{score},low,approved,{amount},web,false,{t}"


def test_reports_from_csv_replace_earlier_output(spark, workdir):
    lines = [ROW.format(i=i, c=i % 3, region="RG-NORTH" if i % 2 else "RG-SOUTH", amount=100 * (i + 1),
                        score=300 + 50 * i, t=i) for i in range(10)]
    _csv(f"{workdir}/in", lines)
    out = f"{workdir}/reports"
    stacked = credit.run_credit_reports(spark, f"{workdir}/in", out)
    assert sorted(os.listdir(out)) == sorted(
        ["applications_by_region", "applications_by_risk", "decisions_by_product", "applications_by_channel"]
    )
    region = {r.region_code: r for r in stacked.where("report = 'applications_by_region'").collect()}
    assert region["RG-SOUTH"].applications_count == 5  # scores 300..500 even rows kept
    assert spark.read.parquet(f"{out}/applications_by_risk").columns == [
        "risk_level", "applications_count", "avg_credit_score", "total_approved_amount"
    ]
    _csv(f"{workdir}/in2", lines[:2])
    again = credit.run_credit_reports(spark, f"{workdir}/in2", out)
    assert again.where("report = 'applications_by_channel'").first().applications_count == 2


def test_text_score_column_is_cleaned_not_fatal(spark, workdir):
    # One non-numeric score makes inference type the column as text.
    lines = [ROW.format(i=1, c=1, region="R", amount=100, score=600, t=1),
             ROW.format(i=2, c=1, region="R", amount=100, score="n/a", t=1)]
    _csv(f"{workdir}/in", lines)
    raw = credit.read_applications(spark, f"{workdir}/in")
    assert dict(raw.dtypes)["credit_score"] == "string"
    from lendflow.operators.applications import clean_applications, rejected_applications

    assert clean_applications(raw).count() == 1
    assert [list(r.reasons) for r in rejected_applications(raw).collect()] == [["bad_credit_score"]]


def test_applications_csv_round_trip_keeps_text_and_nulls(spark, workdir):
    rows = [
        ("a1", dt.datetime(2026, 5, 1, 8, 0, 0, 123456), "c1", "RG-NORTH ", "cash_loan", 5, 6, 700,
         "High", "approved", 5, "web", True, 1),
        ("a2", dt.datetime(2026, 5, 1, 9, 0, 0), None, "", "cash_loan", None, None, None, None,
         None, None, 'we"b, x', None, None),
    ]
    df = spark.createDataFrame(rows, APPLICATIONS)
    back = credit.export_applications_csv(df, f"{workdir}/csv")
    assert back.dtypes == df.dtypes
    assert multiset(back.collect()) == multiset(df.collect())


def test_dashboard_job_writes_each_metric(spark, workdir):
    doc = {"type": "passport", "status": "verified"}
    values = [event("a", [doc, doc]), event("b", [doc], scoring={"score": 500, "risk_level": "high"}),
              event(None, [doc])]
    flat = loan_ops.flatten_loan_events(records(spark, values))
    stacked = loans.write_dashboard_metrics(flat, f"{workdir}/dash")
    got = {(r.metric, r.group_value): r.value for r in stacked.collect()}
    assert got[("loans_by_region", "RG-NORTH")] == 3.0  # NULL id rows do not count
    assert got[("avg_score_by_risk", "low")] == 700.0 and got[("avg_score_by_risk", "high")] == 500.0
    assert spark.read.parquet(f"{workdir}/dash/loans_by_decision").columns == [
        "decision_status", "applications_count"
    ]


def test_row_count_of_empty_table_is_zero(spark):
    df = spark.createDataFrame([], APPLICATIONS)
    assert df.agg(F.count(F.lit(1)).alias("cnt")).first().cnt == 0
