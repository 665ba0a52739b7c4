"""Reports against rows worked out by hand, on small made-up tables with NULLs, ties and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from lendflow.operators import applications as app_ops
from lendflow.operators import calls as call_ops
from lendflow.operators import loans as loan_ops
from lendflow.operators import risk
from lendflow.operators.profile import profile_columns
from lendflow.operators.regions import region_activity
from lendflow.plans.loans import reconcile_flat_loans
from lendflow.schemas import APPLICATIONS, CALLS, FLAT_LOAN
from lendflow.sources.files import literal_rows
from tests.compare import multiset
from tests.helpers import event, records


def at(day: int, hour: int, minute: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute, 0, micros)


def same(df, expected) -> None:
    """Times are compared as text in UTC, so the machine's time zone does not matter."""
    times = {f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)}
    shown = df.select(*(df[c].cast("string") if c in times else df[c] for c in df.columns))
    assert multiset(shown.collect()) == multiset(expected)


@pytest.fixture(scope="module")
def calls(spark):
    return literal_rows(
        spark,
        [
            ("c1", at(1, 10), "k1", "RG-NORTH", "cash_loan", "answered", "interested", 30, True),
            ("c2", at(1, 10, 30), "k1", "RG-NORTH", "cash_loan", "missed", "no_answer", None, True),
            ("c3", at(1, 10, 30), "k1", "RG-NORTH", "mortgage", "answered", "callback", 10, False),
            ("c4", at(2, 9), "k1", None, "cash_loan", "answered", "maybe", 20, False),
            ("b4", at(2, 9), "k1", "RG-SOUTH", "mortgage", "answered", "interested", 40, False),
            ("c5", at(2, 9), "k2", "RG-NORTH", "cash_loan", "missed", None, 0, True),
            ("c6", None, "k1", None, "cash_loan", "failed", None, 5, True),
            ("c7", at(1, 10, 5), None, None, "cash_loan", "answered", "interested", 30, True),
        ],
        CALLS,
    )


CALL_REPORTS = {
    "client_call_summary": [
        ("k1", 6, 4, 2, 105, "2026-05-02 09:00:00"),
        ("k2", 1, 0, 0, 0, "2026-05-02 09:00:00"),
        (None, 1, 1, 1, 30, "2026-05-01 10:05:00"),
    ],
    "follow_up_queue": [
        ("k1", 3, "c2", "2026-05-01 10:30:00", "cash_loan", "no_answer"),
        ("k2", 1, "c5", "2026-05-02 09:00:00", "cash_loan", None),
        (None, 1, "c7", "2026-05-01 10:05:00", "cash_loan", "interested"),
    ],
    "hourly_call_volume": [
        ("2026-05-01 10:00:00", 4, 3),
        ("2026-05-02 09:00:00", 3, 2),
        (None, 1, 0),
    ],
    "calls_by_campaign_status": [
        ("cash_loan", "answered", 3, 80, 80 / 3, 2),
        ("cash_loan", "missed", 2, 0, 0.0, 2),
        ("cash_loan", "failed", 1, 5, 5.0, 1),
        ("mortgage", "answered", 2, 50, 25.0, 0),
    ],
    "call_responses_by_region": [
        ("RG-NORTH", 1, 0, 1, 1, 1, 4),
        ("RG-SOUTH", 1, 0, 0, 0, 0, 1),
        (None, 1, 0, 0, 0, 2, 3),
    ],
    # The next call must be strictly later; of two at the same moment the smaller id counts.
    "follow_up_outcomes": [
        ("c1", "k1", "cash_loan", "2026-05-01 10:00:00", "c3", "2026-05-01 10:30:00", "callback", 0.5),
        ("c2", "k1", "cash_loan", "2026-05-01 10:30:00", "b4", "2026-05-02 09:00:00", "interested", 22.5),
        ("c5", "k2", "cash_loan", "2026-05-02 09:00:00", None, None, None, None),
        ("c6", "k1", "cash_loan", None, None, None, None, None),
        ("c7", None, "cash_loan", "2026-05-01 10:05:00", None, None, None, None),
    ],
}


@pytest.mark.parametrize("name", sorted(CALL_REPORTS))
def test_call_report(calls, name):
    same(getattr(call_ops, name)(calls), CALL_REPORTS[name])


@pytest.fixture(scope="module")
def applications(spark):
    def row(app, time, customer, region, product, requested, score, decision, approved):
        return (
            app, time, customer, region, product, requested, 12, score, "low", decision, approved,
            "web", False, 60,
        )

    a1 = row("a1", at(1, 8), "u1", "RG-NORTH", "cash_loan", 100, 700, "approved", 100)
    return literal_rows(
        spark,
        [
            a1,
            a1,
            row("a2", at(1, 9), "u1", "RG-NORTH", "credit_card", 300, 600, "rejected", 0),
            row("a3", at(1, 10, 0, 1), "u1", None, "cash_loan", 50, 700, "manual_review", 20),
            row("a4", at(1, 23, 30), "u1", "RG-NORTH", "cash_loan", 200, 711, "approved", 200),
            row("a5", at(2, 0, 30), "u1", "RG-NORTH", "cash_loan", 60, 690, "rejected", 0),
            row("a6", at(2, 0, 30), "u2", "RG-NORTH", "cash_loan", 25, 710, "approved", 25),
            row("a6", at(2, 0, 45), "u2", "RG-NORTH", "cash_loan", 24, 710, "approved", 24),
            row("a7", at(5, 12), "u3", None, "mortgage", 10, 500, "manual_review", 0),
        ],
        APPLICATIONS,
    )


def test_approval_rates_and_daily_volume(applications):
    same(
        app_ops.approval_rate_by_region(applications),
        [("RG-NORTH", 7, 5, 5 / 7, 449 / 809), (None, 2, 0, 0.0, 20 / 60)],
    )
    same(
        app_ops.daily_application_volume(applications),
        [
            (dt.date(2026, 5, 1), 5, 750, 420, 1),
            (dt.date(2026, 5, 2), 3, 109, 49, 2),
            (dt.date(2026, 5, 5), 1, 10, 0, 1),
        ],
    )


def test_bursts_end_after_the_gap_and_run_past_midnight(applications):
    same(
        risk.application_bursts(applications),
        [
            ("u1", "2026-05-01 08:00:00", "2026-05-01 09:00:00", 2, 2, 400),
            ("u1", "2026-05-01 23:30:00", "2026-05-02 00:30:00", 2, 1, 260),
        ],
    )


def test_peers_count_repeated_rows_and_both_ends(applications):
    same(
        risk.manual_review_peers(applications),
        [("a3", "cash_loan", 700, 50, 4, 3, 0.75), ("a7", "mortgage", 500, 10, 0, 0, None)],
    )


def test_loan_state_reports(spark):
    state = spark.createDataFrame(
        [
            ("u1", 100, "approved", "2026-05-7T10:15:11Z", "RG-NORTH"),
            ("u1", None, "approved", "2026-05-07T23:59:59Z", None),
            ("u1", 70, "rejected", "yesterday", None),
            (None, 50, "approved", None, "RG-SOUTH"),
        ],
        "customer_id string, amount int, decision_status string, submitted_at string, region string",
    )
    same(loan_ops.customer_loan_exposure(state), [("u1", 2, 100)])
    same(loan_ops.submission_day_counts(state), [(dt.date(2026, 5, 7), 2), (None, 2)])
    regions = spark.createDataFrame([("RG-NORTH",), ("RG-NORTH",), (None,)], "region_code string")
    same(
        region_activity(regions, regions.where("region_code IS NULL"), state),
        [("RG-NORTH", 2, 0, 1), ("RG-SOUTH", 0, 0, 1), (None, 1, 1, 2)],
    )


def test_topic_reports(spark):
    topic = (
        records(spark, [event("a", decision_status="pending"), event("b"), event("a"), "junk"], start_offset=5)
        .union(records(spark, [None], partition=1))
        .union(records(spark, [""], partition=1, start_offset=3))
    )
    summary = loan_ops.topic_partition_summary(topic).drop("first_log_time", "last_log_time")
    same(summary, [(0, 4, 5, 8, 0, 0), (1, 2, 0, 3, 2, 2)])
    same(loan_ops.loan_decision_latency(topic), [("approved", 2, 3, 1 / 60, 2 / 60)])


def test_documents_per_type_and_status(spark):
    flat = spark.createDataFrame(
        [("a", "passport", "ok"), ("a", "passport", "ok"), ("b", "passport", "ok"), (None, "passport", "ok"), ("a", None, None)],
        "application_id string, document_type string, document_status string",
    )
    same(loan_ops.document_status_summary(flat), [("passport", "ok", 4, 2), (None, None, 1, 1)])


def test_reconciliation_matches_copy_by_copy(spark, workdir):
    def flat(*rows):
        return spark.createDataFrame([{"application_id": a, "region": r} for a, r in rows], FLAT_LOAN)

    batch = flat(("a", "RG-NORTH"), ("a", "RG-NORTH"), ("b", None), ("c", "RG-SOUTH"))
    stream = flat(("a", "RG-NORTH"), ("b", None), ("d", "RG-SOUTH"), ("d", "RG-SOUTH"))
    out = f"{workdir}/differences"
    same(
        reconcile_flat_loans(batch, stream, out),
        [("RG-NORTH", 2, 1, 1, 0), ("RG-SOUTH", 1, 2, 1, 2), (None, 1, 1, 0, 0)],
    )
    written = spark.read.parquet(out).select("application_id", "difference", "copies")
    same(written, [("a", "missing", 1), ("c", "missing", 1), ("d", "extra", 2)])


def test_profile_counts_blanks_by_type(spark):
    table = spark.createDataFrame(
        [(None, b"", 1), ("", None, 1), (" \t", b" ", None), ("x", b"a", 2), ("x", b"a", 3)],
        "`a name.with dots` string, payload binary, n int",
    )
    same(
        profile_columns(table, "t"),
        [("t", "a name.with dots", 5, 1, 2, 3), ("t", "payload", 5, 1, 1, 3), ("t", "n", 5, 1, 0, 3)],
    )
    same(profile_columns(table.limit(0).select("n"), "t"), [("t", "n", 0, 0, 0, 0)])
