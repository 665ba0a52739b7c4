"""Active customers from stored summaries, load in processing, and the anonymous release."""

from __future__ import annotations

import datetime as dt

import pytest

from lendflow.operators import activity
from lendflow.operators.release import pseudonym
from lendflow.plans.credit import store_customer_summaries
from lendflow.queries import applications as q
from lendflow.schemas import APPLICATIONS
from tests.compare import duckdb_rows, multiset


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_customers_are_estimated_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = {row[:2]: row[2:] for row in duckdb_rows(tables_dir, q.WEEKLY_CUSTOMERS_SQL)[1]}
    rows = q.weekly_active_customers(spark, tables_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        applications, customers = exact[row.region_code, row.day]
        assert row.applications_count == applications
        assert abs(row.customers_estimate - customers) <= max(1, 0.05 * customers)


def _applications(spark, rows):
    """Made-up applications from the columns that matter here."""
    blank = dict.fromkeys(APPLICATIONS.fieldNames())
    blank |= {"application_id": "a", "requested_amount": 10, "credit_score": 500}
    return spark.createDataFrame([blank | {"customer_id": "c"} | row for row in rows], APPLICATIONS)


def test_any_range_of_dates_is_answered_from_the_summaries(spark, workdir):
    days = [(1, "x"), (1, ""), (2, "x"), (9, "y"), (9, "x")]
    raw = _applications(
        spark, [{"customer_id": who, "event_time": dt.datetime(2026, 5, day, 12)} for day, who in days]
    )
    summaries = store_customer_summaries(raw, f"{workdir}/summaries")

    def between(first, last):
        found = activity.customers_between(summaries, dt.date(2026, 5, first), dt.date(2026, 5, last))
        return [tuple(row) for row in found.collect()]

    assert between(1, 2) == [(None, 3, 2)]
    assert between(2, 9) == [(None, 3, 2)]
    assert between(1, 31) == [(None, 5, 3)]
    assert between(3, 8) == []


def test_load_follows_starts_and_ends(spark):
    def started(hour, minute, seconds, **more):
        return {"event_time": dt.datetime(2026, 5, 1, hour, minute), "processing_time_sec": seconds} | more

    rows = [
        started(8, 0, 3600),  # ends as the next one begins
        started(9, 0, 3 * 3600),
        started(9, 30, 1800, application_id="b"),
        started(9, 30, 1800, application_id="b"),  # the same row again
        started(9, 30, 0, application_id="c"),
    ]
    found = activity.processing_load(_applications(spark, rows)).orderBy("hour").collect()
    assert [(r.hour.hour, r.started, r.peak, r.mean_load) for r in found] == [
        (8, 1, 1, 1.0), (9, 2, 2, 1.5), (10, 0, 1, 1.0), (11, 0, 1, 1.0)
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_hides_ids_and_rare_traits(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    secret = b"made up for this test"
    released = q.anonymous_applications(spark, tables_dir, secret)
    _, rows = duckdb_rows(tables_dir, q.RELEASED_APPLICATIONS_SQL)
    assert multiset(released.collect()) == multiset((pseudonym(r[0], secret), *r[1:]) for r in rows)
    with pytest.raises(ValueError, match="secret"):
        q.anonymous_applications(spark, tables_dir, b"short")
