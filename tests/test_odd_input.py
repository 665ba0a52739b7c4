"""Valid but odd input: damaged JSON, far-future years, line breaks, other time zones."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from lendflow.functions.text import parse_instant
from lendflow.operators import loans as ops
from lendflow.plans import calls as call_jobs
from lendflow.plans.credit import export_applications_csv
from lendflow.schemas import CALLS, TOPIC_RECORD
from lendflow.sources.files import literal_rows
from lendflow.sources.versioned import VersionedTable
from tests.helpers import event, records

DOC = {"type": "passport", "status": "verified"}
WHOLE = json.dumps(event("a", [DOC]))


@pytest.mark.parametrize(
    "text",
    [
        f"{WHOLE} xyz",
        f"{WHOLE}{WHOLE}",
        f"{WHOLE},{WHOLE}",
        f"{WHOLE}}}",
        "{'application_id':'a'}",
        '{"application_id":NaN}',
        "null",
        "   ",
        "[]",
        f"[{WHOLE}]",
        WHOLE[:-1],
    ],
)
def test_text_that_is_not_one_object_is_unparseable(spark, text):
    topic = records(spark, [text])
    row = ops.decode_records(topic).first()
    assert row.value_state == "unparseable" and row.corrupt
    assert row.application_id is None and row.documents is None
    assert ops.flatten_loan_events(topic).count() == 0


def test_nested_value_in_a_text_field_counts_when_a_key_repeats(spark):
    text = '{"application_id":{"x":1},"decision_status":"approved","decision_status":"approved"}'
    row = ops.decode_records(records(spark, [text])).first()
    assert (row.value_state, row.application_id) == ("wrong_types", None)


def test_decoding_parses_each_message_once(spark):
    plan = ops.flatten_loan_events(records(spark, [WHOLE]))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("from_json") == 1


def test_far_future_year_is_no_instant(spark):
    df = spark.createDataFrame([("300000-1-1T00:00:00Z",), ("2026-5-7T9:03:11Z",)], "t string")
    first, second = df.select(parse_instant("t")).collect()
    assert first[0] is None and second[0] == dt.datetime(2026, 5, 7, 9, 3, 11)


def test_line_breaks_survive_both_exports(spark, workdir):
    notes = ["a\nb", "a\r\nb", "a\rb", 'say "hi", then\n""', ""]
    rows = [(i, note) for i, note in enumerate(notes)]
    raw = spark.createDataFrame(rows, "n int, note string")
    assert sorted(map(tuple, export_applications_csv(raw, f"{workdir}/csv").collect())) == rows

    calls = [(f"call_{i}", None, note, "RG", "c", "s", "r", 1, True) for i, note in rows]
    VersionedTable(f"{workdir}/t1", CALLS).commit(spark, literal_rows(spark, calls, CALLS))
    call_jobs.export_calls(spark, f"{workdir}/t1", f"{workdir}/calls")
    assert call_jobs.load_calls_csv(spark, f"{workdir}/calls", f"{workdir}/t2", multiline=True) == len(calls)
    loaded = VersionedTable(f"{workdir}/t2", CALLS).read(spark)
    assert sorted(r.client_id for r in loaded.collect()) == sorted(notes)


def test_literal_times_are_utc_in_any_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        rows = [("call_1", dt.datetime(2026, 5, 20, 10), *[None] * 7)]
        stored = literal_rows(spark, rows, CALLS).selectExpr("date_format(call_time, 'HH:mm')").first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert stored == "10:00"


def test_state_changes_skip_equal_decisions_and_copies(spark):
    decisions = ["pending", "pending", None, None, "approved", "pending"]
    topic = records(spark, [event("a", [DOC], decision_status=d) for d in decisions] + [event("b"), "broken"])
    got = [tuple(r)[:4] for r in ops.loan_state_changes(topic).orderBy("change_no").collect()]
    assert got == [
        ("a", 1, "pending", None),
        ("a", 2, None, "approved"),
        ("a", 3, "approved", "pending"),
    ]
    assert ops.loan_state_changes(spark.createDataFrame([], TOPIC_RECORD)).count() == 0
