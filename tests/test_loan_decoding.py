"""Decoding and flattening of loan messages, damaged ones included (made up for the test)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lendflow.operators import loans as ops
from tests.helpers import event, records

DOC = {"type": "passport", "status": "verified"}
PENDING = {"type": "payslip", "status": "pending"}


def _flat_count(spark, value):
    return ops.flatten_loan_events(records(spark, [value])).count()


def _decoded(spark, value):
    return ops.decode_loan_messages(records(spark, [value])).first()


def test_two_documents_give_two_rows_with_parents_repeated(spark):
    rows = ops.flatten_loan_events(records(spark, [event("a", [DOC, PENDING])])).collect()
    assert [(r.application_id, r.document_type, r.document_status) for r in rows] == [
        ("a", "passport", "verified"),
        ("a", "payslip", "pending"),
    ]
    assert rows[0].submitted_at == "2026-05-7T10:15:11Z"


def test_records_without_documents_give_no_rows(spark):
    assert _flat_count(spark, event("a", [])) == 0
    assert _flat_count(spark, event("a")) == 0
    assert not _decoded(spark, event("a", [])).corrupt


def test_null_document_element_gives_one_row(spark):
    rows = ops.flatten_loan_events(records(spark, [event("a", [None])])).collect()
    assert len(rows) == 1 and rows[0].document_type is None and rows[0].application_id == "a"


def test_documents_object_is_corrupt_and_gives_no_rows(spark):
    value = event("a", DOC)
    assert _flat_count(spark, value) == 0
    d = _decoded(spark, value)
    assert d.corrupt and d.application_id == "a" and d.documents is None


def test_null_and_empty_values_are_not_corrupt(spark):
    for value in [None, b""]:
        d = _decoded(spark, value)
        assert not d.corrupt and d.application_id is None
        assert _flat_count(spark, value) == 0


def test_unreadable_text_is_corrupt_with_every_field_null(spark):
    truncated = json.dumps(event("a", [DOC]))[:60]
    for value in ["not json", truncated, json.dumps([event("a", [DOC])]), "   "]:
        d = _decoded(spark, value)
        assert d.corrupt, value
        assert d.application_id is None and d.customer_id is None, value
        assert _flat_count(spark, value) == 0


def test_wrong_typed_int_is_null_and_marks_corrupt(spark):
    for amount in ["x", "7", 1.5, 3000000000, True]:
        value = event("a", [DOC], loan={"amount": amount, "term_months": 12})
        d = _decoded(spark, value)
        assert d.corrupt and d.amount is None and d.term_months == 12, amount
        assert _flat_count(spark, value) == 1


def test_number_in_text_field_keeps_its_text(spark):
    d = _decoded(spark, event(8, [DOC]))
    assert d.application_id == "8" and not d.corrupt
    d = _decoded(spark, event("{not an object}", [DOC], decision_status=True))
    assert d.application_id == "{not an object}" and d.decision_status == "true" and not d.corrupt


def test_object_or_array_in_text_field_is_a_wrong_type(spark):
    value = event({"id": 1}, [DOC], customer={"customer_id": "c", "region": ["RG"]})
    d = _decoded(spark, value)
    assert d.corrupt and d.application_id is None and d.region is None and d.customer_id == "c"
    assert _flat_count(spark, value) == 1
    reasons = [r.reason for r in ops.malformed_loan_messages(records(spark, [value])).collect()]
    assert reasons == ["wrong_types"]
    value = event("a", [{"type": {"k": 1}, "status": "verified"}, None, DOC])
    d = _decoded(spark, value)
    assert d.corrupt and d.application_id == "a"
    assert [None if x is None else tuple(x) for x in d.documents] == [
        (None, "verified"), None, ("passport", "verified")
    ]


def test_unknown_and_wrong_case_keys(spark):
    value = event("a", [DOC], notes="x" * 3000, schema_version=2)
    assert not _decoded(spark, value).corrupt
    value = event("a", [DOC])
    value["Decision_Status"] = value.pop("decision_status")
    d = _decoded(spark, value)
    assert d.decision_status is None and not d.corrupt


def test_malformed_and_dropped_reasons(spark):
    values = [
        None,
        b"",
        "heartbeat 1",
        event("w", [DOC], loan={"amount": "7", "term_months": 1}),
        event("n", []),
        event("ok", [DOC]),
    ]
    recs = records(spark, values)
    malformed = {r.log_offset: r.reason for r in ops.malformed_loan_messages(recs).collect()}
    assert malformed == {0: "null_value", 1: "empty_value", 2: "unparseable", 3: "wrong_types"}
    dropped = {r.log_offset: r.reason for r in ops.dropped_loan_messages(recs).collect()}
    assert dropped == {0: "null_value", 1: "empty_value", 2: "unparseable", 4: "no_documents"}
    flat = ops.flatten_loan_events(recs).count()
    assert flat == 2  # every record is either flat rows or a dropped record


def test_latest_state_prefers_later_log_time_then_partition_then_offset(spark):
    first = records(spark, [event("a", [DOC], decision_status="pending")], partition=0)
    later = records(spark, [event("a", [DOC], decision_status="approved")], partition=0,
                    start_offset=5, start=first.first().log_time.replace(hour=9))
    corrupt_latest = records(spark, [event("a", [DOC], loan={"amount": "x"})], partition=1,
                             start=first.first().log_time.replace(hour=10))
    tie = records(spark, [event("b", [DOC], decision_status="rejected"),
                          event("b", [DOC], decision_status="approved")])
    tie = tie.withColumn("log_time", F.lit(first.first().log_time))
    state = ops.latest_loan_state(first.unionByName(later).unionByName(corrupt_latest).unionByName(tie))
    got = {r.application_id: r.decision_status for r in state.collect()}
    assert got == {"a": "approved", "b": "approved"}


def test_republished_values(spark):
    value = event("a", [DOC])
    recs = records(spark, [value, event("b", [DOC]), value, value, None, None, b"", b""])
    rows = ops.republished_loan_messages(recs).collect()
    assert len(rows) == 1
    assert rows[0].application_id == "a" and rows[0].copies == 3
    assert rows[0].value_text == json.dumps(value)


def test_encode_then_decode_is_exact(spark):
    values = [event("a", [DOC, None]), event("b", [PENDING], customer={"customer_id": None, "region": "RG-EAST"})]
    state = ops.latest_loan_state(records(spark, values))
    back = ops.decode_records(ops.encode_events(state))
    cols = [c for c in ops.LATEST_STATE_COLUMNS if c != "log_time"]
    assert sorted(back.select(*cols).collect()) == sorted(state.select(*cols).collect())


def test_pending_documents_and_decision_matrix(spark):
    values = [
        event("a", [PENDING, PENDING, DOC], decision_status="pending"),
        event("b", [None], decision_status="approved"),
        event("c", decision_status="odd"),
    ]
    state = ops.latest_loan_state(records(spark, values))
    p = ops.pending_documents_by_region(state).first()
    assert (p.applications, p.applications_with_pending, p.pending_documents) == (3, 1, 2)
    m = ops.decision_by_risk_matrix(state).first()
    assert (m.approved, m.pending, m.other_decision, m.applications) == (1, 1, 1, 3)
