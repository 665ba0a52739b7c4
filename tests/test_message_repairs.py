"""Repairs of damaged loan messages against a plain version. All messages here are damaged on purpose."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lendflow.operators.loans import decode_loan_messages
from lendflow.operators.repairs import REPAIRS, repair_loan_messages
from lendflow.queries import loans as q
from lendflow.schemas import DECODED_COLUMNS
from tests.compare import multiset
from tests.helpers import event, records

FIELDS = {
    "application_id": str, "customer": {"customer_id": str, "region": str},
    "loan": {"amount": int, "term_months": int}, "scoring": {"score": int, "risk_level": str},
    "documents": [{"type": str, "status": str}], "decision_status": str, "submitted_at": str,
}


def _mend(value, kind, made):
    if isinstance(kind, dict) and isinstance(value, dict):
        fixed = {}
        for name, inner in kind.items():
            twins = [key for key in value if key.isascii() and key.lower() == name]
            if name not in value and len(twins) == 1:
                made.add("key_case")
            key = name if name in value else twins[0] if len(twins) == 1 else None
            if key is not None:
                fixed[name] = _mend(value[key], inner, made)
        return fixed
    if isinstance(kind, list) and isinstance(value, dict):
        made.add("single_document")
        value = [value]
    if isinstance(kind, list) and isinstance(value, list):
        return [_mend(element, kind[0], made) for element in value]
    if kind is int and isinstance(value, str) and value.isascii() and value.removeprefix("-").isdigit():
        if -(2**31) <= int(value) < 2**31:
            made.add("quoted_number")
            return int(value)
    return value


def _plain(spark, found):
    """Expected rows: mend each record in Python, then read the mended ones with the usual decoder."""
    mended = []
    for row in found:
        made = set()
        try:
            value = json.loads(bytes(row.value or b""))
        except ValueError:
            continue
        if isinstance(value, list) and len(value) == 1 and isinstance(value[0], dict):
            made.add("unwrapped")
            value = value[0]
        value = _mend(value, FIELDS, made)
        if made:
            text = json.dumps(value).encode()
            mended.append((row.topic, row.topic_partition, row.log_offset, sorted(made, key=REPAIRS.index), text))
    names = "topic string, topic_partition int, log_offset long, repairs array<string>, value binary"
    tried = spark.createDataFrame(mended, names)
    read = decode_loan_messages(tried).where("NOT corrupt AND application_id IS NOT NULL")
    return tried.drop("value").join(read, ["topic_partition", "log_offset"]).select(
        "topic", "topic_partition", "log_offset", "repairs", *DECODED_COLUMNS
    )


def test_repairs_match_a_plain_version(spark):
    good = event("a", [{"type": "passport", "status": "verified"}])
    values = [
        good, [good], [good, good], [[good]], [], None, "", "{", "7", [event("b", {"Type": "id_card", "status": None})],
        {"Application_ID": "c"}, {"Application_ID": "c", "APPLICATION_ID": "d"}, {"application_id": None, "x": 1},
        event("e", loan={"amount": "12", "term_months": "-3"}), event("f", loan={"amount": "+12"}),
        event("g", loan={"amount": "99999999999"}), event("h", loan={"Amount": 12.0}), event("i", [None, 3]),
        event("j", loan={"amount": "007", "Term_Months": "5"}, CUSTOMER=3), event("k", customer=[1], LOAN={}),
        event("l", {"status": "K \"quoted\"\n"}), event("m", scoring={"SCORE": None, "risK_level": "low"}),
    ]
    topic = records(spark, [json.dumps(v) if isinstance(v, list) else v for v in values])
    tried = repair_loan_messages(topic).cache()
    expected = _plain(spark, topic.collect())
    assert multiset(tried.where("outcome = 'repaired'").select(*expected.columns).collect()) == multiset(expected.collect())
    published = tried.where("outcome = 'repaired'").select("topic_partition", "log_offset", "value")
    again = decode_loan_messages(published).where("NOT corrupt").select("log_offset", *DECODED_COLUMNS)
    assert multiset(again.collect()) == multiset(expected.select("log_offset", *DECODED_COLUMNS).collect())
    raw = {row.log_offset: row.value for row in topic.collect()}
    aside = tried.where("outcome = 'set_aside'").collect()
    assert {2, 3, 4, 7, 8, 14, 15, 16, 17} <= {row.log_offset for row in aside}
    assert all(row.value == raw[row.log_offset] for row in aside)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_topic(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    expected = _plain(spark, spark.read.parquet(f"{tables_dir}/loan_messages.parquet").collect())
    found = q.repair_loan_messages(spark, tables_dir)
    assert found.columns == expected.columns
    assert multiset(found.collect()) == multiset(expected.collect())


def test_sound_messages_need_no_repair(spark, workdir):
    from lendflow.plans.loans import write_repaired_messages

    topic = records(spark, [event("a", [{"type": "passport", "status": "verified"}])])
    assert write_repaired_messages(topic, f"{workdir}/out").count() == 0
    assert write_repaired_messages(topic.where(F.lit(False)), f"{workdir}/out").count() == 0
