"""Paths and types of made-up messages."""

from __future__ import annotations

import pytest

from lendflow.operators import schema_drift as drift
from tests.helpers import event, records


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ('{"a": {"b": [1, "x", [null]]}}', {"a object", "a.b array", "a.b[] integer", "a.b[] string", "a.b[] array", "a.b[][] null"}),
        ('{"n": 1.0, "e": 1e3, "big": 2147483648, "low": -2147483648}', {"n number", "e number", "big number", "low integer"}),
        ('{"x": 1, "x": true}', {"x boolean"}),
        ("{}", set()), ("[{}]", set()), ('{"a": 1} {}', set()), ('{"a": NaN}', set()), ('{"a": ', set()), ("", set()),
        ("[" * 100_000, set()), ('{"a": ' + "9" * 5000 + "}", {"a number"}),
    ],
)
def test_paths(text, found):
    assert {" ".join(pair) for pair in drift.paths_of(text)} == found


def test_tallies_merge(spark, monkeypatch):
    monkeypatch.setattr(drift, "TALLIES", 3)
    documents = [{"type": 7, "status": "verified"}, {"type": 8, "State": None}]
    values = [event("a", docs=documents), event("b", docs=documents[:1], note="\ud800"), None, "[]"]
    found = {(r.path, r.json_type): (r.standing, r.messages) for r in drift.schema_drift(records(spark, values)).collect()}
    assert found["documents[].type", "integer"] == ("other_type", 2)
    assert found["documents[].State", "null"] == ("unknown", 1)
    assert found["documents[].status", "string"] == ("known", 2)
    assert found["note", "string"] == ("unknown", 1)
    assert found["application_id", "string"] == ("known", 2)
