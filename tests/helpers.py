"""Small topic records and tables built inside the tests; every event here is made up."""

from __future__ import annotations

import datetime as dt
import json

from lendflow.schemas import TOPIC_RECORD

BASE_TIME = dt.datetime(2026, 5, 1, 8, 0, 0)


def event(app: str, docs=None, **overrides) -> dict:
    """A made-up, well-formed loan event; ``docs`` is the documents list (omitted when None)."""
    e = {
        "application_id": app,
        "customer": {"customer_id": "cust_1", "region": "RG-NORTH"},
        "loan": {"amount": 1000, "term_months": 12},
        "scoring": {"score": 700, "risk_level": "low"},
        "decision_status": "approved",
        "submitted_at": "2026-05-7T10:15:11Z",
    }
    if docs is not None:
        e["documents"] = docs
    e.update(overrides)
    return e


def records(spark, values, partition: int = 0, start_offset: int = 0, start=BASE_TIME):
    """Topic records for ``values`` (dicts become JSON, str/bytes/None are used as they are)."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        if isinstance(v, str):
            v = v.encode("utf-8")
        rows.append(
            (
                "loan-events",
                partition,
                start_offset + i,
                start + dt.timedelta(minutes=i),
                None,
                bytearray(v) if v is not None else None,
            )
        )
    return spark.createDataFrame(rows, TOPIC_RECORD)
