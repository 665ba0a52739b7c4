"""Checkpointed streams over a folder topic: reruns, restarts and equality with batch."""

from __future__ import annotations

import pytest

from lendflow.operators import loans as ops
from lendflow.sources.versioned import VersionedTable
from lendflow.streaming import loans as streams
from tests.helpers import BASE_TIME, event, records

DOC = {"type": "passport", "status": "verified"}


def _arrive(spark, folder, values, partition, start_offset=0):
    records(spark, values, partition=partition, start_offset=start_offset).coalesce(1).write.parquet(folder)


def _batch_values(n, prefix, decision="pending"):
    return [event(f"{prefix}{i}", [DOC] * (i % 3), decision_status=decision) for i in range(n)] + [
        "broken", None
    ]


def test_merge_takes_updates_in_any_order_and_twice(spark, workdir):
    table, updates = VersionedTable(f"{workdir}/state"), f"{workdir}/state/updates"
    early = ops.latest_readable(records(spark, [event("a", [DOC], decision_status="pending")]))
    late = ops.latest_readable(
        records(spark, [event("a", [DOC]), event("b", [DOC])], start_offset=5,
                start=BASE_TIME.replace(hour=12))
    )
    late.write.parquet(f"{updates}/batch-00000000")
    streams.merge_updates(spark, table, updates)
    early.write.parquet(f"{updates}/batch-00000001")
    streams.merge_updates(spark, table, updates)
    got = {r.application_id: r.decision_status for r in table.read(spark).collect()}
    assert got == {"a": "approved", "b": "approved"}
