"""The archive of the calls table against batches applied one after another in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from lendflow.operators import sequences
from lendflow.operators.calls import conform_calls
from lendflow.plans.call_history import archive_calls
from lendflow.schemas import CALL_COLUMNS, CALL_UPDATES, CALLS_TEXT

REST = ("client_1", None, "cash_loan", "answered", "interested")


def _call(call_id, duration):
    # A made-up call that differs only in its duration.
    return (call_id, "2026-05-07T09:03:11Z", *REST, duration, "true")


@pytest.mark.parametrize("refused", [False, True])
def test_archive_equals_batches_applied_in_turn(spark, workdir, monkeypatch, refused):
    monkeypatch.setattr(sequences, "STRETCH", 5)
    random.seed(8)
    loaded = {f"c{i}": "1" for i in range(6)}
    changes = []
    for seq in range(400):
        # One call changes in most batches; few values, so many changes change nothing.
        call_id = "c0" if seq % 3 else f"c{random.randint(0, 30)}"
        duration = "n/a" if random.random() < 0.02 else str(random.randint(1, 3))
        changes.append((seq, random.randint(-20, 60), *_call(call_id, duration)))
    random.shuffle(changes)
    text = spark.createDataFrame([_call(*pair) for pair in loaded.items()], CALLS_TEXT)
    typed = conform_calls(text).select(*CALL_COLUMNS)
    updates = spark.createDataFrame(changes, CALL_UPDATES)
    archive = archive_calls(spark, None if refused else typed, updates, f"{workdir}/archive")

    batches = defaultdict(list)
    for seq, batch, call_id, *_, duration, _ in sorted(changes):
        batches[batch].append((call_id, duration))
    table = {} if refused else dict(loaded)
    log = [] if refused else [("load", None, len(table), 0, len(table))]
    stood = {None: dict(table)}
    for batch, rows in sorted(batches.items()):
        if all(duration != "n/a" for _, duration in rows):
            new = len({call_id for call_id, _ in rows} - table.keys())
            old = len({call_id for call_id, _ in rows}) - new
            table.update(rows)
            log.append(("upsert", batch, new, old, len(table)))
        stood[batch] = dict(table)
    commits = archive.commits(spark).orderBy("version").collect()
    assert [tuple(row) for row in commits] == [(i, *own) for i, own in enumerate(log, 1)]
    for batch in [None, -21, *random.sample(sorted(batches), 5), 99]:
        rows = archive.after_batch(spark, batch).collect()
        expected = stood[None if batch == -21 else batch] if batch != 99 else table
        assert {row.call_id: str(row.duration_sec) for row in rows} == expected
        assert len(rows) == len(expected)


def test_archive_of_nothing(spark, workdir):
    empty = spark.createDataFrame([], CALL_UPDATES)
    archive = archive_calls(spark, None, empty, f"{workdir}/archive")
    assert archive.commits(spark).count() == archive.versions(spark).count() == 0
    assert archive.after_batch(spark, 3).count() == 0
