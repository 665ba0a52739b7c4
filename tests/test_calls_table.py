"""The keyed calls table: load, failure, upserts, batches and export on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendflow.operators import calls as ops
from lendflow.plans import calls as jobs
from lendflow.schemas import CALL_KEY, CALL_UPDATES, CALLS, CALLS_TEXT
from lendflow.sources.versioned import VersionedTable
from tests.compare import multiset


def _text(call_id, time="2026-05-07T09:03:11Z", dur="30", flag="true", client="client_1",
          region="RG-NORTH", response="interested"):
    return (call_id, time, client, region, "cash_loan", "answered", response, dur, flag)


def _load(spark, workdir, rows):
    root = f"{workdir}/calls"
    jobs.load_calls(spark, spark.createDataFrame(rows, CALLS_TEXT), root)
    return root


def test_load_converts_and_collapses_equal_rows(spark, workdir):
    rows = [
        _text("c1"), _text("c1", time="2026-5-7T9:3:11Z", flag=" TRUE "),
        _text("c2", time="", dur="", flag="yes"), _text("c3", dur=" -4 ", flag="\tTrue"),
        # Text with quotes, commas and padding, made up for the test.
        _text("c4", region=' "RG", x ', client=""),
    ]
    root = _load(spark, workdir, rows)
    got = {r.call_id: r for r in VersionedTable(root).read(spark).collect()}
    assert len(got) == 4
    assert got["c1"].call_time == dt.datetime(2026, 5, 7, 9, 3, 11) and got["c1"].follow_up_required
    assert got["c2"].call_time is None and got["c2"].duration_sec is None
    assert got["c2"].follow_up_required is False
    assert got["c3"].duration_sec == -4 and got["c3"].follow_up_required
    assert got["c4"].region_code == ' "RG", x ' and got["c4"].client_id == ""


@pytest.mark.parametrize(
    "bad",
    [_text(None), _text("c9", dur="1.5"), _text("c9", time="yesterday"), _text("c1", dur="31")],
)
def test_failed_load_keeps_the_earlier_table(spark, workdir, bad):
    root = _load(spark, workdir, [_text("c1"), _text("c2")])
    with pytest.raises(jobs.CallLoadError):
        jobs.load_calls(spark, spark.createDataFrame([_text("c1"), _text("c3"), bad], CALLS_TEXT), root)
    assert sorted(r.call_id for r in VersionedTable(root).read(spark).collect()) == ["c1", "c2"]


def test_upsert_is_idempotent_and_null_replaces(spark):
    target = spark.createDataFrame(
        [("c1", None, "a", "R", "x", "answered", "callback", 10, True),
         ("c2", None, "b", "R", "x", "answered", "callback", 20, False)], CALLS)
    changes = spark.createDataFrame([("c2", None, None, "R", "x", "missed", None, None, False),
                                     ("c3", None, "c", "R", "y", "failed", "no_answer", 5, True)], CALLS)
    once = ops.upsert(target, changes, CALL_KEY)
    twice = ops.upsert(once, changes, CALL_KEY)
    assert multiset(once.collect()) == multiset(twice.collect())
    got = {r.call_id: r for r in once.collect()}
    assert got["c2"].client_id is None and got["c2"].duration_sec is None and got["c1"].client_id == "a"
    assert ops.upsert(target.where("false"), changes, CALL_KEY).count() == 2
    assert multiset(ops.upsert(target, changes.where("false"), CALL_KEY).collect()) == multiset(target.collect())


def _update(seq, batch, call_id, dur="10", time="2026-05-08T10:00:00Z"):
    return (seq, batch, call_id, time, "client_1", "RG-SOUTH", "mortgage", "answered", "callback", dur, "false")


def test_batches_apply_in_order_and_bad_batches_are_rejected_whole(spark, workdir):
    root = _load(spark, workdir, [_text("c1"), _text("c2"), _text("c3")])
    updates = spark.createDataFrame([
        _update(1, 1, "c1", dur="11"), _update(9, 1, "c1", dur="19"), _update(5, 1, "c4", dur="14"),
        _update(2, 2, "c1", dur="21"),                      # later batch, smaller change_seq: wins
        _update(3, 3, "c2", dur="99"), _update(4, 3, None),  # batch 3 holds an invalid row
        _update(6, 4, "c3", dur="n/a"),                     # invalid duration
    ], CALL_UPDATES)
    validated = ops.validate_call_updates(updates)
    flags = {r.change_seq: (r.valid, r.reason, r.batch_ok) for r in validated.collect()}
    assert flags[4] == (False, "missing_call_id", False) and flags[3] == (True, None, False)
    assert flags[6] == (False, "bad_duration", False) and flags[9] == (True, None, True)
    after = jobs.apply_call_batches(spark, root, updates, f"{workdir}/rejected")
    got = {r.call_id: r.duration_sec for r in after.collect()}
    assert got == {"c1": 21, "c2": 30, "c3": 30, "c4": 14}
    rejected = sorted(r.batch_id for r in spark.read.parquet(f"{workdir}/rejected").collect())
    assert rejected == [3, 4]
    again = jobs.apply_call_batches(spark, root, updates, f"{workdir}/rejected")
    assert multiset(again.collect()) == multiset(after.collect())
    latest = {r.call_id: r.change_seq for r in ops.latest_valid_update(validated).collect()}
    assert latest == {"c1": 9, "c2": 3, "c4": 5}


def test_result_does_not_depend_on_partitioning(spark, workdir):
    root = _load(spark, workdir, [_text(f"c{i}") for i in range(20)])
    updates = spark.createDataFrame([_update(i, i % 3, f"c{i % 7}", dur=str(i)) for i in range(40)],
                                    CALL_UPDATES)
    validated = ops.validate_call_updates(updates.repartition(7))
    a = ops.accepted_changes(validated).collect()
    b = ops.accepted_changes(ops.validate_call_updates(updates.coalesce(1))).collect()
    assert multiset(a) == multiset(b)


def test_export_loads_back_unchanged(spark, workdir):
    rows = [_text("c1"), _text("c2", time="", dur=""),
            # Quotes, commas, backslashes, padding and Unicode, made up for the test.
            _text("c3", region='a "b", c\\d ', client=" ü ", response="")]
    root = _load(spark, workdir, rows)
    exported = jobs.export_calls(spark, root, f"{workdir}/export")
    got = {r.call_id: r for r in exported.collect()}
    assert got["c1"].call_time == "2026-05-07T09:03:11Z" and got["c1"].follow_up_required == "true"
    assert got["c2"].call_time == "" and got["c2"].duration_sec == ""
    reloaded = f"{workdir}/reloaded"
    jobs.load_calls_csv(spark, f"{workdir}/export", reloaded)
    original = VersionedTable(root).read(spark)
    back = VersionedTable(reloaded).read(spark)
    norm = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in original.columns]
    assert sorted(back.select(norm).collect()) == sorted(original.select(norm).collect())


def test_literal_upsert_rules(spark, workdir):
    root = _load(spark, workdir, [_text("c1"), _text("c2")])
    with pytest.raises(jobs.LiteralRowsError):
        jobs.upsert_literal_calls(spark, root, [("c1",) + (None,) * 8, ("c1",) + (None,) * 8])
    with pytest.raises(jobs.LiteralRowsError):
        jobs.upsert_literal_calls(spark, root, [(None,) * 9])
    assert jobs.upsert_literal_calls(spark, root, []).count() == 2
    out = jobs.upsert_literal_calls(spark, root, [("c9", None, None, None, None, None, None, None, False)])
    assert sorted(r.call_id for r in out.collect()) == ["c1", "c2", "c9"]


def test_table_diff_always_three_outcomes(spark):
    a = spark.createDataFrame([("c1", None, "a", None, None, None, None, 1, True)], CALLS)
    b = spark.createDataFrame([("c1", None, "a", None, None, None, None, 1, True),
                               ("c2", None, "a", None, None, None, None, 1, True)], CALLS)
    got = {r.outcome: r.calls for r in ops.table_diff(a, b, CALL_KEY).collect()}
    assert got == {"inserted": 1, "updated": 0, "unchanged": 1}
