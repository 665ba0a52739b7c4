"""Calls queries against the same results stated in SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from lendflow.plans.calls import CallLoadError
from lendflow.queries import calls as q
from tests.compare import assert_same, duckdb_rows

CASES = {
    "load_calls": (q.load_calls, q.LOADED_CALLS_SQL),
    "call_table_row_count": (q.call_table_row_count, q.CALL_TABLE_ROW_COUNT_SQL),
    "validate_call_updates": (q.validate_call_updates, q.VALIDATE_CALL_UPDATES_SQL),
    "latest_call_update_per_key": (q.latest_call_update_per_key, q.LATEST_CALL_UPDATE_PER_KEY_SQL),
    "apply_call_batches": (q.apply_call_batches, q.APPLY_CALL_BATCHES_SQL),
    "export_calls_snapshot": (q.export_calls_snapshot, q.EXPORT_CALLS_SNAPSHOT_SQL),
    "call_load_diff": (q.call_load_diff, q.CALL_LOAD_DIFF_SQL),
    "upsert_manual_calls": (q.upsert_manual_calls, q.UPSERT_MANUAL_CALLS_SQL),
    "client_call_summary": (q.client_call_summary, q.CLIENT_CALL_SUMMARY_SQL),
    "follow_up_queue": (q.follow_up_queue, q.FOLLOW_UP_QUEUE_SQL),
    "hourly_call_volume": (q.hourly_call_volume, q.HOURLY_CALL_VOLUME_SQL),
    "calls_by_campaign_status": (q.calls_by_campaign_status, q.CALLS_BY_CAMPAIGN_STATUS_SQL),
    "follow_up_outcomes": (q.follow_up_outcomes, q.FOLLOW_UP_OUTCOMES_SQL),
    "calls_table_history": (q.calls_table_history, q.CALLS_TABLE_HISTORY_SQL),
    "call_versions": (q.call_versions, q.CALL_VERSIONS_SQL),
    "call_responses_by_region": (q.call_responses_by_region, q.CALL_RESPONSES_BY_REGION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    tables_dir = f"{data_root}/{folder}"
    _, ((refused,),) = duckdb_rows(tables_dir, q.CALL_LOAD_REFUSED_SQL)
    if refused and name == "load_calls":
        # The export holds call_ids with two different rows: the load must refuse it.
        with pytest.raises(CallLoadError):
            fn(spark, tables_dir)
        return
    assert_same(fn(spark, tables_dir), tables_dir, sql)


def test_odd_export_is_refused(data_root):
    _, ((refused,),) = duckdb_rows(f"{data_root}/odd", q.CALL_LOAD_REFUSED_SQL)
    assert refused
