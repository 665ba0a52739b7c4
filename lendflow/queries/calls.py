"""Ready-made calls queries over the raw ``call_log`` export and ``call_updates`` batches.

Each function takes a session and the folder holding the raw tables. Queries over "the
loaded table" first run the all-or-nothing load into a fresh versioned table; queries over
"the applied table" then also apply the change batches. The ``*_SQL`` constants state the
same results in SQL (DuckDB dialect) over views named ``call_log`` and ``call_updates``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators import calls as ops
from lendflow.plans import calls as jobs
from lendflow.plans.call_history import CallArchive, archive_calls
from lendflow.queries.tables import raw_table
from lendflow.schemas import CALL_KEY, CALLS
from lendflow.session import scratch_dir
from lendflow.sources.versioned import VersionedTable

LOG = logging.getLogger(__name__)


def _loaded_root(spark: SparkSession, tables_dir: str) -> str:
    """A fresh calls table loaded from call_log; it stays empty when the load is refused."""
    root = scratch_dir(spark, "calls_table")
    try:
        jobs.load_calls(spark, raw_table(spark, tables_dir, "call_log"), root)
    except jobs.CallLoadError as refused:
        LOG.warning("the calls table stays empty: %s", refused)
    return root


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return VersionedTable(_loaded_root(spark, tables_dir), CALLS).read(spark)


def _applied_root(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame, DataFrame]:
    root = _loaded_root(spark, tables_dir)
    table = VersionedTable(root, CALLS)
    before = table.read(spark)
    after = jobs.apply_call_batches(
        spark,
        root,
        raw_table(spark, tables_dir, "call_updates"),
        scratch_dir(spark, "rejected_call_batches"),
    )
    return root, before, after


def _applied(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _applied_root(spark, tables_dir)[2]


def load_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded calls table; raises ``CallLoadError`` when the export cannot be loaded."""
    root = scratch_dir(spark, "calls_table")
    jobs.load_calls(spark, raw_table(spark, tables_dir, "call_log"), root)
    return VersionedTable(root, CALLS).read(spark)


def call_table_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.row_count(_loaded(spark, tables_dir))


def validate_call_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = ops.validate_call_updates(raw_table(spark, tables_dir, "call_updates"))
    quarantine = scratch_dir(spark, "invalid_call_updates")
    validated.where(~F.col("valid")).write.parquet(quarantine)
    return validated.select("change_seq", "batch_id", "valid", "reason", "batch_ok")


def apply_call_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _applied(spark, tables_dir)


def latest_call_update_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = ops.validate_call_updates(raw_table(spark, tables_dir, "call_updates"))
    return ops.latest_valid_update(validated)


def export_calls_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _applied_root(spark, tables_dir)[0]
    return jobs.export_calls(spark, root, scratch_dir(spark, "calls_export"))


def calls_export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and checksum of every file of the calls export, for its receiver to check."""
    root = _applied_root(spark, tables_dir)[0]
    run = scratch_dir(spark, "calls_export")
    return jobs.export_calls_with_manifest(spark, root, f"{run}/calls", f"{run}/manifest")


def call_load_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, before, after = _applied_root(spark, tables_dir)
    return ops.table_diff(before, after, CALL_KEY)


def _archive(spark: SparkSession, tables_dir: str) -> CallArchive:
    table = VersionedTable(_loaded_root(spark, tables_dir), CALLS)
    loaded = None if table.latest_version(spark) is None else table.read(spark)
    updates = raw_table(spark, tables_dir, "call_updates")
    return archive_calls(spark, loaded, updates, scratch_dir(spark, "call_archive"))


def calls_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per commit to the calls table: the load, then each accepted change batch."""
    return _archive(spark, tables_dir).commits(spark)


def call_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every call, from which the table can be read as of any commit."""
    return _archive(spark, tables_dir).versions(spark)


# Hand-written corrections, made up as an example: one replaces an existing call, one adds a
# new call, one adds a call with missing values.
MANUAL_CALL_ROWS = [
    ("call_0000000001", dt.datetime(2026, 5, 20, 10, 0, 0), "client_000000046", "RG-NORTH",
     "mortgage", "answered", "interested", 95, True),
    ("call_9000000001", dt.datetime(2026, 5, 21, 9, 30, 0), "client_000004242", "RG-COAST",
     "car_loan", "missed", "no_answer", None, False),
    ("call_9000000002", None, None, "RG-LAKES", "cash_loan", "failed", "no_answer", 0, False),
]


def upsert_manual_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.upsert_literal_calls(spark, _loaded_root(spark, tables_dir), MANUAL_CALL_ROWS)


def client_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.client_call_summary(_applied(spark, tables_dir))


def follow_up_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.follow_up_queue(_applied(spark, tables_dir))


def hourly_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_call_volume(_loaded(spark, tables_dir))


def call_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.call_duration_quantiles(_loaded(spark, tables_dir))


def calls_by_campaign_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.calls_by_campaign_status(_loaded(spark, tables_dir))


def follow_up_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.follow_up_outcomes(_applied(spark, tables_dir))


def call_responses_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.call_responses_by_region(_loaded(spark, tables_dir))


# The same results in SQL over views named call_log and call_updates.

_TIME_SHAPE = "[0-9]{1,9}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z"
_TIME = (
    f"CASE WHEN regexp_full_match(call_time, '{_TIME_SHAPE}') "
    "THEN try_strptime(call_time, '%Y-%m-%dT%H:%M:%SZ') END"
)
_DURATION = (
    "CASE WHEN regexp_full_match(duration_sec, '\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(trim(duration_sec, E' \\t\\n\\r') AS INTEGER) END"
)
_FLAG = "coalesce(lower(trim(follow_up_required, E' \\t\\n\\r\\f\\v')) = 'true', false)"
_TYPED = (
    f"call_id, {_TIME} AS call_time, client_id, region_code, campaign_type, call_status, "
    f"client_response, {_DURATION} AS duration_sec, {_FLAG} AS follow_up_required"
)

_LOAD_CANDIDATES_SQL = f"""
SELECT DISTINCT {_TYPED},
  call_id IS NULL AS bad_key,
  (coalesce(duration_sec, '') <> '' AND {_DURATION} IS NULL) AS bad_duration,
  (coalesce(call_time, '') <> '' AND {_TIME} IS NULL) AS bad_time
FROM call_log
"""

# The table a load stores: every converted row once, or nothing when the load is refused.
LOADED_CALLS_SQL = f"""
WITH c AS ({_LOAD_CANDIDATES_SQL}),
ok AS (
  SELECT coalesce(NOT (bool_or(bad_key) OR bool_or(bad_duration) OR bool_or(bad_time))
                  AND count(*) = count(DISTINCT call_id), false) AS ok
  FROM c)
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
  duration_sec, follow_up_required
FROM c WHERE (SELECT ok FROM ok)
"""

CALL_TABLE_ROW_COUNT_SQL = f"SELECT count(*) AS cnt FROM ({LOADED_CALLS_SQL})"

CALL_LOAD_REFUSED_SQL = f"""
SELECT coalesce(bool_or(bad_key) OR bool_or(bad_duration) OR bool_or(bad_time)
  OR count(*) <> count(DISTINCT call_id), false) AS refused
FROM ({_LOAD_CANDIDATES_SQL})
"""

VALIDATED_CALL_UPDATES_SQL = f"""
WITH typed AS (
  SELECT change_seq, batch_id, {_TYPED},
    CASE WHEN call_id IS NULL THEN 'missing_call_id'
         WHEN coalesce(duration_sec, '') <> '' AND {_DURATION} IS NULL THEN 'bad_duration'
         WHEN coalesce(call_time, '') <> '' AND {_TIME} IS NULL THEN 'bad_call_time' END AS reason
  FROM call_updates)
SELECT *, reason IS NULL AS valid,
  bool_and(reason IS NULL) OVER (PARTITION BY batch_id) AS batch_ok
FROM typed
"""

VALIDATE_CALL_UPDATES_SQL = f"""
SELECT change_seq, batch_id, valid, reason, batch_ok FROM ({VALIDATED_CALL_UPDATES_SQL})
"""

LATEST_CALL_UPDATE_PER_KEY_SQL = f"""
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
  duration_sec, follow_up_required, change_seq, batch_id
FROM ({VALIDATED_CALL_UPDATES_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY change_seq DESC) = 1
"""

APPLY_CALL_BATCHES_SQL = f"""
WITH base AS ({LOADED_CALLS_SQL}),
acc AS (
  SELECT * FROM ({VALIDATED_CALL_UPDATES_SQL}) WHERE batch_ok
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY batch_id DESC, change_seq DESC) = 1)
SELECT * FROM base WHERE call_id NOT IN (SELECT call_id FROM acc)
UNION ALL
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
  duration_sec, follow_up_required
FROM acc
"""

EXPORT_CALLS_SNAPSHOT_SQL = f"""
SELECT call_id, coalesce(strftime(call_time, '%Y-%m-%dT%H:%M:%SZ'), '') AS call_time,
  coalesce(client_id, '') AS client_id, coalesce(region_code, '') AS region_code,
  coalesce(campaign_type, '') AS campaign_type, coalesce(call_status, '') AS call_status,
  coalesce(client_response, '') AS client_response,
  coalesce(duration_sec::VARCHAR, '') AS duration_sec,
  CASE WHEN follow_up_required THEN 'true' ELSE 'false' END AS follow_up_required
FROM ({APPLY_CALL_BATCHES_SQL})
"""

CALL_LOAD_DIFF_SQL = f"""
WITH b AS ({LOADED_CALLS_SQL}), a AS ({APPLY_CALL_BATCHES_SQL}),
j AS (
  SELECT b.call_id AS b_id, a.call_id AS a_id,
    (b.call_time IS NOT DISTINCT FROM a.call_time AND b.client_id IS NOT DISTINCT FROM a.client_id
     AND b.region_code IS NOT DISTINCT FROM a.region_code
     AND b.campaign_type IS NOT DISTINCT FROM a.campaign_type
     AND b.call_status IS NOT DISTINCT FROM a.call_status
     AND b.client_response IS NOT DISTINCT FROM a.client_response
     AND b.duration_sec IS NOT DISTINCT FROM a.duration_sec
     AND b.follow_up_required IS NOT DISTINCT FROM a.follow_up_required) AS same
  FROM b FULL OUTER JOIN a ON b.call_id = a.call_id)
SELECT 'inserted' AS outcome, count(*) FILTER (WHERE b_id IS NULL) AS calls FROM j
UNION ALL SELECT 'updated', count(*) FILTER (WHERE b_id IS NOT NULL AND a_id IS NOT NULL AND NOT same) FROM j
UNION ALL SELECT 'unchanged', count(*) FILTER (WHERE b_id IS NOT NULL AND a_id IS NOT NULL AND same) FROM j
"""


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP '{v:%Y-%m-%d %H:%M:%S}'"
    return "'" + str(v).replace("'", "''") + "'"


_MANUAL_VALUES = ",\n  ".join(
    "(" + ", ".join(_literal(v) for v in row) + ")" for row in MANUAL_CALL_ROWS
)

UPSERT_MANUAL_CALLS_SQL = f"""
WITH base AS ({LOADED_CALLS_SQL}),
lit(call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
    duration_sec, follow_up_required) AS (VALUES
  {_MANUAL_VALUES})
SELECT * FROM base WHERE call_id NOT IN (SELECT call_id FROM lit)
UNION ALL
SELECT call_id, call_time::TIMESTAMP, client_id, region_code, campaign_type, call_status,
  client_response, duration_sec::INTEGER, follow_up_required FROM lit
"""

CLIENT_CALL_SUMMARY_SQL = f"""
SELECT client_id, count(*) AS calls,
  count(*) FILTER (WHERE call_status = 'answered') AS answered_calls,
  count(*) FILTER (WHERE client_response = 'interested') AS interested_calls,
  sum(duration_sec)::BIGINT AS total_duration_sec, max(call_time) AS last_call_time
FROM ({APPLY_CALL_BATCHES_SQL}) GROUP BY client_id
"""

FOLLOW_UP_QUEUE_SQL = f"""
SELECT client_id, count(*) OVER (PARTITION BY client_id) AS pending_follow_ups, call_id, call_time,
  campaign_type, client_response
FROM ({APPLY_CALL_BATCHES_SQL}) WHERE follow_up_required
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY call_time DESC NULLS LAST, call_id DESC) = 1
"""

HOURLY_CALL_VOLUME_SQL = f"""
SELECT date_trunc('hour', call_time) AS hour_start, count(*) AS calls,
  count(*) FILTER (WHERE call_status = 'answered') AS answered_calls
FROM ({LOADED_CALLS_SQL}) GROUP BY 1
"""

CALLS_BY_CAMPAIGN_STATUS_SQL = f"""
SELECT campaign_type, call_status, count(*) AS calls, sum(duration_sec)::BIGINT AS total_duration_sec,
  avg(duration_sec) AS avg_duration_sec, count(*) FILTER (WHERE follow_up_required) AS follow_ups
FROM ({LOADED_CALLS_SQL}) GROUP BY campaign_type, call_status
"""

CALL_RESPONSES_BY_REGION_SQL = f"""
SELECT region_code,
  count(*) FILTER (WHERE client_response = 'interested') AS interested,
  count(*) FILTER (WHERE client_response = 'not_interested') AS not_interested,
  count(*) FILTER (WHERE client_response = 'callback') AS callback,
  count(*) FILTER (WHERE client_response = 'no_answer') AS no_answer,
  count(*) FILTER (WHERE client_response IS NULL OR client_response NOT IN
    ('interested', 'not_interested', 'callback', 'no_answer')) AS other_response,
  count(*) AS total
FROM ({LOADED_CALLS_SQL}) GROUP BY region_code
"""

FOLLOW_UP_OUTCOMES_SQL = f"""
WITH calls AS ({APPLY_CALL_BATCHES_SQL})
SELECT c.call_id, c.client_id, c.campaign_type, c.call_time,
  n.call_id AS next_call_id, n.call_time AS next_call_time, n.client_response AS next_response,
  (epoch_us(n.call_time) - epoch_us(c.call_time)) / 3600000000 AS waited_hours
FROM calls c LEFT JOIN calls n
  ON n.client_id = c.client_id AND n.call_status = 'answered' AND n.call_time > c.call_time
WHERE c.follow_up_required
QUALIFY row_number() OVER (PARTITION BY c.call_id ORDER BY n.call_time, n.call_id) = 1
"""

CALLS_TABLE_HISTORY_SQL = f"""
WITH refused AS ({CALL_LOAD_REFUSED_SQL}),
touched AS (
  SELECT call_id, NULL::BIGINT AS batch_id FROM ({LOADED_CALLS_SQL})
  UNION ALL SELECT DISTINCT call_id, batch_id FROM ({VALIDATED_CALL_UPDATES_SQL}) WHERE batch_ok),
placed AS (
  SELECT batch_id, row_number() OVER (PARTITION BY call_id ORDER BY batch_id NULLS FIRST) = 1 AS new
  FROM touched),
commits AS (
  SELECT batch_id, count(*) FILTER (WHERE new) AS rows_inserted, count(*) FILTER (WHERE NOT new) AS rows_updated
  FROM placed WHERE batch_id IS NOT NULL GROUP BY batch_id
  UNION ALL
  SELECT NULL, (SELECT count(*) FROM placed WHERE batch_id IS NULL), 0 FROM refused WHERE NOT refused)
SELECT row_number() OVER (ORDER BY batch_id NULLS FIRST) AS version,
  CASE WHEN batch_id IS NULL THEN 'load' ELSE 'upsert' END AS operation, batch_id, rows_inserted, rows_updated,
  (sum(rows_inserted) OVER (ORDER BY batch_id NULLS FIRST))::BIGINT AS row_count
FROM commits
"""

CALL_VERSIONS_SQL = f"""
WITH commits AS ({CALLS_TABLE_HISTORY_SQL}),
states AS (
  SELECT *, NULL::BIGINT AS batch_id FROM ({LOADED_CALLS_SQL})
  UNION ALL
  SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
    duration_sec, follow_up_required, batch_id
  FROM ({VALIDATED_CALL_UPDATES_SQL}) WHERE batch_ok
  QUALIFY row_number() OVER (PARTITION BY call_id, batch_id ORDER BY change_seq DESC) = 1),
placed AS (
  SELECT s.*, c.version, row(call_time, client_id, region_code, campaign_type, call_status, client_response,
    duration_sec, follow_up_required) AS held
  FROM states s JOIN commits c ON s.batch_id IS NOT DISTINCT FROM c.batch_id),
changed AS (
  SELECT * FROM placed
  WINDOW w AS (PARTITION BY call_id ORDER BY version)
  QUALIFY row_number() OVER w = 1 OR held IS DISTINCT FROM lag(held) OVER w)
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
  duration_sec, follow_up_required, version AS from_version,
  lead(version) OVER (PARTITION BY call_id ORDER BY version) AS to_version, batch_id
FROM changed
"""
