"""Ready-made loan event queries over the raw ``loan_messages`` topic table.

Each function takes a session and the folder holding the raw tables; the topic is the
``loan_messages`` Parquet table read as a recorded topic. The ``*_SQL`` constants state the
same results in SQL (DuckDB dialect, JSON functions) over a view named ``loan_messages``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendflow.operators import loans as ops
from lendflow.operators import portfolio
from lendflow.operators.schema_drift import known_paths, schema_drift
from lendflow.plans import loans as jobs
from lendflow.plans.loan_increments import IncrementalLoans
from lendflow.queries.tables import raw_table, raw_table_glob
from lendflow.session import scratch_dir, use_utc
from lendflow.sources.topic import FileTopic, read_topic
from lendflow.streaming import loans as streams

TABLE = "loan_messages"


def loan_topic(tables_dir: str) -> FileTopic:
    """The recorded loan topic kept as a Parquet table."""
    return FileTopic(raw_table_glob(tables_dir, TABLE))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, TABLE)


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_loan_events(_records(spark, tables_dir))


def _state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_loan_state(_records(spark, tables_dir))


def decode_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_loan_messages(_records(spark, tables_dir))


def flatten_loan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flat(spark, tables_dir)


def loan_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loan_preview(_flat(spark, tables_dir))


def loan_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and JSON type in the loan messages, and whether the event schema has it."""
    return schema_drift(_records(spark, tables_dir))


# Where the first of two incremental runs stops reading.
FIRST_RUN_UNTIL = dt.datetime(2026, 5, 15, tzinfo=dt.UTC)


def loan_incremental_job(spark: SparkSession, tables_dir: str, cut: dt.datetime = FIRST_RUN_UNTIL) -> DataFrame:
    """What two runs of the incremental ingest read per topic partition: up to ``cut``, then the rest."""
    use_utc(spark)
    loans = IncrementalLoans(scratch_dir(spark, "loan_increments"))
    loans.run(spark, loan_topic(tables_dir), until=cut)
    loans.run(spark, loan_topic(tables_dir))
    return loans.ledger(spark).drop("folder")


def loans_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loans_by_region(_flat(spark, tables_dir))


def loans_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loans_by_risk(_flat(spark, tables_dir))


def loans_by_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loans_by_decision(_flat(spark, tables_dir))


def avg_amount_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_amount_by_region(_flat(spark, tables_dir))


def avg_score_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.avg_score_by_risk(_flat(spark, tables_dir))


def dashboard_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.write_dashboard_metrics(
        _flat(spark, tables_dir), scratch_dir(spark, "dashboard_metrics")
    )


def approx_loan_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_loan_customers_by_region(_flat(spark, tables_dir))


def document_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_status_summary(_flat(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.topic_partition_summary(_records(spark, tables_dir))


def malformed_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantine = scratch_dir(spark, "malformed_loan_messages")
    ops.malformed_loan_messages(_records(spark, tables_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def dropped_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dropped_loan_messages(_records(spark, tables_dir))


def republished_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.republished_loan_messages(_records(spark, tables_dir))


def latest_loan_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _state(spark, tables_dir)


def decision_by_risk_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decision_by_risk_matrix(_state(spark, tables_dir))


def pending_documents_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.pending_documents_by_region(_state(spark, tables_dir))


def submission_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.submission_day_counts(_state(spark, tables_dir))


def customer_loan_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_loan_exposure(_state(spark, tables_dir))


def loan_amount_quantiles_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loan_amount_quantiles_by_risk(_state(spark, tables_dir))


def loan_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loan_state_changes(_records(spark, tables_dir))


def loan_decision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.loan_decision_latency(_records(spark, tables_dir))


def loan_portfolio_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.loan_portfolio_by_day(_records(spark, tables_dir))


def repair_loan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "repaired_messages")
    return jobs.write_repaired_messages(_records(spark, tables_dir), out).drop("value")


def loan_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    out = scratch_dir(spark, "loan_batch")
    return jobs.run_loan_batch(spark, loan_topic(tables_dir), f"{out}/flat", f"{out}/preview")


def loan_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    run = scratch_dir(spark, "loan_stream")
    return streams.run_loan_stream(spark, loan_topic(tables_dir), f"{run}/flat", f"{run}/checkpoint")


def loan_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the flat tables that the batch job and the stream write."""
    return jobs.reconcile_flat_loans(
        loan_batch_job(spark, tables_dir),
        loan_stream_job(spark, tables_dir),
        scratch_dir(spark, "loan_differences"),
    )


def streaming_loans_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    run = scratch_dir(spark, "loans_by_region_stream")
    return streams.run_streaming_loans_by_region(
        spark, loan_topic(tables_dir), f"{run}/counts", f"{run}/checkpoint"
    )


def loan_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    run = scratch_dir(spark, "loan_state_stream")
    return streams.run_loan_state_stream(
        spark, loan_topic(tables_dir), f"{run}/state", f"{run}/checkpoint"
    )


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the latest state of every application to a new topic, read it back, decode it."""
    use_utc(spark)
    topic = FileTopic(scratch_dir(spark, "published_topic"))
    jobs.publish_events(_state(spark, tables_dir), topic)
    decoded = ops.decode_records(read_topic(spark, topic))
    return decoded.select(*[c for c in ops.LATEST_STATE_COLUMNS if c != "log_time"])


# The same results in SQL over a view named loan_messages (DuckDB JSON functions).


def _text(path: str, parent: str | None = None) -> str:
    guard = f" AND json_type(j, '{parent}') = 'OBJECT'" if parent else ""
    return (
        f"CASE WHEN is_obj{guard} AND json_type(j, '{path}') IN "
        f"('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract_string(j, '{path}') END"
    )


def _text_ok(path: str) -> str:
    return f"coalesce(json_type(j, '{path}'), 'NULL') NOT IN ('OBJECT', 'ARRAY')"


_TEXT_PATHS = [
    "$.application_id", "$.customer.customer_id", "$.customer.region", "$.scoring.risk_level",
    "$.decision_status", "$.submitted_at",
]


def _int_ok(path: str) -> str:
    return (
        f"(json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') AND "
        f"json_extract(j, '{path}')::HUGEINT BETWEEN -2147483648 AND 2147483647)"
    )


def _int(path: str, parent: str) -> str:
    return (
        f"CASE WHEN is_obj AND json_type(j, '{parent}') = 'OBJECT' AND {_int_ok(path)} "
        f"THEN json_extract(j, '{path}')::INTEGER END"
    )


def _struct_ok(path: str) -> str:
    return f"coalesce(json_type(j, '{path}'), 'NULL') IN ('OBJECT', 'NULL')"


def _int_field_ok(path: str) -> str:
    return f"(coalesce(json_type(j, '{path}'), 'NULL') = 'NULL' OR {_int_ok(path)})"


_DOCS_OK = (
    "(coalesce(json_type(j, '$.documents'), 'NULL') = 'NULL' OR "
    "(json_type(j, '$.documents') = 'ARRAY' AND len(list_filter(json_type(j, '$.documents[*]'), "
    "lambda x: x NOT IN ('OBJECT', 'NULL'))) = 0))"
)

_DOC_TEXT_OK = (
    "coalesce(len(list_filter(json_extract(j, '$.documents[*]'), lambda e: "
    "json_type(e, '$.type') IN ('OBJECT', 'ARRAY') OR json_type(e, '$.status') IN ('OBJECT', 'ARRAY'))), 0) = 0"
)

DECODED_LOAN_MESSAGES_SQL = f"""
WITH rec AS (
  SELECT topic, topic_partition, log_offset, log_time, value,
    CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS t
  FROM loan_messages),
obj AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj
  FROM (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM rec))
SELECT topic_partition, log_offset, log_time,
  {_text('$.application_id')} AS application_id,
  {_text('$.customer.customer_id', '$.customer')} AS customer_id,
  {_text('$.customer.region', '$.customer')} AS region,
  {_int('$.loan.amount', '$.loan')} AS amount,
  {_int('$.loan.term_months', '$.loan')} AS term_months,
  {_int('$.scoring.score', '$.scoring')} AS score,
  {_text('$.scoring.risk_level', '$.scoring')} AS risk_level,
  CASE WHEN is_obj AND json_type(j, '$.documents') = 'ARRAY' AND {_DOCS_OK} THEN
    list_transform(json_extract(j, '$.documents[*]'), lambda d: CASE WHEN json_type(d) = 'OBJECT' THEN
      struct_pack(type := CASE WHEN json_type(d, '$.type') NOT IN ('OBJECT', 'ARRAY')
                               THEN json_extract_string(d, '$.type') END,
                  status := CASE WHEN json_type(d, '$.status') NOT IN ('OBJECT', 'ARRAY')
                               THEN json_extract_string(d, '$.status') END)
    END) END AS documents,
  {_text('$.decision_status')} AS decision_status,
  {_text('$.submitted_at')} AS submitted_at,
  (t IS NOT NULL AND NOT (is_obj
     AND {_struct_ok('$.customer')} AND {_struct_ok('$.loan')} AND {_struct_ok('$.scoring')}
     AND (json_type(j, '$.loan') IS DISTINCT FROM 'OBJECT'
          OR ({_int_field_ok('$.loan.amount')} AND {_int_field_ok('$.loan.term_months')}))
     AND (json_type(j, '$.scoring') IS DISTINCT FROM 'OBJECT' OR {_int_field_ok('$.scoring.score')})
     AND {' AND '.join(_text_ok(p) for p in _TEXT_PATHS)}
     AND {_DOC_TEXT_OK}
     AND {_DOCS_OK})) AS corrupt,
  value, value IS NULL AS null_value, (value IS NOT NULL AND octet_length(value) = 0) AS empty_value,
  (t IS NOT NULL AND NOT is_obj) AS unparseable, topic
FROM obj
"""

DECODE_LOAN_MESSAGES_SQL = f"""
SELECT topic_partition, log_offset, application_id, customer_id, region, amount, term_months,
  score, risk_level, documents, decision_status, submitted_at, corrupt
FROM ({DECODED_LOAN_MESSAGES_SQL})
"""

FLATTEN_LOAN_EVENTS_SQL = f"""
SELECT application_id, customer_id, region, amount, term_months, score, risk_level,
  d.type AS document_type, d.status AS document_status, decision_status, submitted_at
FROM (SELECT *, unnest(documents) AS d FROM ({DECODED_LOAN_MESSAGES_SQL}) WHERE len(documents) > 0)
"""

LOAN_RECONCILIATION_SQL = f"""
SELECT region, count(*) AS batch_rows, count(*) AS stream_rows,
  0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows
FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY region
"""

LOAN_PREVIEW_SQL = f"""
SELECT * FROM ({FLATTEN_LOAN_EVENTS_SQL})
ORDER BY application_id NULLS FIRST, customer_id NULLS FIRST, region NULLS FIRST,
  amount NULLS FIRST, term_months NULLS FIRST, score NULLS FIRST, risk_level NULLS FIRST,
  document_type NULLS FIRST, document_status NULLS FIRST, decision_status NULLS FIRST,
  submitted_at NULLS FIRST
LIMIT 100
"""

LOANS_BY_REGION_SQL = f"""
SELECT region, count(application_id) AS applications_count
FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY region
"""

LOANS_BY_RISK_SQL = f"""
SELECT risk_level, count(application_id) AS applications_count
FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY risk_level
"""

LOANS_BY_DECISION_SQL = f"""
SELECT decision_status, count(application_id) AS applications_count
FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY decision_status
"""

AVG_AMOUNT_BY_REGION_SQL = f"""
SELECT region, avg(amount) AS avg_amount FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY region
"""

AVG_SCORE_BY_RISK_SQL = f"""
SELECT risk_level, avg(score) AS avg_score FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY risk_level
"""

DASHBOARD_METRICS_SQL = f"""
SELECT 'loans_by_region' AS metric, region AS group_value, applications_count::DOUBLE AS value
FROM ({LOANS_BY_REGION_SQL})
UNION ALL SELECT 'loans_by_risk', risk_level, applications_count::DOUBLE FROM ({LOANS_BY_RISK_SQL})
UNION ALL SELECT 'loans_by_decision', decision_status, applications_count::DOUBLE
FROM ({LOANS_BY_DECISION_SQL})
UNION ALL SELECT 'avg_amount_by_region', region, avg_amount FROM ({AVG_AMOUNT_BY_REGION_SQL})
UNION ALL SELECT 'avg_score_by_risk', risk_level, avg_score FROM ({AVG_SCORE_BY_RISK_SQL})
"""

DOCUMENT_STATUS_SUMMARY_SQL = f"""
SELECT document_type, document_status, count(*) AS documents,
  count(DISTINCT application_id) AS applications
FROM ({FLATTEN_LOAN_EVENTS_SQL}) GROUP BY document_type, document_status
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic_partition, count(*) AS records, min(log_offset) AS first_offset,
  max(log_offset) AS last_offset, max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
  min(log_time) AS first_log_time, max(log_time) AS last_log_time,
  count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values
FROM loan_messages GROUP BY topic_partition
"""

MALFORMED_LOAN_MESSAGES_SQL = f"""
SELECT topic_partition, log_offset, log_time,
  CASE WHEN null_value THEN 'null_value' WHEN empty_value THEN 'empty_value'
       WHEN unparseable THEN 'unparseable' ELSE 'wrong_types' END AS reason,
  CASE WHEN NOT null_value THEN decode(value) END AS value_text
FROM ({DECODED_LOAN_MESSAGES_SQL}) WHERE null_value OR empty_value OR corrupt
"""

DROPPED_LOAN_MESSAGES_SQL = f"""
SELECT topic_partition, log_offset, log_time,
  CASE WHEN null_value THEN 'null_value' WHEN empty_value THEN 'empty_value'
       WHEN unparseable THEN 'unparseable' ELSE 'no_documents' END AS reason,
  application_id
FROM ({DECODED_LOAN_MESSAGES_SQL})
WHERE null_value OR empty_value OR unparseable OR documents IS NULL OR len(documents) = 0
"""

REPUBLISHED_LOAN_MESSAGES_SQL = f"""
SELECT decode(m.value) AS value_text, any_value(d.application_id) AS application_id,
  count(*) AS copies, min(m.log_time) AS first_log_time, max(m.log_time) AS last_log_time
FROM loan_messages m JOIN ({DECODED_LOAN_MESSAGES_SQL}) d
  ON m.topic_partition = d.topic_partition AND m.log_offset = d.log_offset
WHERE m.value IS NOT NULL AND octet_length(m.value) > 0
GROUP BY m.value HAVING count(*) > 1
"""

LATEST_LOAN_STATE_SQL = f"""
SELECT application_id, customer_id, region, amount, term_months, score, risk_level, documents,
  decision_status, submitted_at, log_time
FROM ({DECODED_LOAN_MESSAGES_SQL})
WHERE NOT corrupt AND application_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_id
  ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1
"""

DECISION_BY_RISK_MATRIX_SQL = f"""
SELECT risk_level,
  count(*) FILTER (WHERE decision_status = 'approved') AS approved,
  count(*) FILTER (WHERE decision_status = 'rejected') AS rejected,
  count(*) FILTER (WHERE decision_status = 'manual_review') AS manual_review,
  count(*) FILTER (WHERE decision_status = 'pending') AS pending,
  count(*) FILTER (WHERE decision_status IS NULL OR decision_status NOT IN
    ('approved', 'rejected', 'manual_review', 'pending')) AS other_decision,
  count(*) AS applications
FROM ({LATEST_LOAN_STATE_SQL}) GROUP BY risk_level
"""

PENDING_DOCUMENTS_BY_REGION_SQL = f"""
SELECT region, count(*) AS applications,
  count(*) FILTER (WHERE pending > 0) AS applications_with_pending,
  sum(pending)::BIGINT AS pending_documents
FROM (SELECT region, coalesce(len(list_filter(documents, lambda d: d.status = 'pending')), 0) AS pending
      FROM ({LATEST_LOAN_STATE_SQL}))
GROUP BY region
"""

SUBMISSION_DAY_COUNTS_SQL = f"""
SELECT CASE WHEN regexp_full_match(submitted_at,
    '[0-9]{{1,9}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
  THEN CAST(try_strptime(submitted_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS submitted_date,
  count(*) AS applications
FROM ({LATEST_LOAN_STATE_SQL}) GROUP BY 1
"""

CUSTOMER_LOAN_EXPOSURE_SQL = f"""
SELECT customer_id, count(*) AS approved_applications, sum(amount)::BIGINT AS total_amount
FROM ({LATEST_LOAN_STATE_SQL})
WHERE decision_status = 'approved' AND customer_id IS NOT NULL GROUP BY customer_id
"""

PUBLISHED_EVENTS_SQL = f"""
SELECT application_id, customer_id, region, amount, term_months, score, risk_level, documents,
  decision_status, submitted_at
FROM ({LATEST_LOAN_STATE_SQL})
"""

LOAN_DECISION_LATENCY_SQL = f"""
WITH readable AS (
  SELECT * FROM ({DECODED_LOAN_MESSAGES_SQL}) WHERE NOT corrupt AND application_id IS NOT NULL),
per_app AS (
  SELECT application_id,
    arg_max_null(decision_status, (log_time, topic_partition, log_offset)) AS decision_status,
    count(*) AS messages,
    (epoch_us(max(log_time)) - epoch_us(min(log_time))) / 3600000000.0 AS hours
  FROM readable GROUP BY application_id)
SELECT decision_status, count(*) AS applications, sum(messages)::BIGINT AS messages,
  avg(hours) AS avg_hours_to_latest, max(hours) AS max_hours_to_latest
FROM per_app GROUP BY decision_status
"""

LOAN_PORTFOLIO_BY_DAY_SQL = f"""
WITH readable AS (
  SELECT *, CAST(log_time AS DATE) AS log_day FROM ({DECODED_LOAN_MESSAGES_SQL})
  WHERE NOT corrupt AND application_id IS NOT NULL),
days AS (
  SELECT CAST(unnest(generate_series(min(log_day), max(log_day), INTERVAL 1 DAY)) AS DATE) AS day FROM readable),
standing AS (
  SELECT day, application_id, decision_status, amount FROM days JOIN readable ON log_day <= day
  QUALIFY row_number() OVER (PARTITION BY day, application_id
    ORDER BY log_time DESC, topic_partition DESC, log_offset DESC) = 1)
SELECT day, decision_status, count(*) AS applications, sum(amount)::BIGINT AS total_amount
FROM standing GROUP BY day, decision_status
"""

LOAN_INCREMENTAL_SQL = f"""
WITH ends AS (
  SELECT topic, topic_partition, min(log_offset) AS first_late FROM loan_messages
  WHERE log_time >= TIMESTAMP '{FIRST_RUN_UNTIL:%Y-%m-%d %H:%M:%S}' GROUP BY topic, topic_partition)
SELECT CASE WHEN log_offset >= first_late THEN 2 ELSE 1 END AS run, topic, topic_partition,
  min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS records,
  sum(coalesce(len(documents), 0))::BIGINT AS flat_rows
FROM ({DECODED_LOAN_MESSAGES_SQL}) LEFT JOIN ends USING (topic, topic_partition)
GROUP BY ALL
"""

_KNOWN_PATHS = ", ".join(f"('{path}', '{kind}')" for path, kind in known_paths().items())

LOAN_SCHEMA_DRIFT_SQL = f"""
WITH messages AS (
  SELECT row_number() OVER () AS message, log_time, j FROM (
    SELECT log_time, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
    FROM loan_messages WHERE octet_length(value) > 0)
  WHERE json_type(j) = 'OBJECT'),
inside AS (
  SELECT message, log_time, t.type, t.atom,
    regexp_replace(regexp_replace(replace(t.fullkey, '"', ''), '\\[[0-9]+\\]', '[]', 'g'), '^\\$\\.', '') AS path
  FROM messages, json_tree(j) t WHERE t.fullkey <> '$'),
named AS (
  SELECT message, log_time, path, CASE
    WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
    WHEN type = 'VARCHAR' THEN 'string'
    WHEN type IN ('BIGINT', 'UBIGINT') AND atom::HUGEINT BETWEEN -2147483648 AND 2147483647 THEN 'integer'
    ELSE 'number' END AS json_type
  FROM inside),
known(path, expected) AS (VALUES {_KNOWN_PATHS})
SELECT path, json_type, CASE WHEN expected IS NULL THEN 'unknown'
    WHEN json_type = 'null' OR json_type = expected THEN 'known' ELSE 'other_type' END AS standing,
  count(DISTINCT message) AS messages, min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM named LEFT JOIN known USING (path) GROUP BY path, json_type, expected
"""
