"""Ready-made credit application queries over the raw ``credit_applications`` table.

Each function takes a session and the folder holding the raw tables. The ``*_SQL`` constants
state the same results in plain SQL over a view named ``credit_applications``; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from lendflow.operators import applications as ops
from lendflow.operators import activity, model, risk
from lendflow.plans import credit
from lendflow.queries.tables import raw_table
from lendflow.session import scratch_dir, use_utc

TABLE = "credit_applications"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, TABLE)


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_applications(_raw(spark, tables_dir))


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.quarantine_applications(
        _raw(spark, tables_dir), scratch_dir(spark, "rejected_applications")
    )


def applications_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.applications_by_region(_clean(spark, tables_dir))


def applications_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.applications_by_risk(_clean(spark, tables_dir))


def decisions_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decisions_by_product(_clean(spark, tables_dir))


def applications_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.applications_by_channel(_clean(spark, tables_dir))


def credit_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    out = scratch_dir(spark, "credit_reports")
    return credit.run_credit_reports(
        spark, f"{tables_dir.rstrip('/')}/{TABLE}.parquet", out, source_format="parquet"
    )


def applications_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit.export_applications_csv(
        _raw(spark, tables_dir), scratch_dir(spark, "applications_csv")
    )


def duplicate_application_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_application_ids(_raw(spark, tables_dir))


def customer_application_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.customer_application_summary(_clean(spark, tables_dir))


def top_customers_by_requested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_customers_by_requested(_clean(spark, tables_dir))


def approx_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_customers_by_region(_clean(spark, tables_dir))


def requested_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.requested_amount_quantiles(_clean(spark, tables_dir))


def application_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.application_totals_rollup(_clean(spark, tables_dir))


def score_band_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.score_band_decisions(_clean(spark, tables_dir))


def approval_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approval_rate_by_region(_clean(spark, tables_dir))


def daily_application_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_application_volume(_clean(spark, tables_dir))


def application_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.application_bursts(_clean(spark, tables_dir))


def manual_review_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.manual_review_peers(_clean(spark, tables_dir))


def approval_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.approval_model(_clean(spark, tables_dir))


def weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "customer_summaries")
    return activity.recently_active_customers(credit.store_customer_summaries(_raw(spark, tables_dir), out))


def processing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.processing_load(_clean(spark, tables_dir))


def anonymous_applications(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Without a secret, one is drawn for this run, and no other release can be linked with it."""
    out = scratch_dir(spark, "anonymous_applications")
    return credit.release_applications(_raw(spark, tables_dir), out, secret or secrets.token_bytes(32))



# The same results in SQL, over a view named credit_applications.

CLEAN_APPLICATIONS_SQL = """
SELECT * FROM credit_applications
WHERE application_id IS NOT NULL AND customer_id IS NOT NULL
  AND requested_amount > 0 AND credit_score BETWEEN 300 AND 900
"""


def _mean_half_up_sql(col: str) -> str:
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
        f"((200 * sum({col})::HUGEINT + count({col})) // (2 * count({col})))::DOUBLE / 100 END"
    )


REJECTED_APPLICATIONS_SQL = """
SELECT *, list_filter([
    CASE WHEN application_id IS NULL THEN 'missing_application_id' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN requested_amount IS NULL OR requested_amount <= 0 THEN 'bad_requested_amount' END,
    CASE WHEN credit_score IS NULL OR credit_score NOT BETWEEN 300 AND 900 THEN 'bad_credit_score' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM credit_applications
WHERE NOT (application_id IS NOT NULL AND customer_id IS NOT NULL
  AND coalesce(requested_amount > 0, false) AND coalesce(credit_score BETWEEN 300 AND 900, false))
"""

APPLICATIONS_BY_REGION_SQL = f"""
SELECT region_code, count(*) AS applications_count,
  sum(requested_amount)::BIGINT AS total_requested_amount,
  sum(approved_amount)::BIGINT AS total_approved_amount,
  {_mean_half_up_sql('credit_score')} AS avg_credit_score,
  {_mean_half_up_sql('processing_time_sec')} AS avg_processing_time_sec
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY region_code
"""

APPLICATIONS_BY_RISK_SQL = f"""
SELECT risk_level, count(*) AS applications_count,
  {_mean_half_up_sql('credit_score')} AS avg_credit_score,
  sum(approved_amount)::BIGINT AS total_approved_amount
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY risk_level
"""

DECISIONS_BY_PRODUCT_SQL = f"""
SELECT product_type, decision_status, count(*) AS applications_count,
  sum(requested_amount)::BIGINT AS total_requested_amount,
  sum(approved_amount)::BIGINT AS total_approved_amount
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY product_type, decision_status
"""

APPLICATIONS_BY_CHANNEL_SQL = f"""
SELECT channel, count(*) AS applications_count,
  {_mean_half_up_sql('processing_time_sec')} AS avg_processing_time_sec
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY channel
"""

CREDIT_REPORTS_SQL = f"""
SELECT 'applications_by_region' AS report, region_code, NULL::VARCHAR AS risk_level,
  NULL::VARCHAR AS product_type, NULL::VARCHAR AS decision_status, NULL::VARCHAR AS channel,
  applications_count, total_requested_amount, total_approved_amount, avg_credit_score,
  avg_processing_time_sec
FROM ({APPLICATIONS_BY_REGION_SQL})
UNION ALL
SELECT 'applications_by_risk', NULL, risk_level, NULL, NULL, NULL, applications_count, NULL,
  total_approved_amount, avg_credit_score, NULL
FROM ({APPLICATIONS_BY_RISK_SQL})
UNION ALL
SELECT 'decisions_by_product', NULL, NULL, product_type, decision_status, NULL,
  applications_count, total_requested_amount, total_approved_amount, NULL, NULL
FROM ({DECISIONS_BY_PRODUCT_SQL})
UNION ALL
SELECT 'applications_by_channel', NULL, NULL, NULL, NULL, channel, applications_count, NULL,
  NULL, NULL, avg_processing_time_sec
FROM ({APPLICATIONS_BY_CHANNEL_SQL})
"""

DUPLICATE_APPLICATION_IDS_SQL = """
SELECT application_id, count(*) AS occurrences,
  count(DISTINCT (application_id, event_time, customer_id, region_code, product_type,
    requested_amount, term_months, credit_score, risk_level, decision_status, approved_amount,
    channel, employee_review_flag, processing_time_sec)) AS distinct_versions
FROM credit_applications WHERE application_id IS NOT NULL
GROUP BY application_id HAVING count(*) > 1
"""

CUSTOMER_APPLICATION_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS applications_count,
  sum(requested_amount)::BIGINT AS total_requested_amount,
  sum(approved_amount)::BIGINT AS total_approved_amount,
  count(*) FILTER (WHERE decision_status = 'approved') AS approved_count,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REQUESTED_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_requested_amount DESC NULLS LAST, customer_id))::INTEGER
    AS rank_no, customer_id, total_requested_amount, applications_count
FROM (SELECT customer_id, sum(requested_amount)::BIGINT AS total_requested_amount,
        count(*) AS applications_count
      FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY customer_id)
ORDER BY rank_no LIMIT 10
"""

APPLICATION_TOTALS_ROLLUP_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL})
SELECT 'region_product' AS grouping_level, region_code, product_type, count(*) AS applications_count,
  sum(requested_amount)::BIGINT AS total_requested_amount,
  sum(approved_amount)::BIGINT AS total_approved_amount
FROM clean GROUP BY region_code, product_type
UNION ALL
SELECT 'region', region_code, NULL, count(*), sum(requested_amount)::BIGINT,
  sum(approved_amount)::BIGINT
FROM clean GROUP BY region_code
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(requested_amount)::BIGINT, sum(approved_amount)::BIGINT
FROM clean
"""

SCORE_BAND_DECISIONS_SQL = f"""
WITH banded AS (
  SELECT least(300 + ((credit_score - 300) // 50) * 50, 850) AS band_low, decision_status
  FROM ({CLEAN_APPLICATIONS_SQL}))
SELECT band_low::INTEGER AS band_low,
  (CASE WHEN band_low = 850 THEN 900 ELSE band_low + 49 END)::INTEGER AS band_high,
  decision_status, count(*) AS applications_count,
  count(*) / sum(count(*)) OVER (PARTITION BY band_low) AS band_share
FROM banded GROUP BY band_low, decision_status
"""

APPROVAL_RATE_BY_REGION_SQL = f"""
SELECT region_code, count(*) AS applications_count,
  count(*) FILTER (WHERE decision_status = 'approved') AS approved_count,
  (count(*) FILTER (WHERE decision_status = 'approved'))::DOUBLE / count(*) AS approval_rate,
  CASE WHEN sum(requested_amount) <> 0
    THEN sum(approved_amount)::DOUBLE / sum(requested_amount)::DOUBLE END AS amount_approval_rate
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY region_code
"""

DAILY_APPLICATION_VOLUME_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS applications_count,
  sum(requested_amount)::BIGINT AS total_requested_amount,
  sum(approved_amount)::BIGINT AS total_approved_amount,
  count(DISTINCT customer_id) AS distinct_customers
FROM ({CLEAN_APPLICATIONS_SQL}) GROUP BY 1
"""

# A lossless CSV round trip gives back the raw table itself.
APPLICATIONS_CSV_ROUNDTRIP_SQL = "SELECT * FROM credit_applications"

APPLICATION_BURSTS_SQL = f"""
WITH filed AS (SELECT DISTINCT * FROM ({CLEAN_APPLICATIONS_SQL})),
marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
    + INTERVAL 1 HOUR, true)::INT AS begins
  FROM filed),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY event_time) AS burst FROM marked)
SELECT customer_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
  count(DISTINCT application_id) AS applications, count(DISTINCT product_type) AS products,
  sum(requested_amount)::BIGINT AS total_requested_amount
FROM numbered GROUP BY customer_id, burst HAVING count(DISTINCT application_id) >= 2
"""

MANUAL_REVIEW_PEERS_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
reviewed AS (SELECT row_number() OVER () AS n, * FROM clean WHERE decision_status = 'manual_review'),
decided AS (SELECT * FROM clean WHERE decision_status IN ('approved', 'rejected'))
SELECT r.application_id, r.product_type, r.credit_score, r.requested_amount,
  count(d.application_id) AS peers,
  count(*) FILTER (WHERE d.decision_status = 'approved') AS approved_peers,
  count(*) FILTER (WHERE d.decision_status = 'approved') / nullif(count(d.application_id), 0)
    AS approval_share
FROM reviewed r LEFT JOIN decided d
  ON d.product_type = r.product_type AND abs(d.credit_score - r.credit_score) <= 10
  AND 2 * d.requested_amount::BIGINT >= r.requested_amount
  AND d.requested_amount <= 2 * r.requested_amount::BIGINT
GROUP BY r.n, r.application_id, r.product_type, r.credit_score, r.requested_amount
"""

# The exact number of customers, which the query estimates.
WEEKLY_CUSTOMERS_SQL = f"""
WITH clean AS (SELECT *, CAST(event_time AS DATE) AS day FROM ({CLEAN_APPLICATIONS_SQL})),
days AS (SELECT DISTINCT region_code, day FROM clean)
SELECT d.region_code, d.day, count(*) AS applications_count, count(DISTINCT c.customer_id) AS customers
FROM days d JOIN clean c
  ON c.region_code IS NOT DISTINCT FROM d.region_code AND c.day BETWEEN d.day - 6 AND d.day
GROUP BY d.region_code, d.day
"""

PROCESSING_LOAD_SQL = f"""
WITH spans AS (
  SELECT channel, event_time AS first, event_time + to_seconds(processing_time_sec) AS last
  FROM (SELECT DISTINCT * FROM ({CLEAN_APPLICATIONS_SQL}) WHERE processing_time_sec > 0)),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', first), last - INTERVAL 1 MICROSECOND,
    INTERVAL 1 HOUR)) AS hour FROM spans),
pieces AS (
  SELECT channel, hour, first >= hour AS starts, greatest(first, hour) AS since,
    least(last, hour + INTERVAL 1 HOUR) AS until FROM hours),
steps AS (
  SELECT channel, hour, since AS moment, 1 AS step FROM pieces
  UNION ALL SELECT channel, hour, until, -1 FROM pieces),
loads AS (
  SELECT channel, hour, sum(step) OVER (PARTITION BY channel, hour ORDER BY moment, step) AS load FROM steps),
peaks AS (SELECT channel, hour, max(load)::BIGINT AS peak FROM loads GROUP BY channel, hour)
SELECT p.channel, p.hour, count(*) FILTER (WHERE starts) AS started, any_value(peak) AS peak,
  sum(epoch_us(until) - epoch_us(since)) / 3600000000 AS mean_load
FROM pieces p JOIN peaks k ON p.channel IS NOT DISTINCT FROM k.channel AND p.hour = k.hour
GROUP BY p.channel, p.hour
"""

# The released rows, with the ids that the release replaces.
RELEASED_APPLICATIONS_SQL = f"""
WITH clean AS ({CLEAN_APPLICATIONS_SQL}),
shared AS (
  SELECT region_code, product_type, term_months, channel FROM clean
  GROUP BY ALL HAVING count(DISTINCT customer_id) >= 5)
SELECT c.customer_id, c.region_code, c.product_type, c.term_months, c.channel, c.credit_score,
  c.requested_amount, c.decision_status
FROM clean c JOIN shared s ON c.region_code IS NOT DISTINCT FROM s.region_code
  AND c.product_type IS NOT DISTINCT FROM s.product_type
  AND c.term_months IS NOT DISTINCT FROM s.term_months AND c.channel IS NOT DISTINCT FROM s.channel
"""
