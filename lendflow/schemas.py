"""Schemas of the raw tables, the typed calls table and the nested loan event."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()

# Credit applications as the CSV export infers them (or as stored in Parquet).
APPLICATIONS = T.StructType(
    [
        T.StructField("application_id", S),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("customer_id", S),
        T.StructField("region_code", S),
        T.StructField("product_type", S),
        T.StructField("requested_amount", I),
        T.StructField("term_months", I),
        T.StructField("credit_score", I),
        T.StructField("risk_level", S),
        T.StructField("decision_status", S),
        T.StructField("approved_amount", I),
        T.StructField("channel", S),
        T.StructField("employee_review_flag", T.BooleanType()),
        T.StructField("processing_time_sec", I),
    ]
)
APPLICATION_COLUMNS = APPLICATIONS.fieldNames()

# The calls export: nine text columns, found by header name.
CALL_COLUMNS = [
    "call_id",
    "call_time",
    "client_id",
    "region_code",
    "campaign_type",
    "call_status",
    "client_response",
    "duration_sec",
    "follow_up_required",
]
CALLS_TEXT = T.StructType([T.StructField(c, S) for c in CALL_COLUMNS])

# The typed calls table, keyed by call_id.
CALLS = T.StructType(
    [
        T.StructField("call_id", S),
        T.StructField("call_time", T.TimestampType()),
        T.StructField("client_id", S),
        T.StructField("region_code", S),
        T.StructField("campaign_type", S),
        T.StructField("call_status", S),
        T.StructField("client_response", S),
        T.StructField("duration_sec", I),
        T.StructField("follow_up_required", T.BooleanType()),
    ]
)
CALL_KEY = ["call_id"]

# Change batches for the calls table: two numbers, then the nine text columns.
CALL_UPDATES = T.StructType(
    [T.StructField("change_seq", L), T.StructField("batch_id", L)] + CALLS_TEXT.fields
)

# A topic record as a topic reader returns it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", S),
        T.StructField("topic_partition", I),
        T.StructField("log_offset", L),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("record_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

DOCUMENT = T.StructType([T.StructField("type", S), T.StructField("status", S)])
DOCUMENTS = T.ArrayType(DOCUMENT)

# The nested loan event carried as JSON in a record's value. Key names match exactly.
LOAN_EVENT = T.StructType(
    [
        T.StructField("application_id", S),
        T.StructField(
            "customer",
            T.StructType([T.StructField("customer_id", S), T.StructField("region", S)]),
        ),
        T.StructField(
            "loan", T.StructType([T.StructField("amount", I), T.StructField("term_months", I)])
        ),
        T.StructField(
            "scoring", T.StructType([T.StructField("score", I), T.StructField("risk_level", S)])
        ),
        T.StructField("documents", DOCUMENTS),
        T.StructField("decision_status", S),
        T.StructField("submitted_at", S),
    ]
)

# The decoded event with its nested paths promoted to columns (documents kept as an array).
DECODED_COLUMNS = [
    "application_id",
    "customer_id",
    "region",
    "amount",
    "term_months",
    "score",
    "risk_level",
    "documents",
    "decision_status",
    "submitted_at",
]

# The flat loan table: one row per (message, document), in this column order.
FLAT_LOAN = T.StructType(
    [
        T.StructField("application_id", S),
        T.StructField("customer_id", S),
        T.StructField("region", S),
        T.StructField("amount", I),
        T.StructField("term_months", I),
        T.StructField("score", I),
        T.StructField("risk_level", S),
        T.StructField("document_type", S),
        T.StructField("document_status", S),
        T.StructField("decision_status", S),
        T.StructField("submitted_at", S),
    ]
)
FLAT_LOAN_COLUMNS = FLAT_LOAN.fieldNames()
