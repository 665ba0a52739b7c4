"""Loan events: decode topic records, flatten them, and report on them.

Decoding is one ``from_json`` against the fixed event schema in PERMISSIVE mode, with a
corrupt-record column. Everything stays JVM-side and, apart from the aggregations, needs no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.functions.aggregates import count_where
from lendflow.functions.text import parse_instant, utf8_text
from lendflow.operators.nested import path_columns
from lendflow.schemas import DECODED_COLUMNS, FLAT_LOAN_COLUMNS, LOAN_EVENT

_CORRUPT = "_corrupt_record"
# A value is parsed as the only element of an array: text that holds more or less than one JSON
# object then gives another number of elements, or none.
_WRAPPER = "_loan_event_"
_PARSE_SCHEMA = T.StructType(
    [T.StructField(_WRAPPER, T.ArrayType(LOAN_EVENT)), T.StructField(_CORRUPT, T.StringType())]
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Why a record is quarantined or yields no flat row.
NULL_VALUE = "null_value"
EMPTY_VALUE = "empty_value"
UNPARSEABLE = "unparseable"
WRONG_TYPES = "wrong_types"
NO_DOCUMENTS = "no_documents"

# The record is newer when later in log time, then topic partition, then offset.
RECENCY = ["log_time", "topic_partition", "log_offset"]

LATEST_STATE_COLUMNS = DECODED_COLUMNS + ["log_time"]


# Where each decoded column sits in the nested event.
EVENT_PATHS = {
    "application_id": "application_id",
    "customer_id": "customer.customer_id",
    "region": "customer.region",
    "amount": "loan.amount",
    "term_months": "loan.term_months",
    "score": "scoring.score",
    "risk_level": "scoring.risk_level",
    "documents": "documents",
    "decision_status": "decision_status",
    "submitted_at": "submitted_at",
}


# Text fields of the event. Spark's parser hands an object or array found in a text field
# back as its JSON text; for the event schema that is a wrong type.
TEXT_FIELDS = [
    "application_id",
    "customer_id",
    "region",
    "risk_level",
    "decision_status",
    "submitted_at",
]


def _event_fields(event: Column) -> list[Column]:
    return path_columns(event, EVENT_PATHS)


def _looks_nested(text: Column) -> Column:
    return text.startswith("{") | text.startswith("[")


def _seems_nested(text: Column) -> Column:
    """For records that repeat a key, which cannot be read as a variant: judged by the text."""
    return F.coalesce(_looks_nested(text), F.lit(False))


def _is_nested(variant: Column, path: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(variant, path, "variant"))
    return F.coalesce(kind.rlike("^(OBJECT|ARRAY)"), F.lit(False))


def _document_kinds() -> Column:
    """Per document element of a suspect record: whether its type or status is nested."""
    elements = F.try_variant_get(F.col("_variant"), "$.documents", "array<variant>")
    known = F.transform(
        elements,
        lambda e: F.struct(_is_nested(e, "$.type").alias("t"), _is_nested(e, "$.status").alias("s")),
    )
    guessed = F.transform(
        F.col("documents"),
        lambda d: F.struct(_seems_nested(d["type"]).alias("t"), _seems_nested(d["status"]).alias("s")),
    )
    return F.when(F.col("_variant").isNotNull(), known).otherwise(guessed)


def _documents_without_nested_text() -> Column:
    docs = F.col("documents")
    fixed = F.zip_with(
        docs,
        _document_kinds(),
        lambda d, k: F.when(
            d.isNotNull(),
            F.struct(
                F.when(~k["t"], d["type"]).alias("type"),
                F.when(~k["s"], d["status"]).alias("status"),
            ),
        ),
    )
    return F.when(_nested_in_documents(), fixed).otherwise(docs)


def _nested_in_documents() -> Column:
    return F.coalesce(F.exists(_document_kinds(), lambda k: k["t"] | k["s"]), F.lit(False))


def _nested_in_text(name: str) -> Column:
    """True when the text field ``name`` holds a JSON object or array rather than a scalar.

    ``_variant`` is the record parsed as a variant, present only for records whose text
    fields start with ``{`` or ``[``, so well-formed records pay nothing for this check.
    """
    known = _is_nested(F.col("_variant"), "$." + EVENT_PATHS[name])
    return F.when(F.col("_variant").isNotNull(), known).otherwise(_seems_nested(F.col(name)))


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each record's value into the event fields, keeping the ``keep`` record columns.

    Adds ``corrupt`` (a non-empty value that is not one JSON object, or has a wrong-typed
    field anywhere) and ``value_state``: null_value, empty_value, unparseable, wrong_types or
    NULL for a clean record. A wrong-typed field is NULL; a number or boolean read into a text
    field keeps its text, while an object or array there is a wrong type. Works on batch and
    streaming frames alike.
    """
    keep = list(keep or [])
    value = F.col("value")
    text = value.cast("string")
    wrapped = F.concat(F.lit(f'{{"{_WRAPPER}":['), text, F.lit("]}"))
    staged = records.select(
        *keep,
        value.isNull().alias("_null"),
        (F.length(value) == 0).alias("_empty"),
        F.from_json(wrapped, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_event"),
        text.alias("_text"),
    )
    parsed = F.col("_event")
    event = F.get(parsed[_WRAPPER], F.lit(0))
    nonempty = ~F.col("_null") & ~F.col("_empty")
    one_object = F.coalesce((F.size(parsed[_WRAPPER]) == 1) & event.isNotNull(), F.lit(False))
    unparseable = nonempty & ~one_object
    corrupt = unparseable | (nonempty & parsed[_CORRUPT].isNotNull())
    flagged = staged.select(
        *keep, "_null", "_empty", "_text", "_event",
        corrupt.alias("_corrupt"), unparseable.alias("_bad"),
    )
    fields = flagged.select(
        *keep, "_null", "_empty", "_text", "_corrupt", "_bad",
        *_event_fields(F.when(~F.col("_bad"), event)),
    )
    suspect = F.lit(False)
    for name in TEXT_FIELDS:
        suspect = suspect | F.coalesce(_looks_nested(F.col(name)), F.lit(False))
    # Element texts joined with a separator: one regular expression instead of a lambda.
    element_texts = F.array_join(
        F.concat(F.col("documents")["type"], F.col("documents")["status"]), "\u0001"
    )
    suspect = suspect | F.coalesce(
        F.regexp_like(element_texts, F.lit("(^|\u0001)[\\[{]")), F.lit(False)
    )
    with_variant = fields.select("*", F.when(suspect, F.try_parse_json("_text")).alias("_variant"))
    nested = {name: _nested_in_text(name) for name in TEXT_FIELDS}
    checked = with_variant.select(
        *[c for c in with_variant.columns if c != "documents"],
        _documents_without_nested_text().alias("documents"),
        _nested_in_documents().alias("_nested_documents"),
        *[flag.alias(f"_nested_{name}") for name, flag in nested.items()],
    )
    any_nested = F.col("_nested_documents")
    for name in TEXT_FIELDS:
        any_nested = any_nested | F.col(f"_nested_{name}")
    corrupt_all = F.col("_corrupt") | any_nested
    state = (
        F.when(F.col("_null"), F.lit(NULL_VALUE))
        .when(F.col("_empty"), F.lit(EMPTY_VALUE))
        .when(F.col("_bad"), F.lit(UNPARSEABLE))
        .when(corrupt_all, F.lit(WRONG_TYPES))
    )
    out = []
    for name in EVENT_PATHS:
        if name in nested:
            out.append(F.when(~F.col(f"_nested_{name}"), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return checked.select(*keep, *out, corrupt_all.alias("corrupt"), state.alias("value_state"))


def rows_where(decoded: DataFrame, condition: Column) -> DataFrame:
    """The rows of a decoded frame for which ``condition`` is true.

    A plain filter on decoded fields would be pushed below the decoding projection and parse
    each message again for every field it reads. Here the condition becomes a zero-or-one
    element array whose position is filtered after ``posexplode_outer``; Spark keeps that
    filter above the generator, so each message is parsed once.
    """
    marker = F.array_compact(F.array(F.when(condition, F.lit(True))))
    exploded = decoded.select("*", F.posexplode_outer(marker).alias("_keep_pos", "_keep"))
    return exploded.where(F.col("_keep_pos").isNotNull()).drop("_keep_pos", "_keep")


def decode_loan_messages(records: DataFrame) -> DataFrame:
    """One row per record: its position, the decoded fields and whether it is corrupt."""
    decoded = decode_records(records, keep=["topic_partition", "log_offset"])
    return decoded.select("topic_partition", "log_offset", *DECODED_COLUMNS, "corrupt")


def explode_documents(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per document element of each decoded record, in the flat column order.

    A NULL element gives a row with NULL document columns; a NULL or empty array gives none.
    ``posexplode_outer`` plus a filter on the position is used instead of ``explode``: the
    filter Spark infers for ``explode`` would be pushed below the projection and evaluate
    ``from_json`` three times.
    """
    keep = list(keep or [])
    parents = [c for c in FLAT_LOAN_COLUMNS if c not in ("document_type", "document_status")]
    exploded = decoded.select(
        *keep, *parents, F.posexplode_outer("documents").alias("_doc_pos", "_doc")
    )
    return exploded.where(F.col("_doc_pos").isNotNull()).select(
        *keep,
        "application_id",
        "customer_id",
        "region",
        "amount",
        "term_months",
        "score",
        "risk_level",
        F.col("_doc")["type"].alias("document_type"),
        F.col("_doc")["status"].alias("document_status"),
        "decision_status",
        "submitted_at",
    )


def flatten_loan_events(records: DataFrame) -> DataFrame:
    """Topic records to the flat loan table: one row per (message, document), 11 columns.

    Unreadable records and records without documents give no row; re-published copies give
    their rows again. The same function serves batch and streaming frames.
    """
    return explode_documents(decode_records(records))


def preview(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; sorted (ascending, NULLs first) by ``order_by`` when it must repeat.

    ``orderBy().limit()`` plans as a per-partition top-n and a merge, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def loan_preview(flat: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` flat rows in the order of all eleven columns."""
    return preview(flat, n, FLAT_LOAN_COLUMNS)


# Dashboard metrics over the flat loan table.


def loans_by_region(flat: DataFrame) -> DataFrame:
    return flat.groupBy("region").agg(F.count("application_id").alias("applications_count"))


def loans_by_risk(flat: DataFrame) -> DataFrame:
    return flat.groupBy("risk_level").agg(F.count("application_id").alias("applications_count"))


def loans_by_decision(flat: DataFrame) -> DataFrame:
    return flat.groupBy("decision_status").agg(
        F.count("application_id").alias("applications_count")
    )


def avg_amount_by_region(flat: DataFrame) -> DataFrame:
    return flat.groupBy("region").agg(F.avg("amount").alias("avg_amount"))


def avg_score_by_risk(flat: DataFrame) -> DataFrame:
    return flat.groupBy("risk_level").agg(F.avg("score").alias("avg_score"))


DASHBOARD_METRICS = {
    "loans_by_region": ("region", "applications_count"),
    "loans_by_risk": ("risk_level", "applications_count"),
    "loans_by_decision": ("decision_status", "applications_count"),
    "avg_amount_by_region": ("region", "avg_amount"),
    "avg_score_by_risk": ("risk_level", "avg_score"),
}


def dashboard_metrics(flat: DataFrame) -> DataFrame:
    """All five dashboard metrics stacked as (metric, group_value, value), from one scan.

    One grouping-sets aggregation over region, risk level and decision computes the counts and
    means together, so the flat table is read and shuffled once, not five times.
    """
    agg = flat.groupingSets(
        [["region"], ["risk_level"], ["decision_status"]], "region", "risk_level", "decision_status"
    ).agg(
        F.count("application_id").alias("applications_count"),
        F.avg("amount").alias("avg_amount"),
        F.avg("score").alias("avg_score"),
        F.grouping_id("region", "risk_level", "decision_status").alias("_set"),
    )
    # grouping_id has a 1 bit for each column left out: region only = 0b011, risk = 0b101.
    by_region = F.col("_set") == 3
    by_risk = F.col("_set") == 5
    by_decision = F.col("_set") == 6
    metrics = F.array(
        F.when(by_region, F.struct(F.lit("loans_by_region").alias("m"), F.col("region").alias("g"),
                                   F.col("applications_count").cast("double").alias("v"))),
        F.when(by_risk, F.struct(F.lit("loans_by_risk").alias("m"), F.col("risk_level").alias("g"),
                                 F.col("applications_count").cast("double").alias("v"))),
        F.when(by_decision, F.struct(F.lit("loans_by_decision").alias("m"),
                                     F.col("decision_status").alias("g"),
                                     F.col("applications_count").cast("double").alias("v"))),
        F.when(by_region, F.struct(F.lit("avg_amount_by_region").alias("m"),
                                   F.col("region").alias("g"), F.col("avg_amount").alias("v"))),
        F.when(by_risk, F.struct(F.lit("avg_score_by_risk").alias("m"),
                                 F.col("risk_level").alias("g"), F.col("avg_score").alias("v"))),
    )
    return (
        agg.select(F.explode(F.array_compact(metrics)).alias("r"))
        .select(
            F.col("r.m").alias("metric"), F.col("r.g").alias("group_value"), F.col("r.v").alias("value")
        )
    )


def approx_loan_customers_by_region(flat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct non-NULL customers per region (HyperLogLog++)."""
    return flat.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows_count"),
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers_estimate"),
    )


def document_status_summary(flat: DataFrame) -> DataFrame:
    """Documents and distinct applications per (document type, status)."""
    return flat.groupBy("document_type", "document_status").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("application_id").alias("applications"),
    )


# Checks on the topic read.


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per partition: records, offset range, offsets missing in it, time range, empty values."""
    value = F.col("value")
    return (
        records.groupBy("topic_partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.min("log_time").alias("first_log_time"),
            F.max("log_time").alias("last_log_time"),
            count_where(value.isNull() | (F.length(value) == 0)).alias("null_values"),
        )
        .select(
            "topic_partition",
            "records",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias(
                "missing_offsets"
            ),
            "first_log_time",
            "last_log_time",
            "null_values",
        )
    )


def malformed_loan_messages(records: DataFrame) -> DataFrame:
    """Records that are NULL, empty or not read cleanly, with the reason and the raw text."""
    decoded = decode_records(records, keep=["topic_partition", "log_offset", "log_time", "value"])
    return rows_where(decoded, F.col("value_state").isNotNull()).select(
        "topic_partition",
        "log_offset",
        "log_time",
        F.col("value_state").alias("reason"),
        utf8_text("value").alias("value_text"),
    )


def dropped_loan_messages(records: DataFrame) -> DataFrame:
    """Every record that yields no flat row, with the first reason that applies."""
    decoded = decode_records(records, keep=["topic_partition", "log_offset", "log_time"])
    docs = F.col("documents")
    reason = (
        F.when(F.col("value_state").isin(NULL_VALUE, EMPTY_VALUE, UNPARSEABLE), F.col("value_state"))
        .when(docs.isNull() | (F.size(docs) == 0), F.lit(NO_DOCUMENTS))
    )
    return rows_where(decoded, reason.isNotNull()).select(
        "topic_partition", "log_offset", "log_time", reason.alias("reason"), "application_id"
    )


def republished_loan_messages(records: DataFrame) -> DataFrame:
    """Values published more than once, byte for byte, with copy counts and times.

    Values can be kilobytes long and nearly all are unique, so grouping them directly would
    shuffle the whole topic. A first pass groups an 8-byte hash per record; only records whose
    hash repeats are then grouped by the exact bytes, which keeps the result exact when two
    different values share a hash. The join back to the records avoids shuffling whole values
    only while the repeated hashes are few enough to broadcast; beyond that it shuffles them.
    """
    present = records.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        "value", "log_time", F.xxhash64("value").alias("_digest")
    )
    repeated = (
        present.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    candidates = present.join(repeated.select("_digest"), "_digest", "left_semi")
    groups = (
        candidates.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_time").alias("first_log_time"),
            F.max("log_time").alias("last_log_time"),
        )
        .where(F.col("copies") > 1)
    )
    decoded = decode_records(groups, keep=["value", "copies", "first_log_time", "last_log_time"])
    return decoded.select(
        utf8_text("value").alias("value_text"),
        "application_id",
        "copies",
        "first_log_time",
        "last_log_time",
    )


# The latest state of each application.


def _readable() -> Column:
    return ~F.col("corrupt") & F.col("application_id").isNotNull()


def readable_events(records: DataFrame) -> DataFrame:
    """Decoded records that are not corrupt and carry an application id, with their position."""
    return rows_where(decode_records(records, keep=RECENCY), _readable())


def latest_by_recency(events: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Per application id, the event that is latest by (log_time, partition, offset).

    ``max_by`` is a partial aggregate, so each task reduces its own rows before the shuffle
    and a hot key costs no more than one row per task. Rows failing ``only_if`` are ignored
    inside the aggregate instead of by a filter in front of it: Spark would push such a
    filter below the decoding projection and parse every message twice.
    """
    fields = [c for c in DECODED_COLUMNS if c != "application_id"] + RECENCY
    order = F.struct(*RECENCY)
    if only_if is not None:
        order = F.when(only_if, order)
    latest = events.groupBy("application_id").agg(
        F.max_by(F.struct(*fields), order).alias("_latest")
    )
    return latest.where(F.col("_latest").isNotNull()).select(
        "application_id", *[F.col("_latest")[c].alias(c) for c in fields]
    )


def latest_readable(records: DataFrame) -> DataFrame:
    """Latest readable message per application id, with its position in the topic."""
    return latest_by_recency(decode_records(records, keep=RECENCY), _readable())


def loan_state_changes(records: DataFrame) -> DataFrame:
    """Per application, each change of its decision with the time of the record that brought it.

    Readable messages of an application follow each other by recency; a message whose decision
    equals the one before (NULL equals NULL) is no change, and neither is the first. Changes are
    numbered from 1 within the application.
    """
    decoded = rows_where(decode_records(records, keep=RECENCY), _readable())
    history = Window.partitionBy("application_id").orderBy(*RECENCY)
    steps = decoded.select(
        "application_id",
        F.lag("decision_status").over(history).alias("from_decision"),
        F.col("decision_status").alias("to_decision"),
        F.row_number().over(history).alias("_message"),
        *RECENCY,
    )
    changed = steps.where((F.col("_message") > 1) & ~F.col("from_decision").eqNullSafe(F.col("to_decision")))
    return changed.select(
        "application_id",
        F.row_number().over(history).alias("change_no"),
        "from_decision",
        "to_decision",
        "log_time",
    )


def loan_decision_latency(records: DataFrame) -> DataFrame:
    """Per current decision, applications and hours from their first to their latest message.

    Per application (readable messages only): the decision of its latest message, its number
    of messages and the hours between its first and latest log_time. Then per decision: the
    applications, their messages, and the mean and largest of those hours. The per-application
    step is a partial aggregation, and the readable condition sits inside the aggregates so
    each message is parsed once.
    """
    decoded = decode_records(records, keep=RECENCY)
    readable = _readable()
    per_app = decoded.groupBy("application_id").agg(
        F.max_by(F.col("decision_status"), F.when(readable, F.struct(*RECENCY))).alias("_decision"),
        F.min(F.when(readable, F.col("log_time"))).alias("_first"),
        F.max(F.when(readable, F.col("log_time"))).alias("_last"),
        count_where(readable).alias("_messages"),
    )
    hours = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(3_600_000_000.0)
    return (
        per_app.where(F.col("_messages") > 0)
        .select(F.col("_decision").alias("decision_status"), "_messages", hours.alias("_hours"))
        .groupBy("decision_status")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum("_messages").alias("messages"),
            F.avg("_hours").alias("avg_hours_to_latest"),
            F.max("_hours").alias("max_hours_to_latest"),
        )
    )


def latest_loan_state(records: DataFrame) -> DataFrame:
    """The current state of each application: its latest readable message on the topic."""
    return latest_readable(records).select(*LATEST_STATE_COLUMNS)


def decision_by_risk_matrix(state: DataFrame) -> DataFrame:
    """Decision counts per risk level, one column per decision, from the latest states."""
    decision = F.col("decision_status")
    known = ["approved", "rejected", "manual_review", "pending"]
    return state.groupBy("risk_level").agg(
        *[count_where(decision == F.lit(d)).alias(d) for d in known],
        count_where(decision.isNull() | ~decision.isin(*known)).alias("other_decision"),
        F.count(F.lit(1)).alias("applications"),
    )


def pending_documents_by_region(state: DataFrame) -> DataFrame:
    """Per region, applications with a pending document and the pending documents."""
    pending = F.size(
        F.filter(
            F.coalesce(F.col("documents"), F.array().cast("array<struct<type:string,status:string>>")),
            lambda d: d.isNotNull() & (d["status"] == F.lit("pending")),
        )
    )
    return (
        state.select("region", pending.alias("_pending"))
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            count_where(F.col("_pending") > 0).alias("applications_with_pending"),
            F.sum("_pending").cast("long").alias("pending_documents"),
        )
    )


def submission_day_counts(state: DataFrame) -> DataFrame:
    """Applications per UTC submission date, reading the non-padded submitted_at text."""
    return (
        state.select(F.to_date(parse_instant("submitted_at")).alias("submitted_date"))
        .groupBy("submitted_date")
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def customer_loan_exposure(state: DataFrame) -> DataFrame:
    """Per customer, approved applications and their total amount, each application once."""
    return (
        state.where((F.col("decision_status") == "approved") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("approved_applications"),
            F.sum("amount").alias("total_amount"),
        )
    )


def loan_amount_quantiles_by_risk(state: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per risk level, approximate median and 90th percentile of amount (rank error <= n/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        state.where(F.col("amount").isNotNull())
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("applications"), q.alias("_q"))
        .select(
            "risk_level",
            "applications",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
        )
    )


def encode_events(state: DataFrame) -> DataFrame:
    """Decoded events back to nested JSON in a ``value`` column; NULL fields are left out."""
    event = F.struct(
        F.col("application_id"),
        F.struct("customer_id", F.col("region")).alias("customer"),
        F.struct("amount", "term_months").alias("loan"),
        F.struct("score", "risk_level").alias("scoring"),
        F.col("documents"),
        F.col("decision_status"),
        F.col("submitted_at"),
    )
    return state.select(F.to_json(event).alias("value"))
