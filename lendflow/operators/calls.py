"""Marketing calls: typing the text export, keyed upserts, change batches and call reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.aggregates import count_where
from lendflow.functions.text import (
    format_instant,
    is_blank,
    parse_flag,
    parse_instant,
    parse_whole_number,
)
from lendflow.schemas import CALL_COLUMNS

TYPED_COLUMNS = CALL_COLUMNS

# Why a change row cannot be loaded, in the order they are checked.
MISSING_CALL_ID = "missing_call_id"
BAD_DURATION = "bad_duration"
BAD_CALL_TIME = "bad_call_time"


def conform_calls(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the nine text columns of the calls export, flagging values that do not convert.

    call_time: ``y-M-d'T'H:m:s'Z'`` (1- or 2-digit month and day) as a UTC instant;
    duration_sec: a whole number with optional sign and surrounding white space, within int
    range; empty or NULL text becomes NULL for both. follow_up_required is true only for
    ``true`` in any case, white space around it ignored. Other columns keep their text.
    Adds ``_missing_key``, ``_bad_duration`` and ``_bad_time`` flags.
    """
    keep = list(keep or [])
    time = parse_instant("call_time")
    duration = parse_whole_number("duration_sec")
    return text.select(
        *keep,
        "call_id",
        time.alias("call_time"),
        "client_id",
        "region_code",
        "campaign_type",
        "call_status",
        "client_response",
        duration.alias("duration_sec"),
        parse_flag("follow_up_required").alias("follow_up_required"),
        F.col("call_id").isNull().alias("_missing_key"),
        (~is_blank("duration_sec") & duration.isNull()).alias("_bad_duration"),
        (~is_blank("call_time") & time.isNull()).alias("_bad_time"),
    )


def row_problem(df: DataFrame) -> Column:
    """The first reason a conformed row cannot be loaded, or NULL."""
    return (
        F.when(F.col("_missing_key"), F.lit(MISSING_CALL_ID))
        .when(F.col("_bad_duration"), F.lit(BAD_DURATION))
        .when(F.col("_bad_time"), F.lit(BAD_CALL_TIME))
    )


def key_calls(typed: DataFrame) -> DataFrame:
    """One row per call_id with the problems that stop a load.

    Rows equal after conversion collapse into one; ``_conflict`` marks a call_id with two
    different rows (NULL equal to NULL). Least and greatest whole rows are partial aggregates,
    so repeated keys shrink before the shuffle.
    """
    row = F.struct(*TYPED_COLUMNS)
    keyed = typed.groupBy("call_id").agg(
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.max("_missing_key").alias("_missing_key"),
        F.max("_bad_duration").alias("_bad_duration"),
        F.max("_bad_time").alias("_bad_time"),
    )
    return keyed.select(
        *[F.col("_lo")[c].alias(c) for c in TYPED_COLUMNS],
        "_missing_key",
        "_bad_duration",
        "_bad_time",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row with ``cnt``, the number of rows (0 for an empty table), to verify a load."""
    return df.agg(F.count(F.lit(1)).alias("cnt"))


def load_problems(keyed: DataFrame) -> DataFrame:
    """One row of counts: NULL keys, bad durations, bad times and conflicting keys."""
    return keyed.agg(
        count_where(F.col("_missing_key")).alias("missing_call_id"),
        count_where(F.col("_bad_duration")).alias("bad_duration"),
        count_where(F.col("_bad_time")).alias("bad_call_time"),
        count_where(F.col("_conflict")).alias("conflicting_rows"),
    )


def upsert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Insert new keys and replace every column of existing ones; other rows stay.

    ``changes`` must hold each key once. The anti join lets Spark broadcast a small change
    set (adaptive execution decides from its measured size) and stream the large target.
    """
    kept = target.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order_by`` (last write wins).

    ``max_by`` reduces each task's rows before the shuffle, so a hot key is no burden.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in others])


# Change batches.


def validate_call_updates(updates: DataFrame) -> DataFrame:
    """Every change row typed, with ``valid``, ``reason`` and ``batch_ok``.

    ``batch_ok`` is false for every row of a batch holding an invalid row. The set of bad
    batches is found by an aggregation and joined back; it has one row per bad batch, and
    adaptive execution broadcasts it when its measured size is small.
    """
    typed = conform_calls(updates, keep=["change_seq", "batch_id"])
    checked = typed.select("*", row_problem(typed).alias("reason"))
    bad_batches = (
        checked.where(F.col("reason").isNotNull())
        .groupBy("batch_id")
        .agg(F.lit(True).alias("_batch_bad"))
    )
    return checked.join(bad_batches, "batch_id", "left").select(
        "change_seq",
        "batch_id",
        *TYPED_COLUMNS,
        F.col("reason").isNull().alias("valid"),
        "reason",
        F.col("_batch_bad").isNull().alias("batch_ok"),
    )


def latest_valid_update(validated: DataFrame) -> DataFrame:
    """Per call, the valid change with the largest change_seq, from every batch."""
    valid = validated.where(F.col("valid")).select(*TYPED_COLUMNS, "change_seq", "batch_id")
    return latest_per_key(valid, ["call_id"], ["change_seq"])


def accepted_changes(validated: DataFrame) -> DataFrame:
    """Per call, the change that wins when accepted batches apply in ascending batch_id.

    Applying batches one after another, each keeping its largest change_seq per call, leaves
    each call with its change that is greatest by (batch_id, change_seq) among accepted
    batches, so no loop over batches is needed.
    """
    accepted = validated.where(F.col("batch_ok")).select(*TYPED_COLUMNS, "batch_id", "change_seq")
    latest = latest_per_key(accepted, ["call_id"], ["batch_id", "change_seq"])
    return latest.select(*TYPED_COLUMNS)


def rejected_batches(validated: DataFrame) -> DataFrame:
    """Ids of batches rejected whole, with their invalid rows."""
    return (
        validated.where(~F.col("batch_ok"))
        .groupBy("batch_id")
        .agg(count_where(~F.col("valid")).alias("invalid_rows"), F.count(F.lit(1)).alias("rows"))
    )


def table_diff(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys inserted, updated and unchanged from ``before`` to ``after``; always three rows.

    Two versions of a keyed table are compared by a full outer join on the key; whole rows
    compare with NULL equal to NULL.
    """
    cols = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_before"), F.lit(True).alias("_in_before"))
    a = after.select(*keys, F.struct(*cols).alias("_after"), F.lit(True).alias("_in_after"))
    joined = b.join(a, keys, "full_outer")
    both = F.col("_in_before").isNotNull() & F.col("_in_after").isNotNull()
    counts = joined.agg(
        count_where(F.col("_in_before").isNull()).alias("inserted"),
        count_where(both & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("updated"),
        count_where(both & F.col("_before").eqNullSafe(F.col("_after"))).alias("unchanged"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("inserted").alias("outcome"), F.col("inserted").alias("calls")),
                F.struct(F.lit("updated").alias("outcome"), F.col("updated").alias("calls")),
                F.struct(F.lit("unchanged").alias("outcome"), F.col("unchanged").alias("calls")),
            )
        ).alias("r")
    ).select("r.outcome", "r.calls")


def calls_as_text(table: DataFrame) -> DataFrame:
    """The typed calls table as export text: ISO UTC times, plain digits, true/false."""
    return table.select(
        "call_id",
        format_instant("call_time").alias("call_time"),
        "client_id",
        "region_code",
        "campaign_type",
        "call_status",
        "client_response",
        F.col("duration_sec").cast("string").alias("duration_sec"),
        F.when(F.col("follow_up_required"), F.lit("true"))
        .when(~F.col("follow_up_required"), F.lit("false"))
        .alias("follow_up_required"),
    )


# Reports over the calls table.


def client_call_summary(calls: DataFrame) -> DataFrame:
    return calls.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("calls"),
        count_where(F.col("call_status") == "answered").alias("answered_calls"),
        count_where(F.col("client_response") == "interested").alias("interested_calls"),
        F.sum("duration_sec").alias("total_duration_sec"),
        F.max("call_time").alias("last_call_time"),
    )


def hourly_call_volume(calls: DataFrame) -> DataFrame:
    return (
        calls.select(F.date_trunc("hour", "call_time").alias("hour_start"), "call_status")
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            count_where(F.col("call_status") == "answered").alias("answered_calls"),
        )
    )


def call_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per campaign, approximate p50 and p90 of answered-call durations (rank error <= n/accuracy)."""
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        calls.where((F.col("call_status") == "answered") & F.col("duration_sec").isNotNull())
        .groupBy("campaign_type")
        .agg(F.count(F.lit(1)).alias("answered_calls"), q.alias("_q"))
        .select(
            "campaign_type", "answered_calls", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
        )
    )


def follow_up_queue(calls: DataFrame) -> DataFrame:
    """Per client with calls needing follow-up: how many, and the latest such call.

    Latest is by call_time, NULL earliest, ties to the larger call_id.
    """
    pending = calls.where(F.col("follow_up_required"))
    latest = pending.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("pending_follow_ups"),
        F.max_by(
            F.struct("call_id", "call_time", "campaign_type", "client_response"),
            F.struct("call_time", "call_id"),
        ).alias("_latest"),
    )
    return latest.select(
        "client_id",
        "pending_follow_ups",
        F.col("_latest.call_id").alias("call_id"),
        F.col("_latest.call_time").alias("call_time"),
        F.col("_latest.campaign_type").alias("campaign_type"),
        F.col("_latest.client_response").alias("client_response"),
    )


def calls_by_campaign_status(calls: DataFrame) -> DataFrame:
    return calls.groupBy("campaign_type", "call_status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration_sec").alias("total_duration_sec"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        count_where(F.col("follow_up_required")).alias("follow_ups"),
    )


CLIENT_RESPONSES = ["interested", "not_interested", "callback", "no_answer"]


def call_responses_by_region(calls: DataFrame) -> DataFrame:
    """Per region, one count column per client response, other responses, and the total."""
    response = F.col("client_response")
    return calls.groupBy("region_code").agg(
        *[count_where(response == F.lit(r)).alias(r) for r in CLIENT_RESPONSES],
        count_where(response.isNull() | ~response.isin(*CLIENT_RESPONSES)).alias("other_response"),
        F.count(F.lit(1)).alias("total"),
    )


def follow_up_outcomes(calls: DataFrame) -> DataFrame:
    """Each call that needed a follow-up with the client's next answered call, if there is one.

    The next answered call is looked for within the client's day first, and then among the first
    ones of later days, so a client with a large share of all calls is spread over many tasks.
    Of calls at the same moment the smaller id counts.
    """
    answered = F.when(
        F.col("call_status") == "answered", F.struct("call_time", "call_id", "client_response")
    )
    moments = (
        calls.where(F.col("client_id").isNotNull() & F.col("call_time").isNotNull())
        .groupBy("client_id", F.to_date("call_time").alias("day"), "call_time")
        .agg(F.min(answered).alias("answered"))
    )
    days = moments.groupBy("client_id", "day").agg(F.min("answered").alias("answered"))
    days = days.select("client_id", "day", _next_in_time(["client_id"], "day").alias("later_day"))
    moments = moments.withColumn("same_day", _next_in_time(["client_id", "day"], "call_time"))
    following = moments.join(days, ["client_id", "day"]).select(
        "client_id", "call_time", F.coalesce("same_day", "later_day").alias("next")
    )
    waited = F.unix_micros("next.call_time") - F.unix_micros("call_time")
    return (
        calls.where("follow_up_required")
        .join(following, ["client_id", "call_time"], "left")
        .select(
            "call_id",
            "client_id",
            "campaign_type",
            "call_time",
            F.col("next.call_id").alias("next_call_id"),
            F.col("next.call_time").alias("next_call_time"),
            F.col("next.client_response").alias("next_response"),
            (waited / 3_600_000_000).alias("waited_hours"),
        )
    )


def _next_in_time(keys: list[str], order: str) -> Column:
    """The nearest value of ``answered`` that comes strictly later in ``order``."""
    backwards = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    return F.last("answered", ignorenulls=True).over(later)
