"""What reviewers of credit applications look at: bursts of filings, and how peers were decided."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.functions.aggregates import count_where
from lendflow.schemas import APPLICATION_COLUMNS

BURST_GAP = dt.timedelta(hours=1)
#: Peers of an application have a credit score at most this many points away.
SCORE_REACH = 10
#: Scores whose peers are counted together. Decided applications within reach of two bands are needed in both.
SCORE_BAND = 100
#: What the peers of an application depend on.
PEER_KEYS = ["product_type", "credit_score", "requested_amount"]


def _join_up(df: DataFrame, keys: list[str], start: str, end: str, gap: dt.timedelta, name: str) -> DataFrame:
    """``df`` with ``name``: where the run of intervals at most ``gap`` apart begins."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    before = F.lag(end).over(ordered)
    begins = before.isNull() | (F.col(start) > before + F.lit(gap))
    marked = df.withColumn(name, F.when(begins, F.col(start)))
    return marked.withColumn(name, F.last(name, ignorenulls=True).over(ordered))


def application_bursts(clean: DataFrame, gap: dt.timedelta = BURST_GAP) -> DataFrame:
    """Runs of two or more applications that one customer files at most ``gap`` apart.

    Rows equal in all columns count once. Runs are found within each customer's days first and
    then joined up across days, so a customer with a large share of all rows is spread over as
    many tasks as there are days.
    """
    rows = (
        clean.where(F.col("event_time").isNotNull())
        .select(*APPLICATION_COLUMNS)
        .distinct()
        .select("customer_id", "application_id", "event_time", "product_type", "requested_amount")
        .withColumn("day", F.to_date("event_time"))
    )
    rows = _join_up(rows, ["customer_id", "day"], "event_time", "event_time", gap, "run_start")
    runs = rows.groupBy("customer_id", "run_start").agg(F.max("event_time").alias("run_end"))
    runs = _join_up(runs, ["customer_id"], "run_start", "run_end", gap, "burst_start")
    return (
        rows.join(runs.drop("run_end"), ["customer_id", "run_start"])
        .groupBy("customer_id", "burst_start")
        .agg(
            F.max("event_time").alias("burst_end"),
            F.count_distinct("application_id").alias("applications"),
            F.count_distinct("product_type").alias("products"),
            F.sum("requested_amount").alias("total_requested_amount"),
        )
        .where(F.col("applications") >= 2)
    )


def _place(score: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number that orders by score, then by amount; a doubled amount, doubled again, has up to 33 bits."""
    return score.astype("int64") * 2**34 + at


def _peers_within(asked: pa.Table, decided: pa.Table) -> pa.Table:
    """``asked`` scores and amounts with their peers among ``decided``, which has doubled amounts ``at``.

    With the decided in order of score and amount, the peers of each score within reach stand side by
    side, and are counted as the difference of two running totals.
    """
    asked = asked.select(PEER_KEYS).sort_by([(name, "ascending") for name in PEER_KEYS])
    decided = decided.sort_by([("credit_score", "ascending"), ("at", "ascending")])
    places = _place(decided["credit_score"].to_numpy(), decided["at"].to_numpy())
    score, amount = asked["credit_score"].to_numpy(), asked["requested_amount"].to_numpy().astype("int64")
    counts = {"peers": "decided", "approved_peers": "approved"}
    totals = {name: np.append(0, np.cumsum(decided[count].to_numpy())) for name, count in counts.items()}
    found = {name: np.zeros(len(score), "int64") for name in counts}
    for reach in range(-SCORE_REACH, SCORE_REACH + 1):
        start = np.searchsorted(places, _place(score + reach, amount), "left")
        end = np.searchsorted(places, _place(score + reach, 4 * amount), "right")
        for name, total in totals.items():
            found[name] += total[end] - total[start]
    for name, peers in found.items():
        asked = asked.append_column(name, pa.array(peers))
    return asked


def manual_review_peers(clean: DataFrame) -> DataFrame:
    """For each application in manual review, how many comparable ones were decided, and how.

    Peers have the same product, a score at most ``SCORE_REACH`` points away and half to double
    the amount. They are counted, not joined, for each product, band of scores and power of two of the
    amount, and added up over the three powers that half to double an amount may lie in. Work grows with
    the rows, not with the pairs of peers, and equal scores and amounts are counted beforehand.
    """
    cell = ["product_type", "band", "power"]
    amount, score = F.col("requested_amount").cast("long"), F.col("credit_score")
    reviewed = clean.where(F.col("decision_status") == "manual_review")
    asked = (
        reviewed.select(*PEER_KEYS)
        .dropna()
        .distinct()
        .withColumns({"band": F.floor(score / SCORE_BAND), "power": F.length(F.bin(amount))})
        .withColumn("power", F.explode(F.array(*(F.col("power") + more for more in range(3)))))
    )
    # Amounts are doubled, so that half an amount stays whole.
    bands = F.sequence(*(F.floor((score + reach) / SCORE_BAND) for reach in (-SCORE_REACH, SCORE_REACH)))
    decided = (
        clean.where(F.col("decision_status").isin("approved", "rejected"))
        .dropna(subset=PEER_KEYS)
        .groupBy("product_type", "credit_score", (2 * amount).alias("at"))
        .agg(
            F.count(F.lit(1)).alias("decided"),
            count_where(F.col("decision_status") == "approved").alias("approved"),
        )
        .withColumns({"band": F.explode(bands), "power": F.length(F.bin("at"))})
    )
    counts = (
        asked.groupBy(*cell)
        .cogroup(decided.groupBy(*cell))
        .applyInArrow(
            _peers_within,
            "product_type string, credit_score int, requested_amount int, peers long, approved_peers long",
        )
        .groupBy(*PEER_KEYS)
        .agg(F.sum("peers").alias("peers"), F.sum("approved_peers").alias("approved_peers"))
    )
    peers, approved = (F.coalesce(c, F.lit(0)) for c in ("peers", "approved_peers"))
    return reviewed.join(counts, PEER_KEYS, "left").select(
        "application_id",
        *PEER_KEYS,
        peers.alias("peers"),
        approved.alias("approved_peers"),
        F.when(peers > 0, approved / peers).alias("approval_share"),
    )
