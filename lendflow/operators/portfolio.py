"""How the loan portfolio stood at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.loans import RECENCY, readable_events


def loan_portfolio_by_day(records: DataFrame) -> DataFrame:
    """Per UTC day and decision status, the applications that stood there at its end, and their money.

    An application stands as its latest readable message says, from the day of its first one on. Only
    changes are counted: on the day of a message the application leaves its old status and joins the new
    one. Their running totals, one row per status and day with a change, then fill the days between. An
    application with many messages is reduced to one row per day in each task.
    """
    standing = (
        readable_events(records)
        .groupBy("application_id", F.to_date("log_time").alias("day"))
        .agg(F.max_by(F.struct("decision_status", "amount"), F.struct(*RECENCY)).alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy("application_id").orderBy("day"))
    moves = F.array(
        F.struct(F.lit(1).alias("step"), F.col("now").alias("state")),
        F.struct(F.when(F.col("before").isNotNull(), -1).alias("step"), F.col("before").alias("state")),
    )
    amount = F.col("state.amount").cast("long")
    changes = (
        standing.withColumn("before", before)
        .select("day", F.inline(moves))
        .where("step IS NOT NULL")
        .groupBy("day", F.col("state.decision_status").alias("decision_status"))
        .agg(
            F.sum("step").alias("applications"),
            F.sum(F.when(amount.isNotNull(), F.col("step")).otherwise(0)).alias("with_amount"),
            F.sum(F.coalesce(F.col("step") * amount, F.lit(0))).alias("total_amount"),
        )
    )
    so_far = Window.partitionBy("decision_status").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), last_day)
    return (
        changes.select(
            "decision_status",
            *(F.sum(c).over(so_far).alias(c) for c in ("applications", "with_amount", "total_amount")),
            F.sequence("day", until).alias("days"),
        )
        .where("applications > 0")
        .select(
            F.explode("days").alias("day"),
            "decision_status",
            "applications",
            F.when(F.col("with_amount") > 0, F.col("total_amount")).alias("total_amount"),
        )
    )
