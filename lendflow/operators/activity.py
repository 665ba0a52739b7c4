"""Customers active over any range of dates, and how many applications are in processing at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.schemas import APPLICATION_COLUMNS

#: Log2 of a customer sketch's size; the standard error of an estimate is about 0.8 percent.
SKETCH_SIZE = 14

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def daily_customer_summaries(clean: DataFrame) -> DataFrame:
    """Per region and UTC day: the applications, and a sketch of their customers to be stored.

    Sketches of any days merge without error of their own, so a customer who applies on several days of
    a range counts once.
    """
    # A sketch skips empty text, which is an id like any other; its hash is not empty.
    customer = F.xxhash64("customer_id")
    return (
        clean.where(F.col("event_time").isNotNull())
        .groupBy("region_code", F.to_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("applications_count"),
            F.hll_sketch_agg(customer, F.lit(SKETCH_SIZE)).alias("customers"),
        )
    )


def _merged() -> list[Column]:
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return [F.sum("applications_count").alias("applications_count"), estimate.alias("customers_estimate")]


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per region, applications and estimated distinct customers from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(first, last)).groupBy("region_code").agg(*_merged())


def recently_active_customers(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per region and day with applications, the same figures for the ``days`` dates that end with it."""
    reached = F.posexplode(F.sequence("day", F.date_add("day", days - 1))).alias("age", "day")
    return (
        summaries.select("region_code", "applications_count", "customers", reached)
        .groupBy("region_code", "day")
        .agg(*_merged(), F.min("age").alias("age"))
        .where("age = 0")
        .drop("age")
    )


def _start(micros: str, length: int) -> Column:
    """The start of the period of ``length`` microseconds that a moment falls in."""
    return F.col(micros) - F.pmod(micros, F.lit(length))


def processing_load(clean: DataFrame) -> DataFrame:
    """Per channel and UTC hour: applications started, and the peak and mean number in processing.

    An application is in processing from its event time for ``processing_time_sec`` seconds, the end
    excluded. Rows equal in all columns count once, those without a positive time not at all.

    Starts and ends are netted per moment and summed up within each minute; only one row per channel and
    minute takes part in the running total over the whole time. A long-running application costs two
    rows, however many hours it spans.
    """
    start = F.unix_micros("event_time")
    end = start + F.col("processing_time_sec").cast("long") * 1_000_000
    steps = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step"))
    )
    moments = (
        clean.where("processing_time_sec > 0 AND event_time IS NOT NULL")
        .select(*APPLICATION_COLUMNS)
        .distinct()
        .select("channel", F.inline(steps))
        .groupBy("channel", "at")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("started"))
        .withColumn("minute", _start("at", MINUTE))
    )
    so_far = Window.partitionBy("channel", "minute").orderBy("at")
    minutes = (
        moments.withColumn("load", F.sum("net").over(so_far))
        .groupBy("channel", "minute")
        .agg(
            F.sum("net").alias("net"),
            F.sum("started").alias("started"),
            F.max("load").alias("top"),
            F.sum(F.col("net") * (F.col("minute") + MINUTE - F.col("at"))).alias("busy"),
            F.min("at").alias("first_at"),
        )
    )
    in_order = Window.partitionBy("channel").orderBy("minute")
    after = F.sum("net").over(in_order)
    minutes = minutes.select(
        "*", after.alias("after"), (after - F.col("net")).alias("before"), F.lead("minute").over(in_order).alias("next")
    )
    # The load carried into a minute counts unless it changes at the very start.
    carried = F.when(F.col("first_at") > F.col("minute"), F.col("before")).otherwise(0)
    within = minutes.select(
        "channel",
        _start("minute", HOUR).alias("hour"),
        "started",
        F.greatest(carried, F.col("before") + F.col("top")).alias("peak"),
        (F.col("before") * MINUTE + F.col("busy")).alias("busy"),
    )
    # Until the next minute with a start or an end, the load stays as it is.
    quiet = minutes.where(F.col("after") > 0).select(
        "channel", "after", (F.col("minute") + MINUTE).alias("since"), F.col("next").alias("until")
    )
    hours = F.sequence(_start("since", HOUR), F.col("until") - 1, F.lit(HOUR))
    between = (
        quiet.where("since < until")
        .select("*", F.explode(hours).alias("hour"))
        .select(
            "channel",
            "hour",
            F.lit(0).cast("long").alias("started"),
            F.col("after").alias("peak"),
            (F.col("after") * (F.least("until", F.col("hour") + HOUR) - F.greatest("since", "hour"))).alias("busy"),
        )
    )
    return (
        within.unionByName(between)
        .groupBy("channel", "hour")
        .agg(F.sum("started").alias("started"), F.max("peak").alias("peak"), F.sum("busy").alias("busy"))
        .where("peak > 0")
        .select("channel", F.timestamp_micros("hour").alias("hour"), "started", "peak", (F.col("busy") / HOUR).alias("mean_load"))
    )
