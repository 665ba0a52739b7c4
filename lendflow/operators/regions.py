"""Side-by-side regional activity across the calls, applications and loan datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCES = ["calls", "credit_applications", "loan_applications"]


def region_activity(calls: DataFrame, applications: DataFrame, loan_state: DataFrame) -> DataFrame:
    """Row counts per region code from each source; a source without the region gives 0.

    Each source is counted on its own (partial aggregation, a handful of rows out), the counts
    are stacked and summed per region. No join is needed, and NULL is a region like any other
    because grouping treats NULLs as equal.
    """
    inputs = [
        calls.select(F.col("region_code")),
        applications.select(F.col("region_code")),
        loan_state.select(F.col("region").alias("region_code")),
    ]
    stacked = None
    for i, (name, df) in enumerate(zip(SOURCES, inputs, strict=True)):
        counted = df.groupBy("region_code").agg(F.count(F.lit(1)).alias("_n"))
        part = counted.select(
            "region_code",
            *[
                (F.col("_n") if j == i else F.lit(0).cast("long")).alias(other)
                for j, other in enumerate(SOURCES)
            ],
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("region_code").agg(*[F.sum(s).alias(s) for s in SOURCES])
