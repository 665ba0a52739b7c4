"""Running totals and neighbours of rows in one long sequence, without sorting it in a single task.

A sequence is cut into stretches by its position. Each stretch is worked through on its own, and one row
per stretch carries what the next one needs. So neither a whole table in order nor a key that holds
a third of the rows has to pass through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions in one stretch.
STRETCH = 4096


def stretch_of(position: str) -> Column:
    return F.floor(F.col(position) / STRETCH)


def with_running_totals(df: DataFrame, position: str, totals: dict[str, str]) -> DataFrame:
    """``df`` with the running total of columns, each under the name that ``totals`` maps to it.

    ``position`` is a number, different in every row. Only the totals of whole stretches, one row for
    up to ``STRETCH`` rows, are summed in a single task.
    """
    cut = df.withColumn("_stretch", stretch_of(position))
    whole = cut.groupBy("_stretch").agg(*(F.sum(column).alias(f"_{name}") for name, column in totals.items()))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select(
        F.col("_stretch").alias("_own"),
        *(F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals),
    )
    within = Window.partitionBy("_stretch").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumns({name: F.sum(column).over(within) for name, column in totals.items()})
    return summed.join(carried, summed["_stretch"] == carried["_own"]).select(
        *df.columns, *((F.col(name) + F.col(f"_{name}")).alias(name) for name in totals)
    )


def with_neighbour(
    df: DataFrame, key: str, position: str, value: str, name: str, after: bool = False
) -> DataFrame:
    """``df`` with the ``value`` of the row before (or ``after``) it among the rows of its ``key``.

    Positions are different within a key, and neither they nor values are NULL. The first (or last) row of
    a key gets NULL. Keys are compared exactly; a key with many rows is split into stretches.
    """
    place = -F.col(position) if after else F.col(position)
    stretch = -stretch_of(position) if after else stretch_of(position)
    cut = df.withColumns({"_place": place, "_stretch": stretch})
    near = cut.withColumn("_near", F.lag(value).over(Window.partitionBy(key, "_stretch").orderBy("_place")))
    ends = cut.groupBy(key, "_stretch").agg(F.max_by(value, "_place").alias("_end"))
    carried = ends.select(
        F.col(key).alias("_key"),
        F.col("_stretch").alias("_own"),
        F.lag("_end").over(Window.partitionBy(key).orderBy("_stretch")).alias("_carried"),
    ).where(F.col("_carried").isNotNull())
    same = (near[key] == carried["_key"]) & (near["_stretch"] == carried["_own"])
    return near.join(carried, same, "left").select(*df.columns, F.coalesce("_near", "_carried").alias(name))
