"""Column profiles of raw tables: missing values, blanks and distinct values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.functions.aggregates import count_where

BLANK_CHARACTERS = " \t\r\n"
#: Size of a distinct-count sketch, as a power of two; the standard error is about 0.8 percent.
SKETCH_SIZE = 14


def _is_blank(field: T.StructField, column: Column) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.trim(column, F.lit(BLANK_CHARACTERS)) == ""
    if isinstance(field.dataType, T.BinaryType):
        return F.octet_length(column) == 0
    return F.lit(False)


def _distinct(column: Column) -> Column:
    """Distinct non-NULL values. Hashes are counted, since a sketch ignores empty strings.

    The sketch is one small buffer per column, so a table may have many columns.
    """
    values = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(SKETCH_SIZE)))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, also when it is empty, from a single pass over it.

    Row, NULL and blank counts are exact; distinct non-NULL values are a HyperLogLog estimate.
    """
    profiles = []
    for field in table.schema:
        column = F.col(f"`{field.name}`")
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                count_where(column.isNull()).alias("null_values"),
                count_where(_is_blank(field, column)).alias("blank_values"),
                _distinct(column).alias("distinct_values"),
            )
        )
    found = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*profiles).alias("profiles"))
    return found.select("row_count", F.inline("profiles")).select(
        F.lit(name).alias("table_name"),
        "column_name",
        "row_count",
        "null_values",
        "blank_values",
        "distinct_values",
    )
