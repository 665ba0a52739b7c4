"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def mean_half_up(name: str, places: int = 2) -> Column:
    """Exact mean of a whole-number column, rounded half away from zero to ``places`` decimals.

    A double mean rounded afterwards can land on the wrong side of a tie (1.005 is stored as
    1.00499...), so the rounding is done on the integer sum and count:
    ``floor((2 * 10^p * |sum| + n) / (2n)) / 10^p`` with the sign of the sum, in 38-digit
    decimals so the sum cannot overflow. NULLs are skipped; no values gives NULL. Both
    ``sum`` and ``count`` are partial aggregates, so this combines map-side like ``avg``.
    """
    c = _quoted(name)
    scale = 10**places
    total = f"CAST(sum({c}) AS DECIMAL(38, 0))"
    n = f"count({c})"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN CAST(NULL AS DOUBLE) "
        f"ELSE sign({total}) * ((2 * {scale} * abs({total}) + {n}) div (2 * {n})) / {scale} END"
    )


def count_where(condition: Column) -> Column:
    """Rows for which ``condition`` is true; 0, never NULL, when there are none."""
    return F.count_if(F.coalesce(condition, F.lit(False)))
