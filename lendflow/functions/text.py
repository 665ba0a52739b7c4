"""Scalar conversions of exported text, all built from Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UTC instant as the exports write it: 1- or 2-digit month, day, hour, minute and second.
INSTANT_PATTERN = "y-M-d'T'H:m:s'Z'"
# The same text with every field zero-padded, as exports are written.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# Years of more digits are beyond what a timestamp holds.
_INSTANT_SHAPE = r"^[0-9]{1,5}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z$"
# A whole number with an optional sign; white space around it is allowed.
_WHOLE_NUMBER = r"(?U)^\s*([+-]?[0-9]+)\s*$"
# A flag is true only when, stripped of white space and lower-cased, it reads "true".
_TRUE_FLAG = r"(?U)^\s*true\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def parse_instant(c: Column | str) -> Column:
    """Text like ``2026-5-7T9:03:11Z`` to a timestamp; NULL when it does not match in full.

    The session time zone must be UTC (see ``lendflow.session.use_utc``): the trailing
    ``Z`` is matched as a literal.
    """
    c = _col(c)
    return F.when(
        F.regexp_like(c, F.lit(_INSTANT_SHAPE)), F.try_to_timestamp(c, F.lit(INSTANT_PATTERN))
    )


def format_instant(c: Column | str) -> Column:
    """A timestamp as zero-padded ISO-8601 UTC text, ``2026-05-07T09:03:11Z``."""
    return F.date_format(_col(c), INSTANT_FORMAT)


def parse_whole_number(c: Column | str) -> Column:
    """A signed whole number within int range to int; NULL for anything else."""
    digits = F.regexp_extract(_col(c), _WHOLE_NUMBER, 1)
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def parse_flag(c: Column | str) -> Column:
    """True only for ``true`` in any case with white space around it; NULL and junk are false."""
    return F.coalesce(F.regexp_like(F.lower(_col(c)), F.lit(_TRUE_FLAG)), F.lit(False))


def utf8_text(c: Column | str) -> Column:
    """Bytes to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))
