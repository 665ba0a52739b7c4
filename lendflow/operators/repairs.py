"""Undo faults of damaged loan messages that leave no doubt about what was meant."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.operators.loans import decode_records, rows_where
from lendflow.schemas import DECODED_COLUMNS, LOAN_EVENT

UNWRAPPED = "unwrapped"
KEY_CASE = "key_case"
QUOTED_NUMBER = "quoted_number"
SINGLE_DOCUMENT = "single_document"
REPAIRS = [UNWRAPPED, KEY_CASE, QUOTED_NUMBER, SINGLE_DOCUMENT]

REPAIRED = "repaired"
SET_ASIDE = "set_aside"
POSITION = ["topic", "topic_partition", "log_offset"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _made(*names: str) -> Column:
    return F.array(*map(F.lit, names)).cast("array<string>")


def _part(text: Column, repairs: Column) -> Column:
    return F.struct(text.alias("text"), repairs.alias("repairs"))


def _members(value: Column) -> Column:
    """The members of a JSON object; NULL for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _elements(value: Column) -> Column:
    """The elements of a JSON array; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def _joined(parts: Column, brackets: str) -> Column:
    """The parts as one JSON object or array, with the repairs of all."""
    text = F.concat(F.lit(brackets[0]), F.array_join(parts["text"], ","), F.lit(brackets[1]))
    return _part(text, F.flatten(parts["repairs"]))


def _member(members: Column, field: T.StructField) -> Column:
    """A field of the schema as ``"name":value``; NULL if the object has none.

    A key that differs only in the case of its letters A-Z serves if it is the only such key.
    """
    exact = F.map_contains_key(members, field.name)
    lower = (string.ascii_uppercase, string.ascii_lowercase)
    twins = F.filter(F.map_keys(members), lambda key: F.translate(key, *lower) == field.name)

    def write(found: Column) -> Column:
        renamed = F.when(found["exact"], _made()).otherwise(_made(KEY_CASE))
        value = F.element_at(members, found["key"])
        return _let(
            _mended(value, field.dataType),
            lambda part: _part(
                F.concat(F.lit(f'"{field.name}":'), part["text"]), F.concat(renamed, part["repairs"])
            ),
        )

    key = F.when(exact, F.lit(field.name)).when(F.size(twins) == 1, F.get(twins, F.lit(0)))
    found = F.struct(exact.alias("exact"), key.alias("key"))
    return _let(found, lambda f: F.when(f["key"].isNotNull(), write(f)))


def _mended(value: Column, kind: T.DataType) -> Column:
    """``text, repairs``: the value as JSON of the given type, or as it is if it can't be read so."""
    as_is = _part(F.coalesce(F.to_json(value), F.lit("null")), _made())
    if isinstance(kind, T.StructType):
        return _let(
            _members(value),
            lambda members: F.when(
                members.isNotNull(),
                _joined(F.array_compact(F.array(*(_member(members, field) for field in kind))), "{}"),
            ).otherwise(as_is),
        )
    if isinstance(kind, T.ArrayType):
        single = _members(value).isNotNull()
        found = F.when(single, F.array(value)).otherwise(_elements(value))
        made = F.when(single, _made(SINGLE_DOCUMENT)).otherwise(_made())
        parts = F.transform(found, lambda element: _mended(element, kind.elementType))
        return F.when(
            found.isNotNull(),
            _let(_joined(parts, "[]"), lambda part: _part(part["text"], F.concat(made, part["repairs"]))),
        ).otherwise(as_is)
    if isinstance(kind, T.IntegerType):
        json = F.to_json(value)
        number = F.regexp_extract(json, '^"(-?[0-9]+)"$', 1).try_cast("int")
        # A variant drops the zeros of 12.0, which would then pass as a whole number.
        fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)")
        return (
            F.when(number.isNotNull(), _part(number.cast("string"), _made(QUOTED_NUMBER)))
            .when(fraction, _part(F.concat(F.lit("["), json, F.lit("]")), _made()))
            .otherwise(as_is)
        )
    return as_is


def _mended_event(event: Column) -> Column:
    """The whole message, taken out of an array that holds nothing else."""
    elements = _elements(event)
    only = F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))
    wrapped = F.coalesce(_members(only).isNotNull(), F.lit(False))
    mended = _let(F.when(wrapped, only).otherwise(event), lambda value: _mended(value, LOAN_EVENT))
    made = F.when(wrapped, _made(UNWRAPPED)).otherwise(_made())
    return _let(mended, lambda part: _part(part["text"], F.concat(made, part["repairs"])))


def _incomplete_messages(records: DataFrame) -> DataFrame:
    """The records that are corrupt or lack a field; all others are sound as they are."""
    lacking = F.exists("documents", lambda d: F.coalesce(d["type"].isNull() | d["status"].isNull(), F.lit(True)))
    for name in DECODED_COLUMNS:
        lacking = F.col(name).isNull() | lacking
    return rows_where(decode_records(records, [*POSITION, "value"]), F.col("corrupt") | lacking)


def repair_loan_messages(records: DataFrame) -> DataFrame:
    """Topic records that needed a repair or are corrupt, with the ``outcome`` and the event's fields.

    ``repaired``: ``value`` is the event as JSON with the keys of the schema, ready to be published, and
    reads cleanly with an application id. ``set_aside``: the record stays corrupt; ``value`` is its raw
    value. Sound records give no row, and neither do empty ones. Of numbers in text fields, trailing
    zeros after the point are lost. Objects that repeat a key are not repaired.
    """
    event = F.try_parse_json(F.col("value").cast("string"))
    # A generator's output is worked out once; a plain column would be again for every use below.
    mended = _incomplete_messages(records).select(
        *POSITION, F.col("value").alias("raw"), F.inline_outer(F.array(_let(event, _mended_event)))
    )
    made = F.array_intersect(_made(*REPAIRS), F.coalesce("repairs", _made()))
    tried = mended.select(*POSITION, "raw", "text", made.alias("repairs")).select(
        *POSITION,
        "raw",
        "repairs",
        F.when(F.size("repairs") > 0, F.col("text").cast("binary")).otherwise(F.col("raw")).alias("value"),
    )
    read = decode_records(tried, [*POSITION, "raw", "repairs", "value"])
    sound = ~F.col("corrupt") & F.col("application_id").isNotNull()
    outcome = F.when((F.size("repairs") > 0) & sound, REPAIRED).when(F.col("corrupt"), SET_ASIDE)
    return rows_where(read.withColumn("outcome", outcome), F.col("outcome").isNotNull()).select(
        *POSITION,
        "repairs",
        *DECODED_COLUMNS,
        F.when(F.col("outcome") == REPAIRED, F.col("value")).otherwise(F.col("raw")).alias("value"),
        "outcome",
    )
