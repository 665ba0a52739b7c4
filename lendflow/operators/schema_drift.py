"""Where loan messages depart from the event schema: every path and JSON type seen, with counts.

A message may hold any keys at any depth, and each counts once per path and type however many array
elements show it. So each task walks its messages and keeps one tally per path and type, and Spark
merges the tallies. This is the one place where the lending jobs read JSON outside the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.schemas import LOAN_EVENT

#: Tallies that a task keeps before it hands them on; messages may use any text as a key.
TALLIES = 100_000
LARGEST_INTEGER = 2**31 - 1

_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", float: "number"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _whole(digits: str) -> int | float:
    """A number without fraction or exponent; longer ones than an integer holds count as any number."""
    number = int(digits) if len(digits) <= 11 else LARGEST_INTEGER + 1
    return number if -LARGEST_INTEGER - 1 <= number <= LARGEST_INTEGER else float(number)


def paths_of(text: str) -> set[tuple[str, str]]:
    """``(path, type)`` of everything inside the JSON object in ``text``; none if it is not one object.

    Keys are joined by dots, and ``[]`` stands for the elements of an array.
    """
    try:
        event = json.loads(text, parse_int=_whole, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", event)] if isinstance(event, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, own) for key, own in value.items()]
        else:
            inner = [(f"{path}[]", own) for own in value]
        found.update((name, _NAMES.get(type(own), "integer")) for name, own in inner)
        waiting += [(name, own) for name, own in inner if isinstance(own, (dict, list))]
    return found


def _tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[tuple[str, str], list] = {}

    def handed_on() -> pa.RecordBatch:
        rows = [
            {"path": path.encode("utf-8", "replace").decode(), "json_type": kind, "messages": n, "first": first, "last": last}
            for (path, kind), (n, first, last) in tallies.items()
        ]
        tallies.clear()
        return pa.RecordBatch.from_pylist(rows, _TALLY)

    for batch in batches:
        for value, time in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for found in paths_of((value or b"").decode("utf-8", "replace")):
                own = tallies.setdefault(found, [0, time, time])
                own[:] = own[0] + 1, min(own[1], time), max(own[2], time)
            if len(tallies) >= TALLIES:
                yield handed_on()
    yield handed_on()


_TALLY = pa.schema(
    [("path", pa.string()), ("json_type", pa.string()), ("messages", pa.int64()), ("first", pa.int64()), ("last", pa.int64())]
)


def known_paths(kind: T.DataType = LOAN_EVENT, path: str = "") -> dict[str, str]:
    """The JSON type that the schema gives each path."""
    if isinstance(kind, T.StructType):
        inner = [(f"{path}.{field.name}" if path else field.name, field.dataType) for field in kind]
    else:
        inner = [(f"{path}[]", kind.elementType)] if isinstance(kind, T.ArrayType) else []
    names = {T.StructType: "object", T.ArrayType: "array", T.IntegerType: "integer", T.StringType: "string"}
    found = {name: names[type(own)] for name, own in inner}
    for name, own in inner:
        found |= known_paths(own, name)
    return found


def schema_drift(records: DataFrame) -> DataFrame:
    """One row per path and JSON type in the topic records whose value is one JSON object.

    ``standing`` is known, other_type (the schema has the path with another type) or unknown. NULL fits
    every known path. ``messages`` counts records, re-published copies included.
    """
    read = records.select("value", F.unix_micros("log_time").alias("time"))
    schema = "path string, json_type string, messages long, first long, last long"
    expected = F.create_map(*(F.lit(text) for pair in known_paths().items() for text in pair))
    standing = (
        F.when(F.col("expected").isNull(), "unknown")
        .when(F.col("json_type").isin("null") | (F.col("json_type") == F.col("expected")), "known")
        .otherwise("other_type")
    )
    return (
        read.mapInArrow(_tallied, schema)
        .groupBy("path", "json_type")
        .agg(F.sum("messages").alias("messages"), F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("expected", F.try_element_at(expected, "path"))
        .select(
            "path",
            "json_type",
            standing.alias("standing"),
            "messages",
            F.timestamp_micros("first").alias("first_log_time"),
            F.timestamp_micros("last").alias("last_log_time"),
        )
    )
