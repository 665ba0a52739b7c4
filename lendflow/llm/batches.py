"""Arrow-batched Python steps that keep the input's columns and add results beside them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = "8m"
#: Text that is held as Python objects at a time.
SEGMENT_BYTES = 1 << 20
_BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(df: DataFrame) -> None:
    """Bound the bytes of one Arrow batch, so that a worker's memory follows no partition.

    The default bound is by rows, and ten thousand long documents can exceed any memory. A
    smaller bound that the session already has stays.
    """
    spark = df.sparkSession
    if spark.conf.get(_BYTES_PER_BATCH, None) is None:
        spark.conf.set(_BYTES_PER_BATCH, MAX_BATCH_BYTES)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, lengthened where ``df`` has a column of that name."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in names:
        while name in taken:
            name += "_"
        found.append(name)
    return found


def utf8_values(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; NULL is read as the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def segments(batch: pa.RecordBatch, position: int, size: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a batch whose strings in one column have at most ``size`` bytes, or a single row.

    Python objects take many times the room of the bytes they come from, and few exist at a time.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(position)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def annotate(
    df: DataFrame,
    column: str,
    results: str,
    compute: Callable[[list[bytes]], list[list]],
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """``df`` with the columns declared in ``results`` (DDL text) computed from one text column.

    ``compute`` gets texts of up to ``segment_bytes`` together, as UTF-8 bytes, and returns one list
    per result column.
    Input columns that share a name with a result are replaced by it.
    """
    bound_batches(df)
    added = StructType.fromDDL(results)
    kept = df.drop(*(name for name in added.names if name.lower() != column.lower()))
    if column.lower() in (name.lower() for name in added.names):
        raise ValueError(f"a result may not be named like the text column {column!r}")
    schema = StructType(kept.schema.fields + added.fields)
    position = kept.columns.index(column)
    types = [field.type for field in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch, position, segment_bytes):
                found = compute(utf8_values(part.column(position)))
                arrays = [pa.array(values, type=t) for values, t in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=schema.names)

    return kept.mapInArrow(run, schema)
