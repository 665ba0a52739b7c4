"""Vector compression: every vector becomes one byte per part, an index into a learned codebook.

Vectors are first rounded to integers, so a dimension takes few distinct values. For each dimension
the squared differences of its distinct values to all codebook entries are tabulated once per batch;
the distance of a part to an entry is then a sum of table look-ups. Codebooks are refined in rounds:
Spark adds up the parts assigned to each entry, and only those sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendflow.llm.batches import bound_batches

#: Vectors whose distances are added up together; keeps the sums in the processor's cache.
BLOCK = 1024
#: Larger integers could overflow the 64-bit sums of squares.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(codes, errors)``, a row for each vector and a column for each part.

        The code is the entry at the least squared distance, the lower index of equal ones.
        """
        parts, _, width = self.entries.shape
        codes = np.empty((len(vectors), parts), np.int64)
        errors = np.empty((len(vectors), parts), np.int64)
        for part, entries in enumerate(self.entries):
            tables, places = [], []
            for values, own in zip(vectors[:, part * width : (part + 1) * width].T, entries.T, strict=True):
                distinct, place = np.unique(values, return_inverse=True)
                tables.append((distinct[:, None] - own) ** 2)
                places.append(place)
            for start in range(0, len(vectors), BLOCK):
                block = slice(start, start + BLOCK)
                distances = sum(table[place[block]] for table, place in zip(tables, places, strict=True))
                codes[block, part] = distances.argmin(axis=1)
                errors[block, part] = distances.min(axis=1)
        return codes, errors

    def moved(self, sums: dict[int, int]) -> Codebooks:
        """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
        parts, count, width = self.entries.shape
        totals = np.zeros(parts * count * (width + 1), np.int64)
        totals[list(sums)] = list(sums.values())
        totals = totals.reshape(parts, count, width + 1)
        used = totals[:, :, width:]
        return Codebooks(np.where(used > 0, totals[:, :, :width] // np.maximum(used, 1), self.entries))


def _integers(column: pa.ListArray, books: Codebooks, scale: int) -> np.ndarray:
    """The vectors of a batch as rows of ``floor(scale * x)``."""
    parts, _, width = books.entries.shape
    values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), parts * width)
    return np.floor(scale * values).astype(np.int64)


def _sums(vectors: DataFrame, books: Codebooks, scale: int) -> dict[int, int]:
    """Component sums and sizes of each entry's parts, by flat position; zeros are left out."""
    parts, count, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            integers = _integers(batch.column(0), books, scale)
            for part, codes in enumerate(books.nearest(integers)[0].T):
                own = integers[:, part * width : (part + 1) * width]
                np.add.at(totals[part], codes, np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(places), pa.array(totals.ravel()[places])], names=["place", "total"]
        )

    summed = vectors.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total"))
    return dict(map(tuple, summed.collect()))


def _encode(vectors: DataFrame, column: str, books: Codebooks, scale: int) -> DataFrame:
    """``vectors`` with ``column`` replaced by its ``code`` and squared ``error``."""
    added = StructType.fromDDL("code binary, error long")
    replaced = {"code", "error"} - {column.lower()}
    kept = vectors.drop(*(name for name in vectors.columns if name.lower() in replaced))
    position = kept.columns.index(column)
    schema = StructType([f for f in kept.schema.fields if f.name != column] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.nearest(_integers(batch.column(position), books, scale))
            texts = [row.tobytes() for row in codes.astype(np.uint8)]
            arrays = [array for i, array in enumerate(batch.columns) if i != position]
            arrays += [pa.array(texts, pa.binary()), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return kept.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """``vectors`` with ``code`` (one byte per part) and ``error`` in place of the vector, and the codebooks.

    Components become integers ``floor(scale * x)``, and ``error`` is the squared distance between a
    vector and the entries of its code in these units. The codebooks start from the rows with the
    smallest ids, so fewer rows than ``entries`` give fewer entries. Rows without a vector, or with
    a NULL or non-finite component, are left out. Rows without an id are coded, but start no entry
    unless ids run out; equal ids start in the order of their vectors. Vectors of unequal length, a length that ``parts`` does not
    divide and components beyond 2^26 / ``scale`` raise a ValueError. No rows give empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so entries must be 1 to 256")
    bound_batches(vectors)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector).isNotNull() & finite)
    least, most, low, high = kept.agg(
        F.min(F.size(vector)), F.max(F.size(vector)), F.min(F.array_min(vector)), F.max(F.array_max(vector))
    ).first()
    if least != most or (least or 0) % parts:
        raise ValueError(f"vectors need one length that {parts} divides, not {least} to {most}")
    if max(-(low or 0), high or 0) * scale > LARGEST:
        raise ValueError(f"components reach from {low} to {high}, beyond {LARGEST / scale}")
    first = kept.orderBy(F.col(id).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    values = np.array([row[0] for row in first], np.float64).reshape(len(first), parts, (least or 0) // parts)
    books = Codebooks(np.floor(scale * values).astype(np.int64).transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        books = books.moved(_sums(kept.select(vector), books, scale))
    return _encode(kept, vector, books, scale), books
