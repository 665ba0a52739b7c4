"""Near-duplicate documents: SimHash fingerprints linked through fuzzy Golay-code keys.

A fingerprint of 64 bits is cut into three segments, and the numbers of the codewords nearest to
them make one key of 36 bits. Between two fingerprints that differ in at most three bits lies a
word one bit or less from the one and two bits or less from the other. So each fingerprint is
stored under the keys of all words within one bit (about 14) and looks up those of all words within
two (about 120): errors spread over the segments leave at most two in any. The join of both meets
every link, and each candidate is verified by its exact distance. Unrelated fingerprints rarely
share a key of 36 bits, so candidates stay few in a corpus of billions.

Exact copies share a fingerprint and collapse into one row before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import annotate
from lendflow.llm.components import connected_components
from lendflow.llm.fingerprints import simhash
from lendflow.llm.golay import KeySteps, nearest_codeword
from lendflow.session import shared_dir

MOST_BITS = 3
#: Width and lowest bit of the three segments.
SEGMENTS = ((22, 42), (21, 21), (21, 0))
#: Place of each segment's codeword number in the key.
SHIFTS = (24, 12, 0)
ONE_BIT = [KeySteps(width, 1) for width, _ in SEGMENTS]
TWO_BITS = [KeySteps(width, 2) for width, _ in SEGMENTS]
#: Fingerprints whose keys are made at once; bounds a worker's memory.
BLOCK = 4096


def _segments(prints: np.ndarray) -> list[np.ndarray]:
    return [
        (prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32)
        for width, low in SEGMENTS
    ]


def _keys(segments: list[np.ndarray], steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(key, position)``: each fingerprint's own key, and that key changed by each of its steps."""
    own = sum(
        nearest_codeword(segment).astype(np.int64) << shift
        for segment, shift in zip(segments, SHIFTS, strict=True)
    )
    changes = np.concatenate([np.zeros((len(own), 1), np.int64), *steps], axis=1)
    used = changes != 0
    used[:, 0] = True
    return (own[:, None] ^ changes)[used], np.nonzero(used)[0]


def _steps(segments: list[np.ndarray], makers: list[KeySteps]) -> list[np.ndarray]:
    return [make(part) << shift for make, part, shift in zip(makers, segments, SHIFTS, strict=True)]


def stored_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, position)``: the keys of all words within one bit of each fingerprint."""
    segments = _segments(prints)
    return _keys(segments, _steps(segments, ONE_BIT))


def lookup_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(key, position)``: the keys of all words within two bits of each fingerprint."""
    segments = _segments(prints)
    single = _steps(segments, ONE_BIT)
    spread = []
    for first, second in combinations(single, 2):
        both = (first != 0)[:, :, None] & (second != 0)[:, None, :]
        spread.append(((first[:, :, None] ^ second[:, None, :]) * both).reshape(len(prints), -1))
    return _keys(segments, _steps(segments, TWO_BITS) + spread)


def _with_keys(prints: DataFrame, make_keys) -> DataFrame:
    """One row ``key, print`` for every key of the column ``print``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), BLOCK):
                block = values[start : start + BLOCK]
                keys, positions = make_keys(block.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(block[positions])], ["key", "print"]
                )

    return prints.mapInArrow(run, "key long, print long")


def link_fingerprints(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct values of ``print`` that differ in ``max_bits`` or fewer."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    stored = _with_keys(prints, stored_keys).withColumnRenamed("print", "b")
    lookups = _with_keys(prints, lookup_keys).withColumnRenamed("print", "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (
        lookups.join(stored, (lookups.key == stored.key) & (F.col("a") < F.col("b")) & near)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = MOST_BITS,
) -> DataFrame:
    """Each row's id with its fingerprint and the least id that chains of links reach.

    Returns ``id, text_hash, fingerprint`` (16 hex digits), ``component_id`` and ``group_key``, which
    tells groups without any id apart, one row for each input row. NULL and blank texts have fingerprint zero and are linked like any other. Rows
    without an id take part; their group is named by its least id, or NULL if it has none.
    """
    shared_dir(docs.sparkSession)

    def fingerprints(texts: list[bytes]) -> list[list]:
        prints = np.array([simhash(value, shingle_words) for value in texts], np.uint64)
        return [prints.view(np.int64)]

    source = docs.select(
        F.col(id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")
    )
    rows = annotate(source, "text", "print long", fingerprints).drop("text").checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("least_id")).checkpoint()
    nodes = connected_components(link_fingerprints(prints.select("print"), max_bits))
    linked = prints.join(nodes.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least_id", F.coalesce("component", "print").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = linked.join(names, "component").select("print", "component", "component_id")
    return rows.join(named, "print").select(
        F.col("id").alias(id),
        "text_hash",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("component").alias("group_key"),
    )


def keep_one_per_group(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = MOST_BITS,
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the least id.

    Rows without an id stay only if their whole group has none; rows that share an id are told
    apart by their text, and of equal rows one stays.
    """
    own = F.struct(F.isnull("id").alias("no_id"), "id", "text_hash")
    rows = near_duplicate_groups(docs, id, text, shingle_words, max_bits).withColumnRenamed(id, "id")
    members = rows.groupBy("group_key", own.alias("own")).agg(F.count("*").alias("copies"))
    least = members.groupBy("group_key").agg(F.min("own").alias("least"))
    members = members.join(least, "group_key").select(
        "own.id", "own.text_hash", "copies", (F.col("own") == F.col("least")).alias("stays")
    )

    def matching(which: DataFrame, how: str) -> DataFrame:
        same = docs[id].eqNullSafe(which["id"]) & (F.xxhash64(docs[text]) == which["text_hash"])
        return docs.join(which, same, how)

    single = matching(members.where("not stays or copies > 1"), "left_anti")
    repeated = matching(members.where("stays and copies > 1"), "left_semi")
    return single.unionByName(repeated.dropDuplicates([id, text]))
