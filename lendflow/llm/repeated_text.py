"""Removal of every long byte string that occurs more than once in a corpus, to the exact byte.

Rolling-hash triggers parse the texts: the trigger of a window is the place of the least hash of
``core`` bytes inside it, so equal windows have equal triggers at the same place. Neighbouring
windows mostly share one, and make up a phrase. Phrases, not windows, are compared across the
corpus: a phrase whose core occurs once cannot repeat, and one that occurs again as a whole
repeats in all of its windows. Only phrases with a repeated core in different surroundings are
parsed again, with a longer core, until phrases are single windows.

Work and traffic follow the number of phrases, about one in 130 bytes of new text, and hot phrases
are counted before they are shuffled. Texts are keyed by their MD5 hash, so copies share results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import bound_batches
from lendflow.llm.window_hashes import WindowHasher, mix, triggers
from lendflow.sources.fs import remove_tree
from lendflow.session import materialize, shared_dir

WINDOW = 400
#: Core lengths of the parses, as shares of the window; the last parse compares single windows.
CORE_SHARES = (0.32, 0.95, 1.0)
#: Windows that are hashed at once; longer texts are read in overlapping parts.
SEGMENT = 1 << 20

PHRASES = "text_key string, base long, start long, windows int, core_hash long, phrase_hash long"


def segments(texts: list[bytes], window: int) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Joined texts, or parts of them, with ``(text, offset in it, length)`` of each.

    Parts of one text overlap, so that every window lies in exactly one of them.
    """
    parts: list[bytes] = []
    places: list[tuple[int, int, int]] = []
    size = 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - window + 1, SEGMENT):
            part = text[offset : offset + SEGMENT + window - 1]
            if size + len(part) > 2 * SEGMENT:
                yield b"".join(parts), places
                parts, places, size = [], [], 0
            parts.append(part)
            places.append((number, offset, len(part)))
            size += len(part)
    if parts:
        yield b"".join(parts), places


def phrases(hasher: WindowHasher, data: bytes, places, window: int, core: int) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, core hash, phrase hash)`` of the phrases in a segment.

    A phrase is a run of windows with the same trigger. Its hash covers all bytes of its windows
    and where the trigger stands in them.
    """
    hasher.load(data)
    numbers, offsets, lengths = np.array(places, np.int64).T
    ends = np.cumsum(lengths)
    anchors = triggers(hasher, window, core)
    starts = np.arange(len(anchors))
    owners = np.searchsorted(ends, starts, side="right")
    inside = starts + window <= ends[owners]
    starts, owners, anchors = starts[inside], owners[inside], anchors[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    begin, anchor, owner = starts[first], anchors[first], owners[first]
    cores = hasher.hashes(anchor, anchor + core)
    whole = hasher.hashes(begin, begin + counts - 1 + window)
    whole = mix(whole + (anchor - begin).astype(np.uint64))
    own_start = begin - (ends - lengths)[owner] + offsets[owner]
    return numbers[owner], own_start, counts, cores.view(np.int64), whole.view(np.int64)


@cache
def shared_hasher(capacity: int) -> WindowHasher:
    """One hasher for all tasks of a Python worker; its tables take a moment to fill."""
    return WindowHasher(capacity)


def parse(texts: DataFrame, window: int, core: int) -> DataFrame:
    """The phrases (columns ``PHRASES``) of ``text_key, base, text``; starts count from the base."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = shared_hasher(3 * SEGMENT + window)
        for batch in batches:
            keys, bases = batch.column("text_key"), batch.column("base").to_numpy()
            contents = batch.column("text").to_pylist()
            for data, places in segments(contents, window):
                numbers, *columns = phrases(hasher, data, places, window, core)
                columns[1] = columns[1].astype(np.int32)
                arrays = [keys.take(pa.array(numbers)), pa.array(bases[numbers]), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = [field.split()[0] for field in PHRASES.split(", ")]
    return texts.select("text_key", "base", "text").mapInArrow(run, PHRASES)


def cut_out(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The bytes of phrases ``text_key, base, start, windows``, once each, as texts of their own."""
    places = wanted.groupBy("text_key", "base").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    pieces = (
        texts.dropDuplicates(["text_key", "base"])
        .join(places, ["text_key", "base"])
        .select("text_key", "base", "text", F.explode("places").alias("place"))
    )
    piece = f"substring(text, cast(place.start + 1 AS int), place.windows + {window - 1})"
    return pieces.selectExpr("text_key", "base + place.start AS base", f"{piece} AS text")


def repeated_phrases(texts: DataFrame, window: int, folders: list[str]) -> DataFrame:
    """``text_key, start, windows``: runs of windows that occur more than once in the corpus.

    The folders that it reads are added to ``folders``. Repeated cores are written before they are joined, so
    that Spark knows how many there are, and can split the rows of a very common one.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        back, folder = materialize(df, name)
        folders.append(folder)
        return back

    found = []
    for share in CORE_SHARES:
        core = round(share * window)
        parsed = parse(texts, window, core)
        cores = written(parsed.groupBy("core_hash").count().where("count > 1").select("core_hash"), "cores")
        known = parsed.join(cores, "core_hash", "left_semi")
        if core == window:  # every phrase is a window, and its core is all of it
            found.append(known.selectExpr("text_key", "base + start AS start", "windows"))
            break
        known = written(known, "phrases")
        example = F.min(F.struct("text_key", "base", "start", "windows")).alias("example")
        wholes = known.groupBy("core_hash", "phrase_hash").agg(F.count("*").alias("copies"), example)
        variants = wholes.groupBy("core_hash").agg(F.count("*").alias("variants"))
        wholes = written(wholes.join(variants, "core_hash"), "wholes")
        again = wholes.where("copies > 1").select("core_hash", "phrase_hash")
        same = known.join(again, ["core_hash", "phrase_hash"], "left_semi")
        found.append(same.selectExpr("text_key", "base + start AS start", "windows"))
        examples = wholes.where("variants > 1").select("example.*")
        texts = written(cut_out(texts, examples, window), "pieces")
    return reduce(DataFrame.unionByName, found)


def removed_runs(places: list[dict], window: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes under the given runs of windows."""
    runs: list[list[int]] = []
    for start, windows in sorted((place["start"], place["windows"]) for place in places):
        end = start + windows - 1 + window
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs]


def remove_repeated_text(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Every row's id with what is left of its text once repeated strings are removed.

    A byte goes if a string of ``window`` bytes that covers it starts anywhere else too, in the
    same text or in another row; overlapping occurrences count, and strings never span two texts.
    Returns ``id, n_bytes, n_removed, n_spans`` (maximal removed runs), ``removed``, the runs as
    ``array<struct<start, end>>`` in bytes, and ``kept_sha256`` of the remaining bytes. NULL and
    texts shorter than the window lose nothing.
    """
    shared_dir(docs.sparkSession)
    bound_batches(docs)
    rows = docs.select(
        F.col(id).alias("id"),
        F.md5(F.coalesce(text, F.lit(""))).alias("text_key"),
        F.lit(0).cast("long").alias("base"),
        F.coalesce(text, F.lit("")).cast("binary").alias("text"),
    )
    folders: list[str] = []
    try:
        repeated = repeated_phrases(rows.where(F.length("text") >= window), window, folders)
        # Copies of a text find the same places; a set keeps them from piling up.
        places = repeated.groupBy("text_key").agg(F.collect_set(F.struct("start", "windows")).alias("places"))
        places, _ = materialize(places, "repeated-places")
    finally:
        for folder in folders:
            remove_tree(docs.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content, own in zip(
                batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True
            ):
                runs = removed_runs(own or [], window)
                digest, at = hashlib.sha256(), 0
                for start, end in runs:
                    digest.update(content[at:start])
                    at = end
                digest.update(content[at:])
                removed = [{"start": start, "end": end} for start, end in runs]
                size = sum(end - start for start, end in runs)
                found.append((len(content), size, len(runs), removed, digest.hexdigest()))
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            arrays = [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], names=["id", *names])

    names = ["n_bytes", "n_removed", "n_spans", "removed", "kept_sha256"]
    places_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.int64(), places_type, pa.string()]
    kind = docs.schema[id].dataType.simpleString()
    result = (
        f"id {kind}, n_bytes long, n_removed long, n_spans long, "
        "removed array<struct<start:long, end:long>>, kept_sha256 string"
    )
    joined = rows.join(places, "text_key", "left").select("id", "text", "places")
    return joined.mapInArrow(run, result).withColumnRenamed("id", id)
