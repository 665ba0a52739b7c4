"""SentencePiece encoding and decoding of whole documents of any length.

Ordinary documents are encoded where they stand. Giant ones are cut into chunks that spread over
the cluster: every chunk yields a max-plus transfer matrix between the pieces over its two
boundaries, the small matrices of a document are combined into its best path, and each chunk is
then encoded on its own between the boundaries that the path fixes. The ids are the same as if
the library had encoded the whole text at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from lendflow.llm.batches import SEGMENT_BYTES, bound_batches, segments
from lendflow.llm.piece_lattice import MARK, PieceCodec, best_path

CHUNK_CHARS = 1 << 15
#: Characters around a chunk that its boundary pieces may reach; pieces are shorter.
CONTEXT = 64

_CHUNK = [("text_key", pa.string()), ("chunk_no", pa.int32())]
MATRICES = pa.schema([*_CHUNK, ("entries", pa.int32()), ("weights", pa.list_(pa.float64()))])
PATHS = pa.schema([*_CHUNK, ("entry", pa.int32()), ("exit", pa.int32())])
IDS = pa.schema([*_CHUNK, ("ids", pa.list_(pa.int32()))])


#: The codec of this Python worker, by the digest of its model; workers outlive their tasks.
_BUILT: dict[str, PieceCodec] = {}


class SharedCodec:
    """A codec that every Python worker builds once from the broadcast model file."""

    def __init__(self, spark: SparkSession, model_path: str):
        with open(model_path, "rb") as file:
            model = file.read()
        self.digest = hashlib.sha256(model).hexdigest()
        self.model = spark.sparkContext.broadcast(model)

    def get(self) -> PieceCodec:
        if self.digest not in _BUILT:
            codec = PieceCodec(self.model.value)
            if codec.longest > CONTEXT:
                raise ValueError(f"a piece has {codec.longest} characters, more than the {CONTEXT} around a chunk")
            _BUILT.clear()
            _BUILT[self.digest] = codec
        return _BUILT[self.digest]


def encode_documents(
    docs: DataFrame, model_path: str, text: str = "text", chunk_chars: int = CHUNK_CHARS, check: str | None = None
) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text without begin or end marks.

    NULL and empty texts have no ids. With ``check``, a column of that name tells whether the ids decode
    to the text again. Input columns of these names are replaced. Texts longer than ``chunk_chars`` take the
    chunked way; repeated ones are encoded once.
    """
    bound_batches(docs)
    docs = docs.drop("piece_ids", *([check] if check else []))
    codec = SharedCodec(docs.sparkSession, model_path)
    giant = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    short = _encode_rows(docs.where(~giant), text, codec, check)
    ids = _encode_chunks(_chunks(docs.where(giant), text, chunk_chars), codec).alias("found")
    same = F.sha2(F.col(f"own.`{text}`"), 256) == F.col("found.text_key")
    long = docs.where(giant).alias("own").join(ids, same, "left").select("own.*", "found.piece_ids")
    return short.unionByName(_check_rows(long, text, codec, check) if check else long)


def _encode_rows(docs: DataFrame, text: str, codec: SharedCodec, check: str | None) -> DataFrame:
    schema = StructType([*docs.schema.fields]).add("piece_ids", ArrayType(IntegerType()))
    if check:
        schema = schema.add(check, "boolean")
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch, position, SEGMENT_BYTES):
                texts = [value or "" for value in part.column(position).to_pylist()]
                offsets, ids = codec.get().encode(texts)
                found = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))]
                if check:
                    found.append(_decodes(codec, found[0], texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *found], names=schema.names)

    return docs.mapInArrow(run, schema)


def _decodes(codec: SharedCodec, ids: pa.ListArray, texts: list[str]) -> pa.Array:
    decoded = codec.get().decode([own or [] for own in ids.to_pylist()])
    return pa.array([own == text for own, text in zip(decoded, texts, strict=True)], pa.bool_())


def _check_rows(encoded: DataFrame, text: str, codec: SharedCodec, check: str) -> DataFrame:
    schema = StructType([*encoded.schema.fields]).add(check, "boolean")
    position = encoded.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in segments(batch, position, SEGMENT_BYTES):
                same = _decodes(codec, part.column(part.num_columns - 1), part.column(position).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, same], names=schema.names)

    return encoded.mapInArrow(run, schema)


def _chunks(docs: DataFrame, text: str, size: int) -> DataFrame:
    """Chunks of the marked text with what surrounds them: ``begin`` and ``end`` bound the chunk."""
    marked = F.concat(F.lit(MARK), F.translate(text, " ", MARK))
    parts = F.regexp_extract_all(marked, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    rows = docs.select(F.sha2(text, 256).alias("text_key"), parts.alias("parts"))
    return rows.selectExpr(
        "text_key",
        f"""posexplode(transform(parts, (part, i) -> struct(
            if(i > 0, right(parts[i - 1], {CONTEXT}), '') AS before,
            part AS chunk,
            coalesce(left(get(parts, i + 1), {CONTEXT}), '') AS after))) AS (chunk_no, piece)""",
    ).selectExpr(
        "text_key",
        "chunk_no",
        "concat(piece.before, piece.chunk, piece.after) AS text",
        "length(piece.before) AS begin",
        "length(piece.before) + length(piece.chunk) AS end",
    )


def _encode_chunks(chunks: DataFrame, codec: SharedCodec) -> DataFrame:
    """``text_key, piece_ids`` of every chunked text."""

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                matrix = codec.get().transfer(row["text"], row["begin"], row["end"])
                found.append((row["text_key"], row["chunk_no"], len(matrix), matrix.ravel().tolist()))
            yield _batch(found, MATRICES)

    def boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                parts = sorted(row["parts"], key=lambda part: part["chunk_no"])
                states = best_path([np.reshape(p["weights"], (p["entries"], -1)) for p in parts])
                found += [
                    (row["text_key"], part["chunk_no"], states[i], states[i + 1])
                    for i, part in enumerate(parts)
                ]
            yield _batch(found, PATHS)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                text, own = row["text"], codec.get()
                begin = row["begin"] + own.places_over(text, row["begin"])[row["entry"]][1]
                end = row["end"] + own.places_over(text, row["end"])[row["exit"]][1]
                found.append((row["text_key"], row["chunk_no"], own.encode_inside(text[begin:end])))
            yield _batch(found, IDS)

    matrices = chunks.mapInArrow(transfers, from_arrow_schema(MATRICES))
    paths = (
        matrices.dropDuplicates(["text_key", "chunk_no"])
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("chunk_no", "entries", "weights")).alias("parts"))
        .mapInArrow(boundaries, from_arrow_schema(PATHS))
    )
    return (
        chunks.join(paths, ["text_key", "chunk_no"])
        .mapInArrow(encoded, from_arrow_schema(IDS))
        .dropDuplicates(["text_key", "chunk_no"])
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "ids"))).alias("parts"))
        .select("text_key", F.flatten("parts.ids").alias("piece_ids"))
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    arrays = [pa.array(list(c), field.type) for c, field in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def decode_documents(docs: DataFrame, model_path: str, ids: str = "piece_ids") -> DataFrame:
    """``docs`` with ``decoded_text``, the text that the ids spell; NULL ids give an empty text.

    An input column named ``decoded_text`` is replaced.
    """
    bound_batches(docs)
    docs = docs.drop("decoded_text")
    codec = SharedCodec(docs.sparkSession, model_path)
    schema = StructType([*docs.schema.fields]).add("decoded_text", "string")
    position = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = codec.get().decode([value or [] for value in batch.column(position).to_pylist()])
            decoded = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.names)

    return docs.mapInArrow(run, schema)
