"""Cleans the ``documents`` table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)``, works on every row
that the stage before it kept, and has its result written as Parquet before the next one reads
it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import queries
from lendflow.llm.decontamination import find_benchmark_items
from lendflow.llm.near_duplicates import keep_one_per_group
from lendflow.llm.quality_rules import apply_quality_rules
from lendflow.llm.secret_scan import scan_secrets
from lendflow.llm.sentence_pieces import encode_documents
from lendflow.session import materialize
from lendflow.sources.fs import remove_tree


def with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its text, and the length that goes with it, taken from the column ``text``."""
    return docs.withColumns({"text": F.col(text), "n_chars": F.length(text).cast("long")})


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    judged = apply_quality_rules(docs).where("kept")
    return with_text(judged, "clean_text").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = queries.benchmark_items(queries.table(spark, tables_dir, "benchmark"))
    return find_benchmark_items(docs, items).where(F.size("leaks") == 0).select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by the name of their kind."""
    found = scan_secrets(docs).withColumn("safe_text", F.coalesce("redacted_text", "text"))
    return with_text(found, "safe_text").select(docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = encode_documents(docs, model, check="decodes")
    return encoded.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decodes")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secrets),
    ("piece encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result is returned unwritten.

    What a stage has written is removed once the next one is done with it. The last stage reads its
    input when its result is used, so that folder stays.
    """
    docs, folder = queries.table(spark, tables_dir, "documents"), None
    for name, stage in STAGES[:-1]:
        docs, written = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if folder:
            remove_tree(spark, folder)
        folder = written
    return STAGES[-1][1](spark, docs, tables_dir)
