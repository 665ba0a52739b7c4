"""The corpus operators applied to the ``documents``, ``pages`` and ``benchmark`` tables.

Each function takes a session and the folder of tables and returns one row per document or page,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import (
    article_text,
    decontamination,
    lexical_search,
    license_scan,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_text,
    secret_scan,
    sentence_pieces,
    token_counts,
    url_filter,
    vector_codes,
)
from lendflow.llm.labelled_urls import labelled_urls
from lendflow.llm.license_signatures import STRENGTH
from lendflow.llm.url_filter import UrlRule
from lendflow.session import shared_dir

#: Sites and sections whose URLs are decided without the classifier.
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
#: Longest document, in tokens, that fits a training sequence.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans_text(spans: str, kinds: str = "true") -> str:
    """SQL for ``kind:start:end`` of the spans whose ``s.kind`` satisfies ``kinds``, by comma."""
    listed = f"filter({spans}, s -> {kinds})"
    return f"concat_ws(',', transform({listed}, s -> concat_ws(':', s.kind, s.start, s.end)))"


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates by three-word SimHash fingerprints at most three bits apart."""
    groups = near_duplicates.near_duplicate_groups(
        texts(spark, tables_dir), shingle_words=3, max_bits=3
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item, question, answer``: the items have no answers of their own, so each is one question."""
    return benchmark.select(
        F.col("item_id").alias("item"), F.col("text").alias("question"), F.lit(None).cast("string").alias("answer")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds, with score and overlaps."""
    items = benchmark_items(table(spark, tables_dir, "benchmark"))
    found = decontamination.find_benchmark_items(texts(spark, tables_dir), items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id",
        F.col("leak.item").alias("item_id"),
        "leak.score",
        "leak.question_overlap",
        "leak.answer_overlap",
        "leak.passage_start",
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_documents(texts(spark, tables_dir), model, check="decodes")
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "decodes")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and document measures with the verdict of the quality rules."""
    return quality_rules.apply_quality_rules(texts(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.scan_secrets(texts(spark, tables_dir))
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) as long) n_{}"
    base = spans_text("secrets", "s.kind in ('assign', 'access', 'hex')")
    return found.selectExpr(
        "doc_id",
        *(count.format(kind, kind) for kind in ("assign", "access", "hex")),
        f"sha2({base}, 256) base_sha256",
        f"{spans_text('secrets')} spans",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names, with the places of the plain phrases and a score.

    The score is that of the most trusted kind of detection, 0 without any.
    """
    found = license_scan.scan_licenses(texts(spark, tables_dir))
    phrases = "filter(licenses, l -> l.kind = 'phrase')"
    shown = "filter(licenses, l -> l.kind = 'phrase' OR NOT l.hidden)"
    labels = "array_join(array_sort(array_distinct(transform({}, l -> l.label))), ',')"
    strength = " ".join(f"WHEN '{kind}' THEN {value}D" for kind, value in STRENGTH.items())
    return found.selectExpr(
        "doc_id",
        "n_words",
        f"cast(size({phrases}) as long) n_base",
        f"array_min(transform({phrases}, l -> l.start)) first_word",
        f"array_max(transform({phrases}, l -> l.start)) last_word",
        f"{labels.format(phrases)} base_labels",
        f"{labels.format(shown)} labels",
        f"coalesce(array_max(transform(licenses, l -> CASE l.kind {strength} END)), 0D) score",
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL.

    The classifier is trained on a table of labelled URLs; the pages' own URLs take no part in it.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(labelled_urls(spark))
    return url_filter.judge_urls(pages, model, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = F.col("article_text")
    return article_text.extract_articles(pages).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = token_counts.count_tokens(texts(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    over = F.col("n_tokens") > CONTEXT_TOKENS
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(texts(spark, tables_dir))
    kinds = personal_data.BASE_KINDS
    count = "cast(size(filter(spans, s -> s.kind = '{}')) as long) n_{}"
    base = spans_text("spans", f"s.kind in {kinds}")
    return found.selectExpr(
        "doc_id",
        *(count.format(kind, kind) for kind in kinds),
        f"sha2({base}, 256) base_sha256",
        f"{spans_text('spans')} spans",
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that repeat anywhere are removed."""
    left = repeated_text.remove_repeated_text(texts(spark, tables_dir), window=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, of all documents."""
    items = table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("item"), "text")
    ranked = lexical_search.rank_documents(texts(spark, tables_dir), items, top=50)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def vector_codes_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error and that of all embeddings of its label."""
    shared_dir(spark)
    embeddings = table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress_vectors(embeddings)
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )
