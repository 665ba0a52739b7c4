"""Operators that judge each text on its own, against plain versions of the same rules.

Every text, credential and address here is made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from lendflow.llm import decontamination, quality_rules, secret_scan, sentence_pieces, token_counts
from lendflow.llm.item_index import ItemIndex
from lendflow.llm.piece_lattice import PieceCodec
from lendflow.llm.queries import contaminated_documents

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
PROSE = "The quick brown fox jumps over the lazy dog near the river bank today. "
ODD = [None, "", " ", "\n\n", "  a  b ", "é̀ नमस्ते 😀\x85x\x1cy", "a\x00b", "▁ x", "<|endoftext|> a", "x" * 5000]


def frame(spark, texts):
    """Rows with an id, a text, and a column named like a result."""
    rows = [(i, text, "kept as it was") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string")


def test_quality_measures_match_a_plain_count(spark):
    random.seed(1)
    words = ["a", "b", "é|", "c#", "\n", "d.\n", "\t", "e"]
    texts = [" ".join(random.choices(words, k=random.randint(0, 90))) for _ in range(200)] + ODD
    rows = quality_rules.apply_quality_rules(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars) == (len(own), sum(map(len, own)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_lines_fail_first_and_documents_by_what_they_lose(spark):
    clean = "\n".join(["A heading", *(f"Sentence {i} has its own words {i + 1} {i + 2}." for i in range(12))])
    menu = "Home | News | Sport | About\n"
    texts = [clean, menu + clean, menu * 3 + "\n".join(f"Link {i} | more {i}" for i in range(30))]
    rows = quality_rules.apply_quality_rules(frame(spark, texts)).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True, True, False]
    assert rows[0].clean_text == clean and rows[1].clean_text == clean


def test_secrets_match_plain_expressions(spark):
    random.seed(2)
    parts = ["token", "Secret", "api_key", "=", ": ", '"', "abc123", "deadbeef" * 3, "AKIA", "ABCD1234" * 2, "é", " "]
    texts = ["".join(random.choices(parts, k=random.randint(0, 25))) for _ in range(400)] + ODD
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    )
    plain = (
        ("assign", assign, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)
    )
    for row in secret_scan.scan_secrets(frame(spark, texts)).collect():
        expected = [
            (kind, m.start(), m.end())
            for kind, pattern, group, least in plain
            for m in pattern.finditer(row.text or "")
            if len(m[group]) >= least
        ]
        found = [tuple(span) for span in row.secrets if span.kind in ("assign", "access", "hex")]
        assert found == sorted(expected, key=lambda span: span[1])
        assert (row.redacted_text is None) == (not row.secrets)


def test_redaction_leaves_the_rest(spark):
    text = 'before token = "abcdef123" after'
    row = secret_scan.scan_secrets(frame(spark, [text])).first()
    assert row.redacted_text == 'before <assign>" after'


def test_index_search_equals_a_full_scan():
    random.seed(3)
    words = [f"w{i}".encode() for i in range(60)]
    items = [random.choices(words, k=random.randint(1, 12)) for _ in range(300)]
    index = ItemIndex(items, 0.4)
    for _ in range(200):
        query = set(random.sample(words, 20))
        scores: dict[int, float] = {}
        for word in query & index.cursors.keys():
            for number, weight in zip(index.cursors[word].items, index.cursors[word].weights, strict=True):
                scores[number] = scores.get(number, 0.0) + weight
        expected = {number for number, score in scores.items() if score >= 0.4 - 1e-9}
        assert index.search(query).keys() == expected
        assert not expected or index.may_reach(query)


def test_only_documents_with_question_and_answer_leak(spark):
    question = "which planet of the solar system has the largest number of known moons"
    answer = "saturn with its rings holds more than any other planet"
    items = spark.createDataFrame([(7, question, answer), (8, None, None)], "item long, question string, answer string")
    noise = " ".join(f"word{i}" for i in range(400))
    texts = [f"{noise} {question.upper()}? {answer}. {noise}", f"{noise} {question}", noise, *ODD]
    rows = decontamination.find_benchmark_items(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [[leak.item for leak in row.leaks] for row in rows] == [[7]] + [[]] * (len(texts) - 1)
    none = decontamination.find_benchmark_items(frame(spark, texts), items.limit(0))
    assert none.count() == len(texts)


def test_items_with_a_changed_word_leak(spark, tmp_path):
    words = [f"term{i}" for i in range(40)]
    item = f"{' '.join(words[:25])}. {' '.join(words[25:])}."
    texts = [item, item.replace("term32", "other"), item.replace("term12", "other"), " ".join(words[:25])]
    frame(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, item), (2, "an item that no document holds")], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(0, 1), (1, 1), (2, 1)]


def test_short_answers_may_have_a_changed_word(spark):
    question = "which planet of the solar system has the largest number of known moons"
    items = spark.createDataFrame([(7, question, "saturn with its rings and moons")], "item long, question string, answer string")
    texts = [f"{question}? saturn with its bright and moons", f"{question}? jupiter"]
    rows = decontamination.find_benchmark_items(frame(spark, texts), items).orderBy("doc_id").collect()
    assert [len(row.leaks) for row in rows] == [1, 0]


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(frame(spark, [PROSE * 9, "it's 12½ ²x \n\n  y \t", *ODD]), path).collect():
        text = row.text or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False))
        assert row.n_bytes == len(text.encode())


@needs_tokenizers
def test_pieces_equal_the_library_at_any_chunk_size_and_decode(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    with open(path, "rb") as file:
        library = PieceCodec(file.read()).model
    docs = frame(spark, [PROSE * 20, PROSE.replace(" ", "") * 9, PROSE * 20, "的是不了" * 60, *ODD])
    for size in (70, 1 << 15):
        encoded = sentence_pieces.encode_documents(docs, path, chunk_chars=size)
        rows = sentence_pieces.decode_documents(encoded, path).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert row.piece_ids == library.encode(row.text or "")
            assert row.decoded_text == (row.text or "").replace("▁", " ")


def test_items_are_found_alike_in_one_group_and_in_many(spark):
    random.seed(12)
    words = [f"w{i}" for i in range(80)]
    items = [(i, " ".join(random.choices(words, k=random.randint(4, 20))), None) for i in range(60)]
    texts = [" ".join([*random.choices(words, k=60), question, *random.choices(words, k=40)]) for _, question, _ in items]
    texts += [" ".join(question.split()[:-2] + ["other"]) for _, question, _ in items] + [None, ""]
    table = spark.createDataFrame(items, "item long, question string, answer string")
    found = []
    for size in (1 << 20, 1000):
        limits = decontamination.MatchLimits(index_bytes=size, score=0.6)
        rows = decontamination.find_benchmark_items(frame(spark, texts), table, limits=limits).collect()
        found.append({row.doc_id: {leak.item: (round(leak.score, 9), leak.passage_start) for leak in row.leaks} for row in rows})
    assert found[0] == found[1]
    assert all(i in found[0][i] for i in range(60))


def test_encoded_texts_keep_columns_with_clashing_names(spark):
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [("short one", "a", 1), ("a long text " * 20, "b", 2), (None, "c", 3), ("a long text " * 20, "b", 2)]
    docs = spark.createDataFrame(rows, "text string, text_key string, chunk_no int")
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    found = sentence_pieces.encode_documents(docs, path, chunk_chars=50, check="decodes").collect()
    assert sorted((row.text or "", row.text_key, row.chunk_no) for row in found) == sorted((t or "", *r) for t, *r in rows)
    assert all(row.decodes for row in found)


def test_notices_are_boilerplate_in_every_language():
    notices = [
        "© 2020 Example. All rights reserved.",
        "Bitte lesen Sie unsere Datenschutzerklärung.",
        "En savoir plus : conditions d’utilisation.",
        "Todos los derechos reservados.",
    ]
    for notice in notices:
        text = f"A sentence that stays.\n{notice}\nAnother one that stays."
        clean, removed, _ = quality_rules.clean_lines(text.encode())
        assert (clean, removed) == ("A sentence that stays.\nAnother one that stays.", 1)
        long = notice[:-1] + " and" * quality_rules.BOILERPLATE_WORDS + " so on."
        assert quality_rules.clean_lines(long.encode())[1] == 0
