"""Lexical search, license scans and vector codes against plain versions of the same rules.

Every text, license notice and vector here is made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendflow.llm import lexical_search
from lendflow.llm.lexical_search import rank_documents
from lendflow.llm.license_scan import PIECE_WORDS, scan_licenses
from lendflow.llm.license_signatures import PHRASES, SIGNATURES
from lendflow.llm.vector_codes import compress_vectors

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def ranked_plainly(docs, items, top):
    counts = [(key, Counter(words_of(text))) for key, text in docs]
    documents = sum(1 for _, own in counts if own)
    total = sum(own.total() for _, own in counts)
    holders = Counter(word for _, own in counts for word in own)
    weight = {w: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for w, n in holders.items()}
    for item, text in items:
        found = []
        for key, own in counts:
            factor = 50 + 50 * own.total() * documents // max(1, total)
            gains = (weight[w] * (10**9 * own[w] // (1000 * own[w] + 20 * factor)) for w in set(words_of(text)) & own.keys())
            found.append((-sum(gains), key))
        listed = sorted(pair for pair in found if pair[0] < 0 and pair[1] is not None)[:top]
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(listed, 1))


@pytest.mark.parametrize("index_bytes", [lexical_search.INDEX_BYTES, 60])
def test_ranking_matches_a_plain_one_with_ties_and_copies(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", index_bytes)
    random.seed(3)
    stock = ["the", "The", "of", "É", "é", "x1", "rare", "tea-cup", "a_b", "zz\x00y"]
    texts = [" ".join(random.choices(stock, k=random.randint(0, 12))) for _ in range(150)]
    docs = [*enumerate([*texts, None, "", " .,", "rare " * 4000, *["the tea"] * 60]), (None, "rare x1 tea")]
    items = [(1, "the rare tea"), (2, "É of"), (3, None), (4, ""), (5, "absent words"), (1, "the the x1"), (None, "cup")]
    rows = [(key, text, "kept out") for key, text in docs]
    found = rank_documents(
        spark.createDataFrame(rows, "doc_id long, text string, score string"),
        spark.createDataFrame(items, "item int, text string"),
        top=7,
    )
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(ranked_plainly(docs, items, 7))


def test_ranking_of_empty_tables_is_empty(spark):
    docs = spark.createDataFrame([(1, "tea")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tea")], "item int, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_license_phrases_are_found_at_every_place(spark):
    random.seed(1)
    parts = ["Mit", "LICENSE", "license", "apache", "General Public", "gpl 3", "Version 2.0", "GNU", "é", "\n", "released under the"]
    texts = [" ".join(random.choices(parts, k=random.randint(0, 300))) for _ in range(150)]
    texts += [None, "", " -- ", "mit license, " * 2000, "a" * 50_000, "mitlicense MIT-license", *["x " * (PIECE_WORDS - k) + "mit license" for k in (0, 1, 2)]]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in scan_licenses(docs).collect():
        words = words_of(texts[row.doc_id])
        assert row.n_words == len(words)
        expected = [
            (i, label)
            for label, phrase in PHRASES
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        assert [(d.start, d.label) for d in row.licenses if d.kind == "phrase"] == sorted(expected)
        assert [d.start for d in row.licenses] == sorted(d.start for d in row.licenses)


def test_better_signatures_hide_what_they_contain(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0", "apache"},
        "Released under the GNU Lesser General Public License v2.1": {"lgpl", "lgpl-2.1"},
        "SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it": {"mit"},
        "a driving licence and a permit": set(),
        "available under GPL-3.0 or the Mozilla Public License 2.0": {"gpl", "gpl-3", "mpl-2.0"},
    }
    rows = scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {row.text: {d.label for d in row.licenses if not d.hidden} for row in rows} == texts


def test_every_match_holds_the_literals_of_its_signature():
    for signature in SIGNATURES:
        needed = re.sub(r"\(\?:[^()]*\)\?", "", signature.pattern)
        assert signature.hint in needed and signature.keyword in needed, signature


def coded_plainly(vectors, parts, entries, rounds):
    numbers = np.array([[math.floor(1024 * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = [((numbers[:, p, None] - books[p]) ** 2).sum(-1) for p in range(parts)]
        codes = [d.argmin(1) for d in distances]
        for p in range(0 if last else parts):
            for entry in range(len(books[p])):
                if (codes[p] == entry).any():
                    books[p, entry] = numbers[codes[p] == entry, p].sum(0) // (codes[p] == entry).sum()
    errors = sum(d.min(1) for d in distances)
    return [(bytes(map(int, own)), int(error)) for own, error in zip(zip(*codes, strict=True), errors, strict=True)], books


@pytest.mark.parametrize("entries", [4, 256])
def test_codes_match_plain_rounds(spark, entries):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (120, 8)).astype(np.float32).tolist()
    vectors[50:80] = [vectors[3]] * 30
    odd = [None, [None] + [0.5] * 7, [math.nan] * 8, [math.inf] + [0.0] * 7]
    rows = [(i, v, "kept", "lost") for i, v in enumerate(vectors)] + [(1000 + i, v, "kept", "lost") for i, v in enumerate(odd)]
    docs = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<float>, label string, code string")
    coded, books = compress_vectors(docs, entries=entries)
    expected, plain_books = coded_plainly(vectors, 4, entries, 4)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    found = [(bytes(row.code), row.error) for row in coded.orderBy("vec_id").collect()]
    assert found == expected and (books.entries == plain_books).all()


def test_vectors_that_cannot_be_coded_are_named(spark):
    schema = "vec_id long, embedding array<double>"
    assert compress_vectors(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    for vectors in ([[0.1] * 8, [0.1] * 4], [[0.1] * 6], [[1e30] * 8]):
        with pytest.raises(ValueError):
            compress_vectors(spark.createDataFrame(list(enumerate(vectors)), schema))
