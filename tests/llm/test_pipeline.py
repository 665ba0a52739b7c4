"""The whole pipeline on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "Which river crosses the old town before it meets the northern sea near the harbour of the guild"


def article(topic: str) -> str:
    pick = random.Random(topic)
    parts = ("ba", "ko", "mi", "ter", "la", "no", "ru", "sen", "vi")
    words = [a + b + c for a in parts for b in parts for c in parts]
    return "\n".join(f"The {' '.join(pick.choices(words, k=14))} and {pick.choice(words)}." for _ in range(25))


def run(spark, folder, docs, items):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_each_stage_takes_effect(spark, tmp_path):
    # The password is made up.
    secret = article("garden") + "\npassword: hunter2hunter2"
    texts = {
        1: article("castle"), 2: article("castle"), 3: "too short", 4: None, 5: "", 6: secret,
        7: article("market") + f"\n{ITEM}.", 8: "\n".join(article(f"bridge{i}") for i in range(40)),
    }
    docs = [(key, text, "en", None, None) for key, text in texts.items()]
    rows = {row.doc_id: row for row in run(spark, tmp_path, [*docs, docs[0]], [(1, ITEM), (None, None)])}
    assert sorted(rows) == [1, 6, 8]
    assert all(row.decodes and row.n_pieces == len(row.piece_ids) > 100 for row in rows.values())


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
