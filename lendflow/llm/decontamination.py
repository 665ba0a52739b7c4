"""Benchmark decontamination: find documents that hold the items of a test set.

The items form a BM25 inverted index. Every passage of every document queries it with
block-max WAND for all items above a score threshold, and a hit counts only if the passage
holds the item's question and its answer, by their word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import annotate, unused_names
from lendflow.llm.item_index import ROUNDING, ItemIndex, ItemStatistics, words_of
from lendflow.session import shared_dir


@dataclass(frozen=True)
class MatchLimits:
    """When a passage counts as holding an item."""

    #: Least share of an item's BM25 weight that a passage's words must cover.
    score: float = 0.7
    #: Words of a shingle at most, and the least share of an item's shingles that a passage must hold.
    shingle_words: int = 5
    overlap: float = 0.8
    #: Least words in a passage. Passages overlap by half and span twice the longest item.
    passage_words: int = 128
    #: Text of the items indexed at once, in bytes; more items are matched in several passes.
    index_bytes: int = 64 << 20


def shingles(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    """Runs of ``length`` words; the whole sequence if it is shorter, nothing if it is empty."""
    if len(words) <= length:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(length)), strict=False))


class Matcher:
    """Finds indexed items in texts. ``items`` are ``(id, question, answer)``."""

    def __init__(self, items: list[tuple], limits: MatchLimits, statistics: ItemStatistics, longest: int):
        split = [(key, words_of(question), words_of(answer)) for key, question, answer in items]
        self.items = [item for item in split if item[1] or item[2]]
        self.limits = limits
        self.index = ItemIndex([q + a for _, q, a in self.items], limits.score, statistics)
        self.stride = max(limits.passage_words // 2, longest)

    def shingle_length(self, n_words: int, least: int) -> int:
        """The longest shingles of which enough stay when one of so many words is changed.

        Where they would be shorter than ``least``, no change is allowed for.
        """
        lost = 1 - self.limits.overlap
        length = min(self.limits.shingle_words, int((n_words + 1) * lost / (1 + lost) + ROUNDING))
        return length if length >= least else min(n_words, self.limits.shingle_words)

    def share(self, words: list[bytes], passage: list[bytes], least: int) -> float:
        """The share of the words' shingles that the passage holds; 1 for no words."""
        length = self.shingle_length(len(words), least)
        own = shingles(words, length)
        return len(own & shingles(passage, length)) / len(own) if own else 1.0

    def find(self, text: str) -> list[dict]:
        """The items that some passage of the text holds, each with its best-scoring passage."""
        words = words_of(text)
        if not self.index.may_reach(set(words)):
            return []
        best: dict[int, dict] = {}
        for start in range(0, max(1, len(words) - self.stride), self.stride):
            passage = words[start : start + 2 * self.stride]
            held = set(passage)
            for number, score in (self.index.search(held) if self.index.may_reach(held) else {}).items():
                key, question, answer = self.items[number]
                # Single words are enough for a short answer, as its question must be there too.
                shares = self.share(question, passage, 2), self.share(answer, passage, 1 if question else 2)
                if min(shares) < self.limits.overlap or score <= best.get(number, {"score": 0})["score"]:
                    continue
                best[number] = {
                    "item": key,
                    "score": score,
                    "question_overlap": shares[0],
                    "answer_overlap": shares[1],
                    "passage_start": start,
                }
        return [best[number] for number in sorted(best)]


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, text: str = "text", limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """``docs`` with the column ``leaks``: the benchmark items that each document holds.

    ``items`` has the columns ``item, question, answer``; either text may be NULL, and items
    without a word are ignored. Each element of ``leaks`` names the item, its score, the shares
    of question and answer found, and the word where the passage starts. NULL and empty
    documents hold nothing. No row is dropped, and no shuffle is needed.

    The items are a stated query set: they are indexed in groups of about ``limits.index_bytes`` of
    text, and each group's index goes to every task. All groups weigh words by the statistics of all items.
    """
    shared_dir(docs.sparkSession)
    kind = items.schema["item"].dataType.simpleString()
    size = F.coalesce(F.sum(F.length(F.concat_ws(" ", "question", "answer")) * 4), F.lit(0))
    groups = items.agg(size).first()[0] // limits.index_bytes + 1
    group = F.pmod(F.xxhash64("question", "answer"), F.lit(groups))
    words = _item_words(items.select(group.alias("group"), "question", "answer"))
    words = words.checkpoint() if groups > 1 else words
    parts = unused_names(docs, *(f"leaks_{number}" for number in range(groups)))
    found = docs
    for number, part in enumerate(parts):
        rows = items.select("item", "question", "answer").where(group == number).collect()
        found = _match(found, text, kind, sorted(map(tuple, rows), key=repr), limits, _statistics(words, number), part)
    return found.drop("leaks").withColumn("leaks", F.concat(*parts)).drop(*parts)


def _item_words(items: DataFrame) -> DataFrame:
    """``group, word, items, length, longest`` summed over the items; the word is NULL for the items themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group, *texts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = [word for text in texts for word in words_of(text)]
                if words:
                    rows.append((group, None, 1, len(words)))
                    rows += [(group, word, 1, 0) for word in set(words)]
            names = ("group", "word", "items", "length")
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], _ITEM_WORDS)

    found = items.mapInArrow(run, "group long, word binary, items long, length long")
    sums = F.sum("items").alias("items"), F.sum("length").alias("length"), F.max("length").alias("longest")
    return found.groupBy("group", "word").agg(*sums)


_ITEM_WORDS = pa.schema([("group", pa.int64()), ("word", pa.binary()), ("items", pa.int64()), ("length", pa.int64())])


def _statistics(words: DataFrame, group: int) -> tuple[ItemStatistics, int]:
    """The statistics of all items, for the words of one group, and the length of the longest item."""
    items, length, longest = (
        words.where("word IS NULL").agg(F.sum("items"), F.sum("length"), F.max("longest")).first()
    )
    own = words.where((F.col("group") == group) & F.col("word").isNotNull()).select("word")
    spread = words.join(own, "word").groupBy("word").agg(F.sum("items")).collect()
    statistics = ItemStatistics(items or 0, (length or 0) / (items or 1) or 1, {bytes(w): n for w, n in spread})
    return statistics, longest or 0


def _match(
    docs: DataFrame,
    text: str,
    kind: str,
    rows: list[tuple],
    limits: MatchLimits,
    statistics: tuple[ItemStatistics, int],
    name: str,
) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((rows, limits, *statistics))
    matchers: list[Matcher] = []

    def compute(texts: list[bytes]) -> list[list]:
        if not matchers:
            matchers.append(Matcher(*shared.value))
        return [[matchers[0].find(value.decode("utf-8", "replace")) for value in texts]]

    fields = (
        f"item:{kind}, score:double, question_overlap:double, answer_overlap:double, passage_start:int"
    )
    return annotate(docs, text, f"{name} array<struct<{fields}>>", compute)
