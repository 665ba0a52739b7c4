"""Ranked lexical search of a set of items over all documents, by classes of equal bags.

A score depends only on how often a document holds the items' words and on its length factor. So
each document is reduced to its bag, the counts of those words, and documents with equal bag and
factor form a class, found by hash and verified by the bag itself. Each class is scored once against
all items. The best classes are expanded to their members in ascending order of id.

Weights and scores are integers, so equal documents tie exactly and results do not depend on the order
of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lendflow.llm.batches import bound_batches, utf8_values
from lendflow.llm.item_index import PARTING
from lendflow.session import materialize, shared_dir
from lendflow.sources.fs import remove_tree

#: Text of the items searched together, in bytes; more items take further passes over the documents.
INDEX_BYTES = 4 << 20
#: Word matches expanded at once while scoring; bounds a worker's memory.
MATCHES = 1 << 21
#: A word and its count in a bag.
BAG = np.dtype([("word", "<u4"), ("times", "<u4")])


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(PARTING).lower().split()


def word_weight(documents: int, holders: int) -> int:
    """A word's weight by the number of documents with words, and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


class Postings:
    """The items of every word, as flat arrays."""

    def __init__(self, items: list[list[int]], n_words: int):
        words = np.array([word for own in items for word in own], np.int64)
        owners = np.repeat(np.arange(len(items)), [len(own) for own in items])
        self.owners = owners[np.argsort(words, kind="stable")]
        self.sizes = np.bincount(words, minlength=n_words)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n_items = len(items)

    def scores(self, rows: np.ndarray, words: np.ndarray, gains: np.ndarray, n_rows: int) -> np.ndarray:
        """``gains`` of words in rows, added up for each row and item."""
        sizes = self.sizes[words]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[words] - ends + sizes, sizes)
        found = np.zeros(n_rows * self.n_items, np.int64)
        np.add.at(found, np.repeat(rows * self.n_items, sizes) + self.owners[places], np.repeat(gains, sizes))
        return found.reshape(n_rows, self.n_items)


class Leaders:
    """The best classes of every item so far: by score, then by their least member."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.items, self.scores, self.least = (np.empty(0, np.int64) for _ in range(3))
        self.members = np.empty(0, object)
        #: Score and least member that a class must beat.
        self.low = np.zeros(n_items, np.int64)
        self.last = np.full(n_items, np.iinfo(np.int64).min)

    def add(self, scores: np.ndarray, members: np.ndarray) -> None:
        least = np.array([ids[0] for ids in members], np.int64)
        better = (scores > self.low) | ((scores == self.low) & (least[:, None] < self.last))
        rows, items = np.nonzero(better)
        items = np.concatenate([self.items, items])
        found = np.concatenate([self.scores, scores[better]])
        least = np.concatenate([self.least, least[rows]])
        owners = np.concatenate([self.members, members[rows]])
        order = np.lexsort((least, -found, items))
        place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        order, place = order[place < self.top], place[place < self.top]
        self.items, self.scores, self.least, self.members = items[order], found[order], least[order], owners[order]
        full = place == self.top - 1
        self.low[self.items[full]] = self.scores[full]
        self.last[self.items[full]] = self.least[full]


def _bags(docs: DataFrame, id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, n_terms, bag`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def bag(words: list[bytes]) -> bytes:
        numbers = shared.value
        held = sorted((numbers[word], times) for word, times in Counter(words).items() if word in numbers)
        return np.array(held, BAG).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for value in utf8_values(batch.column(1)):
                words = terms(value)
                sizes.append(len(words))
                bags.append(bag(words))
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_terms", "bag"])

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(run, "id long, n_terms long, bag binary")


def _holders(bags: DataFrame, n_words: int) -> np.ndarray:
    """How many documents hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_words, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column(0).to_pylist()), BAG)["word"]
            totals += np.bincount(held, minlength=n_words)
        words = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(totals[words])], names=["word", "documents"])

    counted = bags.select("bag").mapInArrow(run, "word long, documents long").groupBy("word").agg(F.sum("documents"))
    totals = np.zeros(n_words, np.int64)
    for word, documents in counted.collect():
        totals[word] = documents
    return totals


def _best_classes(classes: DataFrame, items: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """``item, score, members``: the best classes of every item within each task."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        postings, leaders = Postings(items, len(weights)), Leaders(len(items), top)
        for batch in filter(len, batches):
            bags = batch.column(0).to_pylist()
            members = np.empty(len(bags), object)
            members[:] = batch.column(2).to_pylist()
            factors = batch.column(1).to_numpy()
            sizes = np.array([len(bag) // BAG.itemsize for bag in bags])
            held = np.frombuffer(b"".join(bags), BAG)
            words, times = held["word"].astype(np.int64), held["times"].astype(np.int64)
            gains = weights[words] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(factors, sizes)))
            ends = np.cumsum(sizes)
            work = np.cumsum(np.add.reduceat(postings.sizes[words], ends - sizes) + len(items))
            start = 0
            while start < len(bags):
                # At least one class, and as many as fit the bound.
                done = work[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(work, done + MATCHES, side="right")))
                part = slice(ends[start] - sizes[start], ends[stop - 1])
                rows = np.repeat(np.arange(stop - start), sizes[start:stop])
                leaders.add(postings.scores(rows, words[part], gains[part], stop - start), members[start:stop])
                start = stop
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(leaders.items),
                pa.array(leaders.scores),
                pa.array(leaders.least),
                pa.array(leaders.members.tolist(), pa.list_(pa.int64())),
            ],
            names=["item", "score", "least", "members"],
        )

    return classes.select("bag", "factor", "members").mapInArrow(
        run, "item long, score long, least long, members array<long>"
    )


def rank_documents(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", top: int = 50
) -> DataFrame:
    """``item, rank, id, score``: the ``top`` documents for every row of ``items`` (``item, text``).

    ``id`` is an integer column. A document gains from each distinct word it shares with an item, more
    for rare words, repeated words and short documents. Only scores above 0 are listed, and equal ones
    by ascending id. NULL and blank texts match nothing, and neither do items without words. Rows of
    ``docs`` without an id count in the statistics but cannot be listed; rows that share an id, or items that do,
    are ranked each on their own. Other columns take no part.

    The items are a stated query set: they are searched in groups of about ``INDEX_BYTES`` of text.
    """
    bound_batches(docs)
    shared_dir(docs.sparkSession)
    items = items.select("item", "text").where(F.octet_length("text") > 0)
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // INDEX_BYTES + 1
    own_group = F.pmod(F.xxhash64("text", "item"), F.lit(groups))
    found = [
        _rank(docs, items.where(own_group == group), id, text, top) for group in range(groups)
    ]
    ranked = found[0]
    for other in found[1:]:
        ranked = ranked.unionByName(other)
    return ranked


def _rank(docs: DataFrame, items: DataFrame, id: str, text: str, top: int) -> DataFrame:
    """The ranking of one group of items, written to the shared folder."""
    rows = sorted(map(tuple, items.collect()), key=repr)
    words = [sorted(set(terms((value or "").encode("utf-8", "replace")))) for _, value in rows]
    vocabulary = {word: number for number, word in enumerate(sorted(set().union(*words)))}
    numbers = [[vocabulary[word] for word in own] for own in words]
    spark = docs.sparkSession
    bags, folder = materialize(_bags(docs, id, text, vocabulary), "document-bags")
    try:
        best = _best_documents(_best_classes(_classes(bags, top), numbers, _weights(bags, len(vocabulary)), top), top)
        schema = StructType([StructField("number", LongType()), StructField("name", items.schema["item"].dataType)])
        names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(rows)], schema)
        named = best.join(F.broadcast(names), best.item == names.number)
        return named.select(F.col("name").alias("item"), "rank", F.col("id").alias(id), "score").checkpoint()
    finally:
        remove_tree(spark, folder)


def _weights(bags: DataFrame, n_words: int) -> np.ndarray:
    documents = bags.where("n_terms > 0").count()
    return np.array([word_weight(documents, int(own)) for own in _holders(bags, n_words)], np.int64)


def _classes(bags: DataFrame, top: int) -> DataFrame:
    """``bag, factor, members`` for every different bag and length factor, members by ascending id."""
    documents, total = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    factor = F.expr(f"50 + (50 * n_terms * {documents}L) div {max(1, total or 0)}L").alias("factor")
    held = bags.where("id IS NOT NULL AND octet_length(bag) > 0").select("id", factor, "bag", F.xxhash64("bag").alias("hash"))
    same = ["hash", "factor", "bag"]
    # No item lists more than its top documents, so none needs more members of a class.
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    first = held.withColumn("place", place).where(F.col("place") <= top)
    return first.groupBy(*same).agg(F.sort_array(F.collect_list("id")).alias("members"))


def _best_documents(best: DataFrame, top: int) -> DataFrame:
    """``item, rank, id, score`` from the best classes of all tasks."""
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "least")
    by_document = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(by_class))
        .where(F.col("rank") <= top)
        .select("item", "score", F.explode("members").alias("id"))
        .withColumn("rank", F.row_number().over(by_document))
        .where(F.col("rank") <= top)
    )
