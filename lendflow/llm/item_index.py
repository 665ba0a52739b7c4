"""A BM25 inverted index of short items, searched with block-max WAND."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

#: Everything in ASCII but letters and digits becomes a space.
PARTING = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: The usual BM25 constants: saturation of repeats, and how much an item's length counts.
K1, B = 1.2, 0.75
#: Postings under one block maximum.
BLOCK = 64
#: Words in a larger share of the items are too common to start a search from.
COMMON_SHARE = 0.05
END = math.inf
#: Sums of weights may differ by this much from their exact value.
ROUNDING = 1e-9


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words in UTF-8; ASCII punctuation and white space part them."""
    return (text or "").lower().encode("utf-8", "replace").translate(PARTING).split()


class Cursor:
    """A position in one word's postings: item numbers in ascending order, with their weights."""

    __slots__ = ("items", "weights", "maxima", "most", "at")

    def __init__(self, items: list[int], weights: list[float]):
        self.items, self.weights, self.at = items, weights, 0
        self.maxima = [max(weights[i : i + BLOCK]) for i in range(0, len(weights), BLOCK)]
        self.most = max(weights)

    def fresh(self) -> Cursor:
        other = object.__new__(Cursor)
        other.items, other.weights, other.maxima = self.items, self.weights, self.maxima
        other.most, other.at = self.most, 0
        return other

    @property
    def item(self) -> float:
        return self.items[self.at] if self.at < len(self.items) else END

    def seek(self, item: float) -> None:
        """Move to the first posting at or after ``item``, whole blocks at a time."""
        while self.block_end < item:
            self.at = (self.at // BLOCK + 1) * BLOCK
        while self.item < item:
            self.at += 1

    @property
    def block_end(self) -> float:
        """The last item of the current block."""
        if self.at >= len(self.items):
            return END
        return self.items[min((self.at // BLOCK + 1) * BLOCK, len(self.items)) - 1]


class ItemStatistics(NamedTuple):
    """What BM25 weighs words by: the number of items, their mean length, and the items of each word."""

    items: int
    mean: float
    spread: Mapping[bytes, int]

    @classmethod
    def of(cls, counts: Sequence[Counter]) -> ItemStatistics:
        mean = sum(c.total() for c in counts) / max(1, len(counts)) or 1
        return cls(len(counts), mean, Counter(word for c in counts for word in c))


class ItemIndex:
    """Items by word. Weights are scaled so that an item scores 1 against its own text.

    An index of some of the items takes the ``statistics`` of all, so that scores do not depend on grouping.
    """

    def __init__(self, texts: Sequence[Iterable[bytes]], threshold: float, statistics: ItemStatistics | None = None):
        self.threshold = threshold
        counts = [Counter(words) for words in texts]
        items, mean, spread = statistics or ItemStatistics.of(counts)
        postings: dict[bytes, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for number, own in enumerate(counts):
            length = K1 * (1 - B + B * own.total() / mean)
            raw = {
                word: math.log(1 + (items - spread[word] + 0.5) / (spread[word] + 0.5))
                * times * (K1 + 1) / (times + length)
                for word, times in own.items()
            }
            total = sum(raw.values())
            for word, weight in raw.items():
                postings[word][0].append(number)
                postings[word][1].append(weight / total)
        self.cursors = {word: Cursor(*posting) for word, posting in postings.items()}
        common = max(1, COMMON_SHARE * len(counts))
        #: The items of every word that is not common.
        self.telling = {w: c.items for w, c in self.cursors.items() if len(c.items) <= common}
        self.least_hits = self._least_hits(len(counts), threshold)
        self.fewest_hits = min(self.least_hits, default=0)

    def _least_hits(self, n_items: int, threshold: float) -> list[int]:
        """How many telling words each item needs at least to score ``threshold``.

        This grants an item all of its common words and its weightiest telling ones.
        """
        common = [0.0] * n_items
        telling: list[list[float]] = [[] for _ in range(n_items)]
        for word, cursor in self.cursors.items():
            for number, weight in zip(cursor.items, cursor.weights, strict=True):
                if word in self.telling:
                    telling[number].append(weight)
                else:
                    common[number] += weight
        least = []
        for score, weights in zip(common, telling, strict=True):
            reached = accumulate(sorted(weights, reverse=True), initial=score)
            least.append(sum(value < threshold - ROUNDING for value in reached))
        return least

    def may_reach(self, words: set[bytes]) -> bool:
        """Whether some item could score the threshold against a part of a text with these words.

        False rules out every passage of a document at once.
        """
        if not self.fewest_hits:
            return bool(self.least_hits)
        hits = Counter(chain.from_iterable(map(self.telling.__getitem__, words & self.telling.keys())))
        if max(hits.values(), default=0) < self.fewest_hits:
            return False
        return any(count >= self.least_hits[number] for number, count in hits.items())

    def search(self, words: set[bytes]) -> dict[int, float]:
        """All items that score the threshold or more against the words, with their scores."""
        threshold = self.threshold - ROUNDING
        lists = [self.cursors[word].fresh() for word in words if word in self.cursors]
        found: dict[int, float] = {}
        while lists:
            lists.sort(key=lambda cursor: cursor.item)
            bound, pivot = 0.0, None
            for position, cursor in enumerate(lists):
                bound += cursor.most
                if bound >= threshold:
                    pivot = position
                    break
            if pivot is None or lists[pivot].item == END:
                break
            item = lists[pivot].item
            while pivot + 1 < len(lists) and lists[pivot + 1].item == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            for cursor in ahead:
                cursor.seek(item)
            if sum(c.maxima[c.at // BLOCK] for c in ahead if c.item != END) < threshold:
                after = lists[pivot + 1].item if pivot + 1 < len(lists) else END
                target = min(after, *(c.block_end + 1 for c in ahead))
            else:
                score = sum(c.weights[c.at] for c in ahead if c.item == item)
                if score >= threshold:
                    found[int(item)] = score
                target = item + 1
            for cursor in ahead:
                cursor.seek(target)
        return found
