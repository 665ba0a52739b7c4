"""SentencePiece BPE encoding of texts, and of parts of texts through max-plus transfer matrices.

A sequence of pieces is the model's encoding exactly if every two neighbours encode, on their
own, to themselves: a merge across a boundary would already happen between the two. So encoding
is a best-path problem over the pieces that occur in a text, where a step between neighbours
that stay apart weighs 0 and any other -inf. A chunk's effect on it is a small matrix: from the
piece that covers the character before the chunk to the piece that covers its last character.
"""

from __future__ import annotations

import re

import numpy as np
from sentencepiece import SentencePieceProcessor

MARK = "▁"
#: A character without a piece of its own keeps what follows it apart from the dummy prefix.
GUARD = "\n"
UNIT = re.compile(r" +[^ ]*")
IMPOSSIBLE = -np.inf
#: Pairs of pieces whose comparison is remembered; bounds a worker's memory.
REMEMBERED = 1 << 16

#: A piece's place: its start and end relative to a chunk's boundary.
Place = tuple[int, int]
START: Place = (0, 0)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The max-plus product: best weights over two stretches in a row. It is associative."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


class PieceCodec:
    """Encodes and decodes with one SentencePiece BPE model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any(MARK in piece.lstrip(MARK) for piece in pieces) or len(self.model.encode(GUARD)) != 2:
            raise ValueError("the model must keep words apart, and spell line breaks as bytes")
        plain = (not self.model.is_control(i) and not self.model.is_byte(i) for i in range(len(pieces)))
        self.pieces = {piece for piece, own in zip(pieces, plain, strict=True) if own}
        self.longest = max(map(len, self.pieces))
        self.apart: dict[tuple[str, str], bool] = {}

    @staticmethod
    def units(text: str) -> list[str]:
        """Spaces with the word after them: no piece reaches into the next unit.

        Each comes without its first space, which the model puts before any text.
        """
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [unit[1:] for unit in UNIT.findall(f" {text}")]
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, ids)`` of all texts; each distinct unit is encoded once."""
        numbers: dict[str, int] = {}
        order, counts = [], [0]
        for text in texts:
            order += [numbers.setdefault(unit, len(numbers)) for unit in self.units(text)]
            counts.append(len(order))
        found = self.model.encode(list(numbers), num_threads=1)
        if "" in numbers:  # a lone space at the end of a text
            found[numbers[""]] = [self.model.piece_to_id(MARK)]
        return gather(found, order, counts)

    def encode_inside(self, text: str) -> list[int]:
        """The ids of a stretch between two piece boundaries, without the dummy prefix."""
        return self.model.encode(GUARD + text)[2:]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the two pieces, side by side, encode to themselves."""
        pair = (left, right)
        if pair not in self.apart:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            whole = self.encode_inside(left + right)
            self.apart[pair] = whole == self.encode_inside(left) + self.encode_inside(right) and all(
                len(piece) == 1 or len(self.encode_inside(piece)) == 1 for piece in pair
            )
        return self.apart[pair]

    def places_over(self, text: str, at: int) -> list[Place]:
        """Pieces that cover the character before ``at``, relative to ``at``; START at the start."""
        if at == 0:
            return [START]
        return [
            (start - at, end - at)
            for start in range(max(0, at - self.longest), at)
            for end in range(at, min(len(text), start + self.longest) + 1)
            if end - start == 1 or text[start:end] in self.pieces
        ]

    def transfer(self, text: str, begin: int, end: int) -> np.ndarray:
        """Weights from each piece over ``begin`` to each piece over ``end``.

        ``text`` holds the chunk from ``begin`` to ``end`` and enough around it for the pieces
        that reach in or out. At a word's start all paths meet, so only the stretches before the
        first and after the last such place are searched.
        """
        entries, exits = self.places_over(text, begin), self.places_over(text, end)
        starts = [m.end() - 1 for m in re.finditer(f"[^{MARK}]{MARK}", text[begin:end])]
        # Entries may reach past the first word starts only if they hold none.
        if starts and starts[0] < starts[-1]:
            first, last = begin + starts[0], begin + starts[-1]
            into = self._search(text, begin, entries, first, [p for p in self.places_over(text, first) if p[1] == 0])
            out = self._search(text, last, [START], end, exits)
            return combine(into.max(axis=1, keepdims=True), out)
        return self._search(text, begin, entries, end, exits)

    def _search(
        self, text: str, begin: int, entries: list[Place], end: int, exits: list[Place]
    ) -> np.ndarray:
        """Best weights from every entry to every exit over all pieces in between."""
        reached: dict[int, dict[int, np.ndarray]] = {}
        for number, (start, stop) in enumerate(entries):
            weights = np.full(len(entries), IMPOSSIBLE)
            weights[number] = 0.0
            reached.setdefault(begin + stop, {})[begin + start] = weights
        for at in range(begin, end):
            before = reached.get(at)
            if not before:
                continue
            for stop in range(at + 1, min(len(text), at + self.longest) + 1):
                piece = text[at:stop]
                if stop > at + 1 and piece not in self.pieces:
                    continue
                ways = [w for s, w in before.items() if s == at or self.stay_apart(text[s:at], piece)]
                if ways:
                    reached.setdefault(stop, {})[at] = np.max(ways, axis=0)
        nothing = np.full(len(entries), IMPOSSIBLE)
        columns = [reached.get(end + stop, {}).get(end + start, nothing) for start, stop in exits]
        return np.stack(columns, axis=1)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.model.decode(ids, num_threads=1) if ids else []


def gather(found: list[list[int]], order: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Lay the lists ``found`` out in the given order; ``counts`` are the texts' bounds in it."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    picked = np.asarray(order, np.int64)
    lengths = sizes[picked]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(ends[-1]) + np.repeat(starts[picked] - ends[:-1], lengths)
    return ends[np.asarray(counts)].astype(np.int32), flat[places]


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """The state at every boundary on the best path through all chunks, the last included."""
    forward = [np.zeros((1, 1))]
    for matrix in matrices:
        forward.append(combine(forward[-1], matrix))
    state = int(np.argmax(forward[-1][0]))
    states = [state]
    for weights, matrix in zip(reversed(forward[:-1]), reversed(matrices), strict=True):
        state = int(np.argmax(weights[0] + matrix[:, state]))
        states.append(state)
    return states[::-1]
