"""Token counts of documents without materialising their token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens (words with their leading space,
digits, punctuation) and never merges across them. So the pieces of each distinct pre-token are
counted once, joined to the pre-token frequencies of every document, and summed. The join is by
position within a batch: frequencies of all documents times all their words would be several
times the size of the texts, and shuffling them costs more than counting again in each task.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lendflow.llm.batches import annotate

#: How the byte-level pre-tokenizer parts a text.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Encodings are far larger than the pre-tokens they belong to; only these many exist at a time.
ENCODED_AT_ONCE = 4096


#: Bytes of text whose distinct pre-tokens are counted once.
COUNTED_TOGETHER = 8 << 20


class TokenCounter:
    """Counts the tokens of texts with a byte-level BPE tokenizer, given as its JSON file's text."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        steps = settings["pre_tokenizer"] or {}
        if steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError("only byte-level tokenizers without a normalizer can be counted by pre-token")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Special strings are cut out before pre-tokens are, so texts with them are encoded whole.
        self.special = [token["content"] for token in settings["added_tokens"]]

    def lengths(self, texts: list[str]) -> list[int]:
        found: list[int] = []
        for start in range(0, len(texts), ENCODED_AT_ONCE):
            part = texts[start : start + ENCODED_AT_ONCE]
            found += map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        numbers: dict[str, int] = {}
        order: list[int] = []
        bounds = [0]
        whole = [i for i, text in enumerate(texts) if any(token in text for token in self.special)]
        apart = set(whole)
        for i, text in enumerate(texts):
            if i not in apart:
                order += [numbers.setdefault(p, len(numbers)) for p in PRE_TOKEN.findall(text)]
            bounds.append(len(order))
        pieces = np.array([*self.lengths(list(numbers)), 0], np.int64)
        totals = np.concatenate([[0], np.cumsum(pieces[np.array(order, np.int64)])])
        counts = np.diff(totals[bounds])
        for i in whole:
            counts[i] = self.lengths([texts[i]])[0]
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, both long.

    NULL and empty texts have none. Special strings within a text count as the tokenizer treats
    them by default. Columns of these names in the input are replaced. No shuffle is needed.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    counters: list[TokenCounter] = []

    def compute(texts: list[bytes]) -> list[list]:
        if not counters:
            counters.append(TokenCounter(definition.value))
        counts = counters[0].count([value.decode("utf-8", "replace") for value in texts])
        return [[len(value) for value in texts], counts]

    return annotate(docs, text, "n_bytes long, n_tokens long", compute, segment_bytes=COUNTED_TOGETHER)
