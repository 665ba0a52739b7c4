"""Secret scans: credentials found by regular expressions behind a trigram index.

For each rule the trigrams that any match must hold are derived from its expression. A batch of
texts is indexed by those trigrams, each rule's postings are intersected, and only the
candidates are searched with the expression itself. Rules without mandatory trigrams, such as
long hexadecimal strings, search every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lendflow.llm.batches import annotate
from lendflow.llm.trigram_queries import candidates, trigram_query, trigrams_in

#: Bytes of text that are indexed together; bounds a worker's memory.
SEGMENT_BYTES = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """An expression for one kind of secret; ``group`` must have ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    either_case: bool = False

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.either_case else 0))


#: In the order in which secrets that start together are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        either_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)


class Scanner:
    """The rules with their trigram queries, ready to scan batches of texts."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        self.rules = [(rule, rule.compiled()) for rule in rules]
        self.queries = [trigram_query(pattern) for _, pattern in self.rules]
        self.trigrams = sorted(set().union(*map(trigrams_in, self.queries)))
        #: For every three-byte code: 0, or 1 + the position of its trigram.
        self.numbers = np.zeros(1 << 24, np.uint16)
        for number, trigram in enumerate(self.trigrams, 1):
            self.numbers[int.from_bytes(trigram, "big")] = number

    def index(self, texts: list[bytes]) -> dict[bytes, set[int]]:
        """Postings: the positions of the texts that hold each of the rules' trigrams."""
        joined = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", np.uint8).astype(np.int32)
        codes = (joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]
        numbers = self.numbers[codes]
        places = np.flatnonzero(numbers)
        ends = np.cumsum([len(text) + 2 for text in texts])
        owners = np.searchsorted(ends, places, side="right")
        held = np.unique(owners * (len(self.trigrams) + 1) + numbers[places])
        postings: dict[bytes, set[int]] = defaultdict(set)
        for owner, number in zip(*map(np.ndarray.tolist, np.divmod(held, len(self.trigrams) + 1)), strict=True):
            postings[self.trigrams[number - 1]].add(owner)
        return postings

    def scan(self, texts: list[bytes]) -> list[list[dict]]:
        """The secrets of each text by start, then in the order of the rules."""
        postings = self.index(texts)
        everything = set(range(len(texts)))
        decoded: dict[int, str] = {}
        found: dict[int, list[dict]] = defaultdict(list)
        for (rule, pattern), query in zip(self.rules, self.queries, strict=True):
            for position in sorted(candidates(query, lambda t: postings.get(t, set()), everything)):
                if position not in decoded:
                    decoded[position] = texts[position].decode("utf-8", "replace")
                for match in pattern.finditer(decoded[position]):
                    if len(match[rule.group]) >= rule.least:
                        span = {"kind": rule.kind, "start": match.start(), "end": match.end()}
                        found[position].append(span)
        return [sorted(found.get(i, []), key=lambda span: span["start"]) for i in range(len(texts))]


def redact(text: str, secrets: list[dict]) -> str:
    """The text with every secret replaced by its kind in angle brackets; overlaps are one."""
    parts, at = [], 0
    for secret in secrets:
        if secret["start"] >= at:
            parts += [text[at : secret["start"]], f"<{secret['kind']}>"]
        at = max(at, secret["end"])
    return "".join([*parts, text[at:]])


def scan_secrets(
    docs: DataFrame, text: str = "text", rules: tuple[SecretRule, ...] = RULES
) -> DataFrame:
    """``docs`` with ``secrets``, the spans found, and ``redacted_text``, NULL if there are none.

    A span has a kind, a start and an end in characters, the end exclusive. NULL and empty texts
    have no secrets. No row is dropped, and no shuffle is needed.
    """
    scanners: list[Scanner] = []

    def compute(texts: list[bytes]) -> list[list]:
        if not scanners:
            scanners.append(Scanner(rules))
        secrets = scanners[0].scan(texts)
        redacted = [
            redact(value.decode("utf-8", "replace"), own) if own else None
            for value, own in zip(texts, secrets, strict=True)
        ]
        return [secrets, redacted]

    spans = "secrets array<struct<kind:string, start:long, end:long>>"
    return annotate(docs, text, f"{spans}, redacted_text string", compute, segment_bytes=SEGMENT_BYTES)
