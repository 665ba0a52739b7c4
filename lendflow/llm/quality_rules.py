"""Line-first quality rules: drop bad lines, then reject documents that lost too much text.

Every line of a document is judged on its own: lines without a finished sentence, navigation
and table lines, boilerplate (licence and cookie notices), shouting and symbol noise fail. The
failing lines are removed, and a document is rejected if too large a share of its words went
with them, if it has too few words, or if most of its words stand in repeated passages.

A word is a run of characters other than ASCII white space. NULL texts count as empty; they
have no words and are rejected. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendflow.llm.batches import annotate

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Every byte that does not begin a UTF-8 character.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
CLOSING = tuple(".!?:;…\"')]»”’。！？")
#: Phrases of licence, privacy, cookie and newsletter notices: English, German, French, Spanish.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "accept cookies",
    "accept all cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "alle rechte vorbehalten",
    "lizenziert unter",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "cookies akzeptieren",
    "cookies zustimmen",
    "javascript aktivieren",
    "newsletter abonnieren",
    "tous droits réservés",
    "publié sous licence",
    "conditions d'utilisation",
    "conditions générales d'utilisation",
    "politique de confidentialité",
    "accepter les cookies",
    "accepter tous les cookies",
    "activer javascript",
    "abonnez-vous à notre newsletter",
    "todos los derechos reservados",
    "publicado bajo licencia",
    "condiciones de uso",
    "términos de servicio",
    "política de privacidad",
    "aceptar las cookies",
    "aceptar todas las cookies",
    "habilitar javascript",
    "suscríbete a nuestro boletín",
)
#: A boilerplate phrase condemns short lines only; long ones mention it in passing.
BOILERPLATE_WORDS = 30
SYMBOL_ENDINGS = tuple("#*$%&|<>")
SYMBOL_ENDING = re.compile(r"[#*$%&|<>](?: |$)")
SENTENCE_END = re.compile(r"[.!?] ")

RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, n_removed_words long, clean_text string, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class QualityLimits:
    """What a document must satisfy to be kept."""

    min_words: int = 50
    #: Largest share of words, in percent, within three-word passages that occur twice or more.
    max_repeat_percent: int = 50
    #: Largest share of words, in percent, that may be lost with failing lines.
    max_removed_percent: int = 50


def line_fails(line: str, n_words: int) -> bool:
    """Whether a line with ``n_words`` words is navigation, boilerplate, shouting or noise."""
    if 5 * line.count("|") >= n_words:
        return True
    if n_words <= BOILERPLATE_WORDS:
        lowered = line.lower().replace("’", "'")
        if any(phrase in lowered for phrase in BOILERPLATE):
            return True
    if n_words >= 4 and line.isupper():
        return True
    if not SYMBOL_ENDING.search(line):
        return False
    words = line.split(" ")
    return 3 * sum(word.endswith(SYMBOL_ENDINGS) for word in words) > len(words)


def clean_lines(text: bytes) -> tuple[str, int, int]:
    """The text without failing lines, how many lines were removed, and their words.

    A line that neither ends nor holds a finished sentence passes only as a heading: directly
    above a line of sentences that passes. Blank lines stay; a text with no failing line comes
    back unchanged.
    """
    kept: list[str] = []
    removed = removed_words = 0
    heading_passes = False
    decoded = text.decode("utf-8", "replace")
    for line, raw in zip(reversed(decoded.split("\n")), reversed(text.split(b"\n")), strict=True):
        n_words = len(raw.split())
        if not n_words:
            kept.append(line)
            continue
        sentences = line.rstrip().endswith(CLOSING) or SENTENCE_END.search(line) is not None
        if line_fails(line, n_words) or not (sentences or heading_passes):
            removed += 1
            removed_words += n_words
            heading_passes = False
        else:
            kept.append(line)
            heading_passes = sentences
    return (decoded if not removed else "\n".join(reversed(kept))), removed, removed_words


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word passage that occurs twice or more in ``words``."""
    passages = list(zip(words, words[1:], words[2:], strict=False))
    seen: set[tuple[bytes, bytes, bytes]] = set(passages)
    if len(seen) == len(passages):
        return 0
    seen.clear()
    twice = {p for p in passages if p in seen or seen.add(p)}
    count = end = 0
    for start, passage in enumerate(passages):
        if passage in twice:
            count += start + 3 - max(start, end)
            end = start + 3
    return count


def duplicate_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = text.split(b"\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge(text: bytes, limits: QualityLimits) -> tuple:
    """The values of ``RESULTS`` for one text."""
    words = text.split()
    n_words = len(words)
    repeats = repeated_words(words)
    clean, removed_lines, removed_words = clean_lines(text)
    base_failed = n_words < limits.min_words or 100 * repeats > limits.max_repeat_percent * n_words
    return (
        n_words,
        len(text.translate(None, SPACES + CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        duplicate_lines(text),
        repeats,
        removed_lines,
        removed_words,
        clean,
        base_failed,
        not base_failed and 100 * removed_words <= limits.max_removed_percent * n_words,
    )


def apply_quality_rules(
    docs: DataFrame, text: str = "text", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """``docs`` with line and document measures, the cleaned text and the verdict ``kept``.

    No row is dropped; filter on ``kept`` and take ``clean_text`` to apply the decisions. One
    pass over the texts without a shuffle.
    """

    def compute(texts: list[bytes]) -> list[list]:
        judged = [judge(value, limits) for value in texts]
        return [list(column) for column in zip(*judged, strict=True)] or [[]] * 10

    return annotate(docs, text, RESULTS, compute)
