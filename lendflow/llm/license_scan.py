"""License scans: ordered signatures behind a keyword filter, overlaps resolved by rank and extent.

A text is reduced to its words and cut into pieces of equal word count. Only pieces with a hint of
a license are searched, each together with its neighbours, and only with the signatures whose
keyword they hold. So the work grows with the length of a text, however many licenses it names. A
detection inside another one of higher rank, or inside a longer one of its own rank, is marked as hidden.

Everything runs as DataFrame and SQL expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.expressions import let
from lendflow.llm.license_signatures import SIGNATURES, STRENGTH, Signature

#: Everything in ASCII but letters and digits parts words.
PARTING = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a piece; no signature matches more.
PIECE_WORDS = 48


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _signature_rows(signatures: tuple[Signature, ...]) -> str:
    """SQL for the signatures as an array of structs; a match starts and ends with whole words."""
    order = list(STRENGTH)
    rows = (
        f"named_struct('rank', {order.index(s.kind)}, 'kind', {_quoted(s.kind)}, 'label', {_quoted(s.label)}, "
        f"'hint', {_quoted(s.hint)}, 'keyword', {_quoted(s.keyword)}, "
        f"'pattern', {_quoted(f'(?i)(?<![^ ])(?:{s.pattern})(?= )')})"
        for s in signatures
    )
    return f"array({', '.join(rows)})"


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


#: SQL for the matches of signature ``s`` in the piece ``p``. The texts around the matches tell how many
#: words stand before each.
_MATCHES = let(
    "around",
    "named_struct('gaps', split(p.words, s.pattern, -1), 'values', regexp_extract_all(p.words, s.pattern, 0))",
    f"""transform(
        transform(around.values, (value, i) -> named_struct('value', value, 'before', concat(
            array_join(slice(around.gaps, 1, i + 1), ''), array_join(slice(around.values, 1, i), '')))),
        m -> named_struct(
            'start', p.first + {_spaces("m.before")},
            'end', p.first + {_spaces("m.before")} + {_spaces("m.value")} + 1,
            'rank', s.rank, 'kind', s.kind, 'label', s.label))""",
)

#: SQL for whether detection ``a`` lies inside another one, ``b``, that counts for more.
_INSIDE = """b.start <= a.start AND a.end <= b.end
    AND (b.rank < a.rank OR b.rank = a.rank AND b.end - b.start > a.end - a.start)"""


def _detections(signatures: tuple[Signature, ...]) -> str:
    """SQL for the detections that start in the middle of the piece ``p``."""
    fitting = f"""filter({_signature_rows(signatures)},
        s -> contains(p.lower, s.hint) AND contains(p.lower, s.keyword))"""
    return let(
        "found",
        f"array_sort(flatten(transform({fitting}, s -> {_MATCHES})))",
        f"""transform(
            filter(found, a -> a.start >= p.middle AND a.start < p.middle + {PIECE_WORDS}),
            a -> named_struct('label', a.label, 'kind', a.kind, 'start', a.start, 'end', a.end,
                              'hidden', exists(found, b -> {_INSIDE})))""",
    )


def scan_licenses(docs: DataFrame, text: str = "text", signatures: tuple[Signature, ...] = SIGNATURES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``, the detections in every text by start.

    A detection has a label, the kind of its signature, its first word and the word after its last,
    counted from 0, and ``hidden``, which is true if a better detection contains it. Case does not
    matter. NULL and empty texts have no words and no licenses. No row is dropped, columns of these
    names are replaced, and no shuffle is needed.
    """
    if text.lower() in ("n_words", "licenses"):
        raise ValueError(f"a result may not be named like the text column {text!r}")
    hint = f"(?i){'|'.join(sorted({s.hint for s in signatures}))}"
    words = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), PARTING, " "))
    pieces = f"""if(licenses RLIKE '{hint}',
        regexp_extract_all(concat(licenses, ' '), '(?:[^ ]++ ){{1,{PIECE_WORDS}}}+', 0), array())"""
    cut = docs.withColumn("licenses", words).withColumns(
        {"n_words": F.expr(f"if(licenses = '', 0L, 1L + {_spaces('licenses')})"), "licenses": F.expr(pieces)}
    )
    # Each piece with the one before it, which may hold a longer detection, and the one after it.
    placed = f"""filter(transform(licenses, (own, i) -> named_struct(
            'first', greatest(i - 1, 0) * {PIECE_WORDS}L, 'middle', i * {PIECE_WORDS}L,
            'ahead', concat(own, coalesce(get(licenses, i + 1), '')),
            'words', concat(if(i = 0, '', get(licenses, i - 1)), own, coalesce(get(licenses, i + 1), '')))),
        p -> p.ahead RLIKE '{hint}')"""
    lowered = f"""transform({placed}, p -> named_struct(
        'first', p.first, 'middle', p.middle, 'words', p.words, 'lower', lower(p.words)))"""
    return cut.withColumn("licenses", F.expr(f"flatten(transform({lowered}, p -> {_detections(signatures)}))"))
