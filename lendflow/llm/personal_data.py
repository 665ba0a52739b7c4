"""Personal data in texts: checked patterns, and identifiers found by the company they keep.

E-mail and IP addresses, payment cards and phone numbers are found by expressions and checked
(Luhn sums, digit counts). These seeds teach lexical patterns: the two words before them, the label
that starts their line, a one-word label such as "Tel:", and the words on both sides. A graph of patterns and the values seen
with them is scored in rounds, patterns by how many of their values are known, values by their best
pattern. Patterns that end with high confidence reveal other identifiers, such as account numbers of
no known format. A one-word label must be seen with known values in several surroundings; otherwise
"number:" in "mobile number:" would reveal page numbers. Other single words tell too little.

Everything runs as DataFrame and SQL expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.expressions import let, totals_before
from lendflow.session import shared_dir

#: Expressions that take the leftmost, longest match without trying any start or length twice.
#: An address may also start where the one before it ended (\\G).
EXPRESSIONS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "identifier": r"(?<![0-9A-Za-z@._+-])[A-Z]{0,4}[0-9](?:-?[0-9A-Za-z]){5,29}+(?![0-9A-Za-z@])",
}
#: In the order in which spans that start together are listed.
KINDS = tuple(EXPRESSIONS)
BASE_KINDS = KINDS[:-1]

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_DIGITS = "regexp_replace(hit.value, '[^0-9]', '')"
_LUHN = f"""aggregate(
    transform(filter(split(reverse({_DIGITS}), ''), d -> d <> ''),
              (d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(int(d) > 4, 9, 0))),
    0, (total, d) -> total + d) % 10 = 0"""
#: What a match must satisfy; failing ones are dropped.
CHECKS = {
    "email": "true",
    "ip": rf"hit.value RLIKE r'^(?:{_OCTET}\.){{3}}{_OCTET}$'",
    "card": f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
    "identifier": f"length({_DIGITS}) >= 5",
}

#: Characters before and after a match that may hold its context.
CONTEXT_CHARS = 60
ROUNDS = 3
#: A pattern reveals identifiers if it stands with this many known values or more, a one-word label
#: also in as many surroundings, and if they are at least this share of all values with it.
LEAST_KNOWN = 3
CONFIDENCE = 0.5


def _located(kind: str) -> str:
    """SQL for the checked matches of one kind, from the columns ``gaps`` and ``values`` of it.

    ``gaps`` are the stretches of text around the matches; sums of lengths give the places.
    """
    count = f"size({kind}_values)"
    gaps = f"""zip_with(slice({kind}_gaps, 1, {count}), slice({kind}_gaps, 2, {count}), (gap, next) ->
        named_struct('size', length(gap), 'before', right(gap, {CONTEXT_CHARS}),
                     'after', left(next, {CONTEXT_CHARS})))"""
    pairs = f"""zip_with({gaps}, {kind}_values, (gap, value) -> named_struct(
        'size', gap.size, 'before', gap.before, 'after', gap.after, 'value', value))"""
    hits = f"""zip_with(pairs, {totals_before("transform(pairs, p -> CAST(p.size + length(p.value) AS bigint))")},
        (pair, at) -> named_struct(
            'start', at + pair.size, 'rank', {KINDS.index(kind)}, 'end', at + pair.size + length(pair.value),
            'kind', '{kind}', 'value', pair.value, 'before', pair.before, 'after', pair.after))"""
    return f"filter({let('pairs', pairs, hits)}, hit -> {CHECKS[kind]})"


def _blanked(kind: str) -> str:
    """SQL for ``text`` with the checked matches of one kind overwritten; all places stay.

    No identifier touches the sign that takes their room.
    """
    cover = f"if({CHECKS[kind].replace('hit.value', 'value')}, repeat('@', length(value)), value)"
    gaps = f"split(text, r'{EXPRESSIONS[kind]}', -1)"
    values = f"regexp_extract_all(text, r'{EXPRESSIONS[kind]}', 0)"
    return f"array_join(zip_with({gaps}, {values}, (gap, value) -> concat(gap, coalesce({cover}, ''))), '')"


def _matches(rows: DataFrame, kinds: tuple[str, ...], *kept: str) -> DataFrame:
    """``rows`` with the gaps and values of each kind, which ``_located`` reads."""
    return rows.select(
        *kept,
        *(F.split("text", EXPRESSIONS[kind], -1).alias(f"{kind}_gaps") for kind in kinds),
        *(F.regexp_extract_all("text", F.lit(EXPRESSIONS[kind]), F.lit(0)).alias(f"{kind}_values") for kind in kinds),
    )


def locate(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id, text_key, seeds, candidates``: checked matches, and other identifiers not among them.

    The work grows with the length of a text, also where it holds matches by the hundred thousand.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    found = _matches(rows, BASE_KINDS, "id", "text")
    seeds = found.selectExpr("id", "text", f"array_sort(concat({', '.join(map(_located, BASE_KINDS))})) AS seeds")
    text_key = F.md5("text").alias("text_key")
    for kind in BASE_KINDS:
        held = f"exists(seeds, seed -> seed.kind = '{kind}')"
        if kind == BASE_KINDS[0]:
            seeds = seeds.select("id", text_key, "seeds", "text")
        seeds = seeds.withColumn("text", F.expr(f"if({held}, {_blanked(kind)}, text)"))
    others = _matches(seeds, KINDS[-1:], "id", "text_key", "seeds")
    return others.selectExpr("id", "text_key", "seeds", f"{_located(KINDS[-1])} AS candidates")


def confident_patterns(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern`` for the contexts that mostly go with known identifiers.

    Each value counts once with a pattern, so copies of a text add nothing.
    """
    edges = (
        _in_context(found, "seeds", F.lit(1.0))
        .unionByName(_in_context(found, "candidates", F.lit(0.0)))
        .groupBy("pattern", "value")
        .agg(F.max("score").alias("score"), F.bit_or("around").alias("around"))
        .checkpoint()
    )
    for _ in range(rounds):
        # A value is as good as its best pattern, and a seed stays certain.
        patterns = _pattern_scores(edges)
        usable = F.when(F.col("known") >= LEAST_KNOWN, F.col("confidence")).otherwise(0.0)
        values = edges.join(patterns.select("pattern", usable.alias("best")), "pattern")
        values = values.groupBy("value").agg(F.greatest(F.max("score"), F.max("best")).alias("score"))
        edges = edges.drop("score").join(values, "value").checkpoint()
    return _pattern_scores(edges).where((F.col("known") >= LEAST_KNOWN) & (F.col("confidence") >= CONFIDENCE)).select("pattern")


def _pattern_scores(edges: DataFrame) -> DataFrame:
    certain = F.col("score") >= CONFIDENCE
    surroundings = F.bit_count(F.bit_or(F.when(certain, F.col("around"))))
    known = F.least(F.count_if(certain), F.coalesce(surroundings, F.lit(0)))
    confidence = F.sum("score") / (F.count("*") + 1)
    return edges.groupBy("pattern").agg(known.alias("known"), confidence.alias("confidence"))


#: SQL for the patterns of a hit: two words before, label from the start of the line, one-word label,
#: words on both sides. ``around`` has a bit for the word before a one-word label, else all bits.
_PATTERNS = r"""filter(array(
    named_struct('pattern', regexp_extract(before, r'(\S*\p{L}\S*\s+\S+)\s*$', 1), 'around', -1L),
    named_struct('pattern', regexp_extract(before, r'(\n[^\n]*\p{L}[^\n]*)$', 1), 'around', -1L),
    named_struct('pattern', regexp_extract(before, r'(\S*\p{L}\S*[:#=])\s*$', 1), 'around',
        shiftleft(1L, int(pmod(xxhash64(regexp_extract(before, r'(\S+)\s+\S+\s*$', 1)), 64)))),
    named_struct('pattern', regexp_extract(concat(regexp_extract(before, r'(\S*\p{L}\S*)\s*$', 1), '\t', after),
                                           r'^(\S+\t \p{L}+)', 1), 'around', -1L)
), found -> found.pattern <> '')"""


def _in_context(found: DataFrame, column: str, score) -> DataFrame:
    """``text_key, start, end, value, pattern, around, score``: one row for each pattern of a hit."""
    hits = found.where(F.size(column) > 0).select("text_key", F.explode(column).alias("hit"))
    # The start of a text starts a line, too.
    starts = F.when(F.length("hit.before") == F.col("hit.start"), "\n").otherwise("")
    placed = hits.select(
        "text_key", "hit.start", "hit.end", "hit.value", score.alias("score"),
        F.concat(starts, F.lower("hit.before")).alias("before"), F.lower("hit.after").alias("after"),
    )
    patterns = F.inline(F.expr(_PATTERNS)).alias("pattern", "around")
    return placed.select("text_key", "start", "end", "value", "score", patterns)


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every row: ``array<struct<kind, start, end>>`` by start, then kind.

    Starts and ends count characters, the end exclusive. NULL and empty texts have no spans; equal
    texts have equal spans. Other columns of the input do not take part.
    """
    shared_dir(docs.sparkSession)
    found = locate(docs, id, text).checkpoint()
    revealed = (
        _in_context(found, "candidates", F.lit(0.0))
        .join(confident_patterns(found), "pattern")
        .groupBy("text_key")
        .agg(
            F.collect_set(
                F.struct("start", F.lit(KINDS.index("identifier")).alias("rank"), "end", F.lit("identifier").alias("kind"))
            ).alias("revealed")
        )
    )
    spans = """transform(
        array_sort(concat(transform(seeds, s -> struct(s.start, s.rank, s.end, s.kind)),
                          coalesce(revealed, array()))),
        s -> struct(s.kind, s.start, s.end))"""
    return found.join(revealed, "text_key", "left").selectExpr(f"id AS `{id}`", f"{spans} AS spans")
