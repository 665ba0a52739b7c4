"""Which trigrams a text must hold to match a regular expression, as a Boolean query.

A query is TRUE (nothing is certain: scan), or an "all of" or "any of" over trigrams and other
queries. Trigrams are lower-cased bytes, so one index serves rules of either case.
"""

from __future__ import annotations

import re
import re._constants as op
import re._parser as parser
from collections.abc import Callable, Collection
from itertools import product
from typing import Any, NamedTuple

#: Strings that one part of an expression may spell before it counts as "anything".
MOST_SPELLINGS = 64


class Query(NamedTuple):
    """``every`` is whether all parts must hold, or any one of them."""

    every: bool
    parts: frozenset


TRUE = Query(True, frozenset())


def all_of(parts: Collection) -> Query | bytes:
    parts = frozenset(part for part in parts if part != TRUE)
    return next(iter(parts)) if len(parts) == 1 else Query(True, parts)


def any_of(parts: Collection) -> Query | bytes:
    if TRUE in parts or not parts:
        return TRUE
    parts = frozenset(p for p in parts if not any(_implies(p, other) for other in parts if other != p))
    return next(iter(parts)) if len(parts) == 1 else Query(False, parts)


def _implies(query: Query | bytes, other: Query | bytes) -> bool:
    """Whether ``query`` asks for everything that ``other`` asks for, and more."""
    if isinstance(query, bytes) or not query.every:
        return False
    needed = other.parts if isinstance(other, Query) and other.every else {other}
    return needed <= query.parts


def trigrams_of(text: str) -> Query | bytes:
    data = text.lower().encode()
    return all_of({data[i : i + 3] for i in range(len(data) - 2)})


def _spellings(item: tuple[Any, Any]) -> list[str] | None:
    """Every string that one parsed element can match, lower-cased, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else sorted({s for option in options for s in option})
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 3:
        one = _joined(value[2])
        if one is not None:
            times = range(value[0], value[1] + 1)
            return sorted({"".join(p) for n in times for p in product(one, repeat=n)})
    return [""] if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else None


def _joined(items) -> list[str] | None:
    joined = [""]
    for item in items:
        own = _spellings(item)
        if own is None or len(joined) * len(own) > MOST_SPELLINGS:
            return None
        joined = [a + b for a in joined for b in own]
    return joined


def _required(items) -> Query | bytes:
    """The query of a sequence: runs of spelled-out elements, and what lies inside the others."""
    needs, run = [], [""]
    for item in items:
        own = _spellings(item)
        if own is not None and len(run) * len(own) <= MOST_SPELLINGS:
            run = [a + b for a in run for b in own]
            continue
        needs.append(any_of([trigrams_of(text) for text in run]))
        run = own or [""]
        kind, value = item
        if own is None and kind is op.SUBPATTERN:
            needs.append(_required(value[-1]))
        elif own is None and kind is op.BRANCH:
            needs.append(any_of([_required(branch) for branch in value[1]]))
        elif own is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            needs.append(_required(value[2]))
    return all_of([*needs, any_of([trigrams_of(text) for text in run])])


def trigram_query(pattern: re.Pattern[str]) -> Query | bytes:
    """The trigrams that every match of ``pattern`` holds; ``TRUE`` if none are mandatory."""
    return _required(parser.parse(pattern.pattern, pattern.flags & re.IGNORECASE))


def trigrams_in(query: Query | bytes) -> set[bytes]:
    """All trigrams that the query names."""
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(trigrams_in, query.parts)) if query.parts else set()


def candidates(query: Query | bytes, postings: Callable[[bytes], set[int]], everything: set[int]) -> set[int]:
    """The texts that satisfy the query, by intersecting and joining postings."""
    if isinstance(query, bytes):
        return postings(query)
    parts = [candidates(part, postings, everything) for part in query.parts]
    if query.every:
        return set.intersection(everything, *parts)
    return set().union(*parts)
