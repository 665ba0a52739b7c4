"""Text conversions checked against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendflow.functions.text import parse_flag, parse_instant, parse_whole_number

_WS = " \t\n\r\x0b\x0c  "
_INT_RE = re.compile(r"[+-]?[0-9]+")
_INSTANT_RE = re.compile(r"([0-9]{1,9})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z")


def flag_rule(text):
    return text is not None and text.strip().lower() == "true"


def whole_number_rule(text):
    if text is None:
        return None
    core = text.strip(_WS)
    if not _INT_RE.fullmatch(core):
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


def instant_rule(text):
    if text is None:
        return None
    m = _INSTANT_RE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*(int(g) for g in m.groups()))
    except ValueError:
        return None


flags = st.one_of(
    st.none(),
    st.sampled_from(["true", "TRUE", " True ", "\ttrue", "yes", "1", "", "false", "tru e", "truex"]),
    st.builds(lambda a, w, b: a + w + b, st.text(_WS, max_size=2), st.sampled_from(["true", "TrUe", "no"]),
              st.text(_WS, max_size=2)),
)
numbers = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33).map(str),
    st.builds(lambda a, n, b: a + n + b, st.text(" \t", max_size=2), st.integers(-999, 999).map(str),
              st.text(" \t", max_size=2)),
    st.sampled_from(["1.5", "n/a", "12s", "-", "3e2", "", "+7", "--1", " ", "0x10"]),
)
instants = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, s, pad: (
            f"{y}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}Z" if pad else f"{y}-{mo}-{d}T{h}:{mi}:{s}Z"
        ),
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24),
        st.integers(0, 60), st.integers(0, 60), st.booleans(),
    ),
    st.sampled_from(["", "yesterday", "05-07-2026", "2026-05-07 10:00:00", "2026-05-07T10:00:00Zx"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(flags, numbers, instants), min_size=1, max_size=200))
def test_conversions_follow_their_rules(spark, rows):
    df = spark.createDataFrame(rows, "f string, n string, t string")
    out = df.select(
        parse_flag("f").alias("f"), parse_whole_number("n").alias("n"), parse_instant("t").alias("t")
    ).collect()
    for (f, n, t), r in zip(rows, out, strict=True):
        assert r.f == flag_rule(f), f
        assert r.n == whole_number_rule(n), n
        assert r.t == instant_rule(t), t
