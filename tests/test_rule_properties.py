"""Rules against brute-force Python versions of their definitions, on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.functions import numbers, text

# Characters whose case mapping is the same in Java and Python, plus the separators that matter.
ALPHABET = st.sampled_from(list("abcXYZ019 \t-'./+$,eE") + ["é", "Ü", "ñ", "ø"])
TEXTS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=80)
NUMBERS = st.lists(
    st.one_of(
        st.text(st.sampled_from(list("0123456789 +-.eE\t")), max_size=10),
        st.integers(-3_000_000_000, 3_000_000_000).map(str),
        st.floats(allow_nan=True, allow_infinity=True).map(repr),
    ),
    min_size=1, max_size=80,
)

WS = "[ \t\n\x0b\f\r]*"


def title_brute(s):
    low = s.lower()
    return "".join(ch.upper() if i == 0 or low[i - 1] == " " else ch for i, ch in enumerate(low))


def int_brute(s):
    m = re.fullmatch(WS + r"([+-]?[0-9]+)" + WS, s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def double_brute(s):
    m = re.fullmatch(WS + r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)" + WS, s)
    if not m:
        return None
    v = float(m.group(1))
    return None if math.isinf(v) else v + 0.0


def _apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(rule("x")).collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_title_case_matches_its_definition(spark, values):
    assert _apply(spark, text.title_case, values) == [title_brute(v) for v in values]
    assert _apply(spark, text.title_case_trimmed, values) == [title_brute(v).strip(" ") for v in values]


@settings(max_examples=8, deadline=None)
@given(NUMBERS)
def test_whole_numbers_match_their_definition(spark, values):
    assert _apply(spark, numbers.parse_int, values) == [int_brute(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(NUMBERS)
def test_decimal_numbers_match_their_definition(spark, values):
    assert _apply(spark, numbers.parse_double, values) == [double_brute(v) for v in values]
