"""Column-level cleaning rules: text, numbers and dates."""

from refinery.functions.dates import (
    DAY_FIRST_DOT,
    DAY_MONTH_ABBREV,
    ISO_DATE,
    MONTH_FIRST_SLASH,
    parse_date,
)
from refinery.functions.numbers import (
    clamp_min,
    line_amount,
    money,
    null_negative,
    null_outside_range,
    parse_double,
    parse_int,
    require_above,
    strip_chars,
)
from refinery.functions.text import (
    classify_by_substring,
    lower_trimmed,
    map_aliases,
    null_if_token,
    title_case,
    title_case_trimmed,
    trim_spaces,
    trimmed_lower,
)

__all__ = [
    "DAY_FIRST_DOT",
    "DAY_MONTH_ABBREV",
    "ISO_DATE",
    "MONTH_FIRST_SLASH",
    "classify_by_substring",
    "clamp_min",
    "line_amount",
    "lower_trimmed",
    "map_aliases",
    "money",
    "null_if_token",
    "null_negative",
    "null_outside_range",
    "parse_date",
    "parse_double",
    "parse_int",
    "require_above",
    "strip_chars",
    "title_case",
    "title_case_trimmed",
    "trim_spaces",
    "trimmed_lower",
]
