"""Numeric parsing and range rules as Spark Column expressions.

Parsing is gated by a regular expression before ``try_cast`` so that the
result is the same with ANSI mode on or off and never depends on Java's
lenient number syntax (``12d``, ``NaN``, ``Infinity``, Unicode digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space that number parsing ignores: ASCII space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]*"
# A whole number: optional sign and ASCII decimal digits.
WHOLE_NUMBER = "^" + _WS + r"([+-]?[0-9]+)" + _WS + "$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = "^" + _WS + r"([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)" + _WS + "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Read a 32-bit whole number; anything else (``3.7``, ``2.0``, ``abc``, overflow) is NULL.

    Text that does not match gives an empty extract, which casts to NULL.
    """
    return F.regexp_extract(_col(c), WHOLE_NUMBER, 1).try_cast("int")


def parse_double(c: Column | str) -> Column:
    """Read a finite decimal number; junk, NaN and infinities (also from overflow) are NULL.

    The pattern admits no letters but an exponent, so the only non-finite
    results come from overflow, which the range test removes; adding 0.0 turns
    -0.0 into 0.0, one spelling of zero.  The input is referenced once, which
    keeps generated code small when rules are nested.
    """
    number = F.regexp_extract(_col(c), DECIMAL_NUMBER, 1).try_cast("double")
    return F.when(F.abs(number) < F.lit(float("inf")), number + F.lit(0.0))


def strip_chars(c: Column | str, pattern: str = r"[$\s]") -> Column:
    """Remove every character matching ``pattern`` (default: ``$`` and white space)."""
    return F.regexp_replace(_col(c), pattern, "")


def null_outside_range(c: Column | str, lo, hi) -> Column:
    """Keep the value when ``lo <= c <= hi``; otherwise NULL."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def null_negative(c: Column | str) -> Column:
    """A negative value becomes NULL; zero stays."""
    c = _col(c)
    return F.when(c >= 0, c)


def require_above(c: Column | str, floor=0) -> Column:
    """Boolean: the value is non-NULL and strictly above ``floor``."""
    c = _col(c)
    return F.coalesce(c > floor, F.lit(False))


def clamp_min(c: Column | str, floor) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Quantity times the charged unit price, unrounded, as a double."""
    return _col(quantity).cast("double") * _col(unit_price)


def money(total: Column | str) -> Column:
    """Round a summed amount once to cents, halves away from zero."""
    return F.round(_col(total), 2)
