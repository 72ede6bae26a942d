"""The retail shop's cleaning rules: vocabularies and one Column rule per field.

Each ``clean_*`` function takes the raw text column and returns the cleaned
value.  The generic building blocks live in :mod:`refinery.functions`; this
module only fixes which rule applies to which field and with which words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions import (
    DAY_FIRST_DOT,
    DAY_MONTH_ABBREV,
    ISO_DATE,
    MONTH_FIRST_SLASH,
    classify_by_substring,
    clamp_min,
    lower_trimmed,
    map_aliases,
    null_if_token,
    null_negative,
    null_outside_range,
    parse_date,
    parse_double,
    parse_int,
    strip_chars,
    title_case,
    title_case_trimmed,
    trim_spaces,
    trimmed_lower,
)

# Country names: canonical value -> whole-value spellings, compared case-blind after trimming.
COUNTRY_ALIASES = {
    "USA": ["usa", "u.s.a.", "united states"],
    "UK": ["uk", "united kingdom"],
    "India": ["in", "india"],
}

# Payment methods: canonical value -> whole-value spellings, compared case-blind after trimming.
PAYMENT_ALIASES = {
    "COD": ["cod", "cash on delivery"],
    "Credit Card": ["credit card"],
    "Debit Card": ["debit card"],
    "PayPal": ["paypal"],
    "UPI": ["upi"],
}

# Shipping cities renamed after title casing and trimming.
SHIPPING_CITY_ALIASES = {"Bengaluru": ["bangalore", "bengaluru"]}

# Product categories: ordered (substring, category) rules; the first case-blind match wins.
CATEGORY_RULES = [
    ("electronic", "Electronics"),
    ("cloth", "Clothing"),
    ("home", "Home & Kitchen"),
    ("kitchen", "Home & Kitchen"),
    ("book", "Books"),
    ("toy", "Toys"),
    ("sport", "Sports"),
    ("beauty", "Beauty"),
    ("grocery", "Grocery"),
]

# Accepted layouts of a customer's signup date, tried in this order.
SIGNUP_DATE_LAYOUTS = [ISO_DATE, MONTH_FIRST_SLASH, DAY_MONTH_ABBREV]

# Accepted layouts of an order date, tried in this order.
ORDER_DATE_LAYOUTS = [ISO_DATE, MONTH_FIRST_SLASH, DAY_FIRST_DOT]

# Plausible customer ages in whole years, inclusive.
AGE_MIN, AGE_MAX = 0, 120


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Customers -------------------------------------------------------------------


def clean_customer_name(c: Column | str) -> Column:
    """Trim outer spaces, then title case; inner spaces and tabs stay."""
    return title_case(trim_spaces(_col(c)))


def clean_email(c: Column | str) -> Column:
    """Lower-case and trim; malformed addresses are kept."""
    return lower_trimmed(c)


def clean_phone(c: Column | str) -> Column:
    """NULL when the untrimmed text is ``unknown`` in any case; otherwise unchanged."""
    return null_if_token(c, "unknown")


def clean_city(c: Column | str) -> Column:
    """Title case and trim; ``n/a`` in any case becomes NULL.  No city is renamed."""
    return null_if_token(title_case_trimmed(c), "n/a")


def clean_country(c: Column | str) -> Column:
    """Trim, map known spellings to USA, UK and India, title-case anything else."""
    trimmed = trim_spaces(c)
    return map_aliases(trimmed, COUNTRY_ALIASES, fallback=title_case(trimmed))


def clean_signup_date(c: Column | str) -> Column:
    """Parse with the signup layouts; unparseable text gives NULL."""
    return parse_date(c, SIGNUP_DATE_LAYOUTS)


def age_number(c: Column | str) -> Column:
    """The raw age read as a whole number, before the range check."""
    return parse_int(c)


def clean_age(c: Column | str) -> Column:
    """Whole years between 0 and 120 inclusive; anything else becomes NULL."""
    return null_outside_range(age_number(c), AGE_MIN, AGE_MAX)


# Products --------------------------------------------------------------------


def clean_product_name(c: Column | str) -> Column:
    """Title case, then trim; hyphens and apostrophes do not start words."""
    return title_case_trimmed(c)


def clean_category(c: Column | str) -> Column:
    """Title case and trim, then the first matching category rule; else the cleaned text."""
    cleaned = title_case_trimmed(c)
    return classify_by_substring(cleaned, CATEGORY_RULES, fallback=cleaned)


def category_keeps_row(category: Column | str) -> Column:
    """A product needs a non-NULL, non-empty cleaned category."""
    category = _col(category)
    return F.coalesce(category != "", F.lit(False))


def clean_product_price(c: Column | str) -> Column:
    """Remove ``$`` and white space, then parse; ``n/a``, nothing and junk are missing.

    ``n/a`` and the empty text never parse as numbers, so the parse alone
    turns them into NULL.
    """
    return parse_double(strip_chars(c, r"[$\s]"))


def price_keeps_row(price: Column | str) -> Column:
    """A product needs a catalogue price above 0."""
    return F.coalesce(_col(price) > 0, F.lit(False))


def clean_stock_quantity(c: Column | str) -> Column:
    """``in stock`` is unknown; otherwise a whole number, negatives raised to 0."""
    return clamp_min(parse_int(null_if_token(c, "in stock")), 0)


# Orders ----------------------------------------------------------------------


def clean_order_date(c: Column | str) -> Column:
    """Parse with the order layouts (slashes month first, dots day first); else NULL."""
    return parse_date(c, ORDER_DATE_LAYOUTS)


def clean_status(c: Column | str) -> Column:
    """Trim and lower-case; every value passes."""
    return trimmed_lower(c)


def clean_payment_method(c: Column | str) -> Column:
    """Trim, map known methods case-blind; others keep their trimmed text and case."""
    trimmed = trim_spaces(c)
    return map_aliases(trimmed, PAYMENT_ALIASES, fallback=trimmed)


def clean_shipping_city(c: Column | str) -> Column:
    """Title case and trim, then Bangalore and Bengaluru become Bengaluru."""
    cleaned = title_case_trimmed(c)
    return map_aliases(cleaned, SHIPPING_CITY_ALIASES, fallback=cleaned)


# Order lines -----------------------------------------------------------------


def clean_quantity(c: Column | str) -> Column:
    """A 32-bit whole number; ``2.0``, ``1.5`` and words give NULL."""
    return parse_int(c)


def clean_unit_price(c: Column | str) -> Column:
    """Parse the charged price as is (``$`` is not removed); ``n/a``, junk and negatives are NULL."""
    return null_negative(parse_double(c))


def quantity_keeps_row(quantity: Column | str) -> Column:
    """A line needs a quantity above 0."""
    return F.coalesce(_col(quantity) > 0, F.lit(False))
