"""Date parsing from a list of layouts, as Spark Column expressions.

A layout is a pair ``(shape, pattern)``: ``shape`` is a regular expression the
whole text must match (this fixes field widths and forbids padding or extra
text), ``pattern`` is the Spark datetime pattern that reads it and rejects
impossible days such as ``2023-02-30``.  The first layout that yields a date
wins.  Requires the default ``CORRECTED`` time parser policy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date: four-digit year, two-digit month and day.
ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
# Month first with slashes; month and day may have one or two digits.
MONTH_FIRST_SLASH = (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy")
# Day first with dots; day and month may have one or two digits.
DAY_FIRST_DOT = (r"^[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}$", "d.M.yyyy")
# Day, English three-letter month abbreviation in any case, year.
DAY_MONTH_ABBREV = (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy")

# Year 0000 names no calendar day.
_NO_YEAR_ZERO = r"(^|[^0-9])0000($|[^0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, layouts: Iterable[tuple[str, str]]) -> Column:
    """Parse text with the first layout whose shape matches and whose day is real; else NULL."""
    c = _col(c)
    attempts = [
        F.when(c.rlike(shape), F.try_to_date(c, pattern)) for shape, pattern in layouts
    ]
    parsed = F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]
    return F.when(~c.rlike(_NO_YEAR_ZERO), parsed)


def utc_day(instant: Column | str) -> Column:
    """The calendar day of an instant in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))
