"""Validators for the lookup key: identity number and birth date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.rules import ID_PATTERN

# day-month-year: day 01-31, 1-9 or a space then 1-9; month 01-12 or 1-9;
# four ASCII digits of year. \z anchors at the very end (no final newline).
_DOB_PATTERN = r"^(0[1-9]|[12][0-9]|3[01]|[1-9]| [1-9])-(0[1-9]|1[0-2]|[1-9])-([0-9]{4})\z"


def id_ok(nric: Column) -> Column:
    """True when the identity number has the accepted shape; null is false."""
    return F.coalesce(nric.rlike(ID_PATTERN), F.lit(False))


def dob_ok(birth: Column) -> Column:
    """True when the birth date is a real Gregorian date written day-month-year.

    The shape is checked by one pattern; the date itself by a strict parse of
    the same fields rewritten year first (invalid days such as 29-02-1991
    and year 0000 give null). Null is false.
    """
    shaped = F.coalesce(birth.rlike(_DOB_PATTERN), F.lit(False))
    year_first = F.regexp_replace(birth, r"^ ?([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", "$3-$2-$1")
    parsed = F.try_to_date(year_first, "yyyy-M-d")
    return F.when(shaped, parsed.isNotNull() & ~year_first.startswith("0000")).otherwise(F.lit(False))
