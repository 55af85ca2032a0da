"""Lookup keys that the check rejects, with obvious slips of writing put right."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.validate import dob_ok, id_ok
from rollcall.operators.captures import current_responses
from rollcall.operators.registry import lookup, with_parsed_body

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
_YEAR_FIRST = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_DAY_FIRST = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z"


def repaired_id(nric: Column) -> Column:
    """The identity number in its accepted shape, outer white space and lower case put right; else null."""
    tidy = F.translate(F.regexp_replace(nric, _OUTER_SPACE, ""), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(id_ok(nric), nric).when(id_ok(tidy), tidy)


def repaired_birth(birth: Column) -> Column:
    """The birth date as the check accepts it, from a real date written year or day first; else null."""
    tidy = F.regexp_replace(birth, _OUTER_SPACE, "")

    def written(pattern: str, day: int, year: int) -> Column:
        part = lambda group, width: F.lpad(F.regexp_extract(tidy, pattern, group), width, "0")
        return F.when(tidy.rlike(pattern), F.concat_ws("-", part(day, 2), part(3, 2), part(year, 4)))

    date = F.coalesce(written(_YEAR_FIRST, 4, 1), written(_DAY_FIRST, 1, 4))
    return F.when(dob_ok(birth), birth).when(dob_ok(date), date)


def repair_roster_keys(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Roster rows with a rejected key, the repaired key, and whether the registry has a readable answer for it.

    Digits and letters are never guessed; what cannot be repaired is null.
    """
    rejected = drivers.filter(~(id_ok(F.col("nric")) & dob_ok(F.col("birth"))))
    fixed = rejected.select(
        "row_no", F.col("nric").alias("_nric"), F.col("birth").alias("_birth"),
        repaired_id(F.col("nric")).alias("nric"), repaired_birth(F.col("birth")).alias("birth"),
    )
    answered = with_parsed_body(lookup(fixed, current_responses(api_captures)))
    return answered.select(
        "row_no", F.col("_nric").alias("nric"), F.col("_birth").alias("birth"),
        F.col("nric").alias("fixed_nric"), F.col("birth").alias("fixed_birth"),
        (F.col("capture_id").isNotNull() & ~F.col("unreadable")).alias("has_answer"),
    )
