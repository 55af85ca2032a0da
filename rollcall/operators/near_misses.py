"""Captured keys that differ from a driver's own key by one typing error.

Two texts are one error apart if they meet after one character is left out
of either or both. Every known key is therefore filed under itself and under
each text that leaves out one character, beside the other half of the key,
which must be equal. Unknown keys look there with an equality join, so no
key is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.captures import KEY
from rollcall.operators.registry import lookup

_WHOLE, _SHORTER, _SWAPPED = "whole", "shorter", "swapped"


def _without(text: Column, at: Column, width: int = 1) -> tuple[Column, Column]:
    """What stands before and after ``width`` characters from place ``at``, counted from 1."""
    return F.substring(text, F.lit(1), at - 1), F.substring(text, at + width, F.length(text))


def _variants(text: Column, swaps: bool) -> Column:
    """The text, and as it reads without each of its characters (with the character's place), or with two neighbours swapped."""
    entry = lambda kind, at, value: F.struct(F.lit(kind).alias("how"), at.cast("int").alias("at"), value.alias("text"))

    def each(number: Column, change) -> Column:
        return F.when(number > 0, F.transform(F.sequence(F.lit(1), F.greatest(number, F.lit(1))), change)).otherwise(F.array())

    def swapped(at: Column) -> Column:
        before, after = _without(text, at, 2)
        return entry(_SWAPPED, at, F.concat(before, F.substring(text, at + 1, F.lit(1)), F.substring(text, at, F.lit(1)), after))

    whole = F.array(entry(_WHOLE, F.lit(0), text))
    found = F.concat(whole, each(F.length(text), lambda at: entry(_SHORTER, at, F.concat(*_without(text, at)))))
    return F.concat(found, each(F.length(text) - 1, swapped)) if swaps else found


def _filed(keys: DataFrame, prefix: str, swaps: bool) -> DataFrame:
    """One row per key, half of it that may be wrong, and variant of that half, beside the other half."""
    halves = [
        F.struct(F.lit(wrong).alias("wrong"), F.col(equal).alias("equal"), _variants(F.col(wrong), swaps).alias("variants"))
        for wrong, equal in (KEY, KEY[::-1])
    ]
    rows = keys.select(*KEY, F.inline(F.array(*halves))).select(*KEY, "wrong", "equal", F.inline("variants"))
    return rows.toDF(*[f"{prefix}_{k}" for k in KEY], "wrong", "equal", f"{prefix}_how", f"{prefix}_at", "text")


def near_keys(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """nric, birth and suggestions: the ``known`` keys one typing error away, for each key of ``unknown`` that has any.

    Keys are unique and without nulls. One error is a character too many,
    too few or wrong, or two neighbours swapped, in one half of the key.
    """
    typed, filed = _filed(unknown, "u", swaps=True), _filed(known, "k", swaps=False)
    how, other = F.col("u_how"), F.col("k_how")
    too_few = (how == _WHOLE) & (other == _SHORTER)
    too_many_or_swapped = (how != _WHOLE) & (other == _WHOLE)
    wrong = (how == _SHORTER) & (other == _SHORTER) & (F.col("u_at") == F.col("k_at"))
    met = typed.join(filed, ["wrong", "equal", "text"]).filter(too_few | too_many_or_swapped | wrong)
    suggestion = F.struct(*(F.col(f"k_{k}").alias(k) for k in KEY))
    found = met.groupBy(*(F.col(f"u_{k}").alias(k) for k in KEY)).agg(F.sort_array(F.collect_set(suggestion)).alias("suggestions"))
    # swapping two equal neighbours leaves the key itself
    own = F.struct(*KEY)
    return found.withColumn("suggestions", F.filter("suggestions", lambda s: s != own))


def near_miss_keys(drivers: DataFrame, known: DataFrame) -> DataFrame:
    """Roster rows whose key is not in ``known`` (nric, birth), with the known keys they were probably meant to have.

    Rows with a null half have no suggestions. Repeated persons are looked
    up once and answered on each of their rows.
    """
    rows = lookup(drivers.select("row_no", *KEY), known.select(*KEY, F.lit(True).alias("_known"))).filter("_known is null").drop("_known")
    wanted = rows.dropna(subset=KEY).select(*KEY).distinct()
    suggested = lookup(rows, near_keys(wanted, known.select(*KEY)))
    none = F.array().cast("array<struct<nric:string,birth:string>>")
    return suggested.select("row_no", *KEY, F.coalesce("suggestions", none).alias("suggestions"))
