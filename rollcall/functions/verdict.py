"""Resolving a driver's licences to one (remarks, expiry) verdict.

The verdict is one ordered CASE over array expressions on the row's own
licence list, so it needs no shuffle: the per-driver reduction happens
inside the row that the lookup join produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall import rules as R


def allowed_types(driver_type: Column, car_type: Column) -> Column:
    """Licence types that fit the driver; null for an unknown category."""
    hire = driver_type.isin(*R.HIRE_TYPES)
    return (
        F.when(hire & F.coalesce(car_type == R.BUS_CAR_TYPE, F.lit(False)), F.array(F.lit(R.BDVL)))
        .when(hire, F.array(F.lit(R.TDVL), F.lit(R.PDVL)))
        .when(driver_type == R.TAXI, F.array(F.lit(R.TDVL)))
    )


def eligible_licences(licences: Column, allowed: Column) -> Column:
    """Licences whose type is in ``allowed``, in body order."""
    return F.filter(licences, lambda l: F.coalesce(F.array_contains(allowed, l["type"]), F.lit(False)))


def valid_expiry(eligible: Column, ruleset: R.RuleSet) -> Column:
    """String maximum of the Valid licences' expiry, blanks (and N.A.) ignored."""
    expiries = F.transform(F.filter(eligible, lambda l: l["status"] == R.VALID), lambda l: l["expiryDate"])
    if ruleset.drop_na_expiry:
        kept = F.filter(expiries, lambda e: e.isNotNull() & (e != "") & (e != R.NOT_APPLICABLE))
    else:
        kept = F.filter(expiries, lambda e: e.isNotNull() & (F.trim(e) != ""))
    return F.array_max(kept)


def first_held_status(eligible: Column, ruleset: R.RuleSet) -> Column:
    """First status of the priority list held by an eligible licence, else null."""
    held = F.transform(eligible, lambda l: l["status"])
    priority = F.array(*[F.lit(s) for s in ruleset.statuses])
    return F.get(F.filter(priority, lambda s: F.array_contains(held, s)), 0)


def licence_remark(licences: Column, allowed: Column, eligible: Column, ruleset: R.RuleSet, check_null_licence: bool) -> Column:
    """Remark from a readable answer with at least one licence; null means the Valid step.

    ``eligible`` is ``eligible_licences(licences, allowed)``, computed once
    in an earlier projection. Steps: unknown category, a non-object licence
    (JSON only), nothing eligible, any Valid, first listed status, else
    unknown status. The expiry of the Valid step is ``valid_expiry``.
    """
    has_valid = F.exists(eligible, lambda l: F.coalesce(l["status"] == R.VALID, F.lit(False)))
    remark = F.when(allowed.isNull(), F.lit(R.INVALID_TYPE))
    if check_null_licence:
        remark = remark.when(F.exists(licences, lambda l: l.isNull()), F.lit(R.ERROR))
    return (
        remark.when(F.size(eligible) == 0, F.lit(R.NO_ELIGIBLE))
        .when(has_valid, F.lit(None).cast("string"))
        .otherwise(F.coalesce(first_held_status(eligible, ruleset), F.lit(R.UNKNOWN_STATUS)))
    )


def reconcile(remarks: Column, stored: Column, found: Column) -> Column:
    """A passing row whose stored expiry differs from the found one, or either is null, is a mismatch."""
    differs = F.coalesce(stored != found, F.lit(True))
    return F.when(remarks.isNull() & differs, F.lit(R.MISMATCH)).otherwise(remarks)


def missing_reason(nric: Column, birth: Column) -> Column:
    return F.when(nric.isNull(), F.lit(R.MISSING_NRIC)).when(birth.isNull(), F.lit(R.MISSING_BIRTH))
