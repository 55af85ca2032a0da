"""Check outcomes by groups of drivers that are too large to single anyone out.

All drivers start as one group. In every round each group is cut in two where
the cut is most even: between two years of birth, between two companies or
types in their order, or by parting one company or type from the rest. Groups
that no cut leaves large enough on both sides are finished.

People are first reduced to counts by the combinations of year, company and
type that they are listed with, so the rounds work on a table that grows with
these combinations, not with the roster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.validate import dob_ok
from rollcall.sources.sinks import write_table

_YEAR = "year"
_TRAITS = [_YEAR, "company", "type"]


def _sortable(value: Column) -> Column:
    """Text that is never null and sorts as ``value`` does, nulls first."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _original(text: Column) -> Column:
    return F.when(text != "", F.substring(text, F.lit(2), F.length(text)))


def _combinations(rows: DataFrame) -> DataFrame:
    """id, n and traits: how many people are listed with exactly the same combinations, one row per combination.

    Combinations that only rows without an ID have stand for nobody (n = 0).
    """
    traits = F.struct(*_TRAITS)
    per_person = rows.groupBy("nric", F.when(F.col("nric").isNull(), traits).alias("_nobody")).agg(F.sort_array(F.collect_set(traits)).alias("listed"))
    alike = per_person.groupBy("listed").agg(F.count("nric").alias("n"))
    return alike.withColumn("id", F.monotonically_increasing_id()).select("id", "n", F.inline("listed"))


def _best_cuts(members: DataFrame, k: int) -> DataFrame:
    """group, trait, value and alone: each group's most even cut that leaves ``k`` people or more on both sides.

    A cut parts the values up to ``value`` from those after it, or ``value``
    alone from all others. People listed on both sides count on both.
    """
    traits = F.inline(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in _TRAITS)))
    held = members.select("group", "id", "n", traits).groupBy("group", "trait", "id", "n").agg(F.collect_set("value").alias("values"))
    each = held.select("group", "trait", "n", F.array_min("values").alias("first"), F.array_max("values").alias("last"), F.explode("values").alias("value"))
    people = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    first, last = F.col("first") == F.col("value"), F.col("last") == F.col("value")
    counts = each.groupBy("group", "trait", "value").agg(F.sum("n").alias("here"), people(first).alias("first"), people(last).alias("last"), people(first & last).alias("only"))
    trait = Window.partitionBy("group", "trait")
    everyone, so_far = F.sum("first").over(trait), trait.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    sides = counts.select(
        "group", "trait", "value", F.least(F.sum("first").over(so_far), everyone - F.sum("last").over(so_far)).alias("ordered"),
        F.when(F.col("trait") != _YEAR, F.least("here", everyone - F.col("only"))).alias("apart"),
    )
    cut = lambda smaller, alone: F.struct(F.col(smaller).alias("smaller"), "trait", "value", F.lit(alone).alias("alone"))
    cuts = sides.select("group", F.explode(F.array(cut("ordered", False), cut("apart", True))).alias("cut")).filter(F.col("cut.smaller") >= k)
    return cuts.groupBy("group").agg(F.max("cut").alias("cut")).select("group", "cut.trait", "cut.value", "cut.alone")


def _divided(members: DataFrame, k: int) -> DataFrame:
    """``members`` with each group's name extended by the side of its best cut; groups without one are no longer open."""
    own = F.coalesce(*(F.when(F.col("trait") == t, F.col(t)) for t in _TRAITS))
    side = F.when(F.col("alone"), own == F.col("value")).otherwise(own <= F.col("value")).cast("int").cast("string")
    cut = members.join(_best_cuts(members, k), "group", "left")
    return cut.select("id", "n", *_TRAITS, F.concat("group", F.coalesce(side, F.lit(""))).alias("group"), F.col("trait").isNotNull().alias("open"))


def anonymous_report(checked: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Outcomes of the ``checked`` roster by groups of at least ``k`` people.

    Returns year_from, year_to, companies, types (what a group's drivers have
    between them), remarks and n_rows. No driver fits the description of
    another group, and no group can be divided further. Birth dates that the
    check rejects have a null year, which comes first. A roster of fewer than
    ``k`` people gives no rows. Each round is written below ``path``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = checked.sparkSession
    year = F.when(dob_ok(F.col("birth")), F.substring("birth", -4, 4))
    traits = [_sortable(c).alias(t) for t, c in zip(_TRAITS, (year, F.col("company"), F.col("type")))]
    write_table(checked.select("nric", "remarks", *traits).groupBy("nric", "remarks", *_TRAITS).agg(F.count("*").alias("n_rows")), f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    write_table(_combinations(rows).withColumns({"group": F.lit(""), "open": F.lit(True)}), f"{path}/round-0")
    rounds = [f"{path}/round-0"]
    while not (members := spark.read.parquet(rounds[-1]).filter("open")).isEmpty():
        rounds.append(f"{path}/round-{len(rounds)}")
        write_table(_divided(members, k), rounds[-1])
    finished = spark.read.parquet(*rounds[1:] or rounds).filter("not open")

    people = finished.select("group", "id", "n").distinct().groupBy("group").agg(F.sum("n").alias("people"))
    values = lambda trait: F.transform(F.sort_array(F.collect_set(trait)), _original)
    described = finished.groupBy("group").agg(
        _original(F.min(_YEAR)).cast("int").alias("year_from"), _original(F.max(_YEAR)).cast("int").alias("year_to"), values("company").alias("companies"), values("type").alias("types")
    ).join(people.filter(F.col("people") >= k), "group", "left_semi")
    outcomes = rows.groupBy(*_TRAITS, "remarks").agg(F.sum("n_rows").alias("n_rows"))
    counted = outcomes.join(finished.select("group", *_TRAITS).distinct(), _TRAITS).groupBy("group", "remarks").agg(F.sum("n_rows").alias("n_rows"))
    return counted.join(described, "group").select("year_from", "year_to", "companies", "types", "remarks", "n_rows")
