"""As-of join: each row with the newest row of another table that is not later than it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, others: DataFrame, key: list[str], at: str, version: str) -> DataFrame:
    """``rows`` with column ``latest``, a struct of the columns of ``others`` but ``key``, or null if none was there yet.

    Both have ``key`` and the timestamp ``at``; of others at one time the
    greatest ``version`` counts. Null keys meet nothing.

    Rows are matched within each key and day. Days without an earlier match
    of their own take the newest of the days before, of which each key and
    day has only one, so a key with very many rows is spread over its days.
    """
    day = F.to_date(at).alias("_day")
    latest = F.struct(*(c for c in others.columns if c not in key))
    mine = rows.select(*key, day, F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"), F.lit(None).cast(others.select(latest).schema[0].dataType).alias("latest"))
    theirs = others.dropna(subset=[*key, at]).select(*key, day, F.col(at).alias("_at"), F.lit(0).alias("_side"), F.lit(None).cast(mine.schema["_row"].dataType).alias("_row"), latest.alias("latest"))

    within = Window.partitionBy(*key, "_day").orderBy("_at", "_side", F.col(f"latest.{version}")).rowsBetween(Window.unboundedPreceding, 0)
    matched = mine.unionAll(theirs).withColumn("latest", F.last("latest", ignorenulls=True).over(within)).filter("_row is not null")

    newest = theirs.groupBy(*key, "_day").agg(F.max_by("latest", F.struct("_at", f"latest.{version}")).alias("_newest"))
    days = mine.select(*key, "_day").distinct().join(newest, [*key, "_day"], "full")
    before = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select(*key, "_day", F.last("_newest", ignorenulls=True).over(before).alias("_earlier")).filter("_earlier is not null")
    joined = matched.join(earlier, [*key, "_day"], "left")
    return joined.select("_row.*", F.coalesce("latest", "_earlier").alias("latest"))
