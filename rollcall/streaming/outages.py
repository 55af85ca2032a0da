"""Periods in which registry lookups fail, kept up to date as captures land in any order.

Two stored tables grow with each batch: the captures' outcomes, and what the
hours that the batch touched look like since. Only these hours are worked
out again, so a capture counts however late it lands. Periods that go on
over several hours are put together when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators.registry import with_parsed_body
from rollcall.sources.stores import DEFAULT_BUCKETS, Store, newest
from rollcall.streaming.jobs import run

_SUCCESSION = ["hour", "first_at", "started_at", "last_failed_at", "next_at"]


def _outcomes_table(path: str, buckets: int) -> Store:
    """Each distinct capture's time, key and whether it failed, by hour."""
    return Store(f"{path}/outcomes", ["hour"], newest(["capture_id"], ["captured_at"]), buckets)


def _hours_table(path: str, buckets: int) -> Store:
    """Per hour, as of the newest batch that touched it, the rows of ``hourly``."""

    def latest(rows: DataFrame) -> DataFrame:
        version = F.max("version").over(Window.partitionBy("hour"))
        return rows.withColumn("_latest", version).filter("version = _latest").drop("_latest")

    return Store(f"{path}/hours", ["hour"], latest, buckets)


def outcomes(captures: DataFrame) -> DataFrame:
    """hour, capture_id, captured_at, nric, birth and whether the lookup failed: no status 200, or an unreadable body."""
    parsed = with_parsed_body(captures.select("capture_id", "captured_at", "nric", "birth", "http_status", "body"))
    failed = F.col("unreadable") | ~F.col("http_status").eqNullSafe(F.lit(200))
    return parsed.select(F.date_trunc("hour", "captured_at").alias("hour"), "capture_id", "captured_at", "nric", "birth", failed.alias("failed"))


def hourly(found: DataFrame) -> DataFrame:
    """Successions of failing moments within each hour, one row per key that failed in them.

    first_at is the hour's first moment, next_at the one after the
    succession, null if the hour ends with it. An hour without failures has
    one row with started_at null.
    """
    moments = found.groupBy("hour", "captured_at").agg(F.min("failed").alias("failing"))
    hour = Window.partitionBy("hour").orderBy("captured_at")
    placed = moments.select(
        "*", F.first("captured_at").over(hour).alias("first_at"), F.lead("captured_at").over(hour).alias("_next"),
        F.count_if(~F.col("failing")).over(hour.rowsBetween(Window.unboundedPreceding, 0)).alias("_part"),
    )
    parts = placed.groupBy("hour", "first_at", "_part").agg(
        F.min(F.when(F.col("failing"), F.col("captured_at"))).alias("started_at"), F.max(F.when(F.col("failing"), F.col("captured_at"))).alias("last_failed_at"),
        F.max_by("_next", "captured_at").alias("next_at"),
    )
    keys = placed.filter("failing").select("hour", "captured_at", "_part").join(found, ["hour", "captured_at"]).groupBy("hour", "_part", "nric", "birth").agg(F.count("*").alias("n_failed"))
    failing = parts.filter("started_at is not null").join(keys, ["hour", "_part"])
    quiet = parts.groupBy("hour", "first_at").agg(F.max("started_at").alias("_any")).filter("_any is null").drop("_any")
    return failing.drop("_part").unionByName(quiet, allowMissingColumns=True)


def registry_outages(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The periods so far: started_at, last_failed_at, ended_at (null while it goes on), n_failed and n_keys.

    Only successions that touch the edge of an hour, two an hour at most, can
    go on in the next one; these are strung together in order of time.
    """
    rows = _hours_table(path, buckets).read(spark).drop("version")
    parts = rows.select(*_SUCCESSION).distinct()
    starts_hour, ends_hour = F.col("started_at") == F.col("first_at"), F.col("started_at").isNotNull() & F.col("next_at").isNull()
    # hours that begin without a failure end what the hour before left open
    calm = parts.groupBy("hour", "first_at").agg(F.min("started_at").alias("_first")).filter("_first is null or _first > first_at")
    edges = parts.filter(starts_hour | ends_hour).select("*", F.col("started_at").alias("_at"), ends_hour.alias("_open"), starts_hour.alias("_goes_on"))
    breaks = calm.select("hour", F.col("first_at").alias("_at"), F.lit(False).alias("_open"), F.lit(False).alias("_goes_on"))
    time = Window.orderBy("_at")
    strung = edges.unionByName(breaks, allowMissingColumns=True).select(
        "*", (F.col("_goes_on") & F.lag("_open", 1, False).over(time)).alias("_joined"), F.lead("_at").over(time).alias("_after")
    )
    strung = strung.withColumn("period", F.count_if(~F.col("_joined")).over(time.rowsBetween(Window.unboundedPreceding, 0))).filter("started_at is not null")
    ended = F.coalesce("next_at", "_after")
    whole = strung.groupBy("period").agg(F.min("started_at").alias("period_start"), F.max("last_failed_at").alias("period_last"), F.max_by(ended, "started_at").alias("ended_at"))
    several = strung.join(whole, "period").select("hour", "started_at", "period_start", "period_last", "ended_at")
    alone = parts.filter(F.col("started_at").isNotNull() & ~(starts_hour | ends_hour)).select("hour", "started_at", F.col("started_at").alias("period_start"), F.col("last_failed_at").alias("period_last"), F.col("next_at").alias("ended_at"))
    failed = rows.select("hour", "started_at", "nric", "birth", "n_failed").join(several.unionAll(alone), ["hour", "started_at"])
    per_key = failed.groupBy("period_start", "period_last", "ended_at", "nric", "birth").agg(F.sum("n_failed").alias("n"))
    found = per_key.groupBy(F.col("period_start").alias("started_at"), F.col("period_last").alias("last_failed_at"), "ended_at").agg(F.sum("n").alias("n_failed"), F.count("*").alias("n_keys"))
    return found.filter("n_failed > 1")


def registry_outages_stream(captures: DataFrame, path: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True):
    """Keep ``registry_outages(path)`` up to date as ``captures`` land; copies of a capture count once."""
    spark = captures.sparkSession
    found, hours = _outcomes_table(path, buckets), _hours_table(path, buckets)
    none = outcomes(spark.createDataFrame([], captures.schema))
    found.start(none)
    hours.start(hourly(none).withColumn("version", F.lit(0).cast("long")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = outcomes(batch).persist()
        found.add(fresh, batch_id)
        touched = found.read(spark, fresh).join(fresh.select("hour").distinct(), "hour", "left_semi")
        hours.add(hourly(touched).withColumn("version", F.lit(batch_id + 1).cast("long")), batch_id)
        fresh.unpersist()

    return run(captures, on_batch, checkpoint, once)
