"""Summaries over verdicts, captures and licences: the report and monitoring figures.

All are grouped aggregates with map-side partial aggregation; distinct
counts are exact (``count(distinct)`` expands to a two-level aggregate
keyed by the counted value, so a hot group is still spread over tasks)
unless the name says approximate, where HyperLogLog++ and the
Greenwald-Khanna quantile sketch keep the state per group constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import rules as R
from rollcall.functions.validate import dob_ok, id_ok
from rollcall.operators.captures import KEY

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def remark_summary(verdicts: DataFrame) -> DataFrame:
    """Rows and distinct non-null IDs per (type, remarks); null is its own group."""
    return verdicts.groupBy("type", "remarks").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("nric").alias("n_ids")
    )


def expiry_corrections(verdicts: DataFrame) -> DataFrame:
    """Rows whose stored expiry disagrees with the registry, with the found value."""
    return verdicts.filter(F.col("remarks") == R.MISMATCH).select("row_no", "nric", "birth", "vl_expiry_date", "expiry")


def approx_distinct_ids_by_remark(verdicts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null IDs and exact rows per remarks value."""
    return verdicts.groupBy("remarks").agg(
        F.approx_count_distinct("nric", rsd).cast("double").alias("approx_ids"), F.count(F.lit(1)).alias("n_rows")
    )


def duplicate_roster_keys(drivers: DataFrame) -> DataFrame:
    """IDs on two or more roster rows, with their birth-date count and all their row numbers."""
    return (
        drivers.filter(F.col("nric").isNotNull())
        .groupBy("nric")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.countDistinct("birth") + F.max(F.col("birth").isNull().cast("int"))).cast("bigint").alias("n_births"),
            F.sort_array(F.collect_list("row_no")).alias("row_nos"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def lookup_queue(drivers: DataFrame, parsed_current: DataFrame) -> DataFrame:
    """Valid keys still needing a registry call: never captured, or last answer unreadable."""
    keys = (
        drivers.filter(id_ok(F.col("nric")) & dob_ok(F.col("birth")))
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    answers = parsed_current.select(*KEY, F.col("unreadable").alias("_unreadable"), F.lit(True).alias("_seen"))
    joined = keys.join(answers, KEY, "left")
    reason = F.when(F.col("_seen").isNull(), F.lit("no capture")).when(F.col("_unreadable"), F.lit("unreadable"))
    return joined.select(*KEY, reason.alias("reason"), "n_rows").filter(F.col("reason").isNotNull())


def orphan_captures(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Captured keys matching no roster row: distinct captures and the last capture time."""
    per_key = api_captures.groupBy(*KEY).agg(
        F.countDistinct("capture_id").alias("n_captures"), F.max("captured_at").alias("last_captured_at")
    )
    # distinct first: a key repeated on many roster rows is reduced map-side before the anti join
    roster_keys = drivers.select(*KEY).filter(F.col("nric").isNotNull() & F.col("birth").isNotNull()).distinct()
    return per_key.join(roster_keys, KEY, "left_anti")


def capture_outcome(parsed: DataFrame) -> Column:
    return (
        F.when(F.col("unreadable"), F.lit("unreadable"))
        .when(F.col("no_record"), F.lit("no_record"))
        .when(F.col("no_licences"), F.lit("no_licences"))
        .otherwise(F.lit("licences"))
    )


def capture_outcome_daily(parsed_captures: DataFrame) -> DataFrame:
    """Per UTC capture day and outcome: captures and distinct keys (input one row per capture_id)."""
    return (
        parsed_captures.select(utc_date(F.col("captured_at")).alias("day"), capture_outcome(parsed_captures).alias("outcome"), *KEY)
        .groupBy("day", "outcome")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(*KEY).alias("n_keys"))
    )


def approx_capture_delay_quantiles(api_captures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC landing day: exact captures and approximate delay quantiles (seconds)."""
    distinct = api_captures.select("capture_id", "captured_at", "received_at").dropDuplicates(["capture_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("captured_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (
        distinct.groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_captured_keys(api_captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC capture day: exact distinct captures and approximate distinct keys.

    Aggregated apart and joined by day: beside a distinct count, Spark would
    hold one sketch per capture instead of one per day.
    """
    day = utc_date(F.col("captured_at"))
    counts = api_captures.groupBy(day.alias("day")).agg(F.countDistinct("capture_id").alias("n_captures"))
    keys = api_captures.groupBy(day.alias("_day")).agg(
        F.approx_count_distinct(F.struct(*KEY), rsd).cast("double").alias("approx_keys")
    )
    return counts.join(keys, F.col("day").eqNullSafe(F.col("_day"))).drop("_day")


def licence_status_counts(exploded: DataFrame) -> DataFrame:
    """Licence records and distinct keys per (type, status); null is its own group."""
    return exploded.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("n_licences"), F.countDistinct(*KEY).alias("n_keys")
    )


def unlisted_registry_values(exploded: DataFrame, ruleset: R.RuleSet = R.JSON_RULES) -> DataFrame:
    """Licence types and statuses the rules do not know, with their row counts; null counts."""
    known_types = list(ruleset.licence_types)
    known_status = [R.VALID, *ruleset.statuses]
    pairs = F.array(
        F.struct(F.lit("type").alias("kind"), F.col("type").alias("value")),
        F.struct(F.lit("status").alias("kind"), F.col("status").alias("value")),
    )
    unknown = (F.col("p.kind") == "type") & ~F.coalesce(F.col("p.value").isin(*known_types), F.lit(False)) | (
        (F.col("p.kind") == "status") & ~F.coalesce(F.col("p.value").isin(*known_status), F.lit(False))
    )
    return (
        exploded.select(F.explode(pairs).alias("p"))
        .filter(unknown)
        .groupBy(F.col("p.kind").alias("kind"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def expiry_shape(expiry: Column) -> Column:
    return (
        F.when(expiry.isNull(), F.lit("null"))
        .when(expiry == "", F.lit("empty"))
        .when(expiry == R.NOT_APPLICABLE, F.lit("N.A."))
        .when(expiry.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit("yyyy-MM-dd"))
        .when(expiry.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.lit("dd-MM-yyyy"))
        .otherwise(F.lit("other"))
    )


def expiry_format_profile(exploded: DataFrame) -> DataFrame:
    """Licences per (status, expiry shape), to choose a date format."""
    return exploded.groupBy("status", expiry_shape(F.col("expiryDate")).alias("shape")).agg(F.count(F.lit(1)).alias("n"))
