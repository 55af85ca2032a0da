"""Registry answers as tables: parsed bodies, extracted pages, exploded licences, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from rollcall.functions.registry_json import with_parsed_body
from rollcall.operators.captures import KEY


def explode_licences(parsed_current: DataFrame) -> DataFrame:
    """One row per licence element of readable answers: nric, birth, capture_id, pos, type, status, expiryDate."""
    usable = parsed_current.filter(~F.col("unreadable") & F.col("licences").isNotNull())
    exploded = usable.select(*KEY, "capture_id", F.posexplode("licences").alias("pos0", "lic"))
    return exploded.select(
        *KEY,
        "capture_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("lic")["type"].alias("type"),
        F.col("lic")["status"].alias("status"),
        F.col("lic")["expiryDate"].alias("expiryDate"),
    )


def lookup(roster: DataFrame, answers: DataFrame, spread_by: str = "row_no") -> DataFrame:
    """Left join each roster row to the answer for its exact (nric, birth).

    Repeated roster rows stay; null keys never match. ``answers`` must be
    unique per key (a current-capture table), so no row is added. The join
    is sort-merge at scale, broadcast when adaptive execution measures the
    answer side small.

    Roster rows with a null key part would all hash to one reducer. Their
    join key is replaced by a salt (a hash of ``spread_by``) so they scatter
    over all reducers, and the join condition requires both key parts to be
    non-null, so a salted row matches nothing whatever the salt. The answer
    side keeps its plain key, so its partitioning from the de-duplication is
    reused. A hot non-null key on the roster side is split by adaptive skew
    handling, as the answer side holds one row per key.
    """
    salt = F.concat(F.lit("\u0000"), F.xxhash64(spread_by).cast("string"))
    left = roster.withColumn("_kn", F.coalesce(F.col("nric"), salt)).withColumn("_kb", F.coalesce(F.col("birth"), salt))
    right = answers.withColumnRenamed("nric", "_an").withColumnRenamed("birth", "_ab")
    cond = (
        (left["_kn"] == right["_an"]) & (left["_kb"] == right["_ab"])
        & left["nric"].isNotNull() & left["birth"].isNotNull()
    )
    return left.join(right, cond, "left").drop("_kn", "_kb", "_an", "_ab")


def lookup_registry(drivers: DataFrame, current: DataFrame) -> DataFrame:
    """row_no, nric, birth and the matched current capture's id and time."""
    answers = current.select(*KEY, "capture_id", "captured_at")
    return lookup(drivers.select("row_no", *KEY), answers).select("row_no", *KEY, "capture_id", "captured_at")


QUARANTINE = ["capture_id", *KEY, "captured_at", "http_status", "body"]


def read_answers(api_captures: DataFrame) -> DataFrame:
    """Each distinct capture with its flags and licences; only unreadable ones keep their body.

    Written once, it serves both the parsed answers and the quarantine.
    """
    distinct = api_captures.select(*QUARANTINE).dropDuplicates(["capture_id"])
    return with_parsed_body(distinct).withColumn("body", F.when(F.col("unreadable"), F.col("body")))


def unreadable_captures(api_captures: DataFrame) -> DataFrame:
    """Quarantine: each distinct capture whose body cannot be read, with its key, time, status and body."""
    return read_answers(api_captures).filter("unreadable").select(*QUARANTINE)
