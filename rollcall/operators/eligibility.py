"""Keeping the licences that fit each driver's category and vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.verdict import allowed_types, eligible_licences


def match_eligible(drivers: DataFrame, parsed_current: DataFrame) -> DataFrame:
    """row_no, type_ok, n_licences, eligible, n_eligible for rows with a readable licence list."""
    answers = parsed_current.filter(~F.col("unreadable") & F.col("licences").isNotNull()).select(
        "nric", "birth", "licences"
    )
    joined = drivers.select("row_no", "nric", "birth", "type", "car_type").join(answers, ["nric", "birth"], "inner")
    allowed = allowed_types(F.col("type"), F.col("car_type"))
    eligible = F.when(allowed.isNotNull(), eligible_licences(F.col("licences"), allowed))
    return joined.select(
        "row_no",
        allowed.isNotNull().alias("type_ok"),
        F.size("licences").cast("int").alias("n_licences"),
        eligible.alias("eligible"),
        F.when(allowed.isNotNull(), F.size(eligible)).cast("int").alias("n_eligible"),
    )
