"""Reading the input tables by name from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The parquet table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


ROSTER_TYPES = (
    ("row_no", "bigint"), ("name", "string"), ("nric", "string"), ("birth", "string"), ("type", "string"),
    ("car_type", "bigint"), ("vl_expiry_date", "string"), ("company", "string"), ("vehicle_no", "string"),
)


COMPANY_ROSTER = "select * from {drivers} where :company is null or company = :company"


def roster_query(spark: SparkSession, sql: str, params: dict | None = None, **tables: DataFrame) -> DataFrame:
    """A fresh roster from a parameterised query over catalog tables, views, or ``tables`` named in braces.

    Named parameters are bound by Spark (``:name`` markers), never pasted
    into the text. Roster columns are typed; ``car_type`` goes through a
    decimal so a value written ``3001.0`` is 3001. Other columns pass through.
    """
    df = spark.sql(sql, args=params or {}, **tables)
    cols = []
    for name in df.columns:
        kind = dict(ROSTER_TYPES).get(name)
        if kind == "bigint":
            cols.append(F.col(name).cast("string").try_cast("decimal(38,6)").try_cast("bigint").alias(name))
        elif kind:
            cols.append(F.col(name).cast(kind).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
