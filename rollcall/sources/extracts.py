"""Stored roster extracts whose differences are found without reading what is equal.

An extract is stored in ranges of row_no, with a digest of each range beside
them. Two extracts are compared by their digests first; only ranges that
differ are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.sinks import write_table

ROWS_PER_RANGE = 10_000


def store_extract(extract: DataFrame, path: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Write ``extract`` (row_no and any other columns) below ``path``; extracts to be compared need equal ranges."""
    columns = sorted(extract.columns)
    write_table(extract.withColumn("range", F.floor(F.col("row_no") / rows_per_range)), f"{path}/rows", ["range"], replace_all=True)
    stored = extract.sparkSession.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in extract.schema)}, range bigint").parquet(f"{path}/rows")
    # nulls are told apart from empty values, and sums don't depend on the order of rows
    row = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    parts = [F.sum(F.conv(F.substring(F.sha2(row, 256), start, 15), 16, 10).cast("decimal(38,0)")).alias(f"part{start}") for start in (1, 16, 31)]
    write_table(stored.groupBy("range").agg(F.count("*").alias("n_rows"), *parts), f"{path}/digests")


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """Numbers of the ranges that are not equal in both extracts; at most one number per range reaches the driver."""
    before, after = (spark.read.parquet(f"{p}/digests") for p in (old, new))
    once = before.unionByName(after).groupBy(*before.columns).count().filter("count = 1")
    return sorted(r["range"] for r in once.select("range").distinct().collect())


def extract_differences(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Roster rows that were added, removed or changed between two stored extracts.

    Returns row_no (unique in an extract), change, and changed_columns,
    ascending, for changed rows. Nulls are equal to each other only.
    """
    ranges = differing_ranges(spark, old, new)
    before, after = (spark.read.parquet(f"{p}/rows").filter(F.col("range").isin(ranges)).drop("range") for p in (old, new))
    columns = sorted({*before.columns, *after.columns} - {"row_no"})
    pack = lambda df, name: df.select("row_no", F.struct(*(F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns)).alias(name))
    both = pack(before, "old").join(pack(after, "new"), "row_no", "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select("row_no", change.alias("change"), F.when(change == "changed", changed).alias("changed_columns"))
    return found.filter("change != 'changed' or size(changed_columns) > 0")
