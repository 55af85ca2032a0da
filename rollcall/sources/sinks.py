"""Writing and reading header CSV outputs with partition folders.

Outputs are written once per stage and read back by the next stage, which
cuts lineage (a lost executor recomputes from the written files, not from
the raw captures). Partitioned writes use dynamic partition overwrite, so a
rerun replaces only the partitions it writes. Spark stages files under the
output's ``_temporary`` folder and moves them at job commit, so a failed
job leaves no partial partition visible.

CSV options keep values exact: no white-space trimming, double-quote
escaping, an unquoted empty field is null and a quoted one is the empty
string, records may contain newlines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
_READ = {**_CSV, "multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}


def _rebalanced(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows of one output partition into few tasks before a partitioned write.

    The rebalance hint shuffles by the partition columns and lets adaptive
    execution merge small partitions and split large ones, so each output
    folder gets a few files instead of one per task, and no folder is
    written by a single oversized task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, replace_all: bool = False) -> None:
    """Write header CSV under ``path``; with ``partition_by``, replace only the partitions written unless ``replace_all``."""
    writer = _rebalanced(df, partition_by).write.mode("overwrite").options(**_CSV)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read header CSV written by ``write_csv`` with an explicit schema (partition columns included)."""
    return spark.read.schema(schema).options(**_READ).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace_all: bool = False) -> None:
    """Write parquet; with ``partition_by``, replace only the partitions written unless ``replace_all``."""
    writer = _rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.parquet(path)


def read_table_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
