"""Stored tables that batches add to and never rewrite.

Layout below a table's path:

- ``rows/generation=<g>/batch=<b>/bucket=<k>/``: the rows that batch ``b`` added;
- ``generations/``: one row per generation whose first rows are completely written;
- ``schema/``: an empty file with the table's columns.

A batch overwrites its own folder only, so a batch replayed after a failure
replaces just itself and no stored row is ever deleted to make room. The
table's state is a merge of all added rows, such as the newest row per key.
Now and then the state so far becomes the first rows of a new generation,
which readers use once it is recorded as complete. Older generations stay
on disk and may be removed when no reader uses them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.captures import KEY
from rollcall.sources.sinks import read_table_if_exists, write_table

DEFAULT_BUCKETS = 64
FIRST = -1


def newest(key: list[str], version: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge that keeps, per key, the row with the greatest ``version`` columns."""

    def merge(rows: DataFrame) -> DataFrame:
        best = F.max_by(F.struct(*rows.columns), F.struct(*version)).alias("best")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(best).select("best.*")

    return merge


def summed(key: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge that adds up the ``values`` columns per key; a key whose first value comes to zero is gone."""
    return lambda rows: rows.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values]).filter(F.col(values[0]) != 0)


@dataclass(frozen=True)
class Store:
    """The table at ``path``, bucketed by ``key``, whose state is ``merge`` of the rows added to it."""

    path: str
    key: list[str]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = DEFAULT_BUCKETS
    batches_per_generation: int = 100

    def start(self, rows: DataFrame) -> None:
        """Make ``rows`` the first rows, unless the table has been started; a start that failed half way is repeated."""
        if self._generation(rows.sparkSession) is None:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/schema")
            self._begin(rows, 0)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; readers see them once they are complete."""
        self._begin(rows, self._generation(rows.sparkSession) + 1)

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of ``batch``, replacing what an earlier attempt of the same batch added."""
        spark = rows.sparkSession
        generation = self._generation(spark)
        if batch >= generation + self.batches_per_generation:
            self._begin(self.read(spark, before=batch), batch)
            generation = batch
        self._write(rows, generation, batch)

    def read(self, spark: SparkSession, like: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The table's state, or its state before a batch; with ``like``, only the buckets that the keys of ``like`` fall in.

        At most ``buckets`` numbers reach the driver. They become a filter on
        the partition folders, so other buckets are not read.
        """
        schema = spark.read.parquet(f"{self.path}/schema").schema
        stored = spark.read.schema(schema.add("batch", "long").add("bucket", "integer")).parquet(self._folder(self._generation(spark)))
        if before is not None:
            stored = stored.filter(F.col("batch") < before)
        if like is not None:
            stored = stored.filter(F.col("bucket").isin([r[0] for r in like.select(self._bucket()).distinct().collect()]))
        return self.merge(stored.drop("batch", "bucket"))

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _folder(self, generation: int) -> str:
        return f"{self.path}/rows/generation={generation}"

    def _generation(self, spark: SparkSession) -> int | None:
        complete = read_table_if_exists(spark, f"{self.path}/generations", "generation bigint")
        return None if complete is None else complete.agg(F.max("generation")).first()[0]

    def _begin(self, rows: DataFrame, generation: int) -> None:
        self._write(rows, generation, FIRST)
        number = rows.sparkSession.range(generation, generation + 1, 1, 1).withColumnRenamed("id", "generation")
        number.write.mode("append").parquet(f"{self.path}/generations")

    def _write(self, rows: DataFrame, generation: int, batch: int) -> None:
        write_table(rows.select("*", self._bucket()), f"{self._folder(generation)}/batch={batch}", ["bucket"], replace_all=True)


def current_table(path: str, buckets: int = DEFAULT_BUCKETS) -> Store:
    """A stored table of captures that holds the newest one per lookup key."""
    return Store(path, KEY, newest(KEY, ["captured_at", "capture_id"]), buckets)
