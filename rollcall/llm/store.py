"""Intermediate tables, written to the shared work folder so that lost executors never cost more than one step."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import work_dir

#: Environment of the executors' Python: where this package lies, and, so that
#: reused workers return the memory of large arrays instead of holding it, when
#: to take and give back memory in blocks of its own.
WORKER_ENVIRONMENT = {
    "PYTHONPATH": str(Path(__file__).resolve().parents[2]),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(8 << 20),
}


#: Paths written so far within each open ``passing_tables`` block, the innermost last.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def saved(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    This cuts the lineage, computes each step once, and gives the planner the
    true size of the table, from which it picks broadcast or shuffle joins.
    With ``keep`` the table outlives the innermost ``passing_tables`` block.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/rollcall/llm/{name}-{uuid.uuid4().hex}"
    blocks = _written.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``saved`` wrote within the block when it ends, also by an error.

    What is used after the block must be saved with ``keep``, and then
    belongs to the block around this one, if there is one.
    """
    written: list[str] = []
    token = _written.set((*_written.get(), written))
    try:
        yield
    finally:
        _written.reset(token)
        context = spark.sparkContext
        for path in written:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Prepare the session for Arrow functions over ``df``.

    They take ``rows`` rows at a time, so that batches of long texts stay
    small in memory, and run in ``WORKER_ENVIRONMENT``, except for variables
    that the session sets itself.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    environment = df.sparkSession.sparkContext.environment
    for name, value in WORKER_ENVIRONMENT.items():
        environment.setdefault(name, value)
    return df
