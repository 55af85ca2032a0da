"""Streaming jobs: current responses, verdict tables, live outcome counts, quarantine.

Each job adds a batch's rows to stored tables (``sources.stores``) under the
batch's number. What a batch adds depends only on its input and on earlier
batches, so a batch replayed after a failure ends in the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.captures import KEY, current_by_key, current_responses
from rollcall.operators.registry import unreadable_captures, with_parsed_body, with_parsed_page
from rollcall.plans.verify import check_html, check_json
from rollcall.sources.stores import DEFAULT_BUCKETS, Store, current_table, newest, summed

CAPTURE_COLUMNS = ["nric", "birth", "capture_id", "captured_at", "http_status", "body"]
VERDICT_VERSION = ["_captured_at", "_capture_id"]
GROUP = ["type", "remarks"]


def run(stream: DataFrame, on_batch, checkpoint: str, once: bool = True):
    """Start a foreachBatch query; with ``once`` process what has landed and stop."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def quarantine_table(path: str, buckets: int = DEFAULT_BUCKETS) -> Store:
    """Each distinct unreadable capture once."""
    return Store(path, ["capture_id"], newest(["capture_id"], ["captured_at"]), buckets)


def verdict_table(path: str, buckets: int = DEFAULT_BUCKETS) -> Store:
    """Each roster row's verdict from the newest capture of its key, with that capture's time and id."""
    return Store(path, ["row_no"], newest(["row_no"], VERDICT_VERSION), buckets)


def counts_table(path: str) -> Store:
    """Rows and distinct IDs per (type, remarks), kept by adding up changes."""
    return Store(path, GROUP, summed(GROUP, ["n_rows", "n_ids"]), 1)


def _ids_table(path: str, buckets: int) -> Store:
    key = [*GROUP, "nric"]
    return Store(path, key, summed(key, ["n"]), buckets)


def _empty(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], like.schema)


def current_responses_stream(captures: DataFrame, store: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True):
    """Keep the current JSON response per key in ``current_table(store)`` as captures land (late ones included)."""
    table = current_table(store, buckets)
    table.start(_empty(captures.select(*CAPTURE_COLUMNS)))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(current_responses(batch).select(*CAPTURE_COLUMNS), batch_id)

    return run(captures, on_batch, checkpoint, once)


def unreadable_captures_stream(captures: DataFrame, store: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True):
    """Keep each distinct unreadable capture in ``quarantine_table(store)`` once, however late it or its copies land."""
    table = quarantine_table(store, buckets)
    table.start(unreadable_captures(_empty(captures)))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(unreadable_captures(batch), batch_id)

    return run(captures, on_batch, checkpoint, once)


def _verdict_stream(
    drivers: DataFrame, captures: DataFrame, payload: str, parse: Callable, check: Callable,
    verdicts: str, checkpoint: str, buckets: int, once: bool, counts: str | None = None,
):
    """Adds, per batch, the verdicts that its captures give the roster rows of their keys.

    A verdict depends on one roster row and one capture, so it carries the
    capture's time and id: the newest wins, whatever the landing order, and
    no table of current captures is needed.
    """
    table = verdict_table(verdicts, buckets)
    roster = Store(f"{verdicts}_roster", KEY, lambda rows: rows, buckets)
    roster.start(drivers)
    unseen = drivers.withColumns({"_captured_at": F.lit(None).cast("timestamp"), "_capture_id": F.lit(None).cast("bigint")})
    table.start(check(unseen, parse(_empty(captures))))
    if counts is not None:
        _start_counts(table, counts, buckets, drivers)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        answers = current_by_key(batch, [payload]).persist()
        versions = answers.select(*KEY, F.col("captured_at").alias("_captured_at"), F.col("capture_id").alias("_capture_id"))
        rows = roster.read(drivers.sparkSession, answers).join(versions, KEY).select(*unseen.columns)
        fresh = check(rows, parse(answers)).persist()
        if counts is not None:
            _add_counts(table, fresh, counts, buckets, batch_id)
        table.add(fresh, batch_id)
        fresh.unpersist()
        answers.unpersist()

    return run(captures, on_batch, checkpoint, once)


def verify_json_stream(drivers: DataFrame, captures: DataFrame, verdicts: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True):
    """Maintain ``verdict_table(verdicts)`` from the newest JSON capture of each key as captures land."""
    return _verdict_stream(drivers, captures, "body", with_parsed_body, check_json, verdicts, checkpoint, buckets, once)


def verify_html_stream(drivers: DataFrame, pages: DataFrame, verdicts: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True):
    """Maintain ``verdict_table(verdicts)`` from the newest page of each key as page captures land."""
    return _verdict_stream(drivers, pages, "html", with_parsed_page, check_html, verdicts, checkpoint, buckets, once)


def remark_counts_stream(
    drivers: DataFrame, captures: DataFrame, verdicts: str, counts: str, checkpoint: str, buckets: int = DEFAULT_BUCKETS, once: bool = True,
):
    """``verify_json_stream`` that also keeps ``counts_table(counts)``, to which each batch adds its changes."""
    return _verdict_stream(drivers, captures, "body", with_parsed_body, check_json, verdicts, checkpoint, buckets, once, counts)


def _start_counts(table: Store, counts: str, buckets: int, drivers: DataFrame) -> None:
    ids = table.read(drivers.sparkSession).groupBy(*GROUP, "nric").agg(F.count(F.lit(1)).alias("n"))
    _ids_table(f"{counts}_ids", buckets).start(ids)
    counts_table(counts).start(ids.groupBy(*GROUP).agg(F.sum("n").alias("n_rows"), F.count("nric").alias("n_ids")))


def _add_counts(table: Store, fresh: DataFrame, counts: str, buckets: int, batch_id: int) -> None:
    """Add what ``fresh`` verdicts change: rows leave the group of their old verdict and enter that of the new one."""
    spark = fresh.sparkSession
    key = [*GROUP, "nric"]
    old = table.read(spark, fresh, batch_id).join(fresh.select("row_no"), "row_no", "left_semi").select(*fresh.columns)
    new = table.merge(old.unionByName(fresh))
    moves = old.select(*key, F.lit(-1).alias("n")).unionByName(new.select(*key, F.lit(1).alias("n")))
    changes = moves.groupBy(*key).agg(F.sum("n").alias("n")).filter("n != 0").persist()
    ids = _ids_table(f"{counts}_ids", buckets)
    held = ids.read(spark, changes, batch_id).withColumnRenamed("n", "held").alias("h")
    both = changes.alias("c").join(held, [F.col(f"c.{k}").eqNullSafe(F.col(f"h.{k}")) for k in key], "left")
    before = F.coalesce("held", F.lit(0))
    present = ((before + F.col("n")) > 0).cast("bigint") - (before > 0).cast("bigint")
    per_row = both.select(*[F.col(f"c.{k}").alias(k) for k in GROUP], "n", F.when(F.col("c.nric").isNotNull(), present).otherwise(0).alias("ids"))
    counts_table(counts).add(per_row.groupBy(*GROUP).agg(F.sum("n").alias("n_rows"), F.sum("ids").alias("n_ids")), batch_id)
    ids.add(changes, batch_id)
    changes.unpersist()
