"""Collated reports over past runs' exported shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.exports import Split, collate, file_headers, lines_from_files, run_date_of, shard_result_lines
from rollcall.sources.sinks import read_csv, write_csv, write_table


def backfill_reports(lines: DataFrame) -> DataFrame:
    """Every past run's collated report in one table; run_date from the run folder."""
    return collate(lines).rows


def latest_report(lines: DataFrame) -> DataFrame:
    """Rows of the newest run that has at least one readable shard result file; empty if none."""
    files = file_headers(shard_result_lines(lines)).filter("readable").select(run_date_of(F.col("file")).alias("run_date"))
    newest = files.agg(F.max("run_date")).scalar()
    return backfill_reports(lines).filter(F.col("run_date") == newest)


def run_over_run_changes(reports: DataFrame) -> DataFrame:
    """Rows whose remarks differ between the two newest runs of a collated report table.

    Only the two newest run dates (two values) reach the driver. Each row's
    distinct remarks per run are paired; a row has at most as many distinct
    remarks as there are remark values, so the pairing stays small.
    """
    empty = reports.sparkSession.createDataFrame(
        [], "row_no bigint, prev_run_date date, new_run_date date, prev_remarks string, new_remarks string"
    )
    newest = [r[0] for r in reports.select("run_date").distinct().orderBy(F.col("run_date").desc()).limit(2).collect()]
    if len(newest) < 2:
        return empty
    new_date, prev_date = newest

    def remarks_of(d, alias):
        return (
            reports.filter((F.col("run_date") == F.lit(d)) & F.col("row_no").isNotNull())
            .select("row_no", F.col("remarks").alias(alias))
            .distinct()
        )

    pairs = remarks_of(prev_date, "prev_remarks").join(remarks_of(new_date, "new_remarks"), "row_no")
    return pairs.filter(~F.col("prev_remarks").eqNullSafe(F.col("new_remarks"))).select(
        "row_no",
        F.lit(prev_date).alias("prev_run_date"),
        F.lit(new_date).alias("new_run_date"),
        "prev_remarks",
        "new_remarks",
    )


REPORT_SCHEMA = (
    "file string, line_no bigint, row_no bigint, name string, nric string, birth string, type string, "
    "car_type bigint, vl_expiry_date string, company string, vehicle_no string, expiry string, source string, "
    "remarks string, run_date date"
)
REPORT_COLUMNS = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]


def publish(split: Split, out_root: str) -> DataFrame:
    """Write collated rows as header CSV per run_date and the quarantined files beside them.

    Inputs are only read; the output root is separate from them. Every run
    date present in the input is replaced in both outputs, also by nothing:
    a repaired file leaves quarantine, and a file that became unreadable
    leaves the report. Returns the written report as read back.
    """
    spark = split.rows.sparkSession
    write_csv(split.rows.select(*REPORT_COLUMNS), f"{out_root}/reports", ["run_date"])
    quarantined = split.quarantine.withColumn("run_date", run_date_of(F.col("file")))
    write_table(quarantined, f"{out_root}/quarantine", ["run_date"])
    # one value per run folder written; as a partition filter it limits the read-back to those folders
    dates, kept_back = (sorted(r[0] for r in d.select("run_date").distinct().collect()) for d in (split.rows, quarantined))
    for day in set(kept_back) - set(dates):
        write_csv(split.rows.limit(0).select(*REPORT_COLUMNS).drop("run_date"), f"{out_root}/reports/run_date={day}")
    for day in set(dates) - set(kept_back):
        write_table(quarantined.limit(0).drop("run_date"), f"{out_root}/quarantine/run_date={day}")
    back = read_csv(spark, f"{out_root}/reports", REPORT_SCHEMA)
    return back.filter(F.col("run_date").isin(dates)).select(
        "file", "line_no", "run_date", *[c for c in REPORT_COLUMNS if c not in ("file", "line_no", "run_date")]
    )


def collate_files(spark, files_root: str, out_root: str) -> DataFrame:
    """Collate the shard result files found below ``files_root`` (a tree of ``data/<run date>/...`` folders) into ``out_root``."""
    return publish(collate(lines_from_files(spark, files_root)), out_root)


def repeat_failures(reports: DataFrame) -> DataFrame:
    """Drivers who failed the newest run, with the runs they have failed in succession up to it.

    A driver passed a run if any of its rows there has no remarks. Runs that
    do not list the driver are skipped. Each driver is first reduced to one
    entry per run, so its array is as long as the number of runs.
    """
    newest = reports.agg(F.max("run_date")).scalar()
    per_run = reports.filter("row_no is not null").groupBy("row_no", "run_date").agg(
        F.bool_or(F.col("remarks").isNull()).alias("passed"), F.array_sort(F.collect_set("remarks")).alias("remarks")
    )
    runs = per_run.groupBy("row_no").agg(
        F.max(F.when(F.col("passed"), F.col("run_date"))).alias("last_pass"), F.collect_list(F.struct("run_date", "remarks")).alias("runs")
    )
    since = F.filter("runs", lambda r: F.col("last_pass").isNull() | (r["run_date"] > F.col("last_pass")))
    failed = runs.select("row_no", since.alias("failed")).withColumn("last", F.array_max("failed"))
    return failed.filter(F.col("last")["run_date"] == newest).select(
        "row_no", F.col("last")["run_date"].alias("last_run"), F.col("last")["remarks"].alias("remarks"),
        F.size("failed").alias("failed_runs"), F.array_min("failed")["run_date"].alias("failing_since"),
    )
