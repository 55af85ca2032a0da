"""Exported CSV files, stored one text line per row (file, line_no, line).

Past runs left CSV files under ``data/<run date>/<batch>/``: the roster
extract ``drivers.csv``, 40 shard results ``vl_check_<Mon>_<n>.csv`` (some
re-written under ``rerun/``) and the trial output ``drivers_checked.csv``.
Their headers differ by run, so every line is bound to its *own* file's
header by name rather than by position.

Headers are one row per file; lines are joined to them on ``file``.
Adaptive execution broadcasts the header side when it measures it small
and otherwise splits a file that holds a large share of lines (skew join),
so one huge file does not land in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.csv_text import csv_fields, field, to_long

ROSTER_COLUMNS = ("row_no", "name", "nric", "birth", "type", "car_type", "vl_expiry_date", "company", "vehicle_no")
RESULT_COLUMNS = (*ROSTER_COLUMNS, "expiry", "source", "remarks")
_INTEGER_COLUMNS = ("row_no", "car_type")

_RUN_DATE = r"(?:^|/)data/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_BATCH = r"(?:^|/)data/[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)/"
_SHARD_NAME = r"^vl_check_[A-Za-z]{3}_([0-9]+)\.csv\z"


@dataclass(frozen=True)
class Split:
    """Rows that were read, and the quarantined ones with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def base_name(file: Column) -> Column:
    return F.regexp_extract(file, r"([^/]*)\z", 1)


def run_date_of(file: Column) -> Column:
    return F.try_to_date(F.nullif(F.regexp_extract(file, _RUN_DATE, 1), F.lit("")), "yyyy-MM-dd")


def batch_of(file: Column) -> Column:
    return F.nullif(F.regexp_extract(file, _BATCH, 1), F.lit(""))


def is_shard_file(file: Column) -> Column:
    return base_name(file).rlike(_SHARD_NAME)


def shard_number(file: Column) -> Column:
    return F.regexp_extract(base_name(file), _SHARD_NAME, 1).try_cast("int")


def in_rerun(file: Column) -> Column:
    """Shard file sits in the batch folder's ``rerun/`` subfolder."""
    return file.rlike(r"(?:^|/)data/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+/rerun/[^/]*\z")


def in_batch_folder(file: Column) -> Column:
    """File sits directly in a batch folder or in its ``rerun/`` subfolder."""
    return file.rlike(r"(?:^|/)data/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+/(?:rerun/)?[^/]*\z")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header fields, field count and whether it names ``nric``."""
    heads = lines.filter(F.col("line_no") == 1).select("file", csv_fields(F.col("line")).alias("header"))
    return heads.select(
        "file",
        "header",
        F.size("header").alias("n_header"),
        F.coalesce(F.array_contains("header", "nric"), F.lit(False)).alias("readable"),
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: readable, data lines, and data lines whose field count differs from the header's.

    Lines are first reduced per (file, field count), so no line-level join is needed.
    """
    per_count = (
        lines.select("file", (F.col("line_no") == 1).alias("is_header"), F.size(csv_fields(F.col("line"))).alias("n_fields"),
                     F.when(F.col("line_no") == 1, F.coalesce(F.array_contains(csv_fields(F.col("line")), "nric"), F.lit(False))).alias("has_nric"))
        .groupBy("file", "is_header", "n_fields")
        .agg(F.count(F.lit(1)).alias("n"), F.max("has_nric").alias("has_nric"))
    )
    header_n = F.max(F.when(F.col("is_header"), F.col("n_fields")))
    return (
        per_count.groupBy("file")
        .agg(
            F.coalesce(F.max(F.when(F.col("is_header"), F.col("has_nric"))), F.lit(False)).alias("readable"),
            F.coalesce(F.sum(F.when(~F.col("is_header"), F.col("n"))), F.lit(0)).alias("data_lines"),
            header_n.alias("n_header"),
            F.collect_list(F.when(~F.col("is_header"), F.struct("n_fields", "n"))).alias("_counts"),
        )
        .select(
            "file",
            "readable",
            F.col("data_lines").cast("bigint").alias("data_lines"),
            F.coalesce(
                F.aggregate(
                    F.filter("_counts", lambda c: c["n_fields"] != F.col("n_header")), F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"]
                ),
                F.lit(0).cast("bigint"),
            ).alias("n_bad"),
        )
    )


def bound_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1) of readable files with their fields and their file's header."""
    heads = file_headers(lines).filter("readable").select("file", "header", "n_header")
    data = lines.filter(F.col("line_no") > 1).select("file", "line_no", csv_fields(F.col("line")).alias("fields"))
    return data.join(heads, "file")


def typed_columns(columns: tuple[str, ...]) -> list[Column]:
    out = []
    for name in columns:
        raw = field(F.col("fields"), F.col("header"), name)
        out.append((to_long(raw) if name in _INTEGER_COLUMNS else raw).alias(name))
    return out


def read_roster_csv(lines: DataFrame) -> Split:
    """Roster extract files (base name ``drivers.csv``) as typed roster rows.

    Lines whose field count differs from their header's, and lines of files
    without a header, are quarantined. Headers are checked before any row is
    read: one without ``nric`` raises ``ValueError``.
    """
    extract = lines.filter(base_name(F.col("file")) == "drivers.csv")
    heads = file_headers(extract)
    lacking = heads.filter(~F.col("readable")).first()
    if lacking is not None:
        raise ValueError(f"roster extract header lacks nric: {lacking['file']}")
    data = extract.filter(F.col("line_no") > 1).select("file", "line_no", "line", csv_fields(F.col("line")).alias("fields"))
    joined = data.join(heads, "file", "left")
    rows = joined.filter(F.size("fields") == F.col("n_header")).select("file", "line_no", *typed_columns(ROSTER_COLUMNS))
    reason = F.when(F.col("n_header").isNull(), "no header").when(F.size("fields") != F.col("n_header"), "field count differs from header")
    bad = joined.select("file", "line_no", "line", reason.alias("reason")).filter("reason is not null")
    return Split(rows, bad)


def shard_result_lines(lines: DataFrame) -> DataFrame:
    """Lines of shard result files (base name ``vl_check*.csv``) anywhere under a run folder."""
    name = base_name(F.col("file"))
    return lines.filter(name.startswith("vl_check") & name.endswith(".csv") & run_date_of(F.col("file")).isNotNull())


def collate(lines: DataFrame) -> Split:
    """Every data line of readable shard result files, bound by header name, with its run_date.

    Rerun copies and duplicates stay; header-only files add nothing; files
    whose first line names no ``nric`` are quarantined with a reason.
    """
    shard_lines = shard_result_lines(lines)
    bound = bound_lines(shard_lines)
    rows = bound.select("file", "line_no", run_date_of(F.col("file")).alias("run_date"), *typed_columns(RESULT_COLUMNS))
    heads = file_headers(shard_lines)
    all_files = shard_lines.select("file").distinct()
    quarantine = all_files.join(heads.select("file", "readable"), "file", "left").filter(
        ~F.coalesce(F.col("readable"), F.lit(False))
    ).select("file", F.lit("no header").alias("reason"))
    return Split(rows, quarantine)


def collate_report(lines: DataFrame, run_date) -> Split:
    """The collated report of one run date (a ``datetime.date``)."""
    of_run = lines.filter(run_date_of(F.col("file")) == F.lit(run_date))
    split = collate(of_run)
    return Split(split.rows.withColumn("run_date", F.lit(run_date)), split.quarantine)


def unreadable_export_files(lines: DataFrame) -> DataFrame:
    """CSV files that cannot be read: no usable header, or lines whose field count differs."""
    csv = lines.filter(base_name(F.col("file")).endswith(".csv"))
    summary = file_summary(csv)
    return summary.filter(~F.col("readable") | (F.col("n_bad") > 0)).select(
        "file",
        F.when(~F.col("readable"), F.lit("no header")).otherwise(F.lit("bad lines")).alias("reason"),
        F.when(F.col("readable"), F.col("n_bad")).alias("n_bad"),
    )


def run_completeness(lines: DataFrame) -> DataFrame:
    """Per (run_date, batch): shards present, header-only, unreadable and rerun shard files, data rows, extract present."""
    f = F.col("file")
    files = file_summary(lines).select(
        "file", "readable", "data_lines",
        run_date_of(f).alias("run_date"), batch_of(f).alias("batch"),
        (is_shard_file(f) & in_batch_folder(f)).alias("is_shard"), shard_number(f).alias("n"),
        in_rerun(f).alias("rerun"), (base_name(f) == "drivers.csv").alias("is_extract"),
    ).filter(F.col("run_date").isNotNull() & F.col("batch").isNotNull())
    shard = F.col("is_shard")
    ok = shard & F.col("readable")
    return files.groupBy("run_date", "batch").agg(
        F.countDistinct(F.when(ok, F.col("n"))).cast("int").alias("shards_present"),
        F.count(F.when(ok & (F.col("data_lines") == 0), 1)).cast("int").alias("header_only"),
        F.count(F.when(shard & ~F.col("readable"), 1)).cast("int").alias("unreadable"),
        F.count(F.when(shard & F.col("rerun"), 1)).cast("int").alias("rerun_files"),
        F.coalesce(F.sum(F.when(ok, F.col("data_lines"))), F.lit(0)).cast("bigint").alias("data_rows"),
        F.max(F.col("is_extract")).alias("has_extract"),
    )


def _without_scheme(path: Column) -> Column:
    """A file URI or path without its scheme and authority (``file:``, ``hdfs://host``)."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def lines_from_files(spark, root: str, pattern: str = "*.csv") -> DataFrame:
    """(file, line_no, line) for every line of the files matching ``pattern`` below ``root``.

    ``file`` is the path below ``root``. Files are read as text splits in
    parallel; a line's number is its rank within its split (ordered as
    read) plus the lines of the file's earlier splits, so no task has to
    hold a whole file. An empty file is one empty line, so header checks
    quarantine it instead of losing it. A record whose quoted field spans
    lines becomes several lines (such records are not supported).
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(root)
    raw = text.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    ranked = raw.withColumn("_rank", F.row_number().over(Window.partitionBy("_path", "_start").orderBy("_seq")))
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    base = _without_scheme(F.lit(root.rstrip("/") + "/"))
    path = _without_scheme(F.col("_path"))
    rel = F.when(path.startswith(base), F.expr("substring(_p, length(_b) + 1)")).otherwise(path)
    lines = (
        ranked.join(offsets, ["_path", "_start"])
        .withColumn("_p", path)
        .withColumn("_b", base)
        .select(rel.alias("file"), (F.col("_offset") + F.col("_rank")).cast("bigint").alias("line_no"), "line")
    )
    # Files without lines give no read split; they are the listed files that produced no line.
    # The listing is the scan's own file index, which Spark already holds on the driver.
    listed = spark.createDataFrame([(p,) for p in text.inputFiles()], "_path string").withColumn("_n", _without_scheme(F.col("_path")))
    with_lines = raw.select(_without_scheme(F.col("_path")).alias("_n")).distinct()
    empty = (
        listed.join(with_lines, "_n", "left_anti")
        .withColumn("_p", path)
        .withColumn("_b", base)
        .select(rel.alias("file"), F.lit(1).cast("bigint").alias("line_no"), F.lit("").alias("line"))
    )
    return lines.unionByName(empty)
