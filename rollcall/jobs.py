"""Runnable jobs: each reads the input tables under ``root`` and returns its result.

``root`` is a folder holding ``<table>.parquet`` for the tables a job
reads (drivers, api_captures, page_captures, export_lines, cipher_keys).
Each job is a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.registry_json import PARSED_COLUMNS
from rollcall.functions.validate import dob_ok, id_ok
from rollcall.operators import profiling
from rollcall.operators.answer_schema import response_schema_changes as _response_schema_changes
from rollcall.operators.captures import current_pages as _current_pages
from rollcall.operators.captures import current_responses as _current_responses
from rollcall.operators.eligibility import match_eligible as _match_eligible
from rollcall.operators.near_misses import near_miss_keys as _near_miss_keys
from rollcall.operators.registry import explode_licences as _explode
from rollcall.operators.registry import extract_html_tables as _extract_html_tables
from rollcall.operators.registry import lookup_registry as _lookup_registry
from rollcall.operators.registry import QUARANTINE, read_answers, with_parsed_body
from rollcall.operators.repairs import repair_roster_keys as _repair_roster_keys
from rollcall.operators.shards import assign_shards as _assign_shards
from rollcall.operators.shards import shard_manifest as _shard_manifest
from rollcall.plans import anonymous, erasure, history, monthly, reports, verify
from rollcall.session import configure, job_dir
from rollcall.sources import exports, extracts, protect
from rollcall.sources.sinks import write_table
from rollcall.sources.tables import COMPANY_ROSTER, read_table
from rollcall.sources.tables import roster_query as _roster_query

RUN_DATES = [dt.date(2026, 7, 6), dt.date(2026, 8, 3), dt.date(2026, 9, 7), dt.date(2026, 10, 5), dt.date(2026, 11, 2), dt.date(2026, 12, 7)]


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The input table ``name`` under ``root``, with the session configured for the jobs."""
    configure(spark)
    return read_table(spark, root, name)


def validate_id(spark: SparkSession, root: str) -> DataFrame:
    """row_no, nric and whether the identity number has the accepted shape."""
    d = load_table(spark, root, "drivers")
    return d.select("row_no", "nric", id_ok(F.col("nric")).alias("id_ok"))


def validate_dob(spark: SparkSession, root: str) -> DataFrame:
    """row_no, birth and whether it is a real day-month-year date."""
    d = load_table(spark, root, "drivers")
    return d.select("row_no", "birth", dob_ok(F.col("birth")).alias("dob_ok"))


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """The one current JSON capture per lookup key."""
    return _current_responses(load_table(spark, root, "api_captures"))


def current_pages(spark: SparkSession, root: str) -> DataFrame:
    """The one current HTML page capture per lookup key."""
    return _current_pages(load_table(spark, root, "page_captures"))


def parse_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct JSON capture's readability and record flags and licence list; unreadable captures are written to quarantine."""
    out = job_dir(spark, "responses", root)
    write_table(read_answers(load_table(spark, root, "api_captures")), f"{out}/answers")
    answers = spark.read.parquet(f"{out}/answers")
    write_table(answers.filter("unreadable").select(*QUARANTINE), f"{out}/quarantine")
    return answers.select("capture_id", *PARSED_COLUMNS)


def extract_html_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct page capture's results-area flags and licence list."""
    return _extract_html_tables(load_table(spark, root, "page_captures"))


def lookup_registry(spark: SparkSession, root: str) -> DataFrame:
    """Each roster row with the id and time of its current JSON capture."""
    return _lookup_registry(load_table(spark, root, "drivers"), _current_responses(load_table(spark, root, "api_captures")))


def match_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Each roster row's eligible licences from its readable current capture."""
    return _match_eligible(load_table(spark, root, "drivers"), verify.parsed_current_responses(load_table(spark, root, "api_captures")))


def explode_licences(spark: SparkSession, root: str) -> DataFrame:
    """One row per licence record of the readable current captures."""
    return _explode(verify.parsed_current_responses(load_table(spark, root, "api_captures")))


def licence_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current licence records per (type, status)."""
    return profiling.licence_status_counts(explode_licences(spark, root))


def unlisted_registry_values(spark: SparkSession, root: str) -> DataFrame:
    """Licence types and statuses the check rules do not know."""
    return profiling.unlisted_registry_values(explode_licences(spark, root))


def expiry_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """How current licence expiries are written, per status."""
    return profiling.expiry_format_profile(explode_licences(spark, root))


def verify_json(spark: SparkSession, root: str) -> DataFrame:
    """The JSON licence check of every roster row."""
    return verify.verify_json(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"))


def verify_html(spark: SparkSession, root: str) -> DataFrame:
    """The HTML-page licence check of every roster row."""
    return verify.verify_html(load_table(spark, root, "drivers"), load_table(spark, root, "page_captures"))


def verify_preview(spark: SparkSession, root: str) -> DataFrame:
    """The 50-row trial check; the whole extract and the checked rows are written as dated CSV."""
    out = job_dir(spark, "trial", root)
    return monthly.trial_run(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), RUN_DATES[-1], out)


def compare_json_html(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose JSON and HTML verdicts disagree."""
    return verify.compare_json_html(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), load_table(spark, root, "page_captures"))


def expiry_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose stored expiry disagrees with the registry."""
    return profiling.expiry_corrections(verify_json(spark, root))


def remark_summary(spark: SparkSession, root: str) -> DataFrame:
    """Check outcomes per driver category."""
    return profiling.remark_summary(verify_json(spark, root))


def approx_distinct_ids_by_remark(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers per check outcome."""
    return profiling.approx_distinct_ids_by_remark(verify_json(spark, root))


def latest_valid_expiry_by_date(spark: SparkSession, root: str, expiry_format: str = "yyyy-MM-dd") -> DataFrame:
    """Chronological expiry of passing rows, beside the string maximum."""
    return verify.latest_valid_expiry_by_date(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), expiry_format)


def lookup_queue(spark: SparkSession, root: str) -> DataFrame:
    """Valid keys that still need a registry call."""
    return profiling.lookup_queue(load_table(spark, root, "drivers"), verify.parsed_current_responses(load_table(spark, root, "api_captures")))


def duplicate_roster_keys(spark: SparkSession, root: str) -> DataFrame:
    """IDs on more than one roster row."""
    return profiling.duplicate_roster_keys(load_table(spark, root, "drivers"))


def orphan_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured keys that match no roster row."""
    return profiling.orphan_captures(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"))


def capture_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily registry-call outcomes."""
    a = load_table(spark, root, "api_captures").dropDuplicates(["capture_id"])
    return profiling.capture_outcome_daily(with_parsed_body(a.select("capture_id", "nric", "birth", "captured_at", "body")))


def approx_capture_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily approximate landing-delay quantiles."""
    return profiling.approx_capture_delay_quantiles(load_table(spark, root, "api_captures"))


def approx_distinct_captured_keys(spark: SparkSession, root: str) -> DataFrame:
    """Daily approximate distinct captured keys."""
    return profiling.approx_distinct_captured_keys(load_table(spark, root, "api_captures"))


def assign_shards(spark: SparkSession, root: str, n: int = 40) -> DataFrame:
    """row_no and its export shard."""
    return _assign_shards(load_table(spark, root, "drivers").select("row_no"), n)


def shard_manifest(spark: SparkSession, root: str, n: int = 40) -> DataFrame:
    """Size and row range of every export shard."""
    return _shard_manifest(assign_shards(spark, root, n), n)


def verify_json_as_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """The JSON verdict of every roster row as it stood on each past run date."""
    return history.verify_json_as_of_runs(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), RUN_DATES)


def read_roster_csv(spark: SparkSession, root: str) -> DataFrame:
    """Roster extract CSV lines as typed roster rows; malformed lines are written to quarantine."""
    split = exports.read_roster_csv(load_table(spark, root, "export_lines"))
    write_table(split.quarantine, f"{job_dir(spark, 'extract_files', root)}/quarantine")
    return split.rows


def collate_report(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1]) -> DataFrame:
    """One run's shard results gathered into a dated report, written as header CSV (quarantine beside it)."""
    out = job_dir(spark, "collate", root)
    return reports.publish(exports.collate_report(load_table(spark, root, "export_lines"), run_date), out)


def backfill_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every past run's collated report, written as one report per run date."""
    out = job_dir(spark, "backfill", root)
    return reports.publish(exports.collate(load_table(spark, root, "export_lines")), out)


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest collated report."""
    return reports.latest_report(load_table(spark, root, "export_lines"))


def run_over_run_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose outcome changed between the two newest reports."""
    return reports.run_over_run_changes(reports.backfill_reports(load_table(spark, root, "export_lines")))


def unreadable_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Exported CSV files that cannot be read."""
    return exports.unreadable_export_files(load_table(spark, root, "export_lines"))


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Missing, empty, unreadable and rerun shard files per run folder."""
    return exports.run_completeness(load_table(spark, root, "export_lines"))


def extract_roster(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1]) -> DataFrame:
    """Write the dated roster extract below the work folder and return it as written."""
    out = job_dir(spark, "monthly", root)
    return monthly.extract_roster(load_table(spark, root, "drivers"), run_date, out)


def monthly_vl_check(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1], encrypt: bool = True) -> DataFrame:
    """A whole monthly cycle (extract, check, shard files, report) with nric and birth encrypted in the files."""
    out = job_dir(spark, "monthly", root)
    keys = load_table(spark, root, "cipher_keys") if encrypt else None
    return monthly.monthly_vl_check(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), run_date, out, keys)


def rerun_shards(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1], shards: frozenset[int] = frozenset({3, 17})) -> DataFrame:
    """Rerun two shards of a finished JSON run and return the run's whole results folder."""
    out = job_dir(spark, "rerun", root)
    drivers, caps = load_table(spark, root, "drivers"), load_table(spark, root, "api_captures")
    monthly.write_shard_results(monthly.checked_shards(drivers, caps), out, run_date)
    return monthly.rerun_shards(drivers, caps, run_date, set(shards), out)


def resume_verify_html(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1]) -> DataFrame:
    """Finish (or start) the browser-page run of a date, skipping shards already recorded as done."""
    out = job_dir(spark, "html_run", root)
    return monthly.resume_verify_html(load_table(spark, root, "drivers"), load_table(spark, root, "page_captures"), run_date, out)


def encrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """The roster with nric and birth sealed under the active key."""
    return protect.encrypt_columns(load_table(spark, root, "drivers"), load_table(spark, root, "cipher_keys"))


def decrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    """The sealed roster opened again; equals the roster."""
    return protect.decrypt_columns(encrypt_columns(spark, root), load_table(spark, root, "cipher_keys"))


def merge_new_captures(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Stored current responses built up to ``cutoff`` with later captures merged in by key."""
    store = f"{job_dir(spark, 'merge', root)}/{uuid.uuid4().hex}/current"
    return history.merge_new_captures(load_table(spark, root, "api_captures"), cutoff, store)


def expiring_licences(spark: SparkSession, root: str, run_date: dt.date = RUN_DATES[-1], days: int = 60) -> DataFrame:
    """Drivers whose valid licence runs out within ``days`` of the run date."""
    return verify.expiring_licences(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), run_date, days)


def verify_html_as_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """The page verdict of every roster row as it stood on each past run date."""
    return history.verify_html_as_of_runs(load_table(spark, root, "drivers"), load_table(spark, root, "page_captures"), RUN_DATES)


def roster_query(spark: SparkSession, root: str, sql: str = COMPANY_ROSTER, company: str | None = None) -> DataFrame:
    """A fresh roster by a saved query, by default of one company, or of all when ``company`` is None."""
    return _roster_query(spark, sql, {"company": company}, drivers=load_table(spark, root, "drivers"))


def repair_roster_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lookup keys with slips of writing put right."""
    return _repair_roster_keys(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"))


def repeat_failures(spark: SparkSession, root: str) -> DataFrame:
    """Drivers who keep failing the monthly check, and since when."""
    return reports.repeat_failures(reports.backfill_reports(load_table(spark, root, "export_lines")))


def verdict_history(spark: SparkSession, root: str) -> DataFrame:
    """Since when each driver has had which registry verdict."""
    return history.verdict_history(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"))


def near_miss_keys(spark: SparkSession, root: str) -> DataFrame:
    """Drivers without licences at the registry, with the captured keys they were probably meant to have."""
    path = f"{job_dir(spark, 'known_keys', root)}/keys"
    answers = verify.parsed_current_responses(load_table(spark, root, "api_captures"))
    write_table(answers.filter("licences is not null").select("nric", "birth"), path)
    return _near_miss_keys(load_table(spark, root, "drivers"), spark.read.parquet(path))


def source_disagreement_history(spark: SparkSession, root: str) -> DataFrame:
    """When JSON answers and the pages before them gave a driver different verdicts."""
    return history.source_disagreement_history(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"), load_table(spark, root, "page_captures"))


def time_to_clearance(spark: SparkSession, root: str) -> DataFrame:
    """How long failing drivers take to be cleared, by cause."""
    return history.time_to_clearance(load_table(spark, root, "drivers"), load_table(spark, root, "api_captures"))


def extract_differences(spark: SparkSession, root: str, old: dt.date = RUN_DATES[-2], new: dt.date = RUN_DATES[-1]) -> DataFrame:
    """Roster rows that were added, removed or changed between the extracts of two past runs."""
    lines = load_table(spark, root, "export_lines")
    out = job_dir(spark, "stored_extracts", root)
    for day in (old, new):
        rows = exports.read_roster_csv(lines.filter(F.col("file").contains(f"/{day.isoformat()}/"))).rows
        extracts.store_extract(rows.drop("file", "line_no").dropna(subset=["row_no"]).dropDuplicates(["row_no"]), f"{out}/{day.isoformat()}")
    return extracts.extract_differences(spark, f"{out}/{old.isoformat()}", f"{out}/{new.isoformat()}")


def anonymous_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Check outcomes by groups of at least ``k`` drivers, for a report that can be shared."""
    return anonymous.anonymous_report(verify_json(spark, root), job_dir(spark, "anonymous", root), k)


def response_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    """The members and types seen in the registry's JSON answers, with when they were first and last seen."""
    return _response_schema_changes(load_table(spark, root, "api_captures"), job_dir(spark, "answer_schema", root))


def erase_departed_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What is stored about drivers who have left the roster; the data without it is written to the work folder."""
    tables = (load_table(spark, root, name) for name in ("drivers", "api_captures", "page_captures", "export_lines"))
    return erasure.erase_departed_drivers(*tables, job_dir(spark, "erasure", root))
