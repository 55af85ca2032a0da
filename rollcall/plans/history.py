"""The JSON check as it stood on each past run date, for an audit of verdict history."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.validate import dob_ok, id_ok
from rollcall.operators.as_of import as_of
from rollcall.operators.captures import current_by_key, current_responses
from rollcall.operators.registry import lookup, with_parsed_body, with_parsed_page
from rollcall import rules as R
from rollcall.plans.verify import computed_once, html_remark, json_remark, resolve, stage
from rollcall.sources.stores import current_table

_PAYLOAD = ["unreadable", "no_record", "no_licences", "licences"]
_PAGE = ["has_div", "no_record", "readable", "licences"]


def _first_run(received: Column, ends: list[int]) -> Column:
    """Index of the first run whose end (UTC micros) is after ``received``."""

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(received < F.lit(ends[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(ends))


def _newest_per_interval(captures: DataFrame, landed_at: str, payload: list[str], run_dates: list[dt.date]) -> DataFrame:
    """Each key's newest capture among those that landed between two successive run dates.

    ``first_run`` is the index of the first run that could see it. A key
    keeps at most one row per run, whatever the number of its captures.
    """
    epoch = dt.date(1970, 1, 1)
    ends = [((d - epoch).days + 1) * 86_400_000_000 for d in sorted(run_dates)]
    landed = captures.withColumn("first_run", _first_run(F.unix_micros(landed_at), ends)).filter(F.col("first_run") < len(ends))
    return current_by_key(landed, payload, key=["nric", "birth", "first_run"])


def _as_of_runs(drivers: DataFrame, answers: DataFrame, payload: list[str], run_dates: list[dt.date]) -> DataFrame:
    """Roster rows once per run date, each with its key's newest answer that landed by the end of that day.

    ``answers`` holds at most one row per key and run. They are gathered
    per key, the roster is joined once, and each run then takes the newest
    of the answers it could see.
    """
    answer = F.struct("captured_at", "capture_id", "first_run", *payload)
    per_key = answers.groupBy("nric", "birth").agg(F.collect_list(answer).alias("_answers"))
    dates = F.array(*[F.lit(d) for d in sorted(run_dates)])
    runs = lookup(drivers, per_key).select("*", F.posexplode(dates).alias("_run", "run_date"))
    seen = runs.withColumn("_a", F.array_max(F.filter("_answers", lambda a: a["first_run"] <= F.col("_run"))))
    return seen.select(*drivers.columns, "run_date", *[F.col("_a")[c].alias(c) for c in ("capture_id", *payload)])


def verify_json_as_of_runs(drivers: DataFrame, api_captures: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """run_date, row_no, expiry, remarks: each run's JSON verdict from the captures received by the end of that day (UTC)."""
    answers = with_parsed_body(_newest_per_interval(api_captures, "received_at", ["body"], run_dates))
    staged = stage(_as_of_runs(drivers, answers, _PAYLOAD, run_dates), R.JSON_RULES)
    return resolve(staged, json_remark(), R.JSON_RULES).select("run_date", "row_no", "expiry", "remarks")


def verify_html_as_of_runs(drivers: DataFrame, page_captures: DataFrame, run_dates: list[dt.date]) -> DataFrame:
    """run_date, row_no, expiry, remarks: each run's page verdict from the pages captured by the end of that day (UTC).

    Pages are read before they are reduced, so that only their few fields move between tasks.
    """
    pages = with_parsed_page(page_captures.select("nric", "birth", "capture_id", "captured_at", "html"))
    answers = _newest_per_interval(pages, "captured_at", _PAGE, run_dates)
    staged = stage(_as_of_runs(drivers, answers, _PAGE, run_dates), R.HTML_RULES)
    return resolve(staged, html_remark(R.HTML_RULES), R.HTML_RULES).select("run_date", "row_no", "expiry", "remarks")


def merge_new_captures(api_captures: DataFrame, cutoff, store_path: str, buckets: int = 64) -> DataFrame:
    """Build the stored current-response table from captures landed by ``cutoff``, then merge the later ones into it.

    Returns the stored table after the merge; it equals current_responses
    over all captures for any cutoff, and merging the same rows again
    changes nothing.
    """
    cols = ["nric", "birth", "capture_id", "captured_at", "http_status", "body"]
    table = current_table(store_path, buckets)
    table.start(current_responses(api_captures.filter(F.col("received_at") <= F.lit(cutoff))).select(*cols))
    table.add(current_responses(api_captures.filter(F.col("received_at") > F.lit(cutoff))).select(*cols), 1)
    return table.read(api_captures.sparkSession)


def _changes(verdicts: DataFrame, *within: str) -> DataFrame:
    """Rows whose verdict differs from the one before it, by time."""
    earlier = F.lag(F.struct("verdict")).over(Window.partitionBy("row_no", *within).orderBy("captured_at"))
    return verdicts.withColumn("_earlier", earlier).filter(~F.col("_earlier").eqNullSafe(F.struct("verdict"))).drop("_earlier")


def _verdicts(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """row_no, day, captured_at and verdict (remarks, expiry) by each readable capture of a roster row with a valid key."""
    valid = drivers.filter(id_ok(F.col("nric")) & dob_ok(F.col("birth"))).select("row_no", "nric", "birth", "type", "car_type")
    answers = with_parsed_body(api_captures.select("nric", "birth", "capture_id", "captured_at", "body")).drop("body")
    rules = replace(R.JSON_RULES, reconcile=False)
    checked = resolve(stage(valid.join(answers, ["nric", "birth"]), rules), json_remark(rules), rules)
    checked = computed_once(checked.select("row_no", "capture_id", "captured_at", "remarks", "expiry"), "remarks", "expiry")
    readable = checked.filter(~F.col("remarks").eqNullSafe(F.lit(R.ERROR)))
    verdict = F.max_by(F.struct("remarks", "expiry"), "capture_id").alias("verdict")
    return readable.groupBy("row_no", F.to_date("captured_at").alias("day"), "captured_at").agg(verdict)


def _periods(verdicts: DataFrame) -> DataFrame:
    """Successive captures with one verdict as one period.

    Repeats are dropped within each day first, so a key with very many
    captures is spread over tasks.
    """
    periods = _changes(_changes(verdicts, "day"))
    until = F.lead("captured_at").over(Window.partitionBy("row_no").orderBy("captured_at"))
    return periods.select("row_no", F.col("captured_at").alias("valid_from"), until.alias("valid_to"), "verdict.remarks", "verdict.expiry")


def verdict_history(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Periods in which a driver's registry verdict stayed the same: row_no, valid_from, valid_to, remarks, expiry.

    Every readable capture of a valid key counts from its capture time; the
    stored expiry plays no part.
    """
    return _periods(_verdicts(drivers, api_captures))


def time_to_clearance(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Share of failing drivers who are still not cleared after so many days, by what they failed for first.

    A driver's unbroken periods of failing are one spell. Spells that have
    not ended count for as long as they were seen to last, so that the
    estimate (Kaplan-Meier) is not made from the quickly cleared alone.
    Returns cause, days, at_risk (spells that lasted as long), cleared (on
    that day) and still_failing.
    """
    verdicts = _verdicts(drivers, api_captures)
    periods = _periods(verdicts)
    seen = verdicts.groupBy("row_no").agg(F.max("captured_at").alias("_seen"))
    row = Window.partitionBy("row_no").orderBy("valid_from")
    failing, before = F.col("remarks").isNotNull(), F.lag(F.col("remarks").isNotNull(), 1, False).over(row)
    # a spell begins where failing does, and ends where the next period without remarks begins
    turns = periods.withColumn("_before", before).filter(failing != F.col("_before"))
    ended = turns.withColumn("_cleared", F.lead("valid_from").over(row)).filter(failing).join(seen, "row_no")
    lasted = F.unix_micros(F.coalesce("_cleared", "_seen")) - F.unix_micros("valid_from")
    spells = ended.select(F.col("remarks").alias("cause"), F.floor(lasted / 86_400_000_000).cast("int").alias("days"), F.col("_cleared").isNotNull().alias("_ended"))
    lengths = spells.groupBy("cause", "days").agg(F.count("*").alias("_n"), F.count_if("_ended").alias("cleared"))
    by_length = Window.partitionBy("cause").orderBy("days")
    at_risk = F.sum("_n").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    found = lengths.withColumn("at_risk", at_risk).filter("cleared > 0")
    left = F.product(1 - F.col("cleared") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return found.select("cause", "days", "at_risk", "cleared", left.alias("still_failing"))


def source_disagreement_history(drivers: DataFrame, api_captures: DataFrame, page_captures: DataFrame) -> DataFrame:
    """Each JSON answer whose verdict differs from that of the latest page before it, for every roster row of its key.

    Returns row_no, answered_at, capture_id, page_at, page_id and both
    verdicts. The same rules judge both, so only what the registry showed
    can differ; the stored expiry plays no part. Pages at the very time of an
    answer count as before it. Answers and pages that cannot be read, and
    answers before the first page, are left out.
    """
    shown = ["capture_id", "captured_at", *_PAYLOAD]
    # copies are dropped once bodies and pages are read: that keeps the filters after it from reading them again
    answers = with_parsed_body(api_captures.select("nric", "birth", "capture_id", "captured_at", "body")).drop("body").dropDuplicates(["capture_id"])
    pages = with_parsed_page(page_captures.select("nric", "birth", "capture_id", "captured_at", "html")).drop("html").dropDuplicates(["capture_id"]).filter("readable or no_record")
    empty = F.coalesce(F.size("licences") == 0, F.lit(False))
    pages = pages.withColumns({"unreadable": F.lit(False), "no_licences": empty, "licences": F.when(~empty, F.col("licences"))}).select("nric", "birth", *shown)
    met = as_of(answers.filter("not unreadable").select("nric", "birth", *shown), pages, ["nric", "birth"], "captured_at", "capture_id").filter("latest is not null")
    both = met.select("nric", "birth", *(F.col(c).alias(f"json_{c}") for c in shown), *(F.col(f"latest.{c}").alias(f"html_{c}") for c in shown))
    rules = replace(R.JSON_RULES, reconcile=False)
    checked = stage(drivers.join(both, ["nric", "birth"]), rules, ("json_", "html_"))
    for source in ("json_", "html_"):
        checked = resolve(checked, json_remark(rules, source), rules, source, source)
    verdicts = ["json_remarks", "json_expiry", "html_remarks", "html_expiry"]
    found = computed_once(checked.select(
        "row_no", F.col("json_captured_at").alias("answered_at"), F.col("json_capture_id").alias("capture_id"),
        F.col("html_captured_at").alias("page_at"), F.col("html_capture_id").alias("page_id"), *verdicts,
    ), *verdicts)
    same = F.col("json_remarks").eqNullSafe(F.col("html_remarks")) & F.col("json_expiry").eqNullSafe(F.col("html_expiry"))
    unread = F.lit(R.ERROR).eqNullSafe(F.col("json_remarks")) | F.lit(R.ERROR).eqNullSafe(F.col("html_remarks"))
    return found.filter(~same & ~unread)
