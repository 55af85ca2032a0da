"""The licence checks: JSON calls, browser pages, and the 50-row trial run.

Each is one lazy plan: dedupe the captures to the current one per key
(a partial aggregate), parse it, left join the roster on the exact key,
and resolve the verdict with array expressions inside the joined row. The
only data movement is the de-duplication shuffle and the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import rules as R
from rollcall.functions.html_page import PARSED_COLUMNS
from rollcall.functions.validate import dob_ok, id_ok
from rollcall.functions.verdict import allowed_types, eligible_licences, licence_remark, missing_reason, reconcile, valid_expiry
from rollcall.operators.captures import current_by_key, current_responses
from rollcall.operators.registry import lookup, with_parsed_body, with_parsed_page

_PARSED = ("capture_id", "unreadable", "no_record", "no_licences", "licences")


def with_eligible(joined: DataFrame, prefix: str = "") -> DataFrame:
    """Adds ``<prefix>_eligible``: the answer's licences that fit the row's driver (computed once)."""
    allowed = allowed_types(F.col("type"), F.col("car_type"))
    return joined.withColumn(prefix + "_eligible", eligible_licences(F.col(prefix + "licences"), allowed))


def parsed_current_responses(api_captures: DataFrame) -> DataFrame:
    """current_responses with its body parsed (body kept)."""
    return with_parsed_body(current_responses(api_captures))


def parsed_current_pages(page_captures: DataFrame) -> DataFrame:
    """The current page per key as its extracted fields.

    Pages are read before they are reduced to one per key, so that whole pages never move between tasks.
    """
    return current_by_key(with_parsed_page(page_captures), list(PARSED_COLUMNS))


def key_check(ruleset: R.RuleSet) -> Column:
    return id_ok(F.col("nric")) & dob_ok(F.col("birth")) if ruleset.validate_keys else F.lit(True)


def json_remark(ruleset: R.RuleSet = R.JSON_RULES, prefix: str = "") -> Column:
    """Pre-reconciliation remark over a row staged by ``stage`` (null means the Valid step)."""

    def a(name: str):
        return F.col(prefix + name)

    allowed = allowed_types(F.col("type"), F.col("car_type"))
    return (
        F.when(~F.col("_key_ok"), F.lit(R.INVALID_KEY))
        .when(a("capture_id").isNull() | a("unreadable"), F.lit(R.ERROR))
        .when(a("no_record"), F.lit(R.NO_RECORD))
        .when(a("no_licences"), F.lit(R.NO_VL_RECORD))
        .otherwise(licence_remark(a("licences"), allowed, a("_eligible"), ruleset, check_null_licence=True))
    )


def html_remark(ruleset: R.RuleSet = R.HTML_RULES, prefix: str = "") -> Column:
    """Pre-reconciliation remark over a row joined to a parsed page and staged by ``stage``."""

    def a(name: str):
        return F.col(prefix + name)

    allowed = allowed_types(F.col("type"), F.col("car_type"))
    return (
        F.when(~F.col("_key_ok"), F.lit(R.INVALID_KEY))
        .when(a("capture_id").isNull() | ~a("has_div"), F.lit(R.ERROR))
        .when(a("no_record"), F.lit(R.NO_RECORD))
        .when(~a("readable"), F.lit(R.UNREADABLE_TABLE))
        .otherwise(licence_remark(a("licences"), allowed, a("_eligible"), ruleset, check_null_licence=False))
    )


def stage(joined: DataFrame, ruleset: R.RuleSet, prefixes: tuple[str, ...] = ("",)) -> DataFrame:
    """Adds ``_key_ok`` and each answer's ``_eligible`` in their own projection."""
    staged = joined.withColumn("_key_ok", key_check(ruleset))
    for p in prefixes:
        staged = with_eligible(staged, p)
    return staged


def resolve(staged: DataFrame, remark: Column, ruleset: R.RuleSet, prefix: str = "", name: str = "") -> DataFrame:
    """Adds ``<name>_pre`` (remark before reconciliation) and ``<name>expiry``, then ``<name>remarks``."""
    pre = staged.withColumn(f"_{name}pre", remark)
    found = F.when(F.col(f"_{name}pre").isNull(), valid_expiry(F.col(prefix + "_eligible"), ruleset))
    with_expiry = pre.withColumn(f"{name}expiry", found)
    final = (
        reconcile(F.col(f"_{name}pre"), F.col("vl_expiry_date"), F.col(f"{name}expiry"))
        if ruleset.reconcile
        else F.col(f"_{name}pre")
    )
    return with_expiry.withColumn(f"{name}remarks", final)


def computed_once(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with columns ``names`` in a form that a filter on them can't be moved below, where Spark would compute them again."""
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))


def check_json(roster: DataFrame, parsed: DataFrame, ruleset: R.RuleSet = R.JSON_RULES, remark_col: str = "remarks") -> DataFrame:
    """Roster columns plus expiry and remarks, from parsed current answers."""
    answers = parsed.select("nric", "birth", *_PARSED)
    staged = stage(lookup(roster, answers), ruleset)
    out = resolve(staged, json_remark(ruleset), ruleset)
    return out.select(*roster.columns, "expiry", F.col("remarks").alias(remark_col))


def verify_json(drivers: DataFrame, api_captures: DataFrame) -> DataFrame:
    """Every roster row with its JSON licence verdict (remarks) and found expiry."""
    return check_json(drivers, parsed_current_responses(api_captures))


def check_html(roster: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Roster columns plus expiry, source, remarks and missing_reason, from parsed current pages."""
    answers = parsed_pages.select("nric", "birth", "capture_id", "has_div", "no_record", "readable", "licences")
    staged = stage(lookup(roster, answers), R.HTML_RULES)
    out = resolve(staged, html_remark(R.HTML_RULES), R.HTML_RULES)
    return out.select(
        *roster.columns,
        "expiry",
        F.lit(R.HTML_SOURCE).alias("source"),
        "remarks",
        missing_reason(F.col("nric"), F.col("birth")).alias("missing_reason"),
    )


def verify_html(drivers: DataFrame, page_captures: DataFrame) -> DataFrame:
    """Every roster row with its HTML-page verdict, found expiry, source and missing-key reason."""
    return check_html(drivers, parsed_current_pages(page_captures))


def head_rows(roster: DataFrame, n: int = R.PREVIEW_ROWS, order_by: str = "row_no") -> DataFrame:
    """The first ``n`` roster rows by the order key (a top-n, not a full sort)."""
    return roster.orderBy(order_by).limit(n)


def verify_preview(drivers: DataFrame, api_captures: DataFrame, n: int = R.PREVIEW_ROWS) -> DataFrame:
    """Trial run: the first ``n`` rows, no key validation, no reconciliation, five statuses, ``remark``."""
    head = head_rows(drivers, n)
    # The head is at most n rows, so broadcasting its keys is bounded by n.
    keys = F.broadcast(head.select("nric", "birth").distinct())
    parsed = parsed_current_responses(api_captures.join(keys, ["nric", "birth"], "left_semi"))
    return check_json(head, parsed, R.PREVIEW_RULES, remark_col="remark")


def _prefixed(df: DataFrame, prefix: str, keep: tuple[str, ...] = ("nric", "birth")) -> DataFrame:
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def compare_json_html(drivers: DataFrame, api_captures: DataFrame, page_captures: DataFrame) -> DataFrame:
    """Rows with both a JSON answer and a page whose verdicts differ in remarks or expiry.

    Both answers are joined on the same key, so the roster is shuffled once
    and the second join reuses the first one's partitioning.
    """
    j = _prefixed(parsed_current_responses(api_captures).select("nric", "birth", *_PARSED), "j_")
    h = _prefixed(
        parsed_current_pages(page_captures).select("nric", "birth", "capture_id", "has_div", "no_record", "readable", "licences"),
        "h_",
    )
    joined = drivers.join(j, ["nric", "birth"], "inner").join(h, ["nric", "birth"], "inner")
    staged = stage(joined, R.JSON_RULES, ("j_", "h_"))
    both = resolve(resolve(staged, json_remark(R.JSON_RULES, "j_"), R.JSON_RULES, "j_", "json_"), html_remark(R.HTML_RULES, "h_"), R.HTML_RULES, "h_", "html_")
    out = both.select("row_no", "json_remarks", "json_expiry", "html_remarks", "html_expiry")
    same = F.col("json_remarks").eqNullSafe(F.col("html_remarks")) & F.col("json_expiry").eqNullSafe(F.col("html_expiry"))
    return out.filter(~same)


def strict_date(text: Column, fmt: str) -> Column:
    """Date when ``text`` is exactly ``fmt`` and a real date, else null."""
    d = F.try_to_date(text, fmt)
    return F.when(F.date_format(d, fmt) == text, d)


def latest_valid_expiry_by_date(drivers: DataFrame, api_captures: DataFrame, *expiry_formats: str) -> DataFrame:
    """For rows reaching the Valid step: the string-maximum expiry and the latest real date in one of ``expiry_formats`` (yyyy-MM-dd if none is given)."""
    formats = expiry_formats or ("yyyy-MM-dd",)
    answers = parsed_current_responses(api_captures).select("nric", "birth", *_PARSED)
    staged = stage(lookup(drivers, answers), R.JSON_RULES)
    out = resolve(staged, json_remark(R.JSON_RULES), R.JSON_RULES)
    valid = F.filter(F.col("_eligible"), lambda l: l["status"] == R.VALID)
    latest = F.array_max(F.filter(F.transform(valid, lambda l: F.coalesce(*(strict_date(l["expiryDate"], f) for f in formats))), lambda d: d.isNotNull()))
    return out.filter(F.col("_pre").isNull()).select("row_no", F.col("expiry").alias("expiry_string"), latest.alias("expiry_date"))


def expiring_licences(drivers: DataFrame, api_captures: DataFrame, run_date, days: int = 60, expiry_formats: tuple[str, ...] = ("yyyy-MM-dd", "dd-MM-yyyy")) -> DataFrame:
    """Rows whose latest valid licence expires within ``days`` after ``run_date`` (inclusive), for renewal reminders.

    Uses the chronological expiry of ``latest_valid_expiry_by_date``; dates
    may be written in any of ``expiry_formats``.
    """
    dated = latest_valid_expiry_by_date(drivers, api_captures, *expiry_formats)
    start = F.lit(run_date).cast("date")
    soon = dated.filter((F.col("expiry_date") >= start) & (F.col("expiry_date") <= F.date_add(start, days)))
    roster = drivers.select("row_no", "nric", "name", "type", "company")
    return roster.join(soon, "row_no").select(
        "row_no", "nric", "name", "type", "company", "expiry_date", F.datediff("expiry_date", start).alias("days_left")
    )
