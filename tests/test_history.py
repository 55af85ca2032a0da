"""The as-of-runs check equals the JSON check rerun on each date's landed captures."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rollcall.plans.history import verify_json_as_of_runs
from rollcall.plans.verify import verify_json
from rollcall.sources.tables import read_table

RUNS = [dt.date(2026, 7, 6), dt.date(2026, 9, 7), dt.date(2026, 12, 7)]


def test_as_of_runs_matches_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    d, caps = read_table(spark, root, "drivers"), read_table(spark, root, "api_captures")
    got = verify_json_as_of_runs(d, caps, RUNS).cache()
    assert got.count() == len(RUNS) * d.count()
    for rd in RUNS:
        end = dt.datetime.combine(rd + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        want = verify_json(d, caps.filter(F.col("received_at") < F.lit(end))).select("row_no", "expiry", "remarks")
        mine = got.filter(F.col("run_date") == F.lit(rd)).select("row_no", "expiry", "remarks")
        assert mine.exceptAll(want).count() == 0
        assert want.exceptAll(mine).count() == 0
    got.unpersist()


def test_html_as_of_runs_matches_brute_force(spark, data_dir):
    from rollcall.plans.history import verify_html_as_of_runs
    from rollcall.plans.verify import verify_html

    root = os.path.join(data_dir, "odd")
    d, pages = read_table(spark, root, "drivers"), read_table(spark, root, "page_captures")
    got = verify_html_as_of_runs(d, pages, RUNS).cache()
    assert got.count() == len(RUNS) * d.count()
    for rd in RUNS:
        end = dt.datetime.combine(rd + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        want = verify_html(d, pages.filter(F.col("captured_at") < F.lit(end))).select("row_no", "expiry", "remarks")
        mine = got.filter(F.col("run_date") == F.lit(rd)).select("row_no", "expiry", "remarks")
        assert mine.exceptAll(want).count() == 0
        assert want.exceptAll(mine).count() == 0
    got.unpersist()


def test_compare_and_queue_by_composition(spark, data_dir):
    from rollcall.operators.captures import current_pages, current_responses
    from rollcall.operators.profiling import lookup_queue
    from rollcall.plans.verify import compare_json_html, parsed_current_responses, verify_html
    from rollcall.functions.validate import dob_ok, id_ok

    root = os.path.join(data_dir, "odd")
    d = read_table(spark, root, "drivers")
    caps, pages = read_table(spark, root, "api_captures"), read_table(spark, root, "page_captures")
    both = (
        d.select("row_no", "nric", "birth")
        .join(current_responses(caps).select("nric", "birth"), ["nric", "birth"])
        .join(current_pages(pages).select("nric", "birth"), ["nric", "birth"])
        .select("row_no")
    )
    j = verify_json(d, caps).select("row_no", F.col("remarks").alias("json_remarks"), F.col("expiry").alias("json_expiry"))
    h = verify_html(d, pages).select("row_no", F.col("remarks").alias("html_remarks"), F.col("expiry").alias("html_expiry"))
    want = both.join(j, "row_no").join(h, "row_no").filter(
        ~(F.col("json_remarks").eqNullSafe(F.col("html_remarks")) & F.col("json_expiry").eqNullSafe(F.col("html_expiry")))
    )
    got = compare_json_html(d, caps, pages)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0

    parsed = parsed_current_responses(caps)
    queue = {(r["nric"], r["birth"]): (r["reason"], r["n_rows"]) for r in lookup_queue(d, parsed).collect()}
    valid = d.filter(id_ok(F.col("nric")) & dob_ok(F.col("birth")))
    readable = {(r["nric"], r["birth"]) for r in parsed.filter(~F.col("unreadable")).collect()}
    seen = {(r["nric"], r["birth"]) for r in parsed.collect()}
    counts = {}
    for r in valid.collect():
        counts[(r["nric"], r["birth"])] = counts.get((r["nric"], r["birth"]), 0) + 1
    want_q = {k: ("no capture" if k not in seen else "unreadable", n) for k, n in counts.items() if k not in readable}
    assert queue == want_q


def test_expiring_licences_window(spark, data_dir):
    from rollcall.plans.verify import expiring_licences, latest_valid_expiry_by_date

    root = os.path.join(data_dir, "odd")
    d, caps = read_table(spark, root, "drivers"), read_table(spark, root, "api_captures")
    run = dt.date(2026, 12, 7)
    dated = {r["row_no"]: r["expiry_date"] for r in latest_valid_expiry_by_date(d, caps).collect()}
    want = {k: (v - run).days for k, v in dated.items() if v is not None and 0 <= (v - run).days <= 60}
    got = {r["row_no"]: r["days_left"] for r in expiring_licences(d, caps, run, 60).collect()}
    assert got == want
