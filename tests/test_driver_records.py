"""Key repair, verdict history, repeated failures and saved queries against plain Python versions."""

import os
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from rollcall import jobs
from rollcall.operators.repairs import repaired_birth, repaired_id
from rollcall.plans.verify import verify_html
from rollcall.sources.exports import read_roster_csv
from tests.conftest import rows_of
from tests.test_verify_brute import check_json, dob_ok, id_ok


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


# made up for the test: identity numbers and birth dates with slips of writing
@pytest.mark.parametrize("repair, written, want", [
    (repaired_id, " s1234567a\t", "S1234567A"), (repaired_id, "X1234567A", None), (repaired_id, "S123 4567A", None),
    (repaired_id, "ſ1234567A", None), (repaired_id, None, None), (repaired_birth, " 1980/2/3 ", "03-02-1980"),
    (repaired_birth, "3/2/1980", "03-02-1980"), (repaired_birth, "31-02-1980", None), (repaired_birth, "1980/02-03", None),
    (repaired_birth, " 1-02-1980", " 1-02-1980"), (repaired_birth, "0000-01-01", None), (repaired_birth, "", None),
])
def test_repairs(spark, repair, written, want):
    df = spark.createDataFrame([(written,)], "v string")
    assert df.select(repair(df.v)).first()[0] == want


def test_repaired_rows(spark, root):
    rejected = {d["row_no"] for d in jobs.load_table(spark, root, "drivers").collect() if not (id_ok(d["nric"]) and dob_ok(d["birth"]))}
    readable = {(r["nric"], r["birth"]) for r in jobs.verify.parsed_current_responses(jobs.load_table(spark, root, "api_captures")).filter("not unreadable").collect()}
    rows = jobs.repair_roster_keys(spark, root).collect()
    assert sorted(r["row_no"] for r in rows) == sorted(rejected)
    assert all(r["has_answer"] == ((r["fixed_nric"], r["fixed_birth"]) in readable) for r in rows)


def test_verdict_history(spark, root):
    captures = defaultdict(dict)
    for c in jobs.load_table(spark, root, "api_captures").collect():
        captures[c["nric"], c["birth"]][c["capture_id"]] = c
    want = []
    for d in jobs.load_table(spark, root, "drivers").collect():
        at, key = {}, (d["nric"], d["birth"])
        for _, c in sorted(captures[key].items()) if id_ok(d["nric"]) and dob_ok(d["birth"]) else ():
            verdict = check_json(d, {key: c}, rec=False)
            if verdict[0] != "Error":
                at[c["captured_at"]] = verdict
        times = sorted(at)
        starts = [t for i, t in enumerate(times) if i == 0 or at[t] != at[times[i - 1]]]
        want += [(d["row_no"], t, end, *at[t]) for t, end in zip(starts, [*starts[1:], None])]
    assert rows_of(jobs.verdict_history(spark, root), ["row_no", "valid_from"]) == sorted(want, key=lambda r: (str(r[0]), str(r[1])))


def test_time_to_clearance(spark, root):
    """Spells of failing walked through row by row, and the share still failing multiplied up."""
    periods, seen = defaultdict(list), {}
    for r in jobs.verdict_history(spark, root).collect():
        periods[r["row_no"]].append(r)
    for r in jobs.history._verdicts(jobs.load_table(spark, root, "drivers"), jobs.load_table(spark, root, "api_captures")).collect():
        seen[r["row_no"]] = max(r["captured_at"], seen.get(r["row_no"], r["captured_at"]))
    spells = []
    for row_no, own in periods.items():
        begun = None
        for p in [*sorted(own, key=lambda p: p["valid_from"]), None]:
            if begun and (p is None or p["remarks"] is None):
                spells.append((begun["remarks"], ((p["valid_from"] if p else seen[row_no]) - begun["valid_from"]).days, p is not None))
                begun = None
            elif p and not begun and p["remarks"] is not None:
                begun = p
    want, left = {}, defaultdict(lambda: 1.0)
    for cause, days in sorted({(c, n) for c, n, ended in spells if ended}):
        at_risk, cleared = sum(c == cause and n >= days for c, n, _ in spells), spells.count((cause, days, True))
        left[cause] *= 1 - cleared / at_risk
        want[cause, days] = (at_risk, cleared, pytest.approx(left[cause]))
    assert want and {(r["cause"], r["days"]): tuple(r)[2:] for r in jobs.time_to_clearance(spark, root).collect()} == want


def test_repeat_failures(spark, root):
    reports = jobs.reports.backfill_reports(jobs.load_table(spark, root, "export_lines")).collect()
    runs = defaultdict(lambda: defaultdict(set))
    for r in reports:
        if r["row_no"] is not None:
            runs[r["row_no"]][r["run_date"]].add(r["remarks"])
    newest, want = max(r["run_date"] for r in reports), []
    for row_no, by_date in runs.items():
        failed = []
        for day in sorted(by_date, reverse=True):
            if None in by_date[day]:
                break
            failed.append(day)
        if failed and failed[0] == newest:
            want.append((row_no, newest, sorted(by_date[newest]), len(failed), failed[-1]))
    assert rows_of(jobs.repeat_failures(spark, root), ["row_no"]) == sorted(want, key=lambda r: str(r[0]))


def test_saved_query(spark, root):
    drivers = jobs.load_table(spark, root, "drivers")
    company = drivers.filter("company is not null").first()["company"]
    assert rows_of(jobs.roster_query(spark, root), ["row_no"]) == rows_of(drivers, ["row_no"])
    assert rows_of(jobs.roster_query(spark, root, company=company), ["row_no"]) == rows_of(drivers.filter(drivers.company == company), ["row_no"])
    assert jobs.roster_query(spark, root, company="' or '1' = '1").isEmpty()
    with pytest.raises(AnalysisException, match="UNBOUND_SQL_PARAMETER"):
        jobs.roster_query(spark, root, "select * from {drivers} where company = :owner")


def test_extract_headers_are_checked_first(spark):
    lines = lambda *rows: spark.createDataFrame(rows, "file string, line_no bigint, line string")
    with pytest.raises(ValueError, match="lacks nric"):
        read_roster_csv(lines(("a/drivers.csv", 1, "row_no,name")))
    split = read_roster_csv(lines(("a/drivers.csv", 1, "row_no,nric"), ("a/drivers.csv", 2, "1,x"), ("b/drivers.csv", 2, "1,x")))
    assert [r["file"] for r in split.rows.collect()] == ["a/drivers.csv"]
    assert [(r["file"], r["reason"]) for r in split.quarantine.collect()] == [("b/drivers.csv", "no header")]


def test_pages_do_not_move_between_tasks(spark, root):
    plan = verify_html(jobs.load_table(spark, root, "drivers"), jobs.load_table(spark, root, "page_captures"))._jdf.queryExecution().executedPlan()
    found = plan.toString().split("Exchange")
    assert len(found) > 1 and not any("html#" in part.split("\n")[1] for part in found[1:])
