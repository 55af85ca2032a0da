"""Verdict cases for the three profiles, each on its own small roster row.

Drivers are TAXI with a valid ID and birth date and a stored expiry of D
unless the case says otherwise. All names and identifiers are made up.
"""

import datetime as dt
import json

import pytest

from rollcall.plans.verify import verify_html, verify_json, verify_preview

TDVL = "Taxi Driver's Vocational Licence (TDVL)"
PDVL = "Private Hire Car Driver's Vocational Licence (PDVL)"
BDVL = "Bus Driver's Vocational Licence (BDVL)"
D = "2030-01-31"
ROSTER = "row_no bigint, name string, nric string, birth string, type string, car_type bigint, vl_expiry_date string, company string, vehicle_no string"
CAPTURES = "capture_id bigint, request_id string, nric string, birth string, captured_at timestamp, received_at timestamp, http_status int, body string"
PAGES = "capture_id bigint, nric string, birth string, captured_at timestamp, html string"
T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def body(*lics, code=1):
    return json.dumps({"status": {"statusCode": code}, "vlInfos": [{"type": t, "status": s, "expiryDate": e} for t, s, e in lics]})


def page(*lics):
    rows = "".join(f"<tr><td>{t.replace(chr(39), '&#39;')}</td><td>{s}</td><td>{e or ''}</td></tr>" for t, s, e in lics)
    return (
        "<html><body><form><table><tr><td>x</td></tr></table></form><div id=\"license-results\"><table>"
        f"<tr><th>VL Type</th><th>Status</th><th>Expiry Date</th></tr>{rows}</table></div></body></html>"
    )


# (case, roster overrides, licences, json (remarks, expiry))
JSON_CASES = [
    (1, {}, [(TDVL, "Valid", D)], (None, D)),
    (2, {}, [(TDVL, "Valid", D), (TDVL, "Valid", "2031-05-01")], ("Mismatched expiry", "2031-05-01")),
    (3, {}, [(TDVL, "Revoked", None), (TDVL, "Valid", D)], (None, D)),
    (4, {"vl_expiry_date": None}, [(TDVL, "Valid", "N.A.")], ("Mismatched expiry", None)),
    (5, {}, [(TDVL, "Valid", "N.A."), (TDVL, "Valid", D)], (None, D)),
    (6, {}, [(TDVL, "Valid", "31-01-2025"), (TDVL, "Valid", "01-12-2030")], ("Mismatched expiry", "31-01-2025")),
    (7, {}, [(TDVL, "Expired", D), (TDVL, "Suspended", D)], ("Suspended", None)),
    (8, {}, [(TDVL, "Expired", D)], ("Expired", None)),
    (9, {}, [(TDVL, "valid", D)], ("Unknown status found", None)),
    (10, {"car_type": 3001}, [(BDVL, "Valid", D)], ("No valid record of corresponding license", None)),
    (11, {"type": "PRIVATE_HIRE", "car_type": 3001}, [(BDVL, "Valid", D), (PDVL, "Valid", "2031-05-01")], (None, D)),
    (12, {"type": "HOURLY_RENTAL", "car_type": None}, [(PDVL, "Valid", D)], (None, D)),
    (13, {"type": "COURIER"}, [(TDVL, "Valid", D)], ("Invalid driver type", None)),
    (19, {"birth": "1-2-1990"}, [(TDVL, "Valid", D)], (None, D)),
    (20, {"nric": "M0000001A"}, [(TDVL, "Valid", D)], ("Invalid NRIC or DOB", None)),
    (21, {"nric": "s0000021a"}, [(TDVL, "Valid", D)], ("Invalid NRIC or DOB", None)),
    (22, {"birth": "31-02-1990"}, [(TDVL, "Valid", D)], ("Invalid NRIC or DOB", None)),
    (23, {"birth": "1990-02-01"}, [(TDVL, "Valid", D)], ("Invalid NRIC or DOB", None)),
    (24, {"type": None}, [(TDVL, "Valid", D)], ("Invalid driver type", None)),
    (25, {"type": "TAXI "}, [(TDVL, "Valid", D)], ("Invalid driver type", None)),
    (26, {}, [(TDVL, "Valid", "")], ("Mismatched expiry", None)),
]

RAW_CASES = [
    (14, {"type": "COURIER"}, json.dumps({"status": {"statusCode": 0}}), ("No record found", None)),
    (15, {}, "{}", ("No VL record found", None)),
    (16, {}, '{"vlInfos":[]}', ("No VL record found", None)),
    (17, {}, "oops", ("Error", None)),
    (18, {}, "[]", ("Error", None)),
    (27, {}, '{"status":null}', ("Error", None)),
    (28, {}, '{"status":{"statusCode":1},"vlInfos":[null,{"type":"' + TDVL.replace("'", "\\u0027") + '","status":"Valid","expiryDate":"' + D + '"}]}', ("Error", None)),
    (29, {"type": "COURIER"}, '{"vlInfos":[null]}', ("Invalid driver type", None)),
]


def driver(case, over):
    row = {
        "row_no": case, "name": f"Person {case}", "nric": f"S{case:07d}A", "birth": "01-02-1990", "type": "TAXI",
        "car_type": 1001, "vl_expiry_date": D, "company": "Fleet", "vehicle_no": f"SX{case:04d}",
    }
    row.update(over)
    return row


def build(spark):
    drivers, caps, pages = [], [], []
    for case, over, lics, _ in JSON_CASES:
        d = driver(case, over)
        drivers.append(d)
        caps.append((case * 10, "r", d["nric"], d["birth"], T0, T0, 200, body(*lics)))
        pages.append((case * 10, d["nric"], d["birth"], T0, page(*lics)))
    for case, over, raw, _ in RAW_CASES:
        d = driver(case, over)
        drivers.append(d)
        caps.append((case * 10, "r", d["nric"], d["birth"], T0, T0, 200, raw))
    drivers.append(driver(30, {}))  # no capture at all
    drivers.append(driver(31, {"nric": None}))
    cols = [c.split()[0] for c in ROSTER.split(", ")]
    roster = spark.createDataFrame([tuple(d[c] for c in cols) for d in drivers], ROSTER)
    return roster, spark.createDataFrame(caps, CAPTURES), spark.createDataFrame(pages, PAGES)


@pytest.fixture(scope="module")
def inputs(spark):
    return build(spark)


def by_row(df, remark="remarks"):
    return {r["row_no"]: (r[remark], r["expiry"]) for r in df.collect()}


def test_json_golden(inputs):
    roster, caps, _ = inputs
    got = by_row(verify_json(roster, caps))
    expected = {c: v for c, _, _, v in JSON_CASES} | {c: v for c, _, _, v in RAW_CASES}
    expected[30] = ("Error", None)
    expected[31] = ("Invalid NRIC or DOB", None)
    assert got == expected


def test_json_keeps_roster_columns_and_repeats(spark, inputs):
    roster, caps, _ = inputs
    doubled = roster.unionByName(roster)
    out = verify_json(doubled, caps)
    assert out.count() == 2 * roster.count()
    assert out.columns == roster.columns + ["expiry", "remarks"]


def test_newest_capture_wins(spark, inputs):
    roster, caps, _ = inputs
    d = roster.filter("row_no = 1")
    older = spark.createDataFrame([(5, "r", "S0000001A", "01-02-1990", T0 - dt.timedelta(days=1), T0 + dt.timedelta(days=9), 200, body((TDVL, "Revoked", D)))], CAPTURES)
    tie = spark.createDataFrame([(11, "r", "S0000001A", "01-02-1990", T0, T0, 200, body((TDVL, "Suspended", D)))], CAPTURES)
    assert by_row(verify_json(d, caps.unionByName(older)))[1] == (None, D)
    assert by_row(verify_json(d, caps.unionByName(tie)))[1] == ("Suspended", None)


def test_html_profile(inputs):
    roster, _, pages = inputs
    got = {r["row_no"]: (r["remarks"], r["expiry"], r["source"], r["missing_reason"]) for r in verify_html(roster, pages).collect()}
    assert got[1] == (None, D, "LTA", None)
    assert got[5] == ("Mismatched expiry", "N.A.", "LTA", None)  # N.A. kept and sorts above digits
    assert got[8][0] == "Unknown status found"  # Expired is not a listed status here
    assert got[7][0] == "Suspended"
    assert got[26] == ("Mismatched expiry", None, "LTA", None)
    assert got[30][0] == "Error"
    assert got[31] == ("Invalid NRIC or DOB", None, "LTA", "Missing NRIC")
    assert got[20][0] == "Invalid NRIC or DOB"


def test_preview_profile(spark, inputs):
    roster, caps, _ = inputs
    invalid = roster.filter("row_no = 20")
    got = by_row(verify_preview(roster, caps), "remark")
    assert len(got) == min(50, roster.count())
    assert got[2] == (None, "2031-05-01")
    assert got[4] == (None, None)
    assert got[6] == (None, "31-01-2025")
    assert got[8] == ("Unknown status found", None)
    assert got[20] == (None, D)  # no ID validation in the trial run
    assert got[31] == ("Error", None)
    assert invalid.count() == 1


def test_preview_takes_first_rows(spark, inputs):
    roster, caps, _ = inputs
    got = verify_preview(roster, caps, n=3)
    assert sorted(r["row_no"] for r in got.collect()) == [1, 2, 3]
