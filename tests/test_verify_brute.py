"""The three checks equal a row-by-row brute-force check over the same tables."""

import datetime as dt
import os
import re

import pytest

from rollcall import jobs
from tests.test_html_brute import brute as read_page
from tests.test_json_brute import brute as read_body

TDVL = "Taxi Driver's Vocational Licence (TDVL)"
PDVL = "Private Hire Car Driver's Vocational Licence (PDVL)"
BDVL = "Bus Driver's Vocational Licence (BDVL)"
FULL = ["Revoked", "Suspended", "Cancelled", "Application Lapsed", "Approved to Attend Course",
        "Pending Licence Issuance", "Application Withdrawn", "Expired"]
SHORT = FULL[:5]


def id_ok(v):
    return isinstance(v, str) and re.fullmatch(r"[STFG]\d{7}[A-Z]\n?", v) is not None


def dob_ok(v):
    if not isinstance(v, str):
        return False
    m = re.fullmatch(r"(0[1-9]|[12][0-9]|3[01]|[1-9]| [1-9])-(0[1-9]|1[0-2]|[1-9])-([0-9]{4})", v)
    if not m:
        return False
    try:
        dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1).strip()))
        return True
    except ValueError:
        return False


#: Licences that count, by driver type and whether the vehicle is a bus.
FITTING = {
    ("PRIVATE_HIRE", False): {TDVL, PDVL}, ("PRIVATE_HIRE", True): {BDVL},
    ("HOURLY_RENTAL", False): {TDVL, PDVL}, ("HOURLY_RENTAL", True): {BDVL},
    ("TAXI", False): {TDVL}, ("TAXI", True): {TDVL},
}


def resolve(lics, dtype, car, statuses, drop_na, null_is_error):
    """Every licence has a rank, the place of its remark in one list; the lowest decides."""
    remarks = [None, *statuses, "Unknown status found", "No valid record of corresponding license"]
    place = dict(zip(["Valid", *statuses], range(len(remarks))))
    fitting = FITTING.get((dtype, car == 3001), set())
    ranked = [(place.get(l[1], len(statuses) + 1), l[2] or "") for l in lics if l and l[0] in fitting]
    rank = min([r for r, _ in ranked], default=len(remarks) - 1)
    blank = {"", "N.A."} if drop_na else {""}
    dates = sorted(d for r, d in ranked if r == rank == 0 and (d if drop_na else d.strip()) not in blank)
    faults = {"Invalid driver type": not fitting, "Error": null_is_error and None in lics}
    return next(((f, None) for f, found in faults.items() if found), (remarks[rank], dates[-1] if dates else None))


def current(rows):
    best = {}
    for r in rows:
        k = (r["nric"], r["birth"])
        if k not in best or (r["captured_at"], r["capture_id"]) > (best[k]["captured_at"], best[k]["capture_id"]):
            best[k] = r
    return best


def reconcile(remark, stored, found):
    return "Mismatched expiry" if remark is None and (stored is None or found is None or stored != found) else remark


def check_json(d, answers, validate=True, statuses=FULL, rec=True):
    if validate and not (id_ok(d["nric"]) and dob_ok(d["birth"])):
        return ("Invalid NRIC or DOB", None)
    a = answers.get((d["nric"], d["birth"])) if d["nric"] is not None and d["birth"] is not None else None
    if a is None:
        return ("Error", None)
    unreadable, no_record, no_lic, lics = read_body(a["body"])
    if unreadable:
        out = ("Error", None)
    elif no_record:
        out = ("No record found", None)
    elif no_lic:
        out = ("No VL record found", None)
    else:
        out = resolve(lics, d["type"], d["car_type"], statuses, True, True)
    return (reconcile(out[0], d["vl_expiry_date"], out[1]), out[1]) if rec else out


def check_html(d, pages):
    if not (id_ok(d["nric"]) and dob_ok(d["birth"])):
        out = ("Invalid NRIC or DOB", None)
    else:
        p = pages.get((d["nric"], d["birth"]))
        has_div, no_record, readable, lics = read_page(p["html"]) if p is not None else (False, False, False, None)
        if not has_div:
            out = ("Error", None)
        elif no_record:
            out = ("No record found", None)
        elif not readable:
            out = ("Unable to read table information", None)
        else:
            out = resolve(lics, d["type"], d["car_type"], SHORT, False, False)
    return (reconcile(out[0], d["vl_expiry_date"], out[1]), out[1])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, jobs.load_table(spark, root, "drivers").collect(), jobs.load_table(spark, root, "api_captures").collect(), jobs.load_table(spark, root, "page_captures").collect()


def test_verify_json_brute(spark, tables):
    root, drivers, caps, _ = tables
    answers = current(caps)
    want = {d["row_no"]: check_json(d, answers) for d in drivers}
    got = {r["row_no"]: (r["remarks"], r["expiry"]) for r in jobs.verify_json(spark, root).collect()}
    assert got == want


def test_verify_html_brute(spark, tables):
    root, drivers, _, pages = tables
    answers = current(pages)
    want = {d["row_no"]: check_html(d, answers) for d in drivers}
    got = {r["row_no"]: (r["remarks"], r["expiry"]) for r in jobs.verify_html(spark, root).collect()}
    assert got == want


def test_verify_preview_brute(spark, tables):
    root, drivers, caps, _ = tables
    answers = current(caps)
    head = sorted(drivers, key=lambda d: d["row_no"])[:50]
    want = {d["row_no"]: check_json(d, answers, validate=False, statuses=SHORT, rec=False) for d in head}
    got = {r["row_no"]: (r["remark"], r["expiry"]) for r in jobs.verify_preview(spark, root).collect()}
    assert got == want
