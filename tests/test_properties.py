"""Properties over many generated drivers: order, partitioning and source do not change verdicts.

All drivers, identifiers and licences here are made up for the test.
"""

import datetime as dt
import json
import random

import pytest

from rollcall.plans.verify import verify_html, verify_json

TYPES = ["Taxi Driver's Vocational Licence (TDVL)", "Private Hire Car Driver's Vocational Licence (PDVL)",
         "Bus Driver's Vocational Licence (BDVL)", "Other Permit"]
# statuses both profiles know, plus two unknown ones
STATUSES = ["Valid", "Revoked", "Suspended", "Cancelled", "Application Lapsed", "Approved to Attend Course", "valid", "Under Review"]
DRIVER_TYPES = ["TAXI", "PRIVATE_HIRE", "HOURLY_RENTAL", "COURIER", None]
ROSTER = "row_no bigint, name string, nric string, birth string, type string, car_type bigint, vl_expiry_date string, company string, vehicle_no string"
CAPTURES = "capture_id bigint, request_id string, nric string, birth string, captured_at timestamp, received_at timestamp, http_status int, body string"
PAGES = "capture_id bigint, nric string, birth string, captured_at timestamp, html string"
T0 = dt.datetime(2026, 7, 1)


def make(seed=7, n=400):
    rng = random.Random(seed)
    drivers, lics = [], {}
    for i in range(1, n + 1):
        nric, birth = f"S{i:07d}A", f"{rng.randint(1, 28):02d}-{rng.randint(1, 12):02d}-19{rng.randint(50, 99)}"
        expiries = [f"20{rng.randint(26, 32)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}" for _ in range(3)]
        drivers.append((i, f"P{i}", nric, birth, rng.choice(DRIVER_TYPES), rng.choice([3001, 1001, None]),
                        rng.choice(expiries + [None]), "Co", f"SX{i}"))
        lics[i] = [(rng.choice(TYPES), rng.choice(STATUSES), rng.choice(expiries)) for _ in range(rng.randint(1, 6))]
    return drivers, lics


def body(ls):
    return json.dumps({"status": {"statusCode": 1}, "vlInfos": [{"type": t, "status": s, "expiryDate": e} for t, s, e in ls]})


def page(ls):
    rows = "".join(f"<tr><td>{t.replace(chr(39), '&#39;')}</td><td>{s}</td><td>{e}</td></tr>" for t, s, e in ls)
    return f'<div id="license-results"><table><tr><th>VL Type</th><th>Status</th><th>Expiry Date</th></tr>{rows}</table></div>'


@pytest.fixture(scope="module")
def generated(spark):
    drivers, lics = make()
    roster = spark.createDataFrame(drivers, ROSTER)
    rng = random.Random(11)
    by_row = {d[0]: d for d in drivers}
    caps = [(i, "r", by_row[i][2], by_row[i][3], T0, T0, 200, body(ls)) for i, ls in lics.items()]
    shuffled = [(i, "r", by_row[i][2], by_row[i][3], T0, T0, 200, body(rng.sample(ls, len(ls)))) for i, ls in lics.items()]
    pages = [(i, by_row[i][2], by_row[i][3], T0, page(ls)) for i, ls in lics.items()]
    return (
        roster,
        spark.createDataFrame(caps, CAPTURES),
        spark.createDataFrame(shuffled, CAPTURES),
        spark.createDataFrame(pages, PAGES),
    )


def verdicts(df):
    return {r["row_no"]: (r["remarks"], r["expiry"]) for r in df.collect()}


def test_licence_order_does_not_matter(generated):
    roster, caps, shuffled, _ = generated
    assert verdicts(verify_json(roster, caps)) == verdicts(verify_json(roster, shuffled))


def test_partitioning_does_not_matter_and_rows_are_kept(generated):
    roster, caps, _, _ = generated
    one = verify_json(roster.coalesce(1), caps.coalesce(1))
    many = verify_json(roster.repartition(13), caps.repartition(7))
    assert one.count() == roster.count() == many.count()
    assert verdicts(one) == verdicts(many)


def test_json_and_html_agree_under_equal_rules(generated):
    roster, caps, _, pages = generated
    assert verdicts(verify_json(roster, caps)) == verdicts(verify_html(roster, pages))
