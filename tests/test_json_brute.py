"""parse_responses equals a brute-force reading of each body with the standard json module."""

import json
import os

import pytest

from rollcall import jobs


def strings(obj, name):
    v = obj.get(name)
    return v if isinstance(v, str) else None


def brute(body):
    bad = (True, False, False, None)
    if body is None:
        return bad
    try:
        doc = json.loads(body)
    except ValueError:
        return bad
    if not isinstance(doc, dict):
        return bad
    if "status" in doc and not isinstance(doc["status"], dict):
        return bad
    vl = doc.get("vlInfos", None)
    if "vlInfos" in doc and vl is not None and not isinstance(vl, list) and vl != {}:
        return bad
    code = doc.get("status", {}).get("statusCode")
    no_record = (code is False) or (isinstance(code, (int, float)) and not isinstance(code, bool) and code == 0)
    no_licences = vl is None or vl == [] or vl == {}
    licences = None
    if isinstance(vl, list) and vl:
        licences = [
            (strings(e, "type"), strings(e, "status"), strings(e, "expiryDate")) if isinstance(e, dict) else None for e in vl
        ]
    return (False, no_record, no_licences, licences)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    caps = jobs.load_table(spark, root, "api_captures").dropDuplicates(["capture_id"]).select("capture_id", "body").collect()
    want = {r["capture_id"]: brute(r["body"]) for r in caps}
    got = {
        r["capture_id"]: (r["unreadable"], r["no_record"], r["no_licences"], None if r["licences"] is None else [None if l is None else tuple(l) for l in r["licences"]])
        for r in jobs.parse_responses(spark, root).collect()
    }
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(k, got[k], want[k]) for k in diffs[:3]]
