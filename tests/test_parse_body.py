import pytest

from rollcall.functions.registry_json import with_parsed_body

TDVL = "Taxi Driver's Vocational Licence (TDVL)"

# (body, unreadable, no_record, no_licences, licences)
CASES = [
    (None, True, False, False, None),
    ("oops", True, False, False, None),
    ("", True, False, False, None),
    ("[]", True, False, False, None),
    ("null", True, False, False, None),
    ('{"status":null}', True, False, False, None),
    ('{"status":"ok"}', True, False, False, None),
    ('{"vlInfos":"x"}', True, False, False, None),
    ('{"vlInfos":{"a":1}}', True, False, False, None),
    ("{}", False, False, True, None),
    ('{"vlInfos":[]}', False, False, True, None),
    ('{"vlInfos":null}', False, False, True, None),
    ('{"vlInfos":{}}', False, False, True, None),
    ('{"status":{"statusCode":0}}', False, True, True, None),
    ('{"status":{"statusCode":0.0}}', False, True, True, None),
    ('{"status":{"statusCode":false}}', False, True, True, None),
    ('{"status":{"statusCode":"0"}}', False, False, True, None),
    ('{"status":{"statusCode":1.0},"vlInfos":[null]}', False, False, False, [None]),
    (
        '{"vlInfos":[{"type":"Taxi Driver\\u0027s Vocational Licence (TDVL)","status":"Valid","expiryDate":5,"x":1}]}',
        False, False, False, [(TDVL, "Valid", None)],
    ),
    ('{"vlInfos":[{"status":"A","status":"B"}]}', False, False, False, [(None, "B", None)]),
    ('{\n  "vlInfos": [ {"Type": "x", "type": null} , 7]\n}', False, False, False, [(None, None, None), None]),
]


@pytest.mark.parametrize("body,unreadable,no_record,no_licences,licences", CASES)
def test_parse_body(spark, body, unreadable, no_record, no_licences, licences):
    df = spark.createDataFrame([(1, body)], "capture_id bigint, body string")
    row = with_parsed_body(df).first()
    assert row["unreadable"] is unreadable
    assert row["no_record"] is no_record
    assert row["no_licences"] is no_licences
    got = None if row["licences"] is None else [None if l is None else tuple(l) for l in row["licences"]]
    assert got == licences
