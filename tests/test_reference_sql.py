"""Each query with a reference SQL statement equals it on the sf0.01 tables."""

import math

import pytest

from rollcall import jobs, sql
from tests.conftest import duck

KEYS = {
    "validate_id": ["row_no"],
    "validate_dob": ["row_no"],
    "current_responses": ["nric", "birth"],
    "current_pages": ["nric", "birth"],
    "lookup_registry": ["row_no"],
    "duplicate_roster_keys": ["nric"],
    "orphan_captures": ["nric", "birth"],
    "assign_shards": ["row_no"],
    "shard_manifest": ["shard"],
    "verify_json": ["row_no"],
    "expiry_corrections": ["row_no"],
    "remark_summary": ["type", "remarks"],
    "explode_licences": ["capture_id", "pos"],
    "licence_status_counts": ["type", "status"],
    "unlisted_registry_values": ["kind", "value"],
    "expiry_format_profile": ["status", "shape"],
    "parse_responses": ["capture_id"],
    "capture_outcome_daily": ["day", "outcome"],
    "lookup_queue": ["nric", "birth"],
    "verify_json_as_of_runs": ["run_date", "row_no"],
    "verify_preview": ["row_no"],
    "match_eligible": ["row_no"],
    "latest_valid_expiry_by_date": ["row_no"],
}


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return type(v)(norm(x) for x in v) if isinstance(v, list) else tuple(norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def canon(records, cols, key):
    rows = [tuple(norm(r[c]) for c in cols) for r in records]
    idx = [cols.index(k) for k in key]
    return sorted(rows, key=lambda r: tuple((r[i] is None, str(r[i])) for i in idx))


@pytest.mark.parametrize("name", sorted(KEYS))
def test_matches_reference_sql(spark, sf001, name):
    statements = sql.all_statements()
    df = getattr(jobs, name)(spark, sf001)
    cols = df.columns
    got = canon([r.asDict() for r in df.collect()], cols, KEYS[name])
    rel = duck(sf001).sql(statements[name])
    records = [dict(zip(rel.columns, row)) for row in rel.fetchall()]
    want = canon(records, cols, KEYS[name])
    assert len(got) == len(want)
    assert got == want
