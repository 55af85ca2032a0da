import datetime as dt

import pytest

from rollcall.operators.captures import current_responses
from rollcall.plans.history import merge_new_captures
from rollcall.sources.stores import current_table
from rollcall.sources.tables import read_table


def canon(df):
    cols = sorted(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("cutoff", [dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc), dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)])
def test_merge_equals_current_for_any_cutoff(spark, data_dir, scratch, cutoff):
    caps = read_table(spark, f"{data_dir}/odd", "api_captures")
    want = canon(current_responses(caps))
    got = merge_new_captures(caps, cutoff, f"{scratch}/current", buckets=8)
    assert canon(got) == want
    # merging the same rows again changes nothing
    later = caps.filter(caps.received_at > cutoff).select(*got.columns)
    table = current_table(f"{scratch}/current", 8)
    table.add(later, 2)
    assert canon(table.read(spark)) == want
