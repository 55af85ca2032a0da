"""Differences between stored extracts against a comparison of all rows, and what is read for them."""

import os

from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.sources.exports import read_roster_csv
from rollcall.sources.extracts import differing_ranges, extract_differences, store_extract


def brute(old, new):
    out = []
    for row_no in old.keys() | new.keys():
        a, b = old.get(row_no), new.get(row_no)
        if a is None or b is None:
            out.append((row_no, "added" if a is None else "removed", None))
        elif a != b:
            out.append((row_no, "changed", sorted(c for c in a if a[c] != b[c])))
    return sorted(out)


def test_past_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = read_roster_csv(jobs.load_table(spark, root, "export_lines")).rows.filter("row_no is not null").collect()
    old, new = ({r["row_no"]: {k: v for k, v in r.asDict().items() if k not in ("file", "line_no")} for r in rows if day in r["file"]} for day in ("2026-11-02", "2026-12-07"))
    assert sorted(map(tuple, jobs.extract_differences(spark, root).collect())) == brute(old, new)


def test_only_differing_ranges_are_read(spark, scratch):
    """One row changed, one gone and one new in ranges of their own; nulls and empty values differ."""
    rows = {i: {"row_no": i, "name": None if i == 55 else f"n{i}", "nric": str(i)} for i in range(100)}
    later = {i: r for i, r in rows.items() if i != 31} | {55: rows[55] | {"name": ""}, 120: {"row_no": 120, "name": "new", "nric": "x"}}
    for path, extract in (("old", rows), ("new", later)):
        df = spark.createDataFrame([tuple(r.values()) for r in extract.values()], "row_no long, name string, nric string")
        store_extract(df.orderBy(F.rand()), f"{scratch}/{path}", rows_per_range=10)
    assert differing_ranges(spark, f"{scratch}/old", f"{scratch}/new") == [3, 5, 12]
    found = extract_differences(spark, f"{scratch}/old", f"{scratch}/new")
    assert sorted(map(tuple, found.collect())) == brute(rows, later)
    assert "PartitionFilters: [range" in found._jdf.queryExecution().executedPlan().toString()
    assert extract_differences(spark, f"{scratch}/old", f"{scratch}/old").count() == 0
