"""Groups of an anonymous report: large enough, apart from each other, whole, and not divisible any further."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.functions.validate import dob_ok
from rollcall.plans.anonymous import anonymous_report


def check_report(rows, report, k):
    """``rows`` of (nric, year, company, type, remarks) against the rows of the report, each law on its own."""
    low = lambda v: (v is not None, v)
    groups, got = {}, {}
    for r in report:
        key = (r["year_from"], r["year_to"], tuple(r["companies"]), tuple(r["types"]))
        got[key, r["remarks"]] = r["n_rows"]
        groups[key] = []
    fits = lambda g, r: low(g[0]) <= low(r[1]) <= low(g[1]) and r[2] in g[2] and r[3] in g[3]
    for row in rows:
        (home,) = [g for g in groups if fits(g, row)]
        groups[home].append(row)
    assert got == Counter((g, r[4]) for g, members in groups.items() for r in members)
    people = lambda members: len({m[0] for m in members} - {None})
    for (first, last, companies, types), members in groups.items():
        assert people(members) >= k
        years = sorted({m[1] for m in members}, key=low)
        assert (years[0], years[-1]) == (first, last)
        assert list(companies) == sorted({m[2] for m in members}, key=low) and list(types) == sorted({m[3] for m in members}, key=low)
        sides = [lambda m, y=y: low(m[1]) <= low(y) for y in years]
        sides += [lambda m, v=v, i=i: m[i] == v for i in (2, 3) for v in {m[i] for m in members}]
        for side in sides:
            assert min(people([m for m in members if side(m)]), people([m for m in members if not side(m)])) < k
    return groups


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    checked = jobs.verify_json(spark, root).select("*", dob_ok(F.col("birth")).alias("ok")).collect()
    rows = [(r["nric"], int(r["birth"][-4:]) if r["ok"] else None, r["company"], r["type"], r["remarks"]) for r in checked]
    groups = check_report(rows, jobs.anonymous_report(spark, root).collect(), 10)
    assert len(groups) > 1


def test_repeated_people(spark, scratch):
    """People listed several times, under other companies and years too, count once a group and on both sides of a cut."""
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        nric = rng.choice([None, *(f"P{n}" for n in range(120))])
        rows.append((nric, rng.choice([None, *range(1960, 1966)]), rng.choice([None, "", "A", "B", "é"]), rng.choice(["x", "y", None]), rng.choice([None, "late"])))
    table = [(n, f"01-02-{y}" if y else "none", c, t, r) for n, y, c, t, r in rows]
    df = spark.createDataFrame(table, "nric string, birth string, company string, type string, remarks string")
    assert len(check_report(rows, anonymous_report(df, f"{scratch}/some", 12).collect(), 12)) > 2
    assert anonymous_report(df, f"{scratch}/few", 121).count() == anonymous_report(df.limit(0), f"{scratch}/none").count() == 0
