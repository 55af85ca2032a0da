"""Erased captures and exported lines against a plain loop over them."""

import csv
import os
import unicodedata

import pytest

from rollcall import jobs
from rollcall.plans.erasure import erase_departed_drivers

NAMES = ("api_captures", "page_captures", "export_lines")


def person(nric):
    out = "".join(str(unicodedata.decimal(c)) if unicodedata.category(c) == "Nd" else c for c in nric or "" if not c.isspace() or c in "\x1c\x1d\x1e\x1f")
    return "".join(c.upper() if "a" <= c <= "z" else c for c in out) or None


def record(line):
    return next(csv.reader([line.removesuffix("\r")]), [""])


def brute(drivers, api, pages, lines):
    listed = {person(r["nric"]) for r in drivers}
    gone = lambda nric: bool(drivers) and person(nric) is not None and person(nric) not in listed
    erased = {(name, r["capture_id"]) for name, rows in (("api_captures", api), ("page_captures", pages)) for r in rows if gone(r["nric"])}
    heads = {r["file"]: record(r["line"]) for r in lines if r["line_no"] == 1}
    for r in lines:
        head = heads.get(r["file"], [])
        if r["file"].endswith(".csv") and r["line_no"] > 1 and "nric" in head and len(fields := record(r["line"])) == len(head):
            if gone(fields[head.index("nric")]):
                erased.add((r["file"], r["line_no"]))
    return erased


def erased_by(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, data_dir, scratch, scale):
    tables = [jobs.load_table(spark, os.path.join(data_dir, scale), name) for name in ("drivers", *NAMES)]
    want = brute(*(t.collect() for t in tables))
    assert want and erased_by(erase_departed_drivers(*tables, f"{scratch}/first")) == want
    left = [spark.read.parquet(f"{scratch}/first/{name}") for name in NAMES]
    for name, before, after in zip(NAMES, tables[1:], left):
        number = "line_no" if name == "export_lines" else "capture_id"
        stays = [r for r in before.collect() if (r["file"] if name == "export_lines" else name, r[number]) not in want]
        assert after.columns == before.columns and sorted(map(repr, after.collect())) == sorted(map(repr, stays))
    assert erased_by(erase_departed_drivers(tables[0], *left, f"{scratch}/second")) == set()


def test_ids_and_review(spark, scratch):
    """IDs made up for the test, typed in several ways; unreadable files and lines stay and are listed."""
    drivers = spark.createDataFrame([("S1234567a",), (None,)], "nric string")
    api = spark.createDataFrame([(1, " s１２３ ٤567A "), (2, "S7654321B"), (2, "S7654321B"), (3, None), (4, " 　")], "capture_id long, nric string")
    lines = [("a.csv", 1, "x,nric"), ("a.csv", 2, '1,"S7654321B"\r'), ("a.csv", 3, "S7654321B"), ("a.csv", 4, "2,S1234567A"), ("b.csv", 1, "?"), ("b.csv", 2, "S7654321B"), ("c.txt", 1, "nric"), ("c.txt", 2, "S7654321B")]
    exported = spark.createDataFrame(lines, "file string, line_no long, line string")
    assert erased_by(erase_departed_drivers(drivers, api, api, exported, scratch)) == {("api_captures", 2), ("page_captures", 2), ("a.csv", 2)}
    review = {tuple(r) for r in spark.read.parquet(f"{scratch}/review").collect()}
    assert review == {("a.csv", 3, "field count differs from header"), ("b.csv", None, "no header")}
    assert erased_by(erase_departed_drivers(drivers.limit(0), api, api, exported, f"{scratch}/nobody")) == set()
