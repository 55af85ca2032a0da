"""Roster extract reading and collation equal a brute-force reading with the standard csv module."""

import csv
import datetime as dt
import os
import re

import pytest

from rollcall import jobs
from rollcall.sources import exports

ROSTER = ("row_no", "name", "nric", "birth", "type", "car_type", "vl_expiry_date", "company", "vehicle_no")
RESULT = ROSTER + ("expiry", "source", "remarks")


def fields(line):
    line = line[:-1] if line.endswith("\r") else line
    row = next(csv.reader([line], quotechar='"', doublequote=True, strict=False), [""])
    return [None if f == "" else f for f in row] or [None]


def to_int(v):
    try:
        return int(float(v)) if v is not None else None
    except ValueError:
        return None


def typed(header, row, names):
    out = []
    for n in names:
        v = row[header.index(n)] if n in header and header.index(n) < len(row) else None
        out.append(to_int(v) if n in ("row_no", "car_type") else v)
    return tuple(out)


def by_file(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file"], {})[r["line_no"]] = r["line"]
    return files


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_roster_csv_brute(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    files = by_file(jobs.load_table(spark, root, "export_lines").collect())
    want, bad = set(), set()
    for f, lines in files.items():
        if f.rsplit("/", 1)[-1] != "drivers.csv":
            continue
        header = fields(lines[1])
        for n, line in lines.items():
            if n == 1:
                continue
            row = fields(line)
            if len(row) != len(header):
                bad.add((f, n))
            else:
                want.add((f, n) + typed(header, row, ROSTER))
    split = exports.read_roster_csv(jobs.load_table(spark, root, "export_lines"))
    assert {tuple(r) for r in split.rows.collect()} == want
    assert {(r["file"], r["line_no"]) for r in split.quarantine.collect()} == bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collate_brute(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    files = by_file(jobs.load_table(spark, root, "export_lines").collect())
    want = set()
    for f, lines in files.items():
        name = f.rsplit("/", 1)[-1]
        m = re.search(r"(?:^|/)data/(\d{4}-\d{2}-\d{2})/", f)
        if not (name.startswith("vl_check") and name.endswith(".csv") and m):
            continue
        header = fields(lines.get(1, ""))
        if "nric" not in header:
            continue
        run = dt.date.fromisoformat(m.group(1))
        for n, line in lines.items():
            if n > 1:
                want.add((f, n, run) + typed(header, fields(line), RESULT))
    got = {tuple(r) for r in exports.collate(jobs.load_table(spark, root, "export_lines")).rows.collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_checks_brute(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    files = by_file(jobs.load_table(spark, root, "export_lines").collect())
    bad = {}
    folders = {}
    for f, lines in files.items():
        name = f.rsplit("/", 1)[-1]
        header = fields(lines[1]) if 1 in lines else []
        readable = "nric" in header
        n_bad = sum(1 for n, line in lines.items() if n > 1 and len(fields(line)) != len(header))
        if name.endswith(".csv") and (not readable or n_bad):
            bad[f] = ("no header", None) if not readable else ("bad lines", n_bad)
        m = re.search(r"(?:^|/)data/(\d{4}-\d{2}-\d{2})/([^/]+)/(rerun/)?([^/]*)$", f)
        m2 = re.search(r"(?:^|/)data/(\d{4}-\d{2}-\d{2})/([^/]+)/", f)
        if not m2:
            continue
        key = (dt.date.fromisoformat(m2.group(1)), m2.group(2))
        c = folders.setdefault(key, {"n": set(), "header_only": 0, "unreadable": 0, "rerun": 0, "rows": 0, "extract": False})
        if name == "drivers.csv":
            c["extract"] = True
        shard = re.fullmatch(r"vl_check_[A-Za-z]{3}_([0-9]+)\.csv", name)
        if m and shard:
            data = sum(1 for n in lines if n > 1)
            if readable:
                c["n"].add(int(shard.group(1)))
                c["header_only"] += data == 0
                c["rows"] += data
            else:
                c["unreadable"] += 1
            c["rerun"] += m.group(3) is not None
    got_bad = {r["file"]: (r["reason"], r["n_bad"]) for r in exports.unreadable_export_files(jobs.load_table(spark, root, "export_lines")).collect()}
    assert got_bad == bad
    got = {
        (r["run_date"], r["batch"]): (r["shards_present"], r["header_only"], r["unreadable"], r["rerun_files"], r["data_rows"], r["has_extract"])
        for r in exports.run_completeness(jobs.load_table(spark, root, "export_lines")).collect()
    }
    want = {k: (len(c["n"]), c["header_only"], c["unreadable"], c["rerun"], c["rows"], c["extract"]) for k, c in folders.items()}
    assert got == want
