"""extract_html_tables equals a brute-force reading of each page with the standard library HTML parser."""

import os
import re
from html.parser import HTMLParser

import pytest

from rollcall import jobs

HEADERS = ("VL Type", "Status", "Expiry Date")


class ResultsReader(HTMLParser):
    """Collects the text, first table rows and flags inside the element with id license-results."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # nesting inside the results div (0 = outside)
        self.done = False
        self.has_div = False
        self.text = []
        self.tables = 0         # tables opened inside the div
        self.table_depth = 0
        self.first_table_done = False
        self.nested = False
        self.spans = False
        self.rows = []
        self.cell = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if self.depth == 0 and not self.done:
            if tag == "div" and a.get("id") == "license-results":
                self.has_div = True
                self.depth = 1
            return
        if self.depth == 0:
            return
        if tag == "div":
            self.depth += 1
        if tag == "table":
            self.tables += 1
            self.table_depth += 1
            if self.table_depth > 1 and not self.first_table_done:
                self.nested = True
        in_first = self.table_depth >= 1 and not self.first_table_done
        if in_first and tag == "tr" and self.table_depth == 1:
            self.rows.append([])
        if in_first and tag in ("td", "th"):
            if "rowspan" in a or "colspan" in a:
                self.spans = True
            if self.table_depth == 1:
                self.cell = []

    def handle_endtag(self, tag):
        if self.depth == 0:
            return
        if tag in ("td", "th") and self.cell is not None:
            if self.rows:
                self.rows[-1].append("".join(self.cell))
            self.cell = None
        if tag == "table":
            self.table_depth -= 1
            if self.table_depth == 0:
                self.first_table_done = True
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.depth > 0:
            self.text.append(data)
            if self.cell is not None:
                self.cell.append(data)


def clean(s):
    s = re.sub(r"[\s\u00a0]+", " ", s).strip()
    return s or None


def brute(html):
    p = ResultsReader()
    p.feed(html)
    p.close()
    if not p.has_div:
        return (False, False, False, None)
    no_record = "No record Found" in "".join(p.text)
    rows = [[clean(c) for c in r] for r in p.rows if r]
    header = rows[0] if rows else []
    readable = p.tables > 0 and not p.nested and not p.spans and all(h in header for h in HEADERS)
    if not readable:
        return (True, no_record, False, None)
    idx = [header.index(h) for h in HEADERS]
    lic = [tuple(r[i] if i < len(r) else None for i in idx) for r in rows[1:]]
    return (True, no_record, True, lic)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extract_matches_brute_force(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    pages = jobs.load_table(spark, root, "page_captures").dropDuplicates(["capture_id"]).select("capture_id", "html").collect()
    want = {r["capture_id"]: brute(r["html"]) for r in pages}
    got = {
        r["capture_id"]: (r["has_div"], r["no_record"], r["readable"], None if r["licences"] is None else [tuple(l) for l in r["licences"]])
        for r in jobs.extract_html_tables(spark, root).collect()
    }
    assert set(got) == set(want)
    diffs = [k for k in want if got[k] != want[k]]
    assert not diffs, [(k, got[k], want[k]) for k in diffs[:3]]
