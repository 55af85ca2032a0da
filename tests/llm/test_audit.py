"""The filter audit against a count of every document in every order, whatever the order of arrival."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from rollcall.llm.audit import arriving, count_failures, counters, report
from rollcall.llm.jobs import filter_audit
from rollcall.sources.tables import read_table

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
    }


def brute(docs, labels):
    least = {}
    ids = lambda i: float("inf") if i is None else i
    for i, text, _ in docs:
        least[text or ""] = min(ids(i), least.get(text or "", float("inf")))
    rows = []
    for i, text, source in docs:
        failed = {f for f, x in fails(text or "").items() if x} | ({"E"} if ids(i) > least[text or ""] else set())
        rows.append((source or "", frozenset(failed), *labels.get(i, (0, 0))))
    out, shapley = [], Counter()
    groups = Counter(rows)
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                before = set(order[:step])
                n = Counter()
                for (p, failed, good, toxic), k in groups.items():
                    if p == part:
                        here = f in failed and not failed & before
                        n += Counter({"kept": k * (not failed & {*before, f}), "removed": k * here, "redundant": k * (f in failed and not here), "unique": k * (failed == {f}), "good": k * here * (good == 1), "toxic": k * here * (toxic == 1)})
                shapley[part, f] += n["removed"]
                out.append((part, "".join(order), step + 1, n["kept"], n["removed"], n["redundant"], n["unique"], n["good"], n["toxic"]))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in out)


def test_tables(spark, tables):
    docs = [(r["doc_id"], r["text"], r["source"]) for r in read_table(spark, tables, "documents").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in read_table(spark, tables, "labels").collect()}
    got = filter_audit(spark, tables)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == brute(docs, labels)


DOCS = "doc_id long, text string, source string, id string, n int"


def made_up(rng):
    texts = [None, "", " \t", "Loud TEXT", "50 % off", " ".join(f"w{i}" for i in range(60)), "la " * 80, " ".join(f"W{i}" for i in range(60))]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "a", "b"]), "x", 1) for i in range(120)]
    return rows + [(None, texts[5], "a", "x", 1)] * 2 + rows[:9] + [(0, *r[1:]) for r in rows[20:25]]


@pytest.mark.parametrize("descending", [True, False])
def test_any_order_of_arrival(spark, scratch, descending):
    """Files arrive in two runs and several batches; smaller ids that come late take earlier counts back."""
    rows = sorted(made_up(random.Random(2)), key=lambda r: r[0] or 0, reverse=descending)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 2)]
    marked = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for i in range(0, len(rows), 20):
        spark.createDataFrame(rows[i : i + 20], DOCS).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        if i in (60, len(rows) - len(rows) % 20):
            count_failures(arriving(spark.read.parquet(f"{scratch}/docs"), f"{scratch}/docs", 4), marked, f"{scratch}/work")
    got = report(counters(f"{scratch}/work").read(spark)).collect()
    assert sorted(map(tuple, got)) == brute([r[:3] for r in rows], {i: (q, t) for i, q, t in labels})


def test_no_documents(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/docs")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    count_failures(arriving(spark.read.parquet(f"{scratch}/docs"), f"{scratch}/docs"), none, f"{scratch}/work")
    assert report(counters(f"{scratch}/work").read(spark)).count() == 0
