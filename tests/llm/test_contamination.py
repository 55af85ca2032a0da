"""Benchmark items found in documents, against a plain edit-distance table."""

import random

from rollcall.llm import contamination
from rollcall.llm.contamination import budget, find_leaks, nearest, plain, split
from rollcall.llm.jobs import benchmark_leaks
from rollcall.sources.tables import read_table


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def changed(rng, text, edits):
    out = list(text)
    for _ in range(edits if len(out) > edits else 0):
        at = rng.randrange(len(out))
        out[at : at + 1] = rng.choice(["", "q", out[at] + "z"])
    return "".join(out)


def test_nearest():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choice("abc ") for _ in range(rng.randrange(1, 90)))
        text = changed(rng, item, rng.randrange(9)) + "".join(rng.choice("abc ") for _ in range(rng.randrange(60)))
        assert nearest(item, text)[0] == distance(item, text)


def test_pieces():
    for length in (40, 81, 233, 1000):
        item = "".join(map(chr, range(100, 100 + length)))
        assert "".join(p for _, p in split(item)) == item and len(split(item)) == budget(length) + 1


def test_exact_passages(spark, tables):
    docs = {r["doc_id"]: plain(r["text"] or "") for r in read_table(spark, tables, "documents").collect()}
    items = {r["item_id"]: plain(r["text"]) for r in read_table(spark, tables, "benchmark").collect() if r["text"] and len(r["text"]) >= 40}
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in benchmark_leaks(spark, tables).collect()}
    exact = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    assert exact and exact == {k for k, n in got.items() if n == 0}
    assert all(distance(items[i], docs[d]) <= budget(len(items[i])) for (d, i), n in got.items() if n)


def test_changed_passages_and_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(7)
    items = [(i, " ".join("".join(rng.choice("aeinrst") for _ in range(6)) for _ in range(30))) for i in range(5)]
    rows, want = [], set()
    for n in range(60):
        i, item = rng.choice(items)
        edits = rng.randrange(25)
        text = "some words before " + changed(rng, item, edits).upper() + "\n and after"
        rows.append((n, text))
        if distance(item, plain(text)) <= budget(len(item)):
            want.add((n, i))
    benchmark = spark.createDataFrame([*items, (8, None), (9, "short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (10**6, 300):
        assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark, block=block).collect()} == want
    assert find_leaks(odd_docs, benchmark).count() == find_leaks(no_docs, benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items(spark):
    """Items under 40 characters are found unchanged and between word boundaries only."""
    items = ["What is 2+2?", "capital of France", "3", "首都は", "  "]
    texts = ["Q: what  is 2+2? A: 4", "The CAPITAL of\nFrance.", "capital of Frances", "a capital if France", "pi is 3.14", "3", "日本の首都は東京", None]
    benchmark, docs = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for x, name in ((items, "item_id"), (texts, "doc_id")))
    got = sorted(tuple(r) for r in find_leaks(docs, benchmark).collect())
    assert got == [(0, 0, 0, 3, 15), (1, 1, 0, 4, 21), (5, 2, 0, 0, 1), (6, 3, 0, 3, 6)]


def test_items_with_one_stem(monkeypatch):
    """Thousands of items begin alike: a document with that phrase is compared only with those that it may hold."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeinrst") for _ in range(6))
    stem = "which of the following statements about the text is true: "
    items = tuple((i, stem + " ".join(word() for _ in range(12))) for i in range(2000))
    compared = []
    monkeypatch.setattr(contamination, "nearest", lambda item, text: compared.append(item) or nearest(item, text))
    texts = [f"{word()} {stem}{word()} and more", f"{word()} {changed(rng, items[7][1], 3)} {word()}", items[9][1][4:], f"{stem}{stem}{items[3][1]}"]
    for text in texts:
        got = {(i, d) for i, d, _, _ in contamination.matches(items, text)}
        assert got == {(i, d) for i, item in items[:20] if (d := distance(item, text)) <= budget(len(item))}
    assert len(compared) < 20
