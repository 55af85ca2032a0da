"""Removed passages against a dictionary of every window of the corpus."""

import hashlib
import random
import re

from rollcall.llm.jobs import repeated_passages
from rollcall.llm.substrings import COVER, PERIOD, cut_repeats, remove_repeats
from rollcall.sources.tables import read_table


def brute(rows):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(texts):
        words = texts[i]
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        out[i] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_every_window(spark, tables):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeated_passages(spark, tables).collect()}
    assert got == brute(docs)


def check(df):
    rows = [(r["doc_id"], r["text"]) for r in df.collect()]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in remove_repeats(df).collect()}
    assert got == brute(rows)


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert remove_repeats(no_docs).count() == 0


def test_passages_at_any_offset(spark):
    rng = random.Random(1)
    passage = [f"p{i}" for i in range(26)]
    rows = []
    for i in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60))]
        at, length = rng.randrange(len(words) + 1), rng.randrange(18, 27)
        start = rng.randrange(27 - length)
        rows.append((i, "\n".join(words[:at] + passage[start : start + length] + words[at:])))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_rows_stored_twice(spark):
    """Rows stored twice lose what one row would: only passages that start earlier elsewhere."""
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, f"a b {passage}"), (2, f"{passage} c {passage}"), (3, " ".join(f"w{i}" for i in range(30)))]
    got = sorted((r["doc_id"], r["n_removed"], r["kept"]) for r in remove_repeats(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect())
    assert got == [x for x in ((1, 0, rows[0][1]), (2, 50, "c"), (3, 0, rows[2][1])) for _ in range(2)]


def test_texts_of_one_id(spark):
    """Different texts under one doc_id, and under none, lose only what documents of smaller ids hold or they repeat themselves."""
    words = lambda name, n=25: " ".join(f"{name}{i}" for i in range(n))
    shared = words("s")
    rows = [(0, shared), (1, f"x {shared}"), (1, words("own", 40)), (1, f"y y {words('own', 40)}"), (None, f"{shared} z"), (None, words("n")), (None, f"q {words('n')}"), (None, f"{words('m')} {words('m')}")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(0, shared), (1, "x"), (1, rows[2][1]), (1, rows[3][1]), (None, "z"), (None, rows[5][1]), (None, rows[6][1]), (None, words("m"))]
    assert sorted(((r["doc_id"], r["kept"]) for r in got), key=str) == sorted(want, key=str)


def test_common_passage(spark):
    """A passage in most documents, settled partly within tasks and partly between them."""
    passage = [f"p{i}" for i in range(30)]
    rows = [(i, " ".join([f"a{i}x{j}" for j in range(i % 7)] + passage[i % 3 :] + passage[: i % 25])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs.repartition(20))


def test_cut_keeps_other_columns(spark, odd_docs, no_docs):
    """Rows that lose nothing stay exactly as they are, and rows that lose every word go."""
    removed = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in remove_repeats(odd_docs).collect()}
    expected = [(*r[:1], kept if n else r["text"], *r[2:]) for r in odd_docs.collect() for n, kept in [removed[r["doc_id"]]] if not n or kept]
    cut = cut_repeats(odd_docs)
    assert cut.dtypes == odd_docs.dtypes
    assert sorted(map(tuple, cut.collect())) == sorted(expected) and 0 < len(expected) < odd_docs.count()
    assert cut_repeats(no_docs).count() == 0
