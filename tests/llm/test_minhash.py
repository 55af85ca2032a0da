"""Near-duplicate documents against a comparison of all pairs of full shingle sets."""

import random
import re

from rollcall.llm.jobs import near_duplicate_documents
from rollcall.llm.minhash import link_near_duplicates
from rollcall.sources.tables import read_table


def sets(rows):
    out = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
        out[doc_id] = frozenset(runs)
    return out


def brute(rows):
    found = sets(rows)
    ids = sorted(found)
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            one, two = found[a], found[b]
            if one and two and min(len(one), len(two)) * 100 >= 85 * max(len(one), len(two)):
                if 100 * len(one & two) >= 85 * len(one | two):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
    return {i: (len(found[i]), top(i)) for i in ids}


def got(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_all_pairs(spark, tables):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    assert got(near_duplicate_documents(spark, tables)) == brute(docs)


def test_large_group_of_variants(spark):
    """One text with up to a few words changed in each copy: most pairs are just above or below the threshold."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(300):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rng.shuffle(rows)
    assert got(link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))) == brute(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert got(link_near_duplicates(odd_docs)) == brute(rows)
    assert link_near_duplicates(no_docs).count() == 0
