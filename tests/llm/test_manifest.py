"""Proofs against a manifest built level by level in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from rollcall.llm.jobs import manifest_proofs
from rollcall.llm.manifest import FIELDS, append_log, position, verify_copy
from rollcall.sources.tables import read_table


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in FIELDS))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, at):
    out = []
    for level in levels[:-1]:
        first = at - at % 16
        out.append((level[first:at], level[at + 1 : first + 16]))
        at //= 16
    return out


def brute(rows, change):
    """Sorted (doc_id, leaf, subroot, root, proof, folded root, verified) of all rows."""
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        members = sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[s] = members, levels_of([leaf(r) for r in members])
    top, out = levels_of([trees[s][1][-1][0] for s in sources]), []
    for i, s in enumerate(sources):
        members, levels = trees[s]
        for at, row in enumerate(members):
            path = siblings(levels, at) + siblings(top, i)
            folded = leaf(change(row))
            for before, after in path:
                folded = digest(*before, folded, *after)
            out.append((row["doc_id"], leaf(row), levels[-1][0], top[-1][0], digest(*(x for b, a in path for x in b + a)), folded, folded == top[-1][0]))
    return sorted(out, key=str)


def lost_capitals(row):
    if zlib.crc32(str(row["doc_id"]).encode()) % 5 or row["text"] is None:
        return row
    return row | {"text": "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])}


def test_tables(spark, tables):
    rows = [r.asDict() for r in read_table(spark, tables, "documents").collect()]
    got = manifest_proofs(spark, tables)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted(map(tuple, got.collect()), key=str)
    assert found == brute(rows, lost_capitals)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("levels", [0, 1, 2, 3])
def test_positions(levels):
    """Every node of every level is where the formula puts it."""
    for n in range(1, 2 if levels == 0 else min(16**levels, 600) + 1):
        leaves = [str(i) for i in range(n)]
        log, level = append_log(leaves, levels), leaves
        for height in range(levels + 1):
            assert [log[position(height, i, n, levels)] for i in range(len(level))] == level
            level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
        assert len(log) == sum(-(-n // 16**i) for i in range(levels + 1))


@pytest.mark.parametrize("n,sources", [(1, 1), (16, 1), (17, 1), (257, 1), (4200, 1), (600, 300)])
def test_sizes(spark, n, sources):
    """Trees that need one to four builders above each other, with nulls, repeated rows and repeated ids."""
    rows = [(None if i == 3 else i - i % 50 // 49, f"text {i}", None, None if i % sources == 1 else f"s{i % sources}", i) for i in range(n)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id long, text string, lang string, source string, n_chars long")
    changed = F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))
    want = brute([r.asDict() for r in docs.collect()], lambda r: r | {"text": "other"} if r["doc_id"] == 7 else r)
    assert sorted(map(tuple, verify_copy(docs, {"text": changed}).collect()), key=str) == want


def test_no_rows(spark, odd_docs):
    shaped = odd_docs.selectExpr("*", "null as lang", "null as source", "1 as n_chars", "0 as rank", "'x' as tree")
    assert verify_copy(shaped, {}).filter("verified").count() == odd_docs.count()
    assert verify_copy(shaped.limit(0), {}).count() == 0
