"""Linked vectors against the cosines of all pairs."""

import os

import numpy as np

from rollcall.llm.jobs import near_duplicate_vectors
from rollcall.llm.vectors import codebook, codewords, link_vectors, unit, visits
from rollcall.sources.tables import read_table


def brute(rows):
    good = [(i, np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for label in {g[2] for g in good}:
        part = [g for g in good if g[2] == label]
        for width in {len(g[1]) for g in part}:
            same = [g for g in part if len(g[1]) == width]
            x = np.stack([g[1] for g in same])
            n = np.linalg.norm(x, axis=1)
            for a, b in np.argwhere(x @ x.T / np.outer(n, n) >= 0.98):
                if a != b:
                    links[same[a][0]].add(same[b][0])
    out = {}
    for i in sorted(links):
        if i not in out:
            group, new = {i}, [i]
            while new:
                new = [y for x in new for y in links[x] if y not in group and not group.add(y)]
            out |= {x: min(group) for x in group}
    return {i: (len(links[i]), out[i]) for i in links}


def got(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


def rows_of(df):
    return [(r["vec_id"], r["embedding"], r["label"]) for r in df.collect()]


def test_all_pairs(spark, tables, data_dir):
    for root in (tables, os.path.join(data_dir, "sf0.1")):
        assert got(near_duplicate_vectors(spark, root)) == brute(rows_of(read_table(spark, root, "embeddings")))


def test_odd_rows(spark):
    one = [1.0, 0.5, -0.25]
    rows = [(1, one, 1, 0), (2, [2 * x for x in one], 1, 0), (3, one, 2, 0), (4, one, None, 0), (5, None, 1, 0), (6, [], 1, 0), (7, [0.0] * 3, 1, 0), (8, [1.0, None, 2.0], 1, 0)]
    rows += [(9, [1.0, float("nan"), 2.0], 1, 0), (10, [float("inf"), 1.0, 2.0], 1, 0), (11, [1.0, 0.5], 1, 0), (12, one, 1, 0), (13, [-x for x in one], 1, 0), (14, [1.0], 1, 0), (15, [3.0], 1, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id int")
    assert got(link_vectors(df)) == brute(rows_of(df))
    assert link_vectors(df.limit(0)).count() == 0


def test_recall_on_clusters(spark):
    """Thousands of near copies with cosines of 0.98 to 0.999 in clustered vectors: at least nine in ten links are found, and no others."""
    rng, width = np.random.default_rng(4), 64
    topics = rng.normal(size=(20, width))
    first = unit(topics[rng.integers(20, size=2000)] + 0.7 * rng.normal(size=(2000, width)))
    aside = rng.normal(size=first.shape)
    aside = unit(aside - np.sum(aside * first, 1, keepdims=True) * first)
    cosine = rng.uniform(0.98, 0.999, (2000, 1))
    copies = cosine * first + np.sqrt(1 - cosine**2) * aside
    rows = [(i, x.tolist(), 1) for i, x in enumerate(np.concatenate([first, copies]))]
    want, df = brute(rows), spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for per_cell in (2000, 2):  # a grid of 16 by 16 cells, and one of 45 by 45
        found = got(link_vectors(df, per_cell=per_cell))
        assert all(found[i][0] <= n for i, (n, _) in want.items())
        assert sum(n for n, _ in found.values()) >= 0.9 * sum(n for n, _ in want.values()) >= 0.9 * 3900


def grid(rng, n, per_cell=30):
    topics = np.random.default_rng(1).normal(size=(400, 64))
    vectors = unit(topics[rng.integers(400, size=n)] + 0.7 * rng.normal(size=(n, 64)))
    size = codewords(n, per_cell)
    return vectors, (codebook(vectors[:8000, :32], size), codebook(vectors[:8000, 32:], size))


def test_visited_cells():
    """Visits are the cells whose summed squared distances to both borders are in reach, looked up in the whole grid."""
    vectors, books = grid(np.random.default_rng(2), 500)
    reach, want = 4.5**2 * 0.04 / 64, set()
    for row, vector in enumerate(vectors):
        moved, home = [], []
        for half, centres in zip((vector[:32], vector[32:]), books):
            far = np.linalg.norm(centres - half, axis=1) ** 2
            home.append(far.argmin())
            apart = np.linalg.norm(centres - centres[home[-1]], axis=1)
            moved.append(np.divide(far - far.min(), 2 * apart, out=np.zeros_like(far), where=apart > 0) ** 2)
        want |= {(row, i * len(books[1]) + j, [i, j] == home) for i, j in np.argwhere(moved[0][:, None] + moved[1] <= reach)}
    assert set(zip(*(x.tolist() for x in visits(vectors, books, 0.98)))) == want


def test_grid_grows():
    """Four times the vectors take far less than four times the comparisons for each."""
    per_vector = []
    for n in (8000, 32000):
        vectors, books = grid(np.random.default_rng(3), n)
        _, cell, home = visits(vectors, books, 0.98)
        per_vector.append(np.bincount(cell[home], minlength=cell.max() + 1)[cell].sum() / n)
    assert per_vector[1] < 1.6 * per_vector[0]
