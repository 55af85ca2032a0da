"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has its own small codebook; a cell is a pair of
codewords. A vector visits its own cell and the nearest others until those
that could hold a near copy are done, and every meeting is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.groups import Forest, components, in_blocks, whole_groups
from rollcall.llm.store import passing_tables, saved, small_batches


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's k-means from ``size`` points spread over the sample; fewer if there are fewer distinct ones."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(size, len(centres))).astype(int)]
    for _ in range(rounds):
        nearest = (np.sum(centres**2, 1) - 2 * points @ centres.T).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return centres


def borders(half: np.ndarray, centres: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's codewords in order of how far it must move before they are the nearest, as far as ``limit``.

    Returns the codewords and squared distances of all vectors in one row,
    where each vector's begin (the number of all last), and its nearest one.
    """
    length = np.sum(centres**2, 1)
    far = length - 2 * half @ centres.T
    nearest = far.argmin(1)
    apart = np.maximum(length[nearest][:, None] + length - 2 * centres[nearest] @ centres.T, 1e-30)
    moved = (far - far[np.arange(len(half)), nearest][:, None]) ** 2 / (4 * apart)
    moved[np.arange(len(half)), nearest] = 0
    row, word = np.nonzero(moved <= limit)
    order = np.lexsort((moved[row, word], row))
    return word[order], moved[row, word][order], np.searchsorted(row, np.arange(len(half) + 1)), nearest


def visits(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, spread: float = 4.5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home) for every cell that each unit vector visits, its own included.

    A linked vector is at most sqrt(2 - 2 cosine) away, and in a direction
    of its own that distance shows as its share of one axis. Cells are taken
    in order of the squared distances to both their borders, summed, until
    ``spread`` such shares are passed; over nine in ten thousand links lie
    beyond with a spread of 3, and hardly any with 4.5. Each codeword of the
    first half goes on to the next nearest one of the second half while that
    is in reach, so no more of the grid is looked at than is visited.
    """
    width = vectors.shape[1]
    limit = spread**2 * (2 - 2 * cosine) / width
    (one, near, first, home), (two, onward, second, other) = (borders(h, c, limit) for h, c in zip((vectors[:, : width // 2], vectors[:, width // 2 :]), books))
    row = np.repeat(np.arange(len(vectors)), np.diff(first))
    at, found = second[row], []
    while len(row):
        found.append((row, one * len(books[1]) + two[at], (one == home[row]) & (two[at] == other[row])))
        at = at + 1
        more = at < second[row + 1]
        more[more] = near[more] + onward[at[more]] <= limit
        row, one, near, at = row[more], one[more], near[more], at[more]
    return tuple(np.concatenate(x) for x in zip(*found))


def codewords(total: int, per_cell: int, least: int = 16) -> int:
    """Codewords per half that give ``total`` vectors a grid with ``per_cell`` vectors a cell, ``least`` for few vectors."""
    return max(least, round((total / per_cell) ** 0.5))


def link_vectors(vectors: DataFrame, cosine: float = 0.98, per_cell: int = 2000, rows: int = 20_000) -> DataFrame:
    """vec_id, n_links and component_id for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked if their cosine, in double precision, is
    at least ``cosine``. n_links counts the others linked directly;
    component_id is the smallest vec_id reachable. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a
    label, are linked with nothing. Vectors of different lengths are never
    compared. Copies are reduced to one vector with a count first.

    The grid grows with the vectors, to about ``per_cell`` a cell. Its
    codebooks are fitted on the driver to about ``rows`` vectors, or 20 per
    codeword if that is more, picked by hash; every vector is indexed. Cells
    with many vectors are compared in blocks.
    """
    values = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    read = vectors.select(F.col("vec_id").cast("long"), F.when(F.coalesce(sound, F.lit(False)), values).alias("vector"), "label")
    with passing_tables(vectors.sparkSession):
        kinds = saved(read.filter("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct_vectors")
        kinds = kinds.withColumn("width", F.size("vector"))

        found = None
        for width, total in sorted((r["width"], r["count"]) for r in kinds.groupBy("width").count().collect()):
            part = kinds.filter(F.col("width") == width)
            size = codewords(total, per_cell)
            sample = part.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000_000)) <= int(min(1.0, max(rows, 20 * size) / total) * 1_000_000_000))
            points = unit(np.array([r["vector"] for r in sample.select("vector").collect()] or [[1.0] * width]))
            books = codebook(points[:, : width // 2], size), codebook(points[:, width // 2 :], size)
            labelled = small_batches(part.select(F.xxhash64("label").alias("label"), "id", "n", "vector"))
            placed = labelled.mapInArrow(_place(books, cosine), "label long, cell int, id long, n long, home boolean, vector array<double>")
            met = in_blocks(placed, ["label", "cell"], "id", F.lit(1), 2048).select("label", "cell", "lo", "hi", "block", "id", "n", "home", "vector")
            links = small_batches(met).mapInArrow(_verify(cosine, width), "a long, b long, n long")
            found = links if found is None else found.unionAll(links)

        if found is None:
            return read.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
        found = saved(found, "vector_links")
        counts = found.filter("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
        named = kinds.join(counts, "id", "left").join(components(found.select("a", "b")), "id", "left")
        named = saved(named.select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector_components", keep=True)
    return read.join(named, ["label", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _place(books: tuple[np.ndarray, np.ndarray], cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, cell, home = visits(unit(_matrix(batch.column("vector"))), books, cosine)
                taken = batch.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([taken["label"], pa.array(cell, pa.int32()), taken["id"], taken["n"], pa.array(home), taken["vector"]], ["label", "cell", "id", "n", "home", "vector"])

    return run


def _verify(cosine: float, width: int, rows: int = 256):
    """(id, id, copies linked) for each visitor, and (id, id, 0) for as few links as connect all that is linked in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 4):
            out = []
            ids, n, block = (table[c].to_numpy() for c in ("id", "n", "block"))
            home = table["home"].to_numpy()
            crossed = table["lo"].to_numpy() != table["hi"].to_numpy()
            vectors = _matrix(table["vector"])
            length = np.linalg.norm(vectors, axis=1)
            for a, b in zip(starts[:-1], starts[1:]):
                there = a + np.flatnonzero(home[a:b])
                if b - a < 2 or not len(there):
                    continue
                forest = Forest(b - a)
                for low in range(a, b, rows):
                    here = np.arange(low, min(b, low + rows))
                    near = vectors[here] @ vectors[there].T / np.outer(length[here], length[there]) >= cosine
                    near &= ids[here][:, None] != ids[there]
                    if crossed[a]:  # two vectors of one part meet in a block of their own
                        near &= block[here][:, None] != block[there]
                    linked = np.flatnonzero(near.any(1))
                    out += [(ids[here[linked]], ids[here[linked]], near[linked] @ n[there])]
                    for i in linked:
                        forest.link(int(here[i] - a), there[near[i]] - a)
                if forest.links:
                    one, two = np.array(forest.links).T
                    out.append((ids[a + one], ids[a + two], np.zeros(len(one), np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["a", "b", "n"])

    return run
