"""Quality scores: boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm import trees
from rollcall.llm.labels import sample
from rollcall.llm.store import small_batches
from rollcall.llm.text import hashes, slices, utf8, words

#: Byte classes counted per text: the first column is everything not named here.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "\n", " \t", "|", "*#%$&@^~<>{}[]\\/=+_`")

_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(CLASSES):
    _CLASS[list(_chars.encode())] = _i + 1

WIDTH = len(CLASSES) + 1 + 9


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[first])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers per text; null and empty texts have zeros."""
    data, offsets = utf8(texts)
    return np.concatenate([_slice(data, offsets[a : b + 1]) for a, b in slices(offsets)] or [np.zeros((0, WIDTH))])


def _slice(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    size, rows = np.diff(offsets), len(offsets) - 1
    kinds = len(CLASSES) + 1
    row = np.repeat(np.arange(rows) * kinds, size)
    shares = np.bincount(row + _CLASS[data[offsets[0] : offsets[-1]]], minlength=rows * kinds).reshape(rows, kinds) / np.maximum(size, 1)[:, None]
    start, end, first = words(data, offsets)
    n = np.diff(first)
    some = np.maximum(n, 1)
    hashed = hashes(data, start, end, fold=True)
    upper = (_CLASS[data[start]] == 1) & (_CLASS[data[np.minimum(start + 1, end - 1)]] == 1)
    marked = _CLASS[data[end - 1]] >= 7
    again = np.zeros(len(start))
    again[1:] = hashed[1:] == hashed[:-1]
    # words sorted within each text: runs of equal ones are its distinct words and their counts
    key = np.sort((hashed >> np.uint64(24)) | (np.repeat(np.arange(rows), n).astype(np.uint64) << np.uint64(40)))
    runs = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    counts = np.diff(np.append(runs, len(key)))
    distinct = np.bincount((key[runs] >> np.uint64(40)).astype(int), minlength=rows)
    top = np.zeros(rows)
    np.maximum.at(top, (key[runs] >> np.uint64(40)).astype(int), counts)
    length = end - start
    more = np.stack(
        [np.log1p(size), np.log1p(n), _sums(length, first) / some, np.sqrt(_sums(length**2, first) / some), distinct / some, top / some, _sums(again, first) / some, _sums(upper, first) / some, _sums(marked, first) / some],
        1,
    )
    return np.concatenate([shares, more], 1)


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = 30_000) -> DataFrame:
    """Add ``score``, the probability that a document's quality label is 1, to doc_id.

    The trees are fitted on the driver to at most about ``rows`` labelled
    documents (columns doc_id and quality of ``labels``), picked by a hash
    of their id; every whole text is then scored in its task. Null and empty
    texts are scored by their zero statistics. Without labels every score is
    0.5. Documents keep one output row per input row.
    """
    fields = [f"f{i}" for i in range(WIDTH)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in statistics(batch.column(1)).T)], ["label", *fields])

    known = sample(docs, labels, "quality", rows)
    schema = "label int, " + ", ".join(f"{f} double" for f in fields)
    table = small_batches(known.select("label", "text")).mapInArrow(measure, schema).toPandas().to_numpy(np.float64)
    model = trees.fit(table[:, 1:], table[:, 0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(statistics(batch.column(1))))], ["doc_id", "score"])

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(score, "doc_id long, score double")
