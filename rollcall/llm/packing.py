"""Packing token sequences: as few fixed-size training sequences as possible, none of a document's tokens lost."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.store import saved, small_batches
from rollcall.llm.tokens import encoder, vocabulary

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, rank long"


def cut(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of a document's ids: at most ``capacity`` long, the first one taking the remainder.

    ``rank`` numbers the pieces of one length within ``part``, the task that
    made them.
    """
    content = vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(content), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode.ids(text.as_py() or ""), end_id).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    n = end - start
                    rows.append((doc_id, piece, start, n, zlib.crc32(ids[start:end].tobytes()), part, seen[n]))
                    seen[n] += 1
                    start, end = end, end + capacity
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return small_batches(docs.select("doc_id", "text")).mapInArrow(run, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, number, first sequence, offset) per run of pieces.

    Piece ``rank`` of a run goes to sequence ``first sequence + rank - first
    rank``. Lengths over a third of the capacity come at most twice per
    sequence, so each, longest first, is matched with the longest that still
    fits; shorter ones then go, longest first, to the tightest gap. All
    pieces of a length are placed together, so the work and the plan depend
    on the capacity, not on the number of documents.
    """
    left = {n: c for n, c in counts.items() if c}
    runs: list[tuple[int, int, int, int, int]] = []
    used: dict[int, int] = defaultdict(int)
    gaps: list[int] = []
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], number, sequence, offset))
        used[length] += number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not open_[gap]:
                insort(gaps, gap)
            open_[gap].append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        at = bisect_left(large, capacity - n + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None or (partner == n and left[n] == 1):
            at = at - 1 if partner == n else -1
            partner = large[at] if at >= 0 else None
        number = left[n] if partner is None else left[n] // 2 if partner == n else min(left[n], left[partner])
        put(n, number, sequences, 0)
        left[n] -= number
        if partner is not None:
            put(partner, number, sequences, n)
            left[partner] -= number
        leave(capacity - n - (partner or 0), sequences, number)
        sequences += number
        large = [x for x in large if left[x]]

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                fresh = -(-left[n] // (capacity // n))
                leave(capacity, sequences, fresh)
                sequences += fresh
                continue
            gap = gaps[at]
            sequence, number = open_[gap].pop()
            if not open_[gap]:
                gaps.pop(at)
            taken = min(number, left[n])
            put(n, taken, sequence, capacity - gap)
            left[n] -= taken
            leave(gap - n, sequence, taken)
            leave(gap, sequence + taken, number - taken)
    return runs


def pack(docs: DataFrame, vocabulary_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every document's ids, followed by ``end_id``, in sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the
    document before it), length, ids_crc32, sequence_id, offset. Null texts
    count as empty; a document without text is the end id alone. Repeated
    doc_ids are packed once for each row. An empty table gives an empty one.

    Only the number of pieces of each length, at most ``capacity`` numbers,
    reaches the driver. Each task counts its own pieces of a length, so a
    length that most documents share is never numbered in one place.
    """
    found = saved(cut(docs, vocabulary_path, end_id, capacity), "pieces")
    per_part = saved(found.groupBy("part", "length").agg(F.count("*").alias("n")), "piece_counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(plan(counts, capacity), "length int, first long, number long, sequence long, offset long")
    ranked = found.join(saved(offsets, "piece_offsets"), ["part", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    here = F.col("rank").between(F.col("first"), F.col("first") + F.col("number") - 1)
    # the plan's size follows from the capacity alone
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("length", "_length")), (F.col("length") == F.col("_length")) & here)
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset",
    )
