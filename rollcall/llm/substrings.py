"""Substring deduplication: words in passages that also occur earlier in the corpus are removed.

Every run of WINDOW words that starts earlier elsewhere is found through
anchors: shorter runs, hashed only where the word position modulo PERIOD is
in COVER. Any two numbers modulo PERIOD differ by a difference of two cover
positions, so two equal windows, wherever they start, share an anchor at the
same place inside them. Positions travel packed in arrays, one row for many.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollcall.llm.store import saved, small_batches
from rollcall.llm.text import grams, hashes, mixed, slices, utf8, words

WINDOW, PERIOD = 20, 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

#: Positions gathered before a task hands them on.
FLUSH = 1_500_000
#: Bytes of text per part of the hash space and of the documents.
PART_BYTES = 16_000_000

#: Half a hash is enough for anchors: they only nominate windows, which whole hashes then decide.
ANCHORS = "part int, hash array<int>, doc array<long>, at array<int>"
PACKED = "part int, hash array<long>, doc array<long>, at array<int>, tag array<int>"
PLACES = "part int, doc array<long>, at array<int>"
TAGGED = f"{PLACES}, tag array<int>"
KEPT = "doc_id long, n_words long, n_removed long, kept string"
_AT_COVER = np.isin(np.arange(PERIOD), COVER)
#: Stands for a null doc_id, which comes after all others.
LAST = (1 << 63) - 1


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per part, its entries as arrays."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.append(part[:1] == part[:1], part[1:] != part[:-1]))
    ends = pa.array(np.append(starts, len(part)), pa.int32())
    return pa.table({"part": pa.array(part[starts], pa.int32()), **{c: pa.ListArray.from_arrays(ends, pa.array(x[order])) for c, x in columns.items()}})


def _repeated(hashed: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """Which positions have a hash that comes more than once."""
    order = np.argsort(hashed)
    same = hashed[order][1:] == hashed[order][:-1]
    out = np.zeros(len(hashed), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _later(hashed: np.ndarray, doc: np.ndarray, at: np.ndarray, tag: np.ndarray) -> np.ndarray:
    """Which positions have a hash that also comes in a document of a smaller id, or earlier in the same text."""
    order = np.lexsort((at, tag, doc, hashed))
    hashed, doc, at, tag = hashed[order], doc[order], at[order], tag[order]
    new_hash = np.append(hashed[:1] == hashed[:1], hashed[1:] != hashed[:-1])
    new_text = new_hash | np.append(True, (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]))[: len(doc)]
    first = lambda new: np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    out = np.zeros(len(hashed), bool)
    out[order] = (doc != doc[first(new_hash)]) | (at != at[first(new_text)])
    return out


class _Out:
    """Gathers hashed positions and packs them once there are many.

    Those that ``found`` picks among them are known already, so they travel
    without their hash, and of each hash only what others need to know is
    sent on. A hash that most documents have is thus sent once by each task.
    """

    def __init__(self, parts: int, found: Callable[..., np.ndarray], schema: pa.Schema):
        self.parts, self.found, self.schema, self.held, self.size = parts, found, schema, [], 0

    def add(self, hashed: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((hashed, *columns))
        self.size += len(hashed)
        if self.size >= FLUSH:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            hashed, *columns = (np.concatenate(x) for x in zip(*self.held))
            again = np.flatnonzero(_repeated(hashed))
            known = again[self.found(hashed[again], *(c[again] for c in columns))]
            sent = np.ones(len(hashed), bool)
            sent[known] = False
            sent[again[np.unique(hashed[again], return_index=True)[1]]] = True
            # a part is a second hash, so entries of one part still differ in all 64 bits
            part = (mixed(hashed ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(self.parts)).astype(np.int32)
            whole = hashed.astype(self.schema.field("hash").type.value_type.to_pandas_dtype())
            names = self.schema.names[2:]
            yield from _packed(part[sent], hash=whole[sent], **{n: c[sent] for n, c in zip(names, columns)}).to_batches()
            table = _packed((columns[0][known] % self.parts).astype(np.int32), **{n: c[known] for n, c in zip(names, columns)})
            yield from table.add_column(1, "hash", pa.nulls(len(table), self.schema.field("hash").type)).to_batches()
        self.held, self.size = [], 0


def _anchors(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Out(parts, _repeated, _schema(pa.int32()))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                start, end, first = words(data, offsets[a : b + 1])
                n = np.diff(first)
                row = np.repeat(np.arange(b - a), n)
                place = np.arange(len(start)) - first[row]
                chosen = np.flatnonzero(_AT_COVER[place % PERIOD] & (n[row] >= WINDOW) & (place + ANCHOR <= n[row]))
                yield from out.add(grams(hashes(data, start, end), ANCHOR)[chosen], ids[a:b][row[chosen]], place[chosen].astype(np.int32))
        yield from out.flush()

    return run


def _unpacked(table: pa.Table, names: tuple[str, ...]) -> list[np.ndarray]:
    return [table[c].combine_chunks().flatten().to_numpy() for c in names]


def _repeats(parts: int, found: Callable[..., np.ndarray]):
    """Positions that ``found`` picks among those of one part of the hashes, and those known already."""

    def run(table: pa.Table) -> pa.Table:
        names = table.column_names[2:]
        known = pc.is_null(table["hash"])
        open_, settled = table.filter(pc.invert(known)), _unpacked(table.filter(known), names)
        hashed, *columns = _unpacked(open_, ["hash", *names])
        chosen = found(hashed, *columns)
        columns = {n: np.concatenate([s, c[chosen]]) for n, s, c in zip(names, settled, columns)}
        return _packed((columns["doc"] % parts).astype(np.int32), **columns)

    return run


def _tag(data: np.ndarray) -> int:
    """Tells texts apart that are stored under one doc_id."""
    return int(np.uint32(zlib.crc32(data)).astype(np.int32))


def _each(texts: pa.Table, found: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """doc_id, bytes and found positions of each document."""
    if not len(texts):
        return
    ids = texts["doc_id"].to_numpy()
    data, offsets = utf8(texts["text"].combine_chunks())
    doc, at, *tag = _unpacked(found, found.column_names[1:]) if len(found) else (np.zeros(0, np.int64), np.zeros(0, np.int32))
    order = np.argsort(doc)
    doc, at, tag = doc[order], at[order], [t[order] for t in tag]
    for row, (low, high) in enumerate(zip(np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right"))):
        text, here = data[offsets[row] : offsets[row + 1]], at[low:high]
        if tag and len(here):
            here = here[tag[0][low:high] == _tag(text)]
        yield int(ids[row]), text, here


def covered(at: np.ndarray, n: int, before: int, after: int) -> np.ndarray:
    """Which of ``n`` places lie from ``before`` places before to ``after`` places after any of ``at``."""
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, np.maximum(at - before, 0), 1)
    np.add.at(steps, np.minimum(at + after + 1, n), -1)
    return np.cumsum(steps[:n]) > 0


def _windows(parts: int):
    """All windows of a part's documents that hold a repeated anchor."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        out, packed = _Out(parts, _later, _schema(pa.int64(), tagged=True)), []
        for doc_id, data, at in _each(texts, found):
            if len(at):
                start, end, _ = words(data, np.array([0, len(data)]))
                windows = grams(hashes(data, start, end), WINDOW)
                chosen = np.flatnonzero(covered(at[at < len(start)], len(windows), WINDOW - ANCHOR, 0))
                packed += out.add(windows[chosen], np.full(len(chosen), doc_id), chosen.astype(np.int32), np.full(len(chosen), _tag(data), np.int32))
        return pa.Table.from_batches([*packed, *out.flush()], out.schema)

    return run


def _schema(hashed: pa.DataType, tagged: bool = False) -> pa.Schema:
    columns = {"hash": hashed, "doc": pa.int64(), "at": pa.int32()} | ({"tag": pa.int32()} if tagged else {})
    return pa.schema({"part": pa.int32(), **{c: pa.list_(kind) for c, kind in columns.items()}})


def _keep(texts: pa.Table, found: pa.Table) -> pa.Table:
    """Each document without the words in windows that start at a found position."""
    rows = []
    for doc_id, data, at in _each(texts, found):
        start, end, _ = words(data, np.array([0, len(data)]))
        gone = covered(at, len(start), 0, WINDOW - 1)
        steps = np.zeros(len(data) + 1, np.int8)
        steps[start[~gone]] += 1
        steps[end[~gone]] -= 1
        text = np.append(data, np.uint8(32))
        text[end[~gone]] = 32  # what follows a kept word becomes the space after it
        keep = np.cumsum(steps) > 0
        keep[end[~gone]] = True
        rows.append((doc_id, len(start), int(gone.sum()), text[keep][:-1].tobytes().decode()))
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
    return pa.table({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), zip(*rows) if rows else [()] * 4)})


def _repeated_windows(texts: DataFrame) -> tuple[DataFrame, Column]:
    """Places of the windows that also start earlier, by part, and the part of a document."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-size // PART_BYTES), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = next(n for n in range(parts, 2 * parts + 2) if all(n % d for d in range(2, int(n**0.5) + 1)))  # a prime deals regular ids evenly
    part = F.pmod("doc_id", F.lit(parts)).cast("int").alias("part")

    anchors = texts.mapInArrow(_anchors(parts), ANCHORS).groupBy("part").applyInArrow(_repeats(parts, _repeated), PLACES)
    windows = texts.select("doc_id", "text", part).groupBy("part").cogroup(anchors.groupBy("part")).applyInArrow(_windows(parts), PACKED)
    return saved(windows.groupBy("part").applyInArrow(_repeats(parts, _later), TAGGED), "repeated_windows"), part


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept, the remaining words joined by one space, for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space. A word goes if it is
    in a window of WINDOW words that also starts earlier: in a document of a
    smaller doc_id, or earlier in the same one. Windows are judged on the
    input. Shorter texts lose nothing; null and empty ones keep an empty
    string. Rows of one doc_id, whether their texts are equal or not, take
    nothing from each other. Null doc_ids count as larger than all others.

    Every position is hashed and grouped by hash in parts whose number
    follows the size of the corpus. Repeats within a task are settled there,
    so a passage that most documents hold is one entry per task elsewhere.
    """
    texts = small_batches(docs.select(_id(), "text"))
    later, part = _repeated_windows(texts)
    kept = texts.select("doc_id", "text", part).groupBy("part").cogroup(later.groupBy("part")).applyInArrow(_keep, KEPT)
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that ``remove_repeats`` removes, all columns kept.

    Texts that lose nothing, nulls among them, stay as they are; rows that
    are left without a word go. The other columns travel with the texts, so
    that the result needs no join.
    """
    texts = small_batches(docs.select(_id(), "text"))
    later, part = _repeated_windows(texts)
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    dealt = docs.select(_id(), "text", rest.alias("rest")).select("*", part)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        kept = _keep(table, found)
        changed = pc.greater(kept["n_removed"], 0)
        out = pa.table({"text": pc.if_else(changed, kept["kept"], table["text"]), "rest": table["rest"]})
        return out.filter(pc.or_(pc.invert(changed), pc.not_equal(kept["kept"], "")))

    schema = StructType([StructField("text", StringType()), dealt.schema["rest"]])
    found = dealt.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(cut, schema)
    return found.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))
