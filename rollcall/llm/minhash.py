"""Near-duplicate documents: b-bit MinHash candidates, confirmed on the full sets of word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.groups import Forest, connected, fixed, whole_groups
from rollcall.llm.store import passing_tables, saved, small_batches
from rollcall.llm.text import grams, hashes, mixed, slices, utf8, words

#: Bands of minima per signature. Two sets that share 85 % meet in some band with a chance of 0.999999.
BANDS, ROWS = 25, 5
PERMUTATIONS = BANDS * ROWS
#: Low bits kept of each minimum.
BITS = 4

_random = np.random.default_rng(5)
_TIMES = _random.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _random.integers(0, 1 << 32, PERMUTATIONS, dtype=np.uint32)


def shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words, A-Z as a-z; of all words if there are fewer."""
    data, offsets = utf8(texts)
    for a, b in slices(offsets):
        start, end, first = words(data, offsets[a : b + 1])
        hashed = hashes(data, start, end, fold=True)
        runs = grams(hashed, size)
        for low, high in zip(first[:-1], first[1:]):
            n = high - low
            yield np.unique(runs[low : high - size + 1]) if n >= size else grams(hashed[low:high], n) if n else np.zeros(0, np.uint64)


def minima(shingled: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each permutation."""
    low, out = shingled.astype(np.uint32), np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(out, (low[i : i + 512, None] * _TIMES + _PLUS).min(0), out=out)
    return out


def signature(least: np.ndarray) -> tuple[np.ndarray, bytes]:
    """A key for each band, and the low ``BITS`` bits of all minima packed together."""
    spread = mixed(least.astype(np.uint64))
    keys = grams(spread, ROWS)[::ROWS] ^ np.arange(BANDS, dtype=np.uint64)
    bits = np.unpackbits((spread & np.uint64(2**BITS - 1)).astype(np.uint8)[:, None], axis=1)[:, 8 - BITS :]
    return mixed(keys), np.packbits(np.pad(bits.ravel(), (0, -bits.size % 64))).tobytes()


WORDS = -(-PERMUTATIONS * BITS // 64)


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity from packed bits: the share of equal minima, less what equals by chance."""
    differ = one ^ others
    for shift in (1, 2):  # one bit per minimum: whether any of its four bits differs
        differ = differ | differ >> np.uint64(shift)
    equal = 1 - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(-1) / PERMUTATIONS
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def link_near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``size``-word shingles share
    at least ``percent`` % of their union (80 or more). Documents without
    words are linked with nothing. Repeated doc_ids keep their rows.

    Equal sets are first reduced to one. Only sets that share a band key with
    another one go on, with their packed minima. They meet in blocks, which
    leave pairs of an estimate within 4 standard errors of the threshold;
    what these connect is a group. Within a group, again in blocks, full
    sets confirm each link that could still connect two parts. No step lists
    the pairs of a group, and large groups are compared only where they are
    still apart.
    """
    with passing_tables(docs.sparkSession):
        measured = saved(small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(_measure(size), "doc_id long, n_shingles long, digest binary, keys array<long>, bits binary"), "signatures", keep=True)
        some = measured.filter("n_shingles > 0")
        kinds = saved(some.groupBy("digest").agg(F.min(F.struct("doc_id", "keys", "bits")).alias("first")).select("digest", "first.*"), "distinct_sets")

        banded = kinds.select(F.explode("keys").alias("key"), "doc_id")
        shared = saved(banded.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "shared_keys")
        meeting = saved(banded.join(shared, "key"), "band_members").join(kinds.select("doc_id", "bits"), "doc_id")
        share = percent / 100
        cutoff = share - 4 * (share * (1 - share) / PERMUTATIONS / (1 - 2.0**-BITS)) ** 0.5
        near = lambda blocks: blocks.select("key", "lo", "hi", "doc_id", "bits").mapInArrow(_candidates(cutoff), "a long, b long")
        groups = connected(meeting, ["key"], "doc_id", F.lit(1), 2048, near)

        texts = saved(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(groups, "id"), "candidate_texts")
        full = lambda blocks: small_batches(blocks.select("component", "lo", "hi", "id", "text")).mapInArrow(_confirm(percent, size), "a long, b long")
        links = connected(texts, ["component"], "id", F.greatest(F.octet_length("text"), F.lit(4096)), 4_000_000, full)

        named = saved(kinds.select("digest", F.col("doc_id").alias("id")).join(links, "id", "left").select("digest", F.coalesce("component", "id").alias("component")), "set_components", keep=True)
    return measured.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _measure(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, keys, bits = [], [], [], []
            for found in shingles(batch.column(1), size):
                band, packed = signature(minima(found))
                n.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(band.view(np.int64))
                bits.append(packed)
            keyed = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * BANDS, np.concatenate(keys or [np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), keyed, pa.array(bits, pa.binary())], ["doc_id", "n_shingles", "digest", "keys", "bits"])

    return run


def _pairs(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*links)], ["a", "b"])


def _candidates(cutoff: float):
    """Links that connect what is similar by estimate within each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            ids, bits = table["doc_id"].to_numpy(), fixed(table["bits"], np.uint64, WORDS)
            found = []
            sizes = np.diff(starts)
            for at in np.flatnonzero(sizes > 1):
                a, n = starts[at], sizes[at]
                part, forest = bits[a : a + n], Forest(n)
                for i in range(n - 1):
                    if i and not np.any(forest.root != forest.root[0]):
                        break
                    others = i + 1 + np.flatnonzero(similarity(part[i], part[i + 1 :]) >= cutoff)
                    if len(others):
                        forest.link(i, others)
                if forest.links:
                    one, two = np.array(forest.links).T
                    found.append((ids[a + one], ids[a + two]))
            if found:
                yield _pairs(found)

    return run


def _confirm(percent: int, size: int):
    """Links between full sets, as few as connect all that is linked within each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            ids, found = table["id"].to_numpy(), []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1 and (links := linked(list(shingles(table["text"].combine_chunks().slice(a, b - a), size)), percent)):
                    one, two = np.array(links).T
                    found.append((ids[a + one], ids[a + two]))
            if found:
                yield _pairs(found)

    return run


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``, each an array of distinct hashes."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    sizes, forest = n[order], Forest(len(sets))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.zeros(codes.max(initial=-1) + 1, np.int32)
    for i in range(len(sets) - 1):
        # a larger set can be linked only while this one could fill enough of it
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if last <= i + 1 or not sizes[i] or not np.any(forest.root[i + 1 : last] != forest.root[i]):
            continue
        inside[codes[ends[i] : ends[i + 1]]] = 1
        shared = np.add.reduceat(inside[codes[ends[i + 1] : ends[last]]], ends[i + 1 : last] - ends[i + 1])
        inside[codes[ends[i] : ends[i + 1]]] = 0
        others = i + 1 + np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 : last] - shared))
        if len(others):
            forest.link(i, others)
    return [(int(order[a]), int(order[b])) for a, b in forest.links]
