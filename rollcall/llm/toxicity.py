"""Toxicity by weak supervision: many term voters, a label model that weighs them, and a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.labels import sample
from rollcall.llm.store import passing_tables, saved, small_batches
from rollcall.llm.text import hashes, slices, utf8, words

#: Everything but ASCII letters and digits ends a word; bytes of other alphabets are letters.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32

#: Word beginnings of these many bytes are terms besides whole words, as insults take endings.
BEGINNINGS = (4, 5)
VOTERS = 16
#: Pattern voters: this many listed words, or this share of all words.
AT_LEAST, SHARES = (2, 4), (0.005, 0.02)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term codes of a slice of texts, the row of each, and the number of words of each row."""
    start, end, first = words(data, offsets, _BREAKS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    codes, rows = [hashes(data, start, end, fold=True) | np.uint64(1 << 63)], [row]
    for size in BEGINNINGS:
        long = np.flatnonzero(end - start >= size)
        code = np.full(len(long), size << 56, np.uint64)
        for i in range(size):
            code |= _FOLD[data[start[long] + i]] << np.uint64(8 * i)
        codes.append(code)
        rows.append(row[long])
    return np.concatenate(codes), np.concatenate(rows), np.diff(first)


def lexicon(known: DataFrame, size: int = 1000, least: int = 4, share: float = 0.015, times: float = 50) -> np.ndarray:
    """Codes of the terms that mark toxic documents of ``known`` (label, text), the most telling first.

    A term must be in at least ``least`` toxic documents and in ``share`` of
    them, as copies of one document also share its rare words, and be ``times``
    as common there as in clean ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                code, row, _ = terms(data, offsets[a : b + 1])
                code, row = _distinct(code, row)
                found, at = np.unique(code, return_inverse=True)
                toxic = np.bincount(at, label[a:b][row], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(toxic), pa.array(np.bincount(at, minlength=len(found)) - toxic)], ["code", "toxic", "clean"])

    sums = known.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    toxic, clean = sums[0], sums[1] - sums[0]
    counted = small_batches(known.select("label", "text")).mapInArrow(count, "code long, toxic long, clean long").groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    best = counted.filter(F.col("toxic") >= max(least, share * toxic)).withColumn("ratio", ratio).filter(F.col("ratio") >= times).orderBy(F.desc(F.col("toxic") * F.log("ratio")), "code").limit(size)
    return np.array([r["code"] for r in best.select("code").collect()], np.int64).view(np.uint64)


def _distinct(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((row, code))
    code, row = code[order], row[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return code[new], row[new]


class Counter:
    """Counts listed terms per voter: term i of the lexicon belongs to voter i modulo ``VOTERS``."""

    def __init__(self, listed: np.ndarray):
        order = np.argsort(listed)
        self.codes, self.voter = listed[order], order % VOTERS
        self.seen = np.zeros(1 << 20, bool)  # rules most terms out before the search
        self.seen[self._place(self.codes)] = True

    @staticmethod
    def _place(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """For each text the count of each voter's terms and the share of its words that are listed."""
        data, offsets = utf8(texts)
        out = np.zeros((len(texts), VOTERS + 1))
        for a, b in slices(offsets) if len(self.codes) else ():
            code, row, n = terms(data, offsets[a : b + 1])
            maybe = np.flatnonzero(self.seen[self._place(code)])
            at = np.minimum(np.searchsorted(self.codes, code[maybe]), len(self.codes) - 1)
            hit = self.codes[at] == code[maybe]
            counts = np.bincount(row[maybe[hit]] * VOTERS + self.voter[at[hit]], minlength=(b - a) * VOTERS).reshape(b - a, VOTERS)
            out[a:b, :VOTERS] = counts
            out[a:b, VOTERS] = counts.sum(1) / np.maximum(n, 1)
        return out


def votes(counts: np.ndarray) -> np.ndarray:
    """Each voter's vote: 1 for toxic, 0 for clean."""
    total, share = counts[:, :VOTERS].sum(1), counts[:, VOTERS]
    return np.column_stack([counts[:, :VOTERS] > 0, *(total >= n for n in AT_LEAST), *(share >= s for s in SHARES)]).astype(float)


def posterior(vote: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each document is toxic, by a generative model of how the voters vote, without labels.

    Expectation maximisation estimates how often each voter votes toxic on
    toxic and on clean documents. Voters that agree beyond what the class
    explains are correlated; each one's evidence is divided by one plus its
    correlations with the others, so that near copies count once.
    """
    p = np.clip(vote.mean(1) * 2, 0.01, 0.99)
    for _ in range(rounds):
        prior = np.clip(p.mean(), 1e-4, 0.5)
        on = np.clip((p @ vote + 1) / (p.sum() + 2), 0.01, 0.99)
        off = np.clip(((1 - p) @ vote + 0.01) / ((1 - p).sum() + 2), 1e-4, 0.99)
        rest = vote - np.outer(p, on) - np.outer(1 - p, off)
        spread = np.sqrt((rest**2).mean(0) + 0.01)  # what hardly varies tells nothing about correlation
        together = np.clip((rest.T @ rest) / len(vote) / np.outer(spread, spread), 0, 1)
        weight = 1 / (1 + together.sum(0) - np.diag(together))
        odds = np.log(prior / (1 - prior)) + (vote * np.log(on / off) + (1 - vote) * np.log((1 - on) / (1 - off))) @ weight
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


@dataclass(frozen=True)
class Linear:
    weight: np.ndarray

    @staticmethod
    def inputs(counts: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(counts)), np.log1p(counts[:, :VOTERS]), votes(counts)[:, VOTERS:], np.sqrt(counts[:, VOTERS])])

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(counts) @ self.weight, -30, 30)))


def fit_linear(counts: np.ndarray, p: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Linear:
    """Logistic regression on probabilities instead of labels, by Newton's method."""
    x = Linear.inputs(counts)
    w, keep = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    keep[0] = 1e-3
    for _ in range(steps):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (q * (1 - q) + 1e-6)) @ x + np.diag(keep), x.T @ (p - q) - keep * w)
    return Linear(w)


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 30_000) -> DataFrame:
    """``score``, the probability that a document is toxic, for each row of ``docs`` (doc_id, text).

    At most about ``rows`` labelled documents (doc_id and toxic of
    ``labels``) tell which terms mark toxic texts; the label model and the
    classifier are fitted on the driver to their votes. Every whole text is
    scored in its task. Null, empty and term-free texts get the score of a
    text without listed terms; without toxic labels that is every text.
    """
    with passing_tables(docs.sparkSession):
        known = saved(sample(docs, labels, "toxic", rows), "labelled_texts")
        counter = Counter(lexicon(known))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in counter(batch.column(0)).T], names)

        names = [f"c{i}" for i in range(VOTERS + 1)]
        counts = known.select("text").mapInArrow(run, ", ".join(f"{n} double" for n in names)).toPandas().to_numpy(np.float64)
    if len(counter.codes):
        model = fit_linear(counts, posterior(votes(counts)))
    else:
        model = Linear(np.append(-4.0, np.zeros(Linear.inputs(np.zeros((1, VOTERS + 1))).shape[1] - 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(counter(batch.column(1))))], ["doc_id", "score"])

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(score, "doc_id long, score double")
