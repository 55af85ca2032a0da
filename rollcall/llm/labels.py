"""Bounded samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """Label and text of about ``rows`` labelled documents at most, or of all if there are fewer.

    Documents are picked by a hash of their id, so the sample is the same
    each time. Rows whose label is null are left out, and of several labels
    of a document the largest counts.
    """
    known = labels.filter(F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # at most about ``rows`` short rows, whatever the corpus
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
