"""Cleans and packs a document corpus in stages, each written as Parquet before the next one reads it.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark``
below ``folder`` and returns the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import contamination, jobs, minhash, packing, substrings, toxicity
from rollcall.llm.store import passing_tables, saved
from rollcall.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    scores = toxicity.score_toxicity(docs, read_table(spark, folder, "labels"))
    return _without(docs, scores.filter("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of the smallest doc_id of each group of near copies, which share 80 % of their 5-word shingles; rows stored twice stay once."""
    with passing_tables(spark):
        return _without(_once(docs), minhash.link_near_duplicates(docs, percent=80).filter("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those left without a word go, those without repeats stay as they are."""
    cut = substrings.cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return cut.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item; items too short to tell a leak from ordinary prose remove nothing."""
    leaks = contamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, leaks.filter(F.col("end") - F.col("start") >= contamination.SHORT))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack(docs, jobs.byte_bpe(), jobs.END_OF_TEXT, 1024)


def _once(docs: DataFrame) -> DataFrame:
    # only rows whose doc_id comes again are compared, so that the other texts need not move
    again = saved(docs.groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id"), "repeated_ids", keep=True)
    if again.isEmpty():
        return docs
    repeated = F.col("doc_id") == F.col("_id")
    return docs.join(again, repeated, "left_anti").unionAll(docs.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    # the few ids are written first, so that the planner knows whether they can be broadcast
    gone = saved(found.select(F.col("doc_id").alias("_id")).distinct(), "dropped_ids", keep=True)
    return docs.join(gone, F.col("doc_id") == F.col("_id"), "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage_{name.replace(' ', '_')}")
    return docs
