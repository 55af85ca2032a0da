"""One function per job: reads its tables below ``root`` and returns one result row per document, vector or page.

Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import audit, contamination, manifest, minhash, packing, personal, quality, substrings, tokens, toxicity, urls, vectors
from rollcall.llm.labels import held_out
from rollcall.llm.store import small_batches
from rollcall.session import work_dir
from rollcall.sources.tables import read_table

URL_RULES = [
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]
END_OF_TEXT = 2


def byte_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _scored(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out of training."""
    labels = read_table(spark, root, "labels").filter(~held_out())
    return _scored(quality.score_quality(read_table(spark, root, "documents"), labels), 0.3)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training."""
    labels = read_table(spark, root, "labels").filter(~held_out())
    return _scored(toxicity.score_toxicity(read_table(spark, root, "documents"), labels), 0.5)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, as groups of which the smallest vec_id is kept."""
    found = vectors.link_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document loses because their 20-word passage also occurs earlier, and a digest of what is left."""
    found = substrings.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose 5-word shingles overlap by 85 % or more, as groups of which the smallest doc_id is kept."""
    found = minhash.link_near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    docs = small_batches(read_table(spark, root, "documents"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.token_count("text", byte_bpe()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"), byte_bpe(), END_OF_TEXT, 1024)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the number of changed characters and the place."""
    return contamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and, where none fits, by the links between hosts."""
    return urls.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: numbers and a digest of what is written plainly, and all spans with disguised ones."""
    found = personal.find_personal_data(read_table(spark, root, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    number = lambda kind: F.size(F.filter("_plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("_plain", plain).select(
        "doc_id", *map(number, personal.KINDS), F.sha2(personal.written(F.col("_plain")), 256).alias("base_sha256"), personal.written(F.col("spans")).alias("spans")
    )


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document against a manifest of all, checked on a copy in which a fifth of the texts lost their capitals."""
    lost = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    received = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lost).otherwise(F.col("text"))
    return manifest.verify_copy(read_table(spark, root, "documents"), {"text": received})


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the filters."""
    documents = read_table(spark, root, "documents")
    folder = f"{work_dir(spark)}/rollcall/llm/filter_audit-{uuid.uuid4().hex}"
    arriving = audit.arriving(documents, f"{root.rstrip('/')}/documents.parquet")
    audit.count_failures(arriving, read_table(spark, root, "labels"), folder)
    return audit.report(audit.counters(folder).read(spark))
