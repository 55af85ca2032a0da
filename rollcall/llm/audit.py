"""Filter audit: what each of five document filters removes, in every order, kept up to date as files arrive.

Documents come in micro-batches. Four filters look at one text alone; the
fifth fails texts that a smaller doc_id has too. A state table keeps, per
text, the smallest id so far and where it was counted. When a smaller id
arrives, that count is taken back and entered again as a repeat.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.store import passing_tables, saved
from rollcall.sources.stores import Store, summed
from rollcall.streaming.jobs import run

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
#: What documents are counted by: source, bits of the filters they fail, and their labels.
GROUP = ["part", "fails", "good", "toxic"]
#: Stands for a null doc_id, which is smaller than no other.
_LAST = (1 << 63) - 1


def failed(text: Column) -> Column:
    """Bits of the filters A to D that a text fails.

    A: fewer than 50 words; B: under 65 % of them distinct; C: over 5 % of
    the characters are A-Z; D: it has one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    n, capitals = F.size(words), F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = (n < 50, 100 * F.size(F.array_distinct(words)) < 65 * n, 100 * capitals.cast("long") > 5 * F.length(text), text.rlike("[#$%&*|]"))
    return sum((t.cast("int") * (1 << i) for i, t in enumerate(tests)), F.lit(0))


def counters(folder: str) -> Store:
    """Number of documents (n) by ``GROUP``."""
    return Store(f"{folder}/counters", GROUP, summed(GROUP, ["n"]), 1)


def _firsts(folder: str) -> Store:
    """Per text digest, the documents with the smallest id so far."""

    def smallest(rows: DataFrame) -> DataFrame:
        least = F.min("id").over(Window.partitionBy("digest"))
        return rows.withColumn("_least", least).filter("id = _least").drop("_least")

    return Store(f"{folder}/firsts", ["digest"], smallest, 8)


def arriving(documents: DataFrame, path: str, batches: int = 6) -> DataFrame:
    """The files of table ``documents`` at ``path`` as a stream of about so many micro-batches."""
    size = int(documents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take single files only by a pattern
    return documents.sparkSession.readStream.schema(documents.schema).option("maxBytesPerTrigger", str(size // batches + 1)).parquet(pattern)


def count_failures(arriving: DataFrame, labels: DataFrame, folder: str) -> None:
    """Bring ``counters(folder)`` up to date with all files of the stream ``arriving`` (doc_id, text, source).

    Goes on where the last call ended; a batch that failed half way is
    replaced when it is repeated. ``labels`` (doc_id, quality, toxic) must
    not change in between; of several labels of a document the largest counts.

    Null texts count as empty and null sources as an empty one. Rows with
    the same doc_id and text don't make each other a repeat; null doc_ids
    come after all others.
    """
    spark = labels.sparkSession
    marked = labels.groupBy(F.col("doc_id").alias("_doc")).agg(*((F.max(c) == 1).alias(f"_{c}") for c in ("quality", "toxic")))
    text = F.coalesce("text", F.lit(""))
    described = arriving.select(
        F.unhex(F.sha2(text, 256)).alias("digest"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"), failed(text).alias("fails"),
    )
    counts, firsts = counters(folder), _firsts(folder)
    holders = ["digest", "id", *GROUP, "n"]
    nothing = spark.createDataFrame([], "digest binary, id long, part string, fails int, good boolean, toxic boolean, n long")
    firsts.start(nothing)
    counts.start(nothing.select(*GROUP, "n"))

    def entered(rows: DataFrame, sign: int) -> DataFrame:
        """``rows`` counted as first (sign 1) or no longer so (-1), with the opposite count as repeats."""
        count = lambda fails, n: F.struct(fails.alias("fails"), n.alias("n"))
        both = F.array(count(F.col("fails"), F.col("n") * sign), count(F.col("fails").bitwiseOR(REPEATED), F.col("n") * -sign))
        return rows.select("part", "good", "toxic", F.inline(both))

    def on_batch(batch: DataFrame, number: int) -> None:
        with passing_tables(spark):
            seen = spark.read.schema(batch.schema).parquet(*saved(batch, "audit_batch").inputFiles())
            label = lambda c: F.coalesce(f"_{c}", F.lit(False))
            seen = saved(seen.join(marked, F.col("id") == F.col("_doc"), "left").select("digest", "id", "part", "fails", label("quality").alias("good"), label("toxic").alias("toxic")), "audit_labelled")
            least = saved(seen.groupBy("digest").agg(F.min("id").alias("least")), "audit_least")
            before = saved(firsts.read(spark, before=number).join(least, "digest"), "audit_before")
            stay = before.filter("id < least").select("digest").distinct()
            first = seen.join(least.join(stay, "digest", "left_anti").withColumnRenamed("least", "id"), ["digest", "id"])
            first = saved(first.groupBy("digest", "id", *GROUP).agg(F.count("*").alias("n")).select(*holders), "audit_first")
            every = seen.groupBy("part", F.col("fails").bitwiseOR(REPEATED).alias("fails"), "good", "toxic").agg(F.count("*").alias("n")).select(*GROUP, "n")
            changes = every.unionByName(entered(first, 1)).unionByName(entered(before.filter("id > least"), -1))
            counts.add(changes.groupBy(*GROUP).agg(F.sum("n").alias("n")), number)
            firsts.add(first, number)

    run(described, on_batch, f"{folder}/checkpoint")


def _steps() -> Column:
    """Every step of every order of the filters: the filter's bit, and those of the filters before it."""
    steps = [
        {"filter_order": "".join(order), "step": at + 1, "bit": 1 << FILTERS.index(f), "earlier": sum(1 << FILTERS.index(x) for x in order[:at])}
        for order in permutations(FILTERS) for at, f in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,earlier:int>>")


def report(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counters.

    kept: documents left after the step; removed: lost in it; redundant:
    fail its filter, but went earlier; unique_fails: fail no other filter;
    good_lost, toxic_lost: removed ones with that label; shapley: what the
    filter removes, summed over all orders.
    """
    number = lambda when=None: F.sum("n" if when is None else F.when(when, F.col("n")).otherwise(0))
    groups = counts.groupBy("part", "fails").agg(number().alias("n"), number(F.col("good")).alias("good"), number(F.col("toxic")).alias("toxic"))
    parts = groups.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("groups"))
    each = parts.select("part", "groups", F.inline(_steps()))
    bit, earlier = F.col("bit"), F.col("earlier")

    def total(chosen, what: str = "n") -> Column:
        return F.aggregate(F.filter("groups", lambda g: chosen(g["fails"])), F.lit(0).cast("long"), lambda sum_, g: sum_ + g[what])

    has = lambda fails, bits: fails.bitwiseAND(bits) != 0
    here = lambda fails: has(fails, bit) & ~has(fails, earlier)
    found = each.select(
        "part", "filter_order", "step", "bit",
        total(lambda f: ~has(f, bit.bitwiseOR(earlier))).alias("kept"), total(here).alias("removed"),
        total(lambda f: has(f, bit) & has(f, earlier)).alias("redundant"), total(lambda f: f == bit).alias("unique_fails"),
        total(here, "good").alias("good_lost"), total(here, "toxic").alias("toxic_lost"),
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
