"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves, ordered by doc_id within their source; RUN consecutive nodes
get one parent until a source has a single node, and the sources' nodes get
parents in the same way. Builders take aligned blocks of leaves and append
each node to a log as soon as its last child is there, so children come
before their parent. A node's place in that log follows from its level and
number alone, which is how proofs find their siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rollcall.llm.store import passing_tables, saved, small_batches

RUN = 16
#: Levels that a builder adds to its leaves, and the number of leaves it takes.
LEVELS = 2
BLOCK = RUN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
NODES = ArrayType(StringType())
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def joined_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(**changed: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its value, or ``-`` for null."""
    fields = ((changed.get(c, F.col(c))).cast("string") for c in FIELDS)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields)), 256)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        for run in waiting:
            run.append(node)
            if len(run) < RUN and number < len(leaves):
                break
            node = joined_digest(*run)
            log.append(node)
            run.clear()
    return log


def position(level: int, number: int, leaves: int, levels: int) -> int:
    """Where node ``number`` of a level stands in the log of a block.

    When it is complete, so are all nodes of its level and below that cover
    the leaves so far, and those above that ended before its last leaf.
    """
    last = min((number + 1) * RUN**level, leaves)
    return sum(-(-last // RUN**i) for i in range(level + 1)) + sum((last - 1) // RUN**i for i in range(level + 1, levels + 1)) - 1


def paths(log: list[str], leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block and each level, the digests before and after its own in their run."""
    found = [[] for _ in range(leaves)]
    for level in range(levels):
        width = RUN**level
        nodes = [log[position(level, i, leaves, levels)] for i in range(-(-leaves // width))]
        for at in range(leaves):
            own = at // width
            first = own - own % RUN
            found[at].append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + RUN])))
    return found


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds rank, from 0 within each tree, and total, the tree's number of rows, to rows of ``tree``.

    Rows are dealt by ranges of tree and order, so a large tree is spread
    over tasks; only the number of rows of each tree in each range is summed up.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(dealt.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "manifest_ranges")
    counts = placed.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = saved(counts.select("tree", "_range", "_first", F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_n").over(tree).alias("total")), "manifest_starts")
    return placed.join(starts, ["tree", "_range"]).withColumn("rank", F.col("_earlier") + F.col("_at") - F.col("_first")).drop("_range", "_at", "_first", "_earlier")


def _built(rows: DataFrame) -> DataFrame:
    """One row per block of ``rows`` (tree, rank, total, digest, item): its items in order and its log."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [append_log(d, n) for d, n in zip(batch["digests"].to_pylist(), batch["levels"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.list_(pa.string()))], [*batch.schema.names, "log"])

    members = F.sort_array(F.collect_list(F.struct("rank", "digest", "item")))
    blocks = rows.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block")).agg(F.first("total").alias("total"), members.alias("_members"))
    levels = F.when(F.col("total") <= 1, 0).when(F.col("total") <= RUN, 1).otherwise(LEVELS).cast("int")
    ready = blocks.select("tree", "block", "total", levels.alias("levels"), F.col("_members.digest").alias("digests"), F.col("_members.item").alias("items"))
    schema = StructType([*ready.schema, StructField("log", NODES)])
    return saved(small_batches(ready, 100).mapInArrow(run, schema).drop("digests"), "manifest_log")


def build(leaves: DataFrame) -> list[DataFrame]:
    """Logs of the trees over ``leaves`` (tree, rank, total, digest, item), from the leaves' blocks up to one block per tree."""
    logs = [_built(leaves)]
    while not logs[-1].filter(F.col("total") > BLOCK).isEmpty():
        above = logs[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), F.element_at("log", -1).alias("digest"), F.lit(None).cast("string").alias("item"))
        logs.append(_built(above))
    return logs


def _downwards(logs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest blocks of ``logs``, each with the path from its own node up and the columns of ``tops`` (tree, block, path and more)."""
    for log in reversed(logs[1:]):
        tops = _members(log.join(tops, ["tree", "block"])).drop("item", "digest").withColumnRenamed("rank", "block")
    return logs[0].join(tops, ["tree", "block"])


def _members(blocks: DataFrame) -> DataFrame:
    """Each member of ``blocks`` (with path) as a row with its own path, rank, digest and item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
        for batch in batches:
            found, nodes = [], []
            for log, items, levels, above in zip(*(batch[c].to_pylist() for c in ("log", "items", "levels", "path"))):
                found.append([[{"before": b, "after": a} for b, a in own] + above for own in paths(log, len(items), levels)])
                nodes.append([log[position(0, i, len(items), levels)] for i in range(len(items))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind), pa.array(nodes, pa.list_(pa.string()))], [*batch.schema.names, "paths", "nodes"])

    schema = StructType([*blocks.schema, StructField("paths", ArrayType(PATH)), StructField("nodes", NODES)])
    each = small_batches(blocks, 100).mapInArrow(run, schema)
    others = [c for c in blocks.columns if c not in ("block", "total", "levels", "items", "log", "path")]
    each = each.select(*others, "block", F.posexplode(F.arrays_zip("paths", "nodes", "items")).alias("_at", "_one"))
    return each.select(*others, (F.col("block") * BLOCK + F.col("_at")).alias("rank"), F.col("_one.paths").alias("path"), F.col("_one.nodes").alias("digest"), F.col("_one.items").alias("item"))


def _checked(blocks: DataFrame) -> DataFrame:
    """A row for each document of the lowest blocks: its proof's digest, and the root that the received copy leads to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for log, items, levels, above, subroot, root in zip(*(batch[c].to_pylist() for c in ("log", "items", "levels", "path", "subroot", "root"))):
                above = [(x["before"], x["after"]) for x in above]
                for at, (item, own) in enumerate(zip(items, paths(log, len(items), levels))):
                    folded, path = item["received"], own + above
                    for before, after in path:
                        folded = joined_digest(before, folded, after)
                    rows.append((item["doc_id"], log[position(0, at, len(items), levels)], subroot, root, joined_digest(*(x for pair in path for x in pair)), folded))
            columns = zip(*rows) if rows else [()] * 6
            kinds = (pa.int64(), *[pa.string()] * 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    # paths above a source are the same for all its levels' runs, so a few hundred documents share one
    return small_batches(blocks.select("log", "items", "levels", "path", "subroot", "root"), 20).mapInArrow(run, PROOFS)


def verify_copy(docs: DataFrame, received: dict[str, Column]) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each row, in which the columns ``received`` may differ, against it.

    Returns per row: doc_id, leaf, subroot (of its source), root,
    proof_sha256 (of the siblings from the leaf up, left to right),
    folded_root (computed from the copy and the siblings) and verified.
    Leaves cover the columns of ``FIELDS``; others don't count. Nulls differ
    from empty values, and null sources and doc_ids come first. Rows of one
    doc_id are ordered by their digest; repeated rows are leaves of their
    own. A manifest of one row has an empty proof. An empty table has none.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null first, then by bytes
    with passing_tables(docs.sparkSession):
        rows = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("digest"), leaf(**received).alias("received"))
        ranked = _ranked(saved(rows, "manifest_leaves"), ["doc_id", "digest", "received"])
        logs = build(ranked.select("tree", "rank", "total", "digest", F.struct("doc_id", "received").alias("item")))

        subroots = logs[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.element_at("log", -1).alias("digest"))
        above = build(_ranked(subroots, ["item"]))
        no_path = F.array().cast(PATH).alias("path")
        root = _downwards(above, above[-1].select("tree", "block", no_path, F.element_at("log", -1).alias("root")))
        tops = _members(root).select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
        found = saved(_checked(_downwards(logs, saved(tops, "manifest_tops"))), "manifest_proofs", keep=True)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
