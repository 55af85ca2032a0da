"""Groups of rows that share a key: comparison blocks for large ones, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.store import passing_tables, saved


def in_blocks(df: DataFrame, key: list[str], row: str, size: Column, most: int) -> DataFrame:
    """Add lo, hi and block so that any two rows of a group meet in some (key, lo, hi), and sort whole such blocks into tasks.

    A group whose ``size`` sums to at most ``most`` is one block. A larger
    one is dealt by a hash of column ``row`` into parts (``block``), and each
    pair of parts, lo and hi, is a block of its own, so a group that holds a
    third of all rows is spread over many tasks, each with bounded memory.
    """
    heavy = df.groupBy(*key).agg(F.ceil(F.sum(size) / most).cast("int").alias("_parts")).filter("_parts > 1")
    dealt = df.join(saved(heavy, "large_groups"), key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(row), "_parts").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).withColumns({"lo": F.least("block", "_other"), "hi": F.greatest("block", "_other")})
    return dealt.drop("_parts", "_other").repartition(*key, "lo", "hi").sortWithinPartitions(*key, "lo", "hi")


def connected(df: DataFrame, key: list[str], row: str, size: Column, most: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components of the links that ``compare`` finds between rows of ``df`` that share ``key``.

    ``compare`` takes the rows sorted by key, lo and hi and returns links (a,
    b) that connect what is linked within each such block. Groups whose
    ``size`` sums to more than ``most`` are dealt into parts, and one row of
    the group is a member of all of them. That mostly connects the group, with each
    row moved once. Only rows that are still apart from the largest
    component then meet all others. Pairs within that component are never
    looked for, as they would connect nothing new.
    """

    def linked(dealt: DataFrame) -> DataFrame:
        sorted_blocks = dealt.select(*df.columns, "lo", "hi").repartition(*key, "lo", "hi").sortWithinPartitions(*key, "lo", "hi")
        return saved(compare(sorted_blocks), "block_links")

    def dealt_into(parts: str) -> Column:
        return F.pmod(F.xxhash64(row), parts).cast("int")

    sizes = df.groupBy(*key).agg(F.ceil(F.sum(size) / most).cast("int").alias("_parts"), F.min(F.xxhash64(row)).alias("_shared"))
    large = saved(sizes.filter("_parts > 1"), "large_groups")
    parts = F.when(F.xxhash64(row) == F.col("_shared"), F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.coalesce(dealt_into("_parts"), F.lit(0))))
    found = linked(df.join(large, key, "left").withColumn("lo", F.explode(parts)).withColumn("hi", F.col("lo")))
    known = components(found)
    if large.isEmpty():
        return known

    placed = df.join(large.select(*key), key).join(known.select(F.col("id").alias(row), F.col("component").alias("_own")), row, "left").withColumn("_own", F.coalesce("_own", row))
    shares = placed.groupBy(*key, "_own").agg(F.sum(size).alias("_size"))
    pieces = lambda total: F.ceil(2 * total / most).cast("int")
    split = shares.groupBy(*key).agg(
        F.max_by("_own", F.struct("_size", "_own")).alias("_main"), pieces(F.sum("_size") - F.max("_size")).alias("_few"), pieces(F.max("_size")).alias("_many")
    )
    open_groups = saved(split.filter("_few > 0"), "groups_apart")
    if open_groups.isEmpty():
        return known
    apart = placed.join(open_groups, key)
    outside = F.col("_own") != F.col("_main")
    block = F.when(outside, dealt_into("_few")).otherwise(F.col("_few") + dealt_into("_many"))
    others = F.sequence(F.lit(0), F.col("_few") - 1 + F.when(outside, F.col("_many")).otherwise(0))
    met = apart.withColumn("_block", block).withColumn("_other", F.explode(others)).withColumns({"lo": F.least("_block", "_other"), "hi": F.greatest("_block", "_other")})
    # rows go by the name of their component here, so what is found are links between components
    merged = components(linked(met.withColumn(row, F.col("_own"))))
    renamed = known.join(merged.select(F.col("id").alias("component"), F.col("component").alias("_merged")), "component", "left")
    return renamed.select("id", F.coalesce("_merged", "component").alias("component")).unionAll(merged.join(known, "id", "left_anti"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the rows at which the groups begin, and the number of rows last.

    Rows must be sorted by the first ``keys`` columns, all integers.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        if not len(table):
            continue
        starts = _starts(table, keys)
        if starts[-1]:
            yield table.slice(0, int(starts[-1])).combine_chunks(), starts
        rest = table.slice(int(starts[-1]))
    if rest is not None:
        yield rest.combine_chunks(), np.array([0, len(rest)])


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    new = np.zeros(len(table), bool)
    new[0] = True
    for column in table.columns[:keys]:
        values = column.to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def fixed(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    """A column of equally long binary values as rows of ``width`` numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind).reshape(-1, width)


class Forest:
    """Which of n members are connected, and the links that connected them."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def link(self, one: int, others: np.ndarray) -> None:
        """Connect ``one`` with ``others``; only links that join two parts are kept."""
        roots, first = np.unique(self.root[others], return_index=True)
        new = roots != self.root[one]
        if new.any():
            self.links += [(one, int(x)) for x in np.atleast_1d(others)[first[new]]]
            self.root[np.isin(self.root, roots)] = self.root[one]


def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id reachable, for every id on a link (columns a and b).

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Each
    step is a minimum per id, taken before the shuffle, and a join, so an id
    with very many links is no one task's work. The number of steps grows
    with the logarithm of the longest chain.
    """
    with passing_tables(links.sparkSession):
        pairs = saved(links.filter("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).distinct(), "links")
        state = _state(pairs)
        while True:
            both = pairs.unionAll(pairs.select(F.col("to").alias("id"), F.col("id").alias("to")))
            least = saved(both.groupBy("id").agg(F.least("id", F.min("to")).alias("least")), "smallest")
            pairs = saved(both.join(least, "id").filter("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct(), "links")
            least = saved(pairs.groupBy("id").agg(F.min("to").alias("least"), F.count("*").alias("n")), "smallest")
            if least.filter("n > 1").isEmpty():
                new = pairs
            else:
                onward = pairs.join(least, "id").filter("to != least").select(F.col("to").alias("id"), F.col("least").alias("to"))
                new = saved(onward.unionAll(least.select("id", F.col("least").alias("to"))).distinct(), "links")
            before, state = state, _state(new)
            pairs = new
            if state == before:
                break
        roots = pairs.select(F.col("to").alias("id")).distinct().select("id", F.col("id").alias("component"))
        return saved(pairs.select("id", F.col("to").alias("component")).unionAll(roots), "components", keep=True)


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first())
