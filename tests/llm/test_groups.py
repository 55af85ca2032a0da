"""Components of rows that share a key, with groups cut into many parts."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollcall.llm.groups import connected
from rollcall.llm.store import passing_tables


def compare(blocks):
    """Links between places at most 3 apart, as few as connect them within each block."""

    def run(frames):
        rows = pd.concat([f for f in frames if len(f)] or [pd.DataFrame({c: [] for c in ("key", "lo", "hi", "id", "place")})])
        for _, block in rows.groupby(["key", "lo", "hi"]):
            block = block.sort_values("place")
            near = block["place"].diff().to_numpy()[1:] <= 3
            yield pd.DataFrame({"a": block["id"].to_numpy()[1:][near], "b": block["id"].to_numpy()[:-1][near]})

    return blocks.select("key", "lo", "hi", "id", "place").mapInPandas(run, "a long, b long")


@pytest.mark.parametrize("reach", [300, 3000])
def test_parts_are_joined(spark, reach):
    """Dense places make one component, sparse ones many that only meet across parts."""
    rng = random.Random(reach)
    rows = [(i, i % 2, rng.randrange(reach)) for i in range(900)]
    want = {}
    for key in (0, 1):
        group, last = [], None
        for i, _, place in [*sorted((r for r in rows if r[1] == key), key=lambda r: r[2]), (None, key, 10**9)]:
            if last is not None and place - last > 3:
                want |= {x: min(group) for x in group if len(group) > 1}
                group = []
            group.append(i)
            last = place
    df = spark.createDataFrame(rows, "id long, key int, place long")
    for most in (20, 10_000):
        with passing_tables(spark):
            got = {r["id"]: r["component"] for r in connected(df, ["key"], "id", F.lit(1), most, compare).collect()}
        assert got == want
