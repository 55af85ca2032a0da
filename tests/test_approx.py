"""Approximate figures stay within their stated error of the exact ones."""

from pyspark.sql import functions as F

from rollcall import jobs
from rollcall.operators.profiling import approx_distinct_captured_keys, utc_date


def test_approx_distinct_ids_by_remark(spark, sf001):
    approx = {r["remarks"]: (r["approx_ids"], r["n_rows"]) for r in jobs.approx_distinct_ids_by_remark(spark, sf001).collect()}
    v = jobs.verify_json(spark, sf001)
    exact = {r["remarks"]: (r["ids"], r["n"]) for r in v.groupBy("remarks").agg(F.countDistinct("nric").alias("ids"), F.count(F.lit(1)).alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, (ids, n) in exact.items():
        assert approx[k][1] == n
        assert abs(approx[k][0] - ids) <= 0.05 * ids


def test_approx_distinct_captured_keys(spark, sf001):
    caps = jobs.load_table(spark, sf001, "api_captures")
    exact = {
        r["day"]: (r["n"], r["keys"])
        for r in caps.groupBy(utc_date(F.col("captured_at")).alias("day"))
        .agg(F.countDistinct("capture_id").alias("n"), F.countDistinct("nric", "birth").alias("keys"))
        .collect()
    }
    got = {r["day"]: (r["n_captures"], r["approx_keys"]) for r in jobs.approx_distinct_captured_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, (n, keys) in exact.items():
        assert got[d][0] == n
        assert abs(got[d][1] - keys) <= 0.05 * keys


def test_captured_keys_are_sketched_per_day_not_per_capture(spark):
    # made-up captures: a copy, one key asked twice, one capture without a time
    rows = [(1, "A", "x", 0), (1, "A", "x", 0), (2, "A", "x", 5), (3, "B", "x", 86_400), (4, "B", "y", 86_401), (5, "C", "x", None)]
    captures = spark.createDataFrame(rows, "capture_id long, nric string, birth string, s long").withColumn("captured_at", F.timestamp_seconds("s"))
    daily = approx_distinct_captured_keys(captures)
    assert {(str(r["day"]), r["n_captures"], r["approx_keys"]) for r in daily.collect()} == {("1970-01-01", 2, 1.0), ("1970-01-02", 2, 2.0), ("None", 1, 1.0)}
    plan = daily._jdf.queryExecution().executedPlan().toString().splitlines()
    sketches = [line for line in plan if "approx_count_distinct" in line and "keys=[" in line]
    assert sketches
    for line in sketches:
        assert "capture_id" not in line.split("keys=[")[1].split("]")[0]


def test_approx_capture_delay_quantiles(spark, sf001):
    caps = jobs.load_table(spark, sf001, "api_captures").dropDuplicates(["capture_id"])
    delays = caps.select(
        utc_date(F.col("received_at")).alias("day"),
        ((F.unix_micros("received_at") - F.unix_micros("captured_at")) / 1e6).alias("d"),
    ).collect()
    by_day = {}
    for r in delays:
        by_day.setdefault(r["day"], []).append(r["d"])
    got = {r["day"]: r for r in jobs.approx_capture_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (day, col)
            # ranks are whole numbers, so on small days the nearest rank can sit up to 1 from q*n
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
