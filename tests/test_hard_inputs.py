"""Inputs that once lost rows or columns: late captures, smaller reruns, missing keys, trailing text, long fields, nested elements."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollcall.functions.csv_text import csv_fields
from rollcall.functions.registry_json import with_parsed_body
from rollcall.operators.registry import unreadable_captures
from rollcall.plans.reports import publish
from rollcall.sources.exports import collate
from rollcall.sources.tables import read_table
from rollcall.streaming.jobs import quarantine_table, unreadable_captures_stream


@pytest.mark.parametrize("body, unreadable", [
    ('{"status":{"statusCode":0}}<html>', True), ("{}{}", True), ("{}],[{}", True), ('{},"c":{}', True), (' {"status":{"statusCode":0}} \n', False),
])
def test_text_after_the_object(spark, body, unreadable):
    assert with_parsed_body(spark.createDataFrame([(body,)], "body string")).first()["unreadable"] is unreadable


def test_long_quoted_field(spark):
    line = 'a,"' + 'x""y,' * 20_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert [fields[0], fields[2], len(fields[1])] == ["a", "b", 80_000]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {t: read_table(spark, os.path.join(data_dir, "sf0.001"), t) for t in ("drivers", "api_captures", "cipher_keys", "export_lines")}


def test_repaired_file_leaves_quarantine(spark, tables, scratch):
    lines = tables["export_lines"].filter("file like '%2026-10-05%'")
    assert publish(collate(lines), scratch).count() and not spark.read.parquet(f"{scratch}/quarantine").isEmpty()
    bad = [r["file"] for r in spark.read.parquet(f"{scratch}/quarantine").select("file").distinct().collect()]
    publish(collate(lines.filter(~F.col("file").isin(bad))), scratch)
    assert spark.read.schema("file string, run_date date").parquet(f"{scratch}/quarantine").isEmpty()


def test_captures_landing_newest_first(spark, tables, scratch):
    captures = tables["api_captures"]
    middle = captures.agg(F.median(F.unix_micros("received_at"))).first()[0]
    for part in (F.unix_micros("received_at") > middle, F.unix_micros("received_at") <= middle):
        captures.filter(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        unreadable_captures_stream(spark.readStream.schema(captures.schema).parquet(f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/checkpoint", buckets=2)
    ids = lambda df: sorted(r["capture_id"] for r in df.select("capture_id").collect())
    assert ids(quarantine_table(f"{scratch}/store", 2).read(spark)) == ids(unreadable_captures(captures))
