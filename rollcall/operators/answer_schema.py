"""Which members the registry's JSON answers have, of which types, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.registry_json import as_object, enable_json, sole_document
from rollcall.sources.sinks import write_table

#: Levels of nesting that one pass over the answers reads; only deeper ones take another pass.
_LEVELS = 6
_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _inside(node: Column) -> Column:
    """The members of an object or elements of an array, with their paths; nothing for other values."""
    members = F.transform(F.map_entries(as_object(node["value"])), lambda m: _node(F.concat(node["path"], F.lit("."), m["key"]), m["value"]))
    elements = F.transform(F.try_variant_get(node["value"], "$", "array<variant>"), lambda e: _node(F.concat(node["path"], F.lit("[]")), e))
    return F.coalesce(members, elements, F.array().cast("array<struct<path:string,value:variant>>"))


def _typed(node: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(node["value"]), "^[A-Z]+", 0)
    known = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    return F.struct(node["path"].alias("path"), F.coalesce(F.try_element_at(known, kind), F.lit("number")).alias("type"))


def _read_levels(answers: DataFrame) -> DataFrame:
    """Move the types of ``nodes`` and of the levels below them to ``found``; what lies deeper stays in ``nodes``."""
    for _ in range(_LEVELS):
        found = F.array_union("found", F.transform("nodes", _typed))
        answers = answers.select("capture_id", "captured_at", "nodes", found.alias("found"))
        answers = answers.select("capture_id", "captured_at", "found", F.flatten(F.transform("nodes", _inside)).alias("nodes"))
    return answers


def response_schema_changes(api_captures: DataFrame, path: str) -> DataFrame:
    """path, type, n_captures, first_seen and last_seen of every kind of value in the captured bodies.

    ``$`` is the whole body, ``.name`` a member and ``[]`` any element of an
    array. Bodies that are not JSON and null ones are types of ``$`` of their
    own. A member that vanished has an old last_seen, a new one a recent
    first_seen. Answers are reduced to their distinct shapes before these are
    taken apart. Each pass is written below ``path``.
    """
    spark = api_captures.sparkSession
    enable_json(spark)
    document = api_captures.select("capture_id", "captured_at", "body", sole_document(F.col("body")).alias("document"))
    unread = F.struct(F.lit("$").alias("path"), F.when(F.col("body").isNull(), "missing").otherwise("not JSON").alias("type"))
    parsed = F.col("document").isNotNull()
    rest = document.select(
        "capture_id", "captured_at", F.when(parsed, F.array().cast("array<struct<path:string,type:string>>")).otherwise(F.array(unread)).alias("found"),
        F.when(parsed, F.array(_node(F.lit("$"), F.col("document")))).otherwise(F.array().cast("array<struct<path:string,value:variant>>")).alias("nodes"),
    )
    passes = []
    while not passes or not rest.isEmpty():
        passes.append(f"{path}/pass-{len(passes)}")
        write_table(_read_levels(rest), passes[-1])
        rest = spark.read.parquet(passes[-1]).filter(F.size("nodes") > 0)
    read = spark.read.parquet(*passes).filter(F.size("nodes") == 0).drop("nodes").dropDuplicates(["capture_id"])
    seen = lambda n, first, last: (n.alias("n_captures"), F.min(first).alias("first_seen"), F.max(last).alias("last_seen"))
    shapes = read.groupBy(F.array_sort("found").alias("found")).agg(*seen(F.count("*"), "captured_at", "captured_at"))
    return shapes.select("n_captures", "first_seen", "last_seen", F.inline("found")).groupBy("path", "type").agg(*seen(F.sum("n_captures"), "first_seen", "last_seen"))
