"""Reading a captured JSON registry body into flags and a licence list.

The body is parsed once into a VARIANT and inspected by JSON type, so an
absent member, a JSON null and a value of the wrong type stay distinct:

- unreadable: body null or not JSON, not an object, ``status`` present but
  not an object, or ``vlInfos`` present but neither null, an array nor ``{}``;
- no_record: ``status.statusCode`` is the number 0 or ``false`` (not ``"0"``);
- no_licences: ``vlInfos`` absent, null, ``[]`` or ``{}``;
- licences: ``vlInfos`` elements in order; an object gives its string-valued
  ``type``/``status``/``expiryDate`` (other JSON types give null), any other
  element gives a null entry. Null unless ``vlInfos`` is a non-empty array.

Repeated member names resolve to the last one, which needs the session
setting ``spark.sql.variant.allowDuplicateKeys=true`` (see ``enable_json``).

``with_parsed_body`` applies the stages as separate projections so that each
intermediate value (the parsed document, its members) is computed once per
row rather than inlined into every expression that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LICENCE_TYPE = "array<struct<type:string,status:string,expiryDate:string>>"
PARSED_COLUMNS = ("unreadable", "no_record", "no_licences", "licences")
_OBJ = "map<string,variant>"
_END = "end of the registry's answer"


def enable_json(spark: SparkSession) -> None:
    """Let repeated JSON member names parse, the last one winning."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def as_object(value: Column) -> Column:
    """The members of a JSON object; null for any other JSON value."""
    return F.try_variant_get(value, "$", _OBJ)


def sole_document(body: Column) -> Column:
    """The JSON value that ``body`` consists of; null if anything but white space follows it.

    The parser stops after the first value, so the body is read as the first
    element of a list that ends with a mark of its own: only a sole value is
    followed by that mark and nothing else.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))), "$", "array<variant>")
    return F.when((F.size(listed) == 2) & ~body.contains(_END), F.get(listed, 0))


def string_member(obj: Column, name: str) -> Column:
    """Member ``name`` of an object when it is a JSON string, else null."""
    value = obj[name]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def licence_list(elements: Column) -> Column:
    """array<variant> of licence elements -> array of (type, status, expiryDate) structs."""
    objects = F.transform(elements, as_object)
    return F.transform(
        objects,
        lambda o: F.when(
            o.isNotNull(),
            F.struct(
                string_member(o, "type").alias("type"),
                string_member(o, "status").alias("status"),
                string_member(o, "expiryDate").alias("expiryDate"),
            ),
        ),
    )


def with_parsed_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Adds unreadable, no_record, no_licences and licences from the JSON text in ``body``."""
    enable_json(df.sparkSession)
    cols = df.columns
    s1 = df.withColumn("_doc", as_object(sole_document(F.col(body))))
    s2 = s1.select(*cols, "_doc", F.col("_doc")["status"].alias("_status"), F.col("_doc")["vlInfos"].alias("_vl"))
    s3 = s2.select(
        *cols,
        "_doc",
        "_status",
        "_vl",
        as_object(F.col("_status")).alias("_status_obj"),
        F.try_variant_get(F.col("_vl"), "$", "array<variant>").alias("_vl_array"),
    )
    s4 = s3.select(
        *cols,
        "_doc",
        "_status",
        "_status_obj",
        "_vl",
        "_vl_array",
        F.is_variant_null(F.col("_vl")).alias("_vl_null"),
        F.when(F.col("_vl_array").isNull(), as_object(F.col("_vl"))).alias("_vl_object"),
        F.col("_status_obj")["statusCode"].alias("_code"),
    )
    vl, vl_array, vl_object = F.col("_vl"), F.col("_vl_array"), F.col("_vl_object")
    unreadable = (
        F.col("_doc").isNull()
        | (F.col("_status").isNotNull() & F.col("_status_obj").isNull())
        | (vl.isNotNull() & ~F.col("_vl_null") & vl_array.isNull() & F.coalesce(F.size(vl_object) != 0, F.lit(True)))
    )
    code = F.col("_code")
    no_record = F.coalesce(
        (F.schema_of_variant(code) != "STRING") & (F.try_variant_get(code, "$", "double") == 0), F.lit(False)
    )
    no_licences = F.coalesce(
        vl.isNull() | F.col("_vl_null") | (F.size(vl_array) == 0) | (F.size(vl_object) == 0), F.lit(False)
    )
    s5 = s4.select(*cols, unreadable.alias("unreadable"), no_record.alias("_no_record"), no_licences.alias("_no_licences"), "_vl_array")
    readable = ~F.col("unreadable")
    return s5.select(
        *cols,
        "unreadable",
        (readable & F.col("_no_record")).alias("no_record"),
        (readable & F.col("_no_licences")).alias("no_licences"),
        F.when(readable & (F.size("_vl_array") > 0), licence_list(F.col("_vl_array"))).cast(LICENCE_TYPE).alias("licences"),
    )
