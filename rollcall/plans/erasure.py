"""Erasing what is stored about drivers who have left the roster.

Inputs are only read. What stays is written anew beside a list of what could
not be read, and takes the place of the old data once everything is written;
a run that stops before that has changed nothing. IDs are neither listed in
the result nor written outside the rows that stay.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.csv_text import csv_fields, field
from rollcall.sources.exports import file_headers
from rollcall.sources.sinks import write_table


@lru_cache(maxsize=1)
def _digits() -> tuple[str, str]:
    """Every decimal digit of any script, and the ASCII digits they stand for."""
    found = [c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd"]
    return "".join(found), "".join(str(unicodedata.decimal(c)) for c in found)


def person(nric: Column) -> Column:
    """The ID as one and the same text however it was typed: no white space, capital letters, ASCII digits; null if nothing is left."""
    written, plain = _digits()
    packed = F.regexp_replace(nric, r"\p{IsWhite_Space}+", "")
    return F.nullif(F.translate(packed, string.ascii_lowercase + written, string.ascii_uppercase + plain), F.lit(""))


def with_person(lines: DataFrame) -> DataFrame:
    """Exported lines with the ``person`` that each data line is about, and the ``reason`` why a line can't be told.

    Only CSV files are read, each by its own header.
    """
    is_csv = F.col("file").endswith(".csv")
    heads = file_headers(lines.filter(is_csv)).select("file", "header", "n_header", "readable")
    split = lines.join(heads, "file", "left").withColumn("_fields", F.when(is_csv, csv_fields(F.col("line"))))
    reason = F.when(is_csv & ~F.coalesce("readable", F.lit(False)), "no header").when(F.size("_fields") != F.col("n_header"), "field count differs from header")
    told = split.withColumn("reason", reason)
    about = F.when(F.col("reason").isNull() & (F.col("line_no") > 1), person(field(F.col("_fields"), F.col("header"), "nric")))
    return told.select(*lines.columns, about.alias("person"), "reason")


def erase_departed_drivers(drivers: DataFrame, api_captures: DataFrame, page_captures: DataFrame, export_lines: DataFrame, path: str) -> DataFrame:
    """Write the captures and exported lines of people who are still on the roster, and return what was left out.

    Below ``path``: ``api_captures``, ``page_captures`` and ``export_lines``
    without the erased rows, and ``review``, the unreadable files (line_no
    null) and lines that were kept and need a look. Returns source (the
    table, or the exported file) and id (capture_id, or the line's number).
    Rows without an ID stay. An empty roster is taken for a mistake and
    erases nothing.
    """
    listed = drivers.select(person(F.col("nric")).alias("person")).dropna().distinct()
    nobody = drivers.isEmpty()
    lines = with_person(export_lines)
    unread = lines.filter("reason is not null").select("file", F.when(F.col("reason") != "no header", F.col("line_no")).alias("line_no"), "reason")
    write_table(unread.distinct(), f"{path}/review")

    sources = {
        "api_captures": (api_captures.withColumn("person", person(F.col("nric"))), F.lit("api_captures"), "capture_id"),
        "page_captures": (page_captures.withColumn("person", person(F.col("nric"))), F.lit("page_captures"), "capture_id"),
        "export_lines": (lines.drop("reason"), F.col("file"), "line_no"),
    }
    erased = None
    for name, (rows, source, number) in sources.items():
        # only IDs are compared with the roster, so bodies, pages and lines move no more than the few departed ones need
        departed = rows.select("person").dropna().distinct().join(listed, "person", "left_anti")
        departed = departed.limit(0) if nobody else departed
        write_table(rows.join(departed, "person", "left_anti").drop("person"), f"{path}/{name}")
        gone = rows.join(departed, "person", "left_semi").select(source.alias("source"), F.col(number).cast("long").alias("id")).distinct()
        erased = gone if erased is None else erased.unionAll(gone)
    return erased
