"""Splitting one CSV text line into fields.

Double-quote quoting with doubled quotes inside; a final carriage return is
dropped; an empty field (quoted or not) is null. The split is one JVM
regular expression per line, so lines of a file can be read in parallel
and bound to their own file's header afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run (with "" escapes) or an unquoted run without commas.
# The line gets a leading comma so every field is preceded by one and no
# match is empty (an empty match would make the scan skip a character). The
# quoted run never backtracks, so its length is not limited by the regex stack.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'


def strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def csv_fields(line: Column) -> Column:
    """array<string> of the line's fields, quotes removed, empty as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), strip_cr(line)), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(raw, unquote)


def field(fields: Column, header: Column, name: str) -> Column:
    """Field under header ``name``; null when the header or the field is absent."""
    return F.get(fields, F.array_position(header, name).cast("int") - 1)


def to_long(text: Column) -> Column:
    """Integer from CSV text; '3001.0' reads as 3001, non-numbers as null."""
    return text.try_cast("decimal(38,6)").try_cast("bigint")
