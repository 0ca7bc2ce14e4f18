"""Delimited text payloads (fetched CSV name lists).

Line rules: the body splits at LF; one CR just before an LF, or ending the
body, is removed (so CRLF files load cleanly). Line 0 is the header. Empty
lines are skipped, whitespace-only lines are not. Fields split at every comma
with no quote handling, so a quoted comma makes an extra field, and an empty
field is the empty string, never NULL.

Validation runs inside each row with higher-order array functions, so
rejecting a file does not need its lines exploded and regrouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def body_lines(body: Column) -> Column:
    """Array of the body's lines with a trailing CR removed from each."""
    return F.transform(F.split(body, "\n", -1),
                       lambda line: F.regexp_replace(line, "\r\\z", ""))


def field_count(line: Column) -> Column:
    return F.size(F.split(line, ",", -1))


def is_data_line(line: Column, index: Column) -> Column:
    return (index > 0) & (line != "")


def bad_line_numbers(body: Column, arity: int = 2) -> Column:
    """0-based numbers of data lines whose field count is not ``arity``."""
    numbered = F.transform(body_lines(body), lambda line, i: F.struct(
        i.alias("i"), (is_data_line(line, i) & (field_count(line) != arity)).alias("bad")))
    return F.transform(F.filter(numbered, lambda x: x["bad"]), lambda x: x["i"])


def data_lines(files: DataFrame, keep: tuple[str, ...], arity: int = 2) -> DataFrame:
    """One row per data line: ``keep`` columns, line_no, n_fields and the
    first two fields (NULL unless the line has exactly ``arity`` fields)."""
    exploded = files.select(*keep, F.posexplode(body_lines(F.col("body")))
                            .alias("line_no", "line"))
    lines = exploded.where(is_data_line(F.col("line"), F.col("line_no")))
    parts = F.split(F.col("line"), ",", -1)
    ok = F.size(parts) == arity
    return lines.select(
        *keep, F.col("line_no").cast("int").alias("line_no"),
        F.size(parts).alias("n_fields"),
        F.when(ok, F.get(parts, 0)).alias("name"),
        F.when(ok, F.get(parts, 1)).alias("gender"))
