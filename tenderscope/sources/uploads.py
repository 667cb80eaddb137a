"""Uploaded CSV files stored line by line: header matching and field splitting.

Each ``file_id`` is one file and line 1 is its header.  The parser is made of
built-in string functions, so every line is parsed where it lies; only the
one-row-per-file header table meets the lines in a many-to-one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import REQUIRED_COLUMNS

# A comma and the field after it: quoted stretches may hold commas; a quote without a partner is text.
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte-order mark at the start of line 1 and a trailing carriage return."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\\x{FEFF}", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The fields of one CSV line: quoted fields unquoted, doubled quotes undone, empty as null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value != "", value)

    return F.transform(raw, unquote)


def upload_headers(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per file: its header names, acceptance and missing required names."""
    names = F.array(*[F.lit(c) for c in required])
    # A saved index column has no name, which must not make the look-up of the other names unknown.
    header = lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.transform(split_fields(clean_line(F.col("line"), F.col("line_no"))), lambda name: F.coalesce(name, F.lit(""))).alias("header"),
    )
    missing = F.filter(names, lambda n: ~F.array_contains(F.col("header"), n))
    return header.select(
        "file_id",
        "header",
        (F.size(missing) == 0).alias("accepted"),
        F.concat_ws(", ", missing).alias("missing_columns"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, cleaned."""
    cleaned = lines.select("file_id", "line_no", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    return cleaned.filter((F.col("line_no") > 1) & (F.col("text") != ""))


def parse_upload_files(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The seven contract fields of every data line of every accepted file, as text.

    Columns: file_id, line_no and the required columns, taken by header
    position.  Files whose header lacks a required column give no rows; see
    ``rejected_upload_files``.
    """
    headers = upload_headers(lines, required).filter("accepted")
    body = data_lines(lines).join(headers, "file_id")
    fields = split_fields(F.col("text"))
    return body.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[F.try_element_at(fields, F.array_position(F.col("header"), c).cast("int")).alias(c) for c in required],
    )


def rejected_upload_files(lines: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Files refused for a missing required column, with the missing names."""
    return upload_headers(lines, required).filter(~F.col("accepted")).select("file_id", "missing_columns")
