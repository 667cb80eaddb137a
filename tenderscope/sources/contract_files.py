"""Contract records from CSV files, as a buyer's export delivers them.

A field in double quotes may hold commas, quotes and line breaks.  A record can
therefore span lines, which leaves a file to one task; an export of many files
is read by as many tasks.  The files need not agree on the order of their
columns, nor on which others they have beside the contract columns.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import REQUIRED_COLUMNS

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "inferSchema": "false", "encoding": "UTF-8"}


def header_groups(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their first line."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    groups: dict[tuple[str, ...], list[str]] = {}
    # A short row for each file, as for any list of files.
    for row in first.collect():
        names = next(csv.reader([row.header.removeprefix("﻿").rstrip("\r")]), [])
        groups.setdefault(tuple(names), []).append(row.file_path)
    return groups


def read_contract_files(spark: SparkSession, path: str) -> DataFrame:
    """The seven contract columns of all records under ``path`` as text, with a ``row_id`` in file order.

    Columns are found by name; of those that share one, the first counts.  An
    empty cell is null, every other cell is as written.  A file that lacks a
    required column stops the job with an error that names both.  Files
    without any line add nothing.  The ``row_id`` says in which order the
    records of a file stand; it is new in each run.
    """
    groups = header_groups(spark, path)
    parts = []
    for names, files in groups.items():
        missing = [c for c in REQUIRED_COLUMNS if c not in names]
        if missing:
            raise ValueError(f"missing required columns: {', '.join(missing)} in {files[0]}")
        # Places for names, so that repeated and empty ones do no harm.
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        cells = spark.read.options(**CSV_OPTIONS).schema(schema).csv(files)
        parts.append(cells.select(*[F.col(f"c{names.index(c)}").alias(c) for c in REQUIRED_COLUMNS]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ("row_id", *REQUIRED_COLUMNS))).withColumn("row_id", F.col("row_id").cast("bigint"))
    return reduce(DataFrame.unionByName, parts).select(F.monotonically_increasing_id().alias("row_id"), *REQUIRED_COLUMNS)
