"""Scoring uploaded files, each on its own, in one distributed job.

Every profile, quantile, window, market total, forest and min-max scaling is
keyed by ``file_id`` (the scope), so thousands of files are scored together
while no file's statistics ever see another file's rows.  Inside a file the
line number plays the part of the row ordinal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.operators.reports import GREEN, RED, YELLOW
from tenderscope.operators.risk import rounded_scores, score_contracts
from tenderscope.sources.uploads import data_lines, parse_upload_files, upload_headers

SCOPE = ("file_id",)


def valid_upload_rows(lines: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed and validated data lines of accepted files, with ``row_id`` = line number."""
    parsed = parse_upload_files(lines).withColumn("row_id", F.col("line_no").cast("bigint"))
    return valid_contracts(coerce_types(parsed, ["file_id"], cfg), cfg)


def score_uploaded_files(lines: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid line of every accepted file, scored as if its file were the whole input."""
    valid = valid_upload_rows(lines, cfg)
    scored = rounded_scores(score_contracts(valid, SCOPE, cfg), SCOPE, cfg)
    return scored.select(
        "file_id",
        F.col("row_id").cast("int").alias("line_no"),
        *[c for c in scored.columns if c not in ("file_id", "row_id")],
    )


def upload_file_summaries(lines: DataFrame, scored: DataFrame) -> DataFrame:
    """One row per file: accepted, missing columns, data lines, valid contracts and level counts."""
    headers = upload_headers(lines).select("file_id", "accepted", "missing_columns")
    counts = data_lines(lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"))
    per_file = scored.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid_contracts"),
        F.count_if(F.col("risk_level") == GREEN).alias("green"),
        F.count_if(F.col("risk_level") == YELLOW).alias("yellow"),
        F.count_if(F.col("risk_level") == RED).alias("red"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    files = lines.select("file_id").distinct()
    out = files.join(headers, "file_id", "left").join(counts, "file_id", "left").join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        F.coalesce(F.col("missing_columns"), F.lit("")).alias("missing_columns"),
        F.coalesce(F.col("data_lines"), zero).alias("data_lines"),
        F.coalesce(F.col("valid_contracts"), zero).alias("valid_contracts"),
        F.coalesce(F.col("green"), zero).alias("green"),
        F.coalesce(F.col("yellow"), zero).alias("yellow"),
        F.coalesce(F.col("red"), zero).alias("red"),
        "avg_risk_score",
    )
