"""Readers for the contract tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTRACT_ROWS = "contract_rows"
UPLOAD_LINES = "upload_lines"
WEIGHT_PRESETS = "weight_presets"
BUYER_REGISTRY = "buyer_registry"
SUPPLIER_REGISTRY = "supplier_registry"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_contract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw contract lines: every cell as exported text, plus ``row_id`` and ``loaded_at``."""
    return read_table(spark, base_dir, CONTRACT_ROWS)


def read_upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of uploaded CSV files: ``file_id``, ``line_no``, ``line``."""
    return read_table(spark, base_dir, UPLOAD_LINES)


def read_weight_presets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blend weights saved from the dashboard sliders."""
    return read_table(spark, base_dir, WEIGHT_PRESETS)
