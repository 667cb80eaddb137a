"""Builders for small raw contract tables written by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "row_id bigint, lot_id string, provider_bin string, customer_bin string, contract_sum string, "
    "paid_sum string, accept_date string, order_method_id string"
)


def raw_table(spark: SparkSession, rows) -> DataFrame:
    """Rows of (lot, provider, customer, amount, paid, date, method) text; row_id is the position."""
    data = [(i + 1, *[None if v is None else str(v) for v in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMA)


def pair_rows(amounts, dates, customer="C1", provider="100", method="1"):
    return [(f"L{i}", provider, customer, a, a, d, method) for i, (a, d) in enumerate(zip(amounts, dates))]


def daily(n, start=1):
    return [f"2023-01-{d:02d}" for d in range(start, start + n)]
