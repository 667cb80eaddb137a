"""Typing and validation of raw contract rows.

The raw table holds every cell as text.  ``coerce_types`` types the seven
contract columns without failing on bad cells, ``valid_contracts`` keeps the
rows that can be scored and ``rejected_rows`` quarantines the others with the
first reason they fail.  Every step is a narrow projection or filter, so the
whole ingest runs in one scan stage and reaches the Parquet reader as a column
projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, MISSING_TEXT, REQUIRED_COLUMNS, RiskConfig
from tenderscope.functions.parsing import parse_date, parse_number, parse_whole

TYPED_COLUMNS = ("row_id",) + REQUIRED_COLUMNS

# Rejection reasons, in the order they are tested.
REASONS = ("no_date", "no_provider", "bad_amount")


def check_required(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming every required column that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def coerce_types(raw: DataFrame, keep: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Type the seven contract columns; ``row_id`` and the ``keep`` columns pass through.

    Numbers must be finite; provider and method IDs must be whole numbers;
    amounts that are not numbers become 0; dates are ``YYYY-MM-DD``,
    ``YYYY-MM-DD HH:MM:SS`` or day-first ``DD.MM.YYYY`` and otherwise null.
    Missing lot and buyer texts become ``nan``, so missing buyers pool
    together; without pooling a missing buyer stays null.
    """
    check_required(raw)
    customer = F.col("customer_bin").cast("string")
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.coalesce(F.col("lot_id").cast("string"), F.lit(MISSING_TEXT)).alias("lot_id"),
        parse_whole(F.col("provider_bin").cast("string")).alias("provider_bin"),
        (F.coalesce(customer, F.lit(MISSING_TEXT)) if cfg.pool_missing_customers else customer).alias("customer_bin"),
        F.coalesce(parse_number(F.col("contract_sum").cast("string")), F.lit(0.0)).alias("contract_sum"),
        F.coalesce(parse_number(F.col("paid_sum").cast("string")), F.lit(0.0)).alias("paid_sum"),
        parse_date(F.col("accept_date").cast("string")).alias("accept_date"),
        parse_whole(F.col("order_method_id").cast("string")).alias("order_method_id"),
        *keep,
    )


def _is_valid() -> F.Column:
    return (
        F.col("accept_date").isNotNull()
        & F.col("provider_bin").isNotNull()
        & (F.col("contract_sum") > 0)
    )


def valid_contracts(typed: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with a date, a supplier and a positive amount, and a buyer if the settings ask for one.  No deduplication."""
    valid = typed.filter(_is_valid())
    return valid if cfg.pool_missing_customers else valid.filter(F.col("customer_bin").isNotNull())


def rejection_reason(accept_date: F.Column, provider_bin: F.Column, contract_sum: F.Column) -> F.Column:
    """The first failing validation test of a typed row, null for a valid row."""
    return (
        F.when(accept_date.isNull(), F.lit("no_date"))
        .when(provider_bin.isNull(), F.lit("no_provider"))
        .when(~(F.coalesce(contract_sum, F.lit(0.0)) > 0), F.lit("bad_amount"))
    )


def _raw_reason() -> F.Column:
    return rejection_reason(
        parse_date(F.col("accept_date").cast("string")),
        parse_whole(F.col("provider_bin").cast("string")),
        parse_number(F.col("contract_sum").cast("string")),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that validation drops: ``row_id``, ``reason`` and every raw column as text.

    One scan and no join: the reason is computed beside the raw text it was
    derived from, so the quarantine table shows exactly what was received.
    """
    check_required(raw)
    return raw.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        _raw_reason().alias("reason"),
        *[F.col(c).cast("string").alias(c) for c in raw.columns if c != "row_id"],
    ).filter(F.col("reason").isNotNull())


def rejected_reasons(raw: DataFrame) -> DataFrame:
    """``row_id`` and ``reason`` of every rejected row."""
    return rejected_rows(raw).select("row_id", "reason")
