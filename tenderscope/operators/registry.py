"""Names and regions of buyers and suppliers as they were on a contract's date, and reports by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.functions.parsing import parse_whole
from tenderscope.operators.reports import RED, risk_indicators_column

CASE_COLUMNS = (
    "row_id", "region", "lot_id", "customer_bin", "buyer_name", "provider_bin", "supplier_name", "contract_sum", "accept_date", "risk_score", "risk_indicators"
)


def periods(registry: DataFrame, key: Column) -> DataFrame:
    """The records of each organisation with the days on which they apply: ``key``, ``name``, ``region``, ``since``, ``until``.

    A record applies until the organisation's next one.  Of those with one
    first day the largest ``record_id`` counts.
    """
    keyed = registry.where(key.isNotNull() & F.col("valid_from").isNotNull())
    latest = F.max_by(F.struct("name", "region"), "record_id").alias("record")
    days = keyed.groupBy(key.alias("key"), F.col("valid_from").alias("since")).agg(latest)
    until = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    return days.select("key", "record.name", "record.region", "since", until.alias("until"))


def in_force(contracts: DataFrame, registry: DataFrame, key: Column, column: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_name`` and ``<prefix>_region`` from the record that applied on the contract's date, null without one."""
    records = periods(registry, key).select("key", "since", "until", F.col("name").alias(f"{prefix}_name"), F.col("region").alias(f"{prefix}_region"))
    day = F.col("accept_date").cast("date")
    applies = (F.col("key") == F.col(column)) & (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))
    return contracts.join(records, applies, "left").drop("key", "since", "until")


def with_organisations(results: DataFrame, buyers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Scored contracts with the names and regions of buyer and supplier on their date.

    A buyer's records carry its ID exactly as text; a supplier's are read as a
    whole number, as those of contracts are.
    """
    located = in_force(results, buyers, F.col("bin"), "customer_bin", "buyer")
    return in_force(located, suppliers, parse_whole(F.col("bin")), "provider_bin", "supplier")


def regional_risk_report(located: DataFrame) -> DataFrame:
    """Per region of the buyer: contracts, value, value that stays in the region, and the risk found.

    ``located`` comes from ``with_organisations``.  Buyers without a region form
    one row with a null region, and no value of theirs is local.
    """
    red = F.col("risk_level") == RED

    def value(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("contract_sum"))), F.lit(0.0))

    return located.groupBy(F.col("buyer_region").alias("region")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("contract_sum").alias("total_value"),
        value(F.col("buyer_region") == F.col("supplier_region")).alias("local_value"),
        F.count_if(red).alias("red_contracts"),
        value(red).alias("red_value"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def regional_cases(located: DataFrame) -> DataFrame:
    """Every RED contract with the region it belongs to, the names of both sides and its warning indicators."""
    red = located.where(F.col("risk_level") == RED)
    return red.withColumns({"region": F.col("buyer_region"), "risk_indicators": risk_indicators_column()}).select(*CASE_COLUMNS)
