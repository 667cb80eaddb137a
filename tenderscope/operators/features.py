"""The per-contract feature table: calendar, price, profiles, ratios and pair series.

``feature_table`` joins profiles to the valid rows, but only those that the
columns asked for are computed from.  Profiles are many-to-one, so the row count
never changes.  Statistics of suppliers and buyers are joined to their pairs
first, so that the rows are shuffled once, by pair, and a large buyer is no
larger in a join than the number of its suppliers.  The small ones (methods,
scope statistics) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import attach, materialize
from tenderscope.operators import profiles
from tenderscope.operators.splitting import PAIR, SERIES_COLUMNS, attach_pairs, pair_profile

VALID_COLUMNS = (
    "row_id",
    "lot_id",
    "provider_bin",
    "customer_bin",
    "contract_sum",
    "paid_sum",
    "accept_date",
    "order_method_id",
)
PROVIDER_COLUMNS = (
    "provider_contracts",
    "provider_total_value",
    "provider_avg_value",
    "provider_std_value",
    "provider_median_value",
    "provider_unique_customers",
    "provider_common_method",
)
CUSTOMER_COLUMNS = (
    "customer_contracts",
    "customer_total_value",
    "customer_avg_value",
    "customer_median_value",
    "customer_unique_providers",
    "customer_unique_methods",
)
PAIR_COLUMNS = (
    "cp_contracts",
    "cp_total_value",
    "cp_avg_value",
    "cp_first_date",
    "cp_last_date",
    "cp_duration_days",
)
METHOD_COLUMNS = (
    "method_contracts",
    "method_unique_providers",
    "method_avg_value",
    "method_std_value",
    "method_competition_ratio",
)
ATTACHED_COLUMNS = VALID_COLUMNS + PROVIDER_COLUMNS + CUSTOMER_COLUMNS + PAIR_COLUMNS + METHOD_COLUMNS
CALENDAR_COLUMNS = ("year", "month", "quarter", "day_of_week")
PRICE_COLUMNS = ("payment_ratio", "log_sum")
RATIO_COLUMNS = ("provider_concentration", "value_concentration", "provider_dependency", "customer_loyalty")
FEATURE_COLUMNS = (
    ATTACHED_COLUMNS + CALENDAR_COLUMNS + PRICE_COLUMNS + ("price_category",) + RATIO_COLUMNS + ("provider_market_share",)
)
METHOD_PRICE_COLUMNS = tuple(f"method_price_{c}" for c in ("mean", "std", "median", "q1", "q3", "iqr"))

# What each derived feature is computed from, besides the columns of the contract itself.
DERIVED_FROM = {
    "price_category": ("decile_edges",),
    "provider_concentration": ("cp_contracts", "customer_contracts"),
    "value_concentration": ("cp_total_value", "customer_total_value"),
    "provider_dependency": ("cp_contracts", "provider_contracts"),
    "customer_loyalty": ("cp_contracts", "provider_contracts"),
    "provider_market_share": ("provider_total_value", "market_value"),
    "provider_win_rate": ("provider_contracts", "method_contracts"),
}


def derived_columns() -> dict[str, Column]:
    """Every feature that follows from the columns of one row of the joined table."""
    x = F.col("contract_sum")
    d = F.col("accept_date")
    dependency = F.col("cp_contracts") / F.col("provider_contracts")
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.weekday(d),
        "payment_ratio": F.col("paid_sum") / (x + F.lit(1e-6)),
        "log_sum": F.log1p(x),
        "price_category": price_category(x, F.col("decile_edges")),
        "provider_concentration": F.col("cp_contracts") / F.col("customer_contracts"),
        "value_concentration": F.col("cp_total_value") / F.col("customer_total_value"),
        "provider_dependency": dependency,
        "customer_loyalty": dependency,
        "provider_market_share": F.col("provider_total_value") / F.col("market_value"),
        "provider_win_rate": F.col("provider_contracts") / F.col("method_contracts"),
    }


def price_category(amount: Column, edges: Column) -> Column:
    """0-based decile bin among the distinct edges: right-closed, the first bin holds the minimum."""
    below = F.size(F.filter(edges, lambda e: e < amount)) - 1
    return F.when(F.size(edges) > 1, F.greatest(below, F.lit(0))).cast("int")


def method_prices(valid: DataFrame, scope: Sequence[str], quartiles: DataFrame) -> DataFrame:
    """``method_price_stats`` under the column names of the feature table."""
    stats = profiles.method_price_stats(valid, scope, quartiles)
    return stats.withColumnsRenamed({c.removeprefix("method_price_"): c for c in METHOD_PRICE_COLUMNS})


def feature_table(
    valid: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every valid row with at least the features named in ``columns``.

    Only the statistics behind those features are computed.  If there are any,
    the valid rows feed several aggregates, so their lineage is cut once here
    instead of typing the raw table again for each.
    """
    scope = list(scope)
    derived = {c: expression for c, expression in derived_columns().items() if c in columns}
    inputs = set(columns).union(*[DERIVED_FROM.get(c, ()) for c in derived]) - set(derived) - set(VALID_COLUMNS)

    def needs(*names: str) -> bool:
        return not inputs.isdisjoint(names)

    if inputs:
        valid = materialize(valid)
    kinds = {
        "provider": needs("provider_median_value"),
        "customer": needs("customer_median_value"),
        "method": needs(*METHOD_PRICE_COLUMNS),
        "all": needs("decile_edges", "p99"),
    }
    kinds = [kind for kind, needed in kinds.items() if needed]
    quantiles = profiles.amount_quantiles(valid, kinds, scope, cfg) if kinds else {}

    by_key = {
        "provider_bin": [profiles.provider_stats(valid, scope)] if needs(*PROVIDER_COLUMNS) else [],
        "customer_bin": [profiles.customer_stats(valid, scope)] if needs(*CUSTOMER_COLUMNS) else [],
        "order_method_id": [profiles.method_profile(valid, scope)] if needs(*METHOD_COLUMNS) else [],
    }
    if "provider" in kinds:
        by_key["provider_bin"].append(quantiles["provider"])
    if "customer" in kinds:
        by_key["customer_bin"].append(quantiles["customer"])
    if "method" in kinds:
        by_key["order_method_id"].append(method_prices(valid, scope, quantiles["method"]))

    def with_stats(df: DataFrame, key: str) -> DataFrame:
        stats = by_key.pop(key)
        return df.join(reduce(lambda a, b: a.join(b, [*scope, key]), stats), [*scope, key], "left") if stats else df

    df = valid
    series = needs(*SERIES_COLUMNS)
    if series or needs(*PAIR_COLUMNS) or (by_key["provider_bin"] and by_key["customer_bin"]):
        pairs = with_stats(with_stats(pair_profile(valid, scope), "provider_bin"), "customer_bin")
        held = [c for c in pairs.columns if c in inputs and c != "cp_contracts"]
        df = attach_pairs(df, materialize(pairs.select(*scope, *PAIR, "cp_contracts", *held)), series, scope, cfg)
    if by_key["order_method_id"]:
        # Written, so that the join knows how few methods there are and leaves the rows where they lie.
        by_key["order_method_id"] = [materialize(reduce(lambda a, b: a.join(b, [*scope, "order_method_id"]), by_key["order_method_id"]))]
    for key in list(by_key):
        df = with_stats(df, key)
    if needs("market_value"):
        df = attach(df, profiles.market_value(valid, scope), scope)
    if "all" in kinds:
        df = attach(df, quantiles["all"], scope)
    return df.withColumns(derived) if derived else df
