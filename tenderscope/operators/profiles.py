"""Entity profiles over the valid contracts: suppliers, buyers, methods, market.

Every profile is a grouped aggregate whose partial (map-side) aggregation
absorbs hot keys, such as the one buyer holding a tenth of all lines.  Medians
and quartiles use the exact distributed quantiles of
``tenderscope.functions.quantiles``.  ``scope`` names extra grouping columns,
for example the uploaded file, so that each scope is profiled on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import attach, materialize
from tenderscope.functions.quantiles import exact_quantiles, quantile_column

X = "contract_sum"


def provider_stats(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per supplier: contracts, value sum, mean, sample std, distinct buyers, commonest method."""
    return valid.groupBy(*scope, "provider_bin").agg(
        F.count(F.lit(1)).alias("provider_contracts"),
        F.sum(X).alias("provider_total_value"),
        F.avg(X).alias("provider_avg_value"),
        F.stddev_samp(X).alias("provider_std_value"),
        F.count_distinct("customer_bin").alias("provider_unique_customers"),
        F.mode("order_method_id", deterministic=True).cast("bigint").alias("provider_common_method"),
    )


def provider_profile(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``provider_stats`` with the exact median amount of each supplier."""
    keys = [*scope, "provider_bin"]
    medians = amount_quantiles(valid, ["provider"], scope)["provider"]
    return provider_stats(valid, scope).join(medians, keys).select(
        *keys,
        "provider_contracts",
        "provider_total_value",
        "provider_avg_value",
        "provider_std_value",
        "provider_median_value",
        "provider_unique_customers",
        "provider_common_method",
    )


def customer_stats(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per buyer text: contracts, value sum, mean, distinct suppliers and methods."""
    return valid.groupBy(*scope, "customer_bin").agg(
        F.count(F.lit(1)).alias("customer_contracts"),
        F.sum(X).alias("customer_total_value"),
        F.avg(X).alias("customer_avg_value"),
        F.count_distinct("provider_bin").alias("customer_unique_providers"),
        F.count_distinct("order_method_id").alias("customer_unique_methods"),
    )


def customer_profile(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """``customer_stats`` with the exact median amount of each buyer."""
    keys = [*scope, "customer_bin"]
    medians = amount_quantiles(valid, ["customer"], scope)["customer"]
    return customer_stats(valid, scope).join(medians, keys).select(
        *keys,
        "customer_contracts",
        "customer_total_value",
        "customer_avg_value",
        "customer_median_value",
        "customer_unique_providers",
        "customer_unique_methods",
    )


def method_profile(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per non-null method: contracts, distinct suppliers, mean, sample std, competition ratio."""
    keys = [*scope, "order_method_id"]
    return (
        valid.filter(F.col("order_method_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("method_contracts"),
            F.count_distinct("provider_bin").alias("method_unique_providers"),
            F.avg(X).alias("method_avg_value"),
            F.stddev_samp(X).alias("method_std_value"),
        )
        .withColumn("method_competition_ratio", F.col("method_unique_providers") / F.col("method_contracts"))
    )


def method_price_stats(valid: DataFrame, scope: Sequence[str] = (), quartiles: DataFrame | None = None) -> DataFrame:
    """Per non-null method: mean, sample std, median, q1, q3 and iqr of the amounts.

    ``quartiles`` are those of ``amount_quantiles``, if the caller has them already.
    """
    keys = [*scope, "order_method_id"]
    with_method = valid.filter(F.col("order_method_id").isNotNull())
    moments = with_method.groupBy(*keys).agg(F.avg(X).alias("mean"), F.stddev_samp(X).alias("std"))
    if quartiles is None:
        quartiles = amount_quantiles(valid, ["method"], scope)["method"]
    return moments.join(quartiles, keys).select(
        *keys, "mean", "std", "median", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )


def market_value(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The total contract value of each scope."""
    return valid.groupBy(*scope).agg(F.sum(X).alias("market_value"))


def provider_market_share(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Each supplier's share of the total contract value of its scope."""
    keys = [*scope, "provider_bin"]
    per_provider = valid.groupBy(*keys).agg(F.sum(X).alias("provider_value"))
    return attach(per_provider, market_value(valid, scope), scope).select(
        *keys, (F.col("provider_value") / F.col("market_value")).alias("provider_market_share")
    )


def amount_quantiles(
    valid: DataFrame, kinds: Sequence[str], scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG
) -> dict[str, DataFrame]:
    """Exact amount quantiles for several groupings of the contracts, in one pass.

    ``kinds`` names the groupings: ``provider`` and ``customer`` give the median
    of each supplier and buyer, ``method`` the quartiles of each method, and
    ``all`` those of the whole scope: ``decile_edges``, the distinct values
    among the 0, 0.1, ..., 1 quantiles, and ``p99``, the ``extreme_quantile``.
    """
    scope = list(scope)
    deciles = [i / cfg.deciles for i in range(cfg.deciles + 1)]
    probs = [0.5]
    if "method" in kinds:
        probs += [0.25, 0.75]
    if "all" in kinds:
        probs += [p for p in [*deciles, cfg.extreme_quantile] if p not in probs]
    key = {
        "provider": F.col("provider_bin").cast("string"),
        "customer": F.col("customer_bin"),
        "method": F.col("order_method_id").cast("string"),
        "all": F.lit(""),
    }
    groupings = F.array(*[F.struct(F.lit(kind).alias("kind"), key[kind].alias("key")) for kind in kinds])
    stacked = valid.select(*scope, X, F.explode(groupings).alias("g")).select(*scope, "g.kind", "g.key", X)
    found = exact_quantiles(stacked.where("key IS NOT NULL"), [X], probs, [*scope, "kind", "key"])
    if len(kinds) > 1:
        found = materialize(found)
    at = {p: F.col(quantile_column(X, i)) for i, p in enumerate(probs)}
    key = F.col("key")
    columns = {
        "provider": lambda: [key.cast("bigint").alias("provider_bin"), at[0.5].alias("provider_median_value")],
        "customer": lambda: [key.alias("customer_bin"), at[0.5].alias("customer_median_value")],
        "method": lambda: [
            key.cast("bigint").alias("order_method_id"), at[0.5].alias("median"), at[0.25].alias("q1"), at[0.75].alias("q3")
        ],
        "all": lambda: [
            F.array_distinct(F.array(*[at[p] for p in deciles])).alias("decile_edges"), at[cfg.extreme_quantile].alias("p99")
        ],
    }
    return {kind: found.where(F.col("kind") == kind).select(*scope, *columns[kind]()) for kind in kinds}
