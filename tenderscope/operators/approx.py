"""Approximate statistics for inputs too large for exact quantiles or distinct counts.

Each uses a mergeable sketch with a bounded buffer: ``percentile_approx``
(Greenwald-Khanna, returns actual values with rank error at most
n / accuracy) and HyperLogLog sketches, which stay small for small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.operators.features import price_category

X = "contract_sum"


def approx_method_quartiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per method: q1, median and q3 as actual amounts within 1 / accuracy of the exact rank."""
    q = F.percentile_approx(X, [0.25, 0.5, 0.75], accuracy)
    return (
        valid.filter(F.col("order_method_id").isNotNull())
        .groupBy("order_method_id")
        .agg(q.alias("_q"))
        .select(
            "order_method_id",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def approx_partner_counts(valid: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct buyers per supplier and distinct suppliers per buyer.

    The standard error is about ``0.83 / sqrt(2 ** log2_buckets)``, 0.7 % by default.
    """

    def distinct(column: str) -> Column:
        # Sketches skip empty texts, so they get hashes.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), log2_buckets)).alias("partners")

    providers = valid.groupBy("provider_bin").agg(distinct("customer_bin"))
    customers = valid.groupBy("customer_bin").agg(distinct("provider_bin"))
    return providers.select(
        F.lit("provider").alias("side"), F.col("provider_bin").cast("string").alias("entity"), "partners"
    ).unionByName(customers.select(F.lit("customer").alias("side"), F.col("customer_bin").alias("entity"), "partners"))


def approx_price_deciles(valid: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Decile bins from approximate edges; the outer edges are the exact minimum and maximum."""
    inner = [i / 10 for i in range(1, 10)]
    stats = valid.agg(
        F.min(X).alias("_lo"), F.percentile_approx(X, inner, accuracy).alias("_mid"), F.max(X).alias("_hi")
    ).select(F.array_distinct(F.concat(F.array("_lo"), "_mid", F.array("_hi"))).alias("edges"))
    return valid.crossJoin(F.broadcast(stats)).select(
        "row_id", price_category(F.col(X), F.col("edges")).alias("price_category")
    )


def approx_price_extreme(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Flag amounts above an approximate 99th percentile (rank error at most n / accuracy)."""
    p99 = valid.agg(F.percentile_approx(X, 0.99, accuracy).alias("_p99"))
    return valid.crossJoin(F.broadcast(p99)).select(
        "row_id", F.coalesce(F.col(X) > F.col("_p99"), F.lit(False)).alias("is_extreme")
    )
