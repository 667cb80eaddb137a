"""Supplier, buyer and method profiles kept current by adding each loading day to stored summaries.

A day's contracts become one short row for each entity that they name: count,
value, spread, and two sketches that can be merged, one of the amounts and one
of the trading partners.  A profile merges the rows of its days, so earlier
contracts are never read again.  A day that is run again replaces its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.operators.ingest import valid_contracts
from tenderscope.sources.exports import new_run_id

#: Size of the amount sketches: ranks are off by less than one in a hundred.
QUANTILE_SIZE = 1000
#: Size of the partner sketches, as a power of two: counts are off by about one in a hundred.
DISTINCT_SIZE = 14
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

#: Each side with its entity and the partners that are counted for it.
SIDES = {"provider": ("provider_bin", "customer_bin"), "customer": ("customer_bin", "provider_bin"), "method": ("order_method_id", "provider_bin")}
_SEEN = "day"


def summarise_days(typed: DataFrame) -> DataFrame:
    """One row per loading day, side and entity of the valid contracts, and one that says the day was seen."""
    load_date = F.col("loaded_at").cast("date").alias("load_date")
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(entity).cast("string").alias("entity"), F.col(partner).cast("string").alias("partner"))
        for side, (entity, partner) in SIDES.items()
    ])
    x = F.col("contract_sum")
    named = valid_contracts(typed).select(load_date, x, F.explode(sides).alias("s")).select("load_date", "contract_sum", "s.*").where("entity IS NOT NULL")
    summaries = named.groupBy("load_date", "side", "entity").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("value"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("m2"),
        F.kll_sketch_agg_double(x, F.lit(QUANTILE_SIZE)).alias("amounts"),
        F.hll_sketch_agg("partner", F.lit(DISTINCT_SIZE)).alias("partners"),
    )
    seen = typed.select(load_date).distinct().withColumn("side", F.lit(_SEEN))
    return summaries.unionByName(seen, allowMissingColumns=True)


def add_days(typed: DataFrame, store: str) -> None:
    """Add the loading days of ``typed`` (typed contracts with ``loaded_at``) to the store; each must be there whole.

    Days that the store has already are replaced.
    """
    summarise_days(typed).write.mode("errorifexists").parquet(f"{store}/run={new_run_id()}")


def _current(spark: SparkSession, store: str) -> DataFrame:
    """The summaries of each day's latest run."""
    rows = spark.read.option("basePath", store).parquet(f"{store}/run=*")
    # One row for each day and run: small enough to go to every task.
    latest = rows.where(F.col("side") == _SEEN).groupBy("load_date").agg(F.max("run").alias("run"))
    return rows.join(F.broadcast(latest), ["load_date", "run"]).where(F.col("side") != _SEEN)


def last_day(spark: SparkSession, store: str):
    """The latest loading day in the store."""
    return spark.read.parquet(f"{store}/run=*").agg(F.max("load_date")).first()[0]


def stored_profiles(spark: SparkSession, store: str) -> DataFrame:
    """One row per side and entity: exact counts and values, quartiles and partners within the sketches' errors."""
    entity = Window.partitionBy("side", "entity")
    mean = F.sum("value").over(entity) / F.sum("n").over(entity)
    # Squares around the common mean: each day's own, and those of its mean.
    days = _current(spark, store).withColumn("shift", F.col("value") / F.col("n") - mean)
    merged = days.groupBy("side", "entity").agg(
        F.sum("n").alias("contracts"),
        F.sum("value").alias("total_value"),
        F.sum(F.col("m2") + F.col("n") * F.col("shift") * F.col("shift")).alias("m2"),
        F.kll_merge_agg_double("amounts", F.lit(QUANTILE_SIZE)).alias("amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("partners")).alias("partners"),
    )

    def quartile(share: float) -> Column:
        return F.kll_sketch_get_quantile_double("amounts", F.lit(share))

    n = F.col("contracts")
    return merged.select(
        "side",
        "entity",
        "contracts",
        "total_value",
        (F.col("total_value") / n).alias("avg_value"),
        F.when(n > 1, F.sqrt(F.col("m2") / (n - 1))).alias("std_value"),
        *[quartile(share).alias(name) for name, share in QUARTILES.items()],
        F.greatest("partners", F.lit(1)).cast("bigint").alias("partners"),
    )
