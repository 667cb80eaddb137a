"""Screen contracts as they land against price statistics frozen from earlier ones.

The statistics are computed once, stored, and only read by the stream.  No
streamed row depends on another one, so neither the bounds of the batches nor
the order of arrival nor a restart can change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import materialize
from tenderscope.operators.features import method_prices
from tenderscope.operators.profiles import amount_quantiles
from tenderscope.operators.rules import with_rules
from tenderscope.sources.versions import save_version
from tenderscope.streaming.validated import raw_contract_stream, validated_stream

SCREENS = ("z_score", "above_fence", "stat_score", "is_extreme")


def freeze_price_statistics(history: DataFrame, folder: str, cfg: RiskConfig = DEFAULT_CONFIG) -> str:
    """Store the price statistics of each method and the extreme amount of all valid contracts; returns their folder."""
    history = materialize(history)
    quantiles = amount_quantiles(history, ["method", "all"], (), cfg)
    return save_version(history.sparkSession, folder, {"methods": method_prices(history, (), quantiles["method"]), "all": quantiles["all"].select("p99")})


def screen_prices(valid: DataFrame, statistics: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The price screens of each valid contract by stored statistics; a method that they lack raises nothing."""
    stored = valid.sparkSession.read
    extreme = stored.parquet(f"{statistics}/all").first()
    known = valid.join(stored.parquet(f"{statistics}/methods"), "order_method_id", "left")
    known = known.withColumn("p99", F.lit(extreme.p99 if extreme else None).cast("double"))
    return with_rules(known, SCREENS, cfg).select("row_id", *SCREENS)


def run_price_screening(
    spark: SparkSession, source: str, since: str, statistics: str, table: str, checkpoint: str, files_per_batch: int | None = None, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append the screens of all rows of ``source`` loaded at ``since`` or later to ``table``, and return it.

    Files that an earlier run has processed are left out.
    """
    landed = validated_stream(raw_contract_stream(spark, source, files_per_batch)).where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
    stream = screen_prices(landed, statistics, cfg).writeStream.format("parquet").outputMode("append")
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table).awaitTermination()
    return spark.read.parquet(table)
