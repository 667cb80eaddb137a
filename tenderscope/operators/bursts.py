"""Bursts: the thirty-day windows of a buyer-supplier pair that the splitting rules fire on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.operators.rules import splitting_rules
from tenderscope.operators.splitting import PAIR, pair_time_stats


def pair_bursts(valid: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct burst of similar or round amounts within a pair, once.

    Every contract has a window around it.  The contracts of a pair lie in order
    of time, so windows with the same first and last date hold the same
    contracts and are one burst; windows that only overlap stay apart.
    """
    rules = splitting_rules(cfg)
    fires = (rules["similar_amounts"] > 0) | (rules["round_amounts"] > 0)
    windows = pair_time_stats(valid, (), cfg).where(fires)
    return windows.groupBy(*PAIR, F.col("window_first").alias("burst_start"), F.col("window_last").alias("burst_end")).agg(
        F.max("window_contracts").cast("bigint").alias("contracts"),
        F.max("window_value").alias("total_value"),
        F.max("window_cv").alias("amount_cv"),
        F.max("round_share").alias("round_share"),
    )
