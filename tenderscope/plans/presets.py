"""Weight presets: re-grading stored components under analyst-chosen blend weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, LEVELS, RiskConfig
from tenderscope.functions.frames import round3
from tenderscope.operators.risk import risk_level, weighted_blend

WEIGHT_COLUMNS = ("price_weight", "concentration_weight", "splitting_weight", "competition_weight")

#: Every contract is re-graded under every preset, so presets are broadcast, about so many at a time.
BLOCK_PRESETS = 1_000


def usable_presets(presets: DataFrame) -> DataFrame:
    """Presets whose four weights add up to more than 0, with weights normalised to sum to one."""
    total = F.col("price_weight") + F.col("concentration_weight") + F.col("splitting_weight") + F.col(
        "competition_weight"
    )
    return presets.filter(total > 0).select(
        "preset_id", "preset_name", *[(F.col(w) / total).alias(f"n_{w}") for w in WEIGHT_COLUMNS]
    )


def _blend(scored: DataFrame) -> F.Column:
    return weighted_blend(
        F.col("price_anomaly"),
        F.col("supplier_concentration"),
        F.col("contract_splitting"),
        F.col("low_competition"),
        [F.col(f"n_{w}") for w in WEIGHT_COLUMNS],
    )


def reweighted_risk(scored: DataFrame, presets: DataFrame, preset_id: int, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every contract re-graded under one preset; a preset with zero total weight gives no rows."""
    chosen = usable_presets(presets).filter(F.col("preset_id") == preset_id)
    joined = scored.crossJoin(F.broadcast(chosen))
    blend = _blend(joined)
    return joined.select(
        "row_id",
        F.col("preset_id").cast("bigint").alias("preset_id"),
        round3(blend).alias("risk_score"),
        risk_level(blend, cfg).alias("risk_level"),
    )


def preset_level_counts(scored: DataFrame, presets: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contracts per level under every usable preset, 0 for an empty level.

    Presets are taken in blocks.  Each partition counts all presets of a block
    in one pass, with a partial aggregation before any shuffle.
    """
    usable = usable_presets(presets)
    components = scored.select("price_anomaly", "supplier_concentration", "contract_splitting", "low_competition")
    blocks = max(1, -(-usable.count() // BLOCK_PRESETS))
    block = F.pmod(F.xxhash64("preset_id"), F.lit(blocks))

    def count(part: DataFrame) -> DataFrame:
        joined = components.crossJoin(F.broadcast(part))
        return joined.groupBy("preset_id", risk_level(_blend(joined), cfg).alias("risk_level")).agg(F.count(F.lit(1)).alias("contracts"))

    counts = reduce(DataFrame.unionByName, [count(usable.filter(block == b)) for b in range(blocks)])
    levels = scored.sparkSession.createDataFrame([(lv,) for lv in LEVELS], "risk_level string")
    grid = usable.select("preset_id", "preset_name").crossJoin(F.broadcast(levels))
    return grid.join(counts, ["preset_id", "risk_level"], "left").select(
        F.col("preset_id").cast("bigint").alias("preset_id"),
        "preset_name",
        "risk_level",
        F.coalesce(F.col("contracts"), F.lit(0)).cast("bigint").alias("contracts"),
    )
