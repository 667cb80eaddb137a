"""Price anomaly: robust feature scaling, the isolation-forest model risk and the blend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import attach
from tenderscope.functions.quantiles import exact_quantiles, quantile_column

# The six inputs of the price model, in model order.
MODEL_FEATURES = (
    "log_sum",
    "payment_ratio",
    "provider_avg_value",
    "customer_avg_value",
    "method_avg_value",
    "price_category",
)
SCALED_FEATURES = tuple(f"s_{c}" for c in MODEL_FEATURES)


def scaling(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The exact median and IQR of the six model features per scope: what ``robust_scale`` scales by."""
    scope = list(scope)
    filled = df.select(*scope, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES])
    q = exact_quantiles(filled, MODEL_FEATURES, [0.25, 0.5, 0.75], scope)
    return q.select(
        *scope,
        *[F.col(quantile_column(c, 1)).alias(f"_med_{c}") for c in MODEL_FEATURES],
        *[
            F.when(
                (F.col(quantile_column(c, 2)) - F.col(quantile_column(c, 0))) == 0, F.lit(1.0)
            ).otherwise(F.col(quantile_column(c, 2)) - F.col(quantile_column(c, 0))).alias(f"_iqr_{c}")
            for c in MODEL_FEATURES
        ],
    )


def robust_scale(df: DataFrame, scope: Sequence[str] = (), params: DataFrame | None = None) -> DataFrame:
    """Add ``s_<feature>`` = (value - median) / IQR for the six model features.

    Nulls count as 0 before scaling; an IQR of 0 counts as 1.  Medians and IQRs
    are those of each scope, or those in ``params`` if other rows set the scale.
    """
    out = attach(df, scaling(df, scope) if params is None else params, list(scope))
    scaled = {
        f"s_{c}": (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.col(f"_med_{c}")) / F.col(f"_iqr_{c}")
        for c in MODEL_FEATURES
    }
    return out.withColumns(scaled).drop(*[f"_med_{c}" for c in MODEL_FEATURES], *[f"_iqr_{c}" for c in MODEL_FEATURES])


def ml_risk(scored: DataFrame, scope: Sequence[str] = (), score: str = "anomaly_score") -> DataFrame:
    """Add ``ml_risk`` = 1 - (s_max - s) / (s_max - s_min + 1e-6) over each scope."""
    bounds = scored.groupBy(*scope).agg(F.max(score).alias("_s_max"), F.min(score).alias("_s_min"))
    out = attach(scored, bounds, scope)
    risk = F.lit(1.0) - (F.col("_s_max") - F.col(score)) / (F.col("_s_max") - F.col("_s_min") + F.lit(1e-6))
    return out.withColumn("ml_risk", risk).drop("_s_max", "_s_min")


def price_anomaly(stat_score: F.Column, model_risk: F.Column, extreme: F.Column, cfg: RiskConfig = DEFAULT_CONFIG):
    """Half statistical score, half model risk, raised to the extreme floor for top amounts."""
    blend = F.lit(0.5) * stat_score + F.lit(0.5) * model_risk
    return F.when(extreme, F.greatest(blend, F.lit(cfg.extreme_score))).otherwise(blend)


def forest_labels(scores: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``forest_label``: -1 for scores above their (1 - contamination) quantile, else 1."""
    q = exact_quantiles(scores, ["anomaly_score"], [1.0 - cfg.forest_contamination], scope)
    threshold = q.select(*scope, F.col(quantile_column("anomaly_score", 0)).alias("_t"))
    out = attach(scores, threshold, scope)
    label = F.when(F.col("anomaly_score") > F.col("_t"), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    return out.withColumn("forest_label", label).drop("_t")
