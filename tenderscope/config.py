"""Thresholds, weights and names shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass

# The seven contract columns every input must carry, in the order of the output schema.
REQUIRED_COLUMNS = (
    "lot_id",
    "provider_bin",
    "customer_bin",
    "contract_sum",
    "paid_sum",
    "accept_date",
    "order_method_id",
)

# Risk levels from lowest to highest.
LEVELS = ("GREEN", "YELLOW", "RED")

# The four risk components, in blend order.
COMPONENTS = ("price_anomaly", "supplier_concentration", "contract_splitting", "low_competition")

# Text stored for a missing lot or buyer, so that missing buyers pool into one buyer.
MISSING_TEXT = "nan"


@dataclass(frozen=True)
class RiskConfig:
    """Every tunable number of the scorer; defaults reproduce the standard screening."""

    # Contracts without a buyer count as those of one buyer; otherwise they are left out.
    pool_missing_customers: bool = True

    # Blend weights, added in this order.
    price_weight: float = 0.25
    concentration_weight: float = 0.30
    splitting_weight: float = 0.20
    competition_weight: float = 0.25

    # Level bands on the unrounded blend: (low, high] intervals.
    green_band: tuple = (-0.01, 0.30)
    yellow_band: tuple = (0.30, 0.65)
    red_band: tuple = (0.65, 1.01)

    # Supplier concentration.
    count_concentration_min: float = 0.5
    dependency_max_customers: int = 2
    dependency_min_contracts: int = 10
    dependency_score: float = 0.85
    value_concentration_min: float = 0.7
    long_term_days: int = 365
    long_term_concentration: float = 0.8
    long_term_score: float = 0.9
    dominance_share: float = 0.2
    dominance_score: float = 0.6

    # Contract splitting.
    window_days: int = 30
    burst_min_contracts: int = 5
    similar_cv_tight: float = 0.2
    similar_cv_loose: float = 0.4
    round_unit: float = 1000.0
    round_share_min: float = 0.8
    round_score: float = 0.7
    rapid_days: int = 7
    rapid_min_forward: int = 5
    rapid_score: float = 0.6

    # Low competition.
    competition_ratio_max: float = 0.2
    competition_ratio_score: float = 0.7
    single_source_methods: tuple = (6, 7)
    single_source_score: float = 0.5
    limited_max_providers: int = 3
    limited_min_contracts: int = 20
    limited_score: float = 0.8
    win_rate_min: float = 0.5
    win_rate_score: float = 0.6
    closed_max_providers: int = 5
    closed_min_contracts: int = 50
    closed_score: float = 0.9

    # Price anomaly.
    zscore_scale: float = 3.0
    iqr_fence: float = 1.5
    fence_score: float = 0.7
    extreme_quantile: float = 0.99
    extreme_score: float = 0.8
    deciles: int = 10

    # Isolation forest.
    forest_trees: int = 200
    forest_sample: int = 256
    forest_seed: int = 42
    forest_contamination: float = 0.1
    use_forest: bool = True

    def weights(self) -> tuple:
        return (self.price_weight, self.concentration_weight, self.splitting_weight, self.competition_weight)

    def with_weights(self, weights) -> "RiskConfig":
        """A copy whose blend weights are ``weights`` divided by their total."""
        total = float(sum(weights))
        if not total > 0:
            raise ValueError("blend weights must add up to more than 0")
        p, c, s, k = (float(w) / total for w in weights)
        return RiskConfig(**{**self.__dict__, "price_weight": p, "concentration_weight": c,
                             "splitting_weight": s, "competition_weight": k})


DEFAULT_CONFIG = RiskConfig()
