"""The fifteen screening rules and the three rule-based risk components.

Each rule is a named column expression over the feature table, so the
per-rule reports, the components and the audit counts all share one
definition.  A rule that does not fire scores 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig


def _score(condition: Column, value) -> Column:
    value = value if isinstance(value, Column) else F.lit(float(value))
    return F.when(condition, value).otherwise(F.lit(0.0))


# Supplier concentration ---------------------------------------------------------

def concentration_rules(cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The columns count_concentration, customer_dependency, value_concentration_score,
    long_term_exclusive, long_term_score, market_dominance and supplier_concentration."""
    pc = F.col("provider_concentration")
    vc = F.col("value_concentration")
    exclusive = F.coalesce(
        (F.col("cp_duration_days") > cfg.long_term_days) & (pc > cfg.long_term_concentration), F.lit(False)
    )
    count_conc = _score(pc > cfg.count_concentration_min, pc)
    dependency = _score(
        (F.col("provider_unique_customers") <= cfg.dependency_max_customers)
        & (F.col("provider_contracts") > cfg.dependency_min_contracts),
        cfg.dependency_score,
    )
    value_conc = _score(vc > cfg.value_concentration_min, vc)
    dominance = _score(F.col("provider_market_share") > cfg.dominance_share, cfg.dominance_score)
    strongest = F.greatest(count_conc, dependency, value_conc, dominance)
    return {
        "count_concentration": count_conc,
        "customer_dependency": dependency,
        "value_concentration_score": value_conc,
        "long_term_exclusive": exclusive,
        "long_term_score": _score(exclusive, cfg.long_term_score),
        "market_dominance": dominance,
        "supplier_concentration": F.when(exclusive, F.lit(cfg.long_term_score)).otherwise(strongest),
    }


# Contract splitting --------------------------------------------------------------

def splitting_rules(cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The columns similar_amounts, round_amounts, rapid_sequence and contract_splitting."""
    n = F.col("window_contracts")
    cv = F.col("window_cv")
    burst = n >= cfg.burst_min_contracts
    similar = (
        F.when(~burst, F.lit(0.0))
        .when(cv < cfg.similar_cv_tight, F.least(F.lit(0.95), n / F.lit(8.0)))
        .when(cv < cfg.similar_cv_loose, F.least(F.lit(0.7), n / F.lit(12.0)))
        .otherwise(F.lit(0.0))
    )
    gap = F.col("days_since_last")
    rapid = gap.isNotNull() & (gap < cfg.rapid_days) & (F.col("forward_contracts") > cfg.rapid_min_forward)
    round_amounts = _score(burst & (F.col("round_share") > cfg.round_share_min), cfg.round_score)
    rapid_sequence = _score(rapid, cfg.rapid_score)
    return {
        "similar_amounts": similar,
        "round_amounts": round_amounts,
        "rapid_sequence": rapid_sequence,
        "contract_splitting": F.greatest(similar, round_amounts, rapid_sequence),
    }


# Low competition -----------------------------------------------------------------

def competition_rules(cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The columns low_competition_method, single_source, limited_providers, high_win_rate,
    closed_market and low_competition."""
    rules = {
        "low_competition_method": _score(
            F.col("method_competition_ratio") < cfg.competition_ratio_max, cfg.competition_ratio_score
        ),
        "single_source": _score(F.col("order_method_id").isin(*cfg.single_source_methods), cfg.single_source_score),
        "limited_providers": _score(
            (F.col("customer_unique_providers") <= cfg.limited_max_providers)
            & (F.col("customer_contracts") > cfg.limited_min_contracts),
            cfg.limited_score,
        ),
        "high_win_rate": _score(F.col("provider_win_rate") > cfg.win_rate_min, cfg.win_rate_score),
        "closed_market": _score(
            (F.col("method_unique_providers") < cfg.closed_max_providers)
            & (F.col("method_contracts") > cfg.closed_min_contracts),
            cfg.closed_score,
        ),
    }
    return {**rules, "low_competition": F.greatest(*rules.values())}


# Price statistics ----------------------------------------------------------------

def price_rules(cfg: RiskConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The columns z_score, above_fence, stat_score and is_extreme from the method and scope statistics."""
    x = F.col("contract_sum")
    std = F.col("method_price_std")
    z = F.when(std > 0, F.least(F.abs(x - F.col("method_price_median")) / std / F.lit(cfg.zscore_scale), F.lit(1.0)))
    z = F.coalesce(z, F.lit(0.0))
    fence = F.col("method_price_q3") + F.lit(cfg.iqr_fence) * F.col("method_price_iqr")
    above = F.coalesce(F.col("order_method_id").isNotNull() & (x > fence), F.lit(False))
    return {
        "z_score": z,
        "above_fence": above,
        "stat_score": F.when(above, F.greatest(z, F.lit(cfg.fence_score))).otherwise(z),
        "is_extreme": F.coalesce(x > F.col("p99"), F.lit(False)),
    }


# Rule names for the audit summary, with the column that records each rule.
RULE_COLUMNS = (
    "count_concentration",
    "customer_dependency",
    "value_concentration_score",
    "long_term_exclusive",
    "market_dominance",
    "similar_amounts",
    "round_amounts",
    "rapid_sequence",
    "low_competition_method",
    "single_source",
    "limited_providers",
    "high_win_rate",
    "closed_market",
    "above_fence",
    "is_extreme",
)
FLAG_RULES = ("long_term_exclusive", "above_fence", "is_extreme")


# What each rule reads besides the columns of the contract itself.
_METHOD_PRICE = ("method_price_median", "method_price_std")
_METHOD_FENCE = ("method_price_q3", "method_price_iqr")
_LONG_TERM = ("cp_duration_days", "provider_concentration")
_BURST = ("window_contracts",)
RULE_INPUTS = {
    "count_concentration": ("provider_concentration",),
    "customer_dependency": ("provider_unique_customers", "provider_contracts"),
    "value_concentration_score": ("value_concentration",),
    "long_term_exclusive": _LONG_TERM,
    "long_term_score": _LONG_TERM,
    "market_dominance": ("provider_market_share",),
    "similar_amounts": (*_BURST, "window_cv"),
    "round_amounts": (*_BURST, "round_share"),
    "rapid_sequence": ("days_since_last", "forward_contracts"),
    "low_competition_method": ("method_competition_ratio",),
    "single_source": (),
    "limited_providers": ("customer_unique_providers", "customer_contracts"),
    "high_win_rate": ("provider_win_rate",),
    "closed_market": ("method_unique_providers", "method_contracts"),
    "z_score": _METHOD_PRICE,
    "above_fence": _METHOD_FENCE,
    "stat_score": (*_METHOD_PRICE, *_METHOD_FENCE),
    "is_extreme": ("p99",),
}
# The rules that each rule-based component takes the strongest of.
COMPONENT_RULES = {
    "supplier_concentration": (
        "count_concentration", "customer_dependency", "value_concentration_score", "long_term_exclusive", "market_dominance"
    ),
    "contract_splitting": ("similar_amounts", "round_amounts", "rapid_sequence"),
    "low_competition": (
        "low_competition_method", "single_source", "limited_providers", "high_win_rate", "closed_market"
    ),
}
ALL_RULES = (*RULE_INPUTS, *COMPONENT_RULES)


def rule_inputs(names: Sequence[str]) -> list[str]:
    """The features that the named rules and components are computed from."""
    rules = [rule for name in names for rule in COMPONENT_RULES.get(name, (name,))]
    return sorted({feature for rule in rules for feature in RULE_INPUTS[rule]})


def with_rules(df: DataFrame, names: Sequence[str] = ALL_RULES, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the named rules and components to a table that holds their inputs."""
    rules = {**concentration_rules(cfg), **splitting_rules(cfg), **competition_rules(cfg), **price_rules(cfg)}
    return df.withColumns({name: rules[name] for name in names})
