"""The overall risk: components, the weighted blend, levels and the scored table.

``score_contracts`` is the scorer.  It builds the features and the rules, cuts
the lineage once (the table feeds the scaler, the forest fit and the forest
scoring), fits the isolation forest, scores the rows where they are, cuts the
lineage again and derives the blend.  Without the forest nothing reads the
table twice, so it isn't stored.  Everything after the forest is a
projection, so reports built on the scored table add only their own
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import COMPONENTS, DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import materialize, round3
from tenderscope.operators.features import VALID_COLUMNS, feature_table
from tenderscope.operators.forest import fit_forest, score_forest
from tenderscope.operators.price import MODEL_FEATURES, SCALED_FEATURES, ml_risk, price_anomaly, robust_scale
from tenderscope.operators.rules import ALL_RULES, COMPONENT_RULES, rule_inputs, with_rules

#: The rules and components that the overall risk is computed from.
BLENDED_RULES = ("stat_score", "is_extreme", *COMPONENT_RULES)
SCORED_COLUMNS = VALID_COLUMNS + COMPONENTS + ("risk_score", "risk_level")


def weighted_blend(price: Column, concentration: Column, splitting: Column, competition: Column, weights) -> Column:
    """w1 * price + w2 * concentration + w3 * splitting + w4 * competition, added in that order."""
    w1, w2, w3, w4 = (w if isinstance(w, Column) else F.lit(float(w)) for w in weights)
    return w1 * price + w2 * concentration + w3 * splitting + w4 * competition


def risk_level(blend: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """GREEN, YELLOW or RED from the unrounded blend; null outside all bands."""
    out = None
    for name, (lo, hi) in zip(("GREEN", "YELLOW", "RED"), (cfg.green_band, cfg.yellow_band, cfg.red_band)):
        cond = (blend > F.lit(float(lo))) & (blend <= F.lit(float(hi)))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def rule_table(
    valid: DataFrame,
    rules: Sequence[str] = ALL_RULES,
    scope: Sequence[str] = (),
    cfg: RiskConfig = DEFAULT_CONFIG,
    features: Sequence[str] = (),
) -> DataFrame:
    """Every valid row with the named rules and components, and any further features asked for."""
    return with_rules(feature_table(valid, [*rule_inputs(rules), *features], scope, cfg), rules, cfg)


def _held(rows: DataFrame) -> list[str]:
    """The columns of a contract that the rows have."""
    return [c for c in VALID_COLUMNS if c in rows.columns]


def score_contracts(
    valid: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG, keep: Sequence[str] = VALID_COLUMNS
) -> DataFrame:
    """The scored table: inputs, price statistics, unrounded components and ``risk_blend``.

    With ``cfg.use_forest`` false the model term ``ml_risk`` is 0 on every row.
    Rows without ``lot_id`` or ``paid_sum`` can be scored by the rules alone, which don't read them.
    ``keep`` names the inputs that are wanted besides ``row_id``.  The others aren't stored with the scores.
    """
    scope = list(scope)
    features = MODEL_FEATURES if cfg.use_forest else ()
    kept = [c for c in _held(valid) if c == "row_id" or c in keep]
    read = valid if "lot_id" in kept else valid.drop("lot_id")
    rules = rule_table(read, BLENDED_RULES, scope, cfg, features).select(*scope, *kept, *BLENDED_RULES, *features)
    if cfg.use_forest:
        scaled = robust_scale(materialize(rules), scope)
        model = fit_forest(scaled, SCALED_FEATURES, scope, cfg)
        scored = score_forest(scaled, model, SCALED_FEATURES, scope, cfg).drop(*MODEL_FEATURES, *SCALED_FEATURES)
        scored = ml_risk(materialize(scored), scope)
    else:
        scored = rules.withColumns({"anomaly_score": F.lit(None).cast("double"), "ml_risk": F.lit(0.0)})
    scored = scored.withColumn(
        "price_anomaly", price_anomaly(F.col("stat_score"), F.col("ml_risk"), F.col("is_extreme"), cfg)
    )
    blend = weighted_blend(
        F.col("price_anomaly"),
        F.col("supplier_concentration"),
        F.col("contract_splitting"),
        F.col("low_competition"),
        cfg.weights(),
    )
    return scored.withColumn("risk_blend", blend)


def rounded_scores(scored: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The published result: inputs, rounded components, rounded risk score and level."""
    return scored.select(
        *scope,
        *_held(scored),
        *[round3(F.col(c)).alias(c) for c in COMPONENTS],
        round3(F.col("risk_blend")).alias("risk_score"),
        risk_level(F.col("risk_blend"), cfg).alias("risk_level"),
    )


def risk_scores(valid: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every valid contract with rounded components, rounded risk score and risk level."""
    return rounded_scores(score_contracts(valid, scope, cfg), scope, cfg)


def reweighted_risk(scored: DataFrame, weights, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Re-blend stored unrounded components with weights normalised to sum to one."""
    total = float(sum(weights))
    if not total > 0:
        raise ValueError("a weight preset must add up to more than 0")
    norm = [float(w) / total for w in weights]
    blend = weighted_blend(
        F.col("price_anomaly"), F.col("supplier_concentration"), F.col("contract_splitting"), F.col("low_competition"), norm
    )
    return scored.select("row_id", round3(blend).alias("risk_score"), risk_level(blend, cfg).alias("risk_level"))
