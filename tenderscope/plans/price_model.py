"""A price model fitted once and stored, so that later contracts get comparable scores.

The model is everything that a score depends on besides the contract itself:
the isolation trees, the scale of the features, the decile edges, the average
values of suppliers, buyers and methods, and the range of the scores that it
gave to the contracts it was fitted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import materialize
from tenderscope.operators.features import feature_table, price_category
from tenderscope.operators.forest import fit_forest, score_forest
from tenderscope.operators.price import MODEL_FEATURES, SCALED_FEATURES, robust_scale, scaling
from tenderscope.sources.versions import save_version

#: Whose average contract value is a feature, and the table that keeps it.
AVERAGES = {"provider_bin": "provider_avg_value", "customer_bin": "customer_avg_value", "order_method_id": "method_avg_value"}


def fit_price_model(history: DataFrame, folder: str, cfg: RiskConfig = DEFAULT_CONFIG) -> str:
    """Fit the model on valid contracts and store it as a new version under ``folder``; returns the version's folder."""
    spark = history.sparkSession
    known = materialize(feature_table(history, [*MODEL_FEATURES, "decile_edges"], (), cfg).select("row_id", *AVERAGES, *MODEL_FEATURES, "decile_edges"))
    scale = materialize(scaling(known))
    scaled = robust_scale(known, (), scale)
    trees = materialize(fit_forest(scaled, SCALED_FEATURES, (), cfg))
    scored = score_forest(scaled, trees, SCALED_FEATURES, (), cfg)
    # No contracts, no row: a model without history scores nothing.
    bounds = scored.agg(F.min("anomaly_score").alias("lowest"), F.max("anomaly_score").alias("highest"), F.first("decile_edges").alias("decile_edges"))
    tables = {"trees": trees, "scale": scale.crossJoin(bounds.where("lowest IS NOT NULL"))}
    for key, average in AVERAGES.items():
        tables[average] = known.where(F.col(key).isNotNull()).groupBy(key).agg(F.first(average).alias(average))
    return save_version(spark, folder, tables)


def score_with_model(spark: SparkSession, version: str, new: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score valid contracts with a stored model: their scaled features, ``anomaly_score`` and ``ml_risk``.

    Nothing is fitted, so a contract scores the same whichever others come
    with it.  Suppliers, buyers and methods that the model has not seen have an
    average of 0; amounts above the model's last decile edge join its last bin.
    """
    trees, scale = (spark.read.parquet(f"{version}/{name}") for name in ("trees", "scale"))
    rows = feature_table(new, ["log_sum", "payment_ratio"], (), cfg)
    for key, average in AVERAGES.items():
        rows = rows.join(spark.read.parquet(f"{version}/{average}"), key, "left")
    rows = rows.crossJoin(F.broadcast(scale.select("decile_edges", "lowest", "highest")))
    last_bin = F.size("decile_edges") - 2
    rows = rows.withColumn("price_category", F.when(last_bin >= 0, F.least(price_category(F.col("contract_sum"), F.col("decile_edges")), last_bin)))
    scored = score_forest(robust_scale(rows, (), scale.drop("decile_edges", "lowest", "highest")), trees, SCALED_FEATURES, (), cfg)
    risk = 1 - (F.col("highest") - F.col("anomaly_score")) / (F.col("highest") - F.col("lowest") + 1e-6)
    return scored.select("row_id", *SCALED_FEATURES, "anomaly_score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk)).alias("ml_risk"))
