"""Feature scaling, the model risk, the price component, re-weighting and the approximate statistics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tenderscope.operators import approx
from tenderscope.operators.price import MODEL_FEATURES, ml_risk, price_anomaly, robust_scale
from tenderscope.operators.risk import reweighted_risk, weighted_blend


def _col(df, name):
    return [r[0] for r in df.select(name).collect()]


def test_robust_scale(spark):
    # The second feature is constant, the third is missing on every row.
    rows = [(float(i), 7.0, None, float(i), float(i), i) for i in range(1, 6)]
    kinds = ["double"] * 5 + ["int"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in zip(MODEL_FEATURES, kinds))).coalesce(1)
    scaled = robust_scale(df)
    assert _col(scaled, f"s_{MODEL_FEATURES[0]}") == [-1.0, -0.5, 0.0, 0.5, 1.0]
    assert _col(scaled, f"s_{MODEL_FEATURES[1]}") == _col(scaled, f"s_{MODEL_FEATURES[2]}") == [0.0] * 5


def test_price_component(spark):
    df = spark.createDataFrame([(0.4, 0.2, False), (0.6, 0.5, False), (0.5, 0.0, True)], "anomaly_score double, stat double, extreme boolean")
    risks = ml_risk(df.coalesce(1))
    assert _col(risks, "ml_risk") == pytest.approx([0.0, 1.0, 0.5], abs=1e-5)
    anomaly = risks.select(price_anomaly(F.col("stat"), F.col("ml_risk"), F.col("extreme")).alias("p"))
    assert _col(anomaly, "p") == pytest.approx([0.1, 0.75, 0.8], abs=1e-5)


def test_blend_and_new_weights(spark):
    df = spark.createDataFrame(
        [(1, 0.8, 0.4, 0.0, 1.0)],
        "row_id bigint, price_anomaly double, supplier_concentration double, contract_splitting double, low_competition double",
    )
    blend = weighted_blend(*[F.col(c) for c in df.columns[1:]], (0.25, 0.30, 0.20, 0.25))
    assert _col(df.select(blend.alias("b")), "b") == pytest.approx([0.57])
    assert [tuple(r) for r in reweighted_risk(df, (1, 0, 0, 3)).collect()] == [(1, 0.95, "RED")]


def test_approximate_statistics(spark):
    df = spark.range(1, 10_001).select(
        F.col("id").alias("row_id"), F.col("id").cast("double").alias("contract_sum"), F.lit(1).cast("bigint").alias("order_method_id"),
        (F.col("id") % 3).alias("provider_bin"), F.col("id").cast("string").alias("customer_bin"),
    )
    assert list(approx.approx_method_quartiles(df).first())[1:] == pytest.approx([2500, 5000, 7500], abs=2)
    partners = {(r.side, r.entity): r.partners for r in approx.approx_partner_counts(df).where("partners > 1").collect()}
    assert partners == {("provider", str(i)): pytest.approx(3333, rel=0.05) for i in range(3)}
    sizes = [r[0] for r in approx.approx_price_deciles(df).groupBy("price_category").count().select("count").collect()]
    assert sizes == pytest.approx([1000] * 10, abs=21)
    assert approx.approx_price_extreme(df).where("is_extreme").count() == pytest.approx(100, abs=2)
