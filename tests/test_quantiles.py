"""Exact distributed quantiles equal NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenderscope.functions import quantiles
from tenderscope.functions.quantiles import exact_quantiles

PROBS = [0.5, 0.1, 0.9, 0.0, 1.0, 0.25, 0.99]


@pytest.fixture(params=["true", "false"], ids=["few slices", "many slices"])
def slices(spark, request):
    """Without merging of small partitions, each group is spread over several slices."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_keyed_quantiles(spark, slices):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "x": np.round(rng.exponential(1000, 3000), 0),
                        "y": rng.normal(0, 1, 3000)})
    pdf.loc[::7, "y"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("y", F.when(~F.isnan("y"), F.col("y")))
    got = exact_quantiles(df, ["x", "y"], PROBS, ["g"]).toPandas()
    assert sorted(got.g) == [0, 1, 2]
    for _, row in got.iterrows():
        sub = pdf[pdf.g == row.g]
        for c in ["x", "y"]:
            values = sub[c].dropna().to_numpy()
            assert row[f"{c}__n"] == len(values)
            for i, p in enumerate(PROBS):
                assert row[f"{c}__q{i}"] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12)


def test_global_quantiles_and_empty_input(spark, slices):
    df = spark.createDataFrame([(float(v),) for v in [10, 20, 30, 40, 1000]], "x double")
    row = exact_quantiles(df, ["x"], [0.5, 0.25, 0.75, 0.99]).first()
    assert (row["x__q0"], row["x__q1"], row["x__q2"]) == (30.0, 20.0, 40.0)
    assert row["x__q3"] == pytest.approx(961.6)
    empty = exact_quantiles(df.filter("x < 0"), ["x"], [0.5]).collect()
    assert len(empty) == 1 and empty[0]["x__n"] == 0 and empty[0]["x__q0"] is None


def test_a_quantile_that_is_a_row_is_that_row(spark):
    # 64 is the 0.7 quantile of 1 to 91, though 0.7 * 90 is slightly below 63 in floating point.
    df = spark.range(1, 92).select(F.col("id").cast("double").alias("x"))
    probs = [i / 10 for i in range(11)]
    row = exact_quantiles(df, ["x"], probs).first()
    assert [row[f"x__q{i}"] for i in range(11)] == [1.0 + 9 * i for i in range(11)]


def test_slices_are_short_whatever_the_partitions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SLICE_VALUES", 10)
    df = spark.range(500).select((F.col("id") % 2).alias("g"), F.col("id").cast("double").alias("x"))
    assert quantiles._counted_slices(df, ["x"], ["g"]).groupBy("_slice").count().agg(F.max("count")).first()[0] <= 10
    found = {r.g: (r["x__q0"], r["x__q1"]) for r in exact_quantiles(df, ["x"], [0.5, 0.99], ["g"]).collect()}
    assert found == {g: tuple(pytest.approx(np.quantile(np.arange(g, 500, 2), p)) for p in (0.5, 0.99)) for g in (0, 1)}
