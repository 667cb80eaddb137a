"""Stored models and frozen statistics: equal scores in later runs, whatever else arrives."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderscope.operators import forest
from tenderscope.operators.forest import fit_forest, score_forest
from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.operators.price import ml_risk, robust_scale
from tenderscope.operators.features import feature_table
from tenderscope.operators.price import MODEL_FEATURES, SCALED_FEATURES
from tenderscope.plans.price_model import fit_price_model, score_with_model
from tenderscope.sources.versions import latest_version
from tenderscope.streaming.prices import freeze_price_statistics, run_price_screening
from tests.helpers import raw_table


def contracts(spark, n, seed=1):
    # Made-up contracts of a few suppliers, buyers and methods.
    rng = random.Random(seed)
    rows = [(f"L{i}", 1 + rng.randrange(9), f"C{rng.randrange(5)}", round(rng.lognormvariate(9, 1), 2), 50, f"2023-01-{1 + i % 28:02d}", rng.choice([1, 2, None])) for i in range(n)]
    return valid_contracts(coerce_types(raw_table(spark, rows)))


@pytest.fixture(scope="module")
def history(spark):
    return contracts(spark, 400)


def test_a_stored_model_scores_without_a_refit(spark, history, scratch):
    assert latest_version(spark, scratch) is None
    version = fit_price_model(history, scratch)
    # The contracts that the model was fitted on get the scores of a fit of their own.
    again = {r.row_id: r for r in score_with_model(spark, version, history).collect()}
    features = robust_scale(feature_table(history, MODEL_FEATURES).select("row_id", *MODEL_FEATURES))
    own = ml_risk(score_forest(features, fit_forest(features, SCALED_FEATURES), SCALED_FEATURES))
    for r in own.collect():
        assert (again[r.row_id].anomaly_score, again[r.row_id].ml_risk) == pytest.approx((r.anomaly_score, r.ml_risk))

    # New ones score alike alone and together, also in bins and with suppliers that the model doesn't know.
    new = [("X", 1, "C1", 1e9, 5, "2024-01-01", 1), ("Y", 77, "new", 0.01, 5, "2024-01-01", 9), ("Z", 2, "C1", 500, 5, "2024-01-01", None)]
    score = lambda rows: [tuple(r)[1:] for r in score_with_model(spark, version, valid_contracts(coerce_types(raw_table(spark, rows)))).orderBy("row_id").collect()]
    together = score(new)
    assert together == [score([row])[0] for row in new] and all(0 <= r[-1] <= 1 for r in together)

    fit_price_model(contracts(spark, 50, seed=2), scratch)
    assert latest_version(spark, scratch) != version and score(new) == together
    assert score_with_model(spark, fit_price_model(history.where("false"), scratch), history).count() == 0


def test_frozen_prices_survive_restarts(spark, data_root, scratch):
    table, since = pq.read_table(f"{data_root}/sf0.001/contract_rows.parquet"), "2023-01-01"
    raw = spark.read.parquet(f"{data_root}/sf0.001/contract_rows.parquet")
    statistics = freeze_price_statistics(valid_contracts(coerce_types(raw.where(F.col("loaded_at") < since))), f"{scratch}/statistics")
    results = {}
    for parts in (1, 5):
        landing = f"{scratch}/{parts}"
        spark.createDataFrame([], raw.schema).write.parquet(landing)
        for i in range(parts):
            pq.write_table(table.slice(i * table.num_rows // parts, (i + 1) * table.num_rows // parts - i * table.num_rows // parts), f"{landing}/{i}.parquet")
            if i % 2 == 0:
                out = run_price_screening(spark, landing, since, statistics, f"{scratch}/out{parts}", f"{scratch}/checkpoint{parts}")
        results[parts] = sorted(map(tuple, out.collect()))
    assert results[1] == results[5] and len(results[1]) == valid_contracts(coerce_types(raw.where(F.col("loaded_at") >= since))).count() > 100


def test_nothing_is_extreme_without_history(spark, history, scratch):
    from tenderscope.streaming.prices import screen_prices

    screened = screen_prices(history, freeze_price_statistics(history.where("false"), scratch))
    assert {tuple(r)[1:] for r in screened.collect()} == {(0.0, False, 0.0, False)}


def test_chunks_of_a_scope_share_its_model(spark, history, monkeypatch):
    features = robust_scale(feature_table(history, MODEL_FEATURES).select("row_id", *MODEL_FEATURES)).withColumn("file_id", F.col("row_id") % 2)
    model = fit_forest(features, SCALED_FEATURES, ["file_id"]).persist()
    scores = lambda: sorted((r.row_id, r.anomaly_score) for r in score_forest(features, model, SCALED_FEATURES, ["file_id"]).collect())
    whole = scores()
    monkeypatch.setattr(forest, "CHUNK_ROWS", 30)
    assert scores() == whole and len(whole) == 400
