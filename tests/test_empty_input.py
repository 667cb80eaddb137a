"""Scores, reports and exports of a table without any contract."""

from __future__ import annotations

import pytest

from tenderscope.plans import jobs
from tenderscope.plans import presets


@pytest.fixture(scope="module")
def empty_folder(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.read.parquet(f"{data_root}/sf0.001/contract_rows.parquet").limit(0).write.parquet(f"{folder}/contract_rows.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.risk_scores, jobs.top_risks, jobs.high_risk_contracts, jobs.high_risk_export])
def test_no_rows(spark, empty_folder, job):
    result = job(spark, empty_folder)
    assert result.columns and result.collect() == []


def test_level_counts_are_zero(spark, empty_folder):
    rows = jobs.risk_level_distribution(spark, empty_folder).collect()
    assert len(rows) == 3 and {r.contracts for r in rows} == {0}


def test_presets_in_blocks(spark, monkeypatch):
    scored = spark.createDataFrame([(0.9, 0.9, 0.9, 0.9), (0.1, 0.1, 0.1, 0.1)], "price_anomaly double, supplier_concentration double, contract_splitting double, low_competition double")
    names = "preset_id bigint, preset_name string, price_weight double, concentration_weight double, splitting_weight double, competition_weight double"
    table = spark.createDataFrame([(i, "p", 0.5, 0.5, 0.5, 0.5) for i in range(25)], names)
    whole = sorted(map(tuple, presets.preset_level_counts(scored, table).collect()))
    monkeypatch.setattr(presets, "BLOCK_PRESETS", 10)
    assert sorted(map(tuple, presets.preset_level_counts(scored, table).collect())) == whole
    assert {r[2:] for r in whole} == {("GREEN", 1), ("YELLOW", 0), ("RED", 1)}
