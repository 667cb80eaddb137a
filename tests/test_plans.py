"""Plan shape: pruned scans, no cartesian products, Python only in the forest."""

from __future__ import annotations

from tenderscope.operators.features import feature_table
from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.operators.risk import rule_table
from tenderscope.sources.tables import read_contract_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_contract_columns(spark, data_root):
    valid = valid_contracts(coerce_types(read_contract_rows(spark, f"{data_root}/sf0.001")))
    plan = _plan(valid)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("lot_name" not in line and "loaded_at" not in line for line in scan)


def test_rule_table_stays_in_the_jvm(spark, data_root):
    valid = valid_contracts(coerce_types(read_contract_rows(spark, f"{data_root}/sf0.001")))
    plan = _plan(rule_table(valid))
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_a_rule_reads_only_its_own_statistics(spark, data_root):
    valid = valid_contracts(coerce_types(read_contract_rows(spark, f"{data_root}/sf0.001")))
    single_source = _plan(rule_table(valid, ["single_source"]).select("row_id", "single_source"))
    assert "Exchange" not in single_source and "Join" not in single_source
    method = _plan(rule_table(valid, ["closed_market"]).select("row_id", "closed_market"))
    assert method.count("Join") == 1


def test_rows_meet_each_profile_key_once(spark, data_root):
    valid = valid_contracts(coerce_types(read_contract_rows(spark, f"{data_root}/sf0.001")))
    plan = feature_table(valid, ["provider_contracts", "provider_median_value"])._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "provider_bin" in line]
    # The statistics of a supplier are joined with each other, and then once with the rows.
    assert len(joins) == 2 and "LeftOuter" in joins[0] and "Inner" in joins[1]
