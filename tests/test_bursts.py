"""Bursts, contracts without a buyer, and changes between two runs, on small tables."""

from __future__ import annotations

from tenderscope.config import RiskConfig
from tenderscope.operators.bursts import pair_bursts
from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.operators.reports import level_changes
from tests.helpers import daily, pair_rows, raw_table


def bursts(spark, rows):
    found = pair_bursts(valid_contracts(coerce_types(raw_table(spark, rows)))).orderBy("burst_start", "burst_end")
    return [(str(r.burst_start)[:10], str(r.burst_end)[:10], r.contracts, round(r.total_value, 6), round(r.amount_cv, 9), r.round_share) for r in found.collect()]


def test_equal_windows_are_one_burst(spark):
    assert bursts(spark, pair_rows([100.5] * 5, daily(5))) == [("2023-01-01", "2023-01-05", 5, 502.5, 0.0, 0.0)]
    assert bursts(spark, pair_rows([100.5] * 4, daily(4))) == [] == bursts(spark, [])


def test_windows_that_overlap_stay_apart(spark):
    # Five contracts in January and one on 3 February, which is within 30 days of those from 4 January on.
    found = bursts(spark, pair_rows([7.0] * 6, [*daily(5), "2023-02-03"]))
    assert [b[:3] for b in found] == [("2023-01-01", "2023-01-05", 5), ("2023-01-01", "2023-02-03", 6)]


def test_only_missing_buyers_are_left_out(spark):
    rows = [("L", "1", customer, 5, 5, "2023-01-01", 1) for customer in (None, "nan", "", "C")]
    cfg = RiskConfig(pool_missing_customers=False)
    named = valid_contracts(coerce_types(raw_table(spark, rows), cfg=cfg), cfg)
    assert sorted(r.customer_bin for r in named.collect()) == ["", "C", "nan"]


def test_changes_lead_from_one_run_to_the_next(spark):
    schema = "row_id bigint, risk_level string, risk_score double"
    previous = {1: ("GREEN", 0.1), 2: ("GREEN", 0.2), 3: ("RED", 0.7), 4: (None, None)}
    current = {1: ("GREEN", 0.15), 2: ("YELLOW", 0.4), 3: (None, None), 4: (None, None), 5: ("RED", 0.8)}
    tables = [spark.createDataFrame([(i, *v) for i, v in run.items()], schema) for run in (previous, current)]
    changes = level_changes(*tables).collect()
    assert {r.row_id for r in changes} == {2, 3, 5}
    levels = {i: v[0] for i, v in previous.items()} | {r.row_id: r.risk_level for r in changes}
    assert levels == {i: v[0] for i, v in current.items()}
