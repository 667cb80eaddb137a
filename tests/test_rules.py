"""Hand-worked cases for the rules, the components and the level bands."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tenderscope.config import RiskConfig
from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.operators.reports import risk_indicators_column
from tenderscope.operators.risk import risk_level, risk_scores, rule_table, score_contracts
from tenderscope.functions.frames import round3
from tests.frames import assert_same_rows
from tests.helpers import daily, pair_rows, raw_table


def _rules(spark, rows):
    return rule_table(valid_contracts(coerce_types(raw_table(spark, rows))), features=["price_category"]).orderBy("row_id")


def _col(df, name):
    return [r[0] for r in df.select(name).collect()]


@pytest.mark.parametrize("n,expected", [(4, 0.0), (5, 0.625), (8, 0.95)])
def test_similar_amount_bursts(spark, n, expected):
    df = _rules(spark, pair_rows([100.5] * n, daily(n)))
    assert _col(df, "similar_amounts") == pytest.approx([expected] * n)


@pytest.mark.parametrize("huge_on", ["2022-06-01", "2022-12-02 06:00:00", "2023-01-31 18:00:00", "2023-09-01"])
def test_window_spread_ignores_a_huge_contract_outside_it(spark, huge_on):
    dates = [f"2023-01-{d:02d} 12:00:00" for d in (1, 1, 2, 3, 4, 4)]
    df = _rules(spark, pair_rows([700, 1300] * 3 + [1e12], [*dates, huge_on]))
    first = df.where("row_id <= 2")
    assert _col(first, "window_contracts") == [6, 6]
    assert _col(first, "window_cv") == pytest.approx([0.3] * 2, abs=1e-7)


def test_alternating_amounts_and_rapid_sequence(spark):
    df = _rules(spark, pair_rows([70, 130, 70, 130, 70, 130], daily(6)))
    assert _col(df, "window_cv") == pytest.approx([0.3] * 6, abs=1e-6)
    assert _col(df, "contract_splitting") == pytest.approx([0.5, 0.6, 0.6, 0.6, 0.6, 0.6])


@pytest.mark.parametrize("last,expected", [(90000, 0.7), (90001, 0.0)])
def test_round_amount_share(spark, last, expected):
    df = _rules(spark, pair_rows([1000, 2000, 5000, 20000, last], daily(5)))
    assert _col(df, "round_amounts") == pytest.approx([expected] * 5)


def test_forward_count_has_no_upper_bound(spark):
    dates = ["2023-01-01", "2023-01-02", "2023-06-01", "2023-09-01", "2023-12-01", "2024-03-01"]
    df = _rules(spark, pair_rows([100.5] * 6, dates))
    assert _col(df, "forward_contracts") == [6, 6, 4, 3, 2, 1]
    assert _col(df, "contract_splitting") == pytest.approx([0, 0.6, 0, 0, 0, 0])


@pytest.mark.parametrize("last,expected", [("2023-01-31 00:00:00", 0.625), ("2023-01-31 00:00:01", 0.0)])
def test_window_edges_are_inclusive_to_the_microsecond(spark, last, expected):
    dates = ["2023-01-01 00:00:00"] * 4 + [last]
    df = _rules(spark, pair_rows([100.5] * 5, dates))
    assert _col(df, "contract_splitting") == pytest.approx([expected] * 5)


def test_same_timestamp_rows_follow_row_id(spark):
    dates = ["2023-01-01", "2023-01-05", "2023-01-05", "2023-01-09 12:00:00"]
    df = _rules(spark, pair_rows([10, 20, 30, 40], dates))
    assert _col(df, "days_since_last") == [None, 4, 0, 4]


@pytest.mark.parametrize("last,expected", [("2024-01-02", 0.9), ("2024-01-01 23:00:00", 1.0)])
def test_long_term_exclusive_boundary(spark, last, expected):
    df = _rules(spark, pair_rows([100, 200], ["2023-01-01", last]))
    assert _col(df, "supplier_concentration") == pytest.approx([expected] * 2)


def test_method_price_statistics(spark):
    rows = [(f"L{i}", str(100 + i), f"C{i}", a, a, "2023-01-01", "1") for i, a in enumerate([10, 20, 30, 40, 1000])]
    df = _rules(spark, rows)
    assert [round(v, 3) for v in _col(df, "stat_score")] == [0.015, 0.008, 0.0, 0.008, 0.741]
    assert _col(df, "above_fence") == [False, False, False, False, True]
    assert _col(df, "is_extreme") == [False, False, False, False, True]


def test_price_deciles(spark):
    amounts = [1] * 6 + [2, 3, 4, 5, 6]
    rows = [(f"L{i}", str(100 + i), f"C{i}", a, a, "2023-01-01", "1") for i, a in enumerate(amounts)]
    df = _rules(spark, rows)
    assert _col(df, "price_category") == [0] * 7 + [1, 2, 3, 4]


@pytest.mark.parametrize("n,expected", [(51, 0.9), (50, 0.7)])
def test_closed_market(spark, n, expected):
    rows = [(f"L{i}", str(100 + i % 4), f"C{i}", 1000 + i, 0, "2023-01-01", "1") for i in range(n)]
    df = _rules(spark, rows)
    assert set(_col(df, "low_competition")) == {expected}


def test_high_win_rate(spark):
    rows = [(f"L{i}", p, f"C{i}", 1000 + i, 0, "2023-01-01", "1") for i, p in enumerate("AAABC")]
    rows = [(lot, str(ord(p)), c, a, pd, d, m) for lot, p, c, a, pd, d, m in rows]
    df = _rules(spark, rows)
    assert _col(df, "high_win_rate") == pytest.approx([0.6, 0.6, 0.6, 0.0, 0.0])


def test_levels_and_rounding(spark):
    df = spark.createDataFrame([(0.30,), (0.3004,), (0.65,), (0.6504,), (-0.02,)], "b double")
    out = df.select(risk_level(F.col("b")).alias("lv"), round3(F.col("b")).alias("r")).collect()
    assert [r.lv for r in out] == ["GREEN", "YELLOW", "YELLOW", "RED", None]
    assert [r.r for r in out] == pytest.approx([0.3, 0.3, 0.65, 0.65, -0.02])


def test_indicators_leave_no_blanks(spark):
    df = spark.createDataFrame(
        [(0.9, 0.2, 0.7, 0.5), (0.0, 0.0, 0.0, 0.0)],
        "price_anomaly double, supplier_concentration double, contract_splitting double, low_competition double",
    )
    assert [r[0] for r in df.select(risk_indicators_column()).collect()] == ["Price, Splitting", ""]


def test_the_rules_score_contracts_without_their_lot_and_payment(spark):
    valid = valid_contracts(coerce_types(raw_table(spark, pair_rows([100.5] * 6, daily(6)))))
    cfg = RiskConfig(use_forest=False)
    whole, slim = (risk_scores(rows, (), cfg).orderBy("row_id").toPandas() for rows in (valid, valid.drop("lot_id", "paid_sum")))
    assert slim["risk_score"].min() > 0
    assert_same_rows(slim, whole.drop(columns=["lot_id", "paid_sum"]))


def test_scores_are_stored_with_the_wanted_columns_only(spark):
    valid = valid_contracts(coerce_types(raw_table(spark, pair_rows([100.5, 250.25, 90.0, 4000.0, 77.0, 61.5], daily(6)))))
    whole, slim = (score_contracts(valid, **keep).orderBy("row_id") for keep in ({}, {"keep": ["contract_sum"]}))
    assert {"lot_id", "customer_bin", "accept_date"}.isdisjoint(slim.columns)
    assert_same_rows(slim.toPandas(), whole.select(slim.columns).toPandas())
