"""Reports over a small scored table, with values worked out by hand."""

from __future__ import annotations

import pytest

from tenderscope.operators import reports

SCHEMA = (
    "row_id bigint, lot_id string, provider_bin bigint, customer_bin string, contract_sum double, accept_date timestamp_ntz, "
    "price_anomaly double, supplier_concentration double, contract_splitting double, low_competition double, "
    "risk_score double, risk_level string"
)


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up contracts: two RED, one YELLOW, one GREEN.
    rows = [
        (1, "L1", 1, "A", 100.0, "2023-01-05", 0.9, 0.9, 0.7, 0.6, 0.8, "RED"),
        (2, "L2", 1, "B", 50.0, "2023-02-01", 0.4, 0.9, 0.7, 0.9, 0.7, "RED"),
        (3, "L3", 2, "A", 10.0, "2023-01-20", 0.5, 0.5, 0.5, 0.5, 0.5, "YELLOW"),
        (4, "L4", 2, "A", 1.0, "2023-02-02", 0.0, 0.0, 0.2, 0.1, 0.1, "GREEN"),
    ]
    table = spark.createDataFrame(rows, SCHEMA.replace("timestamp_ntz", "string"))
    return table.withColumn("accept_date", table.accept_date.cast("timestamp_ntz")).cache()


def _rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_levels(scored):
    assert _rows(reports.risk_summary(scored)) == [(4, 2, 1, 1, 50.0, 25.0, 25.0, pytest.approx(0.525))]
    assert _rows(reports.risk_level_distribution(scored)) == [("RED", 2), ("GREEN", 1), ("YELLOW", 1)]
    assert [(r[0], r[3]) for r in _rows(reports.risk_histogram(scored, 10), "bin")] == [(1, 1), (5, 1), (7, 1), (8, 1)]
    assert _rows(reports.monthly_risk(scored), "month") == [("2023-01", 0, 1, 1), ("2023-02", 1, 0, 1)]
    assert _rows(reports.value_at_risk(scored)) == [(2, 150.0)]


def test_factors(scored):
    averages = dict(_rows(reports.factor_averages(scored)))
    assert list(averages.values()) == pytest.approx([0.45, 0.575, 0.525, 0.525])
    assert [pct for _, pct in _rows(reports.factor_prevalence(scored))] == [50.0, 100.0, 100.0, 100.0]


def test_top_lists(scored):
    assert [r[:2] for r in _rows(reports.top_risks(scored, 3), "rank")] == [(1, 1), (2, 2), (3, 3)]
    red = _rows(reports.high_risk_contracts(scored), "rank")
    assert [(r[1], r[-1]) for r in red] == [
        (1, "Price, Concentration, Splitting, Competition"), (2, "Concentration, Splitting, Competition")
    ]


def test_rollups(scored):
    assert _rows(reports.provider_risk_rollup(scored), "provider_bin") == [
        (1, 2, 0, 0, 2, 150.0, 0.8, pytest.approx(0.75)), (2, 2, 1, 1, 0, 0.0, 0.5, pytest.approx(0.3))
    ]
    assert _rows(reports.customer_risk_rollup(scored), "customer_bin") == [
        ("A", 3, 1, 1, 1, 100.0, 0.8, pytest.approx(1.4 / 3)), ("B", 1, 0, 0, 1, 50.0, 0.7, 0.7)
    ]


def test_summary_report(scored):
    lines = [line for _, line in _rows(reports.summary_report(scored, "2024-01-01 00:00:00", 2), "line_no")]
    for line in ("Contracts scored: 4", "RED: 2 (50.0%)", "Mean risk score: 0.525", "Total RED value: 150.00 KZT"):
        assert line in lines
    assert lines[-2:] == ["Lot L1: risk 0.800, 100 KZT", "Lot L2: risk 0.700, 50 KZT"]
