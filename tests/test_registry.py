"""Registry records in force, and reports by region, on small tables worked out by hand."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from tenderscope.operators.registry import regional_cases, regional_risk_report, with_organisations
from tenderscope.sources.exports import CASE_CSV_SCHEMA, latest_run, read_csv_run, write_case_files

REGISTRY = "record_id bigint, bin string, name string, region string, valid_from date"
RESULTS = (
    "row_id bigint, lot_id string, customer_bin string, provider_bin bigint, contract_sum double, accept_date timestamp_ntz, "
    "price_anomaly double, supplier_concentration double, contract_splitting double, low_competition double, risk_score double, risk_level string"
)
day = lambda month, at=1: datetime.date(2023, month, at)


def located(spark):
    # Made-up organisations: a buyer that moves, one corrected on the same day, one that loses its region.
    buyers = [(9, "A", "Old", "North", day(1)), (2, "A", "New", "South", day(6)), (3, "B", "Wrong", "East", day(1)), (4, "B", "Right", "", day(1)), (5, "C", "C", "North", day(1)), (6, "C", None, None, day(3))]
    suppliers = [(1, "007", "Seven", "North", day(1)), (2, "7.0", "Seven Ltd", "South", day(6)), (3, "x", "Junk", "North", day(1))]
    contracts = [
        ("A", 7, 1.0, datetime.datetime(2023, 5, 31, 23, 59), "RED"), ("A", 7, 2.0, datetime.datetime(2023, 6, 1), "GREEN"), ("A", 8, 4.0, datetime.datetime(2023, 7, 1), "RED"),
        ("A", 7, 8.0, datetime.datetime(2022, 12, 31), "RED"), ("B", 7, 16.0, datetime.datetime(2023, 2, 1), "RED"), ("C", 7, 32.0, datetime.datetime(2023, 4, 1), "YELLOW"), ("nan", 7, 64.0, datetime.datetime(2023, 4, 1), "RED"),
    ]
    rows = [(i, f"L{i}", c, p, x, at, 0.9, 0.1, 0.6, 0.5, 0.25, level) for i, (c, p, x, at, level) in enumerate(contracts)]
    return with_organisations(spark.createDataFrame(rows, RESULTS), spark.createDataFrame(buyers, REGISTRY), spark.createDataFrame(suppliers, REGISTRY))


def test_regions_on_the_date_of_a_contract(spark):
    got = {r.region: tuple(r)[1:] for r in regional_risk_report(located(spark)).collect()}
    assert got == {
        "North": (1, 1.0, 1.0, 1, 1.0, 0.25), "South": (2, 6.0, 2.0, 1, 4.0, 0.25), "": (1, 16.0, 0.0, 1, 16.0, 0.25), None: (3, 104.0, 0.0, 2, 72.0, 0.25),
    }
    assert regional_risk_report(located(spark).where("false")).count() == 0


def test_case_files_by_region(spark, scratch):
    cases = regional_cases(located(spark))
    names = {r.row_id: (r.region, r.buyer_name, r.supplier_name, r.risk_indicators) for r in cases.collect()}
    both = "Price, Splitting"
    assert names == {0: ("North", "Old", "Seven", both), 2: ("South", "New", None, both), 3: (None, None, None, both), 4: ("", "Right", "Seven", both), 6: (None, None, "Seven", both)}
    for part in (cases, cases.where(F.col("row_id") < 4), cases.where("false")):
        write_case_files(part, scratch)
        read = read_csv_run(spark, scratch, CASE_CSV_SCHEMA)
        assert sorted(map(tuple, read.select(*part.columns).collect())) == sorted(map(tuple, part.collect()))
    write_case_files(cases, scratch)
    assert {"of_region=North", "of_region=South"} < set(os.listdir(latest_run(spark, scratch).removeprefix("file:")))
