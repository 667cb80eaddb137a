"""Windows of buyer-supplier pairs against a direct count, and which days need more than whole days."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG
from tenderscope.operators import splitting
from tenderscope.operators.risk import rule_table
from tenderscope.operators.rules import ALL_RULES
from tenderscope.operators.splitting import PAIR, SERIES_COLUMNS, _day_series, attach_pairs, pair_profile, pair_time_stats
from tests.frames import assert_same_rows

SCHEMA = "row_id bigint, customer_bin string, provider_bin bigint, accept_date timestamp_ntz, contract_sum double"
START = datetime.datetime(2023, 1, 1)


def test_windows_equal_a_direct_count(spark):
    rng = random.Random(3)
    # Made-up contracts, many of them 30 days apart almost to the hour.
    times = [START + datetime.timedelta(days=rng.choice([0, 1, 29, 30, 31, 60, 61, 200]), hours=rng.choice([0, 6, 12])) for _ in range(60)]
    rows = [(i, "b", i % 3, t, rng.choice([1000.0, 1500.0, 2000.5])) for i, t in enumerate(times)]
    found = pair_time_stats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.provider_bin, r.accept_date) for r in found) == sorted({(p, t) for _, _, p, t, _ in rows})
    reach = datetime.timedelta(days=30)
    for r in found:
        pair = [(i, t, x) for i, _, p, t, x in rows if p == r.provider_bin]
        held = np.array([x for _, t, x in pair if abs(t - r.accept_date) <= reach])
        assert r.window_contracts == len(held)
        assert r.window_cv == pytest.approx(held.std() / (held.mean() + 1e-6), abs=1e-9)
        assert r.round_share == pytest.approx(np.mean(held % 1000 == 0))
        assert r.forward_contracts == sum(t >= r.accept_date - reach for _, t, _ in pair)
        assert r.prev_ts == max((t for _, t, _ in pair if t < r.accept_date), default=None)
        assert r.min_row_id == min(i for i, t, _ in pair if t == r.accept_date)


def test_only_days_with_boundary_contracts_or_several_times_are_split(spark):
    at = {1: [0, 10, 25], 2: [0, 30], 3: [0, 0.5, 90]}
    dates = [(pair, START + datetime.timedelta(days=day)) for pair, days in at.items() for day in days]
    rows = [(i, "b", pair, date, 100.0) for i, (pair, date) in enumerate(dates)]
    days = _day_series(spark.createDataFrame(rows, SCHEMA), PAIR, DEFAULT_CONFIG)
    assert sorted((r.provider_bin, (r.day_first_ts - START).days) for r in days.where("split").collect()) == [(2, 0), (2, 30), (3, 0)]


def _made_up_contracts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        # Pair ("a", 1) has most of the contracts; some share a day, a time or lie 30 days apart.
        buyer, supplier = ("a", 1) if i % 3 else (rng.choice("ab"), rng.randrange(3))
        time = START + datetime.timedelta(days=rng.choice([0, 1, 5, 30, 31, 35, 60, 200]), hours=rng.choice([0, 0, 6]))
        rows.append((i, buyer, supplier, time, rng.choice([1000.0, 1500.0, 2000.5])))
    return spark.createDataFrame(rows, SCHEMA)


def test_busy_pairs_get_the_same_series_as_quiet_ones(spark, monkeypatch):
    valid = _made_up_contracts(spark)

    def found(busy):
        monkeypatch.setattr(splitting, "BUSY_PAIR", busy)
        return attach_pairs(valid, pair_profile(valid), True).select("row_id", "cp_contracts", *SERIES_COLUMNS).orderBy("row_id").toPandas()

    quiet, mixed, busy = found(1_000), found(30), found(0)
    assert len(quiet) == 120 and quiet["window_contracts"].max() > 30
    assert_same_rows(mixed, quiet)
    assert_same_rows(busy, quiet)


def test_contracts_are_shuffled_only_by_pair(spark):
    valid = _made_up_contracts(spark).withColumns({"lot_id": F.lit("lot"), "paid_sum": F.lit(1.0), "order_method_id": F.lit(1).cast("bigint")})
    plan = rule_table(valid).select("lot_id", *ALL_RULES)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "lot_id" in line]
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(scans) == 1
    assert shuffles and all("hashpartitioning(customer_bin" in line and "provider_bin" in line for line in shuffles)
