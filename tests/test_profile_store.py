"""Profiles merged from stored days against profiles of all contracts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderscope.operators.ingest import coerce_types, valid_contracts
from tenderscope.plans.profile_store import SIDES, add_days, stored_profiles


def check(profiles, valid):
    """Every profile against the contracts of its entity, at the errors that the sketches allow."""
    got = {(r.side, r.entity): r for r in profiles.collect()}
    for side, (entity, partner) in SIDES.items():
        groups = valid[valid[entity].notna()].groupby(entity)
        names = {k: str(int(k)) if side == "method" else str(k) for k in groups.groups}
        assert set(names.values()) == {e for s, e in got if s == side}
        for key, rows in groups:
            r, x = got[side, names[key]], np.sort(rows["contract_sum"].to_numpy())
            n, partners = len(x), rows[partner].nunique()
            assert r.contracts == n and (r.total_value, r.avg_value) == pytest.approx((x.sum(), x.mean()))
            assert r.std_value == (pytest.approx(x.std(ddof=1), rel=1e-6, abs=1e-6) if n > 1 else None)
            assert r.q1 <= r.median <= r.q3
            for value, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
                low, high = np.searchsorted(x, value, "left") + 1, np.searchsorted(x, value, "right")
                slack = max(1, 0.01 * n)
                assert high >= low and low - slack <= share * n <= high + slack
            assert abs(r.partners - partners) <= (0.05 * partners if partners > 100 else 5) and r.partners >= 1


def test_days_in_any_order_and_again(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.01/contract_rows.parquet")
    typed = coerce_types(raw, ["loaded_at"]).persist()
    late = F.col("loaded_at") >= "2022-01-01"
    # A day with half of its contracts and others besides is replaced when it is run again.
    day = F.col("loaded_at").cast("date") == "2021-06-01"
    add_days(typed.where(day & (F.col("row_id") % 2 == 0)), scratch)
    for part in (late, ~late, day):
        add_days(typed.where(part), scratch)
    valid = valid_contracts(typed).toPandas()
    check(stored_profiles(spark, scratch), valid)

    # A day whose contracts have all turned out to be invalid has no share any more.
    add_days(typed.where(day).withColumn("contract_sum", F.lit(0.0)), scratch)
    check(stored_profiles(spark, scratch), valid[valid["loaded_at"].dt.strftime("%Y-%m-%d") != "2021-06-01"])
