"""Typing and validation of dirty cells."""

from __future__ import annotations

import datetime as dt
import re

from tenderscope.config import RiskConfig
from tenderscope.operators.ingest import coerce_types, rejected_rows, valid_contracts
from tenderscope.operators.profiles import provider_profile
from tests.helpers import pair_rows, raw_table

# Made-up dirty rows covering leading zeros, junk, comma decimals and impossible dates.
DIRTY = [
    ("a", "0987654321", "007", "100.5", "50", "2023-02-03", "1"),
    ("b", "12.0", "C1", "200", "oops", "03.02.2023", "6"),
    ("c", "13", None, "300", "-5", "2023-02-03 10:30:00", None),
    ("a", "12", "C1", "400", None, "2023-02-04", "x"),
    ("e", "abc", "C1", "100", "0", "2023-02-03", "1"),
    ("f", "12", "C1", "0", "0", "2023-02-03", "1"),
    ("g", "12", "C1", "-1", "0", "2023-02-03", "1"),
    ("h", "12", "C1", "NaN", "0", "2023-02-03", "1"),
    ("i", "12", "C1", "100", "0", "31.02.2023", "1"),
    ("j", "12.5", "C1 ", "1.5e3", "12 500,00", "2023-02-28 24:00:00", "2.5"),
    ("k", " 12 ", "C1 ", "inf", "1e400", "2023-02-28 23:59:59", "7.0"),
]


def test_dirty_rows(spark):
    valid = valid_contracts(coerce_types(raw_table(spark, DIRTY))).orderBy("row_id").collect()
    got = [tuple(r)[1:] for r in valid]
    d = dt.datetime
    assert got == [
        ("a", 987654321, "007", 100.5, 50.0, d(2023, 2, 3), 1),
        ("b", 12, "C1", 200.0, 0.0, d(2023, 2, 3), 6),
        ("c", 13, "nan", 300.0, -5.0, d(2023, 2, 3, 10, 30), None),
        ("a", 12, "C1", 400.0, 0.0, d(2023, 2, 4), None),
    ]


def test_rejections_cover_every_other_row(spark):
    raw = raw_table(spark, DIRTY)
    reasons = {r.row_id: r.reason for r in rejected_rows(raw).collect()}
    assert reasons == {
        5: "no_provider", 6: "bad_amount", 7: "bad_amount", 8: "bad_amount", 9: "no_date",
        10: "no_date", 11: "bad_amount",
    }
    kept = {r.row_id for r in valid_contracts(coerce_types(raw)).collect()}
    assert kept.isdisjoint(reasons) and kept | set(reasons) == set(range(1, len(DIRTY) + 1))


def test_provider_without_methods_has_null_mode(spark):
    prof = provider_profile(valid_contracts(coerce_types(raw_table(spark, DIRTY))))
    modes = {r.provider_bin: r.provider_common_method for r in prof.collect()}
    assert modes[13] is None and modes[12] == 6


def test_contracts_without_a_buyer(spark):
    raw = raw_table(spark, pair_rows([5], ["2023-01-01"]) + pair_rows([6], ["2023-01-01"], customer=None))
    named = RiskConfig(pool_missing_customers=False)
    assert valid_contracts(coerce_types(raw)).count() == 2
    assert valid_contracts(coerce_types(raw, cfg=named), named).count() == 1


def test_the_typing_scan_can_be_compiled(spark, data_root, capsys):
    valid_contracts(coerce_types(spark.read.parquet(f"{data_root}/sf0.001/contract_rows.parquet"))).explain("codegen")
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
