"""Contract records from CSV files: fields that span lines, columns in any order, missing columns."""

from __future__ import annotations

import csv
import os
import random

import pytest

from tenderscope.config import REQUIRED_COLUMNS
from tenderscope.plans.batch import ingest_contract_files
from tenderscope.sources.contract_files import read_contract_files


def _write(path, columns, rows, mark="", end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(mark)
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(columns)
        writer.writerows(rows)


def test_cells_come_back_as_written(spark, scratch):
    # Made-up cells with every sign that means something in CSV.
    rng = random.Random(3)
    cell = lambda: "".join(rng.choices(['"', ",", "\n", " ", "a", "0", "é", "\t"], k=rng.randrange(6)))
    want = []
    for i in range(6):
        columns = [*REQUIRED_COLUMNS, "lot_name", "", "region"][: 7 + i % 4]
        rng.shuffle(columns)
        rows = [[cell() for _ in columns] for _ in range(40)]
        want += [tuple(row[columns.index(c)] or None for c in REQUIRED_COLUMNS) for row in rows]
        _write(f"{scratch}/{i}.csv", columns, rows, "﻿" if i == 2 else "", "\r\n" if i == 3 else "\n")
    open(f"{scratch}/empty.csv", "w").close()
    got = read_contract_files(spark, scratch)
    assert sorted(map(tuple, got.select(*REQUIRED_COLUMNS).collect()), key=str) == sorted(want, key=str)
    assert got.select("row_id").distinct().count() == 240


def test_valid_contracts_of_files(spark, scratch):
    # Made-up records: a repeated one counts twice, empty texts are missing, bad rows are dropped.
    good = ["", "007", "", "1e3", "x", "01.02.2023", "6.0"]
    _write(f"{scratch}/a.csv", REQUIRED_COLUMNS, [good, good, ["L", "1", "C", "0", "1", "2023-01-01", "1"]])
    got = [tuple(r)[:5] + tuple(r)[6:] for r in ingest_contract_files(spark, scratch).collect()]
    assert got == [("nan", 7, "nan", 1000.0, 0.0, 6)] * 2


def test_a_missing_column_is_named(spark, scratch):
    _write(f"{scratch}/a.csv", REQUIRED_COLUMNS, [])
    assert ingest_contract_files(spark, scratch).count() == 0
    _write(f"{scratch}/b.csv", [c for c in REQUIRED_COLUMNS if c != "paid_sum"], [["1"] * 6])
    with pytest.raises(ValueError, match="paid_sum in .*b.csv"):
        read_contract_files(spark, scratch)
    os.makedirs(f"{scratch}/none")
    open(f"{scratch}/none/x.csv", "w").close()
    assert read_contract_files(spark, f"{scratch}/none").count() == 0
