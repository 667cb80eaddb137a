"""Every deterministic job agrees with the SQL of its expected result, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from tenderscope.plans import jobs
from tenderscope.sql import expected_result_sql
from tests.frames import assert_same_rows

JOB_NAMES = {"valid_contracts": "valid_contract_rows"}
TABLES = ("contract_rows", "upload_lines", "weight_presets")


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(expected_result_sql()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_expected_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    job = getattr(jobs, JOB_NAMES.get(name, name))
    got = job(spark, base).toPandas()
    want = _duck(base, expected_result_sql()[name])
    assert_same_rows(got, want, rel=1e-7, abs_tol=1e-7)
