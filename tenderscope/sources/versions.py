"""Tables that belong together, such as a fitted model, stored under a version.

A version becomes the latest one only after all of its tables are written, and
earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenderscope.sources.exports import commit_run, latest_run, new_run_id


def save_version(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> str:
    """Store ``tables`` as a new version under ``folder``; returns the folder of the version."""
    run_id = new_run_id()
    version = f"{folder.rstrip('/')}/_runs/{run_id}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{version}/{name}")
    commit_run(spark, folder, run_id, version)
    return version


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The folder of the latest version under ``folder``, or none if nothing is stored there yet."""
    try:
        return latest_run(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
