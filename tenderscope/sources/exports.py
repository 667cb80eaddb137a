"""CSV and text exports that a rerun replaces whole.

Each write goes to a fresh run folder under ``_runs`` in the target and, only
after Spark has committed it, a marker naming the run is written under
``_committed``.  ``read_csv_run`` takes the newest committed run, so a stopped
run is never seen, a rerun is never doubled, and no earlier output has to be
deleted.  Spark skips folders whose names start with an underscore, so a plain
read of the target never mixes runs.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# What an empty text reads as before it becomes empty again; a missing value has no quotes and reads as null.
EMPTY_TEXT = "\u0001"

# Write and read options shared by every export: quoted texts keep their
# commas, quotes, line breaks and surrounding spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

FILE_RECORDS = 1_000_000

SCORED_CSV_SCHEMA = (
    "lot_id string, provider_bin bigint, customer_bin string, contract_sum double, paid_sum double, "
    "accept_date timestamp_ntz, order_method_id bigint, price_anomaly double, supplier_concentration double, "
    "contract_splitting double, low_competition double, risk_score double, risk_level string"
)
HIGH_RISK_CSV_SCHEMA = (
    "lot_id string, provider_bin bigint, customer_bin string, contract_sum double, risk_score double, "
    "risk_indicators string"
)

CASE_CSV_SCHEMA = (
    "row_id bigint, region string, lot_id string, customer_bin string, buyer_name string, provider_bin bigint, supplier_name string, "
    "contract_sum double, accept_date timestamp_ntz, risk_score double, risk_indicators string"
)


def new_run_id() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def write_csv_run(df: DataFrame, target: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header into a new run under ``target``; returns the run folder."""
    out = df.coalesce(1) if single_file else df
    # A record may span lines, so a file is read by one task: no file gets too large for that.
    return _write_run(out, target, "csv", CSV_OPTIONS if single_file else {**CSV_OPTIONS, "maxRecordsPerFile": str(FILE_RECORDS)})


def write_case_files(cases: DataFrame, target: str) -> str:
    """Write each region's cases into a folder of their own, in a new run under ``target``; returns the run folder."""
    # The region stays in the files too: a folder name can't tell a missing region from an empty one.
    return _write_run(cases.withColumn("of_region", F.col("region")), target, "csv", CSV_OPTIONS, ["of_region"])


def write_report_run(report: DataFrame, target: str) -> str:
    """Write the lines of a text report, in order, as one file into a new run under ``target``."""
    return _write_run(report.coalesce(1).sortWithinPartitions("line_no").select("line"), target, "text", {})


def _write_run(df: DataFrame, target: str, fmt: str, options: dict[str, str], folders: Sequence[str] = ()) -> str:
    run_id = new_run_id()
    run_dir = f"{target.rstrip('/')}/_runs/{run_id}"
    df.write.format(fmt).options(**options).partitionBy(*folders).mode("errorifexists").save(run_dir)
    commit_run(df.sparkSession, target, run_id, run_dir)
    return run_dir


def commit_run(spark: SparkSession, target: str, run_id: str, run_dir: str) -> None:
    """Make a run that is written in full the newest one of ``target``."""
    marker = spark.createDataFrame([(run_id, run_dir)], "run_id string, path string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{target.rstrip('/')}/_committed/{run_id}")


def latest_run(spark: SparkSession, target: str) -> str:
    """The folder of the newest committed run under ``target``."""
    markers = spark.read.schema("run_id string, path string").json(f"{target.rstrip('/')}/_committed/*")
    row = markers.agg(F.max_by("path", "run_id").alias("path")).first()
    if row is None or row["path"] is None:
        raise FileNotFoundError(f"no committed export under {target}")
    return row["path"]


def read_csv_run(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the newest committed run of ``target`` with the given schema, as it was written."""
    rows = spark.read.options(**CSV_OPTIONS, multiLine="true", emptyValue=EMPTY_TEXT).schema(schema).csv(latest_run(spark, target))
    texts = [field.name for field in rows.schema if isinstance(field.dataType, StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in texts})


def read_report_run(spark: SparkSession, target: str) -> DataFrame:
    """The lines of the newest committed text report of ``target``, numbered from 1."""
    whole = spark.read.text(latest_run(spark, target), wholetext=True)
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    return whole.select(F.posexplode(lines).alias("at", "line")).select((F.col("at") + 1).cast("int").alias("line_no"), "line")


def results_csv(scored: DataFrame) -> DataFrame:
    """The downloadable scored table: the 13 published columns, no row number."""
    return scored.select(*[f.split(" ")[0] for f in SCORED_CSV_SCHEMA.split(", ")])


def high_risk_csv(top_red: DataFrame) -> DataFrame:
    """The downloadable high-risk list, in rank order."""
    return top_red.orderBy("rank").select(*[f.split(" ")[0] for f in HIGH_RISK_CSV_SCHEMA.split(", ")])
