"""The batch job: read raw contract rows, validate, score, write, summarise.

``run_analysis`` is what a scheduler runs.  It fails fast when a required
column is missing, logs the number of valid rows, writes the scored table as
CSV (without ``row_id``) into a fresh committed run, and logs the risk summary
and the ten riskiest contracts.  The scored table is computed once, and returned
for further reports in the same session.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import materialize
from tenderscope.operators.ingest import check_required, coerce_types, valid_contracts
from tenderscope.operators.reports import risk_summary, summary_report, top_risks
from tenderscope.operators.risk import risk_scores
from tenderscope.sources.contract_files import read_contract_files
from tenderscope.sources.exports import results_csv, write_csv_run, write_report_run

log = logging.getLogger(__name__)


@dataclass
class BatchRun:
    results: DataFrame
    valid_count: int
    output_dir: str
    summary: dict
    top: list


def read_raw(spark: SparkSession, input_path: str, fmt: str = "parquet") -> DataFrame:
    """Raw contract rows from Parquet, or from CSV files with a header (all columns as text)."""
    if fmt == "csv":
        return read_contract_files(spark, input_path)
    return spark.read.parquet(input_path)


def ingest_contract_files(spark: SparkSession, path: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The typed valid contracts of the CSV files under ``path``, repeated records included."""
    return valid_contracts(coerce_types(read_contract_files(spark, path), cfg=cfg), cfg).drop("row_id")


def run_analysis(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    fmt: str = "parquet",
    cfg: RiskConfig = DEFAULT_CONFIG,
    report_dir: str | None = None,
) -> BatchRun:
    """Score the contracts under ``input_path``; ``report_dir`` also asks for the report as a text file."""
    raw = read_raw(spark, input_path, fmt)
    check_required(raw)
    valid = valid_contracts(coerce_types(raw, cfg=cfg), cfg)
    results = materialize(risk_scores(valid, (), cfg))
    n_valid = results.count()
    log.info("valid contracts: %d", n_valid)
    run_dir = write_csv_run(results_csv(results), output_dir)
    log.info("scored table written to %s", run_dir)
    if report_dir:
        started = datetime.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        log.info("report written to %s", write_report_run(summary_report(results, started), report_dir))
    summary = risk_summary(results).first().asDict()
    log.info("risk summary: %s", summary)
    top = [r.asDict() for r in top_risks(results, 10).collect()]
    for row in top:
        log.info("top risk: %s", row)
    return BatchRun(results, n_valid, run_dir, summary, top)
