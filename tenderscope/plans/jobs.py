"""Ready-to-run jobs: each takes a session and the folder holding the Parquet tables.

Every job reads the whole of its tables and returns a DataFrame; nothing is
sampled or capped except where the limit is the report itself (top-k lists).
Jobs that write files put them under the session's checkpoint directory, the
shared folder a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import materialize, shared_folder
from tenderscope.operators import approx, features, profiles, registry, reports, splitting
from tenderscope.operators.bursts import pair_bursts
from tenderscope.operators.forest import fit_forest, score_forest
from tenderscope.operators.ingest import coerce_types, rejected_rows, valid_contracts
from tenderscope.operators.price import MODEL_FEATURES, SCALED_FEATURES, forest_labels, ml_risk, robust_scale
from tenderscope.operators.registry import with_organisations
from tenderscope.operators.risk import risk_level, rounded_scores, rule_table, score_contracts
from tenderscope.operators.rules import RULE_COLUMNS
from tenderscope.plans import presets as preset_plans
from tenderscope.plans import uploads as upload_plans
from tenderscope.plans.batch import run_analysis
from tenderscope.plans.price_model import fit_price_model, score_with_model
from tenderscope.plans.profile_store import add_days, last_day, stored_profiles
from tenderscope.sources import exports
from tenderscope.sources.tables import (
    BUYER_REGISTRY,
    CONTRACT_ROWS,
    SUPPLIER_REGISTRY,
    read_contract_rows,
    read_table,
    read_upload_lines,
    read_weight_presets,
    table_path,
)
from tenderscope.sources.uploads import parse_upload_files as parse_uploads
from tenderscope.sources.uploads import rejected_upload_files
from tenderscope.sources.versions import latest_version
from tenderscope.streaming.prices import freeze_price_statistics, run_price_screening
from tenderscope.streaming.splitting import run_splitting_stream
from tenderscope.streaming.validated import run_validated_stream

DEFAULT_PRESET = 1
#: Contract rows loaded since then are those that have arrived after the last full screening.
LATEST_LOAD = "2024-01-01 00:00:00"


def output_folder(spark: SparkSession, name: str) -> str:
    """A folder for job output in storage that all executors share."""
    return f"{shared_folder(spark)}/tenderscope/{name}"


# Shared inputs ----------------------------------------------------------------------

def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_contracts(coerce_types(read_contract_rows(spark, base_dir)))


def _valid_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid rows with their lineage cut, for jobs that aggregate them several times."""
    return materialize(_valid(spark, base_dir))


def _scored(
    spark: SparkSession, base_dir: str, cfg: RiskConfig = DEFAULT_CONFIG, keep: Sequence[str] = features.VALID_COLUMNS
) -> DataFrame:
    return score_contracts(_valid(spark, base_dir), (), cfg, keep)


def _results(spark: SparkSession, base_dir: str, keep: Sequence[str] = features.VALID_COLUMNS) -> DataFrame:
    """The published scores, with ``row_id`` and the columns of a contract that a report reads."""
    return rounded_scores(_scored(spark, base_dir, keep=keep))


# Ingest -----------------------------------------------------------------------------

def coerce_contract_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return coerce_types(read_contract_rows(spark, base_dir))


def valid_contract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _valid(spark, base_dir)


def rejected_contract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the quarantine table (raw text beside the reason) and returns row_id and reason."""
    quarantine = rejected_rows(read_contract_rows(spark, base_dir))
    target = output_folder(spark, "rejected_contract_rows")
    run = f"{target}/run={exports.new_run_id()}"
    quarantine.write.mode("errorifexists").parquet(run)
    return spark.read.parquet(run).select("row_id", "reason")


def rejected_row_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rejected_row_summary(rejected_rows(read_contract_rows(spark, base_dir)))


# Features and profiles ----------------------------------------------------------------

def _features(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The named features of every valid contract; nothing else is computed."""
    return features.feature_table(_valid(spark, base_dir), columns).select("row_id", *columns)


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, *features.CALENDAR_COLUMNS)


def price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, *features.PRICE_COLUMNS)


def price_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, "price_category")


def provider_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.provider_profile(_valid_once(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.customer_profile(_valid_once(spark, base_dir))


def pair_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return splitting.pair_profile(_valid(spark, base_dir))


def method_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.method_profile(_valid(spark, base_dir))


def provider_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.provider_market_share(_valid(spark, base_dir))


def method_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiles.method_price_stats(_valid_once(spark, base_dir))


def attach_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_table(_valid(spark, base_dir), features.ATTACHED_COLUMNS).select(*features.ATTACHED_COLUMNS)


def concentration_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, *features.RATIO_COLUMNS)


def provider_win_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, "provider_win_rate")


def contract_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_table(_valid(spark, base_dir)).select(*features.FEATURE_COLUMNS)


# Pair series ------------------------------------------------------------------------

def days_since_last(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, "prev_date", "days_since_last")


def pair_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, "window_contracts", "window_cv", "round_share")


def pair_forward_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir, "forward_contracts")


def pair_burst_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_bursts(_valid_once(spark, base_dir))


# Rules and components -----------------------------------------------------------------

def _rule_job(*rules: str):
    """A job that computes the named rules and only the statistics that they read."""

    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return rule_table(_valid(spark, base_dir), rules).select("row_id", *rules)

    return job


rule_count_concentration = _rule_job("count_concentration")
rule_customer_dependency = _rule_job("customer_dependency")
rule_value_concentration = _rule_job("value_concentration_score")
rule_long_term_exclusive = _rule_job("long_term_exclusive", "long_term_score")
rule_market_dominance = _rule_job("market_dominance")
supplier_concentration = _rule_job("supplier_concentration")
rule_similar_amounts = _rule_job("similar_amounts")
rule_round_amounts = _rule_job("round_amounts")
rule_rapid_sequence = _rule_job("rapid_sequence")
contract_splitting = _rule_job("contract_splitting")
rule_low_competition_method = _rule_job("low_competition_method")
rule_single_source = _rule_job("single_source")
rule_limited_providers = _rule_job("limited_providers")
rule_high_win_rate = _rule_job("high_win_rate")
rule_closed_market = _rule_job("closed_market")
low_competition = _rule_job("low_competition")
price_zscore = _rule_job("z_score")
price_stat_score = _rule_job("above_fence", "stat_score")
price_extreme = _rule_job("is_extreme")


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rule_hit_counts(rule_table(_valid(spark, base_dir), RULE_COLUMNS))


def concentration_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.concentration_top(rule_table(_valid(spark, base_dir), ["supplier_concentration"]), 10)


def method_outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.method_outlier_summary(rule_table(_valid(spark, base_dir), ["above_fence", "is_extreme"]))


# Price model -------------------------------------------------------------------------

def robust_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return robust_scale(materialize(_features(spark, base_dir, *MODEL_FEATURES))).select("row_id", *SCALED_FEATURES)


def _forest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = materialize(_features(spark, base_dir, *MODEL_FEATURES))
    scaled = robust_scale(feats).select("row_id", *SCALED_FEATURES)
    model = fit_forest(scaled, SCALED_FEATURES)
    return materialize(score_forest(scaled, model, SCALED_FEATURES).select("row_id", "anomaly_score"))


def isolation_forest_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _forest_scores(spark, base_dir)


def isolation_forest_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest_labels(_forest_scores(spark, base_dir), DEFAULT_CONFIG).select("row_id", "forest_label")


def price_ml_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml_risk(_forest_scores(spark, base_dir)).select("row_id", "ml_risk")


def price_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir, keep=()).select("row_id", "stat_score", "ml_risk", "price_anomaly")


# Overall risk ------------------------------------------------------------------------

def weighted_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir, keep=()).select("row_id", "risk_blend")


def risk_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored(spark, base_dir, keep=()).select("row_id", risk_level(F.col("risk_blend")).alias("risk_level"))


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _results(spark, base_dir)


def rule_only_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    cfg = RiskConfig(use_forest=False)
    return rounded_scores(_scored(spark, base_dir, cfg), (), cfg)


def known_buyer_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores among the contracts that name their buyer; the others are left out before any statistic."""
    cfg = RiskConfig(pool_missing_customers=False)
    named = valid_contracts(coerce_types(read_contract_rows(spark, base_dir), cfg=cfg), cfg)
    return rounded_scores(score_contracts(named, (), cfg), (), cfg)


def risk_level_changes(spark: SparkSession, base_dir: str, since: str = LATEST_LOAD) -> DataFrame:
    """What the contracts loaded since a point in time changed in the levels of a rule-only screening."""
    cfg = RiskConfig(use_forest=False)
    raw = read_contract_rows(spark, base_dir)

    def run(rows: DataFrame) -> DataFrame:
        # The rules read neither, and the rows are shuffled without them.
        valid = valid_contracts(coerce_types(rows)).drop("lot_id", "paid_sum")
        return rounded_scores(score_contracts(valid, (), cfg), (), cfg)

    return reports.level_changes(run(raw.where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"))), run(raw))


def reweighted_risk(spark: SparkSession, base_dir: str, preset_id: int = DEFAULT_PRESET) -> DataFrame:
    presets = read_weight_presets(spark, base_dir)
    return preset_plans.reweighted_risk(_scored(spark, base_dir, keep=()), presets, preset_id)


def preset_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return preset_plans.preset_level_counts(_scored(spark, base_dir, keep=()), read_weight_presets(spark, base_dir))


def batch_risk_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = run_analysis(spark, table_path(base_dir, "contract_rows"), output_folder(spark, "batch_risk_run"))
    return run.results


# Reports -----------------------------------------------------------------------------

def risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_summary(_results(spark, base_dir, ()))


def risk_level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_level_distribution(_results(spark, base_dir, ()))


def risk_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_histogram(_results(spark, base_dir, ()), 50)


def factor_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.factor_averages(_results(spark, base_dir, ()))


def factor_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.factor_prevalence(_results(spark, base_dir, ()))


def monthly_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_risk(_results(spark, base_dir, ["accept_date"]))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.date_range(_valid(spark, base_dir))


def value_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.value_at_risk(_results(spark, base_dir, ["contract_sum"]))


def top_risks(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_risks(_results(spark, base_dir), 10)


def high_risk_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.high_risk_contracts(_results(spark, base_dir), 50)


def risk_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.risk_indicators(_results(spark, base_dir, ()))


def provider_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.provider_risk_rollup(_results(spark, base_dir, ["provider_bin", "contract_sum"]))


def customer_risk_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_risk_rollup(_results(spark, base_dir, ["customer_bin", "contract_sum"]))


def summary_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text report of a scoring run; the timestamp is the start of the job."""
    started = datetime.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    return reports.summary_report(_results(spark, base_dir), started)


def summary_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the text report as one file and returns its lines."""
    target = output_folder(spark, "summary_report_export")
    exports.write_report_run(summary_report(spark, base_dir), target)
    return exports.read_report_run(spark, target)


# Exports -----------------------------------------------------------------------------

def results_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    target = output_folder(spark, "results_csv_export")
    exports.write_csv_run(exports.results_csv(_results(spark, base_dir)), target)
    return exports.read_csv_run(spark, target, exports.SCORED_CSV_SCHEMA)


def high_risk_export(spark: SparkSession, base_dir: str) -> DataFrame:
    target = output_folder(spark, "high_risk_export")
    top = reports.high_risk_contracts(_results(spark, base_dir), 50)
    exports.write_csv_run(exports.high_risk_csv(top), target, single_file=True)
    return exports.read_csv_run(spark, target, exports.HIGH_RISK_CSV_SCHEMA)


def _located(spark: SparkSession, base_dir: str, keep: Sequence[str] = features.VALID_COLUMNS) -> DataFrame:
    registries = [read_table(spark, base_dir, name) for name in (BUYER_REGISTRY, SUPPLIER_REGISTRY)]
    return with_organisations(_results(spark, base_dir, keep), *registries)


def regional_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    keep = ["provider_bin", "customer_bin", "contract_sum", "accept_date"]
    return registry.regional_risk_report(_located(spark, base_dir, keep))


def regional_case_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the RED contracts of each region apart from the others, and returns them all."""
    target = output_folder(spark, "regional_case_files")
    exports.write_case_files(registry.regional_cases(_located(spark, base_dir)), target)
    return exports.read_csv_run(spark, target, exports.CASE_CSV_SCHEMA).drop("of_region")


# Uploaded files ----------------------------------------------------------------------

def parse_upload_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_uploads(read_upload_lines(spark, base_dir))


def rejected_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_upload_files(read_upload_lines(spark, base_dir))


def score_uploaded_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return upload_plans.score_uploaded_files(read_upload_lines(spark, base_dir))


def upload_file_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = read_upload_lines(spark, base_dir)
    scored = materialize(upload_plans.score_uploaded_files(lines))
    return upload_plans.upload_file_summaries(lines, scored)


# Approximate variants ----------------------------------------------------------------

def approx_method_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_method_quartiles(_valid(spark, base_dir))


def approx_partner_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_partner_counts(_valid(spark, base_dir))


def approx_price_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_price_deciles(_valid(spark, base_dir))


def approx_price_extreme(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_price_extreme(_valid(spark, base_dir))



# Streams ---------------------------------------------------------------------------

def _stream_folder(spark: SparkSession, name: str, source: str) -> str:
    return output_folder(spark, f"{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}")


def validated_contracts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "validated_contracts_stream", base_dir)
    return run_validated_stream(spark, table_path(base_dir, CONTRACT_ROWS), f"{folder}/table", f"{folder}/checkpoint")


def splitting_scores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "splitting_scores_stream", base_dir)
    return run_splitting_stream(
        spark, table_path(base_dir, CONTRACT_ROWS), f"{folder}/scores", f"{folder}/checkpoint"
    )


def _loaded_before(spark: SparkSession, base_dir: str, since: str) -> DataFrame:
    return valid_contracts(coerce_types(read_contract_rows(spark, base_dir).where(F.col("loaded_at") < F.lit(since).cast("timestamp_ntz"))))


def price_screening_stream(spark: SparkSession, base_dir: str, since: str = LATEST_LOAD) -> DataFrame:
    """Screens of the contracts loaded since a point in time, by statistics frozen from those loaded before."""
    folder = _stream_folder(spark, "price_screening_stream", f"{base_dir} {since}")
    statistics = latest_version(spark, f"{folder}/statistics") or freeze_price_statistics(_loaded_before(spark, base_dir, since), f"{folder}/statistics")
    return run_price_screening(spark, table_path(base_dir, CONTRACT_ROWS), since, statistics, f"{folder}/table", f"{folder}/checkpoint")


# Stored models ---------------------------------------------------------------------

def stored_model_screening(spark: SparkSession, base_dir: str, since: str = LATEST_LOAD) -> DataFrame:
    """Scores of the contracts loaded since a point in time, by a price model fitted once on those loaded before."""
    folder = _stream_folder(spark, "stored_model_screening", f"{base_dir} {since}")
    version = latest_version(spark, folder) or fit_price_model(_loaded_before(spark, base_dir, since), folder)
    new = read_contract_rows(spark, base_dir).where(F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz"))
    return score_with_model(spark, version, valid_contracts(coerce_types(new)))


def profile_refresh(spark: SparkSession, base_dir: str, since: str = LATEST_LOAD) -> DataFrame:
    """Profiles of all suppliers, buyers and methods from stored summaries, brought up to date by the days loaded since.

    The first run also stores the days before ``since``; later ones begin with
    the last day that is stored, which may have been loaded in part.
    """
    store = _stream_folder(spark, "profile_refresh", f"{base_dir} {since}")
    typed = coerce_types(read_contract_rows(spark, base_dir), ["loaded_at"])
    begin = F.lit(since).cast("timestamp_ntz")
    try:
        begin = F.lit(last_day(spark, store)).cast("timestamp_ntz")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        add_days(typed.where(F.col("loaded_at") < begin), store)
    add_days(typed.where(F.col("loaded_at") >= begin), store)
    return stored_profiles(spark, store)
