"""Summaries of a scored table: level counts, trends, top risks and roll-ups.

Every report is one aggregation or one bounded top-k over the published
(rounded) scores; nothing is collected to the driver.  Top-k uses
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k followed
by a single merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.config import COMPONENTS, LEVELS
from tenderscope.operators.rules import FLAG_RULES, RULE_COLUMNS

RED, YELLOW, GREEN = "RED", "YELLOW", "GREEN"

# Display names of the components, in component order.
COMPONENT_LABELS = ("Price Anomaly", "Supplier Concentration", "Contract Splitting", "Low Competition")
# Short indicator names, in component order.
INDICATOR_NAMES = ("Price", "Concentration", "Splitting", "Competition")


def _level_count(level: str) -> Column:
    return F.count_if(F.col("risk_level") == level)


def risk_summary(results: DataFrame) -> DataFrame:
    """One row: totals and percentages per level and the mean rounded risk score."""
    agg = results.agg(
        F.count(F.lit(1)).alias("total_contracts"),
        _level_count(RED).alias("high_risk"),
        _level_count(YELLOW).alias("medium_risk"),
        _level_count(GREEN).alias("low_risk"),
        F.avg("risk_score").alias("avg_risk_score"),
    )

    def pct(c: str) -> Column:
        return F.try_divide(F.col(c) * F.lit(100.0), F.col("total_contracts"))

    return agg.select(
        "total_contracts",
        "high_risk",
        "medium_risk",
        "low_risk",
        pct("high_risk").alias("high_pct"),
        pct("medium_risk").alias("medium_pct"),
        pct("low_risk").alias("low_pct"),
        "avg_risk_score",
    )


def _levels_table(results: DataFrame) -> DataFrame:
    return results.sparkSession.createDataFrame([(lv,) for lv in LEVELS], "risk_level string")


def risk_level_distribution(results: DataFrame) -> DataFrame:
    """Contracts per level, all three levels shown, in descending count."""
    counts = results.groupBy("risk_level").agg(F.count(F.lit(1)).alias("contracts"))
    return (
        _levels_table(results)
        .join(counts, "risk_level", "left")
        .select("risk_level", F.coalesce(F.col("contracts"), F.lit(0)).cast("bigint").alias("contracts"))
        .orderBy(F.desc("contracts"), "risk_level")
    )


def risk_histogram(results: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of rounded risk scores in ``bins`` equal bins over [0, 1]; 1.0 joins the last."""
    thousandths = F.rint(F.col("risk_score") * F.lit(1000.0)).cast("bigint")
    b = F.least(F.floor(thousandths * F.lit(bins) / F.lit(1000)), F.lit(bins - 1)).cast("int")
    return (
        results.groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("contracts"))
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
            "contracts",
        )
    )


def factor_averages(results: DataFrame) -> DataFrame:
    """Mean of each rounded component; no rows when there are no contracts."""
    means = results.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in COMPONENTS])
    return (
        means.filter(F.col("_n") > 0)
        .unpivot([], list(COMPONENTS), "factor", "average_score")
        .select("factor", "average_score")
    )


def factor_prevalence(results: DataFrame) -> DataFrame:
    """Among RED rows, the percentage with each rounded component above one half."""
    red = results.filter(F.col("risk_level") == RED)
    pct = red.agg(
        F.count(F.lit(1)).alias("_n"),
        *[
            (F.avg(F.when(F.col(c) > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))) * F.lit(100.0)).alias(label)
            for c, label in zip(COMPONENTS, COMPONENT_LABELS)
        ],
    )
    return pct.filter(F.col("_n") > 0).unpivot([], list(COMPONENT_LABELS), "factor", "pct").select("factor", "pct")


def monthly_risk(results: DataFrame) -> DataFrame:
    """Contracts per calendar month (yyyy-MM) and level; months without contracts are absent."""
    month = F.date_format("accept_date", "yyyy-MM").alias("month")
    return results.groupBy(month).agg(
        _level_count(GREEN).alias("green"), _level_count(YELLOW).alias("yellow"), _level_count(RED).alias("red")
    )


def date_range(valid: DataFrame) -> DataFrame:
    """Earliest and latest contract date."""
    return valid.agg(F.min("accept_date").alias("first_date"), F.max("accept_date").alias("last_date"))


def value_at_risk(results: DataFrame) -> DataFrame:
    """Number and total amount of RED contracts; 0 and 0.0 without any."""
    red = F.col("risk_level") == RED
    return results.agg(
        _level_count(RED).alias("red_contracts"),
        F.coalesce(F.sum(F.when(red, F.col("contract_sum"))), F.lit(0.0)).alias("red_value"),
    )


def risk_indicators_column() -> Column:
    """Names of the rounded components above one half, joined by ', '; empty if none."""
    parts = [F.when(F.col(c) > 0.5, F.lit(name)) for c, name in zip(COMPONENTS, INDICATOR_NAMES)]
    return F.concat_ws(", ", *parts)


def risk_indicators(results: DataFrame) -> DataFrame:
    return results.select("row_id", risk_indicators_column().alias("risk_indicators"))


def _ranked_top(df: DataFrame, score: str, k: int, columns) -> DataFrame:
    top = df.orderBy(F.desc(score), F.asc("row_id")).limit(k)
    # The k rows are one bounded set; numbering them needs no partitioning.
    w = Window.orderBy(F.desc(score), F.asc("row_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_risks(results: DataFrame, k: int = 10) -> DataFrame:
    """The k highest rounded risk scores at any level; ties go to the smaller row_id."""
    cols = ["row_id", "lot_id", "provider_bin", "customer_bin", "contract_sum", "risk_score", "risk_level"]
    return _ranked_top(results, "risk_score", k, cols)


def high_risk_contracts(results: DataFrame, k: int = 50) -> DataFrame:
    """The k highest-scoring RED contracts with their warning indicators."""
    red = results.filter(F.col("risk_level") == RED).withColumn("risk_indicators", risk_indicators_column())
    cols = ["row_id", "lot_id", "provider_bin", "customer_bin", "contract_sum", "risk_score", "risk_indicators"]
    return _ranked_top(red, "risk_score", k, cols)


def concentration_top(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts with the strongest unrounded supplier concentration."""
    cols = ["row_id", "customer_bin", "provider_bin", "contract_sum", "supplier_concentration"]
    return _ranked_top(scored, "supplier_concentration", k, cols)


def _rollup(results: DataFrame, key: str) -> DataFrame:
    red = F.col("risk_level") == RED
    return results.groupBy(key).agg(
        F.count(F.lit(1)).alias("contracts"),
        _level_count(GREEN).alias("green"),
        _level_count(YELLOW).alias("yellow"),
        _level_count(RED).alias("red"),
        F.coalesce(F.sum(F.when(red, F.col("contract_sum"))), F.lit(0.0)).alias("red_value"),
        F.max("risk_score").alias("max_risk_score"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def provider_risk_rollup(results: DataFrame) -> DataFrame:
    """Per supplier: level counts, value at risk, highest and mean risk score."""
    return _rollup(results, "provider_bin")


def customer_risk_rollup(results: DataFrame) -> DataFrame:
    """Per buyer text: level counts, value at risk, highest and mean risk score."""
    return _rollup(results, "customer_bin")


def rule_hit_counts(rules: DataFrame) -> DataFrame:
    """On how many contracts each rule fires (score above 0, or flag true)."""
    hits = rules.agg(
        *[
            F.count_if(F.col(c) if c in FLAG_RULES else (F.col(c) > 0)).alias(c)
            for c in RULE_COLUMNS
        ]
    )
    return hits.unpivot([], list(RULE_COLUMNS), "rule", "hits").select("rule", F.col("hits").cast("bigint"))


def summary_report(results: DataFrame, generated_at: str, top_k: int = 10) -> DataFrame:
    """The plain-text report as ``(line_no, line)`` rows, ready for ``write.text``.

    Counts and amounts carry thousands separators; percentages have one
    decimal, scores three and the value at risk two.
    """
    red = F.col("risk_level") == RED
    s = results.agg(
        F.count(F.lit(1)).alias("total"),
        _level_count(RED).alias("red"),
        _level_count(YELLOW).alias("yellow"),
        _level_count(GREEN).alias("green"),
        F.avg("risk_score").alias("avg_risk"),
        *[F.avg(c).alias(c) for c in COMPONENTS],
        F.coalesce(F.sum(F.when(red, F.col("contract_sum"))), F.lit(0.0)).alias("red_value"),
        F.min("accept_date").cast("string").alias("first_date"),
        F.max("accept_date").cast("string").alias("last_date"),
    )

    def text(value: Column) -> Column:
        return F.coalesce(value, F.lit("n/a"))

    def share(c: str) -> Column:
        pct = F.try_divide(F.col(c) * F.lit(100.0), F.col("total"))
        return F.concat(F.format_number(F.col(c), 0), F.lit(" ("), text(F.format_number(pct, 1)), F.lit("%)"))

    lines = [
        F.lit("CONTRACT RISK SCREENING REPORT"),
        F.lit(f"Generated: {generated_at}"),
        F.lit(""),
        F.lit("Overview"),
        F.concat(F.lit("Contracts scored: "), F.format_number("total", 0)),
        F.concat(F.lit("Contract dates: "), text(F.col("first_date")), F.lit(" to "), text(F.col("last_date"))),
        F.lit(""),
        F.lit("Risk levels"),
        F.concat(F.lit("RED: "), share("red")),
        F.concat(F.lit("YELLOW: "), share("yellow")),
        F.concat(F.lit("GREEN: "), share("green")),
        F.concat(F.lit("Mean risk score: "), text(F.format_number("avg_risk", 3))),
        F.lit(""),
        F.lit("Mean component scores"),
        *[
            F.concat(F.lit(f"{label}: "), text(F.format_number(c, 3)))
            for c, label in zip(COMPONENTS, COMPONENT_LABELS)
        ],
        F.lit(""),
        F.lit("Value at risk"),
        F.concat(F.lit("RED contracts: "), F.format_number("red", 0)),
        F.concat(F.lit("Total RED value: "), F.format_number("red_value", 2), F.lit(" KZT")),
        F.lit(""),
        F.lit(f"Top {top_k} risk scores"),
    ]
    head = s.select(F.posexplode(F.array(*lines)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
    offset = len(lines)
    top = top_risks(results, top_k).select(
        (F.col("rank") + F.lit(offset)).cast("int").alias("line_no"),
        F.concat(
            F.lit("Lot "), F.regexp_replace("lot_id", "[\\r\\n]+", " "), F.lit(": risk "), F.format_number("risk_score", 3),
            F.lit(", "), F.format_number("contract_sum", 0), F.lit(" KZT"),
        ).alias("line"),
    )
    return head.unionByName(top)


def method_outlier_summary(rules: DataFrame) -> DataFrame:
    """Per non-null method: contracts above the method's fence and above the overall 99th percentile, and their value."""

    def value(flag: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("contract_sum"))), F.lit(0.0))

    return rules.filter(F.col("order_method_id").isNotNull()).groupBy("order_method_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("above_fence").alias("fence_contracts"),
        value("above_fence").alias("fence_value"),
        F.count_if("is_extreme").alias("extreme_contracts"),
        value("is_extreme").alias("extreme_value"),
    )


def rejected_row_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined rows per loading day and reason; ``loaded_at`` counts as it was stored, in no time zone."""
    load_date = F.col("loaded_at").cast("timestamp_ntz").cast("date").alias("load_date")
    return rejected.groupBy(load_date, "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def level_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Contracts that are new since the ``previous`` scoring run, or that changed their level.

    Both are results of a scoring run, each over its own contracts.  Writing
    the new levels over those of the previous run gives the current ones.
    """
    before = previous.select("row_id", F.lit(True).alias("held"), F.col("risk_level").alias("previous_level"), F.col("risk_score").alias("previous_score"))
    both = current.join(before, "row_id", "left")
    changed = F.col("held").isNull() | ~F.col("previous_level").eqNullSafe(F.col("risk_level"))
    return both.where(changed).select("row_id", "previous_level", "risk_level", "previous_score", "risk_score")
