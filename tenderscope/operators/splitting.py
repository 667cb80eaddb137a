"""Buyer-supplier pair time series: pair profile, 30-day windows, gaps and forward counts.

A direct window ``partitionBy(customer, provider).orderBy(date)`` puts all of a
pair's rows into one task.  That is the cheapest way for the many pairs with few
contracts (``quiet_pair_series``), but one busy pair can hold a third of the
table.  For those, the plan of ``pair_time_stats`` never does that:

1. Rows are pre-aggregated to one row per (pair, day).  Windows over days are
   bounded by the calendar span (a few thousand rows per pair), whatever the
   volume.
2. A window of [t - 30 days, t + 30 days] covers whole days strictly between
   the two boundary days plus parts of the boundary days.  The whole days come
   from the day series.
3. Only a few days have contracts on a boundary day, or several timestamps.
   For those, the boundary parts come from windows over a single (pair, day),
   ordered by time of day, in which each timestamp leaves a probe.

The spread of a window is merged from the count, mean and squared deviation of
its at most 59 whole days and two parts.  Nothing outside the window enters
these sums and none is subtracted, so a huge amount elsewhere costs no
precision.  Everything is keyed by (scope, pair, timestamp);
``attach_pair_stats`` joins the result back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import MICROS_PER_DAY, epoch_day, epoch_micros, materialize, whole_days_between

PAIR = ("customer_bin", "provider_bin")
X = "contract_sum"
#: A pair with more contracts is busy: its contracts are never brought together in one task.
BUSY_PAIR = 1_000
SERIES_COLUMNS = ("prev_date", "days_since_last", "window_contracts", "window_cv", "round_share", "forward_contracts")


def timestamp_keys(valid: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (scope, pair, accept_date) with the moments of its amounts."""
    x = F.col(X)
    return valid.groupBy(*scope, *PAIR, "accept_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sx"),
        F.min(x).alias("lowest"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("m2"),
        F.count_if((x % F.lit(cfg.round_unit)) == 0).alias("rc"),
        F.min("row_id").alias("min_row_id"),
    )


def pair_profile(valid: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per pair: contracts, value, mean, first and last date and whole days between."""
    profile = valid.groupBy(*scope, *PAIR).agg(
        F.count(F.lit(1)).alias("cp_contracts"),
        F.sum(X).alias("cp_total_value"),
        F.avg(X).alias("cp_avg_value"),
        F.min("accept_date").alias("cp_first_date"),
        F.max("accept_date").alias("cp_last_date"),
    )
    return profile.withColumn("cp_duration_days", whole_days_between(F.col("cp_first_date"), F.col("cp_last_date")))


def _part(n: Column, above: Column, squares: Column, base: Column) -> Column:
    """Count, mean and squared deviation of amounts, from their sums and squares above ``base``."""
    return F.struct(
        n.cast("double").alias("n"),
        (base + above / n).alias("mean"),
        F.greatest(squares - above * above / n, F.lit(0.0)).alias("m2"),
    )


def _variation(parts: Column, n: Column, mean: Column) -> Column:
    """Coefficient of variation of the amounts of several parts together, whose mean is known."""
    # An array of one binds the mean, which would be computed again for each part otherwise.
    m2 = F.transform(
        F.array(mean),
        lambda mean: F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["m2"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean)),
    )[0]
    return F.sqrt(m2 / n) / (mean + F.lit(1e-6))


def _day_series(valid: DataFrame, pk: Sequence[str], cfg: RiskConfig) -> DataFrame:
    """Per (pair, day): its whole-day neighbours in the window, earlier contracts, and the pair profile.

    ``split`` tells whether timestamps of the day can have windows of their own:
    there are several, or contracts on a boundary day.
    """
    days, x, n = cfg.window_days, F.col(X), F.count(F.lit(1))
    per_day = valid.groupBy(*pk, epoch_day(F.col("accept_date")).alias("day")).agg(
        n.alias("d_n"),
        F.sum(x).alias("d_sx"),
        F.count_if((x % F.lit(cfg.round_unit)) == 0).alias("d_rc"),
        F.struct(n.cast("double").alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * n).alias("m2")).alias("part"),
        F.min("accept_date").alias("day_first_ts"),
        F.max("accept_date").alias("day_last_ts"),
        F.min("row_id").alias("day_row_id"),
    )
    by_day = Window.partitionBy(*pk).orderBy("day")
    pair = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inner = by_day.rangeBetween(-(days - 1), days - 1)
    before = by_day.rangeBetween(Window.unboundedPreceding, -(days + 1))
    boundary = [F.count(F.lit(1)).over(by_day.rangeBetween(at, at)) > 0 for at in (-days, days)]
    return per_day.select(
        *pk,
        "day",
        "day_first_ts",
        "day_row_id",
        ((F.col("day_first_ts") < F.col("day_last_ts")) | boundary[0] | boundary[1]).alias("split"),
        F.sum("d_n").over(inner).alias("in_n"),
        F.sum("d_rc").over(inner).alias("in_rc"),
        F.collect_list("part").over(inner).alias("parts"),
        F.sum("d_sx").over(inner).alias("in_sx"),
        F.min("day_first_ts").over(inner).alias("in_first"),
        F.max("day_last_ts").over(inner).alias("in_last"),
        F.coalesce(F.sum("d_n").over(before), F.lit(0)).alias("before_n"),
        F.lag("day_last_ts").over(by_day).alias("prev_day_ts"),
        F.sum("d_n").over(pair).alias("cp_contracts"),
        F.sum("d_sx").over(pair).alias("cp_total_value"),
        F.min("day_first_ts").over(pair).alias("cp_first_date"),
        F.max("day_last_ts").over(pair).alias("cp_last_date"),
    )


def _boundary_days(keys: DataFrame, pk: Sequence[str], days: int) -> DataFrame:
    """Per (pair, timestamp): the parts of the two boundary days that lie in its window.

    Each timestamp probes the day 30 days before, for rows at or after its time
    of day (``low``), and the day 30 days after, for rows at or before it
    (``high``).
    """
    sums = ("n", "rc", "above", "squares", "sx")

    def probe(kind: int, shift: int) -> DataFrame:
        return keys.select(*pk, (F.col("day") + shift).alias("day"), "tod", F.lit(kind).alias("kind"), F.col("accept_date").alias("key_ts"))

    data = keys.select(
        *pk, "day", "tod", F.lit(1).alias("kind"), F.col("accept_date").alias("key_ts"), "accept_date", "min_row_id", "base", *sums
    )
    probes = data.unionByName(probe(0, -days), allowMissingColumns=True).unionByName(probe(2, days), allowMissingColumns=True)
    day = Window.partitionBy(*pk, "day")
    until = day.orderBy("tod", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = day.orderBy(F.desc("tod"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = day.orderBy("tod", "kind").rowsBetween(Window.unboundedPreceding, -1)
    is_low, is_data, is_high = (F.col("kind") == kind for kind in range(3))
    probed = probes.select(
        *pk,
        "key_ts",
        "kind",
        "min_row_id",
        F.when(is_data, F.col("day")).alias("own_day"),
        F.max("base").over(day).alias("day_base"),
        F.sum("n").over(day).alias("day_n"),
        F.last("accept_date", ignorenulls=True).over(earlier).alias("prev_in_day"),
        F.min("accept_date").over(since).alias("since_first"),
        F.max("accept_date").over(until).alias("until_last"),
        *[F.sum(c).over(until).alias(f"until_{c}") for c in sums],
        *[F.sum(c).over(since).alias(f"since_{c}") for c in sums],
    )
    return probed.groupBy(*pk, F.col("key_ts").alias("accept_date")).agg(
        F.max("own_day").alias("day"),
        F.max("min_row_id").alias("min_row_id"),
        F.max(F.when(is_data, F.col("prev_in_day"))).alias("prev_in_day"),
        F.coalesce(F.max(F.when(is_low, F.col("day_n"))), F.lit(0)).alias("low_day_n"),
        *[F.max(F.when(is_low, F.col(f"since_{c}"))).alias(f"low_{c}") for c in sums],
        *[F.max(F.when(is_high, F.col(f"until_{c}"))).alias(f"high_{c}") for c in sums],
        F.max(F.when(is_low, F.col("since_first"))).alias("low_first"),
        F.max(F.when(is_high, F.col("until_last"))).alias("high_last"),
        F.max(F.when(is_low, F.col("day_base"))).alias("low_base"),
        F.max(F.when(is_high, F.col("day_base"))).alias("high_base"),
    )


def pair_time_stats(valid: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (scope, pair, accept_date): pair profile, window statistics, forward count, previous date.

    Columns: the keys, ``min_row_id`` (the first row at this timestamp),
    ``prev_ts`` (the pair's previous distinct timestamp), ``window_contracts``,
    ``window_cv``, ``round_share``, ``window_value``, ``window_first`` and
    ``window_last`` (its earliest and latest date), ``forward_contracts`` and
    the ``cp_*`` pair profile.  Columns that nothing reads cost nothing.
    """
    pk = [*scope, *PAIR]
    day = epoch_day(F.col("accept_date"))
    series = materialize(_day_series(valid, pk, cfg))
    split = valid.withColumn("day", day).join(series.where("split").select(*pk, "day"), [*pk, "day"], "left_semi")
    keys = timestamp_keys(split, scope, cfg).withColumns(
        {"day": day, "tod": epoch_micros(F.col("accept_date")) - day.cast("bigint") * F.lit(MICROS_PER_DAY)}
    )
    # Amounts are summed above the lowest one of their day, which keeps the squares small.
    keys = keys.withColumn("base", F.min("lowest").over(Window.partitionBy(*pk, "day")))
    keys = keys.withColumn("above", F.col("sx") - F.col("n") * F.col("base"))
    keys = keys.withColumn("squares", F.col("m2") + F.col("above") * F.col("above") / F.col("n"))

    # A day that is not split has one timestamp, whose window is made of whole days.
    joined = series.join(_boundary_days(keys, pk, cfg.window_days), [*pk, "day"], "left")

    def held(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    n = F.col("in_n") + held("low_n") + held("high_n")
    sides = [
        F.when(held(f"{side}_n") > 0, _part(*[F.col(f"{side}_{c}") for c in ("n", "above", "squares", "base")]))
        for side in ("low", "high")
    ]
    value = F.col("in_sx") + held("low_sx") + held("high_sx")
    return joined.select(
        *pk,
        F.coalesce("accept_date", "day_first_ts").alias("accept_date"),
        F.coalesce("min_row_id", "day_row_id").alias("min_row_id"),
        F.coalesce(F.col("prev_in_day"), F.col("prev_day_ts")).alias("prev_ts"),
        n.alias("window_contracts"),
        _variation(F.concat("parts", F.array_compact(F.array(*sides))), n, value / n).alias("window_cv"),
        ((F.col("in_rc") + held("low_rc") + held("high_rc")) / n).alias("round_share"),
        value.alias("window_value"),
        F.coalesce("low_first", "in_first").alias("window_first"),
        F.coalesce("high_last", "in_last").alias("window_last"),
        (F.col("cp_contracts") - F.col("before_n") - held("low_day_n") + held("low_n")).alias("forward_contracts"),
        "cp_contracts",
        "cp_total_value",
        (F.col("cp_total_value") / F.col("cp_contracts")).alias("cp_avg_value"),
        "cp_first_date",
        "cp_last_date",
        whole_days_between(F.col("cp_first_date"), F.col("cp_last_date")).alias("cp_duration_days"),
    )


def attach_pair_stats(valid: DataFrame, stats: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Join the series columns of ``pair_time_stats`` to the rows.

    Rows sharing a pair and timestamp are ordered by ``row_id``: the first one
    inherits the gap to the previous timestamp, the others have a gap of 0.
    """
    pk = [*scope, *PAIR]
    slim = stats.select(*pk, "accept_date", "min_row_id", "prev_ts", *SERIES_COLUMNS[2:])
    return _with_gaps(valid.join(slim, [*pk, "accept_date"]))


def _with_gaps(rows: DataFrame) -> DataFrame:
    first = F.col("row_id") == F.col("min_row_id")
    prev = F.when(first, F.col("prev_ts")).otherwise(F.col("accept_date"))
    return rows.withColumns(
        {"prev_date": prev, "days_since_last": whole_days_between(prev, F.col("accept_date"))}
    ).drop("min_row_id", "prev_ts")


def quiet_pair_series(valid: DataFrame, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the series columns to the rows of pairs with few contracts, by windows over each pair's rows."""
    reach, x = cfg.window_days * MICROS_PER_DAY, F.col(X)
    by_time = Window.partitionBy(*scope, *PAIR).orderBy("_at")
    window = by_time.rangeBetween(-reach, reach)
    before = by_time.rangeBetween(Window.unboundedPreceding, -reach - 1)
    pair = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.count(F.lit(1))
    rows = valid.withColumn("_at", epoch_micros(F.col("accept_date"))).select(
        *valid.columns,
        n.over(window).alias("window_contracts"),
        (F.stddev_pop(x).over(window) / (F.avg(x).over(window) + F.lit(1e-6))).alias("window_cv"),
        (F.count_if((x % F.lit(cfg.round_unit)) == 0).over(window) / n.over(window)).alias("round_share"),
        (n.over(pair) - n.over(before)).alias("forward_contracts"),
        F.min("row_id").over(by_time.rangeBetween(0, 0)).alias("min_row_id"),
        F.max("accept_date").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("prev_ts"),
    )
    return _with_gaps(rows)


def attach_pairs(
    valid: DataFrame, pairs: DataFrame, series: bool, scope: Sequence[str] = (), cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join statistics of pairs to the rows, with the series columns if asked for.

    ``pairs`` is a stored table with one row per pair, among them
    ``cp_contracts``.  The rows are shuffled once, by pair.  Those of busy pairs
    stay where they are: such pairs are few, so their statistics go to the rows.
    """
    pk = [*scope, *PAIR]
    # Written, so that the joins know how few they are.
    busy = materialize(pairs.where(F.col("cp_contracts") > BUSY_PAIR))
    none_busy = busy.isEmpty()
    quiet_rows = valid if none_busy else valid.join(busy.select(*pk), pk, "left_anti")
    quiet = (quiet_pair_series(quiet_rows, scope, cfg) if series else quiet_rows).join(pairs, pk)
    if none_busy:
        return quiet
    busy_rows = valid.join(busy, pk)
    if series:
        busy_rows = attach_pair_stats(busy_rows, pair_time_stats(valid.join(busy.select(*pk), pk, "left_semi"), scope, cfg), scope)
    return quiet.unionByName(busy_rows)
