"""Exact quantiles with linear interpolation, whatever the size of a group.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, which breaks for a quantile over billions of rows or for one supplier
holding a third of the table.  Here the values are put in order across the
cluster instead:

1. Each group's values are counted, so repeats collapse before any shuffle and
   a large group spreads over all tasks by its values.
2. The counted values are range-partitioned and sorted by (group, value), and
   cut into short slices.  A large group spans many slices of that order, and a
   slice may hold many small groups.
3. The slices' row counts give the rank at which each slice starts, and with it
   the slices that hold the ranks asked for.  Only those are read again.

No task ever holds more of a group than one slice.  The result equals the
linear-interpolation quantile of NumPy, pandas and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize

#: Distinct values in a slice.  Only slices with a wanted rank are read again, so short ones keep that small.
SLICE_VALUES = 10_000


def quantile_column(column: str, index: int) -> str:
    """Name of the output column holding quantile number ``index`` of ``column``."""
    return f"{column}__q{index}"


def rank_at(n: Column, p: float) -> tuple[Column, Column, Column]:
    """The 0-based ranks of the two rows around a quantile of ``n`` rows, and how far it lies between them.

    Counted in whole numbers: 0.7 * 90 is slightly below 63 in floating point,
    which would miss the row that is the quantile.
    """
    share = Fraction(p).limit_denominator(1_000_000)
    steps, parts = (n - 1) * F.lit(share.numerator).cast("bigint"), F.lit(share.denominator).cast("bigint")
    below, rest = F.call_function("div", steps, parts), steps % parts
    return below, below + F.when(rest > 0, 1).otherwise(0), rest / parts


def _counted_slices(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Every distinct value with its count, and the slice of the global order it lies in."""
    entries = [F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]
    stacked = df.select(*keys, F.explode(F.array(*entries)).alias("_entry")).select(*keys, "_entry.*")
    order = [*keys, "_column", "_value"]
    counted = stacked.where(F.col("_value").isNotNull()).groupBy(*order).agg(F.count(F.lit(1)).alias("_rows"))
    # Written once: a second computation could cut the slices elsewhere.
    in_order = counted.repartitionByRange(*order).sortWithinPartitions(*order)
    # Row numbers grow within a partition and from one to the next.
    return materialize(in_order.withColumn("_slice", F.call_function("div", F.monotonically_increasing_id(), F.lit(SLICE_VALUES).cast("bigint"))))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``keys`` with the exact quantiles of each column.

    Output columns: the keys, ``<column>__n`` (non-null count) and
    ``<column>__q<i>`` for the i-th entry of ``probs``.  Nulls are ignored.
    With no keys the result has exactly one row (null quantiles when there are
    no values); with keys, which must not be null, every group with at least
    one non-null value appears.
    """
    keys = list(keys)
    group = [*keys, "_column"]
    values = _counted_slices(df, columns, keys)

    # Where each slice starts within its group, for the slices that hold a wanted rank.
    slices = values.groupBy(*group, "_slice").agg(F.sum("_rows").alias("_slice_rows"))
    so_far = F.sum("_slice_rows").over(Window.partitionBy(*group).orderBy("_slice"))
    slices = slices.select(
        *group,
        "_slice",
        (so_far - F.col("_slice_rows")).alias("_start"),
        so_far.alias("_end"),
        F.sum("_slice_rows").over(Window.partitionBy(*group)).alias("_n"),
    )
    ranks = [rank for p in probs for rank in rank_at(F.col("_n"), p)[:2]]
    # Written, so that the join knows how few they are and leaves the other slices where they lie.
    wanted = materialize(slices.where(F.exists(F.array(*ranks), lambda r: (r >= F.col("_start")) & (r < F.col("_end")))).drop("_end"))

    # The rank after the last row of each value, and the values at the wanted ranks.
    in_slice = Window.partitionBy(*group, "_slice").orderBy("_value")
    ranked = values.join(wanted, [*group, "_slice"]).withColumn("_after", F.col("_start") + F.sum("_rows").over(in_slice))

    def value_at(i: int, rank: Column) -> Column:
        here = (F.col("_column") == i) & (rank < F.col("_after")) & (rank >= F.col("_after") - F.col("_rows"))
        return F.max(F.when(here, F.col("_value")))

    found = []
    for i, c in enumerate(columns):
        found.append(F.coalesce(F.max(F.when(F.col("_column") == i, F.col("_n"))), F.lit(0)).alias(f"{c}__n"))
        for j, p in enumerate(probs):
            below, above, _ = rank_at(F.col("_n"), p)
            found += [value_at(i, below).alias(f"{c}__lo{j}"), value_at(i, above).alias(f"{c}__hi{j}")]

    def quantile(c: str, j: int, p: float) -> Column:
        lo, hi = F.col(f"{c}__lo{j}"), F.col(f"{c}__hi{j}")
        between = lo + (hi - lo) * rank_at(F.col(f"{c}__n"), p)[2]
        missing = F.raise_error(F.lit(f"no value at a rank of {c}"))
        return F.when(F.col(f"{c}__n") > 0, F.coalesce(between, missing)).alias(quantile_column(c, j))

    return ranked.groupBy(*keys).agg(*found).select(
        *keys, *[f"{c}__n" for c in columns], *[quantile(c, j, p) for c in columns for j, p in enumerate(probs)]
    )
