"""Small helpers shared by the operators: scoped attachment, rounding, time arithmetic."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MICROS_PER_DAY = 86_400_000_000

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def attach(df: DataFrame, stats: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Attach one-row-per-scope statistics to every row of ``df``.

    With an empty scope the statistics are a single row, so a broadcast cross
    join is the cheapest plan.  With a scope (for example one uploaded file) it
    is an equi-join on the scope columns and the optimizer picks the strategy.
    """
    if scope:
        return df.join(stats, list(scope), "left")
    return df.crossJoin(F.broadcast(stats))


def round3(value: Column) -> Column:
    """Round to 3 decimals with halves to even, as binary floating point does."""
    return F.rint(value * F.lit(1000.0)) / F.lit(1000.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def epoch_day(ts: Column) -> Column:
    """Whole days since 1970-01-01 of the date part of a TIMESTAMP_NTZ column."""
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date"))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (6 days 23 hours is 6)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def shared_folder(spark: SparkSession) -> str:
    """Storage that all executors share: the session's checkpoint folder, or its warehouse if it has none."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def working_folder(spark: SparkSession) -> str:
    """A new folder for an intermediate table."""
    return f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several later steps read.

    The table is computed once, written as Parquet into a new shared folder and
    read back, so a lost executor never forces recomputation of the upstream
    plan and later scans keep column pruning and filter pushdown.  The shuffle
    files of the computation are then of no more use and are removed at once.
    """
    path = working_folder(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unit_uniform(*parts: Column) -> Column:
    """A uniform number in [0, 1) derived from a 64-bit hash of ``parts``.

    It depends only on the values hashed, never on partitioning or row order.
    """
    h = F.xxhash64(*parts)
    return (h.bitwiseAND(F.lit((1 << 52) - 1))).cast("double") / F.lit(float(1 << 52))
