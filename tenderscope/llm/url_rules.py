"""URL rules by a sort-merge range join.

A host is turned round (``com`` ``example`` ``www``), so that a rule's host
becomes a prefix, and a prefix is an interval of the sorted order.  One sweep
over rules and urls together keeps the rules that are open at each depth; the
rules that hold a url are among them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a domain name at most.
MAX_DEPTH = 127


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with ASCII letters in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _parts(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge urls by the longest rule that fits.

    ``rules`` has ``rule`` (a host and a path, such as ``example.com/en/``) and
    ``verdict``.  A rule fits its host and all subdomains where the url's path
    starts with the rule's; of rules of one length, the one with the longer
    host wins, then the first by name.  Of ``pages`` only ``page_id`` and
    ``url`` are read.  Returns one row per input row: ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``.  A url that no rule fits, as a null or
    empty one, gets a null ``rule`` and the ``default`` verdict.  Rules that
    are null or have no host are ignored.
    """
    spark = pages.sparkSession
    # Each slice of the urls is swept with a copy of the rules, so no host is too common for one task.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = rules.where("rule is not null and verdict is not null").select(
        "rule", "verdict", F.translate(F.substring_index("rule", "/", 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
    )
    # Rules of one host open and close together.
    hosts = parsed.where("host <> ''").groupBy("host").agg(F.collect_list(F.struct("rule", "verdict", "host", "path")).alias("own")).withColumn("parts", _parts(F.col("host")))
    depths = [r[0] for r in hosts.select(F.size("parts").alias("depth")).where(F.col("depth") <= MAX_DEPTH).distinct().orderBy("depth").collect()]
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumns({"parts": _parts(F.col("host")), "slice": F.pmod(F.xxhash64("page_id", "path"), F.lit(slices))})
    events = hosts.select("parts", "own", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice")).unionByName(urls, allowMissingColumns=True)
    # Arrays sort part by part, a prefix before what it begins; a rule opens before the urls of its own host.
    sweep = Window.partitionBy("slice").orderBy("parts", F.col("own").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    opened = [F.last(F.when(F.size("parts") == d, F.col("own")), ignorenulls=True).over(sweep) for d in depths]
    swept = events.select("page_id", "host", "path", "own", F.array(*opened).alias("open") if opened else F.lit(None).cast("array<array<struct<rule:string,verdict:string,host:string,path:string>>>").alias("open"))
    # What was opened last at a depth may have closed since: its host must still end the url's.
    fits = F.expr("""filter(flatten(filter(open, x -> x is not null)),
        r -> (r.host = host or endswith(host, concat('.', r.host))) and startswith(path, r.path))""")
    best = F.expr("""array_max(transform(fits, r -> struct(length(r.rule) as size, length(r.host) as depth, r as found)))""")
    longest = F.expr("""array_min(transform(filter(fits, r -> length(r.rule) = best.size and length(r.host) = best.depth), r -> struct(r.rule, r.verdict)))""")
    judged = swept.where("own is null").withColumn("fits", fits).withColumn("best", best).withColumn("found", longest)
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
