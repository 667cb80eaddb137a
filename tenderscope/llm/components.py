"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected with.

    Returns ``a`` and ``component`` for all nodes but the smallest of each
    component.  Every round points the nodes of a neighbourhood at its smallest
    one, first the larger neighbours and then the smaller ones, until each
    component is a star (Kiveris et al., 2014).  The number of rounds grows
    with the logarithm of the longest path.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("a", F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
