"""A seeded isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

* Sample: every row gets a hash-derived uniform number; the ``trees * sample``
  rows with the smallest numbers form a bounded pool.  Each tree draws its own
  ``m = min(sample, N)`` rows from the pool, without replacement, with a
  generator seeded by ``(seed, tree)``; partitioning doesn't matter.
* Fit: ``applyInPandas`` groups (a block of trees each) grow every tree to depth
  ``ceil(log2(m))``.  Node ``i`` has children ``2i`` and ``2i + 1``; a node
  splits on a random feature that varies there, at a uniform cut between its
  extremes, ``value <= cut`` going left.  The model has at most
  ``trees * 2^(depth + 1)`` rows whatever N is.
* Score: the model is broadcast and the features are scored in Arrow batches
  with NumPy, all trees at once; the other columns of a row stay in the JVM.
  For per-scope forests (one per uploaded file) chunks of the features meet
  their scope's model in a cogroup, and the scores are joined to the rows.

Scores are ``2 ** (-mean path length / c(m))`` with the usual ``c(n)``
correction for unsplit leaves.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import unit_uniform

EULER_GAMMA = 0.5772156649
# Number of pandas groups the trees of one scope are grown in.
FIT_BLOCKS = 16
# Rows of one scope that a task scores at a time, about.
CHUNK_ROWS = 100_000
# Rows that go down the trees together.
BLOCK_ROWS = 2048

MODEL_FIELDS = [
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("sample_size", T.IntegerType()),
]


def average_path_length(n):
    """c(n): expected path length of an unsuccessful search in a binary search tree of n keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out = np.where(n == 2, 1.0, out)
    big = n > 2
    safe = np.where(big, n, 3.0)
    out = np.where(big, 2.0 * (np.log(safe - 1.0) + EULER_GAMMA) - 2.0 * (safe - 1.0) / safe, out)
    return out


def tree_depth(m: int) -> int:
    return int(math.ceil(math.log2(m))) if m > 1 else 0


def tree_sample(n: int, m: int, seed: int, tree: int) -> np.ndarray:
    """Which ``m`` of ``n`` rows a tree is grown on."""
    return np.random.default_rng([seed, tree, 1]).choice(n, m, replace=False)


def _grow_tree(x: np.ndarray, seed: int, tree: int, depth_limit: int) -> list:
    """Nodes (node, feature, cut, size) of one isolation tree grown on the rows of ``x``."""
    rng = np.random.default_rng([seed, tree])
    nodes = []
    stack = [(1, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size = len(idx)
        if depth >= depth_limit or size <= 1:
            nodes.append((node, -1, 0.0, size))
            continue
        part = x[idx]
        lo = part.min(axis=0)
        hi = part.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if len(varying) == 0:
            nodes.append((node, -1, 0.0, size))
            continue
        f = int(varying[rng.integers(len(varying))])
        cut = float(rng.uniform(lo[f], hi[f]))
        if cut >= hi[f]:
            cut = float(lo[f])
        go_left = part[:, f] <= cut
        nodes.append((node, f, cut, size))
        stack.append((2 * node + 1, idx[~go_left], depth + 1))
        stack.append((2 * node, idx[go_left], depth + 1))
    return nodes


def _sample_pool(features: DataFrame, scope: Sequence[str], cfg: RiskConfig) -> DataFrame:
    """The rows that trees draw from: at most ``trees * sample`` per scope, chosen at random by hash."""
    pool_size = cfg.forest_trees * cfg.forest_sample
    ranked = features.withColumn("_u", unit_uniform(F.lit(cfg.forest_seed), F.col("row_id")))
    # Few more rows than the pool needs are left for the sort: twenty standard deviations of their number.
    wanted = pool_size + 20 * math.sqrt(pool_size)
    if scope:
        sizes = features.groupBy(*scope).agg(F.count(F.lit(1)).alias("_n"))
        few = ranked.join(sizes, scope).filter(F.col("_u") * F.col("_n") < wanted)
        w = Window.partitionBy(*scope).orderBy("_u", "row_id")
        return few.withColumn("_q", F.row_number().over(w)).filter(F.col("_q") <= pool_size).drop("_u", "_n", "_q")
    share = wanted / max(1, features.count())
    return ranked.filter(F.col("_u") < share).orderBy("_u", "row_id").limit(pool_size).drop("_u")


def fit_forest(
    features: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    cfg: RiskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Grow ``cfg.forest_trees`` isolation trees per scope; returns the node table."""
    scope = list(scope)
    columns = list(columns)
    pool = _sample_pool(features.select(*scope, "row_id", *columns), scope, cfg)
    seed = cfg.forest_seed
    sample_cap = cfg.forest_sample
    schema = T.StructType([features.schema[c] for c in scope] + MODEL_FIELDS)

    trees = cfg.forest_trees
    # Many scopes are parallel by themselves; one alone has its trees grown in a few blocks.
    blocks = 1 if scope else max(1, min(trees, FIT_BLOCKS))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("row_id", kind="stable")
        x = rows[columns].to_numpy(dtype=float)
        m = min(len(rows), sample_cap)
        parts = []
        for tree in range(int(pdf["_block"].iloc[0]), trees, blocks):
            own = x[tree_sample(len(x), m, seed, tree)]
            out = pd.DataFrame(_grow_tree(own, seed, tree, tree_depth(m)), columns=["node", "feature", "cut", "size"])
            for c in scope:
                out[c] = rows[c].iloc[0]
            out["tree"] = tree
            out["sample_size"] = m
            parts.append(out[[*scope, "tree", "node", "feature", "cut", "size", "sample_size"]])
        return pd.concat(parts, ignore_index=True)

    dealt = pool.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return dealt.groupBy(*scope, "_block").applyInPandas(grow, schema)


def _dense_model(model: pd.DataFrame, trees: int):
    """Per tree, arrays by node number of the feature and the cut, and the path length of each node on the last level.

    Every branch is carried on to the last level, so all rows take the same
    number of steps; below a leaf each node has the leaf's path length.
    """
    levels = int(model["node"].max()).bit_length() - 1 if len(model) else 0
    feature = np.full((trees, 2 << levels), -1, dtype=np.intp)
    cut = np.zeros((trees, 2 << levels))
    length = np.zeros((trees, 2 << levels))
    t, node = model["tree"].to_numpy(), model["node"].to_numpy()
    feature[t, node] = model["feature"].to_numpy()
    cut[t, node] = model["cut"].to_numpy()
    length[t, node] = np.floor(np.log2(node)) + average_path_length(model["size"].to_numpy())
    for level in range(levels):
        upper = np.arange(1 << level, 2 << level)
        leaf = feature[:, upper] < 0
        for child in (2 * upper, 2 * upper + 1):
            length[:, child] = np.where(leaf, length[:, upper], length[:, child])
    m = int(model["sample_size"].max()) if len(model) else 1
    return np.maximum(feature, 0), cut, length[:, 1 << levels :], m


def _path_lengths(x: np.ndarray, feature, cut, length) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees."""
    trees, last = length.shape
    means = np.empty(len(x))
    # One tree at a time over a block of rows: the tree and the block stay in the processor's cache.
    for start in range(0, len(x), BLOCK_ROWS):
        block = x[start : start + BLOCK_ROWS]
        n = len(block)
        values, row = block.T.ravel(), np.arange(n)
        lengths = np.empty((n, trees))
        for tree in range(trees):
            column, cuts = feature[tree] * n, cut[tree]
            node = np.ones(n, dtype=np.intp)
            for _ in range(last.bit_length() - 1):
                left = values.take(column.take(node) + row) <= cuts.take(node)
                node += node
                node += ~left
            lengths[:, tree] = length[tree].take(node - last)
        means[start : start + n] = lengths.mean(axis=1)
    return means


def _scores(x: np.ndarray, feature, cut, length, m: int) -> np.ndarray:
    if m <= 1:
        return np.full(len(x), 0.5)
    return np.power(2.0, -_path_lengths(x, feature, cut, length) / float(average_path_length(m)))


def score_forest(
    features: DataFrame,
    model: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    cfg: RiskConfig = DEFAULT_CONFIG,
    output: str = "anomaly_score",
) -> DataFrame:
    """Add ``output``, the isolation score in (0, 1), to every row of ``features``.

    With a scope, ``row_id`` must be unique in it.
    """
    scope = list(scope)
    columns = list(columns)
    trees = cfg.forest_trees

    if not scope:
        # The model is bounded by trees * 2^(depth+1) rows, independent of the data size.
        shared = features.sparkSession.sparkContext.broadcast(_dense_model(model.toPandas(), trees))

        @F.pandas_udf("double")
        def isolation(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(_scores(rows.to_numpy(dtype=float), *shared.value))

        return features.withColumn(output, isolation(F.struct(*columns)))

    def score_group(_key, rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        ids = rows[[*scope, "row_id"]]
        if len(rows) == 0:
            return ids.assign(**{output: np.zeros(0)})
        return ids.assign(**{output: _scores(rows[columns].to_numpy(dtype=float), *_dense_model(nodes, trees))})

    # A large scope is scored in chunks, each with a copy of the scope's model.
    sizes = features.groupBy(*scope).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("_chunks"))
    slim = features.select(*scope, "row_id", *columns).join(sizes, scope)
    slim = slim.withColumn("_chunk", F.pmod(F.xxhash64("row_id"), F.col("_chunks"))).drop("_chunks")
    copies = model.join(sizes, scope).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_chunks") - 1))).drop("_chunks")
    schema = T.StructType([features.schema[c] for c in [*scope, "row_id"]] + [T.StructField(output, T.DoubleType())])
    scores = slim.groupBy(*scope, "_chunk").cogroup(copies.groupBy(*scope, "_chunk")).applyInPandas(score_group, schema)
    return features.join(scores, [*scope, "row_id"])


# Executors need the tree kernels above but not this package: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
