"""Isolation forest properties: planted outliers rank first, seeds repeat, tiny inputs work."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tenderscope.config import RiskConfig
from tenderscope.operators.forest import _dense_model, _grow_tree, _path_lengths, average_path_length, fit_forest, score_forest, tree_depth, tree_sample
from tenderscope.operators.price import forest_labels

COLS = ["a", "b"]


def _frame(spark, n, outlier=True, seed=3):
    rng = np.random.default_rng(seed)
    data = [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(n, 2)))]
    if outlier:
        data.append((n, 40.0, -40.0))
    return spark.createDataFrame(data, "row_id bigint, a double, b double")


def _scores(df, cfg=RiskConfig()):
    return score_forest(df, fit_forest(df, COLS, (), cfg), COLS, (), cfg)


def test_planted_outlier_ranks_first(spark):
    scored = _scores(_frame(spark, 600)).orderBy(F.desc("anomaly_score")).collect()
    assert scored[0].row_id == 600
    assert all(0 < r.anomaly_score < 1 for r in scored)


def test_seed_repeats_whatever_the_partitioning(spark):
    df = _frame(spark, 300)
    one = {r.row_id: r.anomaly_score for r in _scores(df).collect()}
    two = {r.row_id: r.anomaly_score for r in _scores(df.repartition(5)).collect()}
    assert one == two


def test_equal_rows_score_equally_and_tiny_inputs(spark):
    df = spark.createDataFrame([(i, 1.0, 2.0) for i in range(5)], "row_id bigint, a double, b double")
    assert {r.anomaly_score for r in _scores(df).collect()} == {0.5}
    single = spark.createDataFrame([(1, 1.0, 2.0)], "row_id bigint, a double, b double")
    assert [r.anomaly_score for r in _scores(single).collect()] == [0.5]


def test_labels_mark_at_most_a_tenth(spark):
    labels = forest_labels(_scores(_frame(spark, 199))).collect()
    flagged = [r for r in labels if r.forest_label == -1]
    assert 0 < len(flagged) <= 20
    assert min(r.anomaly_score for r in flagged) > max(r.anomaly_score for r in labels if r.forest_label == 1)


def test_every_tree_has_its_own_rows():
    assert len({frozenset(tree_sample(512, 256, 42, tree).tolist()) for tree in range(200)}) == 200


def test_no_rows_give_no_scores(spark):
    assert _scores(_frame(spark, 3).limit(0)).collect() == []


def _walked(x, nodes):
    node, depth = 1, 0
    while nodes[node][0] >= 0:
        feature, cut, _ = nodes[node]
        node, depth = 2 * node + (x[feature] > cut), depth + 1
    return depth + float(average_path_length(nodes[node][2]))


def test_rows_take_the_way_of_each_tree_in_little_memory():
    x = np.random.default_rng(4).normal(size=(20_000, 3))
    trees = [_grow_tree(x[tree_sample(len(x), 64, 1, t)], 1, t, tree_depth(64)) for t in range(40)]
    model = pd.DataFrame([(t, *node, 64) for t, nodes in enumerate(trees) for node in nodes], columns=["tree", "node", "feature", "cut", "size", "sample_size"])
    *dense, _ = _dense_model(model, 40)
    tracemalloc.start()
    lengths = _path_lengths(x, *dense)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000
    for i in range(0, len(x), 1999):
        want = np.mean([_walked(x[i], {n: rest for n, *rest in nodes}) for nodes in trees])
        assert abs(lengths[i] - want) < 1e-9
