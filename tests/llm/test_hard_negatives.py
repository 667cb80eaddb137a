"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tenderscope.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string, score string"


def expected(rows, every):
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    out = []
    for anchor in (i for i in whole if i % every == 0):
        label, own = whole[anchor]
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in whole.items()}
        best = sorted((i for i in whole if i != anchor), key=lambda i: (-scores[i], i))
        for positive in [i for i in best if whole[i][0] == label][:5]:
            p = scores[positive]
            hard = [i for i in best if whole[i][0] != label and 50 * p <= 100 * scores[i] <= 95 * p][:3]
            out += [(anchor, positive, rank + 1, i, p, scores[i]) for rank, i in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [7, 50, 4096])
def test_equals_all_pairs(spark, block_rows):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(3)]
    # Eighths are exact as floats.  Every third vector is a copy of an earlier one.
    rows = []
    for i in range(200):
        vector = [round(8 * (c + rng.gauss(0, 1))) / 8 for c in centres[i % 3]] if i % 3 or not i else rows[rng.randrange(i)][2]
        rows.append((i, rng.randrange(4) if i % 5 else i % 3, vector))
    rows.append((1000, 77, rows[0][2]))
    want = expected(rows, 10)
    assert len(want) > 100
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None, [1.0] * 12), (2010, 1, None), (2020, 1, [nan] * 12), (2030, 1, [1.0] * 11 + [inf]), (2040, 1, [None] * 12), (None, 1, [1.0] * 12), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, "clash", None) for r in [*rows, *odd]], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == want


def test_small_tables(spark):
    is_anchor = F.col("vec_id") == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), is_anchor).count() == 0
    rows = [(0, 1, [1.0, 1.0], None, None), (1, 1, [1.0], None, None), (2, 2, [0.5, 0.25], None, None), (3, 2, [], None, None)]
    assert [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), is_anchor).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(spark.createDataFrame(rows[1:], SCHEMA), is_anchor).count() == 0
