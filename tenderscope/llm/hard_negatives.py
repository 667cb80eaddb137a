"""Hard negatives: rows of another class that score almost as high as an anchor's positives.

Vectors are scanned column by column (BOND, de Vries et al., 2002).  An anchor
reads the dimensions in which it is largest first.  What the dimensions still
unread can add at least and at most follows from the range of each column, so
most rows leave the set of candidates long before their score is complete.
Rows and anchors are dealt into blocks of fixed size, and each pair of blocks is
a task of its own that returns a few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize

#: Vector components are multiplied by this and rounded down, so that scores are whole numbers and ties exact.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A hard negative scores from so many to so many percent of the positive.
BAND_PERCENT = (50, 95)
BLOCK_ROWS = 4096
#: Dimensions read between two looks at the candidates.
STEP = 8


class Columns:
    """The vectors of a block by dimension, with the range of each one."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = (f(axis=1, initial=0) for f in (self.values.min, self.values.max))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay candidates to the end, with their scores.

        ``keep`` gets the lowest and highest score that each candidate can
        still reach, and says which ones stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), dtype=np.int64)
        for read in range(0, len(order), STEP):
            dims = order[read : read + STEP]
            for dim in dims:
                scores += anchor[dim] * self.values[dim][rows]
            unread = read + len(dims)
            stays = keep(scores + least[unread], scores + most[unread])
            rows, scores = rows[stays], scores[stays]
        return rows, scores


def _at_least(scores: np.ndarray, count: int) -> int | None:
    """The score that ``count`` rows reach, or none if there are fewer."""
    return np.partition(scores, len(scores) - count)[len(scores) - count] if len(scores) >= count else None


def nearest(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can still be among the ``count`` highest scores."""

    def keep(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        bar = _at_least(lowest, count)
        return highest >= bar if bar is not None else np.ones(len(lowest), dtype=bool)

    return keep


def nearest_in(bands: list[tuple[int, int]], count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can still be among the ``count`` highest scores within one of the bands."""

    def keep(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(lowest), dtype=bool)
        for low, high in bands:
            bar = _at_least(lowest[(lowest >= low) & (highest <= high)], count)
            stays |= (highest >= (low if bar is None else bar)) & (lowest <= high)
        return stays

    return keep


def _matrix(table: pa.Table, dims: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, dims)


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names=names)


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
    order = np.lexsort((ids, -scores))[:count]
    return list(zip(ids[order].tolist(), scores[order].tolist()))


def _pairs(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int):
    """Every block of rows with every block of anchors, each pair a group."""
    rows = rows.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    anchors = anchors.withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    rows = rows.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int"))
    anchors = anchors.withColumn("anchor_block", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int"))
    return rows.groupBy("row_block", "anchor_block").cogroup(anchors.groupBy("row_block", "anchor_block"))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """The rows that take part, with whole-numbered components.

    Left out are rows without an id, a label or a vector, and those with a
    missing or non-finite component.  Of rows with one ``vec_id`` the one with
    the smallest label, and then vector, counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("bigint"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = usable.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND_PERCENT, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score within the band.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns
    don't matter.  ``is_anchor`` says which rows are anchors, by ``vec_id`` and
    ``label``.  ``whole_vectors`` tells which rows take part; missing last
    dimensions count as 0, and a score must fit into 64 bits.  A score is the
    inner product with the anchor.  An anchor's positives are the ``positives``
    other rows of its label with the highest scores.  Equal scores go by the
    smaller ``vec_id``.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive
    without such rows gives none, and an empty table an empty result.
    """
    rows = materialize(whole_vectors(vectors))
    n, n_anchors, dims = rows.agg(F.count("*"), F.count_if(is_anchor), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    row_blocks, anchor_blocks = (max(1, -(-k // block_rows)) for k in (n, n_anchors))
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("vector"))))
    anchors = rows.where(is_anchor)

    def find_positives(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, columns = block["vec_id"].to_numpy(), block["label"].to_numpy(), Columns(_matrix(block, dims))
        found = []
        for anchor, label, vector in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked, dims)):
            at, scores = columns.scan(vector, np.flatnonzero((labels == label) & (ids != anchor)), nearest(positives))
            found += [(anchor, *best) for best in _first(ids[at], scores, positives)]
        return _table(found, ["anchor_id", "positive_id", "score"])

    best = _pairs(rows, anchors, row_blocks, anchor_blocks).applyInArrow(find_positives, "anchor_id bigint, positive_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    chosen = best.withColumn("place", place).where(F.col("place") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores"))
    asking = materialize(anchors.join(chosen, "vec_id"))

    def find_negatives(block: pa.Table, asked: pa.Table) -> pa.Table:
        ids, labels, columns = block["vec_id"].to_numpy(), block["label"].to_numpy(), Columns(_matrix(block, dims))
        found = []
        for row, vector in zip(asked.drop_columns("vector").to_pylist(), _matrix(asked, dims)):
            bands = [(-(-band[0] * score // 100), band[1] * score // 100) for score in row["positive_scores"]]
            at, scores = columns.scan(vector, np.flatnonzero(labels != row["label"]), nearest_in(bands, negatives))
            for positive, score, (low, high) in zip(row["positive_ids"], row["positive_scores"], bands):
                inside = (scores >= low) & (scores <= high)
                found += [(row["vec_id"], positive, score, *hit) for hit in _first(ids[at[inside]], scores[inside], negatives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    hits = _pairs(rows, asking, row_blocks, anchor_blocks).applyInArrow(find_negatives, schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = hits.withColumn("rank", rank.cast("int")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
