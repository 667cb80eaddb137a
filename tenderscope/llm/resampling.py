"""Draw the documents that read most like a target text (Xie et al., 2023).

The features of a text are its runs of words, hashed into buckets.  A bucket
that the target fills more than the corpus does raises the weight of the
documents that have it.  Gumbel noise on the weights turns taking the highest
scores into drawing without replacement, in proportion to the weights.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize
from tenderscope.llm.words import NON_WORD

BUCKETS = 10_000
#: Features are all runs of one up to so many words.
LONGEST_RUN = 1
#: Texts with fewer words are never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# One pass over the bytes lower-cases A-Z and makes every separator a space.
_PLAIN = bytes(32 if i in NON_WORD else i + 32 if 65 <= i <= 90 else i for i in range(256))
_SPACES = regex.compile(rb" +")
_FEATURES = "doc_id bigint, n_words bigint, n_features bigint, buckets array<int>, counts array<int>"


def run_pattern(length: int) -> regex.Pattern:
    """Matches ``length`` words from the start of one on; overlapped scanning finds the runs from each word."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (length - 1))


def _hashed(longest: int, buckets: int):
    patterns = [run_pattern(k) for k in range(1, longest + 1)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                data = _SPACES.sub(b" ", (text.as_py() or "").encode().translate(_PLAIN))
                runs = [Counter(m[0] for m in p.finditer(data, overlapped=True)) for p in patterns]
                sizes.append((runs[0].total(), sum(r.total() for r in runs)))
                hashes = np.array([zlib.crc32(x) % buckets for r in runs for x in r], dtype=np.int64)
                filled, place = np.unique(hashes, return_inverse=True)
                found.append((filled, np.bincount(place, [n for r in runs for n in r.values()], len(filled)).astype(np.int64)))
            ends = np.cumsum([0, *(len(filled) for filled, _ in found)])
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(part), pa.int32())) for part in zip(*found)]
            columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*sizes)), *lists]
            if found:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "buckets", "counts"])

    return features


def hashed_features(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """The features of each whole text: how many of them fall into which buckets.

    ``texts`` needs ``doc_id`` and ``text``.  Words are runs of letters, digits
    and characters outside ASCII, with A-Z lower-cased.  Null and empty texts
    have no features.
    """
    return texts.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_hashed(longest, buckets), _FEATURES)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All buckets and counts of a batch in a row, and where each document begins."""
    ends = np.concatenate([[0], np.cumsum(batch["buckets"].value_lengths().to_numpy(zero_copy_only=False))])
    return batch["buckets"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64), ends.astype(np.int64)


def bucket_totals(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            filled, counts, _ = _flat(batch)
            np.add.at(totals, filled, counts)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(totals[filled])], ["bucket", "n"])

    summed = features.select("buckets", "counts").mapInArrow(add, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in summed.collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: thousandths of the log ratio, with one more feature in each bucket."""
    size = float(len(corpus))
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled, counts, ends = _flat(batch)
            sums = np.concatenate([[0], np.cumsum(gains[filled] * counts)])[ends]
            n = batch["n_features"].to_numpy()
            weight = np.diff(sums) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_words"], batch["n_features"], pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def _ranked(table: DataFrame, *order) -> DataFrame:
    """Number the rows of a table by a total order, from 1, without bringing them together.

    Ranges of the order are numbered on their own and begin after the rows of
    the ranges before them.
    """
    ranges = materialize(table.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    # A row for each range: as many as there are shuffle partitions.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("own", own).join(F.broadcast(earlier), "range").withColumn("rank", F.col("earlier") + F.col("own")).drop("range", "own", "earlier")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, longest: int = LONGEST_RUN, buckets: int = BUCKETS, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more, the likelier the closer they are to ``target``.

    Both tables need ``text``, and ``docs`` a ``doc_id``; other columns don't
    matter.  Returns one row per input row: ``doc_id``, ``n_features``,
    ``weight`` (the mean gain of its features, 0 without any), ``score``
    (weight and noise) and ``rank``, from 1 for the highest score, null for
    documents that are not drawn.  Equal scores go by the smaller ``doc_id``.
    The noise follows from ``seed`` and ``doc_id``, so copies of a row score
    alike, and each may be drawn; a null id counts as empty text.  Without
    target texts, documents of common words weigh less than those of rare ones.
    An empty table gives an empty result.
    """
    features = materialize(hashed_features(docs, longest, buckets))
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(wanted, buckets))
    weighed = features.mapInArrow(_weighed(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise).withColumn("short", F.col("n_words") < min_words))
    drawn = scored.where("not short").count() * percent // 100
    ranked = _ranked(scored, F.col("short"), F.desc("score"), F.col("doc_id"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank"))
