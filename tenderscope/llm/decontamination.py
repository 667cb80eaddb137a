"""Benchmark decontamination by a prefix-filtered set join.

A benchmark window is a set of short shingles, and a document holds the window
only if it holds all of them.  So it is enough to look for one, and the rarest
in the corpus brings the fewest candidates.  Documents and windows are joined
on it.  Its place in the window says where the window would have to lie in the
document; what stands there is then compared word by word.

The corpus is read twice, to count shingles and to look for the rarest ones,
however large the benchmark is.  Filters of a fixed size keep most shingles
that no window has out of the joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize
from tenderscope.llm.phrases import keyed
from tenderscope.llm.words import NON_WORD, Words, text_slices

WINDOW = 10
SHINGLE = 3
#: Rows that a task hands on at a time.
CHUNK = 10_000

_WINDOWS = "item string, phrase string, shingles array<bigint>, size int"
_PLACES = "doc_id bigint, text_key bigint, n_words bigint, shingle bigint, place bigint, before int, context string"


def _words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for row, end, data, offsets in text_slices(texts):
        yield row, end, Words(data, offsets, NON_WORD, lower=True)


def _phrase(words: Words, start: int, end: int) -> bytes:
    """Words joined by one space."""
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start:end].tolist(), words.ends[start:end].tolist()))


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def _cut(window: int):
    """Cut benchmark items into windows with their shingles; an item of fewer words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in _words(batch["text"]):
                for i, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist()), row):
                    length = min(window, last - first)
                    size = min(SHINGLE, length)
                    shingles = words.runs(size).view(np.int64) if size else None
                    starts = range(first, last - length + 1) if size else range(0)
                    for at in range(0, len(starts), CHUNK):
                        part = starts[at : at + CHUNK]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([batch["item"][i].as_py()] * len(part), pa.string()), _strings([_phrase(words, s, s + length) for s in part]),
                                pa.array([shingles[s : s + length - size + 1] for s in part], pa.list_(pa.int64())), pa.array([size] * len(part), pa.int32()),
                            ],
                            ["item", "phrase", "shingles", "size"],
                        )

    return cut


def _filters(shingles: DataFrame) -> dict[int, np.ndarray]:
    """Per shingle length, 2^26 bits that tell which values of a shingle's first 26 bits occur."""
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(shingle, 38) & 63 as int))")
    filled = shingles.groupBy("size", F.shiftrightunsigned("shingle", 44).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    size, at, bits = (filled[c].to_numpy() for c in ("size", "at", "bits"))
    out = {}
    for n in np.unique(size).tolist():
        out[n] = np.zeros(1 << 20, dtype=np.int64)
        out[n][at[size == n]] = bits[size == n]
    return out


def _passing(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Where ``values`` pass a filter."""
    return np.flatnonzero(bits[values >> np.uint64(44)].view(np.uint64) >> (values >> np.uint64(38) & np.uint64(63)) & np.uint64(1))


def _count(filters):
    """Count how often the texts have the shingles that pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in _words(batch["text"]):
                for size, bits in filters.value.items():
                    values = words.runs(size)
                    found, n = np.unique(values[_passing(values, bits)].view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["shingle", "n"])

    return count


def _search(filters, window: int):
    """The places of shingles that pass, with the words around them, after a row with each text's number of words."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_key", "n_words", "shingle", "place", "before", "context"]
        for batch in batches:
            for row, end, words in _words(batch["text"]):
                part = batch.slice(row, end - row)
                nothing = [pa.nulls(end - row, t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.string())]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_key"], pa.array(np.diff(words.first)), *nothing], names)
                for size, bits in filters.value.items():
                    values = words.runs(size)
                    places = _passing(values, bits)
                    owner = np.searchsorted(words.first, places, side="right") - 1
                    inside = places + size <= words.first[owner + 1]
                    places, owner = places[inside], owner[inside]
                    # A shingle of fewer words is a whole item.
                    around = window - size if size == SHINGLE else 0
                    low, high = np.maximum(places - around, words.first[owner]), np.minimum(places + size + around, words.first[owner + 1])
                    for at in range(0, len(places), CHUNK):
                        own = slice(at, at + CHUNK)
                        who = pa.array(owner[own])
                        context = [_phrase(words, a, b) for a, b in zip(low[own].tolist(), high[own].tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [
                                part["doc_id"].take(who), part["text_key"].take(who), pa.nulls(len(who), pa.int64()), pa.array(values[places[own]].view(np.int64)),
                                pa.array(places[own] - words.first[owner[own]]), pa.array((places - low)[own].astype(np.int32)), _strings(context),
                            ],
                            names,
                        )

    return search


def _rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each different window with its items and the shingle that the corpus has least often; without those that lack one there."""
    each = windows.select("phrase", "size", F.posexplode("shingles").alias("skipped", "shingle")).distinct().join(counts, "shingle", "left")
    first = each.groupBy("phrase", "size").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "skipped", "shingle")).alias("rarest")).where("rarest.n > 0")
    items = windows.groupBy("phrase").agg(F.collect_set("item").alias("items"))
    return first.join(items, "phrase").select("phrase", "size", "rarest.skipped", "rarest.shingle", "items")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find what documents have in common with benchmark items: ``window`` words in a row, or a whole shorter item.

    Case (of ASCII letters) and punctuation don't matter.  Of ``docs`` only
    ``doc_id`` and ``text`` are read, of ``benchmark`` only ``item_id`` and
    ``text``.  Returns a row for each different pair of id and text:
    ``doc_id``, ``text_key`` (the text's ``xxhash64``), ``n_words``,
    ``n_hit`` (words inside any window) and ``items`` (the distinct ids of the
    windows' items as strings, sorted).  Null and empty texts on either side
    match nothing; an item without an id counts for ``n_hit`` only.  Without
    documents there are no rows, and without items no hits.  A very long text
    is handled by one task, whose memory grows with its length.
    """
    texts, sc = keyed(docs), docs.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    windows = materialize(items.mapInArrow(_cut(window), _WINDOWS))
    known = sc.broadcast(_filters(windows.select("size", F.explode("shingles").alias("shingle"))))
    counts = texts.select("text").mapInArrow(_count(known), "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = materialize(_rarest(windows, counts))
    places = materialize(texts.mapInArrow(_search(sc.broadcast(_filters(rarest)), window), _PLACES))
    length = F.size(F.split("phrase", " "))
    there = F.array_join(F.slice(F.split("context", " "), F.greatest(F.col("before") - F.col("skipped") + 1, F.lit(1)), length), " ")
    start = F.col("place") - F.col("skipped")
    hits = places.join(rarest, "shingle").where((F.col("before") >= F.col("skipped")) & (there == F.col("phrase"))).select(
        "doc_id", "text_key", F.lit(None).cast("bigint").alias("n_words"), F.struct(start.alias("start"), (start + length).alias("end")).alias("range"), "items"
    )
    counted = places.where("shingle is null").select(
        "doc_id", "text_key", "n_words", F.lit(None).cast("struct<start: bigint, end: bigint>").alias("range"), F.lit(None).cast("array<string>").alias("items")
    )
    merged = counted.unionByName(hits).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("range")).alias("ranges"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    covered = """aggregate(ranges, struct(0L as total, 0L as done), (x, r) ->
        struct(x.total + greatest(r.end - greatest(r.start, x.done), 0) as total, greatest(r.end, x.done) as done), x -> x.total)"""
    return merged.select("doc_id", "text_key", "n_words", F.expr(covered).alias("n_hit"), "items")
