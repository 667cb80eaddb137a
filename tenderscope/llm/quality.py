"""Quality rules: word and repetition counts, and how well a text compresses.

Repetitive text compresses far better than prose, random characters far worse.
The usual ratio falls with length, so each length has its own band.  Fixed
chunks find long texts of which only a part is prose.  What is usual depends on
the corpus, so the bands are measured on all of its texts that are known as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize
from tenderscope.functions.quantiles import exact_quantiles, quantile_column
from tenderscope.llm.words import SPACES, Words, text_slices

#: From so many bytes on: the lowest and highest ratio of compressed to plain size in any prose.  They stand in where too few good texts tell more.
BANDS = ((0, 0.0, 9.0), (100, 0.40, 1.3), (200, 0.35, 1.0), (400, 0.32, 0.9), (800, 0.28, 0.8), (3200, 0.22, 0.8), (12800, 0.16, 0.8))
#: Where the lengths begin that get a measured band each.
STEPS = (50, 100, 200, 300, 400, 565, 800, 1131, 1600, 2262, 3200, 4525, 6400, 9050, 12800)
#: How many good texts a length needs for a band of its own.
LEAST_TEXTS = 20
#: Measured bands leave out one text in a hundred at either end, and are then widened by this share on both sides.
MARGIN = 0.25
CHUNK_BYTES = 2048
#: A text is rejected if more than this share of its whole chunks lies outside their band.
CHUNK_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, odd_chunks double, base_failed boolean, kept boolean"
)
_MEASURES = "n_bytes bigint, chunk_ratios array<double>"


def _in_band(size: int, ratio: float, bands: tuple) -> bool:
    _, low, high = max(b for b in bands if b[0] <= size)
    return low <= ratio <= high


def _repeated_words(words: Words) -> np.ndarray:
    """For each word, whether it lies in a short window that its text has twice or more."""
    n = len(words.starts)
    starts = np.arange(max(0, n - REPEAT_WINDOW + 1))
    row = np.searchsorted(words.first, starts, side="right") - 1
    inside = starts + REPEAT_WINDOW <= words.first[row + 1] if len(starts) else starts.astype(bool)
    starts, row, runs = starts[inside], row[inside], words.runs(REPEAT_WINDOW)[inside]
    order = np.lexsort((runs, row))
    same = (runs[order][1:] == runs[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    edge = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edge, starts[order[twice]], 1)
    np.add.at(edge, starts[order[twice]] + REPEAT_WINDOW, -1)
    return np.cumsum(edge[:-1]) > 0


def _dup_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _judge(bands: tuple, chunk_bytes: int, chunk_share: float, chunk_band: tuple[float, float] | None = None, with_measures: bool = False):
    chunk_low, chunk_high = chunk_band or max(b for b in bands if b[0] <= chunk_bytes)[1:]
    names = [c.split()[0] for c in (f"{_RESULT}, {_MEASURES}" if with_measures else _RESULT).split(", ")]
    is_space, is_symbol = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    is_space[list(SPACES)] = True
    is_symbol[list(SYMBOLS)] = True

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets)
                n_words = np.diff(words.first)
                repeated = _totals(_repeated_words(words), words.first)
                ratios, odd, chunk_ratios = [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    raw = data[a:b].tobytes()
                    ratios.append(len(zstd.compress(raw)) / len(raw) if raw else None)
                    chunks = [raw[i : i + chunk_bytes] for i in range(0, len(raw) - chunk_bytes + 1, chunk_bytes)]
                    chunk_ratios.append([len(zstd.compress(c)) / chunk_bytes for c in chunks])
                    odd.append(sum(not chunk_low <= r <= chunk_high for r in chunk_ratios[-1]) / len(chunks) if chunks else 0.0)
                failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
                usual = [r is not None and _in_band(size, r, bands) and o <= chunk_share for size, r, o in zip(np.diff(offsets).tolist(), ratios, odd)]
                lines = [_dup_lines(t) if t else 0 for t in batch["text"].slice(row, end - row).to_pylist()]
                columns = [
                    batch["doc_id"].slice(row, end - row), n_words, _totals(~is_space[data] & ((data & 0xC0) != 0x80), offsets),
                    _totals(is_symbol[data], offsets), lines, repeated, pa.array(ratios, pa.float64()), odd, failed, ~failed & np.array(usual),
                ]
                if with_measures:
                    columns += [np.diff(offsets), pa.array(chunk_ratios, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return judge


def usual_bands(docs: DataFrame, labels: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[tuple, tuple[float, float] | None]:
    """Measure how well good texts compress: the bands by length, and the band for chunks.

    ``labels`` needs ``doc_id`` and ``quality`` (1: good).  All good texts are
    measured but those that the counts reject.  Lengths with too few texts, and
    texts longer than any good one, keep the band for any prose, and so do
    chunks (``None``) if there are too few.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"))
    measured = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_judge(BANDS, chunk_bytes, CHUNK_SHARE, with_measures=True), f"{_RESULT}, {_MEASURES}")
    # Joined after measuring, so that no text is shuffled.
    measured = measured.where("not base_failed").select("doc_id", "n_bytes", "ratio", "chunk_ratios").join(good, "doc_id", "left_semi")
    # Chunks are a length of their own, -1.
    each = measured.select(F.explode(F.expr("concat(array(struct(n_bytes as size, ratio)), transform(chunk_ratios, r -> struct(-1L as size, r as ratio)))")).alias("x")).select("x.*")
    step = F.when(F.col("size") < 0, -1).otherwise(F.array_max(F.filter(F.array(*map(F.lit, (0, *STEPS))), lambda s: s <= F.col("size"))))
    each = materialize(each.select(step.alias("step"), "size", "ratio"))
    ends = exact_quantiles(each, ["ratio"], [0.01, 0.99], ["step"])
    longest = each.groupBy("step").agg(F.max("size").alias("longest"))
    rows = ends.join(longest, "step").select("step", F.col("ratio__n").alias("n"), F.array(*[quantile_column("ratio", i) for i in (0, 1)]).alias("ends"), "longest").collect()
    found = {}
    for r in rows:
        if r.n >= LEAST_TEXTS:
            low, high = r.ends
            found[r.step] = (low - MARGIN * (high - low), high + MARGIN * (high - low))
    chunk_band = found.pop(-1, None)
    beyond = max((r.longest for r in rows), default=0) + 1
    any_prose = lambda size: max(b for b in BANDS if b[0] <= size)[1:]
    return tuple((s, *found.get(s, any_prose(s))) for s in sorted({0, *STEPS, beyond})), chunk_band


def judge_quality(
    docs: DataFrame, bands: tuple = BANDS, chunk_band: tuple[float, float] | None = None, chunk_bytes: int = CHUNK_BYTES, chunk_share: float = CHUNK_SHARE
) -> DataFrame:
    """Count what makes a text poor, and judge it by those counts and by its compression.

    Only ``doc_id`` and ``text`` are read; other columns don't matter.
    ``usual_bands`` measures ``bands`` and ``chunk_band`` for a corpus; without
    them, only what no prose looks like is rejected.  Returns one row per input
    row: the counts, ``ratio`` (compressed to plain size, null for an empty
    text), ``odd_chunks`` (the share of whole chunks outside their band),
    ``base_failed`` (too few words, or too many in repeated windows) and
    ``kept``.  Null and empty texts have no words and are not kept.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_judge(bands, chunk_bytes, chunk_share, chunk_band), _RESULT)
