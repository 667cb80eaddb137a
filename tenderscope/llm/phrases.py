"""Which passages of a text can occur elsewhere: content-selected phrases shared by documents.

Every window of consecutive words is represented by one phrase inside it, the
one with the smallest fingerprint.  Equal windows choose the same phrase, so a
window can only repeat where its phrase does, and neighbouring windows mostly
share a phrase.  Counting these phrases costs a small part of the text and
leaves only true candidates for the exact methods built on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.words import Words, mix, text_slices, window_minimum

#: Window starts that share a phrase are kept together in runs of at most so many.
RUN_WINDOWS = 128


def phrase_length(window: int) -> int:
    return max(1, window // 3)


class Runs:
    """Runs of neighbouring windows of one text that share a phrase."""

    def __init__(self, words: Words, window: int):
        size = phrase_length(window)
        values = mix(words.runs(size), 7)
        lowest = window_minimum(values, window - size + 1)
        starts = np.arange(max(0, len(words.starts) - window + 1))
        row = np.searchsorted(words.first, starts, side="right") - 1
        inside = starts + window <= words.first[row + 1] if len(starts) else starts.astype(bool)
        starts, row, phrase = starts[inside], row[inside], lowest[: len(starts)][inside]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (phrase[1:] != phrase[:-1]) | (row[1:] != row[:-1])
        heads = np.flatnonzero(new)
        new |= (np.arange(len(starts)) - np.repeat(heads, np.diff(np.append(heads, len(starts))))) % RUN_WINDOWS == 0
        heads = np.flatnonzero(new)
        self.row, self.phrase = row[heads], phrase[heads].view(np.int64)
        self.start = starts[heads]
        #: The number of windows of each run.
        self.windows = np.diff(np.append(heads, len(starts)))
        self._values = values

    def positions(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words at which the phrases of ``runs`` begin, with the run of each.

        Mostly one for a run; more where a text repeats the phrase, so that
        every window has the first place of its phrase inside it.
        """
        order = np.argsort(self._values, kind="stable")
        low = np.searchsorted(self._values[order], self.phrase[runs].view(np.uint64))
        start, last = self.start[runs].copy(), self.start[runs] + self.windows[runs] - 1
        out, places = [], []
        while len(runs):
            while (early := order[low] < start).any():
                low = low + early
            out.append(runs)
            places.append(order[low])
            more = order[low] < last
            runs, start, last, low = runs[more], order[low][more] + 1, last[more], low[more]
        return (np.concatenate(out), np.concatenate(places)) if out else (runs, runs)


def _phrases_of(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                runs = Runs(Words(data, offsets), window)
                pairs = np.unique(np.stack([runs.row, runs.phrase], axis=1), axis=0) if len(runs.row) else np.zeros((0, 2), np.int64)
                owners = pa.array(pairs[:, 0] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(owners), batch["text_key"].take(owners), pa.array(pairs[:, 1])], ["doc_id", "text_key", "phrase"]
                )

    return of


def keyed(docs: DataFrame) -> DataFrame:
    """The documents' id and text, with a key that tells texts of a repeated id apart."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def with_shared_phrases(texts: DataFrame, window: int) -> DataFrame:
    """Add to each text its phrases that other documents have too, as ``shared``: (phrase, documents)."""
    phrases = texts.where("doc_id is not null and text is not null").mapInArrow(
        _phrases_of(window), "doc_id bigint, text_key bigint, phrase bigint"
    )
    common = (
        phrases.groupBy("phrase")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("documents"))
        .where("low <> high")
        .select("phrase", "documents")
    )
    per_text = phrases.join(common, "phrase").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("phrase", "documents")).alias("shared"))
    return texts.join(per_text, ["doc_id", "text_key"], "left")


def shared_runs(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, Words, Runs, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, words, runs, the runs whose phrase is shared, and by how many documents."""
    shared = batch["shared"]
    lengths = shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = shared.flatten()
    owner = np.repeat(np.arange(len(batch)), lengths)
    marks = _marked(owner, flat.field(0).to_numpy(zero_copy_only=False))
    order = np.argsort(marks)
    marks, documents = marks[order], flat.field(1).to_numpy(zero_copy_only=False)[order]
    for row, end, data, offsets in text_slices(batch["text"]):
        if not lengths[row:end].any():
            continue
        words = Words(data, offsets)
        runs = Runs(words, window)
        key = _marked(runs.row + row, runs.phrase)
        at = np.minimum(np.searchsorted(marks, key), len(marks) - 1)
        found = np.flatnonzero(marks[at] == key)
        yield row, words, runs, found, documents[at[found]]


def _marked(row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    return mix(phrase.astype(np.int64).view(np.uint64) + mix(row.astype(np.uint64), 3))
