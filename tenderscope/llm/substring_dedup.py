"""Removal of passages that an earlier document already has, by partitioned suffix trees.

Suffixes that can repeat are split by their leading content into groups that
fit in memory.  Where a leading phrase is too common, its suffixes are split
by the longest prefix that matters, a whole window: any shorter one can be a
header that many documents have before they differ.  Equal windows are one row
by then, so such a group never grows.  Each group becomes one subtree; its
internal nodes at the depth of a whole window are the repeats, and the lowest
document below such a node keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.phrases import keyed, shared_runs, with_shared_phrases
from tenderscope.llm.words import Words

#: A phrase in more documents than this is split by whole windows.
GROUP_DOCUMENTS = 5_000
#: Subtrees are built together up to about so many bytes of text.
TREE_BYTES = 4 << 20

_SUFFIXES = "part bigint, mark bigint, doc_id bigint, text_key bigint, start bigint, length int"


def _cut(window: int, group_documents: int, with_words: bool):
    """Cut out the runs of windows that can repeat, each with the group (``part``) that decides on it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, runs, found, documents in shared_runs(batch, window):
                common = documents > group_documents
                rare, hot = found[~common], found[common]
                # Runs of a common phrase fall apart into single windows, each dealt by all its words.
                each = np.repeat(hot, runs.windows[hot])
                step = np.arange(len(each)) - np.repeat(np.cumsum(runs.windows[hot]) - runs.windows[hot], runs.windows[hot])
                single = runs.start[each] + step
                start = np.concatenate([runs.start[rare], single])
                length = np.concatenate([runs.windows[rare] + window - 1, np.full(len(single), window)])
                prefix = words.between(single, single + window).view(np.int64)
                part = np.concatenate([runs.phrase[rare], prefix])
                of = np.concatenate([runs.row[rare], runs.row[each]])
                owner = pa.array(of + row)
                columns = [
                    pa.array(part), pa.array(words.between(start, start + length).view(np.int64)), batch["doc_id"].take(owner),
                    batch["text_key"].take(owner), pa.array(start - words.first[of]), pa.array(length.astype(np.int32)),
                ]
                names = [c.split()[0] for c in _SUFFIXES.split(", ")]
                if with_words:
                    columns.append(pa.array([b" ".join(words.text(s, s + n).split()) for s, n in zip(start.tolist(), length.tolist())], pa.binary()))
                    names.append("words")
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut


def node_names(words: Words, depth: int) -> np.ndarray:
    """Name the tree node at ``depth`` words below the root on the path of each suffix.

    Suffixes get the same name exactly if they share their first ``depth``
    words.  Nodes at doubled depths are named by the pair of nodes that their
    path is made of; suffixes that end before that depth get names of no use.
    """
    names = np.unique(words.hashes, return_inverse=True)[1].astype(np.int64)
    have = 1
    while have < depth:
        step = min(have, depth - have)
        pairs = names[: len(names) - step] << 32 | names[step:]
        names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        have += step
    return names


def _repeats(table: pa.Table, window: int) -> pa.RecordBatch:
    """Build the subtrees of whole groups and find the word ranges that lower documents have too."""
    texts = table["words"].combine_chunks().cast(pa.large_binary())
    size = texts.buffers()[2].size if texts.buffers()[2] else 0
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    words = Words(np.frombuffer(texts.buffers()[2], np.uint8, size)[offsets[0] : offsets[-1]], offsets - offsets[0])
    nodes = node_names(words, window)
    windows = np.diff(words.first) - window + 1
    row = np.repeat(np.arange(len(texts)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    node = nodes[words.first[row] + step]
    doc = table["doc_id"].to_numpy()[row]
    lowest = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(lowest, node, doc)
    # The windows to remove, as ranges of words in each text.
    hit = np.flatnonzero(lowest[node] < doc)
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
    first = hit[new]
    last = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
    ranges = np.stack([step[first], step[last] + window], axis=1).astype(np.int32)
    bounds = np.searchsorted(row[first], np.arange(len(texts) + 1)) * 2
    return pa.RecordBatch.from_arrays(
        [table["part"].combine_chunks(), pa.array(words.between(words.first[:-1], words.first[1:]).view(np.int64)), table["doc_id"].combine_chunks(), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ranges.ravel()))],
        ["part", "mark", "keeper", "ranges"],
    )


def _subtrees(window: int):
    """Read the groups in order and build their subtrees, a few whole groups at a time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            part = batch["part"].to_numpy()
            last = int(np.searchsorted(part, part[-1]))  # the last group may go on in the next batch
            if last or held and held[-1]["part"][-1].as_py() != part[0]:
                whole = [*held, batch.slice(0, last)]
                if sum(b.nbytes for b in whole) >= TREE_BYTES:
                    yield _repeats(pa.Table.from_batches(whole), window)
                    held, batch = [], batch.slice(last)
            held.append(batch)
        if held:
            yield _repeats(pa.Table.from_batches(held), window)

    return build


def _kept(window: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                words = (text or "").encode().split()
                drop = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans or ():
                    drop[span["start"]] += 1
                    drop[span["end"]] -= 1
                keep = np.cumsum(drop[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return keep


def suffix_groups(marked: DataFrame, window: int, group_documents: int) -> DataFrame:
    """The different suffixes (``words``) of each group (``part``), with the lowest document that has each."""
    suffixes = marked.mapInArrow(_cut(window, group_documents, True), f"{_SUFFIXES}, words binary")
    return suffixes.groupBy("part", "words").agg(F.min("doc_id").alias("doc_id"))


def remove_repeated_passages(docs: DataFrame, window: int = 50, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Drop every word inside a window of ``window`` words that a document with a smaller id has too.

    Only ``doc_id`` and ``text`` are read; other columns don't matter.  Returns
    one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space).  A null text has no
    words.  Repeats inside one document stay.  Rows that share an id are one
    document for the comparison.  A row without an id is kept whole, and
    nothing is compared with it.  An empty table gives an empty result.
    """
    texts = keyed(docs)
    marked = with_shared_phrases(texts, window)
    # Equal runs need one entry in a tree; the lowest document stands for them.
    found = suffix_groups(marked, window, group_documents).repartition("part").sortWithinPartitions("part").mapInArrow(
        _subtrees(window), "part bigint, mark bigint, keeper bigint, ranges array<int>"
    )
    own = marked.mapInArrow(_cut(window, group_documents, False), _SUFFIXES).join(found, ["part", "mark"])
    pairs = F.expr("transform(sequence(0, size(ranges) - 2, 2), i -> struct(start + ranges[i] as start, start + ranges[i + 1] as end))")
    spans = (
        own.where("doc_id > keeper or size(ranges) > 0")
        .select("doc_id", "text_key", F.when(F.col("doc_id") > F.col("keeper"), F.expr("array(struct(start as start, start + length as end))")).otherwise(pairs).alias("own"))
        .groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_list("own")).alias("spans"))
    )
    return texts.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _kept(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )
