"""Passages shared between documents, found with a sparse suffix array.

Only the suffixes at content-selected positions are kept: in every window of
words, the phrase with the smallest fingerprint.  Sorting them brings those
with the longest common beginnings together; each is compared with its
neighbours, and a match is extended to the left as well as to the right.  The
sort is dealt by ranges of the whole order, so even one phrase that a large
part of all documents share is spread over many slices.  Matches between the
slices of such a phrase are found by the fingerprints of the windows around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64

from tenderscope.functions.frames import materialize
from tenderscope.llm.phrases import keyed, phrase_length, shared_runs, with_shared_phrases
from tenderscope.llm.words import mix

_SUFFIX = "phrase bigint, after binary, before binary, doc_id bigint, start bigint, last bigint"
_ORDER = ("phrase", "after", "before", "doc_id", "start")
#: A match with another document, or a window that suffixes of other slices may share.
_FOUND = "doc_id bigint, start bigint, end bigint, other bigint, window bigint"


def _suffixes(window: int):
    """The kept suffixes of each text: the words after and, nearest first, before each selected position."""
    reach = window - phrase_length(window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words, runs, found, _ in shared_runs(batch, window):
                chosen, at = runs.positions(found)
                # Neighbouring runs can choose the same position.
                at, keep = np.unique(at, return_index=True)
                chosen = chosen[keep]
                of = runs.row[chosen]
                first, last = words.first[of], words.first[of + 1]
                after = [b" ".join(words.text(a, b).split()) for a, b in zip(at.tolist(), np.minimum(at + window, last).tolist())]
                before = [b" ".join(words.text(a, b).split()[::-1]) if a < b else b"" for a, b in zip(np.maximum(at - reach, first).tolist(), at.tolist())]
                # A text that goes round in circles repeats one suffix; the first and the last place stand for all.
                near = np.diff(at) <= window
                new = [True, *(not n or a != b or c != d for n, a, b, c, d in zip(near.tolist(), after[1:], after, before[1:], before))][: len(at)]
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(at)) - 1 if len(head) else head
                of, chosen = of[head], chosen[head]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.phrase[chosen]), pa.array([after[i] for i in head], pa.binary()), pa.array([before[i] for i in head], pa.binary()),
                        batch["doc_id"].take(pa.array(of + row)), pa.array(at[head] - first[head]), pa.array(at[tail] - first[head]),
                    ],
                    [c.split()[0] for c in _SUFFIX.split(", ")],
                )

    return cut


def _common(a: bytes, b: bytes) -> int:
    """How many words two word sequences have in common at their beginning."""
    a, b = a.split(), b.split()
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@lru_cache(1024)
def _beginnings(words: bytes) -> np.ndarray:
    """Fingerprints of the first 0, 1, 2, ... words."""
    state = xxh3_64()
    out = [state.intdigest()]
    for word in words.split():
        state.update(word + b" ")
        out.append(state.intdigest())
    return np.array(out, dtype=np.uint64)


def _windows_beyond(suffixes: list[tuple], ends: list[tuple], window: int) -> pa.RecordBatch:
    """The windows around suffixes of one phrase that may occur in another slice too.

    ``ends`` are the suffixes at the slice's ends.  What lies beyond an end has
    no more words in common with a suffix than the end itself has.  Of a window
    that several documents of this slice share, two of them stand for all.
    """
    parts = [np.zeros((4, 0), dtype=np.int64)]
    for _, after, before, doc, start, last in suffixes:
        left, right = _beginnings(before), _beginnings(after)
        reach = min(window, max(_common(after, end[1]) for end in ends))
        ahead = np.arange(window - len(left) + 1, reach + 1)
        if len(ahead):
            prints = mix(left[window - ahead] + mix(right[ahead], 5), 11).view(np.int64)
            parts.append(np.stack([np.full(len(ahead), doc), start - window + ahead, last + ahead, prints]))
    doc, start, end, prints = np.concatenate(parts, axis=1)
    order = np.lexsort((doc, prints))
    doc, start, end, prints = doc[order], start[order], end[order], prints[order]
    head = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    size = np.diff(np.append(head, len(prints)))
    keep = np.repeat(doc[head] == doc[head + size - 1], size)
    keep[head] = keep[head + size - 1] = True
    columns = [doc[keep], start[keep], end[keep], None, prints[keep]]
    return _found([pa.nulls(int(keep.sum()), pa.int64()) if c is None else pa.array(c) for c in columns])


def _nearest(row: tuple, seen: dict) -> list[tuple]:
    """For every number of words to the left, the last suffix of another document that came with the same words there."""
    key, near = 0, []
    for word in (None, *row[2].split()):
        key = hash((key, word))
        last, other = seen.get(key, (None, None))
        near.append(last if last is None or last[3] != row[3] else other)
        seen[key] = (row, other if last is None or last[3] == row[3] else last)
    return list({id(x): x for x in near if x}.values())


def _match(a: tuple, b: tuple, window: int) -> list[tuple]:
    """What both suffixes have in common, as a match for either one; nothing if it is too short."""
    right, left = _common(a[1], b[1]), _common(a[2], b[2])
    return [(x[3], x[4] - left, x[5] + right, y[3], None) for x, y in ((a, b), (b, a))] if left + right >= window else []


def _backwards(suffixes: list[tuple], window: int) -> list[tuple]:
    """Compare the suffixes of documents that have a phrase twice or more with their nearest successors.

    A successor looks back to the last of them only, so the others would miss it.
    """
    times, seen, out = Counter(x[3] for x in suffixes), {}, []
    if len(times) in (1, len(suffixes)):
        return out
    for row in reversed(suffixes):
        near = _nearest(row, seen)
        if times[row[3]] > 1:
            for x in near:
                out += _match(row, x, window)[:1]
    return out


def _neighbours(window: int):
    """Compare each suffix of a sorted slice with its nearest predecessors and successors.

    For every number of words to the left, the nearest suffix with the same
    words there has the longest match to the right, so no other needs a look.
    The first and the last phrase of a slice may go on in others, so their
    windows are returned as well.
    """

    def matches(rows: list[tuple]) -> pa.RecordBatch:
        return _found([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening: list[tuple] = []
        current: list[tuple] = []
        seen: dict = {}
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(batch[c].to_pylist() for c in (*_ORDER, "last"))):
                if current and row[0] != current[0][0]:
                    out += _backwards(current, window)
                    opening = opening or current
                    current = []
                    seen.clear()
                current.append(row)
                for x in _nearest(row, seen):
                    out += _match(x, row, window)
            yield matches(out)
        yield matches(_backwards(current, window))
        if opening:
            yield _windows_beyond(opening, opening[:1], window)
            yield _windows_beyond(current, current[-1:], window)
        elif current:
            yield _windows_beyond(current, [current[0], current[-1]], window)

    return compare


def _found(columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _FOUND.split(", ")])


def shared_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """The passages of at least ``window`` words that a document shares with another one.

    Only ``doc_id`` and ``text`` are read; other columns don't matter.  Returns
    ``doc_id``, ``spans`` (merged word ranges, ``start`` included, ``end`` not,
    in order) and ``others`` (ids of neighbours that the matches were found
    with; a passage in many documents names a few of them).  Documents that share nothing have no
    row.  Null and short texts and rows without an id share nothing; rows that
    repeat an id count as one document.
    """
    marked = with_shared_phrases(keyed(docs), window)
    suffixes = marked.mapInArrow(_suffixes(window), _SUFFIX).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    found = materialize(suffixes.mapInArrow(_neighbours(window), _FOUND))
    # Matches between suffixes that lie in different slices.
    windows = found.where("window is not null").drop("other")
    shared = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high")
    partner = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other")
    between = windows.join(shared, "window").select("doc_id", "start", "end", partner)
    matches = found.where("window is null").drop("window").unionByName(between)
    merge = """aggregate(array_sort(collect_set(struct(start, end))), cast(array() as array<struct<start: bigint, end: bigint>>),
        (done, x) -> if(size(done) > 0 and x.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start, greatest(element_at(done, -1).end, x.end) as end))),
            concat(done, array(x))))"""
    return matches.groupBy("doc_id").agg(F.expr(merge).alias("spans"), F.array_sort(F.collect_set("other")).alias("others"))
