"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tenderscope.llm import jaccard_join
from tenderscope.llm.components import connected_components
from tenderscope.llm.jaccard_join import signatures, similar_documents

SCHEMA = "doc_id bigint, text string, twin string"


def by_hand(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    find = lambda x: x if label[x] == x else find(label[x])
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                label[high] = low
    return sorted((doc, len(sets[doc]), find(doc)) for doc in sets)


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(40))
    rows = [(1000, None), (1001, ""), (1002, " "), (1003, "A b"), (1004, "a\nB"), (1005, "a b c")]
    shared = [word() for _ in range(25)]
    for size in (6, 9, 14, 20, 40, 70, 150, 400):
        base = [word() for _ in range(size)]
        rows += [(len(rows) * 7 % 997, " ".join(base))] * 1
        for _ in range(40):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                at = rng.randrange(len(text))
                text[at : at + 1] = rng.choice([[], [word()], [text[at], word()]])
            rows.append((len(rows) * 7 % 997, " ".join(text)))
        for _ in range(10):
            rows.append((len(rows) * 7 % 997, " ".join(shared + [word() for _ in range(size // 3)])))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, similar_documents(docs).collect())) == by_hand(rows)


def test_comparisons_grow_with_copies(spark, monkeypatch):
    """Clusters that share half of their text have leaders in common, but their sets aren't paired."""
    compared = jaccard_join._compared

    def pairs(copies):
        rng = random.Random(copies)
        word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(400))
        half, rows, counts = [word() for _ in range(24)], [], []
        for cluster in range(3):
            base = half + [word() for _ in range(24)]
            for _ in range(copies):
                text = list(base)
                text[rng.choice([0, 1, -1, -2])] = word()
                rows.append((len(rows), " ".join(text), None))

        def count(*args):
            out = compared(*args)
            counts.append(out.count())
            return out

        monkeypatch.setattr(jaccard_join, "_compared", count)
        groups = {(r.doc_id // copies, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert groups == {(0, 0), (1, copies), (2, 2 * copies)}
        return sum(counts)

    few, many = pairs(60), pairs(240)
    assert many < 6 * few, (few, many)


def test_odd_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", None), (3, "a b c d e f", None), (3, "a b c d e f", None), (2, "a b c d e f", None), (3, "x", None)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles) for r in got) == [(0, 2), (2, 2), (3, 1), (3, 2), (3, 2)]
    assert {r.component_id for r in got if r.doc_id and r.n_shingles == 2} == {2}


@pytest.mark.parametrize("size", [5, 8, 12, 20, 45, 66, 100, 300])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(400):
        values = rng.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
        gone = rng.integers(0, size // 5 + 1)
        new = int((size - gone) / 0.8) - size
        a, b = np.sort(values[:size]), np.sort(values[gone : size + max(0, new)])
        assert 100 * (size - gone) >= 80 * len(np.union1d(a, b))
        assert len(np.intersect1d(signatures(a, 80), signatures(b, 80)))


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (200, 201)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}


def test_stored_sets_are_three_quarters_as_long_and_keep_their_order():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 500, dtype=np.uint64))
    stored = jaccard_join._packed(values)
    assert 4 * len(stored) == 3 * values.nbytes
    found = jaccard_join._unpacked(stored)
    assert (np.diff(found) > 0).all() and (found >> np.uint64(16) == values >> np.uint64(16)).all()
    assert len(jaccard_join._unpacked(jaccard_join._packed(values[:0]))) == 0


@pytest.mark.parametrize("handle", [jaccard_join._sets, jaccard_join._signed(80)])
def test_a_large_batch_of_texts_needs_little_memory(handle):
    rng = np.random.default_rng(5)
    ids = list(range(4_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text_key": ids, "text": [" ".join(map(str, rng.integers(0, 10**6, 300))) for _ in ids]})
    tracemalloc.start()
    assert [i for part in handle(iter([batch])) for i in part["doc_id"].to_pylist()] == ids
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000
