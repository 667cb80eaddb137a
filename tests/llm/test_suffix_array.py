"""Shared passages against a brute-force search."""

from __future__ import annotations

from tenderscope.llm.suffix_array import shared_passages
from tests.llm.test_substring_dedup import SCHEMA, corpus


def windows_elsewhere(rows, window):
    """Per document, the words inside windows that another document has."""
    owners, out = {}, {}
    cut = [(doc, text.encode().split()) for doc, text in rows if text]
    for doc, words in cut:
        for i in range(len(words) - window + 1):
            owners.setdefault(tuple(words[i : i + window]), set()).add(doc)
    for doc, words in cut:
        for i in range(len(words) - window + 1):
            if len(owners[tuple(words[i : i + window])]) > 1:
                out.setdefault(doc, set()).update(range(i, i + window))
    return out


def test_finds_shared_passages(spark):
    rows = corpus(1)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    want = windows_elsewhere(rows, 10)
    got = {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in shared_passages(docs, 10).collect()}
    assert got == want


def test_phrase_over_many_slices(spark):
    """A passage that all documents share; pairs of them share more of it, to the left or to the right."""
    common = [f"c{i}" for i in range(6)]
    rows = []
    for i in range(300):
        left = [f"l{i % 150}x{j}" for j in range(4)]
        right = [f"r{(i * 7) % 150}x{j}" for j in range(4)] if i % 3 else [f"q{i}x{j}" for j in range(4)]
        rows.append((i, " ".join([f"a{i}", *left, *common, *right, f"z{i}"])))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        got = {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in shared_passages(docs, 10).collect()}
    finally:
        spark.conf.set(name, before)
    want = windows_elsewhere(rows, 10)
    assert got == want and len(want) == 300


def test_passage_twice_in_one_document(spark):
    """Each place counts, in the lowest document too, and where one place has more in common with the other document."""
    rows = []
    for k in range(60):
        passage, own = [f"p{k}x{i}" for i in range(14)], [f"o{k}x{i}" for i in range(40)]
        rows.append((3 * k, " ".join(["a", *passage, *own[:20], *passage, *own[20:], *passage[:11], "b"])))
        rows.append((3 * k + 1, " ".join(["c", *passage, "d"])))
        if k % 2:
            rows.append((3 * k + 2, " ".join(["e", *passage[2:], *own[5:9], *passage, "f"])))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {r.doc_id: {i for s in r.spans for i in range(s.start, s.end)} for r in shared_passages(docs, 10).collect()}
    assert got == windows_elsewhere(rows, 10)


def test_odd_rows(spark):
    assert shared_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(60)))
    rows = [(None, text, None), (1, text, None), (1, text, None), (3, None, None), (4, "", None)]
    assert shared_passages(spark.createDataFrame(rows, SCHEMA)).collect() == []
    (a, b) = shared_passages(spark.createDataFrame([*rows, (2, "x " + text + "\ny", None)], SCHEMA)).orderBy("doc_id").collect()
    assert (a.doc_id, a.others, [tuple(s) for s in a.spans]) == (1, [2], [(0, 60)])
    assert (b.doc_id, b.others, [tuple(s) for s in b.spans]) == (2, [1], [(1, 61)])
