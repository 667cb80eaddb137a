"""Repeated passages against a brute-force search."""

from __future__ import annotations

import random

import pytest

from tenderscope.llm.phrases import keyed, with_shared_phrases
from tenderscope.llm.substring_dedup import remove_repeated_passages, suffix_groups

SCHEMA = "doc_id bigint, text string, n_words string"


def brute_force(rows, window):
    owner = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            owner[key] = min(doc, owner.get(key, doc))
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        drop = set()
        for i in range(len(words) - window + 1):
            if owner[tuple(words[i : i + window])] < doc:
                drop.update(range(i, i + window))
        out.append((doc, len(words), len(drop), b" ".join(w for i, w in enumerate(words) if i not in drop).decode()))
    return sorted(out)


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n: [rng.choice(["été", "b", "c", "dd", "e,", "F"]) + str(rng.randrange(30)) for _ in range(n)]
    passage, rows = text(40), []
    for doc in range(60):
        words = text(rng.randrange(50))
        if rng.random() < 0.7:
            a = rng.randrange(20)
            words += passage[a : a + rng.randrange(8, 40)] + text(rng.randrange(5))
        if rng.random() < 0.1:
            words = ["same"] * 300
        rows.append((doc * 7 % 61, rng.choice([" ", "\n", " \t "]).join(words)))
    return rows + [(100, None), (101, ""), (102, rows[0][1]), (103, rows[0][1]), (104, " \n "), (105, "a\x1cb c\xa0d")]


@pytest.mark.parametrize("group_documents", [5_000, 3])
def test_matches_brute_force(spark, group_documents):
    rows = corpus(group_documents)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    got = remove_repeated_passages(docs, 10, group_documents).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 10)


def test_common_header_stays_in_small_groups(spark):
    """Documents that begin alike and then differ have many different windows behind one long prefix."""
    header = [f"h{i}" for i in range(30)]
    rows = [(i, " ".join([*header, *(f"t{i}x{j}" for j in range(40))])) for i in range(200)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    groups = suffix_groups(with_shared_phrases(keyed(docs), 40), 40, 20).groupBy("part").count().collect()
    assert len(groups) >= 200 and max(r["count"] for r in groups) <= 20
    assert sorted(map(tuple, remove_repeated_passages(docs, 25, 20).collect())) == brute_force(rows, 25)


def test_odd_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    text = " ".join(map(str, range(20)))
    rows = [(None, text, None), (1, text, None), (1, text, None), (2, text, None)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 20)]
