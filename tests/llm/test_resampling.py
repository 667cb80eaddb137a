"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tenderscope.llm.resampling import resample
from tests.llm.test_texts import documents, prose

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(docs, target, percent, longest, buckets, min_words, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(i, *features(text)) for i, text in docs]
    corpus, wanted = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
    rows = []
    for i, n_words, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        uniform = (int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None, n_words])
    long = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(long[: percent * len(long) // 100]):
        row[4] = rank + 1
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 50, 45), (1, 7, 100)])
def test_equals_plain_python(spark, longest, buckets, percent):
    rng = random.Random(longest)
    texts = [prose(rng, rng.randrange(0, 90)) for _ in range(150)]
    texts += [None, "", "...", "A-b_c d É9 " * 30, texts[3], "One " * 19, "One " * 20, "x" * 3_000_000, "long run " * 200_000]
    rows = [*enumerate(texts), (None, texts[5]), (3, texts[3])]
    target = [texts[0], None, "one One ONE two", prose(rng, 200)]
    table = spark.createDataFrame([(t, "clash") for t in target], "text string, doc_id string")
    got = resample(documents(spark, rows), table, percent, longest, buckets, 20, 7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, target, percent, longest, buckets, 20, 7)


def test_empty_tables(spark):
    some, none = documents(spark, [(1, "a b " * 20)]), documents(spark, [])
    assert resample(none, some).count() == 0
    assert tuple(resample(some, none, percent=100).first())[::4] == (1, 1)
