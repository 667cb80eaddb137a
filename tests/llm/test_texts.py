"""Operators that judge or format single rows, against plain Python."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderscope.llm.chat import read_turns, reply_examples, trained_text
from tenderscope.llm.decontamination import find_benchmark_text
from tenderscope.llm.licenses import find_licenses
from tenderscope.llm.packing import pack, token_pieces
from tenderscope.llm.quality import judge_quality, usual_bands
from tenderscope.llm.secrets import find_secrets, find_spans, redact
from tenderscope.llm.url_rules import judge_urls

DOCS = "doc_id bigint, text string, n_words string, spans string, length string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None, None) for i, t in texts], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice(["th", "er", "on", "ing", "é", "st", "a"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_quality_counts_and_bands(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one two", prose(rng, 700), "same line here\n" * 200, prose(rng, 300) + "\nA b\nA b\n \n \n#x $$"]
    texts.append(base64.b85encode(rng.randbytes(9000)).decode().replace("a", " "))
    texts += [prose(rng, 12) + " " + " ".join(prose(rng, 6).split() * 2) + " " + prose(rng, k) for k in range(30, 70, 10)]
    got = {r.doc_id: r for r in judge_quality(documents(spark, enumerate(texts))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) for j in range(5) if windows[tuple(words[k : k + 5])] > 1}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert [i for i in got if got[i].kept] == [i for i in got if i in (4, 6) or i >= 8 and not got[i].base_failed]
    assert judge_quality(documents(spark, [])).count() == 0


def test_quality_bands_follow_good_texts(spark):
    # Made-up prose, the same with symbols after each word, and random characters.
    rng = random.Random(7)
    good = [prose(rng, rng.randrange(600, 1500)) for _ in range(120)]
    marked = [" ".join(w + 3 * rng.choice("#$%&*") for w in prose(rng, 900).split()) for _ in range(10)]
    letters = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz     ") for _ in range(6000)) for _ in range(5)]
    encoded = [" ".join(base64.b64encode(rng.randbytes(60)).decode() for _ in range(80)) for _ in range(5)]
    docs = documents(spark, enumerate(good + marked + letters + encoded))
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(110)] + [(None, 1), (5, 1), (999, 1)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in judge_quality(docs, *usual_bands(docs, labels)).where("kept").collect()}
    assert not {i for i in kept if i >= 120} and len({i for i in kept if i < 120}) >= 116
    assert judge_quality(docs, *usual_bands(docs, labels.limit(0))).where("kept").count() >= 120


def test_secrets(spark):
    # All of these are made up for the test.
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"1"}', b"0123456789"))
    integer = lambda n: b"\x02" + bytes([n]) + bytes(range(1, n + 1))
    body = integer(1) + b"\x04\x50" + bytes(range(80))
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    text = f'é "Password": "abcdef" secret=token:abcdef12 AKIA{"Z" * 16} AKIAX {"0a" * 12} {token} {key} {"QUJD" * 20}'
    kinds = [k for _, k, _ in find_spans(text)]
    assert kinds == ["assign", "access", "hex", "signed_token", "encoded_key"]
    block = f"-----BEGIN PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END PRIVATE KEY-----"
    assert [k for _, k, _ in find_spans(block)][0] == "key_block"
    assert redact(f"a {block} b") == "a [secret] b"
    got = {r.doc_id: r.spans for r in find_secrets(documents(spark, [(1, text), (2, None), (3, ""), (None, text), (1, text)])).collect()}
    assert [tuple(s) for s in got[1]] == [(k, a, b) for a, k, b in find_spans(text)]
    assert got[2] == got[3] == [] and len(got[None]) == 5


def hits_by_hand(texts, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc, text in texts:
        words, hit, ids = split(text), set(), set()
        for item, other in items:
            own = split(other)
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit.update(range(at, at + size))
                        ids.add(item)
        out.append((doc, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(out, key=str)


def test_benchmark_text(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate([40, 12, 10, 6, 2, 1, 30])] + [(None, prose(rng, 15)), (20, None), (21, ""), (11, "a a a"), (11, "x y z w")]
    texts = [(i, prose(rng, rng.randrange(80))) for i in range(30)] + [(90, None), (91, ""), (92, "...")]
    for i, (_, item) in enumerate(items):
        cut = (item or "").split()[rng.randrange(3) :]
        texts.append((40 + i, prose(rng, 9) + " " + ", ".join(cut).upper().replace("É", "é") + "! " + prose(rng, 5)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = find_benchmark_text(documents(spark, texts), benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == hits_by_hand(texts, items, 10)
    assert {r.n_hit for r in find_benchmark_text(documents(spark, texts), benchmark.limit(0)).collect()} == {0}
    assert find_benchmark_text(documents(spark, []), benchmark).collect() == []


def test_large_benchmark(spark):
    rng = random.Random(13)
    items = [(i, prose(rng, 2500)) for i in range(200)]
    texts = [(i, prose(rng, 60) + " " + " ".join(items[i][1].split()[-17 - i :]) + " " + prose(rng, 5)) for i in range(0, 200, 9)] + [(500, prose(rng, 3000))]
    texts.append((501, " ".join(items[7][1].split()[100:109] + items[8][1].split()[100:109])))
    got = find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_hit, r["items"]) for r in got) == [(i, 17 + i, [str(i)]) for i in range(0, 200, 9)] + [(500, 0, []), (501, 0, [])]


def test_licenses(spark):
    rng = random.Random(4)
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [(1, prose(rng, 500) + "\n" + notice.upper() + "\n" + prose(rng, 300)), (2, "Released under the MIT License."), (3, None), (4, ""), (5, prose(rng, 400)), (6, "License")]
    got = [(r.doc_id, r.license, r.start, r.end) for r in find_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    before = len(re.findall("[a-z]+", re.sub("é", "e", texts[0][1].split("\n")[0])))
    assert got == [(1, "GPL-3.0", before, before + 12), (2, "MIT", 0, 5)]


def test_license_versions_and_variants(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License as published by the Free Software Foundation, either version %s of the License"
    cases = [
        ("Licensed under the MIT License", "MIT"), ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"), ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        (gnu % ("", "2"), "GPL-2.0"), (gnu % ("Lesser ", "2.1"), "LGPL-2.1"), (gnu % ("Affero ", "3"), "AGPL-3.0"), ("under the terms of the Mozilla Public License, v. 2.0.", "MPL-2.0"), ("Mozilla Public License 2.0", "MPL-2.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY 3.0.", "CC-BY-3.0"), ("Licensed under the Apache License, Version 1.1.", None),
        ("This is free and unencumbered software released into the public domain.", "Unlicense"), ("Licensed under the ISC license", "ISC"), ("SPDX-License-Identifier: LGPL-3.0", "LGPL-3.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"), ("under the GNU General Public License", "GPL"),
    ]
    found = find_licenses(documents(spark, enumerate(text for text, _ in cases))).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (_, name) in enumerate(cases) if name]


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("a.net/", "allow"), (None, "block"), ("/x", "block"), ("org", "block")]
    rng = random.Random(5)
    hosts = ["Example.com", "www.example.com", "x.www.example.com", "notexample.com", "com", "net", "a.net", "b.a.net", "c.org", "de", "", "a..net", "example.com."]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/x', '/es/', '/es/y?q=/en/', '#a/', '?x://y/'])}" for _ in range(300)] + [None, "", "example.com/en/", "://", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = []
        for rule, verdict in rules:
            own, slash, rest = (rule or "/").partition("/")
            if own and (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
                fits.append((len(rule), len(own), rule, verdict))
        best = max(fits, default=(0, 0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[2:]), url
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "rule string, verdict string")).collect()} == {"allow"}


def test_chat_round_trip(spark):
    # Made-up turns that contain control strings.
    rows = [
        (1, 0, "system", "be <|im_end|> brief"), (1, 1, "user", "<|<\\|"), (1, 2, "assistant", "a\\<|im_start|>é"), (1, 3, "user", None), (1, 4, "assistant", ""),
        (2, 0, "user", "no reply"), (3, 0, "assistant", "x"), (3, 1, "user", "y<"), (4, 0, None, "|z"), (5, 0, "assistant", "same"), (5, 0, "assistant", "same"), (None, None, "user", "n"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id bigint, turn bigint, role string, text string, example string")
    got = trained_text(reply_examples(turns)).withColumn("read", read_turns(F.col("formatted"))).orderBy("conv_id", "example").collect()
    whole = {r.conv_id: [tuple(t) for t in r.read] for r in got if r.closing}
    assert whole == {c: [(x[2] or "", x[3] or "") for x in rows if x[0] == c] for c in {x[0] for x in rows}}
    assert [r.trained for r in got if r.conv_id == 1] == ["a\\<|im_start|>é", ""]
    assert [r.trained for r in got if r.conv_id == 3] == ["x", ""] and [r.trained for r in got if r.conv_id == 5] == ["same", "same"]
    assert reply_examples(turns.limit(0)).count() == 0


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packing(spark, capacity):
    rng = random.Random(6)
    texts = [(i, prose(rng, rng.randrange(60))) for i in range(200)] + [(300, None), (301, ""), (302, "a<|endoftext|> b  c\n\n d 's"), (303, prose(rng, 3000))] + [(i, "same text") for i in range(400, 500)]
    rows = pack(token_pieces(documents(spark, texts), capacity=capacity), capacity).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    read = lambda r: [int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4)]
    for doc, text in texts:
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [i for r in own for i in read(r)] == [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    total = sum(r.length for r in rows)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= total / capacity * 1.02 + 1
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack(token_pieces(documents(spark, []))).count() == 0


def test_quality_bands_are_measured_on_every_good_text(spark):
    # Made-up texts: many of common words, then many of rare ones.
    rng = random.Random(5)
    texts = [prose(rng, 20) for _ in range(1500)] + [" ".join(f"{rng.randrange(10**6):06d}" for _ in range(12)) for _ in range(1500)]
    docs = documents(spark, enumerate(texts))
    bands, _ = usual_bands(docs, docs.selectExpr("doc_id", "1 quality"))
    judged = {r.doc_id: r for r in judge_quality(docs).where("not base_failed").collect()}
    size = lambda i: len(texts[i].encode())
    for start, end in ((50, 100), (100, 200)):
        low, high = np.quantile([r.ratio for i, r in judged.items() if start <= size(i) < end], [0.01, 0.99])
        found = next(b for b in bands if b[0] == start)
        assert np.allclose(found[1:], (low - 0.25 * (high - low), high + 0.25 * (high - low)), atol=1e-9)
