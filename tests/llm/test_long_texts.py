"""Texts of millions of characters without a break must not stop the packing of the others."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenderscope.llm.packing import LONG_RUN, encoder, pack, token_pieces

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" ", "\n", "a", "é", "#", "7", "　", "ab\n" * 9 + " "])
def test_ids_around_long_runs(plain, run):
    encode = encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    for length in (LONG_RUN - 1, LONG_RUN, LONG_RUN + 1):
        text = f"before {run * (length // len(run))} after <|endoftext|> x"
        assert encode(text) == plain(text)


def test_long_runs_are_packed(spark, plain):
    texts = [" " * 5_000_000, "ab" * 1_000_000, "#" * 2_000_000 + " end", "short", None]
    pieces = token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).persist()
    rows = pieces.orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == i), dtype="<u4")
        assert ids.tolist() == [*plain(text or ""), 1]
    assert pack(pieces).count() == len(rows)
