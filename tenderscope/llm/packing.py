"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  How many pieces there
are of each length is all that the plan needs, so it is the same small task
for any corpus: each sequence takes the longest piece left, and a subset-sum
search over bits picks the lengths that fill the rest most closely.  One such
filling is repeated as long as the pieces last.  The pieces then find their
places by their rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenderscope.functions.frames import materialize

CAPACITY = 2048
END_ID = 1
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The fast tokenizer's splitting rule overflows its stack in very long runs without, or of, white space.
LONG_RUN = 20_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_RUN)

_PIECES = "doc_id bigint, start bigint, length int, ids binary, doc_tokens bigint"


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from its file of ranks; the end-of-text string gets the id after the last rank."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encoder(path: str) -> Callable[[str], list[int]]:
    """Encodes texts by a file of ranks.

    Texts with very long runs are left to the slower tokenizer that reads the
    same vocabulary from the ``.json`` file beside it, with equal ids.
    """
    fast, steady = load_tokenizer(path), None

    def encode(text: str) -> list[int]:
        nonlocal steady
        if len(text) > LONG_RUN and (_LONG_SPACE.search(text) or max(map(len, text.split()), default=0) > LONG_RUN):
            steady = steady or Tokenizer.from_file(f"{path.removesuffix('.tiktoken')}.json")
            return steady.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all") if END_OF_TEXT in text else fast.encode_ordinary(text)

    return encode


def _cut(path: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
                starts = list(range(0, len(ids), capacity))
                pieces = [ids[i : i + capacity] for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array([row] * len(starts))), pa.array(starts, pa.int64()), pa.array([len(p) for p in pieces], pa.int32()),
                        pa.array([p.tobytes() for p in pieces], pa.binary()), pa.array([len(ids)] * len(starts), pa.int64()),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens"],
                )

    return cut


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise texts, close each with the end id, and cut them into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is a file of ranks, by default ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.  Only
    ``doc_id`` and ``text`` are read.  Returns ``doc_id``, ``start`` (tokens
    before the piece), ``length``, ``ids`` (unsigned 32-bit little-endian) and
    ``doc_tokens``.  A null or empty text is a single end id, and an empty
    table gives no pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_cut(path, capacity), _PIECES)


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Choose how many pieces of each length to take so that they fill ``room`` as closely as possible.

    Bit ``n`` of a set is on if some choice has the sum ``n``.  The sets after
    each step are kept, and going back through them gives the choice.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left:
            part = min(part, left)
            steps.append((reached, length, part))
            reached |= reached << length * part & mask
            left, part = left - part, part * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, part in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= length * part
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Plan the sequences for ``counts`` pieces of each length.

    Returns rows (length, first rank, end rank, first sequence, pieces in each
    sequence, offset): the pieces with these ranks go to consecutive sequences.
    """
    left, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        chosen = fill(left | {longest: left[longest] - 1}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], used[length] + each * times, sequence, each, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its place: ``sequence_id`` and ``offset``, beside its own columns.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to
    ``capacity``; other columns stay.  Columns that already have the names of
    the places are replaced.  An empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    spark = pieces.sparkSession
    # At most ``capacity`` rows come back, whatever the corpus.
    plan = plan_sequences({n: k for n, k in pieces.groupBy("length").count().collect()}, capacity)
    places = spark.createDataFrame(plan, "length int, low bigint, high bigint, first bigint, each int, at int")
    # Ranks among pieces of one length are taken in slices, for some lengths hold a large part of all pieces.
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "slice").agg(F.count("*").alias("n")).select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "start"))
    ranked = dealt.withColumn("own", own).join(earlier, ["length", "slice"]).withColumn("rank", F.col("own") + F.col("earlier") - 1)
    # The plan has a few rows for each length at most, so it is small for any corpus.
    placed = ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).drop(places["length"])
    inside = F.col("rank") - F.col("low")
    return placed.select(
        *(ranked[c] for c in pieces.columns), (F.col("first") + F.floor(inside / F.col("each"))).cast("bigint").alias("sequence_id"),
        (F.col("at") + inside % F.col("each") * ranked["length"]).cast("bigint").alias("offset"),
    )
