"""Secret scans: patterns for credentials, and encoded keys confirmed by their structure.

Random-looking text alone says little, so an encoded candidate is decoded and
reported only if its bytes are built like a private key or a signed token: lengths
that nest exactly, a known key header, or a token header that names its
signature.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: name: pattern, the group that is measured, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----\s*((?:[A-Za-z-]+: [^\n]*\n)*)([A-Za-z0-9+/=\s]+)-----END \1-----")
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
_PLAIN_ENCODED = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
KINDS = (*PATTERNS, "signed_token", "key_block", "encoded_key")

_SPANS = "array<struct<kind: string, start: int, end: int>>"


def _decode(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Split nested-length data into its elements (tag, content); None if the lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether bytes are built like a private key, protected by a password or not.

    Public keys and signatures have similar parts but give nothing away.
    """
    if data.startswith(b"openssh-key-v1\x00"):
        return True
    outer = _elements(data) if data[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    named = lambda part: part[0] == 0x30 and (_elements(part[1]) or [(0, b"")])[0][0] == 0x06
    if tags[0] == 0x02 and len(inner[0][1]) == 1:
        # After the version: the key in a string, the algorithm's name and the key, or the many numbers of the key.
        return tags[1] == 0x04 or (named(inner[1]) and tags[2:3] == [0x04]) or (len(tags) >= 6 and set(tags[:6]) == {0x02})
    # The cipher's name and the key under it.
    return named(inner[0]) and tags[1:] == [0x04]


def _is_key_block(headers: str, body: str) -> bool:
    data = _decode(body)
    # Under the older protection the whole key is cipher text, in blocks of eight bytes.
    return is_private_key(data) or ("ENCRYPTED" in headers and len(data) >= 32 and len(data) % 8 == 0)


def _encoded_keys(text: str) -> set[tuple[int, int]]:
    found = {m.span() for m in _HEX_KEY.finditer(text) if is_private_key(bytes.fromhex(m[0]))}
    for run in _ENCODED.finditer(text):
        if is_private_key(_decode(run[0])):
            found.add(run.span())
        else:
            # A key of the usual alphabet may be joined to other words by a hyphen or underscore.
            found |= {m.span() for m in _PLAIN_ENCODED.finditer(text, *run.span()) if is_private_key(_decode(m[0]))}
    return found


def _is_signed_token(text: str) -> bool:
    try:
        header = json.loads(_decode(text.split(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """All secrets of a text as (start, kind, end), by start and then in the order of ``KINDS``."""
    spans = [
        (m.start(), kind, m.end()) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least
    ]
    spans += [(m.start(), "signed_token", m.end()) for m in _SIGNED_TOKEN.finditer(text) if _is_signed_token(m[0])]
    spans += [(m.start(), "key_block", m.end()) for m in _KEY_BLOCK.finditer(text) if _is_key_block(m[2], m[3])]
    spans += [(a, "encoded_key", b) for a, b in _encoded_keys(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_spans(t)] if t else [] for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each text: ``doc_id`` and ``spans`` (kind, start, end in characters).

    Only ``doc_id`` and ``text`` are read; other columns don't matter.  One row
    per input row; null and empty texts have no spans.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_scan, f"doc_id bigint, spans {_SPANS}")


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each secret, or run of overlapping ones, replaced."""
    out, done = [], 0
    for start, _, end in find_spans(text):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]


def redacted(text: Column) -> Column:
    """A column of texts without their secrets; a null stays null."""

    def replace(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return F.pandas_udf(replace, "string")(text)
