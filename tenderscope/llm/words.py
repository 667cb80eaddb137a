"""Vectorised word tools for Arrow batches of texts.

A batch is viewed as one UTF-8 byte buffer.  Every separator is ASCII, so word
boundaries can be found on bytes.  Words and runs of words get 64-bit
polynomial fingerprints from running sums, which makes the fingerprint of any
run of words a subtraction, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = bytes([9, 10, 11, 12, 13, 32])
#: Everything in ASCII that is neither a digit nor a letter.
NON_WORD = bytes(i for i in range(128) if not (48 <= i <= 57 or 65 <= i <= 90 or 97 <= i <= 122))
#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
#: Fingerprints take some 60 bytes of memory for each, in every Python worker.
SLICE_BYTES = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE, _BYTE_INVERSE = (np.uint64(x) for x in (0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)))
_WORD_BASE, _WORD_INVERSE = (np.uint64(x) for x in (0xAF251AF3B0F025B5, pow(0xAF251AF3B0F025B5, -1, 1 << 64)))
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that their order is as good as random."""
    x = values ^ np.uint64(seed * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64), 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= SLICE_BYTES * 4:
            _POWERS[int(base)] = known
    return known[:n]


def _running(values: np.ndarray, base: np.uint64) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    return sums


class Words:
    """The words of some texts: byte ranges, fingerprints, and where each text begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES, lower: bool = False):
        is_word = np.ones(257, dtype=bool)
        is_word[list(separators)] = False
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        self.data = data
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = is_word[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside[:-1]
        before[offsets] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = inside.copy()
        after[offsets] = False
        # A word ends where the next byte is a separator or belongs to another text.
        self.ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
        #: Words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, offsets)
        sums = _running(_BYTE_VALUES[data], _BYTE_BASE)
        raw = (sums[self.ends] - sums[self.starts]) * _powers(_BYTE_INVERSE, len(data) + 1)[self.starts]
        self.hashes = mix(raw + (self.ends - self.starts).astype(np.uint64))
        self._sums = None

    def runs(self, length: int) -> np.ndarray:
        """Fingerprints of the ``length`` words from each word on; those that leave their text mean nothing."""
        if self._sums is None:
            self._sums = _running(self.hashes, _WORD_BASE)
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * _powers(_WORD_INVERSE, n), length)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the words from ``start`` up to ``end``."""
        if self._sums is None:
            self._sums = _running(self.hashes, _WORD_BASE)
        raw = (self._sums[end] - self._sums[start]) * _powers(_WORD_INVERSE, len(self.hashes) + 1)[start]
        return mix(raw + (end - start).astype(np.uint64))

    def text(self, start: int, end: int) -> bytes:
        """The bytes from word ``start`` up to the end of word ``end - 1``."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, end row, bytes, and offsets of the rows within them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbouring values from each position on."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    out, have = values, 1
    while have * 2 <= width:
        out = np.minimum(out[: len(out) - have], out[have:])
        have *= 2
    return np.minimum(out[:n], out[width - have : width - have + n]) if have < width else out[:n]
