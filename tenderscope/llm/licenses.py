"""License scans: MinHash bands over overlapping windows, confirmed by exact containment.

Texts are cut into windows that overlap so far that each license notice lies
whole inside one.  A window and a notice that share a lowest shingle under any
of the hash functions are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderscope.llm.words import NON_WORD, Words, mix, text_slices

def _gnu(name: str, kind: str, versions: tuple[str, ...]) -> Iterator[tuple[str, ...]]:
    full = f"GNU {kind}General Public License"
    yield name, f"under the {full}", full
    yield name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {full}", full
    for version in versions:
        own = f"{name}-{version}"
        short = version.removesuffix(".0")
        yield own, f"This work is licensed under the {full}, version {short}.", f"{full} version {short}"
        yield own, f"{full} version {short}", f"{full} version {short}"
        yield own, f"{full} v{short}", f"{full} v{short}"
        yield own, f"{full} as published by the Free Software Foundation, either version {short} of the License", full, f"version {short} of the License"


def _creative_commons(code: str, words: str) -> Iterator[tuple[str, ...]]:
    for version, scope in (("4.0", "International"), ("3.0", "Unported")):
        own = f"CC-{code}-{version}"
        yield own, f"Licensed under CC {code} {version}.", f"CC {code} {version}"
        yield own, f"CC {code} {version}", f"CC {code} {version}"
        yield own, f"This work is licensed under a Creative Commons {words} {version} {scope} License.", f"Commons {words} {version}"
        yield own, f"Creative Commons {words} {version}", f"Commons {words} {version}"


_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Apache License 2.0", "Apache License 2.0"),
    *_gnu("GPL", "", ("2.0", "3.0")),
    *_gnu("LGPL", "Lesser ", ("2.1", "3.0")),
    *_gnu("AGPL", "Affero ", ("3.0",)),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "under the BSD License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla Public License v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v. 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla Public License version 2.0"),
    ("ISC", "under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", "provided that the above copyright notice"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "released under the Unlicense"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0 1.0"),
    *_creative_commons("BY", "Attribution"),
    *_creative_commons("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_UNVERSIONED = ("GPL", "LGPL", "AGPL", "BSD")
#: License, notice, and the words that tell it from other versions and variants: they must all be there exactly.
TEMPLATES = (
    *_NOTICES,
    *((name, f"SPDX-License-Identifier: {name}", f"Identifier {name}") for name in dict.fromkeys(n[0] for n in _NOTICES) if name not in _UNVERSIONED),
)
SHINGLE = 3
#: One row a band.  A window holds at least 0.44 of its shingles in common with a notice inside it,
#: so all of 32 bands miss it with a probability below one in a hundred million.
BANDS = 32
CONTAINMENT = 0.8

_RESULT = "doc_id bigint, license string, start bigint, end bigint, containment double"


def _factors(bands: int) -> np.ndarray:
    return mix(np.arange(1, bands + 1, dtype=np.uint64), 11) | np.uint64(1)


class _Notices:
    """The notices' shingles and their lowest values, by the length of window that they need."""

    def __init__(self, templates, bands: int):
        self.names = [name for name, *_ in templates]
        self.shingles = []
        #: For each notice, the lengths and fingerprints of the words that must match exactly.
        self.exact = [[self._print(words) for words in exact] for _, _, *exact in templates]
        self.by_block: dict[int, list[int]] = {}
        for i, (_, text, *_) in enumerate(templates):
            words = self._words(text)
            self.shingles.append(np.unique(words.runs(SHINGLE)))
            if not len(self.shingles[-1]):
                raise ValueError(f"a notice needs at least {SHINGLE} words: {text!r}")
            block = 1
            while 2 * block < len(words.starts) - SHINGLE + 1:
                block = -(-3 * block // 2)
            self.by_block.setdefault(block, []).append(i)
        self.lowest = np.array([[(s * f).min() for s in self.shingles] for f in _factors(bands)])

    @staticmethod
    def _words(text: str) -> Words:
        raw = np.frombuffer(text.encode(), np.uint8)
        return Words(raw, np.array([0, len(raw)]), NON_WORD, lower=True)

    def _print(self, text: str) -> tuple[int, np.uint64]:
        words = self._words(text)
        n = len(words.starts)
        return n, words.between(np.array([0]), np.array([n]))[0]

    def has_exact(self, i: int, words: Words, start: int, end: int) -> bool:
        """Whether the words from ``start`` up to ``end`` hold all that notice ``i`` needs exactly."""
        for n, print_ in self.exact[i]:
            at = np.arange(start, end - n + 1)
            if not (words.between(at, at + n) == print_).any():
                return False
        return True


def _scan(templates, bands: int, containment: float):
    notices, factors = _Notices(templates, bands), _factors(bands)

    def candidates(values: np.ndarray) -> set[tuple[int, int, int]]:
        """Pairs of a window (its bounds in shingles) and a notice that share a band."""
        found = set()
        for factor, lowest in zip(factors, notices.lowest):
            scrambled = values * factor
            for block, own in notices.by_block.items():
                low = np.minimum.reduceat(scrambled, np.arange(0, len(values), block))
                # Three blocks make a window, and each block begins one.
                low = np.minimum(low, np.minimum(np.append(low[1:], low[-1:]), np.append(low[2:], np.repeat(low[-1:], min(2, len(low))))))
                for i in own:
                    found.update((int(at) * block, (int(at) + 3) * block, i) for at in np.flatnonzero(low == lowest[i]))
        return found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets, NON_WORD, lower=True)
                values = words.runs(SHINGLE)
                out = set()
                for low, high, i in candidates(values) if len(values) else ():
                    places = low + np.flatnonzero(np.isin(values[low:high], notices.shingles[i]))
                    texts = np.searchsorted(words.first, places, side="right") - 1
                    for text in np.unique(texts).tolist():
                        own = places[(texts == text) & (places + SHINGLE <= words.first[text + 1])]
                        share = len(np.unique(values[own])) / len(notices.shingles[i])
                        if share >= containment and notices.has_exact(i, words, int(own[0]), int(own[-1]) + SHINGLE):
                            first = int(words.first[text])
                            out.add((text + row, notices.names[i], int(own[0]) - first, int(own[-1]) + SHINGLE - first, share))
                rows = sorted(_best(out))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64())), *(pa.array([r[i] for r in rows], kind) for i, kind in ((1, pa.string()), (2, pa.int64()), (3, pa.int64()), (4, pa.float64())))],
                    ["doc_id", "license", "start", "end", "containment"],
                )

    return scan


def _best(found: set[tuple]) -> list[tuple]:
    """Of overlapping finds of one license, the one that holds most of the notice; none of a license whose version is found there too."""
    overlap = lambda x, y: x[0] == y[0] and x[2] < y[3] and y[2] < x[3]
    kept: list[tuple] = []
    for x in sorted(found, key=lambda x: (-x[4], x)):
        if not any(x[1] == y[1] and overlap(x, y) for y in kept):
            kept.append(x)
    return [x for x in kept if not any(y[1].startswith(f"{x[1]}-") and overlap(x, y) for y in kept)]


def find_licenses(docs: DataFrame, templates=TEMPLATES, bands: int = BANDS, containment: float = CONTAINMENT) -> DataFrame:
    """Find license notices in texts: one row for each place where enough of a notice's shingles stand together.

    Case (of ASCII letters) and punctuation don't matter.  Versions and variants
    must match exactly.  A template is a license, its notice, and any words that
    must stand in it unchanged.  Only ``doc_id`` and
    ``text`` are read.  Returns ``doc_id``, ``license``, ``start`` and ``end``
    (in words) and ``containment`` (the share of the notice's shingles found).
    Null, empty and unlicensed texts have no row.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(_scan(tuple(templates), bands, containment), _RESULT)
