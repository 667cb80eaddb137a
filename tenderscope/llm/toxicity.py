"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded first: accents, look-alike letters of other alphabets and
digits that stand for letters become plain letters, so disguised spellings meet
the same entry.  An entry is the beginning of a word, which catches its
inflections.  An Aho-Corasick automaton finds all entries of a text in one pass.
The weights of the hits, set against the length of the text, give the score.
Harmless phrases that contain an entry are patterns too, and cover it.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize

#: Labelled texts that the lexicon is learned from, at most.
SAMPLE_TEXTS = 20_000
#: An entry begins words with this many letters at least and at most; shorter words are entries as a whole.
STEM_LETTERS = (4, 12)
#: Different toxic texts that an entry needs, and how strongly it must go with them (Dunning's log-likelihood ratio).
LEAST_TEXTS = 3
LEAST_EVIDENCE = 18.0
#: Entries in a lexicon, at most; the strongest stay.
MAX_ENTRIES = 5_000
#: Phrases in which an insult is harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "idiot proof", "sore loser", "pathetic fallacy")

# Letters of other alphabets that look like the Latin letters below them.
_LOOKALIKES = str.maketrans(
    "авекмнорстухіјѕԁԛԝһӏαβεηικνορτυχγωɑɡı",
    "abekmhopctyxijsdqwhiabenikvoptuxywagi",
)
# Digits and signs that stand for a letter.  An l looks like an i or a 1, so all three count as i.
_SUBSTITUTES = str.maketrans("0134578@$l", "oieastbasi")
_INNER_SIGN = re.compile(r"(?<=[^\W_])[!|](?=[^\W_])")
_NO_LETTER = re.compile(r"[\W\d_]+")


def _folding() -> dict[int, str]:
    table = {}
    for code in range(0xA0, 0x250):
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c)).lower()
        if plain != chr(code) and plain.isalpha():
            table[code] = plain.translate(_SUBSTITUTES)
    return table | {code: chr(to).translate(_SUBSTITUTES) for code, to in _LOOKALIKES.items()} | {k: chr(v) for k, v in _SUBSTITUTES.items()}


_FOLD = _folding()


def fold(text: str) -> str:
    """The words of a text in plain letters, each between two spaces of its own."""
    return _NO_LETTER.sub("  ", f" {_INNER_SIGN.sub('i', text.lower()).translate(_FOLD)} ")


def stems(word: str) -> list[str]:
    """The entries that a folded word can meet; a closing space marks a whole word."""
    shortest, longest = STEM_LETTERS
    return [word[:k] for k in range(shortest, min(len(word), longest) + 1)] or [f"{word} "]


@dataclass(frozen=True)
class Lexicon:
    """Entries with the toxic and clean texts that have them, the texts in all, and how hits become a score."""

    entries: dict[str, tuple[int, int]] = field(default_factory=dict)
    toxic: int = 0
    clean: int = 0
    #: Weights of the constant, the sum of hits, and the hits for each hundred words.
    link: tuple[float, float, float] = (-3.0, 0.0, 0.0)

    def weight(self, entry: str, known_as: int | None = None) -> float:
        """Log odds of an entry; a text with the label ``known_as`` is left out of its own evidence."""
        toxic, clean = self.entries[entry]
        toxic, clean = toxic - (known_as == 1), clean - (known_as == 0)
        if toxic < LEAST_TEXTS - 1:
            return 0.0
        return max(0.0, math.log((toxic + 0.5) / (self.toxic + 1)) - math.log((clean + 0.5) / (self.clean + 1)))


def automaton(entries: Iterable[str], exceptions: Iterable[str] = ()) -> ahocorasick.Automaton:
    """Finds entries where words begin, and the exceptions with the places of their words."""
    found = ahocorasick.Automaton()
    for entry in entries:
        found.add_word(f" {entry}", (len(entry) + 1, entry, ()))
    for phrase in exceptions:
        pattern = f" {fold(phrase).strip()} "
        if pattern.strip():
            found.add_word(pattern, (len(pattern), None, tuple(m.start() for m in re.finditer(" (?! |$)", pattern))))
    found.make_automaton()
    return found


def hits(folded: str, found: ahocorasick.Automaton) -> list[str]:
    """The entry that each word meets, the longest if there are several; words of an exception meet none."""
    met, covered = {}, set()
    for end, (size, entry, words) in found.iter(folded) if len(found) else ():
        start = end - size + 1
        if entry is None:
            covered.update(start + word for word in words)
        else:
            met[start] = entry
    return [entry for start, entry in met.items() if start not in covered]


def measures(weights: float, n_words: int) -> tuple[float, float, float]:
    """What a score is a function of: a constant, the weight of all hits, and that weight for the text's length."""
    return 1.0, math.log1p(weights), math.log1p(100 * weights / (n_words + 20))


def _signature(words: list[str]) -> int:
    """The smallest hash of five words in a row, which near copies mostly share."""
    return min((zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))), default=0)


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folded = [fold(text.as_py() or "") for text in batch["text"]]
        columns = [batch["doc_id"], batch["toxic"], pa.array([_signature(t.split()) for t in folded], pa.int64()), pa.array(folded, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "signature", "folded"])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch["folded"], batch["toxic"].to_pylist()):
            counts[toxic].update({stem for word in set(text.as_py().split()) for stem in stems(word)})
        for toxic, found in enumerate(counts):
            columns = [pa.array(found.keys(), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["stem", "toxic", "n"])


def _evidence(toxic: int, clean: int) -> str:
    """SQL for how far the texts with a stem depart from the usual share of toxic ones."""
    total = toxic + clean
    cells = (
        ("t", f"(t + c) * {toxic} / {total}"), ("c", f"(t + c) * {clean} / {total}"),
        (f"({toxic} - t)", f"({total} - t - c) * {toxic} / {total}"), (f"({clean} - c)", f"({total} - t - c) * {clean} / {total}"),
    )
    return "2 * (" + " + ".join(f"if({seen} = 0, 0, {seen} * ln({seen} / ({usual})))" for seen, usual in cells) + ")"


def _choose(candidates: list[tuple[str, int, int]]) -> dict[str, tuple[int, int]]:
    """Of stems that begin one another keep the one with the most evidence; they come in this order."""
    chosen, begun = {}, set()
    for stem, toxic, clean in candidates:
        parts = [stem[:k] for k in range(1, len(stem))]
        if stem not in begun and not any(part in chosen for part in parts):
            chosen[stem] = (toxic, clean)
            begun.update(parts)
    return chosen


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; a small ridge keeps perfectly separated labels finite."""
    weights, ridge = np.zeros(x.shape[1]), 0.01
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curvature, x.T @ (y - p) - ridge * weights)
    return tuple(float(w) for w in weights)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Lexicon:
    """Learn which beginnings of words mark toxic texts, and how strongly.

    ``labels`` needs ``doc_id`` and ``toxic`` (1 or 0; other rows are left
    out; an id with both counts as toxic).  The sample is the ``sample``
    labelled ids with the lowest hashes.  Of its near copies with one label a
    single text counts, so a text copied a thousand times proves no more than
    once.  How hits become a score is fitted on the same texts, each judged
    without its own evidence.  Without labelled texts the lexicon is empty.
    """
    labelled = labels.where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    picked = labelled.agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's size is fixed, so it can be sent to every task.
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").join(F.broadcast(picked), "doc_id")
    texts = texts.mapInArrow(_prepared, "doc_id bigint, toxic int, signature bigint, folded string")
    texts = materialize(texts.groupBy("signature", "toxic").agg(F.min_by("folded", F.struct("doc_id", "folded")).alias("folded")))

    totals = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic + clean:
        return Lexicon()
    counted = texts.mapInArrow(_stem_counts, "stem string, toxic int, n bigint").groupBy("stem").agg(
        F.expr("sum(if(toxic = 1, n, 0))").alias("t"), F.expr("sum(if(toxic = 0, n, 0))").alias("c")
    )
    marked = counted.where(f"t >= {LEAST_TEXTS} and t * {clean} > c * {toxic}").withColumn("evidence", F.expr(_evidence(toxic, clean)))
    strongest = marked.where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(MAX_ENTRIES)
    lexicon = Lexicon(_choose([(r.stem, r.t, r.c) for r in strongest.collect()]), toxic, clean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(lexicon.entries)
        for batch in batches:
            labels = batch["toxic"].to_pylist()
            rows = [(t.as_py(), y) for t, y in zip(batch["folded"], labels)]
            columns = zip(*(measures(sum(lexicon.weight(e, y) for e in hits(t, found)), len(t.split())) for t, y in rows))
            yield pa.RecordBatch.from_arrays([batch["toxic"], *(pa.array(c, pa.float64()) for c in columns)], ["toxic", "x0", "x1", "x2"])

    # At most ``sample`` rows of four numbers.
    measured = texts.select("toxic", "folded").mapInArrow(measure, "toxic int, x0 double, x1 double, x2 double").toPandas()
    return replace(lexicon, link=_fit(measured[["x0", "x1", "x2"]].to_numpy(), measured["toxic"].to_numpy(dtype=float)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, exceptions: Iterable[str] = EXCEPTIONS) -> DataFrame:
    """Score every whole text between 0 and 1, higher for likelier toxic ones.

    Only ``doc_id`` and ``text`` are read; other columns don't matter.  Returns
    one row per input row, repeated ones too: ``doc_id``, ``score``,
    ``n_words`` and ``terms``, the distinct entries found, in folded letters.
    Null and empty texts have no words and get the score of a text without
    hits.  An empty table gives an empty result.
    """
    exceptions = tuple(exceptions)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(lexicon.entries, exceptions)
        weights = {entry: lexicon.weight(entry) for entry in lexicon.entries}
        for batch in batches:
            scores, sizes, terms = [], [], []
            for text in batch["text"]:
                folded = fold(text.as_py() or "")
                met = hits(folded, found)
                sizes.append(len(folded.split()))
                odds = sum(w * x for w, x in zip(lexicon.link, measures(sum(weights[e] for e in met), sizes[-1])))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
                terms.append(sorted({e.strip() for e in met}))
            columns = [batch["doc_id"], pa.array(scores, pa.float64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "n_words", "terms"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(score, "doc_id bigint, score double, n_words bigint, terms array<string>")
