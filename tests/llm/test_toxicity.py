"""The toxicity lexicon: folding, exceptions, and what it learns from labels."""

from __future__ import annotations

import random

from tenderscope.llm.toxicity import Lexicon, automaton, fold, hits, learn_lexicon, score_toxicity
from tests.llm.test_texts import documents, prose

LEXICON = Lexicon({"idiot": (40, 0), "trash": (40, 1), "ass ": (20, 0)}, 50, 500, (-4.0, 1.0, 1.0))


def test_disguised_spellings_meet_their_entry():
    found = automaton(LEXICON.entries)
    # Made-up insults: a digit, an accent, a Cyrillic letter, a sign inside a word, an ending.
    for text in ("1d1ot", "ÍDÌOT!!", "idiоt", "id!ot", "idiots."):
        assert hits(fold(f"you {text} there"), found) == ["idiot"]
    assert hits(fold("An ass, ass assembly; semitrash tra sh"), found) == ["ass ", "ass "]
    assert hits(fold("trash"), automaton([])) == [] and hits(fold(""), found) == []


def test_exceptions_cover_only_their_own_words():
    found = automaton(LEXICON.entries, ["trash can", "", "idiot"])
    assert hits(fold("Trash can, trash cans, TRASH  can trash"), found) == ["trash", "trash"]
    assert hits(fold("idiot idiots"), found) == ["idiot"]


def test_learned_from_labels(spark):
    rng = random.Random(5)
    # Made-up insults in made-up prose, some of it long; sixty copies of one text are labelled toxic too.
    texts, labels = {}, []
    for i in range(240):
        words = prose(rng, rng.randrange(15, 300)).split()
        toxic = i % 4 == 0
        for _ in range(2 + len(words) // 40 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["blargface", "zonkers", "Zonking"]))
        texts[i], labels = " ".join(words), [*labels, (i, int(toxic))]
    copied = prose(rng, 60) + " remarkable"
    for i in range(300, 360):
        texts[i], labels = copied, [*labels, (i, 1)]
    texts |= {400: None, 401: "", 402: "A zonk3rs blargface!", 403: "word " * 500_000}
    docs = documents(spark, texts.items())
    known = [x for x in labels if x[0] % 3] + [(None, 1), (5, None), (9999, 1)]
    lexicon = learn_lexicon(docs, spark.createDataFrame(known, "doc_id bigint, toxic int"))
    assert {"blargface"[:k] for k in range(4, 10)} & {e.replace("i", "l") for e in lexicon.entries}
    assert any(e.startswith("zonk") for e in lexicon.entries)
    # One text proves nothing, however often it is copied.
    assert not any(e.startswith("rema") for e in lexicon.entries)
    got = {r.doc_id: r for r in score_toxicity(docs, lexicon).collect()}
    assert len(got) == len(texts)
    held_out = [(i, y) for i, y in labels if i % 3 == 0 and i < 300]
    assert all((got[i].score >= 0.7) == bool(y) for i, y in held_out)
    assert got[402].score >= 0.7 > 0.3 > got[400].score == got[401].score and got[403].n_words == 500_000


def test_without_labels_or_texts(spark):
    docs = documents(spark, [(1, "some text"), (1, "some text"), (None, "x")])
    empty = learn_lexicon(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert empty.entries == {} and len({r.score for r in score_toxicity(docs, empty).collect()}) == 1
    assert score_toxicity(docs, empty).count() == 3
    assert score_toxicity(documents(spark, []), LEXICON).count() == 0
    one_kind = learn_lexicon(docs, spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int"))
    assert one_kind.entries == {} and score_toxicity(docs, one_kind).first().score < 0.5
