"""The stages from raw documents to training sequences, with missing and repeated ids."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_text, drop_near_copies, keep_prose, pack_sequences, redact_secrets
from tests.llm.test_texts import prose


def test_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(9)
    a, b, c, d, item = (prose(rng, 120) for _ in range(5))
    folder = str(tmp_path)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")

    def after(stage, rows):
        return sorted(((r.doc_id, r.text) for r in stage(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), folder).collect()), key=str)

    expect = lambda rows: sorted(rows, key=str)
    assert after(keep_prose, [(None, a), (None, "short"), (1, b), (1, "short"), (2, c), (2, c)]) == expect([(None, a), (1, b), (2, c), (2, c)])
    rows = [(None, a), (None, b), (5, b + " end"), (1, c), (1, d), (1, c), (3, d + " end"), (7, item), (7, item)]
    assert after(drop_near_copies, rows) == expect([(None, a), (5, b + " end"), (1, c), (1, d), (7, item)])
    assert after(drop_benchmark_text, [(None, a), (None, item), (1, b), (1, item), (2, c), (2, c)]) == expect([(None, a), (1, b), (2, c), (2, c)])
    # A made-up password.
    assert after(redact_secrets, [(None, "password=abcdef1"), (1, a), (1, a)]) == expect([(None, "[secret]"), (1, a), (1, a)])
    packed = pack_sequences(spark, spark.createDataFrame([(None, a), (None, a), (1, b), (1, c)], "doc_id bigint, text string"), folder).collect()
    assert len(packed) == 4 and len({(r.sequence_id, r.offset) for r in packed}) == 4


def test_quality_stage_knows_every_kind_of_good_text(spark, tmp_path):
    # Made-up texts, all good: one kind has the ids with the lowest hashes, the other the rest.
    rng = random.Random(3)
    ids = [r.id for r in spark.range(2300).orderBy(F.xxhash64("id")).collect()]
    codes = lambda: " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=9)) for _ in range(30))
    docs = spark.createDataFrame([(i, prose(rng, 60) if n < 2000 else codes()) for n, i in enumerate(ids)], "doc_id bigint, text string")
    docs.selectExpr("doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in keep_prose(spark, docs, str(tmp_path)).collect()}
    assert len(kept.intersection(ids[2000:])) > 290
