"""Ready-made jobs over the tables of a folder, each taking a session and that folder.

They apply the operators of this package with their production settings and
digest long texts and lists, so that results can be compared and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm.chat import read_turns, reply_examples, trained_text
from tenderscope.llm.decontamination import find_benchmark_text
from tenderscope.llm.jaccard_join import similar_documents
from tenderscope.llm.licenses import find_licenses
from tenderscope.llm.packing import pack, token_pieces
from tenderscope.llm.quality import judge_quality, usual_bands
from tenderscope.llm.resampling import resample
from tenderscope.llm.secrets import PATTERNS, find_secrets
from tenderscope.llm.substring_dedup import remove_repeated_passages
from tenderscope.llm.suffix_array import shared_passages
from tenderscope.llm.toxicity import learn_lexicon, score_toxicity

#: Documents that score as much or more are called toxic.
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def passages_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share a passage of fifty words or more, with its place and documents that have it."""
    return shared_passages(_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like prose, by their counts and by how well they compress."""
    docs = _table(spark, folder, "documents")
    return judge_quality(docs, *usual_bands(docs, _table(spark, folder, "labels")))


def benchmark_text_found(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items too, and in how many."""
    found = find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def documents_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(_table(spark, folder, "documents"))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, with their places."""
    return find_licenses(_table(spark, folder, "documents"))


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    pieces = token_pieces(_table(spark, folder, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys in each document, counted and listed by place."""
    found = find_secrets(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint) n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s.kind.isin(*PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def toxicity_scored(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned on two thirds of the labels; the rest is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, learn_lexicon(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_words", "terms")


def documents_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for reading like the benchmark texts, and what each document weighs."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversations_formatted(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read the result back, and digest its turns and what is trained on."""
    examples = trained_text(reply_examples(conversations))
    turns = F.when(F.col("closing"), read_turns(F.col("formatted")))
    digest = F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
    parts = examples.withColumn("turns", turns).select(
        "conv_id", F.struct("example", "trained").alias("part"), F.size("turns").cast("bigint").alias("n_turns"), digest.alias("turns_sha256"), F.length("formatted").cast("bigint").alias("chars"), "closing"
    )
    trained = F.array_join(F.col("parts.trained"), "")
    return parts.groupBy("conv_id").agg(
        F.max(F.when(F.col("closing"), F.col("n_turns"))).alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars")
    ).select("conv_id", "n_turns", "turns_sha256", F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
