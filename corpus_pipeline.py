"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stages before it have
kept, and the folder of the tables; all but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.functions.frames import materialize
from tenderscope.llm.decontamination import find_benchmark_text
from tenderscope.llm.jaccard_join import similar_documents
from tenderscope.llm.packing import pack, token_pieces
from tenderscope.llm.quality import judge_quality, usual_bands
from tenderscope.llm.secrets import redacted


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids can be missing or stand for several texts, so decisions go by a key of id and text."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts, with their keys as ids."""
    return _keyed(docs).select(F.col("row_key").alias("doc_id"), "text")


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; rows without an id or with a repeated one are judged by their own text."""
    judged = judge_quality(_by_key(docs), *usual_bands(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return _keyed(docs).join(judged.where("kept").select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    A row without an id stays only if no copy has one.  Different texts with
    one id are different documents; of rows that repeat id and text, one stays.
    """
    groups = similar_documents(_by_key(docs)).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    ids = _keyed(docs).select("doc_id", "row_key").distinct().join(groups, "row_key")
    first = ids.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")).select("first.row_key")
    same = Window.partitionBy("row_key").orderBy("row_key")
    return _keyed(docs).join(first, "row_key", "left_semi").withColumn("copy", F.row_number().over(same)).where("copy = 1").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; rows without an id or with a repeated one are searched like any other."""
    found = find_benchmark_text(_by_key(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keyed(docs).join(found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in each text by a mark."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
