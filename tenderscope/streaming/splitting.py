"""Contract-splitting scores kept current while contract rows stream in.

A contract's splitting score depends only on the rows of its own
buyer-supplier pair.  Spark keeps each pair's contracts as keyed state, and a
micro-batch recomputes the scores that its rows can change
(``tenderscope.streaming.pair_state``).  Rows whose score is new or has changed
are appended to the score table as a revision; the current score of a row is
its latest one.  Batches may hold any mix of late and fresh rows: after the
whole input has arrived the current scores equal the batch scores over the
whole table.  Spark compacts the state and drops old versions of it, so it
grows with the contracts and not with the number of batches.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT_CONFIG, RiskConfig
from tenderscope.functions.frames import epoch_micros
from tenderscope.operators.splitting import PAIR
from tenderscope.streaming.pair_state import OUTPUT, PairScores
from tenderscope.streaming.validated import raw_contract_stream, validated_stream

SCORE_SCHEMA = f"{OUTPUT}, batch_id bigint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def current_scores(spark: SparkSession, scores: str) -> DataFrame:
    """The latest revision of every row's splitting score."""
    revisions = spark.read.schema(SCORE_SCHEMA).parquet(f"{scores}/*")
    latest = F.max_by(F.struct(*PAIR, "contract_splitting"), "batch_id").alias("latest")
    return revisions.groupBy("row_id").agg(latest).select("row_id", "latest.*")


def _append_to(scores: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again writes the same revisions once more, under the same number.
        revisions = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        revisions.write.mode("errorifexists").parquet(f"{scores}/{batch_id:012d}-{uuid.uuid4().hex[:12]}")

    return append


def run_splitting_stream(
    spark: SparkSession, source: str, scores: str, checkpoint: str, files_per_batch: int | None = None, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Process every file of the table ``source`` that has not been yet; returns the current scores.

    ``checkpoint`` holds the state.  A later run goes on after the last
    committed batch.
    """
    valid = validated_stream(raw_contract_stream(spark, source, files_per_batch))
    rows = valid.select("row_id", *PAIR, epoch_micros(F.col("accept_date")).alias("micros"), "contract_sum")
    scored = rows.groupBy(*PAIR).transformWithStateInPandas(PairScores(SimpleNamespace(**asdict(cfg))), OUTPUT, "Update", "None")
    # An empty table of revisions, in case nothing has arrived yet.
    spark.createDataFrame([], SCORE_SCHEMA).write.mode("errorifexists").parquet(f"{scores}/start-{uuid.uuid4().hex[:12]}")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        stream = scored.writeStream.foreachBatch(_append_to(scores)).outputMode("update")
        stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return current_scores(spark, scores)
