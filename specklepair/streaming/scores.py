"""Streams of model scores: newest score per row, and hourly counts per run.

Both jobs read score rows as they land and keep their results in Parquet tables
that a restart from the checkpoint completes without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from specklepair.operators.scores import VIEWS
from specklepair.sources.image_store import bucket_of

HOUR = "1 hour"
SCORED = ["run_id", "micros", "is_nan", "prob_original"]


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``; any other error than a missing path is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


TABLE_BUCKETS = 16


def _upsert_by_bucket(batch: DataFrame, table: str, keys: list[str]) -> None:
    """Replace the rows of ``keys`` in ``table`` with ``batch`` rows, rewriting only the
    touched buckets. ``batch`` holds full values, so applying it twice is harmless."""
    spark = batch.sparkSession
    batch = batch.withColumn("bucket", bucket_of(F.concat_ws("\u0001", *keys),
                                                 TABLE_BUCKETS)).persist()
    if not _exists(spark, table):
        batch.write.mode("overwrite").partitionBy("bucket").parquet(table)
        batch.unpersist()
        return
    buckets = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
    old = spark.read.parquet(table).where(F.col("bucket").isin(buckets))
    merged = (old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
              .checkpoint())
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table))
    batch.unpersist()


def latest_scores_stream(stream: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the newest row per (run_id, row_id) and how often it was scored.

    A streaming aggregation holds one small state row per key (the newest score
    and a count) in the checkpoint; each micro-batch's changed keys, with their
    full current values, are upserted into ``table``.
    """
    newest = F.max_by(F.struct("scored_at", *VIEWS), F.col("scored_at"))
    agg = (stream.groupBy("run_id", "row_id")
           .agg(newest.alias("s"), F.count(F.lit(1)).cast("int").alias("times_scored"))
           .select("run_id", "row_id", "s.scored_at", *[f"s.{v}" for v in VIEWS],
                   "times_scored"))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda df, _: _upsert_by_bucket(df, table, ["run_id", "row_id"]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest_scores(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("run_id", "row_id", "scored_at", *VIEWS,
                                            "times_scored")


def _flag_rescored(key: tuple, batches: Iterator[pd.DataFrame],
                   state: GroupState) -> Iterator[pd.DataFrame]:
    """Mark all rows of one (run_id, row_id) as re-scored but the first one ever seen.

    The earliest row so far is held back while the others pass, so memory doesn't grow
    with the number of rows.
    """
    first = None
    for batch in batches:
        if not state.exists:
            batch = pd.concat([first, batch], ignore_index=True) if first is not None else batch
            at = batch["micros"].to_numpy().argmin()
            first, batch = batch.iloc[[at]], batch.drop(index=batch.index[at])
        if len(batch):
            yield batch[SCORED].assign(rescored=True)
    if first is not None:
        state.update((True,))
        yield first[SCORED].assign(rescored=False)


def scores_per_hour_stream(stream: DataFrame, table: str, checkpoint: str,
                           watermark: str = "4 hours",
                           available_now: bool = True) -> StreamingQuery:
    """Hourly counts per run: rows, re-scored rows, NaN rows and mean probability.

    One state entry per (run_id, row_id) tells whether a row was scored before. Hours are
    appended to ``table`` once the watermark has passed their end, and rows that come later
    are dropped. To close the last hours of a finished stream, send a row with a later time:
    its own hour stays open. Rows without a time are left out.
    """
    scored = stream.where("scored_at is not null").select(
        "run_id", "row_id", F.unix_micros("scored_at").alias("micros"),
        F.isnan("prob_original").alias("is_nan"), "prob_original")
    flagged = (scored.groupBy("run_id", "row_id")
               .applyInPandasWithState(
                   _flag_rescored, "run_id string, micros long, is_nan boolean, "
                   "prob_original double, rescored boolean", "seen boolean", "append",
                   GroupStateTimeout.NoTimeout)
               .withColumn("scored_at", F.timestamp_micros("micros"))
               .withWatermark("scored_at", watermark))
    hours = flagged.groupBy("run_id", F.window("scored_at", HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("rescored").alias("rescored"),
        F.count_if("is_nan").alias("nan_rows"),
        F.avg(F.when(~F.isnan("prob_original"), F.col("prob_original"))).alias("mean_prob"))
    writer = (hours.select("run_id", F.col("hour.start").alias("window_start"), "rows",
                           "rescored", "nan_rows", "mean_prob")
              .writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
