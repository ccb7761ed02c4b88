"""Continuous ingest of image files into the image store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from specklepair.sources import image_store


def _merge(root: str):
    def run(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        files = df.checkpoint()
        try:
            spark.read.parquet(f"{root}/files").limit(0).collect()
            image_store.merge_delivery(spark, root, files)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            image_store.create_store(files, root)
    return run


def image_stream_ingest(stream: DataFrame, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of listed files into the image store.

    The merge keeps the newest file per id by (modification_time, arrived_at,
    path) and ignores paths it has seen, so a replayed batch changes nothing and
    a late file that is older than the stored one never replaces it.
    """
    writer = (stream.writeStream.foreachBatch(_merge(root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_images(spark: SparkSession, root: str) -> DataFrame:
    return image_store.read_images(spark, root).select(
        "image_id", "path", "modification_time", "arrived_at", "error")
