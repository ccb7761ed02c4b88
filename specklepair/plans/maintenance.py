"""Incremental maintenance of the image table and the per-image descriptor table.

A delivery of new files is merged into the image store (``sources.image_store``).
The descriptor table is partitioned by a hash bucket of the image id; only images whose
current file changed get their descriptors recomputed, and only the buckets they
fall in are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.operators.descriptors import basic_descriptor, full_descriptor
from specklepair.sources import image_store as store

DESCRIPTOR_COLUMNS = ["image_id", "path", "basic", "full"]


def describe(images: DataFrame) -> DataFrame:
    """image_id, path, basic (null when unreadable) and full (null unless 2-D)."""
    basic = basic_descriptor(images).withColumnRenamed("descriptor", "basic")
    full = full_descriptor(images).withColumnRenamed("descriptor", "full")
    return (images.select("image_id", "path").join(basic, "image_id", "left")
            .join(full, "image_id", "left").select(*DESCRIPTOR_COLUMNS))


def build_descriptor_store(spark: SparkSession, image_root: str, root: str) -> None:
    """Descriptors of every image in the image store."""
    (describe(store.read_images(spark, image_root))
     .withColumn("bucket", store.bucket_of(F.col("image_id")))
     .write.mode("overwrite").partitionBy("bucket").parquet(root))


def refresh_descriptors(spark: SparkSession, image_root: str, root: str) -> int:
    """Recompute the descriptors of images whose current file is not the one described.

    Stale images are found by comparing paths with the image store, so a refresh also makes
    up for one that was missed or stopped. Returns how many were recomputed. An image whose
    new file is unreadable keeps a row without descriptors: no bucket ever becomes empty,
    which an overwrite by bucket could not express.
    """
    images = store.read_images(spark, image_root)
    held = spark.read.parquet(root)
    stale = (images.select("image_id", "path")
             .join(held.select("image_id", "path"), ["image_id", "path"], "left_anti")
             .select("image_id").checkpoint())
    n = stale.count()
    if n == 0:
        return 0
    # at most one number for each bucket
    buckets = [r["b"] for r in stale.select(store.bucket_of(F.col("image_id")).alias("b"))
               .distinct().collect()]
    fresh = describe(images.join(stale, "image_id", "left_semi"))
    kept = (held.where(F.col("bucket").isin(buckets)).join(stale, "image_id", "left_anti")
            .select(*DESCRIPTOR_COLUMNS))
    (kept.unionByName(fresh).withColumn("bucket", store.bucket_of(F.col("image_id")))
     .checkpoint()
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(root))
    return n


def read_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors of all readable images."""
    return spark.read.parquet(root).where("basic is not null").select(*DESCRIPTOR_COLUMNS)
