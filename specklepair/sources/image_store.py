"""An image table kept current as new files are delivered.

The store has two Parquet tables that only grow: ``files`` (one row per ``.npy`` path seen,
metadata only) and ``images`` (one decoded row per file that was the newest of its id when it
came). Rows of both name their delivery. A delivery is merged by

1. dropping paths the store has already seen (so a repeated delivery is a no-op),
2. choosing the newest file per touched id among its old and new paths, using
   metadata only, and
3. decoding and appending only the files that became current.

Nothing stored is written again, so a delivery costs as much as it brings, however large the
store is. Readers leave out replaced images. ``images`` is written before ``files``: images of a
merge that stopped between the two belong to a delivery that ``files`` doesn't name, so they are
never read, and running it again is always safe.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.sources.images import BROADCAST_IDS, decode_files, image_id_of, is_npy

BUCKETS = 64
IMAGE_TABLE_COLUMNS = ["image_id", "path", "modification_time", "arrived_at", "versions",
                       "dtype", "ndim", "height", "width", "pixels", "error"]


def bucket_of(image_id: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(image_id), F.lit(buckets)).cast("int")


def _npy_files(listing: DataFrame) -> DataFrame:
    return (listing.where(is_npy(F.col("path")))
            .select(image_id_of(F.col("path")).alias("image_id"), "path",
                    "modification_time", "arrived_at"))


def _newest(files: DataFrame) -> DataFrame:
    """Per id: newest path by (modification_time, arrived_at, path) and file count."""
    order = F.struct("modification_time", "arrived_at", "path")
    return files.groupBy("image_id").agg(
        F.max_by(F.struct("path", "modification_time", "arrived_at"), order).alias("f"),
        F.countDistinct("path").cast("int").alias("versions")).select(
        "image_id", "f.path", "f.modification_time", "f.arrived_at", "versions")


def _add(root: str, listing: DataFrame, files: DataFrame, current: DataFrame, mode: str) -> None:
    """Write a delivery: the decoded ``current`` files, then the metadata of all its ``files``."""
    delivery = F.lit(uuid.uuid4().hex)
    images = decode_files(listing.select("path", "content").join(current, "path").select(
        "image_id", "path", "modification_time", "arrived_at", "versions", "content"))
    images.withColumn("delivery", delivery).write.mode(mode).parquet(f"{root}/images")
    files.withColumn("delivery", delivery).write.mode(mode).parquet(f"{root}/files")


def create_store(listing: DataFrame, root: str) -> None:
    """Build the store from a first file listing (``binaryFile`` columns)."""
    files = _npy_files(listing)
    _add(root, listing, files, _newest(files), "overwrite")


def read_images(spark: SparkSession, root: str) -> DataFrame:
    """One decoded row per image id, from its newest file.

    Only ids with several files can have replaced rows. While they are few enough to broadcast,
    pixels are filtered where they are read.
    """
    files = spark.read.parquet(f"{root}/files")
    several = _newest(files).where("versions > 1").select(
        "image_id", F.col("path").alias("newest"), F.col("versions").alias("files")).checkpoint()
    few = several.count() <= BROADCAST_IDS
    images = spark.read.parquet(f"{root}/images").join(
        F.broadcast(files.select("delivery").distinct()), "delivery", "left_semi")
    return (images.join(F.broadcast(several) if few else several, "image_id", "left")
            .where(F.col("newest").isNull() | (F.col("newest") == F.col("path")))
            .withColumn("versions", F.coalesce("files", "versions")).select(*IMAGE_TABLE_COLUMNS))


def merge_delivery(spark: SparkSession, root: str, listing: DataFrame) -> DataFrame:
    """Merge a delivery into the store; returns the image rows that changed file
    (image_id, path), empty when the delivery brings nothing newer."""
    seen = spark.read.parquet(f"{root}/files").drop("delivery")
    new_files = _npy_files(listing).join(seen.select("path"), "path", "left_anti").checkpoint()
    if new_files.isEmpty():
        return spark.createDataFrame([], "image_id string, path string")
    touched = seen.join(new_files.select("image_id").distinct(), "image_id", "left_semi")
    changed = (_newest(touched.unionByName(new_files))
               .join(new_files.select("path"), "path", "left_semi").checkpoint())
    _add(root, listing, new_files, changed, "append")
    return changed.select("image_id", "path")
