"""Inputs shared by the table-level jobs: each job takes a data folder holding the
``pair_manifest``, ``image_files``, ``prediction_sets``, ``model_scores`` and
``tower_weights`` Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specklepair.session import work_path
from specklepair.sources.images import current_files, decode_files
from specklepair.sources.manifest import read_pairs
from specklepair.sources.tables import load_table


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_pairs(load_table(spark, folder, "pair_manifest"))


def image_files(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "image_files")


def current_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """The current file of each image, not decoded."""
    return current_files(image_files(spark, folder))


def images(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """The image table of a data folder.

    It is not stored: every branch that reads it decodes the listed files again in a narrow
    Arrow map, which costs no more than reading a copy would. ``spread`` deals the files out
    evenly first: for work on each image that costs far more than moving its bytes.
    """
    files = current_image_files(spark, folder)
    return decode_files(files.repartition("image_id") if spread else files)


def output_path(spark: SparkSession, name: str) -> str:
    """Fresh output folder under the shared checkpoint folder."""
    return work_path(spark, name)
