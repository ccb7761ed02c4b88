"""Pair jobs over a data folder: id resolution, image lookup and pair features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specklepair.operators import pairs as P
from specklepair.operators.descriptors import basic_descriptor, full_descriptor
from specklepair.plans.common import current_image_files, image_files, images, manifest
from specklepair.sources.images import decode_files, image_headers


def _headers(spark: SparkSession, folder: str) -> DataFrame:
    return image_headers(current_image_files(spark, folder))


def resolved_keys(spark: SparkSession, folder: str) -> DataFrame:
    return P.resolve_image_keys(manifest(spark, folder), P.image_keys(image_files(spark, folder)))


def attached_images(spark: SparkSession, folder: str) -> DataFrame:
    return P.attach_images(manifest(spark, folder), _headers(spark, folder))


def fallback_policies(spark: SparkSession, folder: str) -> DataFrame:
    return P.fill_unreadable(manifest(spark, folder), _headers(spark, folder))


def fallback_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.fallback_reasons(manifest(spark, folder), _headers(spark, folder))


def basic_differences(spark: SparkSession, folder: str) -> DataFrame:
    return P.abs_difference(manifest(spark, folder), basic_descriptor(images(spark, folder)))


def basic_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.basic_pair_features(manifest(spark, folder), basic_descriptor(images(spark, folder)))


def full_features(spark: SparkSession, folder: str) -> DataFrame:
    files = current_image_files(spark, folder)
    return P.full_pair_features(manifest(spark, folder), files, full_descriptor(decode_files(files)))


def cosine_distances(spark: SparkSession, folder: str) -> DataFrame:
    files = current_image_files(spark, folder)
    return P.cosine_distance(manifest(spark, folder), files, full_descriptor(decode_files(files)))


def _pixel(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return P.pixel_measures(manifest(spark, folder), current_image_files(spark, folder)).select("row_id", column)


def ssim_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _pixel(spark, folder, "ssim")


def mae_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _pixel(spark, folder, "mae")


def rmse_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _pixel(spark, folder, "rmse")
