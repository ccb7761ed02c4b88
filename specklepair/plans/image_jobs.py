"""Image-table jobs over a data folder: ingest, transforms and descriptors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.operators import descriptors as D
from specklepair.operators import images as I
from specklepair.operators.catalogue import noise_catalogue
from specklepair.operators.image_reports import descriptor_drift, descriptor_outliers, \
    descriptor_quantiles, duplicate_images, image_quality_report, late_file_report
from specklepair.operators.neighbors import approximate_neighbors, nearest_descriptor_neighbors
from specklepair.plans.common import image_files, images, manifest, output_path
from specklepair.sources.images import IMAGE_COLUMNS, ingest_images, read_image_table, \
    write_image_table


def ingest_image_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode the current file of every image id and write the image table."""
    path = output or output_path(spark, "image_table")
    write_image_table(ingest_images(image_files(spark, folder)), path)
    return read_image_table(spark, path).select(*IMAGE_COLUMNS)


def scaled_pixels(spark: SparkSession, folder: str) -> DataFrame:
    return I.scale_pixels(images(spark, folder))


def centre_crops(spark: SparkSession, folder: str) -> DataFrame:
    return I.center_crop(images(spark, folder), 128)


def central_patches(spark: SparkSession, folder: str) -> DataFrame:
    return I.texture_patch(images(spark, folder))


def flipped_views(spark: SparkSession, folder: str) -> DataFrame:
    return I.flip_views(images(spark, folder))


def moments(spark: SparkSession, folder: str) -> DataFrame:
    return D.pixel_moments(images(spark, folder))


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    return D.density_histogram(images(spark, folder))


def spectra(spark: SparkSession, folder: str) -> DataFrame:
    return D.spectrum_stats(images(spark, folder))


def cooccurrences(spark: SparkSession, folder: str) -> DataFrame:
    return D.cooccurrence(images(spark, folder))


def textures(spark: SparkSession, folder: str) -> DataFrame:
    return D.texture_stats(images(spark, folder))


def basic_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    return D.basic_descriptor(images(spark, folder))


def full_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    return D.full_descriptor(images(spark, folder))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Exact five nearest images per image by standardized hybrid descriptor."""
    return nearest_descriptor_neighbors(D.full_descriptor(images(spark, folder)).checkpoint())


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate five nearest images per image, from sorted random projections."""
    return approximate_neighbors(D.full_descriptor(images(spark, folder)).checkpoint())


def noise_kinds(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Kind of noise of every readable 2-D image; the catalogue is kept for later images."""
    return noise_catalogue(D.full_descriptor(images(spark, folder)), output or output_path(spark, "noise_catalogue"))


def descriptor_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return descriptor_quantiles(D.full_descriptor(images(spark, folder)))


def descriptor_outlier_images(spark: SparkSession, folder: str) -> DataFrame:
    return descriptor_outliers(D.full_descriptor(images(spark, folder)))


def descriptor_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution shift of each hybrid descriptor position between fit and test images."""
    return descriptor_drift(D.full_descriptor(images(spark, folder)), manifest(spark, folder))


def byte_identical_images(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_images(image_files(spark, folder))


def arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_file_report(image_files(spark, folder))


def file_quality(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Profile of every file; unreadable ones are written to a quarantine with their reason."""
    report = image_quality_report(image_files(spark, folder)).checkpoint()
    report.where(F.col("status") != "ok").write.mode("overwrite").parquet(
        output or output_path(spark, "image_quarantine"))
    return report
