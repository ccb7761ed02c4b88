"""Per-image descriptors, computed once per image however many pairs use it.

Moments and histograms on their own are one JVM-side aggregate: pixels are
exploded and collapsed again by a partial aggregate in the same task, so the
shuffle carries one small row per image and map task, never pixels. The
spectrum and texture statistics need a 2-D FFT and a co-occurrence matrix, so
they run as a narrow ``mapInArrow`` over whole images with NumPy; the full
descriptor computes its moments and histogram in that same pass, which needs
no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specklepair.functions import kernels
from specklepair.operators.images import texture_patch
from specklepair.sources.images import readable, readable_2d

HIST_BINS = (10, 16)
FULL_WIDTH = 26


def _nan(c: Column) -> Column:
    """A null statistic becomes NaN inside a descriptor array."""
    return F.coalesce(c, F.lit(float("nan")))


def pixel_summary(images: DataFrame) -> DataFrame:
    """Moments and both bin counts per readable image, in one aggregate.

    Columns: image_id, n, mean, std, skewness, kurtosis, in_range, counts10,
    counts16. Skewness and kurtosis are null for a constant image; a NaN pixel
    makes all four moments NaN.
    """
    v = F.col("v")
    in_range = ~F.isnan(v) & (v >= 0) & (v <= 255)
    exploded = readable(images).select("image_id", F.explode("pixels").alias("v"))
    binned = exploded.select(
        "image_id", "v", in_range.alias("ok"),
        *[F.when(in_range, F.least(F.floor(v * b / 255.0), F.lit(b - 1)))
          .alias(f"b{b}") for b in HIST_BINS])
    counts = {b: F.array(*[F.count_if(F.col(f"b{b}") == k) for k in range(b)])
              for b in HIST_BINS}
    return binned.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("std"),
        F.skewness("v").alias("skewness"),
        F.kurtosis("v").alias("kurtosis"),
        F.count_if("ok").alias("in_range"),
        counts[10].alias("counts10"),
        counts[16].alias("counts16"),
    )


def densities(counts: Column, in_range: Column, bins: int) -> Column:
    """count / (in_range * 255 / bins) per bin; null for every bin when in_range is 0."""
    width = in_range * F.lit(255.0 / bins)
    return F.when(in_range > 0, F.transform(counts, lambda c: c / width))


def pixel_moments(images: DataFrame) -> DataFrame:
    """image_id, n, mean, std (population), skewness, kurtosis (excess)."""
    return pixel_summary(images).select("image_id", "n", "mean", "std", "skewness", "kurtosis")


def density_histogram(images: DataFrame) -> DataFrame:
    """One row per image, bin count (10 or 16) and bin: the density."""
    s = pixel_summary(images)
    per_bins = F.explode(F.array(*[
        F.struct(F.lit(b).alias("bins"),
                 F.coalesce(densities(F.col(f"counts{b}"), F.col("in_range"), b),
                            F.array_repeat(F.lit(None).cast("double"), b)).alias("d"))
        for b in HIST_BINS])).alias("h")
    return (s.select("image_id", per_bins)
             .select("image_id", "h.bins", F.posexplode("h.d").alias("bin", "density"))
             .select("image_id", "bins", F.col("bin").cast("int").alias("bin"), "density"))


def _moment_values(s: str = "") -> list[Column]:
    return [_nan(F.col(c)) for c in ("mean", "std", "skewness", "kurtosis")]


def _density_values(bins: int) -> Column:
    d = densities(F.col(f"counts{bins}"), F.col("in_range"), bins)
    return F.coalesce(d, F.array_repeat(F.lit(float("nan")), bins))


def basic_descriptor(images: DataFrame) -> DataFrame:
    """14 values per readable image: mean, std, skewness, kurtosis, 10 densities."""
    s = pixel_summary(images)
    return s.select("image_id",
                    F.concat(F.array(*_moment_values()), _density_values(10)).alias("descriptor"))


KERNEL_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("spec_mean", T.DoubleType()),
    T.StructField("spec_std", T.DoubleType()),
    T.StructField("contrast", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("homogeneity", T.DoubleType()),
    T.StructField("correlation", T.DoubleType()),
])


def _image_kernel_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("image_id")
        hs = batch.column("height").to_numpy(zero_copy_only=False)
        ws = batch.column("width").to_numpy(zero_copy_only=False)
        px = batch.column("pixels")
        out = np.zeros((len(ids), 6), dtype=np.float64)
        for i in range(len(ids)):
            img = np.asarray(px[i].values.to_numpy(zero_copy_only=False),
                             dtype=np.float64).reshape(int(hs[i]), int(ws[i]))
            out[i, 0:2] = kernels.spectrum_stats(img)
            out[i, 2:6] = kernels.texture_stats(img)
        cols = [ids] + [pa.array(out[:, k]) for k in range(6)]
        yield pa.RecordBatch.from_arrays(cols, names=KERNEL_SCHEMA.fieldNames())


def image_kernels(images: DataFrame) -> DataFrame:
    """Spectrum and texture statistics of each readable 2-D image (narrow, no shuffle)."""
    return (readable_2d(images).select("image_id", "height", "width", "pixels")
            .mapInArrow(_image_kernel_batches, KERNEL_SCHEMA))


def spectrum_stats(images: DataFrame) -> DataFrame:
    """image_id, spec_mean, spec_std of the log-magnitude 2-D spectrum."""
    return image_kernels(images).select("image_id", "spec_mean", "spec_std")


def texture_stats(images: DataFrame) -> DataFrame:
    """Co-occurrence contrast, energy, homogeneity and correlation per image.

    Every image of the table gets a row; one that is unreadable or not 2-D gets
    four zeros.
    """
    k = image_kernels(images).select("image_id", "contrast", "energy", "homogeneity",
                                     "correlation")
    zeros = {c: 0.0 for c in ("contrast", "energy", "homogeneity", "correlation")}
    return (images.select("image_id").join(k, "image_id", "left").na.fill(zeros))


COOCCURRENCE_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("p", T.DoubleType()),
])


def _cooccurrence_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for image_id, h, w, levels in zip(*(batch.column(c) for c in ("image_id", "height", "width", "levels"))):
            patch = levels.values.to_numpy().astype(np.int64).reshape(h.as_py(), w.as_py())
            for direction, (a, b) in kernels.neighbours(patch).items():
                i, j, p = kernels.cooccurrence(a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(image_id, len(p)), pa.repeat(direction, len(p)),
                     pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(p)],
                    names=COOCCURRENCE_SCHEMA.fieldNames())


def cooccurrence(images: DataFrame) -> DataFrame:
    """Normalized symmetric co-occurrence of the central patch, right and down.

    One row per image, direction, i, j with p > 0. An image is one row, so its level pairs
    are counted where it is decoded: one matrix is in memory at a time and nothing is
    shuffled.
    """
    return (texture_patch(images).select("image_id", "height", "width", "levels")
            .mapInArrow(_cooccurrence_batches, COOCCURRENCE_SCHEMA))


FULL_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("descriptor", T.ArrayType(T.DoubleType())),
])


def _full_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("image_id")
        hs = batch.column("height").to_numpy(zero_copy_only=False)
        ws = batch.column("width").to_numpy(zero_copy_only=False)
        px = batch.column("pixels")
        out = np.zeros((len(ids), FULL_WIDTH), dtype=np.float64)
        for i in range(len(ids)):
            flat = np.asarray(px[i].values.to_numpy(zero_copy_only=False), dtype=np.float64)
            img = flat.reshape(int(hs[i]), int(ws[i]))
            out[i, 0:4] = kernels.pixel_moments(flat)
            out[i, 4:20] = kernels.densities(flat, 16)
            out[i, 20:22] = kernels.spectrum_stats(img)
            out[i, 22:26] = kernels.texture_stats(img)
        desc = pa.FixedSizeListArray.from_arrays(pa.array(out.reshape(-1)), FULL_WIDTH)
        yield pa.RecordBatch.from_arrays([ids, desc.cast(pa.list_(pa.float64()))],
                                         names=FULL_SCHEMA.fieldNames())


def full_descriptor(images: DataFrame) -> DataFrame:
    """26 values per readable 2-D image.

    0-3 moments, 4-19 densities with 16 bins, 20-21 spectrum mean and std,
    22-25 texture contrast, energy, homogeneity, correlation; an undefined
    statistic is NaN. The image table has one row per image, so all 26 values
    come from one narrow Arrow map over whole images: no pixel is exploded and
    nothing is shuffled.
    """
    return (readable_2d(images).select("image_id", "height", "width", "pixels")
            .mapInArrow(_full_batches, FULL_SCHEMA))


def full_descriptor_by_aggregate(images: DataFrame) -> DataFrame:
    """The same 26 values with moments and histogram from a JVM-side aggregate
    over exploded pixels, joined to the Arrow kernels (kept to cross-check)."""
    two_d = readable_2d(images)
    s = pixel_summary(two_d)
    k = image_kernels(two_d)
    return (s.join(k, "image_id")
             .select("image_id", F.concat(
                 F.array(*_moment_values()), _density_values(16),
                 F.array(*[_nan(F.col(c)) for c in ("spec_mean", "spec_std", "contrast",
                                                     "energy", "homogeneity",
                                                     "correlation")])).alias("descriptor")))
