"""Reports over the image files and the descriptor table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specklepair.functions.ids import resolve_id
from specklepair.functions.npy import decode_npy
from specklepair.sources.images import current_files, image_id_of, is_npy

DAY_SECONDS = 86_400
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _delay_seconds() -> F.Column:
    return (F.unix_micros("arrived_at") - F.unix_micros("modification_time"))


def late_file_report(image_files: DataFrame) -> DataFrame:
    """Per UTC arrival day: files, .npy files, files late by over a day, largest delay."""
    delay = _delay_seconds()
    # from the instant, so that the session's time zone plays no part
    days = F.floor(F.unix_micros("arrived_at") / (DAY_SECONDS * 1_000_000)).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return (image_files.select(day.alias("day"), "path",
                               delay.alias("delay_us"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("files"),
                F.count_if(is_npy(F.col("path"))).alias("npy_files"),
                F.count_if(F.col("delay_us") > DAY_SECONDS * 1_000_000).alias("late"),
                F.floor(F.max("delay_us") / 1_000_000).cast("long").alias("max_delay_seconds")))


LATE_FILE_REPORT_SQL = """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files,
       count(*) FILTER (WHERE suffix(path, '.npy')) AS npy_files,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(modification_time) > 86400000000) AS late,
       floor(max(epoch_us(arrived_at) - epoch_us(modification_time)) / 1000000)::BIGINT
         AS max_delay_seconds
FROM image_files GROUP BY 1
"""

PROFILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("ndim", T.IntegerType()),
    T.StructField("n_pixels", T.LongType()),
    T.StructField("out_of_range", T.LongType()),
    T.StructField("non_finite", T.LongType()),
])


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = {f.name: [] for f in PROFILE_SCHEMA.fields}
        for path, raw in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            d = decode_npy(raw)
            cols["path"].append(path)
            if d.error is None:
                px = d.pixels
                fin = np.isfinite(px)
                cols["status"].append("ok")
                cols["dtype"].append(d.descr)
                cols["ndim"].append(len(d.shape))
                cols["n_pixels"].append(int(px.size))
                cols["out_of_range"].append(int(np.count_nonzero(fin & ((px < 0) | (px > 255)))))
                cols["non_finite"].append(int(px.size - np.count_nonzero(fin)))
            else:
                cols["status"].append(d.error)
                for c in ("dtype", "ndim", "n_pixels", "out_of_range", "non_finite"):
                    cols[c].append(None)
        yield pa.RecordBatch.from_pydict(cols, schema=pa.schema([
            ("path", pa.string()), ("status", pa.string()), ("dtype", pa.string()),
            ("ndim", pa.int32()), ("n_pixels", pa.int64()), ("out_of_range", pa.int64()),
            ("non_finite", pa.int64())]))


def image_quality_report(image_files: DataFrame) -> DataFrame:
    """One row per file of the listing: decodability, stored type, shape, pixel
    range problems and lateness. Decoding is a narrow map; nothing is shuffled."""
    meta = image_files.select(
        "path", image_id_of(F.col("path")).alias("image_id"),
        is_npy(F.col("path")).alias("is_npy"),
        (_delay_seconds() > DAY_SECONDS * 1_000_000).alias("late"), "content")
    prof = meta.select("path", "content").mapInArrow(_profile_batches, PROFILE_SCHEMA)
    return (meta.drop("content").join(prof, "path")
            .select("path", "image_id", "is_npy", "status", "dtype", "ndim", "n_pixels",
                    "out_of_range", "non_finite", "late"))


def duplicate_images(image_files: DataFrame) -> DataFrame:
    """Image ids whose current files hold byte-identical, non-empty content.

    Files are grouped by a SHA-256 digest and length first; only ids sharing a
    digest are then grouped by their bytes, so content crosses the network only
    for likely duplicates and equality is still exact.
    """
    cur = current_files(image_files).where(F.length("content") > 0)
    digests = cur.select("image_id", F.sha2("content", 256).alias("h"),
                         F.length("content").alias("n"))
    shared = (digests.groupBy("h", "n").agg(F.count(F.lit(1)).alias("c"))
              .where(F.col("c") > 1).select("h", "n"))
    cand = (cur.select("image_id", "content", F.sha2("content", 256).alias("h"),
                       F.length("content").alias("n"))
            .join(shared, ["h", "n"], "left_semi"))
    groups = cand.groupBy("content").agg(F.min("image_id").alias("canonical_id"),
                                         F.count(F.lit(1)).alias("group_size"))
    return (cand.join(groups.where(F.col("group_size") > 1), "content")
                .select("image_id", "canonical_id", "group_size"))


def descriptor_quantiles(desc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per descriptor position (NaN excluded), relative rank
    error at most 1 / accuracy."""
    cells = desc.select(F.posexplode("descriptor").alias("position", "x")).where(~F.isnan("x"))
    q = cells.groupBy("position").agg(
        F.percentile_approx("x", list(QUANTILES), accuracy).alias("v"))
    qs = F.array(*[F.lit(x) for x in QUANTILES])
    return (q.select(F.col("position").cast("int"),
                     F.explode(F.zip_with(qs, "v", lambda a, b: F.struct(a.alias("q"),
                                                                          b.alias("v"))))
                     .alias("t"))
             .select("position", F.col("t").getField("q").alias("q"),
                     F.col("t").getField("v").alias("value")))


def descriptor_drift(desc: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per descriptor position: mean and std among images used for fitting and
    among test images, and the standardized mean difference."""
    refs = manifest.select(
        F.when(F.col("split") == "test", F.lit("test")).otherwise(F.lit("fit")).alias("grp"),
        F.explode(F.array(resolve_id(F.col("id_noise_1")), resolve_id(F.col("id_noise_2"))))
        .alias("image_id")).distinct()
    cells = (refs.join(desc, "image_id")
             .select("grp", F.posexplode("descriptor").alias("position", "x"))
             .where(~F.isnan("x")))
    stats = cells.groupBy("position").agg(
        F.avg(F.when(F.col("grp") == "fit", F.col("x"))).alias("mean_fit"),
        F.stddev_pop(F.when(F.col("grp") == "fit", F.col("x"))).alias("std_fit"),
        F.avg(F.when(F.col("grp") == "test", F.col("x"))).alias("mean_test"),
        F.stddev_pop(F.when(F.col("grp") == "test", F.col("x"))).alias("std_test"))
    pooled = F.sqrt((F.col("std_fit") ** 2 + F.col("std_test") ** 2) / 2)
    return stats.select(F.col("position").cast("int"), "mean_fit", "std_fit", "mean_test",
                        "std_test", F.when(pooled != 0, (F.col("mean_test") - F.col("mean_fit"))
                                           / pooled).alias("smd"))


# Robust z-score: |x - median| / (1.4826 * MAD), the scale that matches a normal std.
MAD_SCALE = 1.4826
OUTLIER_Z = 6.0


def descriptor_outliers(desc: DataFrame, threshold: float = OUTLIER_Z,
                        accuracy: int = 10_000) -> DataFrame:
    """Images with a descriptor position far from that position's median.

    Per position, the median and the median absolute deviation (MAD) come from
    distributed approximate percentiles (exact while a position has fewer than
    ``accuracy`` values); positions whose MAD is 0 are skipped. An image is an
    outlier when its largest robust z-score exceeds ``threshold``; the row names
    that position. Such images are often corrupt files or a different kind of
    source, and are worth a look before they enter a fit.
    """
    cells = (desc.select("image_id", F.posexplode("descriptor").alias("position", "x"))
                 .where(~F.isnan("x")))
    med = cells.groupBy("position").agg(F.percentile_approx("x", 0.5, accuracy).alias("med"))
    # one row per descriptor position, so the broadcast is bounded by the descriptor width
    dev = cells.join(F.broadcast(med), "position").withColumn(
        "d", F.abs(F.col("x") - F.col("med")))
    mad = dev.groupBy("position").agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    z = (dev.join(F.broadcast(mad.where(F.col("mad") > 0)), "position")
            .select("image_id", "position", (F.col("d") / (F.col("mad") * MAD_SCALE)).alias("z")))
    worst = z.groupBy("image_id").agg(F.max_by(F.struct("position", "z"), F.col("z")).alias("w"))
    return (worst.where(F.col("w.z") > threshold)
                 .select("image_id", F.col("w.position").cast("int").alias("position"),
                         F.col("w.z").alias("robust_z")))
