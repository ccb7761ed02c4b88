"""Image files: choose the current file per image id and decode it.

The listing (``path, modification_time, arrived_at, length, content``) is what
``spark.read.format("binaryFile")`` yields for a folder of ``.npy`` files. The
image table has one row per image id, taken from its newest file; unreadable files
stay as rows with an ``error`` so that no pair silently loses an image.

Plan shape: the newest file of an id is found from paths and times alone; the listing is
then filtered to the chosen files, and a narrow ``mapInArrow`` decodes them where they
are read. Jobs that need no pixels take shape and readability from the file headers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specklepair.functions.npy import decode_npy

DECODED_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("versions", T.IntegerType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("ndim", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])

IMAGE_COLUMNS = ["image_id", "path", "height", "width", "pixels", "error", "versions"]


def is_npy(path: Column) -> Column:
    """Case-sensitive '.npy' suffix: 'x.NPY' or 'x.npy ' name no image."""
    return path.endswith(".npy")


def image_id_of(path: Column) -> Column:
    """Image id of a '.npy' path: the file name without its suffix, else null."""
    return F.when(is_npy(path), F.regexp_extract(path, r"([^/]*)\.npy$", 1))


#: Ids with several files up to which they are broadcast to the file listing.
BROADCAST_IDS = 1_000_000


def current_files(image_files: DataFrame) -> DataFrame:
    """One row per image id: its newest ``.npy`` file and how many versions exist.

    The newest file is found from paths and times alone, for ids that have several rows.
    File content is only filtered: it passes no sort, and no shuffle either while the ids
    with several rows are few enough to broadcast.
    """
    npy = image_files.where(is_npy(F.col("path"))).withColumn("image_id", image_id_of(F.col("path")))
    order = F.struct("modification_time", "arrived_at", "path")
    several = (npy.groupBy("image_id", order.alias("file")).agg(F.count(F.lit(1)).alias("same"))
               .groupBy("image_id").agg(F.max(F.struct("file", "same")).alias("newest"),
                                        F.sum("same").cast("int").alias("versions"))
               .where("versions > 1").checkpoint())
    few = several.count() <= BROADCAST_IDS
    files = npy.join(F.broadcast(several) if few else several, "image_id", "left")
    chosen = files.where(F.col("versions").isNull() | (order == F.col("newest.file"))).select(
        "image_id", "path", "modification_time", "arrived_at",
        F.coalesce("versions", F.lit(1)).alias("versions"), "content", "newest")
    if several.where("newest.same > 1").isEmpty():
        return chosen.drop("newest")
    # a listing that names the newest file twice: one of the equal rows stays
    repeated = F.coalesce(F.col("newest.same") > 1, F.lit(False))
    return (chosen.where(~repeated).unionByName(chosen.where(repeated).dropDuplicates(["image_id"]))
            .drop("newest"))


#: Kinds and sizes of numbers a file may store, as its header names them.
NUMBER_TYPES = r"^[<>|=]?(?:b1|[iu][1248]|f(?:2|4|8|16))$"
#: Longest header that is read.
HEADER_BYTES = 10_000


def image_headers(files: DataFrame) -> DataFrame:
    """Shape and readability of each file from its header and length, without decoding it.

    ``files`` holds image_id, path, versions and content. Returns image_id, path, height and
    width (null unless 2-D), error (null when readable), versions and bytes. All of it
    are Spark expressions, so no pixels leave the JVM.
    """
    raw = F.col("content")

    def byte(place: int) -> Column:
        return F.conv(F.hex(F.substring(raw, place, 1)), 16, 10).cast("long")

    # version 1 stores the header's length in two bytes, later ones in four
    short = byte(7) == 1
    length = byte(9) + 256 * byte(10) + F.when(short, 0).otherwise(65_536 * (byte(11) + 256 * byte(12)))
    start = F.when(short, 10).otherwise(12)
    parts = files.select(
        "image_id", "path", "versions", F.length(raw).alias("bytes"),
        (F.substring(raw, 1, 6) == F.lit(b"\x93NUMPY")).alias("magic"),
        (byte(7).between(1, 3) & (byte(8) == 0) & (length <= HEADER_BYTES)).alias("version"),
        (start + length).alias("offset"),
        F.decode(raw.substr((start + 1).cast("int"), F.least(length, F.lit(HEADER_BYTES)).cast("int")),
                 "ISO-8859-1").alias("header"))
    dims = F.regexp_extract("header", r"'shape': *\(((?: *\d+ *,)* *\d* *)\)", 1)
    stored = parts.withColumn("type", F.regexp_extract("header", r"'descr': *'([^']*)'", 1)) \
        .withColumn("dims", F.transform(F.filter(F.split(dims, ","), lambda d: F.trim(d) != ""),
                                        lambda d: F.trim(d).cast("double")))
    numbers = F.aggregate("dims", F.lit(1.0), lambda n, d: n * d)
    size = F.regexp_extract("type", r"(\d+)$", 1).try_cast("int")
    ok = (F.col("magic") & F.col("version") & F.col("type").rlike(NUMBER_TYPES)
          & F.col("header").rlike(r"'fortran_order': *(True|False)") & F.col("header").contains("'shape'")
          & (numbers > 0) & (F.col("bytes") == F.col("offset") + numbers * size))
    ok = F.coalesce(ok, F.lit(False))
    two_d = ok & (F.size("dims") == 2)
    return stored.select(
        "image_id", "path",
        *[F.when(two_d, F.get("dims", F.lit(i)).cast("int")).alias(c) for i, c in enumerate(("height", "width"))],
        F.when(~ok, F.lit("unreadable")).alias("error"), "versions", "bytes")


#: File bytes that are decoded at once; as doubles they take up to eight times as much.
DECODED_BYTES = 2 * 2 ** 20


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``DECODED_BYTES`` of content, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("content")), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + DECODED_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (piece for whole in batches for piece in _pieces(whole)):
        contents = batch.column("content").to_pylist()
        n = len(contents)
        dtypes, ndims, heights, widths, errors = [], [], [], [], []
        offsets = np.zeros(n + 1, dtype=np.int64)
        valid = np.zeros(n, dtype=bool)
        chunks = []
        for i, raw in enumerate(contents):
            d = decode_npy(raw)
            dtypes.append(d.descr)
            errors.append(d.error)
            if d.error is None:
                ndims.append(len(d.shape))
                two_d = len(d.shape) == 2
                heights.append(d.shape[0] if two_d else None)
                widths.append(d.shape[1] if two_d else None)
                chunks.append(d.pixels)
                valid[i] = True
                offsets[i + 1] = offsets[i] + d.pixels.size
            else:
                ndims.append(len(d.shape) if d.shape is not None else None)
                heights.append(None)
                widths.append(None)
                offsets[i + 1] = offsets[i]
        flat = np.concatenate(chunks) if chunks else np.zeros(0, dtype=np.float64)
        pixels = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()),
                                               pa.array(flat, pa.float64()),
                                               mask=pa.array(~valid))
        yield pa.RecordBatch.from_arrays([
            batch.column("image_id"), batch.column("path"),
            batch.column("modification_time"), batch.column("arrived_at"),
            batch.column("versions"),
            pa.array(dtypes, pa.string()), pa.array(ndims, pa.int32()),
            pa.array(heights, pa.int32()), pa.array(widths, pa.int32()),
            pixels.cast(pa.list_(pa.float64())), pa.array(errors, pa.string()),
        ], schema=pa.schema([
            ("image_id", pa.string()), ("path", pa.string()),
            ("modification_time", pa.timestamp("us", tz="UTC")),
            ("arrived_at", pa.timestamp("us", tz="UTC")), ("versions", pa.int32()),
            ("dtype", pa.string()), ("ndim", pa.int32()), ("height", pa.int32()),
            ("width", pa.int32()), ("pixels", pa.list_(pa.float64())),
            ("error", pa.string()),
        ]))


def decode_files(files: DataFrame) -> DataFrame:
    """Decode ``content`` of (image_id, path, times, versions, content) rows."""
    return files.mapInArrow(_decode_batches, DECODED_SCHEMA)


def ingest_images(image_files: DataFrame) -> DataFrame:
    """The image table: one decoded row per image id from its current file.

    Columns: image_id, path, modification_time, arrived_at, versions, dtype, ndim,
    height, width (null unless 2-D), pixels (row-major doubles, null when
    unreadable), error (null when readable).
    """
    return decode_files(current_files(image_files))


def write_image_table(images: DataFrame, path: str) -> None:
    """Persist the image table as Parquet (overwrite)."""
    images.write.mode("overwrite").parquet(path)


def read_image_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def readable(images: DataFrame) -> DataFrame:
    """Images that decoded, of any rank."""
    return images.where(F.col("error").isNull())


def readable_2d(images: DataFrame) -> DataFrame:
    """Images that decoded to a 2-D array."""
    return images.where(F.col("error").isNull() & F.col("height").isNotNull())
