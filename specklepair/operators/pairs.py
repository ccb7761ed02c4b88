"""Pairs: resolve manifest ids to images, attach per-image results, compare pixels.

Per-image work is done once on the image table and the small results are joined
to the manifest. Joins are left joins, so a pair whose image is missing keeps its
row; Spark picks broadcast or sort-merge from runtime sizes (AQE), and AQE's
skew-join split handles an image that appears in a large share of rows.

Pixel measures (SSIM, MAE, RMSE) need the pixels of both images: they are computed
once per distinct unordered image pair that can be compared, then joined back. Images
are dealt into blocks, and the stored bytes of an image travel once to each pair of
blocks that compares it, however many pairs it is in.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specklepair.functions import kernels
from specklepair.functions.ids import resolve_id, unordered
from specklepair.functions.npy import decode_npy
from specklepair.sources.images import image_headers, image_id_of, is_npy

BASIC_WIDTH = 14
FULL_WIDTH = 26
MIN_SSIM_SIDE = 7
MIN_TOWER_SIDE = 32
POLICIES = ("image", "pair", "blank")


def image_keys(image_files: DataFrame) -> DataFrame:
    """Distinct image ids of a file listing, from paths alone (no content read)."""
    return (image_files.where(is_npy(F.col("path")))
            .select(image_id_of(F.col("path")).alias("image_id")).distinct())


def resolve_image_keys(manifest: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per manifest row and side: raw id, resolved image id, found flag."""
    sides = manifest.select("row_id", F.explode(F.array(
        F.struct(F.lit(1).alias("side"), F.col("id_noise_1").alias("raw_id")),
        F.struct(F.lit(2).alias("side"), F.col("id_noise_2").alias("raw_id")))).alias("s"))
    resolved = sides.select("row_id", "s.side", "s.raw_id",
                            resolve_id(F.col("s.raw_id")).alias("image_id"))
    found = keys.select("image_id", F.lit(True).alias("found"))
    return (resolved.join(found, "image_id", "left")
            .select("row_id", "side", "raw_id", "image_id",
                    F.coalesce("found", F.lit(False)).alias("found")))


def with_resolved_ids(manifest: DataFrame) -> DataFrame:
    """Add ``image_id_1`` and ``image_id_2`` to manifest rows."""
    return (manifest.withColumn("image_id_1", resolve_id(F.col("id_noise_1")))
                    .withColumn("image_id_2", resolve_id(F.col("id_noise_2"))))


def image_info(images: DataFrame) -> DataFrame:
    """Per image: path, height, width, readable, 2-D flag (no pixels)."""
    return images.select(
        "image_id", "path", "height", "width",
        F.col("error").isNull().alias("readable"),
        (F.col("error").isNull() & F.col("height").isNotNull()).alias("is_2d"))


def attach_side(pairs: DataFrame, per_image: DataFrame, side: int,
                columns: list[str]) -> DataFrame:
    """Left-join per-image columns onto one side of each pair, suffixed ``_<side>``."""
    renamed = per_image.select(F.col("image_id").alias(f"image_id_{side}"),
                               *[F.col(c).alias(f"{c}_{side}") for c in columns])
    return pairs.join(renamed, f"image_id_{side}", "left")


def attach_both(pairs: DataFrame, per_image: DataFrame, columns: list[str]) -> DataFrame:
    return attach_side(attach_side(pairs, per_image, 1, columns), per_image, 2, columns)


def computed_once(per_image: DataFrame) -> DataFrame:
    """Materialize a computed per-image table before it feeds both join sides.

    Each side of ``attach_both`` would otherwise recompute it, decoding the
    images again (Spark does not reuse an exchange across the two branches
    here); the table holds one small row per image, so writing it to the
    checkpoint folder is cheap.
    """
    return per_image.checkpoint()


def attach_images(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Both images of every manifest row, none dropped."""
    info = computed_once(image_info(images))
    out = attach_both(with_resolved_ids(manifest), info, ["path", "height", "width", "readable"])
    return out.select(
        "row_id", "image_id_1", "image_id_2", "path_1", "path_2",
        "height_1", "width_1", "height_2", "width_2",
        F.coalesce("readable_1", F.lit(False)).alias("readable_1"),
        F.coalesce("readable_2", F.lit(False)).alias("readable_2"))


def pair_status(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Manifest rows with both sides' readability and shape (for the fallback rules)."""
    info = computed_once(
        image_info(images).select("image_id", "height", "width", "readable", "is_2d"))
    out = attach_both(with_resolved_ids(manifest), info, ["height", "width", "readable", "is_2d"])
    for s in (1, 2):
        out = (out.withColumn(f"readable_{s}", F.coalesce(f"readable_{s}", F.lit(False)))
                  .withColumn(f"is_2d_{s}", F.coalesce(f"is_2d_{s}", F.lit(False))))
    return out


def comparable(min_side: int = MIN_SSIM_SIDE) -> Column:
    """Both images 2-D, of equal shape, and no side under ``min_side``."""
    return (F.col("is_2d_1") & F.col("is_2d_2")
            & (F.col("height_1") == F.col("height_2")) & (F.col("width_1") == F.col("width_2"))
            & (F.least("height_1", "width_1") >= min_side))


def fallback_flags(policy: str) -> tuple[Column, Column, Column]:
    """(bad_1, bad_2, fallback) of one policy over ``pair_status`` columns."""
    if policy == "image":
        bad = [~F.col(f"readable_{s}") for s in (1, 2)]
        return bad[0], bad[1], bad[0] | bad[1]
    if policy == "pair":
        bad = [~F.col(f"is_2d_{s}") for s in (1, 2)]
        return bad[0], bad[1], ~comparable(MIN_SSIM_SIDE)
    if policy == "blank":
        bad = [~F.col(f"is_2d_{s}") | (F.least(f"height_{s}", f"width_{s}") < MIN_TOWER_SIDE)
               for s in (1, 2)]
        bad = [F.coalesce(b, F.lit(True)) for b in bad]
        return bad[0], bad[1], bad[0] | bad[1]
    raise ValueError(f"unknown policy {policy}")


def fill_unreadable(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Per manifest row and policy: which sides are unusable and whether it falls back."""
    st = pair_status(manifest, images)
    rows = []
    for policy in POLICIES:
        b1, b2, fb = fallback_flags(policy)
        rows.append(F.struct(F.lit(policy).alias("policy"), b1.alias("bad_1"),
                             b2.alias("bad_2"), fb.alias("fallback")))
    return (st.select("row_id", F.explode(F.array(*rows)).alias("p"))
              .select("row_id", "p.policy", "p.bad_1", "p.bad_2", "p.fallback"))


def abs_diff(a: Column, b: Column) -> Column:
    """Element-wise |a - b| of two equally long arrays; NaN stays NaN."""
    return F.zip_with(a, b, lambda x, y: F.abs(x - y))


def zeros_if_null(a: Column, width: int) -> Column:
    return F.coalesce(a, F.array_repeat(F.lit(0.0), width))


def basic_pair_features(manifest: DataFrame, basic: DataFrame) -> DataFrame:
    """Baseline training and scoring rows: 14 absolute differences per manifest row.

    A missing or unreadable image counts as 14 zeros, so the row gets the other
    descriptor's absolute values; no row is dropped.
    """
    pairs = attach_both(with_resolved_ids(manifest), computed_once(basic), ["descriptor"])
    feats = abs_diff(zeros_if_null(F.col("descriptor_1"), BASIC_WIDTH),
                     zeros_if_null(F.col("descriptor_2"), BASIC_WIDTH))
    return pairs.select("row_id", "split", feats.alias("features"), "label")


def abs_difference(manifest: DataFrame, basic: DataFrame) -> DataFrame:
    """Per manifest row whose two images both have a baseline descriptor: |d1 - d2|."""
    pairs = attach_both(with_resolved_ids(manifest), computed_once(basic), ["descriptor"])
    return (pairs.where(F.col("descriptor_1").isNotNull() & F.col("descriptor_2").isNotNull())
                 .select("row_id", abs_diff("descriptor_1", "descriptor_2").alias("diff")))


def cosine(a: Column, b: Column) -> Column:
    """1 - a.b / (|a||b|), clipped to [0, 2]; NaN or undefined gives 0."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    na = F.aggregate(a, F.lit(0.0), lambda s, v: s + v * v)
    nb = F.aggregate(b, F.lit(0.0), lambda s, v: s + v * v)
    raw = F.lit(1.0) - F.try_divide(dot, F.sqrt(na * nb))
    clipped = F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0))
    return F.when(F.isnan(raw) | raw.isNull(), F.lit(0.0)).otherwise(clipped)


PIXEL_SCHEMA = T.StructType([
    T.StructField("image_a", T.StringType()),
    T.StructField("image_b", T.StringType()),
    T.StructField("ssim", T.DoubleType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
])

#: Stored bytes and number of images that a block holds on average, at most.
BLOCK_BYTES = 8 * 2 ** 20
BLOCK_IMAGES = 1000


def _compare_blocks(files: pa.Table, pairs: pa.Table) -> pa.Table:
    images = {}
    for image_id, raw in zip(files["image_id"].to_pylist(), files["content"]):
        decoded = decode_npy(raw.as_py())
        images[image_id] = decoded.pixels.reshape(decoded.shape)
    ids_a, ids_b = pairs["image_a"].to_pylist(), pairs["image_b"].to_pylist()
    out = np.zeros((len(ids_a), 3), dtype=np.float64)
    for i, (a, b) in enumerate(zip(ids_a, ids_b)):
        out[i, 0] = kernels.ssim(images[a], images[b])
        out[i, 1:3] = kernels.pixel_errors(images[a], images[b])
    return pa.table([pa.array(ids_a, pa.string()), pa.array(ids_b, pa.string()),
                     pa.array(out[:, 0]), pa.array(out[:, 1]), pa.array(out[:, 2])],
                    names=PIXEL_SCHEMA.fieldNames())


def block_count(info: DataFrame) -> int:
    """Blocks to deal images into: enough to bound each and to keep every core busy."""
    total = info.agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("images")).first()
    cores = info.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total["bytes"] or 0) / BLOCK_BYTES),
               math.ceil(total["images"] / BLOCK_IMAGES), math.ceil(math.sqrt(4 * cores)))


def pixel_pair_measures(pair_keys: DataFrame, files: DataFrame, blocks: int) -> DataFrame:
    """SSIM, MAE and RMSE of distinct (image_a, image_b) pairs.

    ``pair_keys`` holds image_a <= image_b, both readable, 2-D, of one shape and at least 7
    on a side. ``files`` holds image_id and content. Each pair of blocks is one group, so
    an image is sent at most ``blocks`` times.
    """
    block = [F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("image_a", "image_b")]
    tile = F.least(*block) * blocks + F.greatest(*block)
    keys = pair_keys.distinct().withColumn("tile", tile).checkpoint()
    wanted = keys.select(F.col("tile").alias("sent_to"),
                         F.explode(F.array("image_a", "image_b")).alias("image_id")).distinct()
    sent = files.select("image_id", "content").join(wanted, "image_id")
    return (sent.groupBy("sent_to").cogroup(keys.groupBy("tile"))
            .applyInArrow(_compare_blocks, PIXEL_SCHEMA))


def canonical_pair(manifest: DataFrame) -> DataFrame:
    """Add the unordered resolved pair (image_a <= image_b) to manifest rows."""
    m = with_resolved_ids(manifest)
    lo, hi = unordered(F.col("image_id_1"), F.col("image_id_2"))
    return m.withColumn("image_a", lo).withColumn("image_b", hi)


def _comparable_measures(pairs: DataFrame, info: DataFrame, files: DataFrame) -> DataFrame:
    """``pairs`` with ssim, mae and rmse, null where the pair cannot be compared."""
    measures = pixel_pair_measures(pairs.where(comparable()).select("image_a", "image_b"),
                                   files, block_count(info))
    return pairs.join(measures, ["image_a", "image_b"], "left")


def pixel_measures(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Per manifest row: ssim, mae, rmse, or 0 when the pair cannot be compared.

    ``files`` holds the current file of each image.
    """
    info = computed_once(image_headers(files))
    out = _comparable_measures(canonical_pair(pair_status(manifest, info)), info, files)
    return out.select("row_id", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                  for c in ("ssim", "mae", "rmse")])


def with_descriptors(manifest: DataFrame, info: DataFrame, full: DataFrame) -> DataFrame:
    """``pair_status`` rows with both images' full descriptors."""
    return attach_both(pair_status(manifest, info), computed_once(full), ["descriptor"])


def cosine_distance(manifest: DataFrame, files: DataFrame, full: DataFrame) -> DataFrame:
    """Per manifest row: cosine distance of the full descriptors, 0 when the pair falls back."""
    st = with_descriptors(manifest, image_headers(files), full)
    ok = comparable() & F.col("descriptor_1").isNotNull() & F.col("descriptor_2").isNotNull()
    return st.select("row_id", F.when(ok, cosine(F.col("descriptor_1"), F.col("descriptor_2")))
                     .otherwise(F.lit(0.0)).alias("cosine"))


def full_pair_features(manifest: DataFrame, files: DataFrame, full: DataFrame) -> DataFrame:
    """Hybrid training and scoring rows: 30 features per manifest row.

    ``files`` holds the current file of each image, ``full`` its full descriptor.
    0-25 |a - b| of the full descriptors, 26 cosine distance, 27 SSIM, 28 MAE,
    29 RMSE. A pair that falls back (an image missing, unreadable or not 2-D,
    unequal shapes, or a side under 7) gets 30 zeros and ``is_fallback``.
    """
    info = computed_once(image_headers(files))
    st = _comparable_measures(canonical_pair(with_descriptors(manifest, info, full)), info, files)
    fallback = ~comparable(MIN_SSIM_SIDE) | F.col("descriptor_1").isNull() \
        | F.col("descriptor_2").isNull() | F.col("ssim").isNull()
    feats = F.concat(abs_diff("descriptor_1", "descriptor_2"),
                     F.array(cosine(F.col("descriptor_1"), F.col("descriptor_2")),
                             F.col("ssim"), F.col("mae"), F.col("rmse")))
    fb = F.coalesce(fallback, F.lit(True))
    return st.select("row_id", "split", "label", fb.alias("is_fallback"),
                     F.when(fb, F.array_repeat(F.lit(0.0), FULL_WIDTH + 4))
                      .otherwise(feats).alias("features"))


FALLBACK_REASONS = ("missing", "unreadable", "not_2d", "unequal_shapes", "too_small")


def fallback_reasons(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Per split: rows, rows that fall back under each policy, and why.

    A row's reason is the first that applies, in the order missing image,
    unreadable file, not 2-D, unequal shapes, a side under 7; the reason counts
    add up to the rows of the ``pair`` policy that fall back. One partially
    aggregated group-by over the manifest, after two joins to a small per-image
    table.
    """
    info = computed_once(image_info(images).select(
        "image_id", "height", "width", "readable", "is_2d", F.lit(True).alias("present")))
    st = attach_both(with_resolved_ids(manifest), info,
                     ["height", "width", "readable", "is_2d", "present"])
    for s in (1, 2):
        for c in ("readable", "is_2d", "present"):
            st = st.withColumn(f"{c}_{s}", F.coalesce(f"{c}_{s}", F.lit(False)))

    def either(c: str) -> Column:
        return ~F.col(f"{c}_1") | ~F.col(f"{c}_2")

    reason = (F.when(either("present"), "missing")
              .when(either("readable"), "unreadable")
              .when(either("is_2d"), "not_2d")
              .when((F.col("height_1") != F.col("height_2"))
                    | (F.col("width_1") != F.col("width_2")), "unequal_shapes")
              .when(F.least("height_1", "width_1") < MIN_SSIM_SIDE, "too_small"))
    flags = {p: fallback_flags(p)[2] for p in POLICIES}
    return (st.select("split", reason.alias("reason"),
                      *[F.coalesce(flags[p], F.lit(True)).alias(f"fb_{p}") for p in POLICIES])
              .groupBy("split")
              .agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(f"fb_{p}").alias(f"{p}_fallbacks") for p in POLICIES],
                   *[F.count_if(F.col("reason") == r).alias(r) for r in FALLBACK_REASONS]))
