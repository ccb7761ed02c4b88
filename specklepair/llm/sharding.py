"""Balanced shards of a corpus by a k-d tree over document metadata.

The tree halves the documents' bytes again and again: each node is split at the
weighted median along its widest dimension until a leaf holds the target bytes of one
shard. Dimensions are the document's source and language, as hash values, and its
length on a log scale. Medians are found by distributed sums, so no node's rows are ever
sorted or gathered.

Documents with equal texts move as one, so that copies share a shard and can be dropped
there. Only a group of copies above a hundredth of a shard is cut into pieces of that
size; a split then passes between pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from specklepair.llm.common import documents, saved

DIMENSIONS = ("by_source", "by_lang", "by_length")
TEXT = ("text_hash", "text_crc32", "size")
PIECES = 100
SLOT_ROWS = 50_000
#: Values that order units with equal coordinates.
TIE_BITS = 16
TIES = 2 ** TIE_BITS


def _measured(docs: DataFrame) -> DataFrame:
    """One narrow row for each document: id, size, checksum, text hash, metadata."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spread = lambda c: F.pmod(F.xxhash64(c), F.lit(65536)).cast("int")
    return docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        spread("source").alias("by_source"), spread("lang").alias("by_lang"),
    ).withColumn("by_length", F.least(F.lit(65535), F.log2("size") * 2048).cast("int"))


def _units(rows: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """(rows with their piece number, units that move as one with their weight)."""
    groups = rows.groupBy(*TEXT).agg(F.sum("size").alias("whole"),
                                     *[F.min(d).alias(d) for d in DIMENSIONS])
    total = rows.agg(F.sum("size")).first()[0] or 0
    piece = max(1.0, total / shards / PIECES)
    # groups above one piece: at most shards * PIECES
    large = F.broadcast(groups.where(F.col("whole") > piece).select(
        *TEXT, F.ceil(F.col("whole") / piece).alias("pieces"),
        *[F.col(d).alias(f"group_{d}") for d in DIMENSIONS]))
    cut = rows.join(large, list(TEXT), "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).cast("long"))
    units = cut.groupBy(*TEXT, "piece").agg(
        F.sum("size").alias("weight"),
        *[F.coalesce(F.min(f"group_{d}"), F.min(d)).alias(d) for d in DIMENSIONS])
    return cut.select("doc_id", *TEXT, "piece"), units


def _position(dimension: str) -> Column:
    """Order along a dimension; units with equal coordinates are ordered by a hash of their
    text, pieces of one text one after the other."""
    tie = F.pmod(F.pmod(F.xxhash64(*TEXT), F.lit(TIES)) + F.col("piece"), F.lit(TIES))
    return F.shiftleft(F.col(dimension).cast("long"), TIE_BITS) + tie


def _by_node(values: dict[int, float], kind: str) -> Column:
    """The value of each row's node, from a table of one entry for each node."""
    return F.create_map(*[F.lit(x) for entry in values.items() for x in entry])[F.col("node")].cast(kind)


def _medians(rows: DataFrame, targets: dict[int, float]) -> dict[int, int]:
    """For each node, the position below which its weights come closest to its target.

    ``rows``: node, position, weight. The first pass adds weights up by coordinate, the second
    those of the coordinate that the target falls into by tie value: sums are distributed, and
    one row for each node reaches the driver.
    """
    order = Window.partitionBy("node").orderBy("value")
    found: dict[int, Row] = {}
    for value in (F.shiftright("position", TIE_BITS), F.col("position")):
        before = {n: found[n]["below"] if found else 0 for n in targets}
        held = rows.where(F.shiftright("position", TIE_BITS) == _by_node(
            {n: r["value"] for n, r in found.items()}, "long")) if found else rows
        sums = held.groupBy("node", value.alias("value")).agg(F.sum("weight").alias("at"))
        steps = sums.withColumn("below", _by_node(before, "long") +
                                F.sum("at").over(order) - F.col("at"))
        found = {r["node"]: r["cut"] for r in steps.where(F.col("below") <= _by_node(targets, "double"))
                 .groupBy("node").agg(F.max(F.struct("value", "below", "at")).alias("cut")).collect()}
    # the units at the cut go left if that comes closer to the target
    return {n: r["value"] + (r["below"] + r["at"] - targets[n] <= targets[n] - r["below"])
            for n, r in found.items()}


def kd_leaves(units: DataFrame, shards: int) -> DataFrame:
    """``units`` with column shard: the leaf of the k-d tree that each belongs to.

    A node is named by its first shard. One that stands for n shards gives half of them,
    rounded down, to its left side, with that share of its bytes. The driver holds the tree,
    two numbers for each node; a unit finds its leaf from its own columns.
    """
    tree: dict[tuple[int, int], tuple[str, int]] = {}

    def descend(leaf: Callable[[int, int], Column], first: int = 0, n: int = shards) -> Column:
        if (first, n) not in tree:
            return leaf(first, n)
        dimension, cut = tree[first, n]
        return F.when(_position(dimension) < cut, descend(leaf, first, n // 2)) \
            .otherwise(descend(leaf, first + n // 2, n - n // 2))

    whole: dict[str, int] = {}
    level = {0: shards} if shards > 1 else {}
    while level:
        ranges = units.withColumn("node", descend(lambda first, n: F.lit(first))).groupBy("node").agg(
            F.sum("weight").alias("weight"),
            *[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()
        whole = whole or {d: max(1, ranges[0][d]) if ranges else 1 for d in DIMENSIONS}
        split = {r["node"]: r for r in ranges if r["node"] in level}
        if not split:
            break
        widest = {s: max(DIMENSIONS, key=lambda d: r[d] / whole[d]) for s, r in split.items()}
        targets = {s: r["weight"] * (level[s] // 2) / level[s] for s, r in split.items()}
        placed = units.select("weight", descend(
            lambda first, n: F.struct(F.lit(first).alias("node"),
                                      _position(widest[first]).alias("position"))
            if first in split else F.lit(None)).alias("at")).where("at is not null")
        cuts = _medians(placed.select("at.*", "weight"), targets)
        tree |= {(s, level[s]): (widest[s], cuts[s]) for s in split}
        level = {first: n for s in split for first, n in
                 ((s, level[s] // 2), (s + level[s] // 2, level[s] - level[s] // 2)) if n > 1}
    return units.withColumn("shard", descend(lambda first, n: F.lit(first)))


def _slots(rows: DataFrame) -> DataFrame:
    """``rows`` with column slot: gapless numbers from 0 in each shard.

    Rows are numbered within hash buckets of about ``SLOT_ROWS`` rows, and each bucket
    starts where the one before it ends.
    """
    buckets = 1 + rows.count() // SLOT_ROWS
    keyed = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    order = Window.partitionBy("shard").orderBy("bucket")
    starts = (keyed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "bucket", (F.sum("n").over(order) - F.col("n")).alias("start")))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash")
    return keyed.join(starts, ["shard", "bucket"]).withColumn(
        "slot", F.col("start") + F.row_number().over(within) - 1)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The shard of every document, with nearly equal bytes in each.

    ``docs``: doc_id, text, lang, source; other columns are ignored. Returns doc_id, size
    (UTF-8 bytes and one), text_crc32, shard from 0 and slot (gapless from 0 in each
    shard). A null text counts as an empty one; null metadata is a value like any other;
    repeated rows each get a slot. With fewer texts than shards some shards stay empty,
    and an empty table gives an empty result.
    """
    rows, units = _units(saved(_measured(docs)), shards)
    leaves = kd_leaves(saved(units), shards).select(*TEXT, "piece", "shard")
    return _slots(saved(rows.join(leaves, [*TEXT, "piece"]))).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
