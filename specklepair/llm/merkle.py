"""Merkle manifest of a document table: one digest vouches for every row.

Each document is a leaf. The leaves of a source, in order of their ids, are hashed in runs
of 16 until one node remains, and the nodes of all sources in the same way until the root
remains. Every inner node is a record that leads from its digest to its children's digests.

A proof of membership is found by descent: a request opens the root's record, follows the
child that the next hexadecimal digit of the leaf's rank names, keeps the other children,
and so on down to the leaf. Requests below one node travel together until the last step,
so only every sixteenth row carries a path. Reversed, the path leads from a leaf's digest
back to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.functions.ordering import positions
from specklepair.llm.common import documents, saved, small_side

#: A rank takes one hexadecimal digit for each level of its tree.
DIGIT = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """``leaves``: the given rows with tree, rank and height. ``sources``: one row for each tree:
    tree, source, height, digest. ``below_root`` and ``below_sources``: records by level."""

    leaves: DataFrame
    sources: DataFrame
    below_root: list[DataFrame]
    below_sources: list[DataFrame]


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each as its count of UTF-8 bytes, a colon and its text; null is '-'."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves: the hexadecimal digits of their highest rank."""
    return F.when(size <= 1, 0).otherwise(F.length(F.hex(size - 1)))


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Top digest of each tree, and the records of every level from the lowest up.

    ``nodes``: tree, rank, height, digest. A record: tree, height, digest, children.
    """
    tops, levels = [nodes], []
    for level in range(1, (nodes.agg(F.max("height")).first()[0] or 0) + 1):
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        nodes = saved(nodes.where(F.col("height") >= level)
                      .groupBy("tree", "height", F.shiftright("rank", DIGIT).alias("above"))
                      .agg(F.transform(run, lambda n: n["digest"]).alias("children"))
                      .select("tree", F.col("above").alias("rank"), "height",
                              F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"))
        levels.append(nodes)
        tops.append(nodes)
    found = [t.where(F.col("height") == level).select("tree", "height", "digest")
             for level, t in enumerate(tops)]
    top = found[0]
    for other in found[1:]:
        top = top.unionByName(other)
    return top, levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """Trees over ``leaves``: doc_id, source, leaf (digest); other columns are kept with them.

    Leaves follow their ids, those without one first, and equal ids their digests. Rows
    without a source form a tree of their own, which comes first.
    """
    placed = positions(leaves, ["source", "doc_id", "leaf"], "place", 0)
    sizes = placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = saved(positions(sizes, ["source"], "tree", 0))
    own = small_side(trees.select(F.col("source").alias("of"), "tree", "first", _height(F.col("size")).alias("height")))
    ranked = saved(placed.join(own, placed["source"].eqNullSafe(own["of"]))
                   .withColumn("rank", F.col("place") - F.col("first")).drop("place", "first", "of"))
    top, below_sources = _grow(ranked.select("tree", "rank", "height", F.col("leaf").alias("digest")))
    sources = saved(trees.select("tree", "source").join(top, "tree"))
    count = sources.count()
    _, below_root = _grow(sources.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"),
                                         _height(F.lit(count)).alias("height"), "digest"))
    return Manifest(ranked, sources, below_root, below_sources)


def _descend(tops: DataFrame, requests: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``requests`` (tree, rank, height, ...) with the path to each of them.

    ``tops``: tree, height, digest and path, an array of (before, after): the joined digests of
    the children on either side of the chosen one, the root's children first. Other columns of
    ``tops`` are passed down.
    """
    asked = [requests]
    for _ in levels[1:]:
        asked.append(asked[-1].select("tree", "height", F.shiftright("rank", DIGIT).alias("rank")).distinct())
    reached = requests.where("height = 0").join(tops.where("height = 0").drop("height", "digest"), "tree")
    opened = None
    for level in range(len(levels), 0, -1):
        here = tops.where(F.col("height") == level).drop("height").withColumn("above", F.lit(0).cast("long"))
        here = here if opened is None else here.unionByName(opened)
        records = levels[level - 1].select("digest", "children").dropDuplicates(["digest"])
        chosen = (F.col("rank") % 2 ** DIGIT).cast("int")
        step = F.struct(F.array_join(F.slice("children", F.lit(1), chosen), "").alias("before"),
                        F.array_join(F.slice("children", chosen + 2, F.lit(2 ** DIGIT)), "").alias("after"))
        found = (asked[level - 1].where(F.col("height") >= level)
                 .withColumn("above", F.shiftright("rank", DIGIT))
                 .join(here.join(records, "digest").drop("digest"), ["tree", "above"])
                 .withColumn("path", F.concat("path", F.array(step))))
        if level == 1:
            return reached.unionByName(found.drop("above", "children"))
        opened = (found.withColumn("digest", F.element_at("children", chosen + 1))
                  .drop("above", "children", "height").withColumnRenamed("rank", "above"))
    return reached


def prove(manifest: Manifest) -> DataFrame:
    """The manifest's leaves with subroot (their source's digest), root, and proof: an array of
    (before, after), from the leaf up to the root."""
    sources = manifest.sources
    count = sources.count()
    requests = sources.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), _height(F.lit(count)).alias("height"),
                              F.col("tree").alias("own"), F.col("height").alias("own_height"),
                              F.col("digest").alias("subroot"))
    last = manifest.below_root[-1] if manifest.below_root else sources
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = last.select(F.lit(0).alias("tree"), _height(F.lit(count)).alias("height"), "digest",
                       F.col("digest").alias("root"), none.alias("path"))
    tops = saved(_descend(root, requests, manifest.below_root).select(
        F.col("own").alias("tree"), F.col("own_height").alias("height"), F.col("subroot").alias("digest"),
        "subroot", "root", "path"))
    found = _descend(tops, manifest.leaves, manifest.below_sources)
    return found.withColumn("proof", F.reverse("path")).drop("path", "tree", "rank", "height")


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def verify(leaves: DataFrame) -> DataFrame:
    """Check rows as received against the manifest of the rows as published.

    ``leaves``: doc_id, source, leaf (digest as published) and received (digest of the row as
    received). Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (from the row as
    received) and verified. An empty table gives an empty result; repeated rows are leaves of
    their own.
    """
    proven = prove(build_manifest(leaves.select("doc_id", "source", "leaf", "received")))
    return (proven.withColumn("folded_root", fold("received", "proof"))
            .select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, each checked against the root."""
    digest = leaf_digest(*FIELDS)
    return verify(documents(spark, folder).select("doc_id", "source", digest.alias("leaf"), digest.alias("received")))
