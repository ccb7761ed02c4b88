"""Groups of near-duplicate documents by SimHash.

Each document gets a 64-bit fingerprint: a bit is set if more than half of the
document's word shingles have it set in their hash. Fingerprints within a few bits of
each other are linked, and linked ones form groups.

All distinct fingerprints are compared exactly, tile against tile, with NumPy
exclusive-or and bit counts. A tile holds fingerprints with equal population counts
in each quarter of their bits. One differing bit changes one of these counts by one,
so tile pairs whose counts differ by more than the radius cannot hold a link and are
never formed. A tile pair returns links that connect all its close fingerprints, not
every close pair, so a large group of near copies yields no more links than it has
members in each tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import documents, saved, small_side
from specklepair.operators.graph import connected_components

SEED = 42
TILE = 4096
QUARTERS = 4
SLICE = 4096


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the lower-cased words of ``text``; 0 if it has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "print": prints.view(np.int64)})
    return run


def _links(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> list[tuple[int, int]]:
    """Links that connect every pair within ``radius``, fewer than there are fingerprints."""
    group = np.arange(len(left) + (0 if same else len(right)))
    offset = 0 if same else len(left)
    links = []
    rows = max(1, 2 ** 20 // len(right))
    for at in range(0, len(left), rows):
        # unsigned, as NumPy counts the bits of a signed number's absolute value
        apart = (left[at:at + rows, None] ^ right[None, :]).view(np.uint64)
        near = np.bitwise_count(apart) <= radius
        if same:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        for i in np.flatnonzero(near.any(axis=1)):
            others = np.flatnonzero(near[i])
            found, first = np.unique(group[others + offset], return_index=True)
            own = group[at + i]
            for g, j in zip(found, others[first]):
                if g != own:
                    group[group == g] = own
                    links.append((int(left[at + i]), int(right[j])))
    return links


def _compare(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for a, b, same in zip(batch["left"], batch["right"], batch["same"]):
                out += _links(np.asarray(a, np.int64), np.asarray(b, np.int64), radius, same)
            yield pd.DataFrame(out, columns=["src", "dst"]).astype("int64")
    return run


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``radius`` bits.

    ``prints``: distinct fingerprints as long column print.
    """
    width = 64 // QUARTERS
    counts = [F.bit_count(F.shiftrightunsigned("print", i * width)
                          .bitwiseAND(F.lit(2 ** width - 1))) for i in range(QUARTERS)]
    # the cell packs the quarters' counts, each 0 to 16
    cell = sum((c * F.lit(32 ** i) for i, c in enumerate(counts)), F.lit(0)).cast("int")
    keyed = prints.select("print", cell.alias("cell"))
    # at most 17^4 cells
    sizes = F.broadcast(keyed.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")))
    tiles = saved(keyed.join(sizes, "cell")
                  .withColumn("tile", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
                  .groupBy("cell", "tile").agg(F.collect_list("print").alias("prints")))
    steps = [sum(d * 32 ** i for i, d in enumerate(delta))
             for delta in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, delta)) <= radius]
    # of two different cells the lower one asks; within a cell the lower tile does
    asked = (tiles.withColumn("step", F.explode(F.array(*[F.lit(s) for s in steps if s >= 0])))
             .select(F.col("cell").alias("own"), F.col("tile").alias("own_tile"),
                     F.col("prints").alias("left"), (F.col("cell") + F.col("step")).alias("cell"))
             .join(sizes, "cell")
             .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .where((F.col("own") != F.col("cell")) | (F.col("own_tile") <= F.col("tile"))))
    pairs = asked.join(tiles.withColumnRenamed("prints", "right"), ["cell", "tile"]).select(
        "left", "right", ((F.col("own") == F.col("cell")) &
                          (F.col("own_tile") == F.col("tile"))).alias("same"))
    return pairs.mapInPandas(_compare(radius), "src long, dst long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs``: doc_id, text; other columns are ignored. Returns doc_id, fingerprint (16
    hexadecimal digits) and component_id: the smallest doc_id that links of at most
    ``radius`` bits reach. Null, empty and blank texts share fingerprint zero, which links
    like any other. Texts of fewer than ``words`` words are one shingle. Rows without an id
    are grouped too, but never name a group that has one; repeated rows stay.
    """
    prints = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .mapInPandas(_fingerprints(words), "doc_id long, print long"))
    distinct = saved(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    links = saved(link_fingerprints(distinct, radius))
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("node", "print")
    whole = (groups.join(distinct, "print").groupBy("comp").agg(F.min("least").alias("lowest")))
    named = distinct.join(groups, "print", "left").join(whole, "comp", "left").select(
        "print", F.coalesce("lowest", "least").alias("component_id"))
    return prints.join(small_side(saved(named)), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(documents(spark, folder), words=3, radius=2)


def drop_near_duplicates(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows without an id stay, as nothing tells which of them to drop; rows that repeat an
    id stay or go together.
    """
    groups = near_duplicate_groups(docs, words, radius)
    extra = saved(groups.where(F.col("doc_id") != F.col("component_id"))
                  .select("doc_id").distinct())
    return docs.join(small_side(extra), "doc_id", "left_anti").select(docs.columns)
