"""Near-duplicate documents by resemblance of their word shingles, with SetSketch registers.

Each set of shingles is summed up in registers. A register holds the smallest of the set's
random numbers, on a scale of exponentially growing steps and cut at both ends. Registers
of two parts of a text merge into those of the whole by taking the larger step, and two sets
agree in a register about as often as they resemble each other.

Equal sets are one node. Nodes whose registers agree in a whole band are candidates:

* First each node is compared with the smallest node of each of its bands. In a large group
  of near copies that links nearly all of them, without forming the group's pairs.
* Bands that still hold several groups are then compared block by block. Groups that may be
  near form a family, and a family's sets are compared exactly, again block by block, but for
  nodes that are linked already.

Both times the likelihood of all registers together, given the sizes of the sets, rules out
pairs that can hardly resemble each other enough, and links are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import documents, saved, small_side
from specklepair.operators.graph import connected_components

#: Ratio of neighbouring steps, rate of the random numbers and highest step.
BASE, RATE, HIGHEST = 1.001, 20.0, 2 ** 16 - 1
REGISTERS, BAND = 128, 4
#: One odd factor for each register turns a shingle's hash into that register's random number.
FACTORS = np.random.default_rng(7).integers(0, 2 ** 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Log-likelihood by which a smaller resemblance must be ahead to rule a pair out. The registers
#: of a pair at the threshold do this about once in 100 million times.
DOUBT = 16.0
SLICE = 1024
#: Most nodes of a band, and about the most shingles of a family, that a task compares at a time.
BLOCK, BLOCK_SHINGLES = 4096, 500_000
SMALL_GRAPH = 500_000


def _mixed(codes: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
    return codes ^ (codes >> np.uint64(33))


def shingle_hashes(text: str | None, words: int, word_hash=xxhash.xxh64_intdigest) -> np.ndarray:
    """Distinct 64-bit hashes of the shingles of a text in rising order, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(word_hash, found), np.uint64, len(found))
    size = min(words, len(codes))
    if not size:
        return codes
    rolled = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = _mixed(rolled * np.uint64(31) + codes[i:len(codes) - size + 1 + i])
    return np.unique(rolled)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Registers of a set of hashes."""
    lowest = np.full(REGISTERS, 2 ** 64 - 1, np.uint64)
    for at in range(0, len(hashes), SLICE):
        np.minimum(lowest, (hashes[at:at + SLICE, None] * FACTORS).min(axis=0), out=lowest)
    drawn = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(drawn) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def may_resemble(above: np.ndarray, below: np.ndarray, sizes: np.ndarray, others: np.ndarray,
                 percent: int) -> np.ndarray:
    """Whether pairs of sets may resemble each other by ``percent`` hundredths or more.

    ``above`` and ``below``: in how many registers the first set's step is the higher or the
    lower one. ``sizes`` and ``others``: sizes of both sets.
    """
    share = (sizes / (sizes + others))[:, None]
    # no set of these sizes can resemble more than this
    most = np.minimum(sizes, others) / np.maximum(sizes, others)
    grid = np.append(np.linspace(0, 1, 26), percent / 100)
    likeness = np.minimum(grid, most[:, None])

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(share - (1 - share) * likeness), chance(1 - share - share * likeness)
    fit = (above[:, None] * np.log(np.maximum(up, 1e-12)) + below[:, None] * np.log(np.maximum(down, 1e-12)) +
           (REGISTERS - above - below)[:, None] * np.log(np.maximum(1 - up - down, 1e-12)))
    enough = grid >= percent / 100
    return (100 * np.minimum(sizes, others) >= percent * np.maximum(sizes, others)) & (
        fit[:, enough].max(axis=1) + DOUBT >= fit.max(axis=1))


def _sketches(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_hash = lru_cache(2 ** 16)(xxhash.xxh64_intdigest)
        for batch in batches:
            sets = [shingle_hashes(t, words, word_hash) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"],
                "size": np.array([len(s) for s in sets], np.int64),
                "node": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "registers": [registers(s).tobytes() if len(s) else None for s in sets]})
    return run


def _sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        word_hash = lru_cache(2 ** 16)(xxhash.xxh64_intdigest)
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [
                shingle_hashes(t, words, word_hash).view(np.int64) for t in batch["text"]]})
    return run


def _steps(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


def _likely(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = _steps(batch["registers_a"]), _steps(batch["registers_b"])
                near = may_resemble((a > b).sum(axis=1), (a < b).sum(axis=1), batch["size_a"].to_numpy(),
                                    batch["size_b"].to_numpy(), percent)
                yield batch.loc[near, ["a", "b"]]
    return run


class Groups:
    """Groups of the rows of a block, which links between the rows merge."""

    def __init__(self, *names: pd.Series):
        self.names, self.named = np.unique(np.concatenate([n.to_numpy() for n in names]), return_inverse=True)
        self.merged = np.arange(len(self.names))

    def others(self, row: int, start: int) -> np.ndarray:
        """Whether each row from ``start`` on is in another group than ``row``."""
        now = self.merged[self.named]
        return now[start:] != now[row]

    def link(self, row: int, others: np.ndarray) -> None:
        if len(others):
            joined = np.unique(self.merged[self.named[np.append(others, row)]])
            self.merged[np.isin(self.merged, joined)] = joined[0]

    def links(self) -> pd.DataFrame:
        """Each merged group with the first one of those it is merged with."""
        moved = np.flatnonzero(self.merged != np.arange(len(self.names)))
        return pd.DataFrame({"src": self.names[moved], "dst": self.names[self.merged[moved]]})


def _sides(key: tuple, block: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, Groups, int]:
    """Left and right rows of a pair of blocks, their groups, and where those of the right begin."""
    left, right = block[block["block"] == key[1]], block[block["block"] == key[2]]
    return (left, right, Groups(left["comp"]), 0) if key[1] == key[2] else (
        left, right, Groups(left["comp"], right["comp"]), len(left))


def _likely_links(percent: int):
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        """Links between groups of which some rows may be near by their registers."""
        left, right, groups, start = _sides(key, block)
        steps, sizes = _steps(right["registers"]), right["size"].to_numpy()
        for i, (size, own) in enumerate(zip(left["size"], left["registers"])):
            other = np.flatnonzero(groups.others(i, start))
            if len(other):
                a, b = np.frombuffer(own, np.uint16), steps[other]
                near = may_resemble((a > b).sum(axis=1), (a < b).sum(axis=1), np.full(len(other), size),
                                    sizes[other], percent)
                groups.link(i, other[near] + start)
        return groups.links()
    return run


def _exact_links(percent: int):
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        """Links between groups of which some sets are near."""
        left, right, groups, start = _sides(key, block)
        sizes = right["shingles"].map(len).to_numpy()
        listed = np.concatenate(right["shingles"].to_list())
        order = np.argsort(listed, kind="stable")
        listed, owner = listed[order], np.repeat(np.arange(len(right)), sizes)[order]
        for i, own in enumerate(left["shingles"]):
            other = groups.others(i, start)
            if other.any():
                first = np.searchsorted(listed, own)
                runs = np.searchsorted(listed, own, "right") - first
                places = np.repeat(first - (runs.cumsum() - runs), runs) + np.arange(runs.sum())
                common = np.bincount(owner[places], minlength=len(right))
                near = other & (100 * common >= percent * (len(own) + sizes - common))
                groups.link(i, np.flatnonzero(near) + start)
        return groups.links()
    return run


def _in_pairs(rows: DataFrame, group: str, contents: DataFrame, run) -> DataFrame:
    """``run`` on every pair of blocks of a group, but for pairs within one settled set.

    ``rows``: group, settled (blocks that share it hold one linked group; null for others), block,
    node and comp. ``contents`` holds what is compared, by node; it joins last, to be shuffled once.
    """
    blocks = rows.select(group, "settled", "block").distinct()
    left = blocks.select(group, F.col("settled").alias("own"), F.col("block").alias("left"))
    met = (left.join(blocks.withColumnRenamed("block", "right"), group)
           .where((F.col("left") <= F.col("right")) & ~F.coalesce(F.col("own") == F.col("settled"), F.lit(False)))
           .select(group, "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block")))
    dealt = rows.select(group, "block", "node", "comp").join(met, [group, "block"]).join(contents, "node")
    return dealt.groupBy(group, "left", "right").applyInPandas(run, "src binary, dst binary")


def _likely_in_bands(members: DataFrame, sketches: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) of groups that hold nodes which share a band and may be near.

    ``members``: band, node. ``groups``: node, comp.
    """
    placed = members.join(groups, "node")
    # a band's first node was compared with all others; of bands that hold the same nodes one is enough
    mixed = placed.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("same"),
        F.min("comp").alias("low"), F.max("comp").alias("high")).where("low != high and n > 2")
    bands = mixed.groupBy("n", "same").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = placed.join(bands.select("band", parts.alias("parts")), "band").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn(
        "settled", F.lit(None).cast("binary"))
    return _in_pairs(rows, "band", sketches, _likely_links(percent))


def _exact_in_families(maybe: DataFrame, sets, groups: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) of groups that hold near sets, looked for among groups that ``maybe`` connects.

    ``groups``: node, comp, size. ``sets`` gives the full sets of nodes.
    """
    families = _grouped(maybe).select(F.col("comp").alias("family"), F.col("node").alias("comp"))
    placed = saved(groups.join(families, "comp").select("node", "family", "comp", "size"))
    # large groups get blocks of their own, which need no comparison with each other
    weights = placed.groupBy("family", "comp").agg(F.sum("size").alias("weight")).withColumn(
        "settled", F.when(F.col("weight") >= BLOCK_SHINGLES, F.col("comp")))
    pools = weights.groupBy("family", "settled").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("parts"))
    dealt = (placed.join(weights.drop("weight"), ["family", "comp"])
             .join(pools.select(F.col("family").alias("f"), F.col("settled").alias("s"), "parts"),
                   (F.col("family") == F.col("f")) & F.col("settled").eqNullSafe(F.col("s"))).drop("f", "s"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("string")
    rows = dealt.withColumn("block", F.concat_ws(":", F.hex("settled"), part))
    return _in_pairs(rows, "family", sets(placed.select("node")), _exact_links(percent))


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest node that each node of a small graph is linked with."""
    above: dict[bytes, bytes] = {}

    def top(node: bytes) -> bytes:
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(map(top, batch["src"]), map(top, batch["dst"])):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    yield pd.DataFrame({"node": list(above), "comp": [top(n) for n in above]}, columns=["node", "comp"])


def _grouped(edges: DataFrame) -> DataFrame:
    """(node, comp) for all nodes with a link; ``edges`` is a saved table.

    Up to ``SMALL_GRAPH`` links are followed in one task, which saves many rounds of joins; more
    of them take these rounds.
    """
    if edges.count() <= SMALL_GRAPH:
        return saved(edges.select("src", "dst").coalesce(1).mapInPandas(_labelled, "node binary, comp binary"))
    return connected_components(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), edges)


def _near_pairs(pairs: DataFrame, sets, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets resemble each other by ``percent`` hundredths or more."""
    found = saved(sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def resembling_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that links of at least ``percent`` hundredths resemblance connect.

    ``docs``: doc_id, text; other columns are ignored. Returns doc_id, n_shingles (distinct ones)
    and component_id: the smallest doc_id reachable. Texts of fewer than ``words`` words are one
    shingle; null, empty and blank texts have none and stay alone. Rows without an id are
    grouped too, but never name a group that has one; repeated rows stay.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    rows = saved(texts.mapInPandas(
        _sketches(words), "doc_id long, text_hash long, size long, node binary, registers binary"))
    nodes = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", F.col("text_hash").alias("hash"))).alias("row"),
        F.first("size").alias("size"), F.first("registers").alias("registers")))
    width = 2 * BAND
    bands = nodes.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width))
        for i in range(REGISTERS // BAND)])).alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a != z").drop("z")
    members = saved(bands.join(shared, "band"))
    sketches = nodes.select("node", "size", "registers")
    ends = [sketches.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"),
                            F.col("registers").alias(f"registers_{end}")) for end in "ab"]
    first = members.where("node != a").select("a", F.col("node").alias("b")).distinct()
    likely = saved(first.join(ends[0], "a").join(ends[1], "b").mapInPandas(_likely(percent), "a binary, b binary"))

    def sets(wanted: DataFrame) -> DataFrame:
        """Full sets (node, shingles) of the ``wanted`` nodes, from their texts."""
        asked = small_side(saved(nodes.join(wanted, "node", "left_semi").select(
            "node", F.col("row.doc_id").alias("id"), "row.hash")))
        found = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
        return found.select("node", "text").mapInPandas(
            _sets(words), "node binary, shingles array<bigint>").dropDuplicates(["node"])

    linked = _grouped(saved(_near_pairs(likely, sets, percent)))
    groups = saved(nodes.join(linked, "node", "left").select("node", F.coalesce("comp", "node").alias("comp"), "size"))
    maybe = saved(_likely_in_bands(members.select("band", "node"), sketches, groups.drop("size"), percent))
    more = _grouped(saved(_exact_in_families(maybe, sets, groups, percent)))
    groups = groups.join(more.select(F.col("node").alias("comp"), F.col("comp").alias("whole")), "comp", "left").select(
        "node", F.coalesce("whole", "comp").alias("comp"))
    lowest = nodes.join(groups, "node").groupBy("comp").agg(F.min("least").alias("lowest"))
    named = groups.join(lowest, "comp").select("node", F.col("lowest").alias("component"))
    return rows.join(small_side(saved(named)), "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents by pairs of words, and whether each one is kept."""
    found = resembling_groups(documents(spark, folder), words=2, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
