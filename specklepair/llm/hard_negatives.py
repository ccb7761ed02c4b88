"""Hard negatives: rows of another label that score nearly as high as a positive.

A score is the inner product of two vectors of whole numbers. For each anchor the best
rows of its own label are the positives, and for each positive the best rows of other
labels within a window just below its score are the negatives.

Both searches are threshold joins over blocks of anchors and blocks of rows. In each
pair of blocks an index lists the rows by segments of dimensions, without those trailing
segments whose norm is too small to lift any score to the threshold. Partial scores are
added up segment by segment, and a row is dropped once the norms of what remains can't
lift it to the threshold for any anchor. Thresholds start near the top of each window; only
windows that stay short of rows are searched again, further down.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specklepair.llm.common import saved
from specklepair.sources.tables import load_table

SCALE = 256
SEGMENT = 8
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024
#: How far down from its upper end a window is searched in each pass.
DEPTHS = (0.25, 0.45, 1.0)
#: Sums of squares up to which double arithmetic is exact.
EXACT = 2.0 ** 52


def scores_above(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores of ``anchors`` (n, d) with ``rows`` (m, d), and which of the rows were scored.

    All rows that score at least ``low[i]`` with some anchor i are scored exactly with all
    anchors; the others may be left out.
    """
    order = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, order], rows[:, order]
    starts = range(0, anchors.shape[1], SEGMENT)

    def tails(vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from each segment on; nothing is left after the last."""
        squares = (vectors.astype(np.float64) ** 2)[:, ::-1].cumsum(axis=1)[:, ::-1]
        return np.sqrt(np.column_stack([squares[:, list(starts)], np.zeros(len(vectors))]))

    ask, own = tails(anchors), tails(rows)
    slack = 1e-9 * (1 + ask[:, 0].max() * own[:, 0].max())
    scores = np.zeros((len(anchors), len(rows)), anchors.dtype)
    alive = np.arange(len(rows))
    # first segment that the index leaves out for each row
    listed = (own * ask.max(axis=0) + slack >= low.min()).sum(axis=1)
    added = np.zeros(len(rows), np.int64)
    for s, at in enumerate(starts):
        use = alive[listed[alive] > s]
        scores[:, use] += anchors[:, at:at + SEGMENT] @ rows[use, at:at + SEGMENT].T
        added[use] = s + 1
        left = added[alive]
        bound = scores[:, alive] + ask[:, left] * own[alive, left] + slack
        alive = alive[(bound >= low[:, None]).any(axis=0)]
    for s in np.unique(added[alive]):
        use = alive[added[alive] == s]
        scores[:, use] += anchors[:, s * SEGMENT:] @ rows[use, s * SEGMENT:].T
    return scores[:, alive], alive


def _search(keep: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    names = ["anchor_id", "window", "found_id", "score"]

    def run(key: tuple, asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(rows):
            a, x = (np.stack(f["vector"].to_numpy()).astype(np.float64) for f in (asked, rows))
            if (a ** 2).sum(axis=1).max() * (x ** 2).sum(axis=1).max() >= EXACT ** 2:
                a, x = a.astype(np.int64), x.astype(np.int64)
            lowest = np.array([min(low) for low in asked["low"]], np.float64)
            scores, used = scores_above(a, x, lowest)
            ids, labels = rows["vec_id"].to_numpy()[used], rows["label"].to_numpy()[used]
            for i, ask in enumerate(asked.itertuples()):
                fits = np.flatnonzero(((labels == ask.label) == ask.same) & (ids != ask.vec_id) &
                                      (scores[i] >= lowest[i]))
                fits = fits[np.lexsort((ids[fits], -scores[i, fits]))]
                falling = -scores[i, fits]
                for window, low, high in zip(ask.window, ask.low, ask.high):
                    first, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, "right")
                    out += [(ask.vec_id, window, ids[j], int(scores[i, j]))
                            for j in fits[first:min(end, first + keep)]]
        return pd.DataFrame(out, columns=names).astype("int64")
    return run


def best_in_windows(rows: DataFrame, anchors: DataFrame, windows: DataFrame, same: bool, keep: int) -> DataFrame:
    """The ``keep`` highest scores in each window, or all if there are fewer.

    ``rows`` and ``anchors``: vec_id, label, vector (whole numbers). ``windows``: anchor_id,
    window (a number), floor, high: scores from floor to high. ``same``: look among rows of the
    anchor's label, or of the others. Returns anchor_id, window, place (from 1), found_id and
    score; equal scores follow their ids. Only vectors of equal length are compared.
    """
    blocks = max(1, -(-rows.count() // ROW_BLOCK))
    groups = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    keys = ["dims", "block", "group"]

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """``frame`` in ``n`` blocks, each sent to all ``m`` blocks of the other side."""
        # columns get new identities, as both sides may come from one table
        return frame.select(*[F.col(c).alias(c) for c in frame.columns], F.size("vector").alias("dims"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    done = []
    for depth in DEPTHS:
        reach = F.col("high") - ((F.col("high") - F.col("floor")) * F.lit(depth)).cast("long")
        low = F.col("floor") if depth == 1 else F.greatest("floor", reach)
        asks = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_list(F.struct("window", low.alias("low"), "high")).alias("w"))
        asked = anchors.join(asks, "vec_id").select("vec_id", "label", "vector", F.lit(same).alias("same"),
                                                    "w.window", "w.low", "w.high")
        found = saved(dealt(asked, "group", groups, "block", blocks).groupBy(keys)
                      .cogroup(dealt(rows, "block", blocks, "group", groups).groupBy(keys))
                      .applyInPandas(_search(keep), "anchor_id long, window int, found_id long, score long")
                      .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep))
        if depth == 1:
            return reduce(DataFrame.unionByName, done, found)
        full = found.where(F.col("place") == keep).select("anchor_id", "window")
        done.append(found.join(full, ["anchor_id", "window"], "left_semi"))
        windows = saved(windows.join(full, ["anchor_id", "window"], "left_anti"))


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that take part, with vector: each component times ``scale``, rounded down.

    Left out are rows without id, label or vector, those with a component that is null or not
    finite, and those so long that a score might not fit into a long.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
    vector = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("double"))
    return (kept.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("vector"))
            .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
            .where(F.col("square") < 2.0 ** 62))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """Negatives for each positive of each anchor.

    ``rows``: vec_id, label, embedding; other columns are ignored. ``anchors``: which of them
    are anchors. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores; a positive's negatives are the ``negatives`` highest rows of other labels
    that score at least ``percent`` hundredths of the positive, and at most as much. Ties
    follow the ids. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows that repeat an id each count as a row; of anchors that repeat one, the one with the
    smallest label and vector does. Anchors without positives or negatives, and empty tables,
    give no rows.
    """
    whole = saved(whole_vectors(rows))
    asking = saved(whole.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "square")).alias("a"))
                   .select("vec_id", "a.*"))
    longest = whole.agg(F.max("square")).first()[0] or 0.0
    top = F.ceil(F.sqrt(F.col("square") * F.lit(longest))).cast("long") + 1
    near = best_in_windows(whole, asking, asking.select(
        F.col("vec_id").alias("anchor_id"), F.lit(0).alias("window"), (-top).alias("floor"), top.alias("high")),
        same=True, keep=positives)
    near = saved(near.select("anchor_id", F.col("place").alias("window"), F.col("found_id").alias("positive_id"),
                             F.col("score").alias("positive_score")))
    # the least whole number of at least percent hundredths
    least = F.expr(f"(positive_score * {percent} + 99) div 100")
    hard = best_in_windows(whole, asking, near.where("positive_score >= 0").select(
        "anchor_id", "window", least.alias("floor"), F.col("positive_score").alias("high")), same=False, keep=negatives)
    return near.join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, searched among all of them."""
    return hard_negatives(load_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
