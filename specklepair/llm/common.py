"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specklepair.session import checkpoint_root
from specklepair.sources.tables import load_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII white space, and every ASCII character that is neither letter nor digit.
SPACES = r"[\x20\x09-\x0D]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rows up to which a table of narrow rows is broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000
POSITION_BITS = 48
DIGIT_BITS = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "documents")


def saved(frame: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so later jobs read them back."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def small_side(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``rows`` rows, else unchanged.

    Counting runs the plan, so pass a saved table.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def without_rows(docs: DataFrame, out: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text hash are in ``out``."""
    out = saved(out.select("doc_id", "text_hash").distinct())
    return docs.join(small_side(out), docs["doc_id"].eqNullSafe(out["doc_id"]) &
                     (F.xxhash64(docs["text"]) == out["text_hash"]), "left_anti")


def split_words(text: Column, separators: str) -> Column:
    """Non-empty pieces of ``text`` between ``separators``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def uniform(*columns: Column | str) -> Column:
    """A number above 0 and below 1 that depends on the column values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + F.lit(0.5)) / F.lit(float(2 ** 52))


def to_position(share: Column) -> Column:
    """A share from 0 to 1 as an integer position of ``POSITION_BITS`` bits."""
    top = 2 ** POSITION_BITS - 1
    return F.greatest(F.lit(0), F.least(F.lit(top), F.floor(share * F.lit(float(top))))).cast("long")


def prefix_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the running sum of weights, by position, reaches each group's target.

    ``rows``: part (int), position (long of ``POSITION_BITS`` bits), weight (long).
    ``targets``: part, target (double). Returns part, cut, before, at: rows below
    ``cut`` weigh ``before``, at most the target, and those on it weigh ``at``.
    Where the target is not below the whole sum, ``cut`` is the last position held.

    No group is sorted: each pass sums weights by the next 16 bits of the position
    and keeps the one value that the target falls into, so a group of any size is
    added up in parallel and a window sees at most 65,536 sums.
    """
    top = POSITION_BITS - DIGIT_BITS
    found = saved(targets.select("part", "target", F.lit(0).cast("long").alias("cut"),
                                 F.lit(0).cast("long").alias("before")))
    order = Window.partitionBy("part").orderBy("digit")
    for shift in range(top, -1, -DIGIT_BITS):
        near = small_side(found)
        held = rows if shift == top else rows.join(
            near.select("part", "cut"),
            (rows["part"] == near["part"]) &
            (F.shiftright(rows["position"], shift + DIGIT_BITS) == F.col("cut")), "left_semi")
        sums = (held.groupBy("part", F.shiftright("position", shift).alias("digit"))
                .agg(F.sum("weight").alias("at")))
        steps = (sums.join(near.drop("cut"), "part")
                 .withColumn("below", F.col("before") + F.sum("at").over(order) - F.col("at"))
                 .where(F.col("below") <= F.col("target"))
                 .groupBy("part").agg(F.max(F.struct("digit", "target", "below", "at")).alias("s")))
        found = saved(steps.select("part", "s.target", F.col("s.digit").alias("cut"),
                                   F.col("s.below").alias("before"), F.col("s.at").alias("at")))
        if shift:
            found = found.drop("at")
    return found.drop("target")


def falls_before(cut: Column, before: Column, at: Column, target: Column,
                 position: Column) -> Column:
    """Whether a row belongs to the prefix that comes closest to the target."""
    closer = (before + at - target) <= (target - before)
    return (position < cut) | ((position == cut) & closer)
