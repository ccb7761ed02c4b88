"""Mix sources to target weights.

Every source gets a token budget. A source smaller than its budget is repeated in whole
epochs; what is left of the budget is filled by a weighted sample without replacement
after Efraimidis and Spirakis: each document draws an exponential key divided by its
quality weight, and the smallest keys are taken until their sizes add up to the rest.
The cut is found by distributed sums over key ranges, so a source of any size is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from specklepair.llm.common import SPACES, documents, falls_before, prefix_cuts, saved, \
    small_side, split_words, to_position, uniform

MOST_EPOCHS = 3
#: Logarithms of sampling keys lie between its negative and itself: those of draws from -37 to 4,
#: and weights move them by their own logarithm.
MOST_LOG = 64.0
SYMBOLS = r"[#$%&*+<=>@\\^_`{|}~!]"


def word_count(text: Column) -> Column:
    return F.size(split_words(text, SPACES)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight from 0.01 to 1: lower the more of the text is symbols."""
    symbols = F.regexp_count(text, F.lit(SYMBOLS)) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.01), F.coalesce(1 - 5 * symbols, F.lit(1.0)))


def key_position(key: Column) -> Column:
    """Place of a positive sampling key in the order of keys. By the logarithm, keys of any weight
    are told apart equally well."""
    return to_position((F.log(key) + MOST_LOG) / (2 * MOST_LOG))


def source_targets(sizes: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Budgets that add up to all sizes, shared by weight.

    ``sizes``: source, source_size. Sources in code-point order, null last, weigh 1, 2, 3
    and so on repeating. No budget exceeds ``most_epochs`` times its source; the excess goes
    to the others by weight. Equivalently, budgets are ``level * weight`` or that cap, with
    the one level that uses everything up: with sources sorted by cap per weight, it is
    the first level that the next cap is not below. One row per source, so one task
    suffices. Returns also part, a number for each source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_cap = Window.orderBy("ratio", "part")
    everything = Window.partitionBy(F.lit(0))
    ranked = (sizes.withColumn("part", F.row_number().over(by_name) - 1)
              .withColumn("share", F.col("part") % 3 + 1)
              .withColumn("cap", F.lit(float(most_epochs)) * F.col("source_size"))
              .withColumn("ratio", F.col("cap") / F.col("share")))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    levels = (ranked.withColumn("capped", F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("share").over(everything) -
                          F.coalesce(F.sum("share").over(before), F.lit(0)))
              .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) /
                          F.col("open"))
              .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"),
                                                F.struct("ratio", "part", "level")))
                          .over(everything)["level"]))
    return levels.select("source", "source_size", "part", F.least(
        "cap", F.col("level") * F.col("share")).alias("target"))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 0,
                most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """How often the mix takes every document.

    ``docs``: doc_id, text, source; other columns only serve ``quality``, a positive weight
    that makes a document more likely in the last, partial epoch. Returns doc_id, text_hash,
    source, size (words), source_size, target and copies. Each source's taken words miss
    its target by at most half the size of the document at the cut. Null, empty and
    blank texts have size 0. Repeated rows draw the same key and share its outcome, and so
    do reruns. An empty table gives an empty result.
    """
    weight = plain_share(F.col("text")) if quality is None else quality
    drawn = -F.log(uniform(F.lit(seed), "doc_id", "text")) / F.greatest(weight, F.lit(1e-6))
    rows = saved(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "source",
        word_count(F.col("text")).alias("size"),
        key_position(F.coalesce(drawn, F.lit(1.0))).alias("position")))
    targets = saved(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   most_epochs)
                    .withColumn("epochs", F.coalesce(
                        F.floor(F.col("target") / F.col("source_size") + 1e-9), F.lit(0)))
                    .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") -
                                                   F.col("epochs") * F.col("source_size"))))
    named = small_side(targets.withColumnRenamed("source", "name"))
    placed = rows.join(named, F.col("source").eqNullSafe(F.col("name")))
    cuts = prefix_cuts(placed.select("part", "position", F.col("size").alias("weight")),
                       targets.select("part", F.col("rest").alias("target")))
    partial = falls_before(F.col("cut"), F.col("before"), F.col("at"), F.col("rest"),
                           F.col("position"))
    return placed.join(small_side(cuts), "part", "left").select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        (F.col("epochs") + F.coalesce(partial & (F.col("rest") > 0), F.lit(False)).cast("int"))
        .cast("int").alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken from each, repeats counted."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")


def mixed_documents(docs: DataFrame, quality: Column | None = None, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say."""
    copies = saved(mix_sources(docs, quality, seed).where("copies <> 1").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "copies").distinct())
    matches = F.col("d.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("d.text") == F.col("_hash"))
    times = F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))
    return (docs.select(F.struct(*docs.columns).alias("d")).join(small_side(copies), matches, "left")
            .select("d", F.explode(times)).select("d.*"))
