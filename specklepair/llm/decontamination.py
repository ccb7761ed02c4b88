"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a document is hit
where it contains a whole window. Containment is exact, so a window can only occur where
its rarest shingle does: the necessary prefix of each window, with shingles ordered by
their frequency in the corpus, is that one shingle.

The texts are read once, to find where benchmark shingles stand in them, word for word.
These places are counted and then joined with the windows by rarest shingle alone. Its
place in the window gives the only place where the window can start; starts outside the
document are ruled out by length. A start is right if all other shingles of the window
stand where they should, which makes every word equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import SEPARATORS, documents, lower_ascii, saved, small_side, \
    split_words, without_rows
from specklepair.sources.tables import load_table

WINDOW = 10
SHINGLE = 3


def _words(text: str) -> Column:
    return split_words(lower_ascii(F.col(text).cast("string")), SEPARATORS)


def _shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from ``at`` on; words past the end are left out."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: words, and items as the sorted ids that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             _words("text").alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return (items.select("item", "all", F.explode(starts).alias("start"))
            .select("item", F.slice("all", F.col("start"), window).alias("words"))
            .groupBy("words").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each window: id, n_window (words), part (place in the window), gram (the
    words) and key (their hash)."""
    size = F.least(F.size("words"), F.lit(shingle))
    parts = windows.select("id", "words", size.alias("n"), F.explode(
        F.sequence(F.lit(0), F.size("words") - size)).alias("part"))
    grams = parts.select("id", F.size("words").alias("n_window"), "n", "part",
                         F.slice("words", F.col("part") + 1, F.col("n")).alias("gram"))
    key = F.lit(None).cast("long")
    for s in range(1, shingle + 1):
        key = F.when(F.col("n") == s, _shingle(F.col("gram"), F.lit(0), s)).otherwise(key)
    return grams.withColumn("key", key)


def find_shingles(docs: DataFrame, known: DataFrame, sizes: list[int]) -> DataFrame:
    """Places of ``known`` shingles (key, gram) in the documents.

    Returns doc_id, text_hash, n_words, at (first word, from 0) and key; for every document also
    one row without a key, so that those without a match stay.

    The generator is an outer one on purpose: for an inner one Spark adds a filter on the
    array's size, which it moves below the projection of the words, where they would be split
    again for every shingle.
    """
    def hashes(size: int) -> Column:
        return F.transform("words", lambda w, i: _shingle(F.col("words"), i, size))

    words = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                        _words("text").alias("words"))
    keys = words.withColumn("keys", F.concat(F.array(F.lit(None).cast("long")), *map(hashes, sizes)))
    placed = (keys.select("doc_id", "text_hash", "words", F.posexplode_outer("keys").alias("pos", "key"))
              .join(small_side(known), "key", "left"))
    at = (F.col("pos") - 1) % F.greatest(F.size("words"), F.lit(1))
    equal = F.slice("words", F.greatest(at, F.lit(0)) + 1, F.size("gram")) == F.col("gram")
    return placed.where((F.col("pos") == 0) | (F.col("gram").isNotNull() & equal)).select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), at.alias("at"),
        F.when(F.col("pos") > 0, F.col("key")).alias("key"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   shingle: int = SHINGLE) -> DataFrame:
    """What each document shares with the benchmark.

    ``docs``: doc_id, text. ``benchmark``: item_id, text. Other columns are ignored. Words
    are runs of characters other than ASCII signs and spaces, A-Z in lower case. Items of
    fewer than ``window`` words are one window; items without words never match. Returns
    doc_id, text_hash, n_words, n_hit (words inside a window found in the document) and
    items (sorted ids of the items found; an item without an id counts only in n_hit). Null
    and empty texts have no words. Repeated rows are returned as often as they come.
    """
    windows = saved(benchmark_windows(benchmark, window)
                    .select(F.xxhash64("words", F.lit(1)).alias("id"), "words", "items"))
    parts = saved(_window_shingles(windows, shingle))
    sizes = sorted(r["n"] for r in parts.select("n").distinct().collect())
    found = saved(find_shingles(docs, saved(parts.select("key", "gram").distinct()), sizes))
    places = found.where("key is not null").distinct()
    counts = places.groupBy("key").agg(F.count(F.lit(1)).alias("found"))
    rarest = (parts.join(small_side(saved(counts)), "key", "left").groupBy("id", "n_window").agg(
        F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "part", "key")).alias("r"),
        F.count(F.lit(1)).alias("needed")).where("r.found > 0")
        .select("id", "n_window", "needed", "r.part", "r.key"))
    row = ["doc_id", "text_hash"]
    starts = (places.join(small_side(saved(rarest)), "key")
              .withColumn("start", F.col("at") - F.col("part"))
              .where((F.col("start") >= 0) & (F.col("start") + F.col("n_window") <= F.col("n_words")))
              .select(*row, "id", "start", "n_window", "needed"))
    wanted = starts.join(small_side(parts.select("id", "part", "key")), "id").select(
        F.coalesce("doc_id", F.lit(0)).alias("d"), F.col("doc_id").isNull().alias("no_id"), "text_hash",
        (F.col("start") + F.col("part")).alias("at"), "key", "id", "start", "n_window", "needed")
    there = places.select(F.coalesce("doc_id", F.lit(0)).alias("d"), F.col("doc_id").isNull().alias("no_id"),
                          "text_hash", "at", "key")
    hits = (wanted.join(there, ["d", "no_id", "text_hash", "at", "key"])
            .groupBy("d", "no_id", "text_hash", "id", "start", "n_window", "needed")
            .agg(F.count(F.lit(1)).alias("n")).where("n = needed")
            .join(small_side(windows.select("id", "items")), "id")
            .select(F.when(~F.col("no_id"), F.col("d")).alias("doc_id"), "text_hash", F.struct(
                "start", (F.col("start") + F.col("n_window")).alias("stop")).alias("span"), "items"))
    rows = found.where("key is null").select(*row, "n_words", F.lit(1).alias("rows"))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
                          lambda a, s: F.struct(
                              F.greatest(a["end"], s["stop"]).alias("end"),
                              (a["hit"] + F.greatest(F.lit(0), s["stop"] -
                                                     F.greatest(a["end"], s["start"]))).alias("hit")),
                          lambda a: a["hit"])
    return (rows.unionByName(hits, allowMissingColumns=True).groupBy(*row).agg(
        F.sum("rows").cast("int").alias("rows"), F.max("n_words").alias("n_words"),
        F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .withColumn("n_hit", covered)
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten("items"))))
        .select(*row, "n_words", "n_hit", "items",
                F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("copy")).drop("copy"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of all documents, with a digest of the items found."""
    hits = benchmark_hits(documents(spark, folder), load_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark window."""
    return without_rows(docs, benchmark_hits(docs, benchmark).where("n_hit > 0"))
