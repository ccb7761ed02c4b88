"""Quality classifier by importance resampling.

Two generative models over hashed n-grams describe known good documents (the target) and
the whole corpus (the raw text). A document's importance weight is the ratio of its
probability under the two. Keys of log-weight plus Gumbel noise are drawn, and the largest
are kept: a sample without replacement that follows the target.

An n-gram counts once for each document, so a long document has no more say than a short
one. Counts are exact: each task adds up its documents' n-grams by their 64-bit hash, and
Spark adds up the tasks. A first pass counts documents in a table of cells that n-grams share; an
n-gram is in no more documents than its cell, so those of thin cells are ruled out before they are
shuffled. N-grams whose counts under the two models differ no more than chance
explains say nothing about a document. Those that do say something are in a fair share of
either the target or the corpus, so their number depends on the length of the texts but not on
the number of documents.

Copies would still dominate rare n-grams. Documents with the same smallest n-gram hashes, which
copies and near copies have in common, are a group, and no group counts for more than a
hundred-thousandth of the corpus (or one document, in smaller ones).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import documents, falls_before, prefix_cuts, saved, to_position, \
    uniform, without_rows
from specklepair.sources.tables import load_table

#: A group of copies counts as at most the corpus divided by this; so many groups exceed it at most.
GROUP_SHARE = 100_000
#: Cells of the first count, in chunks that are added up apart from each other.
CELL_BITS, CHUNKS = 22, 64
#: N-grams that a task collects before it adds them up, and sums that it holds before it passes them on.
HELD = 2 ** 20
#: Good documents that the target model is fitted on at most, chosen by a hash of the id.
TARGET_DOCUMENTS = 20_000
#: Least likelihood-ratio statistic, log-ratio, and target documents seen or expected, for an
#: n-gram to count.
SIGNIFICANT, CLEAR, SEEN = 12.0, 0.7, 6.0
#: Log-weight against a document that may be chance: so many n-grams are compared that a few of any
#: clean text's differ between the models without meaning anything, and a long text collects several.
DOUBT = 8.0
TEMPERATURE = 0.1
RUN = 8
#: Kind of each byte of a text: 0 space, 1 letter, digit or part of a longer character, 2 sign.
KINDS = np.array([0 if c <= 32 or c == 127 else 1 if c >= 128 or chr(c).isalnum() else 2
                  for c in range(256)], np.uint8)
_DRAWN = np.random.default_rng(20240229)
#: Random numbers that hash a token: one for each pair of neighbouring bytes, and for its last byte.
PAIRS = _DRAWN.integers(0, 2 ** 64, 2 ** 16, np.uint64)
LAST = _DRAWN.integers(0, 2 ** 64, 2 ** 8, np.uint64)
REPEAT, LONG_REPEAT = np.uint64(61), np.uint64(61 * 61)


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the tokens of a text, in order: runs of letters and digits, or of signs, with A-Z
    in lower case."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64)
    kinds = KINDS[codes]
    ends = np.append(np.flatnonzero(kinds[1:] != kinds[:-1]), len(codes) - 1)
    wide = codes.astype(np.uint16)
    wide[:-1] = (wide[:-1] << np.uint16(8)) | wide[1:]
    drawn = PAIRS[wide]
    drawn[ends] = LAST[codes[ends]]
    starts = np.append(0, ends[:-1] + 1)
    sums = np.add.reduceat(drawn, starts)
    return (sums ^ (sums >> np.uint64(29)))[kinds[starts] > 0]


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's tokens, and of its pairs of neighbouring tokens.

    A token that repeats either of the two before it becomes a mark of repetition, and ``RUN``
    of these in a row are one more token, so that repetition itself counts.
    """
    codes = token_hashes(text)
    again = np.zeros(len(codes), bool)
    again[1:] |= codes[1:] == codes[:-1]
    again[2:] |= codes[2:] == codes[:-2]
    if again.any():
        codes[again] = REPEAT
        stops = np.concatenate([[-1], np.flatnonzero(~again), [len(codes)]])
        if (stops[1:] - stops[:-1]).max() > RUN:
            codes = np.append(codes, LONG_REPEAT)
    pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes * np.uint64(0xD6E8FEB86659FD93), pairs


def group_number(single: np.ndarray, pairs: np.ndarray) -> int:
    """A number that copies and near copies share: a hash of the smallest pair hashes."""
    grams = pairs if len(pairs) else single
    lowest = np.unique(np.partition(grams, 8)[:8] if len(grams) > 8 else grams)[:2]
    return int(lowest.sum().astype(np.int64))


def distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


class RatioTable:
    """Log-ratios of n-grams by hash; all others have none."""

    def __init__(self, grams: np.ndarray, ratios: np.ndarray):
        order = np.argsort(grams)
        self.grams, self.ratios = grams[order], ratios[order]
        # most n-grams of a text are ruled out by their first 20 bits
        self.starts = np.zeros(2 ** 20, bool)
        self.starts[(self.grams >> np.uint64(44)).astype(np.int64)] = True

    def log_weight(self, text: str | None) -> float:
        """Sum of the log-ratios of a text's distinct n-grams."""
        if not len(self.grams):
            return 0.0
        grams = np.concatenate(ngrams(text))
        grams = distinct(grams[self.starts[(grams >> np.uint64(44)).astype(np.int64)]])
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return float(self.ratios[at[self.grams[at] == grams]].sum())


def cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)


FIRST_PASS = "number long, good boolean, chunk int, raw binary, target binary"


def _first_pass(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The group of each document, then the task's cell counts, compressed by chunk."""
    table = np.zeros((2, 2 ** CELL_BITS), np.uint32)
    for batch in batches:
        numbers = np.zeros(len(batch), np.int64)
        for i, (text, good) in enumerate(zip(batch["text"], batch["good"])):
            single, pairs = ngrams(text)
            numbers[i] = group_number(single, pairs)
            # a cell that several n-grams of a document share counts once
            places = cells(np.concatenate([single, pairs]))
            for row in table[:1 + good]:
                row[places] += np.uint32(1)
        yield pd.DataFrame({"number": numbers, "good": batch["good"], "chunk": pd.array([None] * len(batch), "Int32"),
                            "raw": None, "target": None})
    raw, target = ([zlib.compress(c.tobytes(), 1) for c in np.split(row, CHUNKS)] for row in table)
    yield pd.DataFrame({"number": pd.array([None] * CHUNKS, "Int64"), "good": None,
                        "chunk": np.arange(CHUNKS, dtype=np.int32), "raw": raw, "target": target})


def _full_cells(least_raw: float):
    """Which cells hold enough documents of the corpus or the target for an n-gram to count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for chunk, *counts in zip(batch["chunk"], batch["raw"], batch["target"]):
                total = sums.setdefault(chunk, np.zeros((2, 2 ** CELL_BITS // CHUNKS), np.int64))
                for row, part in zip(total, counts):
                    row += np.frombuffer(zlib.decompress(part), np.uint32)
        yield pd.DataFrame({"chunk": pd.array(list(sums), "Int32"), "full": [
            np.packbits((raw >= least_raw) | (target >= int(SEEN))).tobytes() for raw, target in sums.values()]})
    return run


def _added(sums: tuple, grams: list, weights: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sums`` (n-grams, raw and target counts) with the n-grams of more documents, each of which
    counts its document's weights."""
    lengths = [len(g) for g in grams]
    every = np.concatenate([sums[0], *grams])
    grams.clear()
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    counts = [np.add.reduceat(np.append(old, np.repeat(new, lengths))[order], first)
              for old, new in zip(sums[1:], zip(*weights))]
    return every[first], *counts


def _counts(known):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares, full = known.value
        none = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        sums, found, weights, held = none, [], [], 0
        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                single, pairs = ngrams(text)
                grams = np.concatenate([single, pairs])
                grams = distinct(grams[full[cells(grams)]])
                if not len(grams):
                    continue
                share = shares.get(group_number(single, pairs), 1.0)
                found.append(grams)
                weights.append((share, share * good))
                held += len(grams)
                if held >= HELD:
                    sums, weights, held = _added(sums, found, weights), [], 0
                    if len(sums[0]) >= HELD:
                        yield from _count_rows(sums)
                        sums = none
        if found:
            sums = _added(sums, found, weights)
        yield from _count_rows(sums)
    return run


def _count_rows(sums: tuple, at_once: int = 2 ** 17) -> Iterator[pd.DataFrame]:
    for start in range(0, len(sums[0]), at_once):
        gram, raw, target = (c[start:start + at_once] for c in sums)
        yield pd.DataFrame({"gram": gram.view(np.int64), "raw": raw, "target": target})


def _scores(ratios):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = RatioTable(*ratios.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"],
                                "log_weight": [table.log_weight(t) for t in batch["text"]]})
    return run


def telling_ngrams(counts: DataFrame, all_raw: float, all_target: float) -> DataFrame:
    """N-grams whose share of the target clearly differs from their share of the corpus.

    ``counts``: gram, raw, target. ``all_raw``, ``all_target``: what corpus and target count.
    Returns gram and ratio, the log of target to raw probability.
    """
    seen, expected = F.col("target"), F.col("raw") * F.lit(all_target / all_raw)
    ratio = F.log((seen + 0.5) / (expected + 0.5))
    surprise = F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return counts.where((F.greatest(seen, expected) >= SEEN) & (F.abs(ratio) >= CLEAR)
                        & (2 * (surprise - seen + expected) >= SIGNIFICANT)).select("gram", ratio.alias("ratio"))


def group_shares(numbered: DataFrame) -> tuple[dict[int, float], float, float]:
    """What a document of each large group of copies counts (all others count one), and what all
    documents and all good ones count together.

    ``numbered``: number of the group, good.
    """
    groups = saved(numbered.groupBy("number").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("good").alias("good")))
    most = max(1.0, (groups.agg(F.sum("rows")).first()[0] or 0) / GROUP_SHARE)
    share = F.least(F.lit(1.0), most / F.col("rows"))
    sums = groups.agg(F.sum(F.col("rows") * share), F.sum(F.col("good") * share)).first()
    large = groups.where(F.col("rows") > most).select("number", share.alias("share")).toArrow()
    return dict(zip(large["number"].to_pylist(), large["share"].to_pylist())), sums[0] or 0.0, sums[1] or 0.0


def fit_ratios(docs: DataFrame, good_ids: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-ratios of the n-grams that tell the two models apart.

    Both models count over all of ``docs``. What reaches the driver is bounded: at most
    ``GROUP_SHARE`` groups, one bit for each cell, and n-grams that are in a fair share of corpus or target.
    """
    # at most TARGET_DOCUMENTS ids
    known = F.broadcast(good_ids.select("doc_id", F.lit(True).alias("good")))
    marked = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(known, "doc_id", "left")
              .select("text", F.coalesce("good", F.lit(False)).alias("good")))
    first = saved(marked.mapInPandas(_first_pass, FIRST_PASS))
    shares, raw, target = group_shares(first.where("chunk is null"))
    if not target:
        return np.zeros(0, np.uint64), np.zeros(0)
    full = np.zeros((CHUNKS, 2 ** CELL_BITS // CHUNKS), bool)
    for row in (first.where("chunk is not null").select("chunk", "raw", "target").repartition("chunk")
                .mapInPandas(_full_cells(0.999 * SEEN * raw / target), "chunk int, full binary").collect()):
        full[row["chunk"]] = np.unpackbits(np.frombuffer(row["full"], np.uint8))
    known = docs.sparkSession.sparkContext.broadcast((shares, full.reshape(-1)))
    counts = (marked.mapInPandas(_counts(known),
                                 "gram long, raw float, target float")
              .groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    found = telling_ngrams(counts, raw, target).toArrow()
    return found["gram"].to_numpy().view(np.uint64), found["ratio"].to_numpy()


def good_documents(labels: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Ids of at most ``most`` documents that every label calls good and none toxic."""
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return (known.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def resample(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, seed: int = 0) -> DataFrame:
    """Importance weight of every document, and whether the sample keeps it.

    ``docs``: doc_id, text. ``labels``: doc_id, quality, toxic. Other columns are ignored.
    Returns doc_id, text_hash, log_weight and kept. The sample has as many documents as the
    weights add up to, each raised by ``DOUBT`` and at most one. ``temperature`` scales the
    Gumbel noise. Null and empty texts have weight one; without good labels all documents do
    and are kept. Repeated rows draw the same noise. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(fit_ratios(docs, good_documents(labels)))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    scored = saved(hashed.select(F.col("doc_id").cast("long"), "text_hash", "text")
                   .mapInPandas(_scores(table), "doc_id long, text_hash long, log_weight double"))
    gumbel = -F.log(-F.log(uniform(F.lit(seed), "doc_id", "text_hash")))
    key = F.col("log_weight") + F.lit(temperature) * gumbel
    keyed = scored.withColumn("position", to_position(1 / (1 + F.exp(key / 8))))
    size = scored.agg(F.sum(F.least(F.lit(1.0), F.exp(F.col("log_weight") + DOUBT)))).first()[0] or 0.0
    targets = spark.range(1).select(F.lit(0).alias("part"), F.lit(float(round(size))).alias("target"))
    cut = prefix_cuts(keyed.select(F.lit(0).alias("part"), "position", F.lit(1).cast("long").alias("weight")),
                      targets).first()
    kept = falls_before(*[F.lit(cut[c]) for c in ("cut", "before", "at")], F.lit(float(round(size))),
                        F.col("position")) if cut else F.lit(True)
    return keyed.select("doc_id", "text_hash", "log_weight", kept.alias("kept"))


def good_quality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the sample keeps, with their log importance weights."""
    found = resample(documents(spark, folder), load_table(spark, folder, "labels"))
    return found.where("kept").select("doc_id", "log_weight")


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the sample leaves out."""
    return without_rows(docs, resample(docs, labels).where("not kept"))
