"""Labels inferred from partners: how two images were labeled against the same third images.

For each pair the third images are looked up from the side with fewer labeled partners. An
image that stands in a large share of all pairs is therefore looked up from the other side,
and its many partners are never listed for each of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specklepair.functions.ids import unordered
from specklepair.operators.graph import labeled_rows
from specklepair.operators.pairs import with_resolved_ids


def known_pairs(manifest: DataFrame) -> DataFrame:
    """Unordered pairs (a, b) of different images that all their labels, 0 or 1, agree on."""
    low, high = unordered(F.col("a"), F.col("b"))
    return (labeled_rows(manifest).where(F.col("label").isin(0, 1) & (F.col("a") != F.col("b")))
            .groupBy(low.alias("a"), high.alias("b"))
            .agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other"))


def infer_labels(manifest: DataFrame) -> DataFrame:
    """Per test row: known_label, same_votes, different_votes and label.

    Each third image that both have a known label with votes once: for 'same' if both labels
    are 1, for 'different' if one is. A known label of the pair itself comes first; equal
    counts give no label.
    """
    known = known_pairs(manifest).checkpoint()
    partners = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "label")).checkpoint()
    degrees = partners.groupBy("a").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    low, high = unordered(F.col("image_id_1"), F.col("image_id_2"))
    rows = with_resolved_ids(manifest.where(F.col("split") == "test")).select("row_id", low.alias("a"), high.alias("b"))
    asked = (rows.select("a", "b").distinct()
             .join(degrees.select("a", F.col("n").alias("n_a")), "a")
             .join(degrees.select(F.col("a").alias("b"), F.col("n").alias("n_b")), "b"))
    fewer = F.col("n_a") <= F.col("n_b")
    sides = asked.select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("near"),
                         F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("far"))
    thirds = sides.join(partners.select(F.col("a").alias("near"), F.col("b").alias("third"),
                                        F.col("label").alias("label_near")), "near")
    votes = (thirds.join(partners.select(F.col("a").alias("far"), F.col("b").alias("third"),
                                         F.col("label").alias("label_far")), ["far", "third"])
             .groupBy("a", "b").agg(F.count_if(F.col("label_near") + F.col("label_far") == 2).alias("same_votes"),
                                    F.count_if(F.col("label_near") + F.col("label_far") == 1).alias("different_votes")))
    found = (rows.join(known.withColumnRenamed("label", "known_label"), ["a", "b"], "left")
             .join(votes, ["a", "b"], "left").fillna(0, ["same_votes", "different_votes"]))
    larger = F.when(F.col("same_votes") > F.col("different_votes"), 1).when(
        F.col("same_votes") < F.col("different_votes"), 0)
    return found.select("row_id", "known_label", "same_votes", "different_votes",
                        F.coalesce("known_label", larger).alias("label"))


INFER_LABELS_SQL = """
WITH m AS (
  SELECT row_id, split, label, regexp_replace(id_noise_1, '\\.npy$', '') AS x,
         regexp_replace(id_noise_2, '\\.npy$', '') AS y
  FROM pair_manifest),
k AS (
  SELECT least(x, y) AS a, greatest(x, y) AS b, min(label) AS label FROM m
  WHERE split IN ('train', 'validation') AND label IN (0, 1) AND x <> y
  GROUP BY 1, 2 HAVING min(label) = max(label)),
p AS (SELECT a, b, label FROM k UNION ALL SELECT b, a, label FROM k),
v AS (
  SELECT t.row_id, count(*) FILTER (WHERE p1.label + p2.label = 2) AS same_votes,
         count(*) FILTER (WHERE p1.label + p2.label = 1) AS different_votes
  FROM m t JOIN p p1 ON p1.a = t.x JOIN p p2 ON p2.a = t.y AND p2.b = p1.b
  WHERE t.split = 'test' GROUP BY t.row_id)
SELECT t.row_id, k.label AS known_label, coalesce(v.same_votes, 0) AS same_votes,
       coalesce(v.different_votes, 0) AS different_votes,
       coalesce(k.label, CASE WHEN v.same_votes > v.different_votes THEN 1
                              WHEN v.same_votes < v.different_votes THEN 0 END) AS label
FROM m t LEFT JOIN k ON k.a = least(t.x, t.y) AND k.b = greatest(t.x, t.y) LEFT JOIN v ON v.row_id = t.row_id
WHERE t.split = 'test'
"""
