"""Groups of images that 'same' labels connect, and labels that contradict them.

Connected components by minimum-label propagation with pointer jumping: every
round each image takes the smallest label among itself and its neighbours, then
the label of that label. Labels only decrease and always name an image of the
same component, so the fixpoint is the component's smallest image id. Each round
is a join and a partially aggregated group-by; the label table is checkpointed
every round, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specklepair.functions.ids import resolve_id

LABELED_SPLITS = ("train", "validation")


def labeled_rows(manifest: DataFrame) -> DataFrame:
    """Train and validation rows with a label, ids resolved."""
    return (manifest.where(F.col("split").isin(*LABELED_SPLITS) & F.col("label").isNotNull())
            .select("row_id", "label", resolve_id(F.col("id_noise_1")).alias("a"),
                    resolve_id(F.col("id_noise_2")).alias("b")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node id of its component.

    ``nodes``: column node; ``edges``: columns src, dst (either direction).
    """
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = nodes.select("node", F.col("node").alias("comp")).distinct().checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), "comp"))
        step = (labels.unionByName(offered).groupBy("node").agg(F.min("comp").alias("comp")))
        jumped = (step.join(step.select(F.col("node").alias("comp"),
                                        F.col("comp").alias("comp2")), "comp", "left")
                  .select("node", F.least("comp", F.coalesce("comp2", "comp")).alias("comp"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("comp", "old"), "node")
                   .where(F.col("comp") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def match_groups(manifest: DataFrame) -> DataFrame:
    """Per image in any labeled row: group_id (smallest id of its 'same' component)
    and group_size."""
    rows = labeled_rows(manifest)
    nodes = rows.select(F.explode(F.array("a", "b")).alias("node"))
    edges = rows.where(F.col("label") == 1).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("comp").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "comp").select(F.col("node").alias("image_id"),
                                            F.col("comp").alias("group_id"), "group_size")


MATCH_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT label, regexp_replace(id_noise_1, '\\.npy$', '') AS a,
         regexp_replace(id_noise_2, '\\.npy$', '') AS b
  FROM pair_manifest WHERE split IN ('train', 'validation') AND label IS NOT NULL),
nodes AS (SELECT a AS node FROM m UNION SELECT b FROM m),
e AS (SELECT a AS s, b AS d FROM m WHERE label = 1 UNION SELECT b, a FROM m WHERE label = 1),
r(node, comp) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.d, r.comp FROM r JOIN e ON r.node = e.s),
g AS (SELECT node, min(comp) AS group_id FROM r GROUP BY node)
SELECT node AS image_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""


def label_transitivity_conflicts(manifest: DataFrame, groups: DataFrame) -> DataFrame:
    """Label-0 rows whose two different images share a 'same' group."""
    g = groups.select("image_id", "group_id")
    rows = labeled_rows(manifest).where((F.col("label") == 0) & (F.col("a") != F.col("b")))
    out = (rows.join(g.select(F.col("image_id").alias("a"), F.col("group_id").alias("g1")), "a")
               .join(g.select(F.col("image_id").alias("b"), F.col("group_id").alias("g2")), "b"))
    return out.where(F.col("g1") == F.col("g2")).select(
        "row_id", F.col("a").alias("image_a"), F.col("b").alias("image_b"),
        F.col("g1").alias("group_id"))


LABEL_TRANSITIVITY_CONFLICTS_SQL = MATCH_GROUPS_SQL.replace(
    "SELECT node AS image_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g",
    """SELECT x.row_id, x.a AS image_a, x.b AS image_b, g1.group_id
FROM (SELECT row_id, label, regexp_replace(id_noise_1, '\\.npy$', '') AS a,
             regexp_replace(id_noise_2, '\\.npy$', '') AS b
      FROM pair_manifest WHERE split IN ('train', 'validation') AND label = 0) x
JOIN g g1 ON g1.node = x.a JOIN g g2 ON g2.node = x.b
WHERE x.a <> x.b AND g1.group_id = g2.group_id""")
