"""Kinds of noise: images grouped by their standardized hybrid descriptors, without labels.

MLlib's k-means gives the first group means. Images are then moved to the nearest mean, and
the means taken again from their members, until no image moves. Only the means, one row for
each group, ever reach the driver. They are kept with the standardizing statistics, so that
later images can be placed among the same kinds.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.operators.models import Scaler, fit_scaler, load_or_fail
from specklepair.operators.neighbors import distance

KINDS = 16
SEED = 42
#: K-means ends in a local optimum, so it starts from several seeds and the best one holds.
STARTS = 5


def _nearest(z: Column, means: list[list[float]]) -> Column:
    """struct(distance, kind) of the mean nearest to ``z``; the lower number wins a tie."""
    return F.array_min(F.array(*[
        F.struct(distance(z, F.array(*[F.lit(float(v)) for v in mean])).alias("distance"), F.lit(k).alias("kind"))
        for k, mean in enumerate(means)]))


def _group_means(placed: DataFrame) -> dict[int, list[float]]:
    """Mean of each group's members: at most one row for each kind and position."""
    cells = placed.select("kind", F.posexplode("z").alias("pos", "x")).groupBy("kind", "pos").agg(F.avg("x").alias("m"))
    rows = cells.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("m")).collect()
    return {r["kind"]: [c["m"] for c in r["m"]] for r in rows}


def _place(points: DataFrame, means: list[list[float]]) -> DataFrame:
    return (points.withColumn("n", _nearest(F.col("z"), means))
            .select("image_id", "z", "n.kind", "n.distance").checkpoint())


def group_points(points: DataFrame, kinds: int = KINDS, seed: int = SEED) -> tuple[DataFrame, list[list[float]]]:
    """(image_id, kind, distance to the mean of the kind) of every point, and the means.

    ``points``: image_id, z (array of finite numbers). No group is empty; there are fewer than
    ``kinds`` only where there are fewer distinct points. Equal points share a group.
    """
    distinct = points.select("z").distinct().limit(kinds).collect()
    if len(distinct) < kinds:
        means = sorted(r["z"] for r in distinct)
    else:
        vectors = points.select(array_to_vector("z").alias("features")).checkpoint()
        fits = [KMeans(k=kinds, seed=seed + i, maxIter=50).fit(vectors) for i in range(STARTS)]
        best = min(fits, key=lambda m: m.summary.trainingCost)
        means = [c.tolist() for c in best.clusterCenters()]
    if not means:
        return points.select("image_id", F.lit(0).alias("kind"), F.lit(0.0).alias("distance")), means
    placed = _place(points, means)
    while True:
        found = _group_means(placed)
        if len(found) == min(kinds, len(distinct)):
            moved = [found[k] for k in sorted(found)]
        else:
            # an empty group starts again from the point farthest from its mean
            far = placed.orderBy(F.desc("distance"), "z").first()["z"]
            moved = [found[k] for k in sorted(found)] + [far]
        after = _place(points, moved)
        changed = len(moved) != len(means) or not after.join(
            placed.select("image_id", F.col("kind").alias("old")), "image_id").where("kind != old").isEmpty()
        placed, means = after, moved
        if not changed:
            return placed.select("image_id", "kind", "distance"), means


def noise_catalogue(descriptors: DataFrame, path: str, kinds: int = KINDS) -> DataFrame:
    """Kind of every image; the group means and the statistics are kept at ``path``.

    ``descriptors``: image_id, descriptor (NaN counts as 0).
    """
    whole = descriptors.select("image_id", F.transform("descriptor", lambda x: F.nanvl(x, F.lit(0.0))).alias("features"))
    whole = whole.checkpoint()
    scaler = fit_scaler(whole)
    placed, means = group_points(whole.select("image_id", scaler.apply(F.col("features")).alias("z")), kinds)
    spark = descriptors.sparkSession
    spark.createDataFrame([(k, [float(v) for v in m]) for k, m in enumerate(means)],
                          "kind int, mean array<double>").write.parquet(f"{path}/means")
    spark.createDataFrame([(scaler.means, scaler.stds)], "means array<double>, stds array<double>").write.parquet(
        f"{path}/scaler")
    return placed


def place_images(spark: SparkSession, descriptors: DataFrame, path: str) -> DataFrame:
    """Kind of images that came later, by the catalogue kept at ``path``."""
    means = load_or_fail(lambda: spark.read.parquet(f"{path}/means").orderBy("kind").collect(), path)
    scaler = Scaler(*spark.read.parquet(f"{path}/scaler").first())
    features = F.transform("descriptor", lambda x: F.nanvl(x, F.lit(0.0)))
    return (descriptors.select("image_id", scaler.apply(features).alias("z"))
            .withColumn("n", _nearest(F.col("z"), [r["mean"] for r in means])).select("image_id", "n.kind", "n.distance"))
