"""Tree ensembles on pair features with MLlib.

Features arrive as ``array<double>``; NaN becomes 0 only at the MLlib boundary.
MLlib grows trees from distributed split statistics, so the training table is
never collected; the only values brought to the driver are per-position scaler
statistics (as many as there are features).
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.functions.ids import threshold

SEED = 42
# Random forest settings: trees, depth limit, rows per leaf, features tried per split.
FOREST_PRESETS = {
    "baseline": dict(numTrees=200, maxDepth=15, minInstancesPerNode=5,
                     featureSubsetStrategy="3"),
    "hybrid": dict(numTrees=1000, maxDepth=30, minInstancesPerNode=1,
                   featureSubsetStrategy="5"),
}
#: Training rows above which the held-out tenth is left out of the boosted trees for good.
HELD_OUT_ABOVE = 10_000
BOOSTED_ROUNDS = 500
BOOSTED_STEP = 0.05

#: Training rows in a partition, and trees of a forest that are grown together, at most.
ROWS_PER_PARTITION = 200_000
TREES_TOGETHER = 125
#: Groups that the trees of a forest are grown in, at least: on few rows, and on more than ``FEW_ROWS``.
TREE_GROUPS = (8, 24)
FEW_ROWS = 50_000
#: Boosted trees are grown one after the other, so their rows are spread wider. A pass over this
#: many takes about as long as Spark needs to start one.
BOOSTED_ROWS_PER_PARTITION = 25_000
# Relative improvement of the held-out loss below which boosting stops.
BOOSTED_TOL = 1e-7


def sized(data: DataFrame, rows: int = ROWS_PER_PARTITION) -> DataFrame:
    """Training rows in an order that depends on the rows alone.

    MLlib draws its samples by partition and row order, so rows are dealt by their values and
    sorted, into partitions of about ``rows``. The same rows then give the same model on any
    cluster and however they arrive.
    """
    parts = max(1, -(-data.count() // rows))
    return data.repartition(parts, *data.columns).sortWithinPartitions(*data.columns)


def trees_together(trees: int, rows: int) -> int:
    """Trees of a forest of ``trees`` that are grown as one group on ``rows`` training rows.

    On few rows most of the time goes into starting passes, so groups are few. On more rows smaller
    groups are faster: they keep more cores busy, and their histograms stay in the processor's cache.
    """
    return min(TREES_TOGETHER, -(-trees // TREE_GROUPS[rows > FEW_ROWS]))


def _heap_mb(spark: SparkSession) -> int:
    conf = spark.sparkContext.getConf()
    text = conf.get("spark.executor.memory", None) if not spark.sparkContext.master.startswith(
        "local") else None
    text = text or conf.get("spark.driver.memory", "1g")
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    return int(float(text[:-1]) * units[text[-1]]) if text[-1] in units else int(text) // 2 ** 20


def node_group_mb(spark: SparkSession) -> int:
    """Split-statistics budget per task: a quarter of the heap shared by the tasks
    that run at once, between 64 and 1024 MB."""
    cores = spark.sparkContext.defaultParallelism if spark.sparkContext.master.startswith(
        "local") else int(spark.sparkContext.getConf().get("spark.executor.cores", "1"))
    return int(min(1024, max(64, _heap_mb(spark) / (4 * max(1, cores)))))


def vector_col(features: Column) -> Column:
    """MLlib vector of a feature array with NaN replaced by 0."""
    return array_to_vector(F.transform(features, lambda x: F.nanvl(x, F.lit(0.0))))


def p_same(probability: Column) -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(probability)[1]


def training_rows(features: DataFrame, splits=("train", "validation")) -> DataFrame:
    """Labeled rows of the given splits, repeated rows kept."""
    return features.where(F.col("split").isin(*splits) & F.col("label").isNotNull())


def fit_forest(train: DataFrame, preset: str = "baseline") -> RandomForestClassificationModel:
    """Random forest on ``features`` and ``label`` (seed 42).

    Every task that sees a node keeps a full histogram of it, however few of the node's rows it
    holds. So rows lie in as few partitions as their number allows, and cores are kept busy by
    growing several groups of trees at a time. Each level of a group takes two passes, however
    many trees it has. Groups and their seeds depend on the numbers of trees and rows alone.
    """
    spark = train.sparkSession
    data = sized(train.select("features", "label")).select(
        vector_col(F.col("features")).alias("fv"), F.col("label").cast("double").alias("y")).checkpoint()
    settings = FOREST_PRESETS[preset]
    together = trees_together(settings["numTrees"], data.count())
    starts = range(0, settings["numTrees"], together)

    def grown(start: int) -> RandomForestClassificationModel:
        trees = min(together, settings["numTrees"] - start)
        est = RandomForestClassifier(featuresCol="fv", labelCol="y", seed=SEED + start, maxBins=255,
                                     probabilityCol="prob_forest", rawPredictionCol="raw_forest",
                                     predictionCol="pred_forest", cacheNodeIds=True,
                                     maxMemoryInMB=node_group_mb(spark),
                                     **{**settings, "numTrees": trees})
        return est.fit(data)

    at_once = max(1, spark.sparkContext.defaultParallelism // data.rdd.getNumPartitions())
    with ThreadPool(min(at_once, len(starts))) as pool:
        return joined_forest(spark, pool.map(inheritable_thread_target(spark)(grown), starts, chunksize=1))


def joined_forest(spark: SparkSession, forests: list[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """One forest of the trees of several."""
    first = forests[0]
    if len(forests) == 1:
        return first
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    trees = [tree for forest in forests for tree in forest._call_java("trees")]
    array = gateway.new_array(jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel, len(trees))
    for k, tree in enumerate(trees):
        array[k] = tree
    java = jvm.org.apache.spark.ml.classification.RandomForestClassificationModel(
        first.uid, array, first.numFeatures, first.numClasses)
    joined = first._copyValues(RandomForestClassificationModel(java))._set(numTrees=len(trees))
    joined._transfer_params_to_java()
    return joined


def forest_probability(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Rows with ``p_forest`` added."""
    scored = model.transform(rows.withColumn("fv", vector_col(F.col("features"))))
    return scored.withColumn("p_forest", p_same(F.col("prob_forest"))).drop(
        "fv", "prob_forest", "raw_forest", "pred_forest")


@dataclass
class Scaler:
    """Training mean and population std per feature position (std 0 becomes 1)."""

    means: list[float]
    stds: list[float]

    def apply(self, features: Column) -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.means])
        stds = F.array(*[F.lit(float(s)) for s in self.stds])
        centred = F.zip_with(features, means, lambda x, m: x - m)
        return F.zip_with(centred, stds, lambda x, s: x / s)


def fit_scaler(train: DataFrame) -> Scaler:
    """Mean and population std per position over training rows, NaN ignored."""
    cells = (train.select(F.posexplode("features").alias("pos", "x"))
                  .where(~F.isnan("x")))
    stats = (cells.groupBy("pos").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
                  .orderBy("pos").collect())
    width = train.select(F.max(F.size("features"))).first()[0] or 0
    by_pos = {r["pos"]: r for r in stats}
    means, stds = [], []
    for k in range(width):
        r = by_pos.get(k)
        m = r["m"] if r is not None and r["m"] is not None else 0.0
        s = r["s"] if r is not None and r["s"] is not None else 0.0
        means.append(m)
        stds.append(s if s != 0.0 else 1.0)
    return Scaler(means, stds)


def standardize(features: DataFrame, train: DataFrame) -> tuple[DataFrame, Scaler]:
    """Z-score every row's features with statistics of ``train``."""
    scaler = fit_scaler(train)
    return features.withColumn("z", scaler.apply(F.col("features"))), scaler


def holdout_flag() -> Column:
    """Deterministic 10% hold-out by a hash of the row id."""
    return F.pmod(F.xxhash64(F.col("row_id"), F.lit(SEED)), F.lit(10)) == 0


def fit_boosted(train_z: DataFrame, rounds: int = BOOSTED_ROUNDS) -> GBTClassificationModel:
    """Gradient-boosted trees on standardized ``z`` with early stopping.

    A tenth of the rows (by row-id hash) is held out, and boosting stops at the first
    round that does not improve their loss. Up to ``HELD_OUT_ABOVE`` rows none can be spared:
    all of them are then fitted again for as many rounds. Trees are only five levels deep, so
    rows are routed through the current tree directly: a node-id cache (kept for the deep
    forest) costs more than it saves here.
    """
    data = sized(train_z.select("z", "label", "row_id"), BOOSTED_ROWS_PER_PARTITION).select(
        vector_col(F.col("z")).alias("zv"), F.col("label").cast("double").alias("y"),
        holdout_flag().alias("held_out"))
    params = dict(featuresCol="zv", labelCol="y", stepSize=BOOSTED_STEP,
                  maxDepth=5, minInstancesPerNode=20, maxBins=255, seed=SEED,
                  validationTol=BOOSTED_TOL, cacheNodeIds=False,
                  maxMemoryInMB=node_group_mb(train_z.sparkSession))

    def fitted(**more) -> GBTClassificationModel:
        est = GBTClassifier(**params, **more)
        est.setProbabilityCol("prob_boosted").setRawPredictionCol("raw_boosted") \
           .setPredictionCol("pred_boosted")
        return est.fit(data)

    model = fitted(maxIter=rounds, validationIndicatorCol="held_out")
    return model if data.count() > HELD_OUT_ABOVE else fitted(maxIter=len(model.trees))


def boosted_probability(model: GBTClassificationModel, rows_z: DataFrame) -> DataFrame:
    scored = model.transform(rows_z.withColumn("zv", vector_col(F.col("z"))))
    return scored.withColumn("p_boosted", p_same(F.col("prob_boosted"))).drop(
        "zv", "prob_boosted", "raw_boosted", "pred_boosted")


def soft_vote(p_a: Column, p_b: Column) -> tuple[Column, Column]:
    """(probability, label): unweighted mean; exactly 0.5 or NaN gives 0."""
    p = (p_a + p_b) / 2.0
    return p, threshold(p)


@dataclass
class HybridEnsemble:
    """Forest on raw features plus boosted trees on standardized ones."""

    forest: RandomForestClassificationModel
    boosted: GBTClassificationModel
    scaler: Scaler

    def probability(self, rows: DataFrame) -> DataFrame:
        """Rows with p_forest, p_boosted, probability and label."""
        z = rows.withColumn("z", self.scaler.apply(F.col("features")))
        scored = boosted_probability(self.boosted, forest_probability(self.forest, z))
        p, label = soft_vote(F.col("p_forest"), F.col("p_boosted"))
        return scored.withColumn("probability", p).withColumn("label_pred", label)

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.forest.write().overwrite().save(f"{path}/forest")
        self.boosted.write().overwrite().save(f"{path}/boosted")
        spark.createDataFrame(
            [(k, float(m), float(s)) for k, (m, s) in
             enumerate(zip(self.scaler.means, self.scaler.stds))],
            "pos int, mean double, std double").write.mode("overwrite").parquet(f"{path}/scaler")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "HybridEnsemble":
        rows = load_or_fail(lambda: spark.read.parquet(f"{path}/scaler").orderBy("pos").collect(),
                            path)
        return HybridEnsemble(
            load_forest(f"{path}/forest", spark),
            load_or_fail(lambda: GBTClassificationModel.read().session(spark).load(f"{path}/boosted"), path),
            Scaler([r["mean"] for r in rows], [r["std"] for r in rows]))


def fit_hybrid(train: DataFrame, rounds: int = BOOSTED_ROUNDS) -> HybridEnsemble:
    """Fit both members of the hybrid ensemble on labeled feature rows.

    Boosting is a long chain of short jobs that leaves most cores idle, so the forest grows
    beside it.
    """
    train_z, scaler = standardize(train, train)
    with ThreadPool(1) as pool:
        boosted = pool.apply_async(inheritable_thread_target(train.sparkSession)(fit_boosted), (train_z, rounds))
        forest = fit_forest(train, "hybrid")
        return HybridEnsemble(forest, boosted.get(), scaler)


def load_or_fail(load, path: str):
    """Run a model load; a missing model stops the job with FileNotFoundError."""
    try:
        return load()
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc


def save_forest(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_forest(path: str, spark: SparkSession | None = None) -> RandomForestClassificationModel:
    """The forest saved at ``path``, read by ``spark`` or else by the active session."""
    reader = RandomForestClassificationModel.read()
    return load_or_fail(lambda: (reader.session(spark) if spark else reader).load(path), path)


def feature_importance(model, names: list[str] | None = None) -> list[tuple[int, str, float]]:
    """(position, name, importance) of a fitted tree ensemble, largest first."""
    imp = model.featureImportances.toArray().tolist()
    names = names or [f"f{k}" for k in range(len(imp))]
    ranked = sorted(range(len(imp)), key=lambda k: (-imp[k], k))
    return [(k, names[k], float(imp[k])) for k in ranked]


def fold_of(k: int, seed: int = SEED) -> Column:
    """Fold number 0..k-1 of a row, from a hash of its row id (any partitioning)."""
    return F.pmod(F.xxhash64(F.col("row_id"), F.lit(seed)), F.lit(k)).cast("int")


def out_of_fold_probability(labeled: DataFrame, preset: str = "baseline", folds: int = 5,
                            seed: int = SEED) -> DataFrame:
    """``p_forest`` of every labeled row from a forest that did not see it.

    Rows are split into folds by a hash of row_id; each fold is scored by a
    forest fitted on the other folds. The input is checkpointed so every fit
    reads the same rows.
    """
    rows = labeled.withColumn("fold", fold_of(folds, seed)).checkpoint()
    scored = None
    for k in range(folds):
        model = fit_forest(rows.where(F.col("fold") != k), preset)
        part = forest_probability(model, rows.where(F.col("fold") == k))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def label_review_candidates(labeled: DataFrame, preset: str = "baseline", folds: int = 5,
                            min_confidence: float = 0.3) -> DataFrame:
    """Labeled rows whose label disagrees with a confident out-of-fold forest.

    confidence = |p - 0.5| * 2; a row is a candidate when the forest's side of
    0.5 differs from the label and confidence is at least ``min_confidence``.
    Repeated rows stay separate (they are separate manifest lines).
    """
    p = F.col("p_forest")
    scored = out_of_fold_probability(labeled, preset, folds)
    conf = F.abs(p - F.lit(0.5)) * 2.0
    return (scored.where(~F.isnan(p) & (threshold(p) != F.col("label")) & (conf >= min_confidence))
                  .select("row_id", "split", "label", p.alias("probability"),
                          conf.alias("confidence")))
