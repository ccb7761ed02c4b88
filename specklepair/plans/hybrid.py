"""Hybrid matcher and the model jobs around it.

Plan: newest file per image id -> full
descriptor per image (one narrow Arrow map, checkpointed) -> pixel measures per
distinct comparable image pair -> 30 features per manifest row (checkpointed:
the forest, the scaler and the boosted trees each read it) -> forest and boosted
trees -> soft vote -> submission in manifest order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.functions.ids import format_pair_id
from specklepair.operators import models
from specklepair.operators.descriptors import full_descriptor
from specklepair.operators.pairs import full_pair_features
from specklepair.plans.common import current_image_files, manifest, output_path
from specklepair.sources.images import decode_files
from specklepair.sources.sinks import write_submission

FEATURE_NAMES = (
    [f"abs_diff_{n}" for n in ("mean", "std", "skewness", "kurtosis")]
    + [f"abs_diff_density_{k}" for k in range(16)]
    + ["abs_diff_spec_mean", "abs_diff_spec_std", "abs_diff_contrast", "abs_diff_energy",
       "abs_diff_homogeneity", "abs_diff_correlation",
       "cosine_distance", "ssim", "pixel_mae", "pixel_rmse"])


def hybrid_features(man: DataFrame, files: DataFrame) -> DataFrame:
    """30 features per manifest row, checkpointed for the model passes.

    ``files`` holds the current file of each image.
    """
    return full_pair_features(man, files, full_descriptor(decode_files(files))).checkpoint()


def features_for(spark: SparkSession, folder: str) -> DataFrame:
    return hybrid_features(manifest(spark, folder), current_image_files(spark, folder))


def fit_ensemble(features: DataFrame, splits=("train", "validation"),
                 rounds: int = models.BOOSTED_ROUNDS) -> models.HybridEnsemble:
    return models.fit_hybrid(models.training_rows(features, splits), rounds)


def hybrid_match(man: DataFrame, files: DataFrame, output: str | None = None,
                 model_path: str | None = None):
    """Submission rows (row_id, id_pair, label) of every test row, and the ensemble."""
    feats = hybrid_features(man, files)
    ensemble = fit_ensemble(feats)
    if model_path is not None:
        ensemble.save(model_path)
    scored = ensemble.probability(feats.where(F.col("split") == "test"))
    ids = man.where(F.col("split") == "test").select(
        "row_id", format_pair_id(F.col("id_noise_1"), F.col("id_noise_2")).alias("id_pair"))
    preds = ids.join(scored.select("row_id", F.col("label_pred").alias("label")), "row_id")
    if output is not None:
        write_submission(preds, output)
    return preds.orderBy("row_id"), ensemble


def run_hybrid_matcher(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Hybrid matcher over a data folder; the submission is written as CSV."""
    preds, _ = hybrid_match(manifest(spark, folder), current_image_files(spark, folder),
                            output or output_path(spark, "hybrid_submission"),
                            output_path(spark, "hybrid_model"))
    return preds


def predict_test_pairs(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Labels of every test row from a saved ensemble.

    ``model_path`` names one that the hybrid matcher saved; without it, one is fitted on train
    and validation rows, as the matcher does, and saved first.
    """
    feats = features_for(spark, folder)
    if model_path is None:
        model_path = output_path(spark, "hybrid_model")
        fit_ensemble(feats).save(model_path)
    ensemble = models.HybridEnsemble.load(spark, model_path)
    return (ensemble.probability(feats.where(F.col("split") == "test"))
            .select("row_id", F.col("label_pred").alias("label")))


def score_saved(spark: SparkSession, man: DataFrame, files: DataFrame, model_path: str, output: str) -> DataFrame:
    """Probabilities and labels of the test rows by an ensemble that an earlier job saved.

    Nothing is fitted and no label is read. A missing or incomplete ensemble stops the job
    before anything is written.
    """
    ensemble = models.HybridEnsemble.load(spark, model_path)
    test = man.where(F.col("split") == "test").withColumn("label", F.lit(None).cast("int"))
    scored = ensemble.probability(hybrid_features(test, files)).select(
        "row_id", F.col("p_forest").alias("probability_forest"), F.col("p_boosted").alias("probability_boosted"),
        "probability", F.col("label_pred").alias("label"))
    ids = test.select("row_id", format_pair_id(F.col("id_noise_1"), F.col("id_noise_2")).alias("id_pair"))
    preds = ids.join(scored, "row_id").checkpoint()
    write_submission(preds, output)
    return preds.orderBy("row_id")


def score_with_saved_ensemble(spark: SparkSession, folder: str, model_path: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Submission by a saved ensemble; without ``model_path`` one is fitted and saved first, and
    scoring goes on in a new session that knows only its path."""
    if model_path is None:
        model_path = output_path(spark, "hybrid_model")
        fit_ensemble(features_for(spark, folder)).save(model_path)
    fresh = spark.newSession()
    return score_saved(fresh, manifest(fresh, folder), current_image_files(fresh, folder), model_path,
                       output or output_path(spark, "saved_ensemble_submission"))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of every row with statistics of labeled train and validation rows."""
    feats = features_for(spark, folder)
    z, _ = models.standardize(feats, models.training_rows(feats))
    return z.select("row_id", "z")


def feature_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows, labeled rows and feature width per split."""
    feats = features_for(spark, folder)
    return feats.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count("label").alias("labeled"),
        F.max(F.size("features")).cast("int").alias("width"))


def boosted_on_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees fitted on train rows, probabilities on labeled validation rows."""
    feats = features_for(spark, folder)
    train = models.training_rows(feats, ("train",))
    z, scaler = models.standardize(feats, train)
    model = models.fit_boosted(models.training_rows(z, ("train",)))
    model.write().overwrite().save(output_path(spark, "boosted_model"))
    val = models.training_rows(z, ("validation",))
    rounds = len(model.trees)
    return (models.boosted_probability(model, val)
            .select("row_id", "label", F.col("p_boosted").alias("probability"),
                    F.lit(rounds).cast("int").alias("rounds")))


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 hybrid features ranked by the fitted forest's impurity importance."""
    feats = features_for(spark, folder)
    forest = models.fit_forest(models.training_rows(feats), "hybrid")
    ranked = models.feature_importance(forest, FEATURE_NAMES)
    return spark.createDataFrame(
        [(r + 1, k, name, imp) for r, (k, name, imp) in enumerate(ranked)],
        "rank int, position int, feature string, importance double")
