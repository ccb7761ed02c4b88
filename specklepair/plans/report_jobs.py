"""Table-level jobs over manifests, stored scores and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.operators import blending as B
from specklepair.operators import compare as C
from specklepair.operators import graph as G
from specklepair.operators import manifest as M
from specklepair.operators import scores as S
from specklepair.operators.descriptors import pixel_moments
from specklepair.operators.pairs import image_info
from specklepair.operators.partners import infer_labels
from specklepair.plans.common import current_image_files, images, manifest, output_path
from specklepair.sources.images import image_headers
from specklepair.sources.manifest import READ_PAIRS_SQL, READ_PREDICTIONS_SQL, read_predictions
from specklepair.sources.sinks import write_labeled_pairs, write_submission
from specklepair.sources.tables import load_table

RUN_A = "forest_baseline"
RUN_B = "hybrid_vote"
RUN_SIAMESE = "siamese_tta_128"


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "model_scores")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_predictions(load_table(spark, folder, "prediction_sets"))


def _image_status(spark: SparkSession, folder: str) -> DataFrame:
    return image_info(image_headers(current_image_files(spark, folder))).select("image_id", "readable")


# Manifest jobs

def manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest keyed by row_id, ids as raw text, train then validation then test."""
    return manifest(spark, folder)


def merged_splits(spark: SparkSession, folder: str) -> DataFrame:
    return M.merge_splits(manifest(spark, folder))


def labels_for_training(spark: SparkSession, folder: str) -> DataFrame:
    return M.select_labels(manifest(spark, folder), default=0)


def pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    return M.format_pair_ids(manifest(spark, folder))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    rows = M.merge_splits(manifest(spark, folder)).where(F.col("label").isNotNull())
    return M.assign_batches(rows, size=32, seed=7, epochs=(0, 1, 2))


def image_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return M.image_pair_degree(manifest(spark, folder))


def distinct_images_per_split(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_distinct_images(manifest(spark, folder))


def leakage(spark: SparkSession, folder: str) -> DataFrame:
    return M.split_leakage(manifest(spark, folder))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    return M.conflicting_pair_labels(manifest(spark, folder))


def profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.manifest_profile(manifest(spark, folder), _image_status(spark, folder))


def validate_manifest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check every row; valid rows and quarantined rows (with reasons) are written."""
    m = manifest(spark, folder)
    checked = M.manifest_validation(m, _image_status(spark, folder)).checkpoint()
    out = output or output_path(spark, "manifest_validation")
    rows = m.join(checked, "row_id")
    rows.where("valid").drop("reasons", "valid").write.mode("overwrite").parquet(f"{out}/valid")
    rows.where("NOT valid").drop("valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def same_groups(spark: SparkSession, folder: str) -> DataFrame:
    return G.match_groups(manifest(spark, folder))


def transitivity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    m = manifest(spark, folder)
    return G.label_transitivity_conflicts(m, G.match_groups(m))


# Score jobs

def threshold_score_labels(spark: SparkSession, folder: str) -> DataFrame:
    return S.threshold_labels(scores(spark, folder), 0.5)


def averaged_views(spark: SparkSession, folder: str) -> DataFrame:
    return S.average_views(scores(spark, folder))


def blended_submission(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Submission with the best mix of forest and boosted scores; the loss of every weight is
    written beside it."""
    path = output or output_path(spark, "blended")
    rows = B.both_scores(manifest(spark, folder), scores(spark, folder)).checkpoint()
    losses = B.weight_losses(rows).checkpoint()
    losses.write.parquet(f"{path}/weight_losses")
    blended = B.blend(rows, B.best_weight(losses))
    write_submission(blended, f"{path}/submission")
    return blended


def labels_from_partners(spark: SparkSession, folder: str) -> DataFrame:
    return infer_labels(manifest(spark, folder))


def soft_voted(spark: SparkSession, folder: str) -> DataFrame:
    return S.soft_vote_scores(scores(spark, folder))


def predictions_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    return S.attach_predictions(manifest(spark, folder), scores(spark, folder))


def run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return S.accuracy(scores(spark, folder), manifest(spark, folder))


def run_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    return S.log_loss(scores(spark, folder), manifest(spark, folder))


def run_auc(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_auc(scores(spark, folder), manifest(spark, folder))


def run_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return S.threshold_sweep(scores(spark, folder), manifest(spark, folder))


def run_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return S.score_calibration(scores(spark, folder), manifest(spark, folder))


def run_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return S.run_score_correlation(scores(spark, folder))


def pair_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return S.image_pair_reuse(manifest(spark, folder), scores(spark, folder))


def view_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return S.tta_view_disagreement(scores(spark, folder))


def submission_from_scores(spark: SparkSession, folder: str,
                           output: str | None = None) -> DataFrame:
    """Submission of the newest siamese view-averaged scores, written as CSV."""
    from specklepair.functions.ids import format_pair_id
    rows = S.labels_from_latest(manifest(spark, folder), scores(spark, folder),
                                "siamese_128", use_views=True)
    preds = rows.select("row_id", format_pair_id(F.col("id_noise_1"), F.col("id_noise_2"))
                        .alias("id_pair"), "label").checkpoint()
    write_submission(preds, output or output_path(spark, "submission"))
    return preds.orderBy("row_id")


def labeled_pairs_from_scores(spark: SparkSession, folder: str,
                              output: str | None = None) -> DataFrame:
    """Test rows with the newest forest label, written with every manifest column."""
    rows = S.labels_from_latest(manifest(spark, folder), scores(spark, folder),
                                "forest_v3", use_views=False)
    preds = rows.select("row_id", "split", "id_noise_1", "id_noise_2", "label").checkpoint()
    write_labeled_pairs(preds, output or output_path(spark, "labeled_pairs"))
    return preds.orderBy("row_id")


WRITE_SUBMISSION_SQL = """
WITH n AS (
  SELECT row_id, arg_max_null(prob_original, scored_at) AS o,
         arg_max_null(prob_hflip, scored_at) AS h, arg_max_null(prob_vflip, scored_at) AS v
  FROM model_scores WHERE run_id = 'siamese_128' GROUP BY row_id),
p AS (
  SELECT row_id, (coalesce(o, 0) + coalesce(h, 0) + coalesce(v, 0))
         / nullif((o IS NOT NULL)::INT + (h IS NOT NULL)::INT + (v IS NOT NULL)::INT, 0) AS p
  FROM n)
SELECT m.row_id, '(' || m.id_noise_1 || ',' || m.id_noise_2 || ')' AS id_pair,
       CASE WHEN NOT ((p.p)::VARCHAR ILIKE '%nan%') AND p.p > 0.5 THEN 1 ELSE 0 END AS label
FROM pair_manifest m LEFT JOIN p USING (row_id) WHERE m.split = 'test' ORDER BY m.row_id
"""

PREVIEW_SQL = WRITE_SUBMISSION_SQL.rstrip() + " LIMIT 5\n"

WRITE_LABELED_PAIRS_SQL = """
WITH n AS (
  SELECT row_id, arg_max_null(prob_original, scored_at) AS o
  FROM model_scores WHERE run_id = 'forest_v3' GROUP BY row_id)
SELECT m.row_id, m.split, m.id_noise_1, m.id_noise_2,
       CASE WHEN NOT ((n.o)::VARCHAR ILIKE '%nan%') AND n.o > 0.5 THEN 1 ELSE 0 END AS label
FROM pair_manifest m LEFT JOIN n USING (row_id) WHERE m.split = 'test' ORDER BY m.row_id
"""


def submission_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five submission rows in manifest order (a distributed top-n)."""
    return submission_from_scores(spark, folder).orderBy("row_id").limit(5)


# Submission comparison jobs

def parsed_pair_ids(spark: SparkSession, folder: str) -> DataFrame:
    return C.parse_pair_id(predictions(spark, folder))


def submission_rows(spark: SparkSession, folder: str) -> DataFrame:
    return predictions(spark, folder)


def joined_runs(spark: SparkSession, folder: str) -> DataFrame:
    return C.join_predictions(predictions(spark, folder), RUN_A, RUN_B)


def conflicting_runs(spark: SparkSession, folder: str) -> DataFrame:
    return C.filter_conflicts(C.join_predictions(predictions(spark, folder), RUN_A, RUN_B))


def run_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return C.disagreement_summary(predictions(spark, folder), RUN_A, RUN_B)


def agreement_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return C.run_agreement_matrix(predictions(spark, folder))


def voted_labels(spark: SparkSession, folder: str) -> DataFrame:
    return C.majority_vote(predictions(spark, folder))


def checked_submissions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    report, quarantine = C.submission_check(predictions(spark, folder), manifest(spark, folder))
    quarantine.write.mode("overwrite").parquet(output or output_path(spark, "submission_quarantine"))
    return report


def conflict_sample(spark: SparkSession, folder: str) -> DataFrame:
    preds = predictions(spark, folder)
    return C.inspect_conflicts(preds, pixel_moments, images(spark, folder), RUN_A, RUN_SIAMESE)


def compare_submissions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Summary and conflict sample of two submissions; a missing run stops the job."""
    raw = load_table(spark, folder, "prediction_sets")
    a = read_predictions(raw, RUN_A)
    b = read_predictions(raw, RUN_SIAMESE)
    preds = a.unionByName(b)
    summary = C.disagreement_summary(preds, RUN_A, RUN_SIAMESE)
    sample = C.inspect_conflicts(preds, pixel_moments, images(spark, folder), RUN_A, RUN_SIAMESE)
    return summary, sample


def compare_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Disagreement summary; the conflict sample is written beside it as Parquet."""
    summary, sample = compare_submissions(spark, folder)
    sample.write.mode("overwrite").parquet(output or output_path(spark, "conflict_sample"))
    return summary
