"""Operations on stored model scores: newest score per row, labels, view averages
and quality metrics on labeled validation rows.

Metrics aggregate per run with partial aggregation; batch metrics number rows
with a distributed sort rather than a window over a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specklepair.functions.ids import resolve_id, threshold, unordered
from specklepair.functions.ordering import positions, sums_before

VIEWS = ("prob_original", "prob_hflip", "prob_vflip")
CUTOFFS = [round(0.05 * k, 2) for k in range(1, 20)]
LOG_FLOOR = -100.0
BATCH = 32


def latest_scores(scores: DataFrame) -> DataFrame:
    """Newest row per (run_id, row_id) by scored_at, with how often it was scored.

    ``max_by`` aggregates partially on the map side, so a key scored many times
    never gathers all its rows in one task.
    """
    newest = F.max_by(F.struct("scored_at", *VIEWS), F.col("scored_at"))
    return (scores.groupBy("run_id", "row_id")
            .agg(newest.alias("s"), F.count(F.lit(1)).cast("int").alias("times_scored"))
            .select("run_id", "row_id", "s.scored_at", *[f"s.{v}" for v in VIEWS],
                    "times_scored"))


LATEST_SCORES_SQL = """
SELECT run_id, row_id, arg_max_null(scored_at, scored_at) AS scored_at,
       arg_max_null(prob_original, scored_at) AS prob_original,
       arg_max_null(prob_hflip, scored_at) AS prob_hflip,
       arg_max_null(prob_vflip, scored_at) AS prob_vflip,
       count(*)::INT AS times_scored
FROM model_scores GROUP BY run_id, row_id
"""


def latest_run(scores: DataFrame, run_id: str) -> DataFrame:
    return latest_scores(scores.where(F.col("run_id") == run_id))


def view_mean(cols=VIEWS) -> Column:
    """Mean of the non-null view probabilities; NaN when any is NaN, null when none."""
    present = [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols]
    total = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols)
    n = sum(present)
    return F.when(n > 0, total / n)


def threshold_labels(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    return scores.select("run_id", "row_id", "scored_at",
                         threshold(F.col("prob_original"), cutoff).alias("label"))


THRESHOLD_LABELS_SQL = """
SELECT run_id, row_id, scored_at,
       CASE WHEN NOT ((prob_original)::VARCHAR ILIKE '%nan%') AND prob_original > 0.5 THEN 1 ELSE 0 END AS label
FROM model_scores
"""


def average_views(scores: DataFrame, run_id: str = "siamese_128") -> DataFrame:
    """Mean of the three view probabilities per row, and its label."""
    p = view_mean()
    return (latest_run(scores, run_id)
            .select("row_id", p.alias("probability"), threshold(p).alias("label")))


_NEWEST_SIAMESE = """
newest AS (
  SELECT row_id, arg_max_null(prob_original, scored_at) AS o, arg_max_null(prob_hflip, scored_at) AS h,
         arg_max_null(prob_vflip, scored_at) AS v
  FROM model_scores WHERE run_id = 'siamese_128' GROUP BY row_id),
avg AS (
  SELECT row_id,
         (coalesce(o, 0) + coalesce(h, 0) + coalesce(v, 0))
           / nullif((o IS NOT NULL)::INT + (h IS NOT NULL)::INT + (v IS NOT NULL)::INT, 0)
           AS probability
  FROM newest)"""

AVERAGE_VIEWS_SQL = f"""
WITH {_NEWEST_SIAMESE}
SELECT row_id, probability,
       CASE WHEN NOT ((probability)::VARCHAR ILIKE '%nan%') AND probability > 0.5 THEN 1 ELSE 0 END AS label
FROM avg
"""


def soft_vote_scores(scores: DataFrame, forest: str = "forest_v3",
                     boosted: str = "boosted_v3") -> DataFrame:
    """Mean of the newest forest and boosted probabilities of rows scored by both."""
    f = latest_run(scores, forest).select("row_id", F.col("prob_original").alias("p_forest"))
    b = latest_run(scores, boosted).select("row_id", F.col("prob_original").alias("p_boosted"))
    p = (F.col("p_forest") + F.col("p_boosted")) / 2.0
    return f.join(b, "row_id").select("row_id", "p_forest", "p_boosted", p.alias("probability"),
                                      threshold(p).alias("label"))


SOFT_VOTE_SQL = """
WITH f AS (SELECT row_id, arg_max_null(prob_original, scored_at) AS p_forest
           FROM model_scores WHERE run_id = 'forest_v3' GROUP BY row_id),
b AS (SELECT row_id, arg_max_null(prob_original, scored_at) AS p_boosted
      FROM model_scores WHERE run_id = 'boosted_v3' GROUP BY row_id)
SELECT row_id, p_forest, p_boosted, (p_forest + p_boosted) / 2 AS probability,
       CASE WHEN NOT (((p_forest + p_boosted) / 2)::VARCHAR ILIKE '%nan%') AND (p_forest + p_boosted) / 2 > 0.5
            THEN 1 ELSE 0 END AS label
FROM f JOIN b USING (row_id)
"""


def attach_predictions(manifest: DataFrame, scores: DataFrame,
                       run_id: str = "siamese_128") -> DataFrame:
    """Each test row with its newest view-averaged probability (null if unscored)."""
    s = latest_run(scores, run_id).select("row_id", view_mean().alias("probability"))
    test = manifest.where(F.col("split") == "test").select("row_id", "id_noise_1", "id_noise_2")
    return test.join(s, "row_id", "left")


ATTACH_PREDICTIONS_SQL = f"""
WITH {_NEWEST_SIAMESE}
SELECT m.row_id, m.id_noise_1, m.id_noise_2, a.probability
FROM pair_manifest m LEFT JOIN avg a USING (row_id) WHERE m.split = 'test'
"""


def validation_scores(scores: DataFrame, manifest: DataFrame, drop_nan: bool) -> DataFrame:
    """Newest prob_original per run on labeled validation rows."""
    s = latest_scores(scores).select("run_id", "row_id", "prob_original")
    if drop_nan:
        s = s.where(~F.isnan("prob_original"))
    v = manifest.where((F.col("split") == "validation") & F.col("label").isNotNull()) \
                .select("row_id", "label")
    return s.join(v, "row_id")


def _batched(rows: DataFrame) -> DataFrame:
    """Add ``batch``: consecutive groups of 32 in row_id order within each run."""
    placed = positions(rows, ["run_id", "row_id"], "_pos", start=0)
    first = placed.groupBy("run_id").agg(F.min("_pos").alias("_first"))
    return (placed.join(F.broadcast(first), "run_id")
                  .withColumn("batch", F.floor((F.col("_pos") - F.col("_first")) / BATCH))
                  .drop("_pos", "_first"))


def _batch_metric(rows: DataFrame, value: str, name: str, batch_name: str) -> DataFrame:
    b = _batched(rows)
    per_batch = b.groupBy("run_id", "batch").agg(F.avg(value).alias("_m"))
    overall = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias(name))
    batches = per_batch.groupBy("run_id").agg(F.avg("_m").alias(batch_name))
    return overall.join(batches, "run_id").select("run_id", "n", name, batch_name)


def accuracy(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    """Share of correct labels per run, by row and as a mean of batch means."""
    rows = validation_scores(scores, manifest, drop_nan=False).withColumn(
        "correct", (threshold(F.col("prob_original")) == F.col("label")).cast("double"))
    return _batch_metric(rows, "correct", "accuracy", "batch_accuracy")


def _ln_floor(x: Column) -> Column:
    """max(ln x, -100), with ln 0 taken as -infinity."""
    return F.greatest(F.coalesce(F.ln(x), F.lit(LOG_FLOOR)), F.lit(LOG_FLOOR))


def bce(p: Column, y: Column) -> Column:
    """Binary cross-entropy of one row, each log floored at -100."""
    return -(y * _ln_floor(p) + (F.lit(1.0) - y) * _ln_floor(F.lit(1.0) - p))


def log_loss(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    """Cross-entropy per run, overall and as a mean of batch means (NaN rows excluded)."""
    rows = validation_scores(scores, manifest, drop_nan=True).withColumn(
        "loss_row", bce(F.col("prob_original"), F.col("label").cast("double")))
    return _batch_metric(rows, "loss_row", "loss", "batch_loss")


_VALIDATION_ROWS = """
newest AS (
  SELECT run_id, row_id, arg_max_null(prob_original, scored_at) AS p
  FROM model_scores GROUP BY run_id, row_id),
v AS (
  SELECT n.run_id, n.row_id, n.p, m.label
  FROM newest n JOIN pair_manifest m USING (row_id)
  WHERE m.split = 'validation' AND m.label IS NOT NULL)"""

ACCURACY_SQL = f"""
WITH {_VALIDATION_ROWS},
c AS (
  SELECT run_id, row_id,
         ((CASE WHEN NOT ((p)::VARCHAR ILIKE '%nan%') AND p > 0.5 THEN 1 ELSE 0 END) = label)::DOUBLE AS ok,
         (row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1) // 32 AS batch
  FROM v),
b AS (SELECT run_id, avg(ok) AS m FROM c GROUP BY run_id, batch)
SELECT run_id, (SELECT count(*) FROM c WHERE c.run_id = r.run_id) AS n,
       (SELECT avg(ok) FROM c WHERE c.run_id = r.run_id) AS accuracy,
       avg(m) AS batch_accuracy
FROM b r GROUP BY run_id
"""

LOG_LOSS_SQL = f"""
WITH {_VALIDATION_ROWS},
c AS (
  SELECT run_id, row_id,
         -(label * greatest(CASE WHEN p > 0 THEN ln(p) ELSE -100 END, -100)
           + (1 - label) * greatest(CASE WHEN p < 1 THEN ln(1 - p) ELSE -100 END, -100)) AS l,
         (row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1) // 32 AS batch
  FROM v WHERE NOT ((p)::VARCHAR ILIKE '%nan%')),
b AS (SELECT run_id, avg(l) AS m FROM c GROUP BY run_id, batch)
SELECT run_id, (SELECT count(*) FROM c WHERE c.run_id = r.run_id) AS n,
       (SELECT avg(l) FROM c WHERE c.run_id = r.run_id) AS loss,
       avg(m) AS batch_loss
FROM b r GROUP BY run_id
"""


def score_auc(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    """Area under the ROC curve per run, ties counting one half.

    Rank form: scores are grouped to distinct values with positive and negative
    counts, and a distributed prefix sum gives the negatives below each value.
    """
    rows = validation_scores(scores, manifest, drop_nan=True)
    per_value = rows.groupBy("run_id", "prob_original").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    ranked = sums_before(per_value, "run_id", "prob_original", ["neg"])
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)
    agg = ranked.groupBy("run_id").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("positives"),
        F.sum("neg").alias("_negatives"), F.sum(wins).alias("_wins"))
    return (agg.where((F.col("positives") > 0) & (F.col("_negatives") > 0))
               .select("run_id", F.col("n").cast("long"), F.col("positives").cast("long"),
                       (F.col("_wins") / (F.col("positives") * F.col("_negatives")))
                       .alias("auc")))


SCORE_AUC_SQL = f"""
WITH {_VALIDATION_ROWS},
c AS (SELECT * FROM v WHERE NOT ((p)::VARCHAR ILIKE '%nan%')),
pairs AS (
  SELECT a.run_id,
         sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins,
         count(*) AS np
  FROM c a JOIN c b ON a.run_id = b.run_id AND a.label = 1 AND b.label = 0
  GROUP BY a.run_id)
SELECT run_id, (SELECT count(*) FROM c WHERE c.run_id = pairs.run_id) AS n,
       (SELECT count(*) FROM c WHERE c.run_id = pairs.run_id AND label = 1) AS positives,
       wins / np AS auc
FROM pairs
"""


def threshold_sweep(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    """Confusion counts, accuracy, precision and recall per run at 19 cutoffs."""
    rows = validation_scores(scores, manifest, drop_nan=True)
    grid = rows.select("run_id", "label", "prob_original",
                       F.explode(F.array(*[F.lit(c) for c in CUTOFFS])).alias("cutoff"))
    pred = F.col("prob_original") > F.col("cutoff")
    y = F.col("label") == 1
    agg = grid.groupBy("run_id", "cutoff").agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(
        "run_id", "cutoff", "tp", "fp", "tn", "fn",
        ((tp + tn) / (tp + fp + tn + fn)).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"))


THRESHOLD_SWEEP_SQL = f"""
WITH {_VALIDATION_ROWS},
c AS (SELECT * FROM v WHERE NOT ((p)::VARCHAR ILIKE '%nan%')),
g AS (SELECT round(k * 0.05, 2)::DOUBLE AS cutoff FROM range(1, 20) t(k)),
x AS (SELECT c.run_id, g.cutoff, c.p > g.cutoff AS pred, c.label = 1 AS y FROM c, g)
SELECT run_id, cutoff,
       count(*) FILTER (WHERE pred AND y) AS tp, count(*) FILTER (WHERE pred AND NOT y) AS fp,
       count(*) FILTER (WHERE NOT pred AND NOT y) AS tn,
       count(*) FILTER (WHERE NOT pred AND y) AS fn,
       (count(*) FILTER (WHERE pred AND y) + count(*) FILTER (WHERE NOT pred AND NOT y))
         / count(*) AS accuracy,
       count(*) FILTER (WHERE pred AND y)
         / nullif(count(*) FILTER (WHERE pred), 0) AS precision,
       count(*) FILTER (WHERE pred AND y) / nullif(count(*) FILTER (WHERE y), 0) AS recall
FROM x GROUP BY run_id, cutoff
"""


def tta_view_disagreement(scores: DataFrame, run_id: str = "siamese_128") -> DataFrame:
    """Rows whose three views fall on different sides of 0.5."""
    s = latest_run(scores, run_id)
    ok = F.lit(True)
    for v in VIEWS:
        ok = ok & F.col(v).isNotNull() & ~F.isnan(v)
    above = [(F.col(v) > 0.5).cast("int") for v in VIEWS]
    positives = above[0] + above[1] + above[2]
    mean = sum(F.col(v) for v in VIEWS) / 3.0
    return (s.where(ok)
             .select("row_id", positives.alias("positives"),
                     (F.greatest(*VIEWS) - F.least(*VIEWS)).alias("spread"),
                     (mean > 0.5).cast("int").alias("averaged_label"))
             .where((F.col("positives") > 0) & (F.col("positives") < 3)))


TTA_VIEW_DISAGREEMENT_SQL = """
WITH newest AS (
  SELECT row_id, arg_max_null(prob_original, scored_at) AS o, arg_max_null(prob_hflip, scored_at) AS h,
         arg_max_null(prob_vflip, scored_at) AS v
  FROM model_scores WHERE run_id = 'siamese_128' GROUP BY row_id),
c AS (
  SELECT row_id, o, h, v, (o > 0.5)::INT + (h > 0.5)::INT + (v > 0.5)::INT AS positives
  FROM newest
  WHERE o IS NOT NULL AND h IS NOT NULL AND v IS NOT NULL
    AND NOT ((o)::VARCHAR ILIKE '%nan%') AND NOT ((h)::VARCHAR ILIKE '%nan%') AND NOT ((v)::VARCHAR ILIKE '%nan%'))
SELECT row_id, positives::INT AS positives, greatest(o, h, v) - least(o, h, v) AS spread,
       ((o + h + v) / 3 > 0.5)::INT AS averaged_label
FROM c WHERE positives BETWEEN 1 AND 2
"""


def labels_from_latest(manifest: DataFrame, scores: DataFrame, run_id: str,
                       use_views: bool) -> DataFrame:
    """Test rows with a label from the newest score of ``run_id`` (0 when unscored)."""
    s = latest_run(scores, run_id)
    p = view_mean() if use_views else F.col("prob_original")
    s = s.select("row_id", p.alias("_p"))
    test = manifest.where(F.col("split") == "test")
    return test.join(s, "row_id", "left").withColumn("label", threshold(F.col("_p"))).drop("_p")


CALIBRATION_BINS = 10


def score_calibration(scores: DataFrame, manifest: DataFrame,
                      bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability table per run on labeled validation rows.

    Probabilities fall into equal-width bins over [0, 1] (1 goes to the top bin);
    each bin reports its rows, mean probability and observed share of 'same'. A
    well calibrated run has the two close in every bin. One partially aggregated
    group-by per (run, bin): the work is a single shuffle of a few rows per task.
    """
    rows = validation_scores(scores, manifest, drop_nan=True)
    b = F.least(F.greatest(F.floor(F.col("prob_original") * bins), F.lit(0)),
                F.lit(bins - 1)).cast("int")
    return (rows.withColumn("bin", b)
                .groupBy("run_id", "bin")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.avg("prob_original").alias("mean_probability"),
                     F.avg(F.col("label").cast("double")).alias("observed_rate"))
                .select("run_id", "bin", (F.col("bin") / bins).alias("bin_low"),
                        ((F.col("bin") + 1) / bins).alias("bin_high"), "n",
                        "mean_probability", "observed_rate"))


SCORE_CALIBRATION_SQL = f"""
WITH {_VALIDATION_ROWS},
c AS (SELECT run_id, p, label, least(greatest(floor(p * 10), 0), 9)::INT AS bin
      FROM v WHERE NOT ((p)::VARCHAR ILIKE '%nan%'))
SELECT run_id, bin, bin / 10 AS bin_low, (bin + 1) / 10 AS bin_high, count(*) AS n,
       avg(p) AS mean_probability, avg(label::DOUBLE) AS observed_rate
FROM c GROUP BY run_id, bin
"""


def _average_ranks(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the 1-based rank of ``value`` within its ``pair``, ties sharing
    their average rank. Ranks come from counts per distinct value and a
    distributed prefix sum, so no pair is sorted in one task."""
    per_value = rows.groupBy("pair", value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = sums_before(per_value, "pair", value, ["_c"]).select(
        "pair", value, (F.col("_c_before") + (F.col("_c") + 1) / 2.0).alias(name))
    return rows.join(ranked, ["pair", value])


def _pearson(x: str, y: str) -> Column:
    n, sx, sy = F.count(F.lit(1)), F.sum(x), F.sum(y)
    cov = n * F.sum(F.col(x) * F.col(y)) - sx * sy
    var_x = n * F.sum(F.col(x) * F.col(x)) - sx * sx
    var_y = n * F.sum(F.col(y) * F.col(y)) - sy * sy
    return F.try_divide(cov, F.sqrt(var_x * var_y))


def run_score_correlation(scores: DataFrame) -> DataFrame:
    """Per pair of scoring runs: rows both scored (newest, non-NaN probability),
    Pearson correlation of their probabilities and Spearman correlation of their
    ranks (ties averaged). Runs that rank rows alike gain little from averaging.

    Rows are paired by an equi-join on row_id, so a row yields one pair per two
    runs that scored it; no run is gathered into one task.
    """
    s = latest_scores(scores).where(~F.isnan("prob_original")).select(
        "run_id", "row_id", F.col("prob_original").alias("p"))
    a = s.select(F.col("run_id").alias("run_a"), "row_id", F.col("p").alias("p_a"))
    b = s.select(F.col("run_id").alias("run_b"), "row_id", F.col("p").alias("p_b"))
    both = (a.join(b, "row_id").where(F.col("run_a") < F.col("run_b"))
             .withColumn("pair", F.concat_ws("\u0001", "run_a", "run_b")))
    ranked = _average_ranks(_average_ranks(both, "p_a", "r_a"), "p_b", "r_b")
    return ranked.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n"), _pearson("p_a", "p_b").alias("pearson"),
        _pearson("r_a", "r_b").alias("spearman"))


RUN_SCORE_CORRELATION_SQL = """
WITH s AS (
  SELECT run_id, row_id, p FROM (
    SELECT run_id, row_id, arg_max_null(prob_original, scored_at) AS p
    FROM model_scores GROUP BY run_id, row_id)
  WHERE NOT (p::VARCHAR ILIKE '%nan%')),
b AS (
  SELECT x.run_id AS run_a, y.run_id AS run_b, x.p AS p_a, y.p AS p_b
  FROM s x JOIN s y ON x.row_id = y.row_id AND x.run_id < y.run_id),
r AS (
  SELECT run_a, run_b, p_a, p_b,
         rank() OVER (PARTITION BY run_a, run_b ORDER BY p_a)
           + (count(*) OVER (PARTITION BY run_a, run_b, p_a) - 1) / 2.0 AS r_a,
         rank() OVER (PARTITION BY run_a, run_b ORDER BY p_b)
           + (count(*) OVER (PARTITION BY run_a, run_b, p_b) - 1) / 2.0 AS r_b
  FROM b)
SELECT run_a, run_b, count(*) AS n, corr(p_a, p_b) AS pearson, corr(r_a, r_b) AS spearman
FROM r GROUP BY run_a, run_b
"""


def _pair_keys(manifest: DataFrame) -> DataFrame:
    lo, hi = unordered(resolve_id(F.col("id_noise_1")), resolve_id(F.col("id_noise_2")))
    return manifest.select("row_id", "split", lo.alias("image_a"), hi.alias("image_b"))


def image_pair_reuse(manifest: DataFrame, scores: DataFrame) -> DataFrame:
    """Per split and scoring run: manifest rows whose unordered image pair that run
    has already scored on some row, and their share of the split.

    A refresh then scores only the rest. Scored pairs are reduced to one row per
    (run, pair) before they meet the manifest, so a pair repeated in many rows is
    joined once per run; the per-split totals are a separate partial aggregate.
    Splits and runs with no covered row do not appear.
    """
    keys = _pair_keys(manifest)
    scored = (scores.select("run_id", "row_id").distinct()
              .join(keys.select("row_id", "image_a", "image_b"), "row_id")
              .select("run_id", "image_a", "image_b").distinct())
    covered = (keys.join(scored, ["image_a", "image_b"])
               .groupBy("split", "run_id").agg(F.count(F.lit(1)).alias("covered")))
    totals = keys.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return (covered.join(totals, "split")
            .select("split", "run_id", "rows", "covered",
                    (F.col("covered") / F.col("rows")).alias("share")))


IMAGE_PAIR_REUSE_SQL = """
WITH k AS (
  SELECT row_id, split,
         least(regexp_replace(id_noise_1, '\\.npy$', ''), regexp_replace(id_noise_2, '\\.npy$', '')) AS a,
         greatest(regexp_replace(id_noise_1, '\\.npy$', ''), regexp_replace(id_noise_2, '\\.npy$', '')) AS b
  FROM pair_manifest),
scored AS (
  SELECT DISTINCT s.run_id, k.a, k.b
  FROM (SELECT DISTINCT run_id, row_id FROM model_scores) s JOIN k USING (row_id)),
c AS (
  SELECT k.split, scored.run_id, count(*) AS covered
  FROM k JOIN scored ON k.a = scored.a AND k.b = scored.b GROUP BY k.split, scored.run_id),
t AS (SELECT split, count(*) AS rows FROM k GROUP BY split)
SELECT c.split, c.run_id, t.rows, c.covered, c.covered / t.rows AS share
FROM c JOIN t USING (split)
"""
