import math

import pytest
from pyspark.sql import functions as F

from specklepair.functions.ids import format_pair_id, threshold
from specklepair.operators import compare as C
from specklepair.operators import scores as S


def test_threshold_is_strict_and_nan_safe(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (float("nan"),), (None,), (1.0,)], "p double")
    assert [r[0] for r in df.select(threshold(F.col("p"))).collect()] == [0, 1, 0, 0, 1]


def test_pair_ids_format_and_parse(spark):
    ids = spark.createDataFrame([("007", "a.npy"), ("c d", "x")], "a string, b string")
    assert [r[0] for r in ids.select(format_pair_id(F.col("a"), F.col("b"))).collect()] == \
        ["(007,a.npy)", "(c d,x)"]
    preds = spark.createDataFrame(
        [("r", 1, "(1,2)", 1), ("r", 2, "('a', \"b\")", 0), ("r", 3, "(a,b,c)", 1),
         ("r", 4, "( a , b )", None)], "run_id string, line_no long, id_pair string, label int")
    p = {r["line_no"]: r for r in C.parse_pair_id(preds).collect()}
    assert (p[1]["id_1"], p[1]["id_2"], p[1]["ok"]) == ("1", "2", True)
    assert (p[2]["id_1"], p[2]["id_2"]) == ("a", "b")
    assert p[3]["ok"] is False and p[3]["id_1"] is None
    assert (p[4]["id_1"], p[4]["id_2"]) == ("a", "b")
    with pytest.raises(Exception):
        C.parse_pair_id_strict(preds).collect()


def scores_and_manifest(spark, probs, labels):
    rows = [("run", i + 1, "2026-03-02 00:00:00", p) for i, p in enumerate(probs)]
    scores = (spark.createDataFrame(rows, "run_id string, row_id long, t string, prob_original double")
              .select("run_id", "row_id", F.col("t").cast("timestamp").alias("scored_at"),
                      "prob_original", F.lit(None).cast("double").alias("prob_hflip"),
                      F.lit(None).cast("double").alias("prob_vflip")))
    man = spark.createDataFrame([(i + 1, "validation", "a", "b", y) for i, y in enumerate(labels)],
                                "row_id long, split string, id_noise_1 string, id_noise_2 string, label int")
    return scores, man


def test_accuracy_by_row_and_by_batch(spark):
    probs = [0.9, 0.9] + [0.9] * 30 + [0.1]
    labels = [1, 1] + [1] * 30 + [1]
    scores, man = scores_and_manifest(spark, probs, labels)
    r = S.accuracy(scores, man).first()
    assert r["n"] == 33 and r["accuracy"] == pytest.approx(32 / 33)
    assert r["batch_accuracy"] == pytest.approx((1.0 + 0.0) / 2)


def test_log_loss_floor_and_newest_score(spark):
    scores, man = scores_and_manifest(spark, [0.0, 1.0, float("nan")], [1, 1, 0])
    r = S.log_loss(scores, man).first()
    assert r["n"] == 2 and r["loss"] == pytest.approx(50.0) and r["batch_loss"] == pytest.approx(50.0)
    later = spark.createDataFrame([("run", 1, "2026-03-03 00:00:00", 0.8)],
                                  "run_id string, row_id long, t string, prob_original double") \
        .select("run_id", "row_id", F.col("t").cast("timestamp").alias("scored_at"),
                "prob_original", F.lit(None).cast("double").alias("prob_hflip"),
                F.lit(None).cast("double").alias("prob_vflip"))
    latest = {r["row_id"]: r for r in S.latest_scores(scores.unionByName(later)).collect()}
    assert latest[1]["prob_original"] == 0.8 and latest[1]["times_scored"] == 2


def test_auc_counts_ties_as_half(spark):
    scores, man = scores_and_manifest(spark, [0.9, 0.5, 0.5, 0.1], [1, 1, 0, 0])
    r = S.score_auc(scores, man).first()
    assert r["auc"] == pytest.approx((1 + 1 + 0.5 + 1) / 4)


def test_view_mean_nan_and_missing(spark):
    df = spark.createDataFrame([(0.2, 0.4, None), (0.2, float("nan"), 0.9), (None, None, None)],
                               "prob_original double, prob_hflip double, prob_vflip double")
    got = [r[0] for r in df.select(S.view_mean()).collect()]
    assert got[0] == pytest.approx(0.3) and math.isnan(got[1]) and got[2] is None
