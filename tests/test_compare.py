import numpy as np

from helpers import image_rows
from specklepair.operators import compare as C
from specklepair.operators.descriptors import pixel_moments


def preds(spark, rows):
    return spark.createDataFrame(rows, "run_id string, line_no long, id_pair string, label int")


def test_identical_disjoint_and_repeated_keys(spark):
    same = preds(spark, [("A", 1, "(1,2)", 1), ("B", 1, "(1,2)", 1)])
    s = C.disagreement_summary(same, "A", "B").first()
    assert (s["matched"], s["conflicts"], s["identical"]) == (1, 0, True)
    disjoint = preds(spark, [("A", 1, "(1,2)", 1), ("B", 1, "(2,1)", 1)])
    s = C.disagreement_summary(disjoint, "A", "B").first()
    assert s["matched"] == 0 and s["percent"] is None
    twice = preds(spark, [("A", 1, "(1,2)", 1), ("A", 2, "(1,2)", 0),
                          ("B", 1, "(1,2)", 1), ("B", 2, "(1,2)", None)])
    assert C.join_predictions(twice, "A", "B").count() == 4
    s = C.disagreement_summary(twice, "A", "B").first()
    assert (s["matched"], s["conflicts"], s["percent"]) == (4, 3, 75.0)
    m = {(r["run_a"], r["run_b"]): r for r in C.run_agreement_matrix(twice).collect()}
    assert m[("A", "B")]["agreement"] == 0.25


def test_conflict_sample_skips_unreadable(spark):
    rows_a = [("A", k, f"(x{k:02d},y{k:02d}.npy)", 1) for k in range(1, 26)]
    rows_b = [("B", k, f"(x{k:02d},y{k:02d}.npy)", 0) for k in range(1, 26)]
    bad = {"x04", "y09", "x17"}
    rng = np.random.default_rng(0)
    ids = [f"{s}{k:02d}" for k in range(1, 26) for s in "xy"]
    imgs = image_rows(spark, {i: ("empty file" if i in bad else rng.uniform(0, 255, (8, 8)))
                              for i in ids})
    out = C.inspect_conflicts(preds(spark, rows_a + rows_b), pixel_moments, imgs, "A", "B").collect()
    assert len(out) == 20
    assert [r["line_no_A"] for r in out] == [k for k in range(1, 24) if k not in (4, 9, 17)]
    assert all(r["std_1"] > 0 and r["mean_2"] > 0 for r in out)


def test_majority_vote_and_submission_check(spark):
    p = preds(spark, [("A", 1, "(1,2)", 1), ("B", 1, "('1', \"2\")", 0), ("C", 1, "(1,2)", 1),
                      ("C", 2, "(1,2)", 0), ("A", 2, "(3,4)", 1), ("B", 2, "(3,4)", 0),
                      ("A", 3, "(5,6,7)", 1), ("B", 3, "(9,9)", 2)])
    v = {(r["id_1"], r["id_2"]): r for r in C.majority_vote(p).collect()}
    assert (v[("1", "2")]["votes"], v[("1", "2")]["positives"], v[("1", "2")]["label"]) == (3, 2, 1)
    assert v[("3", "4")]["label"] == 0 and ("9", "9") not in v
    man = spark.createDataFrame([(1, "test", "1", "2", None), (2, "test", "3", "4", None),
                                 (3, "test", "3", "4", None), (4, "train", "5", "6", 1)],
                                "row_id long, split string, id_noise_1 string, id_noise_2 string, label int")
    report, quarantine = C.submission_check(p, man)
    r = {x["run_id"]: x for x in report.collect()}
    assert (r["A"]["malformed"], r["A"]["extra"], r["A"]["missing"]) == (1, 1, 0)
    assert (r["B"]["bad_label"], r["B"]["missing"], r["B"]["extra"]) == (1, 1, 2)
    assert (r["C"]["repeated"], r["C"]["missing"], r["C"]["valid"]) == (1, 2, False)
    assert quarantine.count() == 1
