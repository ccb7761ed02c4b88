"""Labels from partners, blending of two runs and the noise catalogue, on small made-up inputs."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from specklepair.operators import blending, catalogue
from specklepair.operators.partners import infer_labels

MANIFEST = "row_id long, split string, id_noise_1 string, id_noise_2 string, label int"


def plain_votes(rows):
    known = {}
    for _, split, x, y, label in rows:
        pair = frozenset(i.removesuffix(".npy") for i in (x, y))
        if split != "test" and label in (0, 1) and len(pair) == 2:
            known.setdefault(pair, set()).add(label)
    known = {p: min(labels) for p, labels in known.items() if len(labels) == 1}
    images = set(itertools.chain(*known))
    out = []
    for row_id, split, x, y, _ in rows:
        if split == "test":
            a, b = x.removesuffix(".npy"), y.removesuffix(".npy")
            sums = [known[frozenset((a, c))] + known[frozenset((b, c))] for c in images
                    if frozenset((a, c)) in known and frozenset((b, c)) in known]
            same, different, own = sums.count(2), sums.count(1), known.get(frozenset((a, b)))
            voted = None if same == different else int(same > different)
            out.append((row_id, own, same, different, voted if own is None else own))
    return out


def test_labels_from_partners_equal_a_plain_count(spark):
    draw = random.Random(2)
    images = [f"i{k}" for k in range(12)] + ["i1.npy", "i2 "]
    rows = [(n, draw.choice(["train", "validation", "test"]), "hot" if draw.random() < 0.2 else draw.choice(images),
             draw.choice(images), draw.choice([0, 1, 1, None])) for n in range(260)]
    got = infer_labels(spark.createDataFrame(rows, MANIFEST)).orderBy("row_id").collect()
    assert [tuple(r) for r in got] == plain_votes(rows)
    swapped = [(n, s, y, x, label) for n, s, x, y, label in rows]
    assert got == infer_labels(spark.createDataFrame(swapped, MANIFEST)).orderBy("row_id").collect()


def blended(spark, manifest, forest, boosted):
    scores = [("forest_v3", r, p) for r, p in forest.items()] + [("boosted_v3", r, p) for r, p in boosted.items()]
    table = spark.createDataFrame(scores, "run_id string, row_id long, prob_original double").selectExpr(
        "*", "timestamp'2026-03-02' scored_at", "0d prob_hflip", "0d prob_vflip")
    rows = blending.both_scores(spark.createDataFrame(manifest, MANIFEST), table)
    losses = blending.weight_losses(rows)
    return losses.collect(), {r["row_id"]: r for r in blending.blend(rows, blending.best_weight(losses)).collect()}


def test_blend_takes_the_weight_of_least_loss(spark):
    manifest = [(1, "validation", "a", "b", 1), (2, "validation", "a", "c", 0), (3, "validation", "b", "c", None),
                (4, "test", "a", "b", None), (5, "test", "a", "d", None), (6, "test", "d", "e", None),
                (7, "test", "e", "f", None)]
    forest = {1: 0.9, 2: 0.6, 4: 0.8, 5: float("nan"), 6: 1.5, 7: 0.5, 99: 0.1}
    boosted = {1: 0.6, 2: 0.1, 4: 0.3, 5: 0.7, 7: 0.5}
    losses, got = blended(spark, manifest, forest, boosted)
    plain = {k / 20: -(math.log(0.9 * k / 20 + 0.6 * (1 - k / 20)) + math.log(1 - 0.6 * k / 20 - 0.1 * (1 - k / 20))) / 2
             for k in range(21)}
    assert {r["weight"]: pytest.approx(r["loss"]) for r in losses} == plain
    best = min(plain, key=plain.get)
    assert got[4]["weight"] == best and got[4]["probability"] == pytest.approx(0.8 * best + 0.3 * (1 - best))
    assert got[5]["probability"] == 0.7 and got[5]["label"] == 1 and got[4]["id_pair"] == "(a,b)"
    assert got[6]["probability"] is None and got[6]["label"] == got[7]["label"] == 0
    # test rows have no say
    assert blended(spark, manifest, forest | {4: 0.0, 7: 1.0}, boosted)[0] == losses


def test_blend_without_a_difference_or_rows_takes_half(spark):
    manifest = [(1, "validation", "a", "b", 1), (2, "test", "a", "b", None)]
    assert blended(spark, manifest, {1: 0.3, 2: 0.4}, {1: 0.3, 2: 0.8})[1][2]["weight"] == 0.5
    assert blended(spark, manifest, {2: 0.4}, {2: 0.8})[1][2]["weight"] == 0.5


def check_catalogue(points, placed, groups):
    """Every point has a group, none is empty, and the mean of its own is the nearest one."""
    assert len(placed) == len(points) and {r["kind"] for r in placed.values()} == set(range(groups))
    means = {k: np.mean([points[i] for i, r in placed.items() if r["kind"] == k], axis=0) for k in range(groups)}
    for i, r in placed.items():
        apart = {k: np.linalg.norm(points[i] - m) for k, m in means.items()}
        assert r["distance"] == pytest.approx(apart[r["kind"]], abs=1e-9)
        assert min(apart.values()) >= apart[r["kind"]] * 0.99 - 1e-9


def test_catalogue_settles_and_places_later_images_alike(spark, tmp_path):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 6)) * 10
    rows = [(f"i{k}", (centres[k % 5] + draw.normal(size=6)).tolist()) for k in range(200)]
    rows += [(f"copy{k}", rows[0][1]) for k in range(20)] + [("nan", [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "image_id string, descriptor array<double>")
    path = str(tmp_path / "catalogue")
    placed = {r["image_id"]: r for r in catalogue.noise_catalogue(table, path, kinds=7).collect()}
    values = np.nan_to_num(np.array([v for _, v in rows]))
    z = (values - values.mean(axis=0)) / values.std(axis=0)
    check_catalogue(dict(zip([i for i, _ in rows], z)), placed, 7)
    assert len({placed[i]["kind"] for i in placed if i.startswith("copy")} | {placed["i0"]["kind"]}) == 1
    again = catalogue.place_images(spark, table.where(F.col("image_id") < "i2"), path).collect()
    assert again and all(r["kind"] == placed[r["image_id"]]["kind"] for r in again)


def test_catalogue_of_few_distinct_points(spark):
    rows = [(f"i{k}", [float(k % 3), 1.0]) for k in range(30)]
    placed, means = catalogue.group_points(spark.createDataFrame(rows, "image_id string, z array<double>"))
    check_catalogue({i: np.array(v) for i, v in rows}, {r["image_id"]: r for r in placed.collect()}, 3)
    assert len(means) == 3
    empty = spark.createDataFrame([], "image_id string, z array<double>")
    assert catalogue.group_points(empty)[0].count() == 0
