"""Manifests and images read from raw files, with names that a plain listing would lose."""

import io

import numpy as np
import pytest

from specklepair.operators import models
from specklepair.plans import hybrid

IDS = ["0012345", " edge ", "50%20", "a,b", 'say "x"', "_hidden", ".dot", "plain"]


@pytest.fixture
def folder(tmp_path):
    draw = np.random.default_rng(1)
    (tmp_path / "images").mkdir()
    for k, image_id in enumerate(IDS[:-1]):
        np.save(tmp_path / "images" / f"{image_id}.npy", draw.normal(60 + 80 * (k % 2), 5 + k % 2, (16, 16)))
    quoted = ['"' + i.replace('"', '""') + '"' for i in IDS]
    pairs = [(a, b) for a in range(len(IDS)) for b in range(len(IDS)) if a != b]
    # the columns stand in another order here
    (tmp_path / "train.csv").write_text("label,id_noise_2,id_noise_1\n" + "".join(
        f"{int(a % 2 == b % 2)},{quoted[b]},{quoted[a]}\n" for a, b in pairs for _ in range(2)))
    (tmp_path / "test.csv").write_text("id_noise_1,id_noise_2\n" + "".join(
        f"{quoted[a]},{quoted[b]}\n" for a, b in pairs + pairs[:1]))
    return tmp_path, pairs


def test_saved_ensemble_scores_alike_and_a_missing_one_stops_the_job(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setitem(models.FOREST_PRESETS, "hybrid", {**models.FOREST_PRESETS["hybrid"], "numTrees": 10})
    smallest = f"{data_root}/sf0.001"
    feats = hybrid.features_for(spark, smallest)
    ensemble = hybrid.fit_ensemble(feats, rounds=3)
    ensemble.save(str(tmp_path / "model"))
    want = {r["row_id"]: (r["p_forest"], r["p_boosted"], r["label_pred"])
            for r in ensemble.probability(feats.where("split = 'test'")).collect()}
    got = hybrid.score_with_saved_ensemble(spark, smallest, str(tmp_path / "model"), str(tmp_path / "out")).collect()
    assert {r["row_id"]: (r["probability_forest"], r["probability_boosted"], r["label"]) for r in got} == want
    with pytest.raises(FileNotFoundError):
        hybrid.score_with_saved_ensemble(spark, smallest, str(tmp_path / "none"), str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()
