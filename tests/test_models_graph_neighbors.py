import numpy as np
import pytest
from pyspark.sql import functions as F

from specklepair.operators import graph as G
from specklepair.plans import common


def test_components_on_made_up_edges(spark):
    m = spark.createDataFrame(
        [(1, "train", "a", "b", 1), (2, "train", "b", "c.npy", 1), (3, "validation", "d", "c", 1),
         (4, "train", "e", "f", 0), (5, "train", "x", "y", None), (6, "train", "a", "d", 0),
         (7, "test", "z", "a", None), (8, "train", "g", "g", 1)],
        "row_id long, split string, id_noise_1 string, id_noise_2 string, label int")
    groups = {r["image_id"]: (r["group_id"], r["group_size"]) for r in G.match_groups(m).collect()}
    assert groups["d"] == ("a", 4) and groups["c"] == ("a", 4)
    assert groups["e"] == ("e", 1) and groups["g"] == ("g", 1)
    assert "x" not in groups and "z" not in groups
    conflicts = G.label_transitivity_conflicts(m, G.match_groups(m)).collect()
    assert [(r["row_id"], r["group_id"]) for r in conflicts] == [(6, "a")]


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_label_review_flags_flipped_labels(spark):
    from specklepair.operators import models as Mo
    rng = np.random.default_rng(11)
    rows = []
    for i in range(200):
        y = i % 2
        feats = [float(x) for x in rng.normal(3.0 * y, 0.5, 14)]
        rows.append((i + 1, "train", feats, y))
    flipped = {17, 88, 151}
    rows = [(r, s, f, 1 - y if r in flipped else y) for r, s, f, y in rows]
    df = spark.createDataFrame(rows, "row_id long, split string, features array<double>, label int")
    got = {r["row_id"] for r in Mo.label_review_candidates(df, min_confidence=0.3).collect()}
    assert got == flipped
