import numpy as np

from specklepair.operators import models


def test_trees_grown_in_groups_make_one_forest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "TREES_TOGETHER", 4)
    monkeypatch.setitem(models.FOREST_PRESETS, "baseline",
                        dict(numTrees=10, maxDepth=4, minInstancesPerNode=1, featureSubsetStrategy="2"))
    x = np.random.default_rng(0).random((300, 3))
    rows = spark.createDataFrame([([float(v) for v in r], int(r[0] > 0.5)) for r in x],
                                 "features array<double>, label int").repartition(7).checkpoint()
    assert models.sized(rows).rdd.getNumPartitions() == 1
    forest = models.fit_forest(rows)
    assert forest.getNumTrees == 10 and len({t.toDebugString for t in forest.trees}) > 4
    assert sum(forest.featureImportances.toArray()) > 0.999
    models.save_forest(forest, f"{tmp_path}/forest")
    scored = [[tuple(r) for r in models.forest_probability(f, rows).select("label", "p_forest").collect()]
              for f in (forest, models.load_forest(f"{tmp_path}/forest"))]
    assert scored[0] == scored[1]
    assert np.mean([(p > 0.5) == label for label, p in scored[0]]) > 0.9


def test_trees_are_grown_in_groups_of_equal_size(spark, monkeypatch):
    monkeypatch.setitem(models.FOREST_PRESETS, "baseline",
                        dict(numTrees=80, maxDepth=2, minInstancesPerNode=1, featureSubsetStrategy="2"))
    groups = []
    joined = models.joined_forest
    monkeypatch.setattr(models, "joined_forest", lambda s, forests: groups.extend(forests) or joined(s, forests))
    rows = spark.createDataFrame([([float(i % 7), float(i % 5)], i % 2) for i in range(100)],
                                 "features array<double>, label int")
    assert models.fit_forest(rows).getNumTrees == 80
    assert [g.getNumTrees for g in groups] == [10] * 8


def test_forests_on_many_rows_grow_in_more_groups():
    assert [models.trees_together(n, 13_000) for n in (3, 200, 1000)] == [1, 25, 125]
    assert [models.trees_together(n, 130_000) for n in (3, 200, 1000)] == [1, 9, 42]


def test_boosted_trees_read_few_rows_from_one_partition(spark):
    rows = spark.createDataFrame([([float(i)], i % 2, i) for i in range(100)], "z array<double>, label int, row_id long")
    assert models.sized(rows, models.BOOSTED_ROWS_PER_PARTITION).rdd.getNumPartitions() == 1
