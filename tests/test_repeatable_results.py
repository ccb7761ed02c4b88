"""Results that must not depend on layout, settings or size."""

import numpy as np
from pyspark.sql import functions as F

from specklepair.functions.kernels import gray_levels
from specklepair.operators import graph, models
from specklepair.operators.image_reports import late_file_report
from specklepair.sources.images import current_files


def test_long_chain_is_one_component(spark):
    links = spark.range(150).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(151).select(F.col("id").alias("node"))
    assert graph.connected_components(nodes, links).select("comp").distinct().collect() == [(0,)]


def test_arrival_day_is_utc_in_any_session(spark):
    rows = spark.sql("select 'x/a.npy' path, timestamp_seconds(1772409600 + 60) arrived_at, "
                     "timestamp_seconds(1772409600) modification_time")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        days = set()
        for z in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", z)
            days.add(str(late_file_report(rows).first()["day"]))
        assert days == {"2026-03-02"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_newest_file_of_each_id_even_if_listed_twice(spark):
    rows = spark.sql("""
        select path, timestamp_seconds(t) modification_time, timestamp_seconds(t) arrived_at, content from values
        ('d/a.npy', 1, X'01'), ('e/a.npy', 2, X'02'), ('e/a.npy', 2, X'02'), ('d/b.npy', 1, X'03'), ('d/c.txt', 1, X'04')
        as t(path, t, content)""")
    got = {(r["image_id"], r["path"], r["versions"], bytes(r["content"])) for r in current_files(rows).collect()}
    assert got == {("a", "e/a.npy", 3, b"\x02"), ("b", "d/b.npy", 1, b"\x03")}
    assert current_files(rows).count() == 2


def test_forest_does_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setitem(models.FOREST_PRESETS, "baseline", dict(numTrees=8, maxDepth=4, featureSubsetStrategy="2"))
    rng = np.random.default_rng(5)
    rows = [(i, [float(v) for v in x], int(x[0] + 0.5 * rng.normal() > 0)) for i, x in
            enumerate(rng.normal(size=(300, 4)))]
    data = spark.createDataFrame(rows, "row_id long, features array<double>, label int")
    found = []
    for layout in (data.repartition(3), data.repartition(7).orderBy(F.desc("row_id"))):
        scored = models.forest_probability(models.fit_forest(layout), data)
        found.append(sorted((r["row_id"], r["p_forest"]) for r in scored.collect()))
    assert found[0] == found[1]
