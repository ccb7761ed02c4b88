import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import checkerboard, image_rows
from specklepair.operators import descriptors as D


def by_id(df, key="image_id"):
    return {r[key]: r for r in df.collect()}


def test_moments_golden_and_constant(spark):
    ramp = np.tile(4.0 * np.arange(64), (64, 1))
    imgs = image_rows(spark, {"zero": np.zeros((64, 64)), "cb": checkerboard(), "ramp": ramp,
                              "nan": np.array([[1.0, np.nan], [2.0, 3.0]]), "bad": "empty file"})
    m = by_id(D.pixel_moments(imgs))
    assert set(m) == {"zero", "cb", "ramp", "nan"}
    assert m["zero"]["std"] == 0 and m["zero"]["skewness"] is None and m["zero"]["kurtosis"] is None
    cb = m["cb"]
    assert (cb["mean"], cb["std"], cb["skewness"], cb["kurtosis"]) == pytest.approx(
        (127.5, 127.5, 0.0, -2.0))
    assert m["ramp"]["mean"] == pytest.approx(126.0)
    assert m["ramp"]["std"] == pytest.approx(73.89181281, abs=1e-7)
    assert all(np.isnan(m["nan"][c]) for c in ("mean", "std", "skewness", "kurtosis"))


def test_histogram_edges_and_density(spark):
    imgs = image_rows(spark, {"e": np.array([[-1.0, 0.0, 25.5, 255.0, 256.0, np.nan]]),
                              "z": np.zeros((64, 64)), "none": np.array([[-3.0, 300.0]])})
    h = D.density_histogram(imgs)
    ten = {r["bin"]: r["density"] for r in h.where("image_id = 'e' AND bins = 10").collect()}
    width = 3 * 255 / 10
    assert ten[0] == pytest.approx(1 / width) and ten[1] == pytest.approx(1 / width)
    assert ten[9] == pytest.approx(1 / width) and sum(v == 0 for v in ten.values()) == 7
    z16 = {r["bin"]: r["density"] for r in h.where("image_id = 'z' AND bins = 16").collect()}
    assert z16[0] == pytest.approx(16 / 255) and len(z16) == 16
    none = h.where("image_id = 'none'").collect()
    assert len(none) == 26 and all(r["density"] is None for r in none)


def test_descriptor_layouts_and_flip_invariance(spark):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 256, (72, 72)).astype(float)
    imgs = image_rows(spark, {"a": a, "h": a[:, ::-1], "v": a[::-1, :], "t": a.T,
                              "flat": np.arange(30.0)})
    basic = by_id(D.basic_descriptor(imgs))
    full = by_id(D.full_descriptor(imgs))
    assert len(basic["a"]["descriptor"]) == 14 and "flat" in basic
    assert len(full["a"]["descriptor"]) == 26 and "flat" not in full
    for other in ("h", "v"):
        assert np.allclose(full[other]["descriptor"][:22], full["a"]["descriptor"][:22])
    assert np.allclose(basic["t"]["descriptor"], basic["a"]["descriptor"])


def test_texture_stats_zero_for_unreadable_and_cooccurrence_sums(spark):
    imgs = image_rows(spark, {"cb": checkerboard(), "bad": "truncated", "one": np.ones((1, 1))})
    t = by_id(D.texture_stats(imgs))
    assert tuple(t["bad"][1:]) == (0.0, 0.0, 0.0, 0.0)
    assert tuple(t["one"][1:]) == (0.0, 0.0, 0.0, 0.0)
    assert t["cb"]["contrast"] == pytest.approx(65025.0)
    co = D.cooccurrence(imgs).where("image_id = 'cb'")
    sums = {r["direction"]: r["s"] for r in co.groupBy("direction").agg(F.sum("p").alias("s")).collect()}
    assert sums == pytest.approx({"right": 1.0, "down": 1.0})
    cells = {(r["direction"], r["i"], r["j"]): r["p"] for r in co.collect()}
    assert cells[("right", 0, 255)] == pytest.approx(0.5)
    assert all(cells[(d, j, i)] == pytest.approx(p) for (d, i, j), p in cells.items())


def _same_descriptors(a, b):
    assert set(a) == set(b)
    for k in a:
        x = np.array(a[k]["descriptor"], dtype=float)
        y = np.array(b[k]["descriptor"], dtype=float)
        assert np.array_equal(np.isnan(x), np.isnan(y)), k
        assert np.allclose(x[~np.isnan(x)], y[~np.isnan(y)], rtol=1e-9, atol=1e-9), k


def test_single_pass_full_descriptor_equals_aggregate_path(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(128, 60, (72, 72))
    imgs = image_rows(spark, {
        "u8": rng.integers(0, 256, (72, 72)).astype(float), "wide": noise,
        "const": np.full((16, 16), 37.1), "zero": np.zeros((8, 8)),
        "nan": np.where(np.eye(9) > 0, np.nan, 5.0), "out": np.full((10, 12), 300.0),
        "tall": rng.integers(0, 256, (131, 129)).astype(float), "one": np.ones((1, 1)),
        "bad": "truncated", "flat": np.arange(30.0)})
    _same_descriptors(by_id(D.full_descriptor(imgs)), by_id(D.full_descriptor_by_aggregate(imgs)))


def test_single_pass_full_descriptor_on_dirty_table(spark, data_root):
    from specklepair.sources.images import ingest_images
    imgs = ingest_images(spark.read.parquet(f"{data_root}/odd/image_files.parquet")).cache()
    _same_descriptors(by_id(D.full_descriptor(imgs)), by_id(D.full_descriptor_by_aggregate(imgs)))


def test_cooccurrence_is_counted_where_the_image_is(spark):
    imgs = image_rows(spark, {"cb": checkerboard(), "row": np.array([[1.0, 2.0, 1.0]])})
    co = D.cooccurrence(imgs)
    assert "Exchange" not in co._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[1:] for r in co.where("image_id = 'row'").collect()} == {
        ("right", 1, 2, 0.5), ("right", 2, 1, 0.5)}
