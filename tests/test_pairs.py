import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import checkerboard, file_rows
from specklepair.operators import pairs as P
from specklepair.operators.descriptors import basic_descriptor, full_descriptor
from specklepair.sources.images import current_files, decode_files, image_headers


def manifest(spark, rows):
    return spark.createDataFrame(
        [(i + 1, s, a, b, lab) for i, (s, a, b, lab) in enumerate(rows)],
        "row_id long, split string, id_noise_1 string, id_noise_2 string, label int")


@pytest.fixture(scope="module")
def setup(spark):
    rng = np.random.default_rng(0)
    a = rng.integers(0, 256, (40, 40)).astype(float)
    files = file_rows(spark, {
        "a": a, "b": rng.integers(0, 256, (40, 40)).astype(float), "c d": a[::-1],
        "007": rng.integers(0, 256, (30, 30)).astype(float), "cube": np.zeros((2, 3, 4)),
        "tiny": np.ones((6, 6)), "bad": b"\x93NUMPY\x01",
        "cb": checkerboard().astype(np.uint8), "inv": np.asfortranarray(255 - checkerboard())}).checkpoint()
    m = manifest(spark, [
        ("train", "a", "b.npy", 1), ("train", "a", "a", 1), ("test", "c d", "a", None),
        ("train", "a", "missing", 0), ("validation", "a", "bad", 1), ("train", "a", "007", 0),
        ("train", "cube", "a", 0), ("test", "tiny", "tiny", None), ("train", "b", "a", 1),
        ("train", "a.NPY", "a ", 1), ("train", "cb", "inv", 0)])
    return m, decode_files(files).checkpoint(), files


def rows_by_id(df):
    return {r["row_id"]: r for r in df.collect()}


def test_key_resolution(spark, setup):
    m, imgs, files = setup
    keys = {(r["row_id"], r["side"]): r for r in
            P.resolve_image_keys(m, imgs.select("image_id")).collect()}
    assert keys[(1, 2)]["image_id"] == "b" and keys[(1, 2)]["found"]
    assert keys[(1, 2)]["raw_id"] == "b.npy"
    assert not keys[(10, 1)]["found"] and keys[(10, 1)]["image_id"] == "a.NPY"
    assert not keys[(10, 2)]["found"]
    assert keys[(3, 1)]["found"] and keys[(6, 2)]["image_id"] == "007"


def test_fallback_policies_never_drop_rows(spark, setup):
    m, imgs, files = setup
    f = {(r["row_id"], r["policy"]): r for r in P.fill_unreadable(m, imgs).collect()}
    assert len(f) == 3 * 11
    assert f[(4, "image")]["bad_2"] and f[(4, "image")]["fallback"]
    assert not f[(7, "image")]["fallback"] and f[(7, "pair")]["bad_1"]
    assert f[(6, "pair")]["fallback"] and not f[(6, "pair")]["bad_1"]
    assert f[(8, "pair")]["fallback"] and f[(8, "blank")]["fallback"] and not f[(8, "image")]["fallback"]
    assert f[(6, "blank")]["bad_2"]


def test_basic_features_zero_fill_and_symmetry(spark, setup):
    m, imgs, files = setup
    basic = basic_descriptor(imgs)
    feats = rows_by_id(P.basic_pair_features(m, basic))
    desc = {r["image_id"]: r["descriptor"] for r in basic.collect()}
    assert len(feats) == 11
    assert feats[4]["features"] == pytest.approx([abs(x) for x in desc["a"]])
    assert feats[1]["features"] == pytest.approx(feats[9]["features"])
    assert feats[2]["features"] == [0.0] * 14
    assert feats[7]["features"] == pytest.approx(
        np.abs(np.array(desc["cube"]) - desc["a"]).tolist(), nan_ok=True)
    diffs = rows_by_id(P.abs_difference(m, basic))
    assert 4 not in diffs and 5 not in diffs and 7 in diffs


def test_full_features_fallback_and_measures(spark, setup):
    m, imgs, files = setup
    feats = rows_by_id(P.full_pair_features(m, files, full_descriptor(imgs)))
    assert len(feats) == 11
    for rid in (4, 5, 6, 7, 8, 10):
        assert feats[rid]["is_fallback"] and feats[rid]["features"] == [0.0] * 30
    self_pair = feats[2]["features"]
    assert self_pair[27] == pytest.approx(1.0) and self_pair[28] == 0 and self_pair[:26] == [0.0] * 26
    assert feats[1]["features"] == pytest.approx(feats[9]["features"])
    cb = feats[11]["features"]
    assert cb[27] == pytest.approx(-0.99564867, abs=1e-8) and cb[28] == 255 and cb[29] == 255
    assert all(f["features"][29] >= f["features"][28] - 1e-12 for f in feats.values())


def test_attach_images_keeps_missing(spark, setup):
    m, imgs, files = setup
    a = rows_by_id(P.attach_images(m, imgs))
    assert len(a) == 11
    assert a[4]["path_2"] is None and a[4]["readable_2"] is False
    assert a[5]["readable_2"] is False and a[5]["path_2"] is not None
    assert a[7]["height_1"] is None and a[7]["readable_1"] is True


def test_fallback_reasons_match_a_row_by_row_count(spark, setup):
    m, imgs, files = setup
    info = {r["image_id"]: r for r in imgs.collect()}

    def reason(a, b):
        a, b = (x[:-4] if x.endswith(".npy") else x for x in (a, b))
        if a not in info or b not in info:
            return "missing"
        ra, rb = info[a], info[b]
        if ra["error"] or rb["error"]:
            return "unreadable"
        if ra["height"] is None or rb["height"] is None:
            return "not_2d"
        if (ra["height"], ra["width"]) != (rb["height"], rb["width"]):
            return "unequal_shapes"
        if min(ra["height"], ra["width"]) < 7:
            return "too_small"
        return None

    want = {}
    for r in m.collect():
        w = want.setdefault(r["split"], {k: 0 for k in P.FALLBACK_REASONS + ("rows",)})
        w["rows"] += 1
        why = reason(r["id_noise_1"], r["id_noise_2"])
        if why:
            w[why] += 1
    got = {r["split"]: r for r in P.fallback_reasons(m, imgs).collect()}
    assert set(got) == set(want)
    for split, w in want.items():
        g = got[split]
        assert {k: g[k] for k in w} == w
        assert g["pair_fallbacks"] == sum(w[k] for k in P.FALLBACK_REASONS)
        assert g["image_fallbacks"] == w["missing"] + w["unreadable"]


def test_block_sizes_do_not_change_pixel_measures(spark):
    rng = np.random.default_rng(5)
    arrays = {f"i{k}": rng.integers(0, 256, (12, 9 if k % 5 else 12)).astype(np.uint8) for k in range(20)}
    files = file_rows(spark, arrays)
    # i0 is in every pair, as a hot image would be
    m = manifest(spark, [("train", "i0", f"i{k}", 1) for k in range(20)] + [("train", "i3", "i4.npy", 0)])
    got = rows_by_id(P.pixel_measures(m, files))
    keys = spark.createDataFrame([("i3", "i4"), ("i0", "i5"), ("i0", "i5"), ("i0", "i0")], "image_a string, image_b string")
    for blocks in (1, 2, 7):
        found = {(r["image_a"], r["image_b"]): r for r in P.pixel_pair_measures(keys, files, blocks).collect()}
        assert set(found) == {("i3", "i4"), ("i0", "i5"), ("i0", "i0")}
        for (a, b), r in found.items():
            d = arrays[a].astype(float) - arrays[b]
            assert r["mae"] == pytest.approx(np.abs(d).mean()) and r["rmse"] == pytest.approx((d * d).mean() ** 0.5)
        assert found[("i0", "i5")]["ssim"] == got[6]["ssim"] and found[("i3", "i4")]["mae"] == got[21]["mae"]
    assert got[2]["ssim"] == 0 and got[2]["mae"] == 0


def test_cosine_distance_by_hand(spark, setup):
    m, imgs, files = setup
    vectors = spark.createDataFrame([("a", [3.0, 4.0]), ("b", [4.0, 3.0]), ("cb", [1.0, 0.0]), ("inv", [-2.0, 0.0])],
                                    "image_id string, descriptor array<double>")
    got = rows_by_id(P.cosine_distance(m, files, vectors))
    assert got[1]["cosine"] == pytest.approx(1 - 24 / 25) and got[2]["cosine"] == pytest.approx(0)
    assert got[11]["cosine"] == pytest.approx(2) and got[4]["cosine"] == 0 and len(got) == 11


def test_headers_say_what_the_decoder_says(spark, data_root):
    def saved(a, version=None):
        buffer = io.BytesIO()
        np.lib.format.write_array(buffer, np.asanyarray(a), version=version)
        return buffer.getvalue()

    good = saved(np.ones((8, 9), ">i2"))
    made = file_rows(spark, {
        "good": good, "v2": saved(np.ones((3, 4)), (2, 0)), "v3": saved(np.ones(300, "f4"), (3, 0)),
        "scalar": saved(5.0), "none": saved(np.ones((0, 4))), "bool": saved(np.ones((2, 2), bool)),
        "half": saved(np.ones((2, 2), "f2")), "complex": saved(np.ones((2, 2), complex)), "text": saved(np.array(["a"])),
        "object": saved(np.array([[None]], object)), "short": good[:-1], "long": good + b"x", "empty": b"", "cut": good[:9],
        "cut header": good[:40], "version": good[:6] + b"\x07" + good[7:], "not": b"PK" + good[2:]})
    listed = current_files(spark.read.parquet(f"{data_root}/sf0.001/image_files.parquet"))
    for files in (made, listed):
        names = ["image_id", "path", "height", "width", "versions", F.col("error").isNull().alias("ok")]
        want, got = (sorted(map(tuple, t.select(*names).collect())) for t in (decode_files(files), image_headers(files)))
        assert got == want and {r[-1] for r in got} == {True, False}
