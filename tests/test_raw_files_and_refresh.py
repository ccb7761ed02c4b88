"""Jobs that start from raw files, and descriptors kept current across deliveries."""

import datetime as dt
import io

import numpy as np

from specklepair.plans import maintenance
from specklepair.sources import image_store


def npy(array) -> bytes:
    out = io.BytesIO()
    np.save(out, array)
    return out.getvalue()


def delivery(spark, day, files):
    at = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(path, at, at, len(raw), raw) for path, raw in files.items()],
        "path string, modification_time timestamp, arrived_at timestamp, length long, content binary")


def described(spark, root):
    return {r["image_id"]: (r["path"], r["basic"], r["full"])
            for r in maintenance.read_descriptors(spark, root).collect()}


def test_refresh_equals_full_recompute_after_bad_file_and_missed_refresh(spark, tmp_path):
    rng = np.random.default_rng(3)
    image = lambda: npy(rng.integers(0, 255, (12, 12), dtype=np.uint8))
    images, held, anew = (str(tmp_path / n) for n in ("images", "held", "anew"))
    image_store.create_store(delivery(spark, 1, {"/a/x.npy": image(), "/a/y.npy": image()}), images)
    maintenance.build_descriptor_store(spark, images, held)
    before = described(spark, held)
    # x comes again as a broken file, and no refresh follows before the next delivery
    image_store.merge_delivery(spark, images, delivery(spark, 2, {"/b/x.npy": b"broken"}))
    image_store.merge_delivery(spark, images, delivery(spark, 3, {"/c/z.npy": image()}))
    assert maintenance.refresh_descriptors(spark, images, held) == 2
    assert maintenance.refresh_descriptors(spark, images, held) == 0
    maintenance.build_descriptor_store(spark, images, anew)
    after = described(spark, held)
    assert after == described(spark, anew)
    assert sorted(after) == ["y", "z"] and after["y"] == before["y"]
