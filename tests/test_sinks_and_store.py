import datetime as dt
import io
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from specklepair.sources import image_store
from specklepair.sources.manifest import read_manifest_csv


def test_manifest_csv_binds_columns_by_name(spark):
    out = tempfile.mkdtemp(prefix="man-")
    with open(f"{out}/train.csv", "w") as fh:
        fh.write("label,id_noise_2,id_noise_1,extra\n1,b,007,x\n0,a.npy,c d,y\n1,b,007,z\n")
    with open(f"{out}/test.csv", "w") as fh:
        fh.write("id_noise_1,id_noise_2\n1,2\n")
    tr = read_manifest_csv(spark, f"{out}/train.csv", "train").orderBy("row_id").collect()
    assert [(r["row_id"], r["id_noise_1"], r["id_noise_2"], r["label"], r["extra"]) for r in tr] == \
        [(1, "007", "b", 1, "x"), (2, "c d", "a.npy", 0, "y"), (3, "007", "b", 1, "z")]
    te = read_manifest_csv(spark, f"{out}/test.csv", "test").collect()
    assert te[0]["label"] is None and te[0]["row_id"] == 1


def _npy(a) -> bytes:
    buf = io.BytesIO()
    np.save(buf, a)
    return buf.getvalue()


def _listing(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 3, a, tzinfo=dt.timezone.utc), len(c), c) for p, d, a, c in rows],
        "path string, modification_time timestamp, arrived_at timestamp, length long, "
        "content binary")


def test_store_merge_newest_wins_and_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="store-")
    one, two, three = (_npy(np.full((4, 4), v, np.uint8)) for v in (1, 2, 3))
    first = _listing(spark, [("file:/s/b0/a.npy", 2, 2, one), ("file:/s/b0/b.npy", 2, 2, one),
                             ("file:/s/b0/notes.txt", 2, 2, b"x")])
    image_store.create_store(first, root)
    later = _listing(spark, [("file:/s/r1/a.npy", 5, 6, two),       # newer: replaces
                             ("file:/s/r1/b.npy", 1, 7, three),     # late but older: ignored
                             ("file:/s/b2/c.npy", 3, 3, b"")])      # new, unreadable
    changed = image_store.merge_delivery(spark, root, later)
    assert sorted(r["image_id"] for r in changed.collect()) == ["a", "c"]
    again = image_store.merge_delivery(spark, root, later)
    assert again.count() == 0
    rows = {r["image_id"]: r for r in image_store.read_images(spark, root).collect()}
    assert rows["a"]["path"].endswith("r1/a.npy") and rows["a"]["pixels"][0] == 2.0
    assert rows["a"]["versions"] == 2 and rows["b"]["versions"] == 2
    assert rows["b"]["path"].endswith("b0/b.npy") and rows["b"]["pixels"][0] == 1.0
    assert rows["c"]["error"] == "empty file"
    assert "notes" not in rows


def test_a_delivery_writes_only_its_own_images(spark, tmp_path):
    root = str(tmp_path / "store")
    one, two = (_npy(np.full((4, 4), v, np.uint8)) for v in (1, 2))
    image_store.create_store(_listing(spark, [(f"file:/s/b0/{k}.npy", 2, 2, one) for k in range(20)]), root)
    stored = {p: p.stat().st_mtime_ns for p in (tmp_path / "store/images").glob("**/*.parquet")}
    image_store.merge_delivery(spark, root, _listing(spark, [("file:/s/r1/3.npy", 5, 6, two)]))
    now = {p: p.stat().st_mtime_ns for p in (tmp_path / "store/images").glob("**/*.parquet")}
    assert stored.items() <= now.items()
    assert spark.read.parquet(*[str(p) for p in now.keys() - stored.keys()]).count() == 1
    assert image_store.read_images(spark, root).count() == 20


def test_images_of_a_stopped_merge_are_not_read(spark, tmp_path):
    root = str(tmp_path / "store")
    one, two = (_npy(np.full((4, 4), v, np.uint8)) for v in (1, 2))
    image_store.create_store(_listing(spark, [("file:/s/b0/a.npy", 2, 2, one)]), root)
    # made up: what a merge leaves that stops after its images
    left = spark.read.parquet(f"{root}/images").withColumns(
        {"path": F.lit("file:/s/r1/a.npy"), "delivery": F.lit("stopped")})
    left.write.mode("append").parquet(f"{root}/images")
    assert [r["path"] for r in image_store.read_images(spark, root).collect()] == ["file:/s/b0/a.npy"]
    later = _listing(spark, [("file:/s/r1/a.npy", 5, 6, two)])
    assert image_store.merge_delivery(spark, root, later).count() == 1
    assert [(r["path"], r["pixels"][0]) for r in image_store.read_images(spark, root).collect()] == \
        [("file:/s/r1/a.npy", 2.0)]
