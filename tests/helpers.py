"""Builders of small made-up inputs shared by the tests."""

import io

import numpy as np


def image_rows(spark, images: dict):
    """An image table from arrays (2-D or other rank) or error strings."""
    rows = []
    for image_id, img in images.items():
        if isinstance(img, str):
            rows.append((image_id, f"file:/x/{image_id}.npy", None, None, None, img, 1))
            continue
        a = np.asarray(img, dtype=np.float64)
        h, w = (int(a.shape[0]), int(a.shape[1])) if a.ndim == 2 else (None, None)
        rows.append((image_id, f"file:/x/{image_id}.npy", h, w,
                     [float(v) for v in a.reshape(-1)], None, 1))
    return spark.createDataFrame(
        rows, "image_id string, path string, height int, width int, pixels array<double>, "
              "error string, versions int")


def file_rows(spark, images: dict):
    """Current image files from arrays, or from bytes as they are."""
    rows = []
    for image_id, img in images.items():
        if not isinstance(img, bytes):
            buffer = io.BytesIO()
            np.save(buffer, img)
            img = buffer.getvalue()
        rows.append((image_id, f"file:/x/{image_id}.npy", None, None, 1, bytearray(img)))
    return spark.createDataFrame(rows, "image_id string, path string, modification_time timestamp, "
                                       "arrived_at timestamp, versions int, content binary")


def checkerboard(n=64):
    y, x = np.indices((n, n))
    return np.where((x + y) % 2 == 0, 0.0, 255.0)
