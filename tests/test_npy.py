import io
import pickle

import numpy as np

from specklepair.functions.npy import decode_npy


def saved(a, **kw):
    buf = io.BytesIO()
    np.save(buf, a, **kw)
    return buf.getvalue()


def test_dtypes_orders_and_byte_orders_give_same_row_major_pixels():
    base = np.arange(12, dtype=np.uint8).reshape(3, 4)
    for a in (base, base.astype(np.int16), base.astype(">i2"), base.astype(">f4"),
              base.astype(np.float64), np.asfortranarray(base.astype(np.float32))):
        d = decode_npy(saved(a))
        assert d.error is None
        assert d.shape == (3, 4)
        assert d.pixels.tolist() == list(range(12))


def test_other_ranks_are_flattened():
    d = decode_npy(saved(np.arange(24, dtype=np.uint8).reshape(2, 3, 4)))
    assert d.error is None and d.shape == (2, 3, 4) and d.pixels.size == 24
    assert decode_npy(saved(np.arange(5.0))).shape == (5,)


def test_unreadable_payloads_give_reasons():
    good = saved(np.zeros((4, 4), np.uint8))
    assert decode_npy(b"").error == "empty file"
    assert decode_npy(None).error == "empty file"
    assert decode_npy(good[:-3]).error.startswith("truncated")
    assert decode_npy(good + b"xx").error.startswith("size mismatch")
    assert decode_npy(b"not an npy file at all").error.startswith("bad header")
    # a made-up object array, as a pickling writer would store it
    obj = np.array([{"a": 1}, None], dtype=object)
    buf = io.BytesIO()
    np.save(buf, obj, allow_pickle=True)
    assert decode_npy(buf.getvalue()).error == "object dtype"
    assert decode_npy(pickle.dumps([1, 2])).error.startswith("bad header")


def test_nan_and_out_of_range_are_kept():
    d = decode_npy(saved(np.array([[np.nan, -5.0], [300.0, 1.0]], np.float32)))
    assert d.error is None
    assert np.isnan(d.pixels[0]) and d.pixels[1] == -5.0 and d.pixels[2] == 300.0
