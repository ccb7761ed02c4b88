import numpy as np
import pytest

from specklepair.functions import kernels as K
from helpers import checkerboard


def test_patch_bounds_follow_slice_wrapping():
    got = [K.patch_bounds(n) for n in (16, 32, 48, 63, 65, 72)]
    assert got == [(0, 16), (16, 16), (40, 8), (62, 1), (0, 64), (4, 64)]


def test_gray_levels_truncate_then_wrap():
    v = np.array([-1.5, 0.9, 255.7, 256.0, np.nan, np.inf])
    assert K.gray_levels(v).tolist() == [255, 0, 255, 0, 0, 0]


def test_zero_image_golden_values():
    z = np.zeros((64, 64))
    mean, std = K.spectrum_stats(z)
    assert mean == pytest.approx(-276.31021116, abs=1e-6) and std == pytest.approx(0.0)
    assert K.texture_stats(z) == pytest.approx((0.0, 1.0, 1.0, 1.0))


def test_checkerboard_texture():
    c, e, h, r = K.texture_stats(checkerboard())
    assert c == pytest.approx(65025.0)
    assert e == pytest.approx(0.70710678, abs=1e-8)
    assert h == pytest.approx(1 / 65026, rel=1e-9)
    assert r == pytest.approx(-1.0)


def test_ramp_texture():
    ramp = np.tile(4.0 * np.arange(64), (64, 1))
    c, e, h, r = K.texture_stats(ramp)
    assert (c, e, h, r) == pytest.approx((8.0, 0.10704354, 0.52941176, 0.99924452), abs=1e-8)


def test_ssim_golden_values():
    cb = checkerboard()
    assert K.ssim(cb, 255.0 - cb) == pytest.approx(-0.99564867, abs=1e-8)
    a, b = np.full((64, 64), 100.0), np.full((64, 64), 110.0)
    assert K.ssim(a, b) == pytest.approx(0.99547644, abs=1e-8)
    assert K.pixel_errors(a, b) == pytest.approx((10.0, 10.0))
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 255, (20, 17))
    assert K.ssim(x, x) == pytest.approx(1.0)


def test_ssim_matches_direct_window_loop():
    rng = np.random.default_rng(2)
    a, b = rng.uniform(0, 255, (12, 10)), rng.uniform(0, 255, (12, 10))
    vals = []
    for i in range(6):
        for j in range(4):
            wa, wb = a[i:i + 7, j:j + 7], b[i:i + 7, j:j + 7]
            ma, mb = wa.mean(), wb.mean()
            va, vb = wa.var(ddof=1), wb.var(ddof=1)
            cov = ((wa - ma) * (wb - mb)).sum() / 48
            vals.append((2 * ma * mb + 6.5025) * (2 * cov + 58.5225)
                        / ((ma ** 2 + mb ** 2 + 6.5025) * (va + vb + 58.5225)))
    assert K.ssim(a, b) == pytest.approx(np.mean(vals), rel=1e-10)
