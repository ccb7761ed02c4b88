"""NumPy kernels run inside Spark tasks, one image or one image pair at a time.

They hold only the arithmetic that Spark's built-in expressions cannot state
efficiently (a 2-D FFT, a co-occurrence matrix, 7x7 box filters, convolutions);
Spark does the scanning, joining, grouping and shuffling around them.
"""

from __future__ import annotations

import numpy as np

# Structural similarity constants for data range 255: (0.01 * 255)^2, (0.03 * 255)^2.
SSIM_C1 = 6.5025
SSIM_C2 = 58.5225
SSIM_WINDOW = 7
SPECTRUM_EPS = 1e-6
PATCH = 64
LEVELS = 256


def spectrum_stats(img: np.ndarray) -> tuple[float, float]:
    """Mean and population std of 20 * ln(|FFT2(img)| + 1e-6), natural log."""
    f = np.fft.fft2(img.astype(np.float64, copy=False))
    m = 20.0 * np.log(np.abs(f) + SPECTRUM_EPS)
    return float(m.mean()), float(m.std())


def pixel_moments(values: np.ndarray) -> tuple[float, float, float, float]:
    """Mean, population std, skewness and excess kurtosis of a flat pixel array.

    Any NaN pixel makes all four NaN; a constant image has NaN skewness and
    kurtosis (its second central moment is zero).
    """
    v = values.astype(np.float64, copy=False)
    n = v.size
    if n == 0:
        return (np.nan,) * 4
    mean = float(v.mean())
    d = v - mean
    d2 = d * d
    m2 = float(d2.mean())
    std = float(np.sqrt(m2))
    lo, hi = float(v.min()), float(v.max())
    if lo == hi:
        return mean, 0.0, np.nan, np.nan
    m3 = float((d2 * d).mean())
    m4 = float((d2 * d2).mean())
    return mean, std, m3 / m2 ** 1.5, m4 / (m2 * m2) - 3.0


def densities(values: np.ndarray, bins: int) -> np.ndarray:
    """Density histogram over [0, 255]: count / (in-range count * 255 / bins).

    Pixels outside [0, 255] (and NaN) are ignored; none in range gives NaN in
    every bin. The bin of v is min(floor(v * bins / 255), bins - 1).
    """
    v = values.astype(np.float64, copy=False)
    ok = v[(v >= 0) & (v <= 255)]
    if ok.size == 0:
        return np.full(bins, np.nan)
    idx = np.minimum(np.floor(ok * bins / 255.0), bins - 1).astype(np.int64)
    counts = np.bincount(idx, minlength=bins).astype(np.float64)
    return counts / (ok.size * (255.0 / bins))


def patch_bounds(length: int) -> tuple[int, int]:
    """(start, length) of the central 64-wide span of an axis.

    A negative start wraps the way a Python slice does, so short sides keep
    their tail: 16 -> (0, 16), 32 -> (16, 16), 48 -> (40, 8), 63 -> (62, 1).
    """
    s = length // 2 - PATCH // 2
    if s >= 0:
        return s, min(s + PATCH, length) - s
    start = max(0, length + s)
    return start, length - start


def gray_levels(values: np.ndarray) -> np.ndarray:
    """Truncate toward zero, then wrap into 0..255; NaN and infinities give 0."""
    out = np.zeros(values.shape, dtype=np.int64)
    ok = np.isfinite(values)
    out[ok] = np.mod(np.trunc(values[ok].astype(np.float64)), LEVELS)
    return out


def texture_patch(img: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(top, left, levels) of the central patch of a 2-D image."""
    top, ph = patch_bounds(img.shape[0])
    left, pw = patch_bounds(img.shape[1])
    return top, left, gray_levels(img[top:top + ph, left:left + pw])


def neighbours(levels: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Levels of adjacent pixels of a 2-D patch: each with its right and its lower neighbour."""
    return {"right": (levels[:, :-1].ravel(), levels[:, 1:].ravel()),
            "down": (levels[:-1, :].ravel(), levels[1:, :].ravel())}


def cooccurrence(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(i, j, p) with p > 0 of the symmetric, normalized co-occurrence of level pairs (a, b)."""
    codes = np.concatenate([a * LEVELS + b, b * LEVELS + a])
    counts = np.bincount(codes, minlength=LEVELS * LEVELS)
    nz = np.nonzero(counts)[0]
    return nz // LEVELS, nz % LEVELS, counts[nz] / max(1, codes.size)


def _glcm_props(a: np.ndarray, b: np.ndarray) -> tuple[float, float, float, float]:
    """Properties of the symmetric, normalized co-occurrence of level pairs (a, b)."""
    if a.size == 0:
        return 0.0, 0.0, 0.0, 1.0
    i, j, p = cooccurrence(a, b)
    i, j = i.astype(np.float64), j.astype(np.float64)
    d2 = (i - j) ** 2
    contrast = float(np.sum(p * d2))
    energy = float(np.sqrt(np.sum(p * p)))
    homogeneity = float(np.sum(p / (1.0 + d2)))
    mu = float(np.sum(i * p))
    var = float(np.sum(p * (i - mu) ** 2))
    sigma = np.sqrt(var)
    if sigma < 1e-15:
        correlation = 1.0
    else:
        correlation = float(np.sum(p * (i - mu) * (j - mu)) / var)
    return contrast, energy, homogeneity, correlation


def texture_stats(img: np.ndarray) -> tuple[float, float, float, float]:
    """Contrast, energy, homogeneity, correlation of the central patch.

    Each is the mean over the right and the lower neighbour; matrices are not
    pooled. A patch with no neighbour pair at all gives four zeros.
    """
    _, _, lv = texture_patch(img)
    right, down = neighbours(lv).values()
    if right[0].size == 0 and down[0].size == 0:
        return 0.0, 0.0, 0.0, 0.0
    pr = _glcm_props(*right)
    pd = _glcm_props(*down)
    return tuple(float((x + y) / 2.0) for x, y in zip(pr, pd))


def _box_sums(x: np.ndarray, w: int) -> np.ndarray:
    """Sums over every w x w window wholly inside x, by a 2-D integral image."""
    c = np.zeros((x.shape[0] + 1, x.shape[1] + 1), dtype=np.float64)
    c[1:, 1:] = np.cumsum(np.cumsum(x, axis=0), axis=1)
    return c[w:, w:] - c[:-w, w:] - c[w:, :-w] + c[:-w, :-w]


def ssim(a: np.ndarray, b: np.ndarray) -> float:
    """Mean structural similarity over 7x7 windows, sample (co)variances, range 255."""
    w = SSIM_WINDOW
    n = float(w * w)
    a = a.astype(np.float64, copy=False)
    b = b.astype(np.float64, copy=False)
    sa, sb = _box_sums(a, w), _box_sums(b, w)
    saa, sbb, sab = _box_sums(a * a, w), _box_sums(b * b, w), _box_sums(a * b, w)
    ma, mb = sa / n, sb / n
    va = (saa - sa * ma) / (n - 1.0)
    vb = (sbb - sb * mb) / (n - 1.0)
    cov = (sab - sa * mb) / (n - 1.0)
    s = ((2.0 * ma * mb + SSIM_C1) * (2.0 * cov + SSIM_C2)
         / ((ma * ma + mb * mb + SSIM_C1) * (va + vb + SSIM_C2)))
    return float(s.mean())


def pixel_errors(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Mean absolute and root mean squared difference of corresponding pixels."""
    d = a.astype(np.float64, copy=False) - b.astype(np.float64, copy=False)
    return float(np.mean(np.abs(d))), float(np.sqrt(np.mean(d * d)))
