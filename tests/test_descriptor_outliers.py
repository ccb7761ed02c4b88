import math

import numpy as np

from specklepair.operators.image_reports import MAD_SCALE, descriptor_outliers


def lower_median(values):
    """Smallest value with at least half of the values at or below it."""
    v = sorted(values)
    return v[math.ceil(len(v) / 2) - 1]


def brute_force(desc, threshold):
    width = len(next(iter(desc.values())))
    z = {k: {} for k in desc}
    for p in range(width):
        col = {k: d[p] for k, d in desc.items() if not math.isnan(d[p])}
        med = lower_median(list(col.values()))
        dev = {k: abs(x - med) for k, x in col.items()}
        mad = lower_median(list(dev.values()))
        if mad == 0:
            continue
        for k, d in dev.items():
            z[k][p] = d / (mad * MAD_SCALE)
    out = {}
    for k, zs in z.items():
        if zs:
            p = max(zs, key=zs.get)
            if zs[p] > threshold:
                out[k] = (p, zs[p])
    return out


def test_outliers_match_brute_force(spark):
    rng = np.random.default_rng(5)
    desc = {f"img{i:02d}": [float(x) for x in rng.normal(0, 1, 5)] + [7.0] for i in range(41)}
    desc["img03"][2] = 40.0
    desc["img07"][0] = -25.0
    desc["img11"][4] = float("nan")
    desc["img12"][5] = 9.0
    df = spark.createDataFrame(list(desc.items()), "image_id string, descriptor array<double>")
    got = {r["image_id"]: (r["position"], r["robust_z"])
           for r in descriptor_outliers(df, threshold=4.0).collect()}
    want = brute_force(desc, 4.0)
    assert set(got) == set(want) and {"img03", "img07"} <= set(got)
    for k, (p, z) in want.items():
        assert got[k][0] == p and abs(got[k][1] - z) < 1e-9
