"""Ellipsoidal distances against independently computed values."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rentgrid.config import LANDMARKS
from rentgrid.functions.geodesic import vincenty_km, with_landmark_distances

EXPECTED = {
    (-32.95, -60.65): [1.796, 2.007, 11.672, 1.765, 2.833],
    (-32.92, -60.81): [13.730, 17.330, 12.189, 15.692, 12.502],
    (-34.60, -58.38): [280.534, 276.917, 289.570, 277.662, 281.133],
    (LANDMARKS[0][1], LANDMARKS[0][2]): [0.0, 3.740, 10.088, 3.147, 1.531],
}


def test_reference_line():
    d = vincenty_km(-(37 + 57 / 60 + 3.72030 / 3600), 144 + 25 / 60 + 29.52440 / 3600,
                    -(37 + 39 / 60 + 10.15610 / 3600), 143 + 55 / 60 + 35.38390 / 3600)
    assert abs(float(d) * 1000 - 54972.271) < 0.001


def test_landmark_table(spark):
    rows = [(lat, lon) for lat, lon in EXPECTED] + [(None, None), (-32.9, None)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    out = with_landmark_distances(df).collect()
    names = [f"distancia_{n}" for n, _, _ in LANDMARKS]
    for r in out:
        got = [r[n] for n in names]
        if r.latitude is None or r.longitude is None:
            assert got == [9999.0] * 5
        else:
            want = EXPECTED[(r.latitude, r.longitude)]
            assert all(abs(g - w) <= 0.0011 for g, w in zip(got, want))


@settings(max_examples=200, deadline=None)
@given(st.floats(-60, 60), st.floats(-179, 179), st.floats(-60, 60), st.floats(-179, 179))
def test_symmetric_and_non_negative(a, b, c, d):
    x = float(vincenty_km(a, b, c, d))
    y = float(vincenty_km(c, d, a, b))
    assert x >= 0
    if np.isfinite(x) and np.isfinite(y) and abs(b - d) < 170:
        assert abs(x - y) < 1e-6
