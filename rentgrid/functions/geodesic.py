"""Ellipsoidal distances from listings to fixed landmarks.

A spherical formula is off by up to ~100 m around the landmark city, which
changes most distances rounded to the metre, so distances are geodesics on
the WGS-84 ellipsoid, solved with Vincenty's inverse method (Survey Review,
1975) iterated to convergence. The solver is NumPy code applied to whole Arrow
batches through one scalar ``pandas_udf`` returning a struct, so the Python
cost is per batch, not per row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.config import LANDMARKS, NO_DISTANCE

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A


def vincenty_km(lat1, lon1, lat2, lon2, max_iter: int = 200, tol: float = 1e-12) -> np.ndarray:
    """Geodesic distance in km between arrays of points (degrees).

    Entries with a missing coordinate or a latitude outside [-90, 90] give NaN.
    Nearly antipodal pairs, where the iteration may not converge, keep the
    last iterate.
    """
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    lat1, lon1, lat2, lon2 = np.broadcast_arrays(lat1, lon1, lat2, lon2)
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    valid = ~(np.isnan(lat1) | np.isnan(lon1) | np.isnan(lat2) | np.isnan(lon2))
    valid &= (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90)
    phi1 = np.radians(np.where(valid, lat1, 0.0))
    phi2 = np.radians(np.where(valid, lat2, 0.0))
    L = np.radians(np.where(valid, lon2 - lon1, 0.0))
    L = (L + np.pi) % (2 * np.pi) - np.pi
    U1 = np.arctan((1 - f) * np.tan(phi1))
    U2 = np.arctan((1 - f) * np.tan(phi2))
    sinU1, cosU1, sinU2, cosU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)

    lam = L.copy()
    active = np.ones(L.shape, dtype=bool)
    sin_sigma = np.zeros_like(L)
    cos_sigma = np.ones_like(L)
    sigma = np.zeros_like(L)
    cos2_alpha = np.ones_like(L)
    cos_2sm = np.zeros_like(L)
    for _ in range(max_iter):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        ss = np.hypot(cosU2 * sin_lam, cosU1 * sinU2 - sinU1 * cosU2 * cos_lam)
        cs = sinU1 * sinU2 + cosU1 * cosU2 * cos_lam
        sg = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sin_alpha = np.where(ss == 0, 0.0, cosU1 * cosU2 * sin_lam / ss)
            c2a = 1 - sin_alpha**2
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sinU1 * sinU2 / c2a)
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        lam_new = L + (1 - C) * f * sin_alpha * (
            sg + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm**2))
        )
        upd = active
        sin_sigma = np.where(upd, ss, sin_sigma)
        cos_sigma = np.where(upd, cs, cos_sigma)
        sigma = np.where(upd, sg, sigma)
        cos2_alpha = np.where(upd, c2a, cos2_alpha)
        cos_2sm = np.where(upd, c2sm, cos_2sm)
        done = np.abs(lam_new - lam) <= tol
        lam = np.where(upd, lam_new, lam)
        active = active & ~done
        if not active.any():
            break

    u2 = cos2_alpha * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    delta_sigma = B * sin_sigma * (
        cos_2sm
        + B / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm**2)
            - B / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
        )
    )
    s = b * A * (sigma - delta_sigma)
    s = np.where(sin_sigma == 0, 0.0, s)
    return np.where(valid, s / 1000.0, np.nan)


@F.pandas_udf(T.DoubleType())
def distance_km(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """Distance of two points in km, rounded to 3 places; null when a coordinate is missing or invalid."""
    points = [c.to_numpy(dtype="float64", na_value=np.nan) for c in (lat1, lon1, lat2, lon2)]
    km = pd.Series(np.round(vincenty_km(*points), 3))
    return km.astype(object).where(km.notna(), None)


def landmark_columns(landmarks=LANDMARKS) -> list[str]:
    return [f"distancia_{name}" for name, _, _ in landmarks]


def _distances_udf(landmarks):
    names = landmark_columns(landmarks)
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])

    @F.pandas_udf(schema)
    def distances(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        la = lat.to_numpy(dtype="float64", na_value=np.nan)
        lo = lon.to_numpy(dtype="float64", na_value=np.nan)
        out = {}
        for name, (_, l_lat, l_lon) in zip(names, landmarks):
            km = np.round(vincenty_km(l_lat, l_lon, la, lo), 3)
            out[name] = np.where(np.isnan(km), NO_DISTANCE, km)
        return pd.DataFrame(out, index=lat.index)

    return distances


def landmark_distances(lat: Column, lon: Column, landmarks=LANDMARKS) -> Column:
    """Struct of ``distancia_<landmark>`` km, rounded to 3 places; 9999.0 when
    either coordinate is missing or invalid."""
    return _distances_udf(tuple(landmarks))(lat, lon)


def with_landmark_distances(df, lat: str = "latitude", lon: str = "longitude", landmarks=LANDMARKS):
    """Add one ``distancia_<landmark>`` column per landmark."""
    names = landmark_columns(landmarks)
    tmp = "__distances"
    out = df.withColumn(tmp, landmark_distances(F.col(lat), F.col(lon), landmarks))
    return out.select(*[c for c in df.columns if c not in names],
                      *[F.col(f"{tmp}.{n}").alias(n) for n in names])
