"""Comparable and estimated rents on listings made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from rentgrid.functions.geodesic import vincenty_km
from rentgrid.operators import valuation as V

ROW = ("base string, id string, cidade string, tipo_imovel string, endereco string, bairro string, data string, aluguel_moeda string, "
       "aluguel_valor double, expensas_moeda string, expensas_valor double, area_util double, ambientes double, dormitorios double, "
       "banheiros double, garagens double, distancia_unr double, latitude double, longitude double, n long")


def listing(id, rent=100.0, area=50.0, at=(None, None), day=30, kind="casas", base="portal_a", street="s", money="$"):
    return (base, str(id), "c", kind, street, "b", f"2026-11-{day:02} 10:00:00", money, rent, "$", None, area, 2.0, 1.0, 1.0, None, 1.0, *at, 1)


def test_peers_by_brute_force(spark):
    draw = np.random.default_rng(6)
    centres = [(-32.95, -60.65), (89.995, 10.0), (0.0, 179.999)]
    rows = []
    for n in range(240):
        lat, lon = centres[n % 3]
        wide = 0.012 if n % 3 != 1 else 0.004
        place = (lat + draw.uniform(-wide, wide), lon + draw.uniform(-wide, wide) * (1 if n % 3 != 1 else 9000))
        rows.append(listing(n // 2 if n < 20 else n, draw.uniform(50, 90), 10.0, place, kind=str(draw.choice(["casas", "ph"])), street=str(n)))
    rows += [listing(900 + n, 70.0, 10.0, centres[0], street=str(n)) for n in range(5)]
    rows[5] = listing(2, 60.0, 10.0, (0.0, -179.9995), street="over the date line")
    left_out = [listing(990, None, 1.0, centres[0]), listing(991, 1.0, 0.0, centres[0]), listing(992, 1.0, 1.0, (91.0, 0.0)),
                listing(993, 1.0, 1.0, (1.0, None)), listing(994, 1.0, 1.0, centres[0], money="USD")]
    got = {(r.id, r.endereco): r for r in V.comparable_rents(spark.createDataFrame(rows + left_out, ROW), cell_places=7).collect()}
    assert len(got) == len(rows)
    for row in rows:
        others = [o for o in rows if o[3] == row[3] and o[1] != row[1]]
        lat, lon = np.array([o[-3] for o in others]), np.array([o[-2] for o in others])
        near = np.round(vincenty_km(np.full(len(lat), row[-3]), np.full(len(lat), row[-2]), lat, lon), 3) <= 1.0
        rates = [o[8] / o[11] for o, is_near in zip(others, near) if is_near]
        found = got[row[1], row[4]]
        assert found.peers == len(rates)
        assert found.peer_rent_per_m2 == (pytest.approx(np.mean(rates)) if rates else None)


def test_estimates_follow_size_and_ignore_the_own_rent(spark):
    draw = np.random.default_rng(8)
    rent = lambda area: float(1000.0 * area * draw.uniform(0.9, 1.1))
    learned = [listing(n, rent(a), a, day=1 + n % 28) for n, a in enumerate(draw.uniform(20, 200, 400).tolist())]
    asked = [listing(1000, 30_000.0, 30.0), listing(1001, 9e9, 150.0), listing(1002, 5.0, None)]
    # Earlier prices of an asked listing teach nothing.
    own = [listing(1001, 9e9, 150.0, day=d) for d in range(1, 29)]
    frame = lambda rows: spark.createDataFrame(rows, ROW)
    estimates = lambda rows: {r.id: r.estimate for r in V.rent_estimates(frame(rows), dt.date(2026, 11, 30)).collect()}
    got = estimates(learned + asked + own)
    assert got["1000"] == pytest.approx(30_000, rel=0.15) and got["1001"] == pytest.approx(150_000, rel=0.15)
    assert 0 < got["1002"] < 220_000
    assert got == estimates(learned + asked)
    assert estimates(asked) == {"1000": None, "1001": None, "1002": None}
