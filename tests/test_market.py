"""Time on the market, shifts of rents and best offers, on listings made up for the tests."""

from itertools import combinations
from math import log

import numpy as np
import pytest

from rentgrid.operators import market as M

SEEN = "base string, tipo_imovel string, cidade string, id string, data string"
RENTS = "cidade string, tipo_imovel string, bairro string, data string, aluguel_moeda string, aluguel_valor double"
RESULTS = ("request_id long, base string, id string, cidade string, tipo_imovel string, endereco string, aluguel_moeda string, "
           "aluguel_valor double, area_util double, distancia_unr double")


def test_open_listings_are_at_risk_but_have_not_ended(spark):
    def seen(id, *days, city="c", kind="casas"):
        return [("portal_a", kind, city, id, f"2026-11-{day:02} 10:00:00") for day in days]

    rows = seen("two days", 1, 2) + seen("five days", 3, 7, 7) + seen("open", 8, 10)
    # The second city was never captured again, so its listing of one day is open.
    rows += seen("alone", 1, city="d", kind="ph")
    got = {(r.tipo_imovel, r.days): r[3:] for r in M.time_on_market(spark.createDataFrame(rows, SEEN)).collect()}
    assert got == {("casas", 2): (3, 1, 0, pytest.approx(2 / 3)), ("casas", 3): (2, 0, 1, pytest.approx(2 / 3)),
                   ("casas", 5): (1, 1, 0, 0.0), ("ph", 1): (1, 0, 1, 1.0)}
    assert M.time_on_market(spark.createDataFrame([], SEEN)).count() == 0


def cuts_by_brute_force(days):
    """Every way to cut a series, each with its cost, fewest and earliest cuts first."""
    everything = np.concatenate(days)
    per_cut = M.CUT_COST * everything.var() * log(len(everything))
    best = None
    for k in range(len(days)):
        for cuts in combinations(range(1, len(days)), k):
            edges = [0, *cuts, len(days)]
            periods = [np.concatenate(days[a:b]) for a, b in zip(edges, edges[1:])]
            cost = sum(((p - p.mean()) ** 2).sum() for p in periods) + k * per_cut
            if best is None or cost < best[0] - 1e-9:
                best = (cost, cuts)
    return best[1]


def test_cuts_by_brute_force():
    draw = np.random.default_rng(3)
    found = set()
    for n in range(60):
        levels = np.repeat(draw.normal(11, 0.5, 3), 3)
        days = [level + draw.normal(0, draw.choice([0.01, 0.3]), draw.integers(1, 6)) for level in levels]
        cuts = M.best_cuts(*(np.array([f(d) for d in days], float) for f in (len, np.mean, lambda d: len(d) * d.var())))
        assert cuts == cuts_by_brute_force(days)
        found.add(len(cuts))
    assert found >= {0, 1, 2}


def test_shift_dates_hold_when_all_rents_rise_alike(spark):
    def rents(place, factor=1.0):
        return [("c", "casas", place, f"2026-11-{day:02} 10:00:00", "$", factor * (100.0 if day < 15 else 200.0) * (1 + n / 50))
                for day in range(1, 29) if day != 15 for n in range(3)]

    level = [("c", "casas", "level", f"2026-11-{day:02} 10:00:00", "$", 123.4) for day in range(1, 9)]
    other = [("c", "casas", "a", "2026-11-02 10:00:00", "USD", 9e9), ("c", "casas", "a", "2026-11-03 10:00:00", "$", None)]
    rows = rents("a") + rents("b", 7.3) + rents(None) + level + other
    got = {r.bairro: (str(r.shift_date), r.rent_before, r.rent_after) for r in M.rent_shifts(spark.createDataFrame(rows, RENTS)).collect()}
    usual = (1 * 1.02 * 1.04) ** (1 / 3)
    one = ("2026-11-16", pytest.approx(100 * usual), pytest.approx(200 * usual))
    assert got == {"a": one, None: one, "b": ("2026-11-16", pytest.approx(730 * usual), pytest.approx(1460 * usual))}


def beats(a, b):
    no_worse = a[7] <= b[7] and a[8] >= b[8] and (a[9] or 0) <= (b[9] or 0)
    return a[0] == b[0] and a[4] == b[4] and no_worse and a[7:] != b[7:]


@pytest.mark.parametrize("at_once", [7, 50_000])
def test_best_offers_by_brute_force(spark, at_once):
    draw = np.random.default_rng(4)
    rows = []
    for n in range(600):
        # On a plane most offers stay; elsewhere few do. Small whole numbers give ties.
        rent, area = draw.integers(1, 12, 2).tolist()
        distance = 30 - rent + area if n % 3 == 0 else int(draw.integers(10, 40))
        rows.append((n % 3, "portal_a", str(n), "c", "casas" if n % 2 else "ph", "s", "$", float(rent), float(area), float(distance)))
    left_out = [(0, "portal_a", "x", "c", "ph", "s", money, rent, area, 0.0)
                for money, rent, area in [("USD", 1.0, 99.0), ("$", 0.0, 99.0), ("$", None, 99.0), ("$", 1.0, 0.0), ("$", 1.0, None)]]
    unknown = (9, "portal_z", "far", "c", "ph", None, "$", 5.0, 5.0, None)
    got = M.best_offers(spark.createDataFrame(rows + left_out + [unknown], RESULTS), at_once).collect()
    assert sorted(r.id for r in got) == sorted([b[2] for b in rows if not any(beats(a, b) for a in rows)] + ["far"])
    assert [tuple(r) for r in got if r.id == "far"] == [(9, "portal_z", "far", "c", "ph", None, 5.0, 5.0, None)]
