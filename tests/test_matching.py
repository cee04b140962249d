"""Flats shown on both portals, on ads made up for the tests."""

from math import log

import numpy as np

from rentgrid.functions.geodesic import vincenty_km
from rentgrid.operators import matching as M

AD = ("base string, id string, cidade string, tipo_imovel string, bairro string, aluguel_moeda string, aluguel_valor double, "
      "area_util double, ambientes double, banheiros double, latitude double, longitude double, note string")


def made_up_ads(n, seed):
    """``n`` ads of portal A in two towns, most with a changed copy on portal Z; some lack a place or a neighbourhood."""
    draw = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        town = k % 2
        lat, lon = -33.0 + town * 30 + draw.uniform(-0.01, 0.01), -60.0 + draw.uniform(-0.01, 0.01)
        rent, area = draw.uniform(100, 900), draw.uniform(20, 200)
        rooms, baths = draw.integers(1, 6), draw.integers(1, 4)
        place = f"b{k % 5}" if k % 7 else "Sem info"
        where = (lat, lon) if k % 11 else (None, None)
        rows.append(("portal_a", f"x{k}", f"c{town}", "casas", place, "$", rent, area, float(rooms), float(baths), *where, "n"))
        if k % 4:
            moved = tuple(v and v + draw.uniform(-0.0006, 0.0006) for v in where)
            rows.append(("portal_z", f"y{k}", f"c{town}", "casas", place, "$", rent * draw.uniform(0.95, 1.05), area * draw.uniform(0.95, 1.05),
                         float(rooms + (draw.random() < 0.1)), float(baths), *moved, "n"))
    return rows


def test_near_pairs_by_brute_force(spark):
    rows = made_up_ads(250, 1)
    got = sorted((r.id_a, r.id_z, r.one_portal, r.place is None) for r in M.near_pairs(spark.createDataFrame(rows, AD)).collect())
    expected = []
    for a in rows:
        for b in rows:
            if a[:2] < b[:2] and a[2] == b[2] and abs(log(a[6] / b[6])) < M.RATIO_REACH and abs(log(a[7] / b[7])) < M.RATIO_REACH:
                placed = a[10] is not None and b[10] is not None
                km = vincenty_km(*(np.array([v]) for v in (a[10], a[11], b[10], b[11])))[0] if placed else 9
                if a[4] == b[4] != "Sem info" or km < M.PLACE_REACH_KM:
                    expected.append((a[1], b[1], a[0] == b[0], not placed))
    assert got == sorted(expected) and {p[2] for p in got} == {True, False}


def test_copies_are_found_and_each_ad_shows_one_flat(spark):
    rows = made_up_ads(600, 2)
    odd = [("portal_z", "no rent", "c0", "casas", "b1", "$", None, 50.0, 1.0, 1.0, -33.0, -60.0, "n"),
           ("portal_a", "no area", "c0", "casas", None, None, 5.0, 0.0, None, None, None, None, None)]
    got = M.same_flats(spark.createDataFrame(rows + odd, AD)).collect()
    right = sum(r.id_a[1:] == r.id_z[1:] for r in got)
    copied = sum(r[0] == "portal_z" for r in rows)
    assert right > 0.9 * copied and len(got) - right < 0.05 * copied
    assert len({r.id_a for r in got}) == len({r.id_z for r in got}) == len(got)
    assert all(0.5 < r.probability <= 1 for r in got)
    # Two equal copies leave open which is meant.
    twins = [("portal_a", "x", "c", "ph", "b", "$", 5.0, 5.0, 1.0, 1.0, 1.0, 1.0, "n")]
    twins += [("portal_z", id, *twins[0][2:]) for id in ("first", "second")]
    found = {r.id_a for r in M.same_flats(spark.createDataFrame(rows + twins, AD)).collect()}
    assert "x" not in found and "x1" in found
    assert M.same_flats(spark.createDataFrame([], AD)).count() == 0


def test_one_row_per_ad(spark):
    rows = [("portal_a", "1", city, "casas", "b", "$", 1.0, 1.0, 1.0, 1.0, None, None, note) for city, note in [("d", "2nd"), ("c", "1st"), ("c", "1st")]]
    rows += [("portal_z", "1", *rows[0][2:]), ("portal_z", None, *rows[0][2:])]
    got = M.one_row_per_ad(spark.createDataFrame(rows, AD).withColumnRenamed("bairro", "endereco")).collect()
    assert sorted((r.base, r.id, r.cidade, r.note) for r in got) == [("portal_a", "1", "c", "1st"), ("portal_z", "1", "d", "2nd")]
