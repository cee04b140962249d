"""Towns whose spelling the gazetteer lacks, with spellings made up for the tests."""

import numpy as np

from rentgrid.operators.gazetteer import town_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def suggested(spark, cities, names):
    lookup = spark.createDataFrame([(c, "") for c in cities] + [("known", "p")], "cidade string, estado string")
    gazetteer = spark.createDataFrame([(n, "p") for n in names], "nome string, provincia string")
    return sorted((r.cidade, r.nome, r.edits) for r in town_suggestions(lookup, gazetteer).collect())


def test_nearest_names_only(spark):
    names = ["villa nueva", "villa nuez", "Núñez ", "abcd", "knowm", None, ""]
    got = suggested(spark, ["villa-nuva", "nunez", "abce", "far-from-all-of-them", ""], names)
    assert got == [("", "", 0), ("nunez", "Núñez ", 0), ("villa-nuva", "villa nueva", 1)]


def test_suggestions_by_brute_force(spark):
    draw = np.random.default_rng(5)
    word = lambda: "".join(draw.choice(list("abc"), draw.integers(3, 13)))
    cities, names = {word() for _ in range(150)}, {word() for _ in range(300)}
    expected = []
    for city in cities:
        near = [(edits(city, name), name) for name in names]
        least = min(near)[0]
        if least <= min(2, len(city) // 5):
            expected += [(city, name, n) for n, name in near if n == least]
    assert {e[2] for e in expected} == {0, 1, 2}
    assert suggested(spark, cities, names) == sorted(expected)
