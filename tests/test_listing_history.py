"""Price history, portal overlap and result changes on rows made up for the tests."""

import datetime as dt

import pytest

from rentgrid.operators import analytics as AN
from rentgrid.operators import geocode as GC

ROW = ("base string, id string, cidade string, tipo_imovel string, endereco string, data string, aluguel_moeda string, "
       "aluguel_valor double, expensas_moeda string, expensas_valor double")


def test_price_history_keeps_one_row_for_a_price_that_returns(spark):
    days = [(1, 100.0), (2, 100.0), (4, 120.0), (7, 100.0)]
    rows = [("portal_a", "1", "c", "t", "e", f"2026-11-0{d} 10:00:00", "Pesos", rent, "Pesos", 0.0) for d, rent in days]
    got = {r.aluguel_valor: (r.first_seen.day, r.last_seen.day, r.days_seen)
           for r in AN.listing_price_history(spark.createDataFrame(rows, ROW)).collect()}
    assert got == {100.0: (1, 7, 3), 120.0: (4, 4, 1)}


def test_overlap_compares_addresses_of_both_portals(spark):
    shown = [("portal_a", "1", "mitre 500"), ("portal_a", "2", "mitre 500"), ("portal_z", "9", "Mitre al 500"),
             ("portal_z", "8", "Sem info"), ("portal_a", "7", "sem info"), ("portal_a", "3", "other 1")]
    rows = [(b, i, "c", "t", e, "2026-11-01 10:00:00", None, None, None, None) for b, i, e in shown]
    got = sorted((r.id, r.matches) for r in AN.portal_overlap(spark.createDataFrame(rows, ROW)).collect())
    assert got == [("1", 1), ("2", 1), ("9", 2)]


def test_result_changes(spark):
    key = "request_id long, base string, id string"
    before = spark.createDataFrame([(1, "a", "x"), (1, "a", "y"), (1, "a", "y")], key)
    after = spark.createDataFrame([(1, "a", "y"), (1, "z", "x")], key)
    got = {tuple(r) for r in AN.search_result_diff(before, after).collect()}
    assert got == {(1, "a", "x", "left"), (1, "z", "x", "entered")}


def test_index_follows_the_same_listings(spark):
    # Mondays are 2, 9, 16 and 23 November; the week of the 16th has no price.
    prices = [("1", 3, 50.0), ("1", 5, 100.0), ("2", 3, 200.0), ("1", 10, 121.0), ("2", 10, 200.0), ("3", 10, 9000.0),
              ("1", 24, 500.0)]
    rows = [("portal_a", i, "c", "t", "e", f"2026-11-{d:02} 10:00:00", "$", rent, "$", 0.0) for i, d, rent in prices]
    got = [tuple(r)[1:] for r in AN.rent_index(spark.createDataFrame(rows, ROW)).orderBy("week_start").collect()]
    assert [(week.day, matched) for week, matched, _, _ in got] == [(2, 0), (9, 2), (16, 0), (23, 0)]
    assert [x for r in got for x in r[2:]] == pytest.approx([1.0, 100.0, 1.1, 110.0, 1.0, 110.0, 1.0, 110.0])


def test_shortlisted_listings_are_followed(spark):
    rows = [("portal_a", "1", "c", "t", e, f"2026-11-{d:02} 10:00:00", "$", rent, "$", 0.0)
            for e, d, rent in [("e", 3, 100.0), ("f", 3, 90.0), ("e", 9, 120.0)]]
    picks = [(1, "1", dt.datetime(2026, 11, 4, 2)), (1, "1", dt.datetime(2026, 11, 10)), (2, "1", dt.datetime(2026, 11, 2)),
             (2, "none", dt.datetime(2026, 11, 2))]
    watched = AN.shortlist_watch(spark.createDataFrame(rows, ROW),
                                 spark.createDataFrame(picks, "request_id long, listing_id string, picked_at timestamp"),
                                 dt.date(2026, 11, 9))
    got = {r.request_id: (r.picked_on.day, r.old_valor, r.new_valor, r.last_seen.day, r.still_listed) for r in watched.collect()}
    assert got == {1: (3, 100.0, 120.0, 9, True), 2: (1, None, 120.0, 9, True)}


def test_answers_far_from_every_town_of_the_name(spark):
    asked = [("near", "a", "1"), ("far", "a", "1"), ("far", "a", "1"), ("far", "a", "2"), ("far", "a", None)]
    rows = spark.createDataFrame([(g, "san-lorenzo", "santa fe", b, i) for g, b, i in asked],
                                 "geo_query string, cidade string, estado string, base string, id string")
    answers = spark.createDataFrame([("near", -32.7, -60.7), ("far", -34.7, -60.7)],
                                    "geo_query string, latitude double, longitude double")
    towns = spark.createDataFrame(
        [("san lorenzo", "santa fe", -32.75, -60.73), ("san lorenzo", "santa fe", -30.0, -60.0)],
        "municipio_tratado string, provincia_tratada string, latitude_municipio double, longitude_municipio double")
    got = GC.geocode_outliers(rows, answers, towns).collect()
    assert [(r.geo_query, r.listings, 200 < r.distance_km < 230) for r in got] == [("far", 2, True)]
