"""Refresh, address book, coverage and joins on small tables made up for the tests."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import geocode as GC
from rentgrid.operators import pages as P
from rentgrid.plans import queries as q

NOON = dt.datetime(2026, 11, 30, 15, 0)


@pytest.fixture()
def two_cities(spark, small, scratch):
    """One listing is shown first under rosario, then under funes; only funes is searched for."""
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(small):
        if name.split(".")[0] not in ("page_snapshots", "search_requests"):
            os.symlink(os.path.join(small, name), os.path.join(folder, name))

    def page(city, minute, ids, kind="casas"):
        cards = "".join(f'<div><a data-item-card="{i}" href="/x">t</a></div>' for i in ids)
        html = f'<p class="listing-header__results">9 resultados</p><div class="listing__items">{cards}</div>'
        url = f"https://www.portal-a.example/{kind}/alquiler/{city}?pagina-1"
        return url, html, 200, NOON + dt.timedelta(minutes=minute)

    rows = [page("rosario", 0, [1, 2]), page("funes", 1, [1, 3]), page("funes", 2, [], "ph")]
    spark.createDataFrame(rows, "url string, html string, status int, fetched_at timestamp").write.parquet(
        os.path.join(folder, "page_snapshots.parquet"))
    requests = spark.read.parquet(os.path.join(small, "search_requests.parquet")).limit(1)
    (requests.withColumn("portals", F.array(F.lit("portal_a"))).withColumn("cities", F.array(F.lit("funes")))
     .withColumn("types", F.array(F.lit("casas"), F.lit("ph")))
     .write.parquet(os.path.join(folder, "search_requests.parquet")))
    return folder


@pytest.fixture()
def later_page(spark, two_cities):
    """Searches for both cities; the page of funes arrives by the second call, captured before the other."""
    path = os.path.join(two_cities, "page_snapshots.parquet")
    rows = spark.read.parquet(path).collect()
    requests = spark.read.parquet(os.path.join(two_cities, "search_requests.parquet")).collect()
    schema = spark.read.parquet(os.path.join(two_cities, "search_requests.parquet")).schema
    both = [r.asDict() | {"cities": ["rosario", "funes"]} for r in requests]
    spark.createDataFrame(both, schema).write.mode("overwrite").parquet(os.path.join(two_cities, "search_requests.parquet"))

    def store(funes):
        kept = [r.asDict() | {"fetched_at": NOON - dt.timedelta(hours=1) if "funes" in r.url else r.fetched_at}
                for r in rows if funes or "funes" not in r.url]
        spark.createDataFrame(kept, "url string, html string, status int, fetched_at timestamp").write.mode("overwrite").parquet(path)

    return store


def test_coverage_has_a_row_for_each_portal(spark):
    rows = spark.createDataFrame([("portal_a", "1", "a"), ("portal_z", None, "b")], "base string, id string, geo_query string")
    answers = spark.createDataFrame([("a", 1.0, None, NOON)],
                                    "geo_query string, latitude double, longitude double, resolved_at timestamp")
    got = {r.base: tuple(r)[1:] for r in GC.geocode_coverage(rows, answers).collect()}
    assert got == {"portal_a": (1, 1, 0, 100.0), "portal_z": (0, 0, 0, None)}


def test_one_query_of_most_listings_is_spread(spark):
    rows = spark.range(4000).selectExpr("cast(id as string) AS id", "if(id < 3900, 'town', cast(id as string)) AS geo_query")
    answers = spark.createDataFrame([("town", 1.0, 2.0)], "geo_query string, latitude double, longitude double")
    held = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        parts = (GC.attach_coordinates(rows, answers).where("latitude = 1").groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in held.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in parts) == 3900
    assert len(parts) > 1 and max(r["count"] for r in parts) < 3900 / 2


@pytest.mark.parametrize("job", [P.result_counts, P.page_counts, P.extraction_rejects, P.crawl_health, P.card_ids])
def test_markup_is_not_shuffled(spark, small, job):
    df = job(spark.read.parquet(os.path.join(small, "page_snapshots.parquet")))
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    assert shuffled and not any(re.search(r"\bhtml#", columns) for columns in shuffled)


def test_geocoder_is_asked_again_then_given_up(spark):
    work = spark.createDataFrame([("good",), ("bad",)], "geo_query string")

    def lookup(query):
        # Fails for one query as an unreachable service would.
        if query == "bad":
            raise TimeoutError
        return 1.0, 2.0

    got = {r.geo_query: (r.latitude, r.attempts) for r in GC.resolve_with_service(work, lookup, 3, 0.0).collect()}
    assert got == {"good": (1.0, 1), "bad": (None, 3)}


def test_towns_are_matched_by_slug_and_addresses_left_open(spark):
    work = spark.createDataFrame([(",san-lorenzo,santa fe,Argentina",), ("mitre 1,san-lorenzo,santa fe,Argentina",)], "geo_query string")
    towns = spark.createDataFrame([("san lorenzo", "santa fe", 1.0, 2.0)],
                                  "place string, province string, latitude double, longitude double")
    assert [(r.geo_query[0], r.latitude) for r in GC.resolve_by_place(work, towns).collect()] == [(",", 1.0)]


def test_types_are_either_present_or_missing(spark, mid):
    present = {(r.request_id, r.base, r.tipo_imovel) for r in q.types_present(spark, mid).collect()}
    missing = {(r.request_id, r.base, r.tipo_imovel) for r in q.missing_types(spark, mid).collect()}
    asked = spark.read.parquet(os.path.join(mid, "search_requests.parquet")).collect()
    wanted = {(r.request_id, b, t) for r in asked if r.cities for b in r.portals for t in r.types}
    assert not present & missing and present | missing == wanted
