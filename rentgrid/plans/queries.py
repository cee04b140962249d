"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds a lazy
plan from the stored tables; nothing is collected. Jobs about the current day
use ``AS_OF`` and read only that day's pages.
"""

from __future__ import annotations

from datetime import date, timedelta

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.config import PORTAL_A, PORTAL_Z
from rentgrid.functions.geodesic import with_landmark_distances
from rentgrid.functions.text import normalize_name as normalize_name_col
from rentgrid.operators import analytics as AN
from rentgrid.operators import fields as FL
from rentgrid.operators import gazetteer as GZ
from rentgrid.operators import geocode as GC
from rentgrid.operators import market as M
from rentgrid.operators import outputs as OUT
from rentgrid.operators import pages as P
from rentgrid.operators import search as S
from rentgrid.operators import valuation as V
from rentgrid.operators.listings import union_common
from rentgrid.plans.pipeline import AS_OF, ListingPipeline, current_pipeline
from rentgrid.sources.tables import Tables

log = logging.getLogger(__name__)

def _card_key():
    return ["url", "fetched_at", "base", F.col("card_pos").cast("int").alias("card_pos")]


def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).cards


# ---------------------------------------------------------------- pages


def url_parts(spark: SparkSession, folder: str) -> DataFrame:
    return P.url_parts(Tables(spark, folder).page_snapshots)


def result_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.result_counts(ListingPipeline(spark, folder).snapshots)


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_counts(ListingPipeline(spark, folder).snapshots)


def capture_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return P.capture_stamp(Tables(spark, folder).page_snapshots)


def page_table_build(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_table(ListingPipeline(spark, folder).snapshots)


def card_ids(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    cards = p.portal_cards(PORTAL_A.base, deal=False).unionByName(p.portal_cards(PORTAL_Z.base, deal=False))
    return cards.select(*_card_key(), "id")


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    return P.crawl_frontier(ListingPipeline(spark, folder).pages)


def seed_urls(spark: SparkSession, folder: str) -> DataFrame:
    return P.seed_urls(Tables(spark, folder).search_requests)


def crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    return P.crawl_health(ListingPipeline(spark, folder).snapshots)


def extraction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return P.extraction_rejects(ListingPipeline(spark, folder).snapshots)


# ---------------------------------------------------------------- card fields


def rent_fields(spark: SparkSession, folder: str) -> DataFrame:
    cards = _cards(spark, folder)
    typed = cards.select(*_card_key(), *[c.alias(n) for n, c in FL.rent_fields().items()])
    return typed.withColumn("valor_total_aluguel", FL.total_rent())


def features_a(spark: SparkSession, folder: str) -> DataFrame:
    cards = ListingPipeline(spark, folder).portal_cards(PORTAL_A.base)
    return cards.select(*_card_key(), *[c.alias(n) for n, c in FL.features_a().items()])


def features_z(spark: SparkSession, folder: str) -> DataFrame:
    cards = ListingPipeline(spark, folder).portal_cards(PORTAL_Z.base)
    return cards.select(*_card_key(), *[c.alias(n) for n, c in FL.features_z().items()])


def address_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(
        *_card_key(), FL.address().alias("endereco"), FL.neighbourhood().alias("bairro")
    )


def publisher_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(*_card_key(), FL.publisher().alias("imobiliaria"))


def photo_fields(spark: SparkSession, folder: str) -> DataFrame:
    cards = ListingPipeline(spark, folder).portal_cards(PORTAL_A.base)
    return cards.select(*_card_key(), FL.photo_count().alias("num_fotos"), FL.photo_list().alias("fotos"))


def listing_links(spark: SparkSession, folder: str) -> DataFrame:
    return _cards(spark, folder).select(
        *_card_key(), FL.listing_url().alias("listing_url"), FL.whatsapp().alias("wsp")
    )


def card_text(spark: SparkSession, folder: str) -> DataFrame:
    text = FL.card_text()
    return _cards(spark, folder).select(
        *_card_key(), *[text[n].alias(n) for n in ("titulo", "descricao", "desconto_aluguel", "destaque", "card_points")]
    )


def normalize_name(spark: SparkSession, folder: str) -> DataFrame:
    names = _cards(spark, folder).select(FL.neighbourhood().alias("bairro")).distinct()
    return names.select("bairro", normalize_name_col("bairro").alias("normalized"))


def geocode_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = ListingPipeline(spark, folder).bronze_with_queries()
    return rows.select("base", "id", "data", "endereco", "bairro", "cidade", "estado", "geo_query")


def field_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return AN.field_default_rates(p.bronze_a, PORTAL_A.base).unionByName(
        AN.field_default_rates(p.bronze_z, PORTAL_Z.base)
    )


# ---------------------------------------------------------------- gazetteer


def provinces_load(spark: SparkSession, folder: str) -> DataFrame:
    return GZ.provinces_load(Tables(spark, folder).province_feed)


def municipalities_load(spark: SparkSession, folder: str) -> DataFrame:
    feed = Tables(spark, folder).municipality_feed
    empty = GZ.empty_municipality_responses(feed).count()
    log.info("latest municipality responses without rows: %d", empty)
    return GZ.municipalities_load(feed).drop("pos")


def departments_load(spark: SparkSession, folder: str) -> DataFrame:
    return GZ.departments_load(Tables(spark, folder).department_sheet)


def municipality_province_join(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).municipalities.drop("pos")


def department_province_join(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).departments.drop("sheet_file", "sheet_row")


def gazetteer_build(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).gazetteer


def province_lookup(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    cities = P.url_parts(p.distinct_snapshots.where(F.col("html").isNotNull()))
    return GZ.province_lookup(cities, p.gazetteer)


def town_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return GZ.town_suggestions(province_lookup(spark, folder), ListingPipeline(spark, folder).gazetteer)


def location_options(spark: SparkSession, folder: str) -> DataFrame:
    return GZ.location_options(ListingPipeline(spark, folder).gazetteer)


# ---------------------------------------------------------------- geography


def landmark_distances(spark: SparkSession, folder: str) -> DataFrame:
    coords = Tables(spark, folder).address_book.select("latitude", "longitude").distinct()
    return with_landmark_distances(coords)


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    return OUT.geo_points(current_pipeline(spark, folder).unified)


def nearest_landmark(spark: SparkSession, folder: str) -> DataFrame:
    return OUT.nearest_landmark(current_pipeline(spark, folder).unified)


# ---------------------------------------------------------------- layers


def bronze_build_a(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).bronze_a


def bronze_build_z(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).bronze_z


def silver_build_a(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).silver_a


def silver_build_z(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).silver_z


def unified_listings(spark: SparkSession, folder: str) -> DataFrame:
    return ListingPipeline(spark, folder).unified


# ---------------------------------------------------------------- geocoding


def address_book_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return GC.address_book_upsert(Tables(spark, folder).address_book)


def address_book_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return GC.address_book_conflicts(Tables(spark, folder).address_book)


def attach_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    rows = p.bronze_with_queries().where(F.col("id").isNotNull())
    located = GC.attach_coordinates(rows, p.answers)
    return located.select("base", "id", "cidade", "tipo_imovel", "endereco", "data",
                          "geo_query", "latitude", "longitude")


def geocode_worklist(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    rows = p.bronze_with_queries().where(F.col("id").isNotNull())
    return GC.geocode_worklist(rows, p.tables.address_book)


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return GC.geocode_coverage(p.bronze_with_queries(), p.tables.address_book)


# ---------------------------------------------------------------- searches


def _current(spark, folder):
    return current_pipeline(spark, folder)


def listing_scan(spark: SparkSession, folder: str) -> DataFrame:
    p = _current(spark, folder)
    return S.listing_scan(p.unified, p.tables.search_requests)


def _filtered_keys(spark, folder, predicate) -> DataFrame:
    p = _current(spark, folder)
    return S.filtered(p.unified, p.tables.search_requests, predicate).select(*S.KEY_COLUMNS)


def range_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered_keys(spark, folder, S.range_predicate())


def currency_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered_keys(spark, folder, S.currency_predicate())


def proximity_filter(spark: SparkSession, folder: str) -> DataFrame:
    return _filtered_keys(spark, folder, S.proximity_predicate())


def _search_results(spark, folder):
    p = _current(spark, folder)
    S.report_search_errors(p.tables.search_requests)
    return p, S.search_listings(p.unified, p.tables.search_requests)


def search_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _search_results(spark, folder)[1]


def search_summary(spark: SparkSession, folder: str) -> DataFrame:
    p, results = _search_results(spark, folder)
    return S.search_summary(results, p.tables.search_requests)


def summary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return S.summary_metrics(_current(spark, folder).unified)


NEAR_CAMPUS = S.SearchCriteria(
    portals=("portal_a", "portal_z"),
    cities=("rosario",),
    types=("departamentos", "casas"),
    ranges={"rent": (0.0, 300000.0), "dist_unr": (0.0, 3.0)},
)


def near_campus_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flats and houses in the landmark city within 3 km of the university at
    up to 300,000: distinct listings and mean rent, fees, rooms, bedrooms."""
    p = _current(spark, folder)
    results = S.search_listings(p.unified, NEAR_CAMPUS.to_frame(spark))
    return S.summary_metrics(results)


def shortlist_export(spark: SparkSession, folder: str) -> DataFrame:
    p, results = _search_results(spark, folder)
    return OUT.shortlist(results, p.tables.shortlist_picks)


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    markers = OUT.map_markers(_search_results(spark, folder)[1])
    return markers.drop("bairro")


def map_layers(spark: SparkSession, folder: str) -> DataFrame:
    return OUT.map_layers(OUT.map_markers(_search_results(spark, folder)[1]))


def _current_pairs(p: ListingPipeline) -> DataFrame:
    return p.unified.select("base", "cidade", "tipo_imovel").distinct()


def types_present(spark: SparkSession, folder: str) -> DataFrame:
    p = _current(spark, folder)
    triples = S.request_triples(p.tables.search_requests)
    return triples.join(_current_pairs(p), ["base", "cidade", "tipo_imovel"], "left_semi").select(
        "request_id", "base", "cidade", "tipo_imovel"
    )


def _missing_types(p: ListingPipeline) -> DataFrame:
    requests = p.tables.search_requests
    wanted = (
        requests.withColumn("base", F.explode(F.array_distinct("portals")))
        .withColumn("tipo_imovel", F.explode(F.array_distinct("types")))
        .select("request_id", "base", "tipo_imovel")
    )
    triples = S.request_triples(requests)
    present = triples.join(_current_pairs(p), ["base", "cidade", "tipo_imovel"], "left_semi").select(
        "request_id", "base", "tipo_imovel"
    )
    return wanted.join(present, ["request_id", "base", "tipo_imovel"], "left_anti")


def missing_types(spark: SparkSession, folder: str) -> DataFrame:
    return _missing_types(_current(spark, folder))


def refreshable_types(spark: SparkSession, folder: str) -> DataFrame:
    p = _current(spark, folder)
    missing = _missing_types(p)
    triples = S.request_triples(p.tables.search_requests)
    stored_cities = p.unified.select("base", "cidade").distinct()
    served = triples.join(stored_cities, ["base", "cidade"], "left_semi").select(
        "request_id", "base"
    ).distinct()
    with_pages = p.pages.where(F.col("imoveis") > 0).select("base", "cidade", "tipo_imovel").distinct()
    listed = triples.join(with_pages, ["base", "cidade", "tipo_imovel"], "left_semi").select(
        "request_id", "base", "tipo_imovel"
    )
    out = missing.join(listed, ["request_id", "base", "tipo_imovel"], "left_semi")
    return out.join(served, ["request_id", "base"], "left_semi").distinct()


# ---------------------------------------------------------------- reports


def portal_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return AN.portal_id_collisions(p.silver_a, p.silver_z)


def daily_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return AN.daily_listing_counts(union_common(p.bronze_a, p.bronze_z))


def listing_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return AN.listing_lifecycle(ListingPipeline(spark, folder).unified, AS_OF)


def rent_changes(spark: SparkSession, folder: str) -> DataFrame:
    return AN.rent_changes(ListingPipeline(spark, folder).unified)


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return AN.listing_price_history(ListingPipeline(spark, folder).unified)


def portal_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return AN.portal_overlap(ListingPipeline(spark, folder).unified)


def search_result_diff(spark: SparkSession, folder: str, from_day: date = AS_OF - timedelta(days=1),
                       to_day: date = AS_OF) -> DataFrame:
    """Listings that entered or left each saved search's results between two capture days."""
    before, after = (
        S.search_listings(p.unified, p.tables.search_requests)
        for p in (current_pipeline(spark, folder, day) for day in (from_day, to_day)))
    return AN.search_result_diff(before, after)


def rent_index(spark: SparkSession, folder: str) -> DataFrame:
    return AN.rent_index(ListingPipeline(spark, folder).unified)


def shortlist_watch(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return AN.shortlist_watch(p.unified, p.tables.shortlist_picks, AS_OF)


def geocode_outliers(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return GC.geocode_outliers(p.bronze_with_queries(), p.answers, p.municipalities)


def comparable_rents(spark: SparkSession, folder: str) -> DataFrame:
    return V.comparable_rents(_current(spark, folder).unified)


def rent_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return V.rent_estimates(ListingPipeline(spark, folder).unified, AS_OF)


def time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    return M.time_on_market(ListingPipeline(spark, folder).unified)


def rent_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return M.rent_shifts(ListingPipeline(spark, folder).unified)


def best_offers(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_offers(_search_results(spark, folder)[1])


def agency_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return AN.agency_listing_counts(_current(spark, folder).unified)


def neighbourhood_rent_stats(spark: SparkSession, folder: str) -> DataFrame:
    return AN.neighbourhood_rent_stats(_current(spark, folder).unified)


def rent_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return AN.rent_percentiles(_current(spark, folder).unified)


def distinct_listing_estimate(spark: SparkSession, folder: str) -> DataFrame:
    p = ListingPipeline(spark, folder)
    return AN.distinct_listing_estimate(union_common(p.bronze_a, p.bronze_z))

