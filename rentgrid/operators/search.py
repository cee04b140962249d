"""Saved searches over current listings: scan, filters, summary figures.

A saved search names portals, cities and types, two currency lists and
eleven numeric ranges. Its (portal, city, type) triples are equi-joined to the
listings, so one plan answers every saved search at once; the filters are then
plain predicates over listing and search columns. The search side is tiny
next to the listings, and Spark's size estimate broadcasts it, leaving the
listings unshuffled.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.config import (
    DEFAULT_CURRENCIES,
    DISTANCE_DEFAULT,
    DISTANCE_RANGES,
    LANDMARK_CITY,
    PESO,
    VALUE_RANGES,
)
from rentgrid.operators.pages import capture_date

log = logging.getLogger(__name__)

KEY_COLUMNS = ["request_id", "base", "id", "cidade", "tipo_imovel", "endereco"]


def request_triples(requests: DataFrame) -> DataFrame:
    """One row per saved search and distinct (portal, city, type) it asks for,
    with the search's own columns."""
    return (
        requests.withColumn("base", F.explode(F.array_distinct("portals")))
        .withColumn("cidade", F.explode(F.array_distinct("cities")))
        .withColumn("tipo_imovel", F.explode(F.array_distinct("types")))
    )


def _scan(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return request_triples(requests).join(rows, ["base", "cidade", "tipo_imovel"], "inner")


def listing_scan(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Current rows of each search's portals, cities and types, with ``request_id``.

    Silver rows are unique per (portal, capture day, id, city, type, address),
    so the rows of one search are already distinct and no extra shuffle is
    needed to deduplicate them.
    """
    return _scan(rows, requests).select("request_id", *schemas.UNIFIED_COLUMNS)


def _bound(range_col: str, part: str, default: float) -> Column:
    return F.coalesce(F.col(range_col)[part], F.lit(default))


def range_predicate() -> Column:
    """All six inclusive value ranges of the search (defaults still filter)."""
    cond = F.lit(True)
    for column, range_col, (lo, hi) in VALUE_RANGES:
        cond = cond & F.col(column).between(_bound(range_col, "lo", lo), _bound(range_col, "hi", hi))
    return cond


def currency_predicate() -> Column:
    """Rent and fee currencies among the chosen ones (an empty choice means all four labels)."""
    defaults = F.array(*[F.lit(c) for c in DEFAULT_CURRENCIES])

    def chosen(c):
        return F.when(F.size(c) > 0, F.col(c)).otherwise(defaults)

    return F.coalesce(
        F.array_contains(chosen("rent_currencies"), F.col("aluguel_moeda"))
        & F.array_contains(chosen("fee_currencies"), F.col("expensas_moeda")),
        F.lit(False),
    )


def proximity_predicate(city: str = LANDMARK_CITY) -> Column:
    """Landmark distance ranges, applied to every row of a search naming ``city``."""
    lo_d, hi_d = DISTANCE_DEFAULT
    cond = F.lit(True)
    for column, range_col in DISTANCE_RANGES:
        cond = cond & F.col(column).between(_bound(range_col, "lo", lo_d), _bound(range_col, "hi", hi_d))
    return F.when(F.array_contains("cities", city), cond).otherwise(F.lit(True))


def filtered(rows: DataFrame, requests: DataFrame, predicate: Column) -> DataFrame:
    """Scan rows of each search that satisfy ``predicate`` over listing and search columns."""
    return _scan(rows, requests).where(predicate)


def search_listings(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer every saved search: scan, then ranges, currencies and landmark distances."""
    pred = range_predicate() & currency_predicate() & proximity_predicate()
    return filtered(rows, requests, pred).select("request_id", *schemas.UNIFIED_COLUMNS)


def requests_without_portal(requests: DataFrame) -> DataFrame:
    """Saved searches that name no portal: they cannot be answered."""
    return requests.where(F.coalesce(F.size("portals"), F.lit(0)) <= 0).select("request_id")


def report_search_errors(requests: DataFrame) -> list[int]:
    """Log searches without a portal as errors; returns their ids (bounded by
    the saved-search table, which is small)."""
    bad = [r.request_id for r in requests_without_portal(requests).collect()]
    for rid in bad:
        log.error("saved search %s names no portal; it gives no rows", rid)
    return bad


def _mean_1(c: Column) -> Column:
    return F.bround(F.avg(c), 1)


def summary_aggregates() -> list[Column]:
    """Distinct listings and the four headline means (1 decimal, halves to even)."""
    return [
        F.count_distinct("id").alias("imoveis"),
        _mean_1(F.when(F.col("aluguel_moeda") == PESO, F.col("aluguel_valor"))).alias("aluguel_medio"),
        _mean_1(F.when(F.col("expensas_moeda") == PESO, F.col("expensas_valor"))).alias("expensas_medio"),
        _mean_1(F.when(F.col("ambientes") > 0, F.col("ambientes"))).alias("ambientes_medio"),
        _mean_1(F.when(F.col("dormitorios") != 0, F.col("dormitorios"))).alias("dormitorios_medio"),
    ]


SUMMARY_COLUMNS = ["imoveis", "aluguel_medio", "expensas_medio", "ambientes_medio", "dormitorios_medio"]


def summary_metrics(rows: DataFrame) -> DataFrame:
    """One row of headline figures over ``rows``."""
    return rows.agg(*summary_aggregates()).select(*SUMMARY_COLUMNS)


def search_summary(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Headline figures per saved search; searches without results show 0 listings."""
    per = results.groupBy("request_id").agg(*summary_aggregates())
    out = requests.select("request_id").join(per, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce("imoveis", F.lit(0)).cast("long").alias("imoveis"),
        *SUMMARY_COLUMNS[1:],
    )


@dataclass(frozen=True)
class SearchCriteria:
    """A search given in code: lists, and (lo, hi) ranges where None keeps the default."""

    portals: tuple = ("portal_a", "portal_z")
    cities: tuple = ()
    types: tuple = ()
    rent_currencies: tuple = ()
    fee_currencies: tuple = ()
    ranges: dict = field(default_factory=dict)
    request_id: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        names = [f.name for f in schemas.SEARCH_REQUESTS.fields]
        row = {
            "request_id": self.request_id,
            "requested_at": None,
            "portals": list(self.portals),
            "cities": list(self.cities),
            "types": list(self.types),
            "rent_currencies": list(self.rent_currencies),
            "fee_currencies": list(self.fee_currencies),
        }
        for n in names[7:]:
            r = self.ranges.get(n)
            row[n] = None if r is None else {"lo": r[0], "hi": r[1]}
        return spark.createDataFrame([tuple(row[n] for n in names)], schemas.SEARCH_REQUESTS)
