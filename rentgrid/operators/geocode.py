"""Geocoding: query strings, the stored address book and coordinate lookup.

Coordinates come from the address book (stored geocoder answers), joined on
the exact query string. Lookups of one query are shared by every listing
using it, so each distinct query is resolved once, and a listing never picks
up another listing's coordinates through a shared id.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.config import COUNTRY, MISSING, PORTALS
from rentgrid.functions.geodesic import distance_km
from rentgrid.functions.sqltext import fold_ascii as fold_ascii_sql
from rentgrid.functions.sqltext import lit


def _blank_missing_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR lower({c}) = {lit(MISSING.lower())} THEN '' ELSE {c} END"


def geocode_query_sql(endereco="endereco", bairro="bairro", cidade="cidade", estado="estado",
                      country: str = COUNTRY) -> str:
    """``address,neighbourhood,city,province,country`` with missing parts blank,
    the city folded to ASCII lower case, and ',,' replaced by ',' in one pass."""
    city = f"lower({fold_ascii_sql(_blank_missing_sql(cidade))})"
    joined = (f"concat_ws(',', {_blank_missing_sql(endereco)}, {_blank_missing_sql(bairro)}, {city}, "
              f"coalesce({estado}, ''), {lit(country)})")
    return f"replace({joined}, ',,', ',')"


def geocode_query(endereco="endereco", bairro="bairro", cidade="cidade", estado="estado",
                  country: str = COUNTRY) -> Column:
    return F.expr(geocode_query_sql(endereco, bairro, cidade, estado, country))


def address_book_upsert(address_book: DataFrame) -> DataFrame:
    """One current answer per exact query string.

    The latest answer wins; among answers of the same instant, one with both
    coordinates, then the smallest latitude, then longitude. Ranking with
    ``row_number() = 1`` plans as a window group limit that keeps one row per
    query on the map side, so a query answered very often does not skew.
    """
    order = [
        F.col("resolved_at").desc(),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).desc(),
        F.col("latitude").asc_nulls_last(),
        F.col("longitude").asc_nulls_last(),
    ]
    w = Window.partitionBy("geo_query").orderBy(*order)
    ranked = address_book.withColumn("_rn", F.row_number().over(w))
    return ranked.where("_rn = 1").select("geo_query", "latitude", "longitude", "resolved_at")


def address_book_conflicts(address_book: DataFrame) -> DataFrame:
    """Queries that received more than one distinct answer (NULL equals NULL)."""
    out = address_book.groupBy("geo_query").agg(
        F.count_distinct(F.struct("latitude", "longitude")).alias("answers"),
        F.count(F.lit(1)).alias("rows"),
        F.min("resolved_at").alias("first_resolved"),
        F.max("resolved_at").alias("last_resolved"),
    )
    return out.where(F.col("answers") > 1)


SALTS = 16


def row_salt() -> Column:
    """Part of a listing row, from its id, so reruns deal rows alike."""
    return F.pmod(F.xxhash64("id"), F.lit(SALTS))


def attach_coordinates(rows: DataFrame, answers: DataFrame, query: str = "geo_query") -> DataFrame:
    """Left join of rows to current answers on the exact query string.

    Every input row appears once (answers are unique per query). Many listings of
    a town share one query, so rows are dealt over ``SALTS`` parts and every answer
    is sent to each part.
    """
    a = answers.select(
        F.col("geo_query").alias("_q"), F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    base_cols = [c for c in rows.columns if c not in ("latitude", "longitude")]
    joined = rows.select(*base_cols).join(
        a, (F.col(query) == F.col("_q")) & (row_salt() == F.col("_salt")), "left")
    return joined.drop("_q", "_salt")


def geocode_worklist(query_rows: DataFrame, address_book: DataFrame) -> DataFrame:
    """Distinct queries that listings need and the address book lacks, with
    how many listing rows need each. Counting aggregates map-side first."""
    needed = query_rows.groupBy("geo_query").agg(F.count(F.lit(1)).alias("listings"))
    known = address_book.select("geo_query").distinct()
    return needed.join(known, "geo_query", "left_anti")


def geocode_outliers(query_rows: DataFrame, answers: DataFrame, municipalities: DataFrame,
                     max_km: float = 50.0) -> DataFrame:
    """Answers over ``max_km`` from the nearest town that their listings' city slug names.

    Queries of cities without a located town are left out, as there is nothing to
    compare them with. ``listings`` counts the distinct listings that an answer misplaces.
    """
    combination = ["geo_query", "cidade", "estado"]
    asked = query_rows.groupBy(*combination).agg(F.count_distinct("base", "id").alias("listings"))
    located = answers.where("latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL").select(
        "geo_query", "latitude", "longitude")
    towns = municipalities.select(
        F.translate("municipio_tratado", " ", "-").alias("cidade"), F.col("provincia_tratada").alias("estado"),
        F.col("latitude_municipio").alias("town_lat"), F.col("longitude_municipio").alias("town_lon"),
    ).where("town_lat IS NOT NULL AND town_lon IS NOT NULL")
    pairs = asked.join(located, "geo_query").join(towns, ["cidade", "estado"])
    far = pairs.withColumn("km", distance_km("latitude", "longitude", "town_lat", "town_lon"))
    nearest = far.groupBy(*combination, "latitude", "longitude", "listings").agg(F.min("km").alias("distance_km"))
    return nearest.where(F.col("distance_km") > max_km).select(
        *combination, "latitude", "longitude", "distance_km", "listings")


def geocode_coverage(query_rows: DataFrame, address_book: DataFrame) -> DataFrame:
    """Per portal: distinct bronze ids, ids with a stored answer, ids with usable
    coordinates, and the answered share in percent."""
    current = address_book_upsert(address_book).select(
        F.col("geo_query").alias("_q"),
        (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_located"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"),
    )
    rows = query_rows.where(F.col("id").isNotNull()).select("base", "id", "geo_query")
    flagged = rows.join(
        current, (F.col("geo_query") == F.col("_q")) & (row_salt() == F.col("_salt")), "left").select(
        "base", "id",
        F.col("_q").isNotNull().alias("answered"),
        F.coalesce(F.col("_located"), F.lit(False)).alias("located"),
    )
    per_id = flagged.groupBy("base", "id").agg(
        F.max(F.col("answered").cast("int")).alias("answered"),
        F.max(F.col("located").cast("int")).alias("located"),
    )
    out = per_id.groupBy("base").agg(
        F.count(F.lit(1)).alias("bronze_ids"),
        F.sum("answered").cast("long").alias("geocoded_ids"),
        F.sum("located").cast("long").alias("located_ids"),
    )
    pct = F.bround(F.try_divide(F.col("geocoded_ids"), F.col("bronze_ids")), 4) * 100
    out = out.select("base", "bronze_ids", "geocoded_ids", "located_ids", pct.alias("conversion_pct"))
    # A portal whose listings have no id still gets its row.
    portals = out.sparkSession.createDataFrame([(base,) for base in PORTALS], "base string")
    return portals.join(out, "base", "left").fillna(0, ["bronze_ids", "geocoded_ids", "located_ids"])


# ---------------------------------------------------------------- resolving new queries

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("geo_query", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)


def resolve_with_service(
    worklist: DataFrame,
    lookup: Callable[[str], tuple[float | None, float | None]],
    max_attempts: int = 5,
    backoff_seconds: float = 1.0,
    concurrency: int | None = None,
) -> DataFrame:
    """Ask a geocoding service for each work-list query, with retries.

    ``lookup(query)`` returns ``(latitude, longitude)``; a missing value or an
    exception counts as a failed attempt, followed by a linear back-off
    (1, 2, ... times ``backoff_seconds``). After ``max_attempts`` the answer is
    stored with NULL coordinates, so the query leaves the work list.
    ``concurrency`` bounds the number of tasks calling the service at once.
    Callers should write the result to the address book before joining it,
    so that a recomputed stage never repeats calls.
    """
    queries = worklist.select("geo_query")
    if concurrency:
        queries = queries.repartition(concurrency, "geo_query")

    def resolve(batches):
        for pdf in batches:
            rows = []
            for q in pdf["geo_query"]:
                lat = lon = None
                attempt = 0
                for attempt in range(1, max_attempts + 1):
                    try:
                        lat, lon = lookup(q)
                    except Exception:
                        lat = lon = None
                    if lat is not None and lon is not None:
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff_seconds * attempt)
                ok = lat is not None and lon is not None
                rows.append((q, lat if ok else None, lon if ok else None, pd.Timestamp.now(tz="UTC"), attempt))
            yield pd.DataFrame(rows, columns=[f.name for f in ANSWER_SCHEMA.fields])

    return queries.mapInPandas(resolve, ANSWER_SCHEMA)


def resolve_by_place(worklist: DataFrame, places: DataFrame) -> DataFrame:
    """Offline resolver: answer a query that names only a town with the town's centroid.

    ``places`` has ``place`` (folded lower-case name), ``province`` (normalised) and
    the centroid. Queries carry towns as slugs, so names are matched as slugs. A
    query with an address or a neighbourhood is left open: a centroid would put all
    of a town's listings in one false place. So are queries of unknown towns.
    """
    parts = F.split("geo_query", ",")
    n = F.size(parts)
    keyed = worklist.where(F.col("geo_query").rlike("^,[^,]+,[^,]+,[^,]+$")).select(
        "geo_query",
        F.get(parts, n - 3).alias("_city"),
        F.get(parts, n - 2).alias("_province"),
    )
    p = places.select(
        F.regexp_replace(F.trim("place"), " +", "-").alias("_city"), F.col("province").alias("_province"),
        F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"),
    ).dropDuplicates(["_city", "_province"])
    out = keyed.join(p, ["_city", "_province"])
    return out.select(
        "geo_query", "latitude", "longitude",
        F.current_timestamp().alias("resolved_at"),
        F.lit(1).alias("attempts"),
    )
