"""Bronze and silver listing layers.

bronze: one typed row per card (portal A keeps the first row per capture day,
        listing id, type and address);
silver: bronze rows with an id, plus coordinates, landmark distances and a
        normalised neighbourhood, one row per capture day, id, city, type and
        address.

Keep-first choices are made by explicit order columns (page fetch instant,
page URL, card position), never by row order, so results do not depend on
partitioning. ``row_number() = 1`` over the key plans as a window group limit
that keeps one row per key inside each map task before the shuffle, so a key
repeated across many pages does not skew the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.config import MISSING, NO_DISTANCE, PORTAL_A, PORTAL_Z
from rentgrid.functions.geodesic import landmark_columns, landmark_distances
from rentgrid.functions.sqltext import lit
from rentgrid.functions.sqltext import normalize_name as normalize_name_sql
from rentgrid.operators import fields
from rentgrid.operators.gazetteer import with_province
from rentgrid.operators.geocode import address_book_upsert, attach_coordinates, geocode_query_sql

# Columns carried with bronze rows to order keep-first choices.
SOURCE_COLUMNS = ["src_fetched_at", "src_url", "card_pos"]


def keep_first(df: DataFrame, key: list, order: list) -> DataFrame:
    """One row per key: the first by ``order`` (NULL keys group together)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def keep_first_sql(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``keep_first`` with key and order given as SQL text; leaves ``_rn`` (always 1)
    for the caller's final projection to drop."""
    rn = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}) AS _rn"
    return df.selectExpr("*", rn).where("_rn = 1")


CAPTURE_DATE_SQL = "to_date(substr(data, 1, 10))"
SOURCE_ORDER = ["src_fetched_at", "src_url", "card_pos"]


def _typed_cards(cards: DataFrame, portal: str) -> DataFrame:
    """Cards of one portal with typed fields and the page's columns."""
    own = cards.where(f"base = {lit(portal)} AND NOT (id <=> {lit(MISSING)})")
    keep = ["id", "base", "tipo_imovel", "cidade", "data", "ano", "mes", "dia",
            "fetched_at AS src_fetched_at", "url AS src_url", "card_pos"]
    typed = own.selectExpr(*keep, *fields.select_sql(fields.all_fields_sql(portal)))
    return typed.selectExpr("*", f"{fields.total_rent_sql()} AS valor_total_aluguel")


def bronze_a(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Portal A bronze: first row per capture day, id, type and address."""
    typed = with_province(_typed_cards(cards, PORTAL_A.base), gazetteer)
    first = keep_first_sql(typed, [CAPTURE_DATE_SQL, "id", "tipo_imovel", "endereco"], SOURCE_ORDER)
    return first.select(*schemas.BRONZE_A_COLUMNS, *SOURCE_COLUMNS)


def bronze_z(cards: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Portal Z bronze: one row per card shown (no deduplication)."""
    typed = with_province(_typed_cards(cards, PORTAL_Z.base), gazetteer)
    return typed.select(*schemas.BRONZE_Z_COLUMNS, *SOURCE_COLUMNS)


def with_geo_query(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr("*", f"{geocode_query_sql()} AS geo_query")


def silver(bronze: DataFrame, address_book: DataFrame, answers: DataFrame | None = None) -> DataFrame:
    """Enrich bronze rows with an id: coordinates from the current address-book
    answer of their query, landmark distances (9999.0 unless both coordinates
    are present), normalised neighbourhood; then the first row per capture
    day, id, city, type and address.

    Deduplication comes first (it does not depend on coordinates), so the
    address-book join and the distance solver only see the rows that are kept.
    """
    portal_cols = [c for c in bronze.columns if c not in SOURCE_COLUMNS]
    rows = bronze.where("id IS NOT NULL")
    kept = keep_first_sql(rows, [CAPTURE_DATE_SQL, "id", "cidade", "tipo_imovel", "endereco"], SOURCE_ORDER)
    kept = kept.selectExpr("*", f"{geocode_query_sql()} AS geo_query")
    current = answers if answers is not None else address_book_upsert(address_book)
    first = attach_coordinates(kept, current)
    with_d = first.select("*", landmark_distances(F.col("latitude"), F.col("longitude")).alias("_d"))
    both = "latitude IS NOT NULL AND longitude IS NOT NULL"
    exprs = {c: f"`{c}`" for c in portal_cols}
    exprs["bairro"] = normalize_name_sql("bairro")
    exprs.update(latitude="latitude", longitude="longitude", coordenadas="array(latitude, longitude)")
    for n in landmark_columns():
        exprs[n] = f"CASE WHEN {both} THEN _d.{n} ELSE {NO_DISTANCE!r}D END"
    exprs.update({c: c for c in SOURCE_COLUMNS})
    order = [*portal_cols, *schemas.GEO_COLUMNS, *SOURCE_COLUMNS]
    return with_d.selectExpr(*[f"{exprs[c]} AS `{c}`" for c in order])


def public(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop internal ordering columns."""
    return df.select(*columns)


def common_columns(*frames: DataFrame) -> list[str]:
    """Columns all inputs share, in the first input's order."""
    if not frames:
        raise ValueError("at least one input is required")
    shared = set(frames[0].columns)
    for f in frames[1:]:
        shared &= set(f.columns)
    return [c for c in frames[0].columns if c in shared]


def union_common(*frames: DataFrame) -> DataFrame:
    """Bag union of any number of inputs over the columns they all share."""
    cols = common_columns(*frames)
    out = frames[0].select(*cols)
    for f in frames[1:]:
        out = out.unionByName(f.select(*cols))
    return out
