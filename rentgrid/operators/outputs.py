"""Presentation outputs: map markers and layers, points, nearest landmark, shortlists."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.config import LANDMARKS
from rentgrid.functions.geodesic import landmark_columns

MARKER_KEY = ["request_id", "base", "id", "cidade", "tipo_imovel", "endereco"]


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("-"))


def map_markers(results: DataFrame) -> DataFrame:
    """One marker per search result with both coordinates: position, portal
    icon, popup (id, portal, address, agency, area, rooms, link) and tooltip
    (type, neighbourhood, rent, fees, total)."""
    located = results.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    popup = F.format_string(
        "ID: %s | Portal: %s | Endereço: %s | Imobiliária: %s | Área: %s m² | "
        "Dormitórios: %s | Ambientes: %s | Banheiros: %s | Link: %s",
        "id", "base", "endereco", "imobiliaria", _num("area_util"), _num("dormitorios"),
        _num("ambientes"), _num("banheiros"), "url",
    )
    tooltip = F.format_string(
        "%s | %s | Aluguel: %s %s | Expensas: %s %s | Total: %s",
        "tipo_imovel", "bairro", "aluguel_moeda", _num("aluguel_valor"),
        "expensas_moeda", _num("expensas_valor"), _num("valor_total_aluguel"),
    )
    cols = [c for c in MARKER_KEY if c in results.columns]
    return located.select(
        *cols, "latitude", "longitude", F.col("base").alias("icon"),
        popup.alias("popup"), tooltip.alias("tooltip"), "bairro",
    )


def map_layers(markers: DataFrame) -> DataFrame:
    """Markers grouped per search and neighbourhood: count and sorted ids.

    A layer lists every marker it draws, so its id list grows with the layer;
    the count is aggregated map-side and the list is built once per layer.
    """
    return markers.groupBy("request_id", "bairro").agg(
        F.count(F.lit(1)).alias("marker_count"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    )


def _decimal_text(c: Column) -> Column:
    """Decimal text of a double that reads back to the same value."""
    plain = c.cast("string")
    wide = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(plain.contains("E"), wide).otherwise(plain)


def geo_points(current: DataFrame) -> DataFrame:
    """Listings with both coordinates as WKT points (x = latitude, y = longitude)."""
    located = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    wkt = F.concat(F.lit("POINT ("), _decimal_text(F.col("latitude")), F.lit(" "),
                   _decimal_text(F.col("longitude")), F.lit(")"))
    return located.select(
        "base", "id", "cidade", "tipo_imovel", "endereco", "bairro", "latitude", "longitude",
        wkt.alias("wkt"),
    )


def nearest_landmark(current: DataFrame) -> DataFrame:
    """The closest landmark of each located listing; ties go to the earlier landmark."""
    located = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    options = F.array(*[
        F.struct(F.col(col).alias("d"), F.lit(i).alias("i"), F.lit(name).alias("name"))
        for i, ((name, _, _), col) in enumerate(zip(LANDMARKS, landmark_columns()))
    ])
    best = F.array_min(options)
    return located.select(
        "base", "id", "cidade", "tipo_imovel", "endereco",
        best["name"].alias("nearest"), best["d"].alias("distance_km"),
    )


def shortlist(results: DataFrame, picks: DataFrame) -> DataFrame:
    """Search results whose id was picked for that search (portal of the pick
    ignored; repeated picks count once), in the shortlist columns."""
    chosen = picks.select("request_id", F.col("listing_id").alias("id")).distinct()
    out = results.join(chosen, ["request_id", "id"], "left_semi")
    return out.select("request_id", *schemas.SHORTLIST_COLUMNS)


def write_shortlists(rows: DataFrame, path: str) -> str:
    """Write each search's shortlist as delimited text with a header, lists as JSON.

    Every export gets its own folder below ``path``, whose name is returned, so a
    shortlist that became empty leaves no older file among the new ones.
    """
    target = f"{path.rstrip('/')}/export-{uuid.uuid4().hex[:12]}"
    flat = rows.withColumn("coordenadas", F.to_json("coordenadas"))
    (flat.repartition("request_id").write.partitionBy("request_id")
     .option("header", True).csv(target))
    return target
