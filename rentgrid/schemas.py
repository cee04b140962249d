"""Declared schemas of every input table and stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

from rentgrid.functions.html_cards import CARD_FIELDS


_ATOMS = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _split_top(text: str, sep: str = ",") -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def _type(text: str) -> T.DataType:
    text = text.strip()
    low = text.lower()
    if low in _ATOMS:
        return _ATOMS[low]
    if low.startswith("array<"):
        return T.ArrayType(_type(text[6:-1]))
    if low.startswith("struct<"):
        return T.StructType(
            [T.StructField(n.strip(), _type(t)) for n, t in
             (f.split(":", 1) for f in _split_top(text[7:-1]))]
        )
    raise ValueError(f"unsupported type {text!r}")


def ddl(text: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` text (no session needed)."""
    fields = []
    for item in _split_top(text):
        name, kind = item.split(None, 1)
        fields.append(T.StructField(name, _type(kind)))
    return T.StructType(fields)


SNAPSHOTS = ddl("url STRING, html STRING, status INT, fetched_at TIMESTAMP")

ADDRESS_BOOK = ddl(
    "geo_query STRING, latitude DOUBLE, longitude DOUBLE, resolved_at TIMESTAMP"
)

PROVINCE_FEED = ddl("body STRING, fetched_at TIMESTAMP")

MUNICIPALITY_FEED = ddl("province_id STRING, fetched_at TIMESTAMP, body STRING")

DEPARTMENT_SHEET = ddl(
    "nombre STRING, latitud DOUBLE, longitud DOUBLE, provincia STRING"
)

_RANGE = "STRUCT<lo: DOUBLE, hi: DOUBLE>"
SEARCH_REQUESTS = ddl(
    "request_id BIGINT, requested_at TIMESTAMP, portals ARRAY<STRING>, "
    "cities ARRAY<STRING>, types ARRAY<STRING>, rent_currencies ARRAY<STRING>, "
    "fee_currencies ARRAY<STRING>, "
    + ", ".join(
        f"{name} {_RANGE}"
        for name in (
            "area bathrooms rooms bedrooms rent fees dist_unr dist_provincial "
            "dist_baigorria dist_ninos dist_carrasco"
        ).split()
    )
)

SHORTLIST_PICKS = ddl(
    "pick_id BIGINT, request_id BIGINT, listing_id STRING, portal STRING, picked_at TIMESTAMP"
)

# JSON documents of the gazetteer downloads.
PROVINCE_DOC = ddl(
    "cantidad BIGINT, inicio BIGINT, total BIGINT, "
    "provincias ARRAY<STRUCT<id: STRING, nombre: STRING, centroide: STRUCT<lat: DOUBLE, lon: DOUBLE>>>"
)
MUNICIPALITY_DOC = ddl(
    "cantidad BIGINT, inicio BIGINT, total BIGINT, parametros STRUCT<provincia: ARRAY<STRING>>, "
    "municipios ARRAY<STRUCT<id: STRING, nombre: STRING, centroide: STRUCT<lat: DOUBLE, lon: DOUBLE>>>"
)

# One located card with its raw strings, as produced by the page reader.
CARD = ddl(", ".join(f"{name} {kind}" for name, kind in CARD_FIELDS))
PARSED_PAGE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("base", T.StringType()),
        T.StructField("header_text", T.StringType()),
        T.StructField("cards", T.ArrayType(CARD)),
    ]
)

PAGE_COLUMNS = (
    "cidade tipo_imovel imoveis base url status_code html data ano mes dia paginas".split()
)

BRONZE_A_COLUMNS = (
    "id base tipo_imovel estado cidade bairro endereco url descricao titulo "
    "aluguel_moeda aluguel_valor expensas_moeda expensas_valor valor_total_aluguel "
    "area_util antiguidade banheiros tipo_banheiro ambientes dormitorios orientacao "
    "garagens estado_propriedade tipo_local imobiliaria num_fotos fotos card_points wsp "
    "data ano mes dia"
).split()

BRONZE_Z_COLUMNS = (
    "id base tipo_imovel estado cidade bairro endereco url descricao titulo "
    "aluguel_moeda aluguel_valor desconto_aluguel expensas_moeda expensas_valor "
    "valor_total_aluguel area_total area_util ambientes dormitorios banheiros garagens "
    "destaque imobiliaria data ano mes dia"
).split()

GEO_COLUMNS = (
    "latitude longitude coordenadas distancia_unr distancia_hospital_provincial "
    "distancia_hospital_baigorria distancia_hospital_ninos distancia_hospital_carrasco"
).split()

SILVER_A_COLUMNS = BRONZE_A_COLUMNS + GEO_COLUMNS
SILVER_Z_COLUMNS = BRONZE_Z_COLUMNS + GEO_COLUMNS

# Columns both silvers share, in portal A's order.
UNIFIED_COLUMNS = [c for c in SILVER_A_COLUMNS if c in set(SILVER_Z_COLUMNS)]

# Unified columns without the long texts and date parts.
SHORTLIST_COLUMNS = [
    c for c in UNIFIED_COLUMNS if c not in ("descricao", "titulo", "ano", "mes", "dia")
]

# Bronze columns both portals share, in portal A's order.
BRONZE_SHARED_COLUMNS = [c for c in BRONZE_A_COLUMNS if c in set(BRONZE_Z_COLUMNS)]

# Columns that identify a listing row of one capture day.
LISTING_KEY = ["base", "id", "cidade", "tipo_imovel", "endereco"]
