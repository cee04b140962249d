"""Gazetteer: provinces, municipalities and departments, and the city-to-province map.

The inputs are downloaded JSON documents and a department sheet. They are
small and of fixed size (a country's provinces and places), so the final
lookup is broadcast to the listing jobs; its size is bounded by the number of
places in the country, not by the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.config import EXTRA_LOCATIONS
from rentgrid.functions.sqltext import normalize_name as normalize_name_sql
from rentgrid.functions.text import lower_fold, normalize_name


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the latest ``fetched_at`` per key (ties: greatest body)."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("body").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def provinces_load(province_feed: DataFrame) -> DataFrame:
    """One row per province of the latest province document, ranked by id."""
    latest = province_feed.orderBy(F.col("fetched_at").desc(), F.col("body").desc()).limit(1)
    doc = latest.select(F.from_json("body", schemas.PROVINCE_DOC).alias("doc"))
    rows = doc.select(F.explode("doc.provincias").alias("p")).select(
        F.col("p.id").alias("id"),
        F.col("p.nombre").alias("provincia"),
        F.col("p.centroide.lat").alias("latitude"),
        F.col("p.centroide.lon").alias("longitude"),
    )
    # The province list has a few dozen rows; a global ordering is cheap.
    rank = F.row_number().over(Window.orderBy("id", "provincia"))
    return rows.select(rank.cast("int").alias("rank"), "id", "provincia", "latitude", "longitude")


def municipality_responses(municipality_feed: DataFrame) -> DataFrame:
    """The latest response per province, parsed (``doc`` NULL when malformed)."""
    latest = _latest(municipality_feed, ["province_id"])
    return latest.select(
        "province_id", "fetched_at", F.from_json("body", schemas.MUNICIPALITY_DOC).alias("doc")
    )


def municipalities_load(municipality_feed: DataFrame) -> DataFrame:
    """One row per municipality of the latest response of each province.

    Empty, malformed or municipality-less responses give no rows. ``pos`` is the
    municipality's position in its response (used for precedence).
    """
    docs = municipality_responses(municipality_feed)
    rows = docs.select(
        "doc.cantidad", "doc.parametros", F.posexplode("doc.municipios").alias("pos", "m")
    )
    return rows.select(
        F.col("m.id").alias("id_municipio"),
        F.col("m.nombre").alias("municipio"),
        F.col("m.centroide.lat").alias("latitude_municipio"),
        F.col("m.centroide.lon").alias("longitude_municipio"),
        F.get(F.col("parametros.provincia"), 0).alias("id_provincia"),
        F.col("cantidad").alias("municipios_provincia"),
        "pos",
    )


def empty_municipality_responses(municipality_feed: DataFrame) -> DataFrame:
    """Latest responses that give no municipality rows, for the load report."""
    docs = municipality_responses(municipality_feed)
    return docs.where(F.coalesce(F.size("doc.municipios"), F.lit(0)) <= 0).select(
        "province_id", "fetched_at"
    )


def departments_load(department_sheet: DataFrame) -> DataFrame:
    """Department sheet with lower-cased, unaccented (untrimmed) names."""
    extra = [c for c in ("sheet_file", "sheet_row") if c in department_sheet.columns]
    return department_sheet.select(
        lower_fold("nombre").alias("departamento"),
        F.col("latitud").alias("latitude_municipio"),
        F.col("longitud").alias("longitude_municipio"),
        lower_fold("provincia").alias("provincia"),
        *extra,
    )


def _unique_provinces(provinces: DataFrame, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("rank")
    return provinces.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def municipality_province_join(municipalities: DataFrame, provinces: DataFrame) -> DataFrame:
    """Municipalities with their province's name and centroid, plus normalised names."""
    p = _unique_provinces(provinces, "id").select(
        F.col("id").alias("_pid"),
        "provincia",
        F.col("latitude").alias("latitude_provincia"),
        F.col("longitude").alias("longitude_provincia"),
    )
    joined = municipalities.join(F.broadcast(p), municipalities["id_provincia"] == p["_pid"], "left")
    extra = [c for c in ("pos",) if c in municipalities.columns]
    return joined.select(
        "id_municipio", "municipio", "latitude_municipio", "longitude_municipio",
        "id_provincia", "provincia", "latitude_provincia", "longitude_provincia",
        "municipios_provincia",
        normalize_name("municipio").alias("municipio_tratado"),
        normalize_name("provincia").alias("provincia_tratada"),
        *extra,
    )


def department_province_join(departments: DataFrame, provinces: DataFrame) -> DataFrame:
    """Departments with the province whose folded name equals theirs."""
    p = provinces.withColumn("_folded", lower_fold("provincia"))
    p = _unique_provinces(p, "_folded").select(
        "_folded",
        F.col("id").alias("id_provincia"),
        F.col("latitude").alias("latitude_provincia"),
        F.col("longitude").alias("longitude_provincia"),
    )
    joined = departments.join(F.broadcast(p), departments["provincia"] == p["_folded"], "left")
    extra = [c for c in ("sheet_file", "sheet_row") if c in departments.columns]
    return joined.select(
        "departamento", "latitude_municipio", "longitude_municipio", "provincia",
        "id_provincia", "latitude_provincia", "longitude_provincia", *extra,
    )


def gazetteer_build(muni_joined: DataFrame, dept_joined: DataFrame) -> DataFrame:
    """One province per place name.

    Candidate pairs are (name, province) from municipalities, in province-id
    then response order, and from departments, in sheet order. A repeated pair
    keeps its first position; per name a municipality pair beats any department
    pair, and among pairs of one kind the one whose first position is last wins.
    """
    muni = muni_joined.select(
        F.col("municipio_tratado").alias("nome"),
        F.col("provincia_tratada").alias("provincia"),
        F.lit(1).alias("kind"),
        F.struct(F.col("id_provincia").alias("k1"), F.col("pos").cast("long").alias("k2")).alias("pos"),
    )
    dept = dept_joined.select(
        F.col("departamento").alias("nome"),
        "provincia",
        F.lit(0).alias("kind"),
        F.struct(F.col("sheet_file").alias("k1"), F.col("sheet_row").cast("long").alias("k2")).alias("pos"),
    )
    pairs = (
        muni.unionByName(dept)
        .where(F.col("nome").isNotNull())
        .groupBy("nome", "provincia", "kind")
        .agg(F.min("pos").alias("first_pos"))
    )
    best = pairs.groupBy("nome").agg(
        F.max_by(F.struct("provincia", "kind"), F.struct("kind", "first_pos")).alias("w")
    )
    return best.select(
        "nome",
        F.col("w.provincia").alias("provincia"),
        F.when(F.col("w.kind") == 1, F.lit("municipio")).otherwise(F.lit("departamento")).alias("source"),
    )


def build_gazetteer(province_feed, municipality_feed, department_sheet):
    """All gazetteer tables: (provinces, municipalities with province,
    departments with province, name-to-province)."""
    provinces = provinces_load(province_feed)
    muni = municipality_province_join(municipalities_load(municipality_feed), provinces)
    dept = department_province_join(departments_load(department_sheet), provinces)
    return provinces, muni, dept, gazetteer_build(muni, dept)


def slug_provinces(gazetteer: DataFrame) -> DataFrame:
    """City slug (name with spaces as hyphens) to province; the smallest name
    wins when several names give one slug."""
    slugged = gazetteer.select(F.replace("nome", F.lit(" "), F.lit("-")).alias("slug"), "nome", "provincia")
    return slugged.groupBy("slug").agg(F.min_by("provincia", "nome").alias("estado"))


def with_province(df: DataFrame, gazetteer: DataFrame, city: str = "cidade") -> DataFrame:
    """Add ``estado`` for each row's city slug; '' when the gazetteer lacks it.

    The slug map is bounded by the country's place names, so it is broadcast
    and the listing side is never shuffled for this lookup.
    """
    slugs = slug_provinces(gazetteer)
    joined = df.join(F.broadcast(slugs), df[city] == slugs["slug"], "left")
    return joined.select(*[df[c] for c in df.columns], F.coalesce(slugs["estado"], F.lit("")).alias("estado"))


def province_lookup(cities: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per distinct city slug with its province ('' when unknown)."""
    return with_province(cities.select("cidade").distinct(), gazetteer).select("cidade", "estado")


#: Edits between a city's spelling and a name that may be meant: this many, and one for each so many letters.
MOST_EDITS = 2
LETTERS_AN_EDIT = 5


def town_suggestions(lookup: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Gazetteer names nearest in spelling to each city of ``lookup`` that has no province.

    Case, accents and hyphens for spaces don't count. Two spellings at most two edits apart become
    equal by deleting up to two letters of each, so they are joined on what such deletions
    leave instead of comparing every city with every name.
    """
    def spelling(column: str) -> str:
        return f"replace({normalize_name_sql(column)}, ' ', '-')"

    def shorter(text: str, at: str) -> str:
        """The text without each of its letters in turn, and the text itself."""
        return f"transform(sequence(0, length({text})), {at} -> concat(left({text}, {at}), substring({text}, {at} + 2)))"

    left = f"explode(array_distinct(flatten(transform({shorter('spelling', 'i')}, s -> {shorter('s', 'j')})))) AS left_over"
    cities = lookup.where("estado = ''").selectExpr("cidade", f"{spelling('cidade')} AS spelling").selectExpr("cidade", "spelling AS written", left)
    names = gazetteer.where("nome IS NOT NULL").selectExpr("nome", "provincia", f"{spelling('nome')} AS spelling").selectExpr("*", left)
    met = cities.join(names, "left_over").select("cidade", "written", "nome", "provincia", "spelling").distinct()
    close = met.selectExpr("*", "levenshtein(written, spelling) AS edits").where(
        f"edits <= least({MOST_EDITS}, length(written) div {LETTERS_AN_EDIT})")
    nearest = F.min("edits").over(Window.partitionBy("cidade"))
    return close.withColumn("nearest", nearest).where("edits = nearest").select("cidade", "nome", "provincia", "edits")


def location_options(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer names as slugs plus the fixed extras, sorted by code point.

    Bounded by the number of place names; one ordered window is cheap.
    """
    spark = gazetteer.sparkSession
    names = gazetteer.select(F.replace("nome", F.lit(" "), F.lit("-")).alias("location"))
    extras = spark.createDataFrame([(x,) for x in EXTRA_LOCATIONS], "location string")
    allx = names.unionByName(extras)
    pos = F.row_number().over(Window.orderBy("location"))
    return allx.select(pos.cast("int").alias("pos"), "location")
