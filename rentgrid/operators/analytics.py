"""Market and data-quality reports over the listing layers.

All are grouped aggregations with map-side partial aggregation. Windows run over
the days of one listing series or the weeks of one property type, so their size is
bounded by the time covered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentgrid.config import MISSING, PESO, PORTAL_A, PORTAL_Z
from rentgrid.functions.sqltext import normalize_name as normalize_name_sql
from rentgrid.operators.pages import capture_date, local_time

SERIES_KEY = ["base", "id", "cidade", "tipo_imovel", "endereco"]


def listing_lifecycle(silver_rows: DataFrame, as_of) -> DataFrame:
    """First and last capture day, and days seen, per portal listing."""
    d = capture_date()
    out = silver_rows.groupBy("base", "id").agg(
        F.min(d).alias("first_seen"),
        F.max(d).alias("last_seen"),
        F.count_distinct(d).cast("int").alias("days_seen"),
    )
    return out.withColumn("still_listed", F.col("last_seen") == F.lit(as_of))


def rent_changes(silver_rows: DataFrame) -> DataFrame:
    """Rows whose asking rent differs from the series' previous capture day."""
    rows = silver_rows.select(*SERIES_KEY, capture_date().alias("capture_date"), "aluguel_moeda", "aluguel_valor")
    w = Window.partitionBy(*SERIES_KEY).orderBy("capture_date")
    prev = rows.select(
        "*",
        F.lag("capture_date").over(w).alias("previous_date"),
        F.lag("aluguel_moeda").over(w).alias("old_moeda"),
        F.lag("aluguel_valor").over(w).alias("old_valor"),
    )
    changed = prev.where(
        F.col("previous_date").isNotNull()
        & ~(F.col("old_moeda").eqNullSafe(F.col("aluguel_moeda")) & F.col("old_valor").eqNullSafe(F.col("aluguel_valor")))
    )
    return changed.select(
        *SERIES_KEY, "capture_date", "previous_date", "old_moeda", "old_valor",
        F.col("aluguel_moeda").alias("new_moeda"), F.col("aluguel_valor").alias("new_valor"),
    )


def listing_price_history(silver_rows: DataFrame) -> DataFrame:
    """Every price of each listing, with the first, last and number of days it was seen.

    A price is rent and fees with their currencies, as stored. One that returns after
    another keeps its single row.
    """
    day = capture_date()
    return silver_rows.groupBy(
        "base", "id", "aluguel_moeda", "aluguel_valor", "expensas_moeda", "expensas_valor"
    ).agg(F.min(day).alias("first_seen"), F.max(day).alias("last_seen"),
          F.count_distinct(day).cast("int").alias("days_seen"))


def portal_overlap(silver_rows: DataFrame) -> DataFrame:
    """Listings whose address, city and type both portals have on one day.

    ``matches`` counts the other portal's distinct ids there. Portal Z writes addresses
    with capitals and ' al'; both are dropped, as in portal A's, before comparing.
    """
    place = ["capture_date", "cidade", "tipo_imovel", "address_key"]
    plain = f"if(base = '{PORTAL_Z.base}', replace(lower(endereco), ' al', ''), endereco)"
    shown = (
        silver_rows.withColumn("plain_address", F.expr(plain))
        .select(capture_date().alias("capture_date"), "cidade", "tipo_imovel",
                F.expr(normalize_name_sql("plain_address")).alias("address_key"), "base", "id")
        .where("address_key NOT IN ('', 'sem info')").distinct()
    )
    others = shown.groupBy(*place, "base").agg(F.count("*").alias("matches")).withColumn(
        "base", F.when(F.col("base") == PORTAL_A.base, PORTAL_Z.base).otherwise(PORTAL_A.base))
    return shown.join(others, [*place, "base"]).select(*place, "base", "id", "matches")


def search_result_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings in only one of two results of each saved search: ``entered`` or ``left``."""
    key = ["request_id", "base", "id"]
    either = before.select(*key, F.lit("left").alias("change")).unionAll(after.select(*key, F.lit("entered").alias("change")))
    return either.groupBy(*key).agg(F.min("change").alias("change"), F.max("change").alias("other")).where(
        "change = other").drop("other")


def rent_index(silver_rows: DataFrame) -> DataFrame:
    """Weekly peso rent index per property type that follows the same listings over time.

    A week's link is the geometric mean change of the listings priced in it and in the
    week before, so a changing mix of listings doesn't move the index. It starts at 100;
    weeks without prices or matches carry it on.
    """
    week = F.trunc(capture_date(), "week")
    priced = silver_rows.where((F.col("aluguel_moeda") == PESO) & (F.col("aluguel_valor") > 0))
    prices = priced.groupBy(*SERIES_KEY, week.alias("week_start")).agg(F.max_by("aluguel_valor", "data").alias("price"))
    earlier = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    follows = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    changes = prices.withColumn("change", F.when(follows, F.log(F.col("price") / F.lag("price").over(earlier))))
    weeks = changes.groupBy("tipo_imovel", "week_start").agg(
        F.count("change").alias("matched"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("change"))
    by_type = Window.partitionBy("tipo_imovel").orderBy("week_start")
    last = F.coalesce(F.date_sub(F.lead("week_start").over(by_type), 7), F.col("week_start"))
    level = weeks.withColumn("last", last).withColumn("level", F.sum("change").over(by_type))
    filled = level.withColumn("week", F.explode(F.expr("sequence(week_start, last, interval 7 days)")))
    own = F.col("week") == F.col("week_start")
    return filled.select(
        "tipo_imovel", F.col("week").alias("week_start"),
        F.when(own, F.col("matched")).otherwise(0).alias("matched"),
        F.when(own, F.exp("change")).otherwise(1.0).alias("link"),
        (100.0 * F.exp("level")).alias("index_value"),
    )


def shortlist_watch(silver_rows: DataFrame, picks: DataFrame, as_of: date) -> DataFrame:
    """Rent of each shortlisted listing when it was first picked and when last seen.

    ``still_listed`` tells whether it was seen on ``as_of``. The portal of a pick is ignored,
    as in shortlists.
    """
    picked = picks.groupBy("request_id", F.col("listing_id").alias("id")).agg(
        F.to_date(local_time(F.min("picked_at"))).alias("picked_on"))
    row = F.struct("cidade", "tipo_imovel", "endereco", "aluguel_moeda", "aluguel_valor")
    # One row a capture before picks multiply them.
    seen = silver_rows.groupBy("base", "id", "data").agg(F.min(row).alias("row"))
    then = F.when(capture_date() <= F.col("picked_on"), F.col("data"))
    watched = seen.join(picked, "id").groupBy("request_id", "base", "id", "picked_on").agg(
        F.max_by("row", then).alias("old"), F.max_by("row", "data").alias("new"), F.max("data").alias("data"))
    return watched.select(
        "request_id", "base", "id", "picked_on",
        F.col("old.aluguel_moeda").alias("old_moeda"), F.col("old.aluguel_valor").alias("old_valor"),
        F.col("new.aluguel_moeda").alias("new_moeda"), F.col("new.aluguel_valor").alias("new_valor"),
        capture_date().alias("last_seen"), (capture_date() == F.lit(as_of)).alias("still_listed"),
    )


def agency_listing_counts(current: DataFrame) -> DataFrame:
    """Distinct listings per portal and agency, and the agency's share of the portal."""
    per_agency = current.groupBy("base", "imobiliaria").agg(F.count_distinct("id").alias("listings"))
    per_portal = current.groupBy("base").agg(F.count_distinct("id").alias("_total"))
    out = per_agency.join(per_portal, "base")
    return out.select("base", "imobiliaria", "listings",
                      (F.col("listings") / F.col("_total")).alias("share"))


def neighbourhood_rent_stats(current: DataFrame) -> DataFrame:
    """Listing count and peso rent statistics per city, type and neighbourhood."""
    priced = (F.col("aluguel_moeda") == PESO) & (F.col("aluguel_valor") > 0)
    rent = F.when(priced, F.col("aluguel_valor"))
    per_m2 = F.when(priced & (F.col("area_util") > 0), F.col("aluguel_valor") / F.col("area_util"))
    return current.groupBy("cidade", "tipo_imovel", "bairro").agg(
        F.count_distinct("base", "id").alias("listings"),
        F.count(rent).alias("priced"),
        F.avg(rent).alias("rent_mean"),
        F.min(rent).alias("rent_min"),
        F.max(rent).alias("rent_max"),
        F.avg(per_m2).alias("rent_per_m2"),
    )


def rent_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of priced peso rents per city and type.

    ``percentile_approx`` keeps a bounded sketch per group (mergeable, so it
    aggregates map-side); with ``accuracy`` 10,000 the rank error is at most
    n/10,000, well inside 1% of n.
    """
    priced = current.where((F.col("aluguel_moeda") == PESO) & (F.col("aluguel_valor") > 0))
    out = priced.groupBy("cidade", "tipo_imovel").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("aluguel_valor", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "cidade", "tipo_imovel", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def distinct_listing_estimate(bronze_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing ids per capture day and portal."""
    return bronze_rows.groupBy(capture_date().alias("capture_date"), "base").agg(
        F.approx_count_distinct("id", rsd).alias("listings_est")
    )


def daily_listing_counts(bronze_rows: DataFrame) -> DataFrame:
    """Distinct listing ids and cards per capture day, portal, city and type."""
    return bronze_rows.groupBy(capture_date().alias("capture_date"), "base", "cidade", "tipo_imovel").agg(
        F.count_distinct("id").alias("listings"),
        F.count(F.lit(1)).alias("cards"),
    )


def portal_id_collisions(silver_a: DataFrame, silver_z: DataFrame) -> DataFrame:
    """Listing ids present on both portals, with each portal's silver row count."""
    a = silver_a.groupBy("id").agg(F.count(F.lit(1)).alias("rows_a"))
    z = silver_z.groupBy("id").agg(F.count(F.lit(1)).alias("rows_z"))
    return a.join(z, "id", "inner").select("id", "rows_a", "rows_z")


SKIP_FIELDS = {"base", "tipo_imovel", "cidade", "data", "ano", "mes", "dia"}


def _defaulted(name: str, dtype: T.DataType) -> F.Column:
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        hit = c == MISSING
        if name == "estado":
            hit = hit | (c == "")
    elif isinstance(dtype, T.ArrayType):
        hit = (F.size(c) == 1) & (F.get(c, 0) == MISSING)
    else:
        hit = c == 0.0
    return (c.isNull() | F.coalesce(hit, F.lit(False))).cast("long")


def field_default_rates(bronze_rows: DataFrame, base: str) -> DataFrame:
    """Share of one portal's bronze rows whose field fell back to a default,
    per capture day and field.

    Counts are aggregated wide (one sum per field, map-side) and only the small
    result is turned into one row per field.
    """
    fields = [f for f in bronze_rows.schema.fields if f.name not in SKIP_FIELDS]
    sums = bronze_rows.groupBy(capture_date().alias("capture_date")).agg(
        F.count(F.lit(1)).alias("cards"),
        *[F.sum(_defaulted(f.name, f.dataType)).alias(f"d_{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(*[F.struct(F.lit(f.name).alias("field"), F.col(f"d_{i}").alias("defaulted"))
                      for i, f in enumerate(fields)])
    long = sums.select("capture_date", "cards", F.inline(pairs))
    return long.select(
        "capture_date", F.lit(base).alias("base"), "field", "cards",
        F.col("defaulted").cast("long").alias("defaulted"),
        (F.col("defaulted") / F.col("cards")).alias("rate"),
    )
