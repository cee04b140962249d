"""What a listing's rent is worth: against its neighbours, and against an estimate from its attributes."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.session import stored

KEY = ["base", "id", "cidade", "tipo_imovel", "endereco"]
PRICED = "aluguel_moeda = '$' AND aluguel_valor > 0"

# WGS-84: equatorial radius in km, and squared eccentricity.
RADIUS_KM = 6378.137
ECCENTRICITY2 = 0.0066943799901413165

PEERS_WITHIN_KM = 1.0
#: Distinct places of one grid cell that are compared in one group; crowded cells are split.
CELL_PLACES = 2000


def in_space(latitude: str, longitude: str) -> dict[str, str]:
    """SQL for a place's position in km from the Earth's centre, along three axes."""
    normal = f"{RADIUS_KM}D / sqrt(1 - {ECCENTRICITY2}D * pow(sin(radians({latitude})), 2))"
    return {"x": f"{normal} * cos(radians({latitude})) * cos(radians({longitude}))",
            "y": f"{normal} * cos(radians({latitude})) * sin(radians({longitude}))",
            "z": f"{normal} * {1 - ECCENTRICITY2}D * sin(radians({latitude}))"}


def _near(a: str, b: str, within_km: float) -> str:
    """SQL for whether the distance on the ground, rounded to metres, is at most ``within_km``.

    The ground curves away from the straight line by the third power of its length
    over 24 squared radii: a thousandth of a millimetre in a kilometre, and the same on all
    of the ellipsoid to a twentieth of that.
    """
    line = f"sqrt(pow({a}.x - {b}.x, 2) + pow({a}.y - {b}.y, 2) + pow({a}.z - {b}.z, 2))"
    return f"{line} < {within_km + 0.0005 - within_km**3 / (24 * 6371.0**2)!r}D"


def comparable_rents(listings: DataFrame, within_km: float = PEERS_WITHIN_KM, cell_places: int = CELL_PLACES) -> DataFrame:
    """Rent per square metre of each listing, and its mean over listings of the type around it.

    Rows without a positive peso rent, an area or a place are left out. A listing's own rows are
    no peers of it. Without peers the mean and the ratio are null.

    Listings at one place are first summed. Places meet through a grid of cubes through the
    Earth, which works alike at all latitudes: a place is compared with those of its cube
    and the cubes around it. Cubes with many places are split into groups on both sides, so no
    task has to compare all places of a crowded centre.
    """
    rows = stored(
        listings.where(f"{PRICED} AND area_util > 0 AND latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL")
        .selectExpr(*KEY, "latitude", "longitude", "aluguel_valor / area_util AS rent_per_m2"), "comparable-listings")
    at = ["tipo_imovel", "latitude", "longitude"]
    side = within_km + 0.001
    places = rows.groupBy(*at).agg(F.count("*").alias("n"), F.sum("rent_per_m2").alias("total"))
    places = places.selectExpr("*", *(f"{sql} AS {c}" for c, sql in in_space("latitude", "longitude").items()))
    places = stored(places.selectExpr("*", *(f"cast(floor({c} / {side}D) AS long) AS c{c}" for c in "xyz")), "places")
    cube = ["tipo_imovel", "cx", "cy", "cz"]
    parts = places.groupBy(*cube).agg(F.expr(f"cast(ceil(count(*) / {cell_places}) AS int) AS parts"))

    def split(side_rows: DataFrame, own: str, other: str) -> DataFrame:
        dealt = side_rows.join(parts, cube).withColumn(own, F.expr("cast(pmod(xxhash64(latitude, longitude), parts) AS int)"))
        return dealt.withColumn(other, F.expr("explode(sequence(0, parts - 1))"))

    around = places.drop("n", "total")
    for c in "xyz":
        around = around.withColumn(f"c{c}", F.expr(f"explode(array(c{c} - 1, c{c}, c{c} + 1))"))
    met = split(around, "part_a", "part_b").alias("a").join(
        split(places, "part_b", "part_a").alias("b"),
        F.expr(" AND ".join(f"a.{c} = b.{c}" for c in [*cube, "part_a", "part_b"]) + f" AND {_near('a', 'b', within_km)}"))
    sums = met.groupBy(*(F.col(f"a.{c}") for c in at)).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    # The few rows of the listing itself, each with whether it lies within reach.
    own = Window.partitionBy("base", "id", "tipo_imovel")
    spaced = rows.withColumn("p", F.expr("struct(" + ", ".join(f"{sql} AS {c}" for c, sql in in_space("latitude", "longitude").items())
                                         + ", rent_per_m2)"))
    known = spaced.withColumn("own", F.collect_list("p").over(own)).withColumn(
        "own", F.expr(f"filter(own, o -> {_near('p', 'o', within_km)})"))
    compared = known.join(sums, at).selectExpr(
        *KEY, "rent_per_m2", "n - size(own) AS peers", "total - aggregate(own, 0D, (s, o) -> s + o.rent_per_m2) AS others")
    mean = "if(peers > 0, others / peers, null)"
    return compared.selectExpr(*KEY, "rent_per_m2", "peers", f"{mean} AS peer_rent_per_m2", f"rent_per_m2 / {mean} AS ratio")


# ---------------------------------------------------------------- estimates

#: Attributes are used in steps of 1/1024, so sums are whole numbers and alike in every run.
STEPS = 1024
#: How many listings the mean of all is worth when the mean of a city or type is taken.
GROUP_WEIGHT = 20
PENALTY = 10.0
GROUPS = (("tipo_imovel",), ("cidade",), ("cidade", "tipo_imovel"), ("cidade", "bairro"))
# Each attribute in its usual range; a missing one counts as 0 and is marked.
ATTRIBUTES = {
    "area": "ln(nullif(greatest(area_util, 0D), 0D))", "ambientes": "nullif(ambientes, 0D)", "dormitorios": "dormitorios",
    "banheiros": "nullif(banheiros, 0D)", "garagens": "garagens", "expensas": "if(expensas_moeda = '$', ln(nullif(greatest(expensas_valor, 0D), 0D)), null)",
    "centre": "ln(1 + distancia_unr)"}


def _whole(sql: str) -> str:
    return f"cast(round({STEPS} * ({sql})) AS long)"


def _with_inputs(rows: DataFrame, effects: dict[tuple[str, ...], DataFrame], mean: int) -> DataFrame:
    """``inputs`` of each row: one, attributes and whether they are known, and the usual rent of its groups."""
    for n, (group, known) in enumerate(effects.items()):
        rows = rows.join(known.withColumnRenamed("usual", f"usual_{n}"), list(group), "left")
    values = [str(STEPS)]
    for sql in ATTRIBUTES.values():
        values += [_whole(f"coalesce(least(greatest({sql}, 0D), 20D), 0D)"), _whole(f"if({sql} IS NULL, 1D, 0D)")]
    values += [f"coalesce(usual_{n}, {mean}L)" for n in range(len(effects))]
    return rows.withColumn("inputs", F.expr(f"array({', '.join(values)})"))


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over a batch of the products of every two columns, the rent last."""
    for batch in batches:
        if len(batch):
            inputs = batch.column("inputs").flatten().to_numpy().reshape(len(batch), -1)
            table = np.column_stack((inputs, batch.column("rent").to_numpy()))
            i, j = np.triu_indices(table.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array((table.T @ table)[i, j])], ["i", "j", "product"])


def rent_estimates(listings: DataFrame, as_of: date) -> DataFrame:
    """Estimated peso rent of each priced listing captured on ``as_of``.

    It is learned from the last price of each listing of earlier days that is not itself to be
    estimated: a linear model of the rent's logarithm over size, rooms, fees, distance to the
    university and the usual rents of the listing's type, city and neighbourhood. Tasks sum
    products of attributes, so only small tables of sums reach the driver. Estimates
    stay within the range of the rents learned from. Without such rows they are null.
    """
    day = F.to_date(F.substring("data", 1, 10))
    priced = stored(listings.where(PRICED).withColumn("day", day).where(F.col("day") <= F.lit(as_of)), "priced-listings")
    asked = priced.where(F.col("day") == F.lit(as_of))
    known = priced.where(F.col("day") < F.lit(as_of)).join(asked.select("base", "id").distinct(), ["base", "id"], "left_anti")
    # A listing that stays for weeks says no more about rents than one that goes at once.
    latest = Window.partitionBy("base", "id").orderBy(F.desc("day"), *KEY[2:], "aluguel_valor", "area_util")
    known = known.withColumn("row", F.row_number().over(latest)).where("row = 1")
    known = stored(known.withColumn("rent", F.expr(_whole("ln(aluguel_valor)"))), "learned-rents")
    n, total, low, high = known.agg(F.count("*"), F.sum("rent"), F.min("rent"), F.max("rent")).first()
    if not n:
        return asked.selectExpr(*KEY, "aluguel_valor", "cast(null AS double) AS estimate", "cast(null AS double) AS ratio")
    mean = round(total / n)
    effects = {group: known.groupBy(*group).agg(F.expr(
        f"cast(round((sum(rent) + {GROUP_WEIGHT * mean}L) / (count(*) + {GROUP_WEIGHT})) AS long) AS usual")) for group in GROUPS}
    learned = stored(_with_inputs(known, effects, mean).select("inputs", "rent"), "rent-inputs")
    sums = (learned.mapInArrow(_products, "i long, j long, product long")
            .groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("product")).collect())
    size = max(r.j for r in sums) + 1
    table = np.zeros((size, size))
    for r in sums:
        table[r.i, r.j] = table[r.j, r.i] = float(r["product"]) / STEPS**2
    # The penalty also settles attributes that never vary.
    weights = np.linalg.solve(table[:-1, :-1] + PENALTY * np.eye(size - 1), table[:-1, -1])
    log_rent = " + ".join(f"inputs[{k}] * {float(w)!r}D" for k, w in enumerate(weights))
    # Rents are skewed: the middle error, in steps of a 64th, is taken off, so half of all rents lie above their estimate.
    errors = sorted(learned.selectExpr(f"cast(round((rent - ({log_rent})) / 16) AS long) AS error").groupBy("error").count().collect())
    middle = errors[int(np.searchsorted(np.cumsum([r["count"] for r in errors]), n / 2))].error * 16
    estimate = f"exp(least({high}D, greatest({low}D, {middle} + {log_rent})) / {STEPS})"
    return (_with_inputs(asked, effects, mean).selectExpr(*KEY, "aluguel_valor", f"{estimate} AS estimate")
            .selectExpr("*", "aluguel_valor / estimate AS ratio"))
