"""Ads of two portals that show the same flat, although ids and addresses differ."""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.valuation import in_space
from rentgrid.session import stored

# Ads are compared if rents and areas differ by less than this logarithm, and they name one
# neighbourhood or lie this close.
RATIO_REACH = 0.1
PLACE_REACH_KM = 0.3
#: Buckets are this many reaches wide, so most ads need only their own.
BUCKET = 4

#: What speaks for or against one flat, as SQL over a pair ``a``, ``b``: levels from 0, null where unknown.
EVIDENCE = {
    "place": "if(km IS NULL, null, cast(least(floor(km / 0.05), 6) AS int))",
    "neighbourhood": "if(a.district = b.district, 0, 1)",
    "rent": "cast(floor(abs(a.log_rent - b.log_rent) / 0.025) AS int)",
    "area": "cast(floor(abs(a.log_area - b.log_area) / 0.025) AS int)",
    "rooms": "if(a.ambientes > 0 AND b.ambientes > 0, if(a.ambientes = b.ambientes, 0, 1), null)",
    "bathrooms": "if(a.banheiros > 0 AND b.banheiros > 0, if(a.banheiros = b.banheiros, 0, 1), null)",
}
LEVELS = {"place": 7, "neighbourhood": 2, "rent": 5, "area": 5, "rooms": 2, "bathrooms": 2}


def one_row_per_ad(listings: DataFrame) -> DataFrame:
    """One row for each portal and id: of the first city, then type, then address."""
    columns = [c for c in listings.columns if c not in ("base", "id")]
    rows = listings.where("id IS NOT NULL").groupBy("base", "id").agg(
        F.min_by(F.struct(*columns), F.struct("cidade", "tipo_imovel", "endereco")).alias("row"))
    return rows.select("base", "id", "row.*")


def near_pairs(ads: DataFrame) -> DataFrame:
    """Pairs of ads that may show one flat, each once, with their evidence.

    ``one_portal`` marks pairs within a portal. Ads meet in buckets of rent and area, and of
    neighbourhood or place, so that a crowded town or type is spread over many groups. The
    left ad looks into each bucket its reach touches, the right one lies in its own.
    """
    place = ", ".join(f"{sql} AS {c}" for c, sql in in_space("latitude", "longitude").items())
    known = stored(ads.where("aluguel_valor > 0 AND area_util > 0").selectExpr(
        "base", "id", "cidade", "tipo_imovel", "aluguel_moeda", "ambientes", "banheiros",
        "ln(aluguel_valor) AS log_rent", "ln(area_util) AS log_area",
        "if(lower(trim(bairro)) IN ('', 'sem info'), null, bairro) AS district",
        f"if(latitude IS NULL OR longitude IS NULL, null, struct({place})) AS at"), "compared-ads")
    numbers = {"rent_at": ("log_rent", RATIO_REACH), "area_at": ("log_area", RATIO_REACH),
               **{f"{c}_at": (f"at.{c}", PLACE_REACH_KM) for c in "xyz"}}

    def buckets(sides: str) -> dict[str, DataFrame]:
        def add(rows: DataFrame, names: list[str]) -> DataFrame:
            for name in names:
                value, reach = numbers[name]
                low, high = (f"cast(floor(({value} {sign} {reach}) / {BUCKET * reach}) AS long)" for sign in "-+")
                own = f"cast(floor({value} / {BUCKET * reach}) AS long)"
                rows = rows.withColumn(name, F.expr(f"explode(sequence({low}, {high}))" if sides == "all" else own))
            return rows

        money = add(known, ["rent_at", "area_at"])
        return {"district": money.where("district IS NOT NULL"), "place": add(money.where("at IS NOT NULL"), ["x_at", "y_at", "z_at"])}

    looking, lying = buckets("all"), buckets("own")
    same = ["cidade", "tipo_imovel", "aluguel_moeda", "rent_at", "area_at"]
    km = "sqrt(pow(a.at.x - b.at.x, 2) + pow(a.at.y - b.at.y, 2) + pow(a.at.z - b.at.z, 2))"
    close = (f"(a.base < b.base OR a.base = b.base AND a.id < b.id) AND abs(a.log_rent - b.log_rent) < {RATIO_REACH}"
             f" AND abs(a.log_area - b.log_area) < {RATIO_REACH}")
    # Ads of one neighbourhood have met there, so places add those that name others or none.
    joins = {"district": (["district"], "true"),
             "place": (["x_at", "y_at", "z_at"], f"{km} < {PLACE_REACH_KM} AND coalesce(a.district <> b.district, true)")}
    found = []
    for kind, (keys, condition) in joins.items():
        equal = " AND ".join(f"a.{c} = b.{c}" for c in [*same, *keys])
        met = looking[kind].alias("a").join(lying[kind].alias("b"), F.expr(f"{equal} AND {close} AND {condition}"))
        found.append(met.withColumn("km", F.expr(km)).selectExpr(
            "a.id AS id_a", "b.id AS id_z", "a.base = b.base AS one_portal", *(f"{sql} AS {c}" for c, sql in EVIDENCE.items())))
    return stored(found[0].unionByName(found[1]), "near-ads")


def match_weights(levels: np.ndarray, across: np.ndarray, within: np.ndarray, rounds: int = 200) -> tuple[float, list[np.ndarray]]:
    """Log odds that a pair across portals is one flat, and what each level of evidence adds to them.

    ``levels`` has a row for each combination of evidence (-1: unknown), with how many pairs across
    and within portals show it. A portal shows a flat once, so pairs within one tell how alike
    different flats are. How alike ads of one flat are is found by expectation maximisation.
    """
    def shares(weight: np.ndarray) -> list[np.ndarray]:
        # One pair more at each level keeps rare levels from deciding alone.
        counts = [np.bincount(column[column >= 0], weight[column >= 0], minlength=n) + 1.0
                  for column, n in zip(levels.T, LEVELS.values())]
        return [c / c.sum() for c in counts]

    different = shares(within)
    alike = [0.5 ** np.arange(n) / (0.5 ** np.arange(n)).sum() for n in LEVELS.values()]
    share = 0.5
    for _ in range(rounds):
        adds = [np.log(a / d) for a, d in zip(alike, different)]
        prior = log(share / (1 - share))
        odds = prior + sum(np.where(column >= 0, add[column], 0.0) for column, add in zip(levels.T, adds))
        one_flat = across / (1 + np.exp(-odds))
        alike, share = shares(one_flat), (one_flat.sum() + 1) / (across.sum() + 2)
    return prior, adds


def same_flats(ads: DataFrame) -> DataFrame:
    """Pairs of one portal's ad and the other's that show one flat, with the probability.

    ``ads`` has one row per ``base`` and ``id``. Ads without rent or area are not compared: too many
    flats would fit them. An ad shows one flat at most, so the odds of a pair are held against
    those of all pairs that either ad is in. Only pairs likelier than all others together, and than
    no match, are returned; hence no ad is in two of them.
    """
    pairs = near_pairs(ads)
    # At most one row for each combination of levels.
    seen = pairs.groupBy(*EVIDENCE).agg(F.count_if(~F.col("one_portal")).alias("across"), F.count_if("one_portal").alias("within")).collect()
    levels = np.array([[-1 if r[c] is None else r[c] for c in EVIDENCE] for r in seen], int).reshape(len(seen), len(EVIDENCE))
    prior, adds = match_weights(levels, *(np.array([r[c] for r in seen], float) for c in ("across", "within")))
    evidence = " + ".join(f"coalesce(get(array({', '.join(f'{w!r}D' for w in add.tolist())}), {c}), 0D)" for c, add in zip(EVIDENCE, adds))
    scored = pairs.where("NOT one_portal").selectExpr("id_a", "id_z", f"exp({prior!r}D + {evidence}) AS odds")
    for ad in ("id_a", "id_z"):
        scored = scored.join(scored.groupBy(ad).agg(F.sum("odds").alias(f"all_{ad}")), ad)
    return scored.selectExpr("id_a", "id_z", "odds / (1 + all_id_a + all_id_z - odds) AS probability").where("probability > 0.5")
