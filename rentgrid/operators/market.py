"""How fast listings go, when rent levels shift, and which offers of a search no other beats."""

from __future__ import annotations

from bisect import bisect_right
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators.pages import capture_date
from rentgrid.session import stored

PRICED = "aluguel_moeda = '$' AND aluguel_valor > 0"


def time_on_market(listings: DataFrame) -> DataFrame:
    """Survival curve of the days that listings of each portal and type stay on the market.

    A listing has ended if its portal, type and city were captured after its last day. Others
    may still be open: they count among those at risk up to their last day, but not as ended
    (the Kaplan-Meier estimate). Days without a capture between first and last count.
    """
    search = ["base", "tipo_imovel", "cidade"]
    spans = listings.groupBy(*search, "id").agg(F.min(capture_date()).alias("first"), F.max(capture_date()).alias("last"))
    spans = stored(spans, "listing-spans")
    captured = spans.groupBy(*search).agg(F.max("last").alias("captured"))
    by_days = spans.join(captured, search).groupBy("base", "tipo_imovel", F.expr("datediff(last, first) + 1 AS days")).agg(
        F.count_if(F.col("last") < F.col("captured")).alias("ended"), F.count("*").alias("n"))
    # One row for each number of days, however many listings there are.
    curve = Window.partitionBy("base", "tipo_imovel").orderBy("days")
    later = curve.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (by_days.withColumn("at_risk", F.sum("n").over(later))
            .withColumn("survival", F.product(F.expr("1D - ended / at_risk")).over(curve))
            .selectExpr("base", "tipo_imovel", "days", "at_risk", "ended", "n - ended AS still_open", "survival"))


# ---------------------------------------------------------------- shifts of the rent level

#: What a cut must save, in mean squared differences of the series times the logarithm of its rows.
CUT_COST = 3.0


def best_cuts(rows: np.ndarray, means: np.ndarray, within: np.ndarray, cut_cost: float = CUT_COST) -> tuple[int, ...]:
    """Where to cut a series of days so that periods differ least from their means.

    Days come with their number of values, mean and squared differences from that mean. Returned
    is the first day of each period but the first. Exact, in squared time of the days. Ties
    take the fewest cuts, then the earliest.
    """
    n = rows.sum()
    centred = means - (rows * means).sum() / n
    spread = within.sum() + (rows * centred**2).sum()
    per_cut = cut_cost * spread / n * log(n)
    tie = 1e-9 * spread
    counts, sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (rows, rows * centred, rows * centred**2 + within))
    totals, cuts = np.zeros(len(rows) + 1), [()]
    for end in range(1, len(rows) + 1):
        period = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (counts[end] - counts[:end])
        total = totals[:end] + period + np.where(np.arange(end) > 0, per_cut, 0.0)
        best = total.min()
        options = (cuts[start] + ((start,) if start else ()) for start in np.flatnonzero(total <= best + tie).tolist())
        totals[end] = best
        cuts.append(min(options, key=lambda c: (len(c), c)))
    return cuts[-1]


def rent_shifts(listings: DataFrame) -> DataFrame:
    """Days on which the peso rents of a city's type and neighbourhood moved to another level.

    Rents are compared by their logarithm, so one factor on all of them moves no date. Spark
    sums each day of a series first: a task gets one row a day, however many listings a
    neighbourhood has. Series whose rents are all equal have no shift.
    """
    series = ["cidade", "tipo_imovel", "bairro"]
    days = (listings.where(PRICED).withColumn("y", F.log("aluguel_valor")).groupBy(*series, capture_date().alias("day"))
            .agg(F.count("*").cast("double").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("variance"),
                 F.min("y").alias("low"), F.max("y").alias("high")))

    def shifts(one: pd.DataFrame) -> pd.DataFrame:
        one = one.sort_values("day", ignore_index=True)
        n, mean = one["n"].to_numpy(), one["mean"].to_numpy()
        cuts = best_cuts(n, mean, n * one["variance"].to_numpy()) if one["low"].min() < one["high"].max() else ()
        edges = [0, *cuts, len(one)]
        levels = [np.exp(np.average(mean[a:b], weights=n[a:b])) for a, b in zip(edges, edges[1:])]
        found = one.loc[list(cuts), [*series, "day"]]
        return found.assign(rent_before=levels[:-1], rent_after=levels[1:])

    return days.groupBy(*series).applyInPandas(
        lambda one: shifts(one).rename(columns={"day": "shift_date"}),
        "cidade string, tipo_imovel string, bairro string, shift_date date, rent_before double, rent_after double")


# ---------------------------------------------------------------- offers that no other beats

#: Different offers of a search and type that one task compares at once; larger groups are split.
OFFERS_AT_ONCE = 50_000
GROUP = ["request_id", "tipo_imovel"]
# What offers compete in; less is better in each.
RIVALRY = {"rent": "aluguel_valor", "size": "-area_util", "distance": "coalesce(distancia_unr, double('Infinity'))"}


def unbeaten(offers: pd.DataFrame) -> pd.DataFrame:
    """The ``judged`` offers that no ``judge`` beats.

    In order of rent, then size, then distance, whoever beats an offer stands before it. Of those
    before it, only a staircase matters: the least distance for each size, with distance falling as
    size rises.
    """
    points = offers.groupby(list(RIVALRY), as_index=False)[["judge", "judged"]].max()
    sizes, distances, kept = [], [], []
    for size, distance, judge in zip(*(points[c].tolist() for c in ("size", "distance", "judge"))):
        at = bisect_right(sizes, size)
        kept.append(not at or distances[at - 1] > distance)
        if judge and kept[-1]:
            start = at - 1 if at and sizes[at - 1] == size else at
            end = at
            while end < len(sizes) and distances[end] >= distance:
                end += 1
            sizes[start:end], distances[start:end] = [size], [distance]
    return points[points["judged"] & np.array(kept, bool)]


def best_offers(results: DataFrame, at_once: int = OFFERS_AT_ONCE) -> DataFrame:
    """Search results that no other of the same search and type beats.

    An offer beats another if it is no dearer, no smaller and no farther from the university, and
    better in one of the three. Equal offers stay together. Results without a peso rent or an area
    don't compete.

    Large groups are dealt into parts by hash. Each part first drops what its own offers beat,
    which leaves few; then every part is held against every other one, so nothing is missed.
    """
    columns = ["request_id", "base", "id", "cidade", "tipo_imovel", "endereco", "aluguel_valor", "area_util", "distancia_unr"]
    rivals = [*GROUP, *RIVALRY]
    offers = stored(results.where(f"{PRICED} AND area_util > 0").selectExpr(
        *columns, *(f"{sql} AS {c}" for c, sql in RIVALRY.items())), "offers")
    schema = "request_id long, tipo_imovel string, rent double, size double, distance double"

    def dealt(points: DataFrame) -> DataFrame:
        parts = points.groupBy(*GROUP).agg(F.expr(f"cast(ceil(count(*) / {at_once}) AS int) AS parts"))
        return points.join(parts, GROUP).withColumn("part", F.expr("cast(pmod(xxhash64(rent, size, distance), parts) AS int)"))

    def kept(one: pd.DataFrame) -> pd.DataFrame:
        return unbeaten(one).assign(**{c: one[c].iloc[0] for c in GROUP})[rivals]

    own = dealt(offers.select(*rivals).distinct()).selectExpr("*", "true AS judge", "true AS judged")
    left = dealt(stored(own.groupBy(*GROUP, "part").applyInPandas(kept, schema), "unbeaten-in-part"))
    every = "explode(sequence(0, parts - 1))"
    judged = left.selectExpr("*", "part AS part_a", f"{every} AS part_b", "false AS judge", "true AS judged")
    judges = left.selectExpr("*", f"{every} AS part_a", "part AS part_b", "true AS judge", "false AS judged")
    passed = judged.unionByName(judges).groupBy(*GROUP, "part_a", "part_b").applyInPandas(kept, schema)
    parts = left.select(*GROUP, "parts").distinct()
    best = passed.groupBy(*rivals).count().join(parts, GROUP).where("count = parts")
    return offers.join(best, rivals, "left_semi").select(*columns)
