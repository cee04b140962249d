"""Distinct listings of periods against exact counts."""

import os

from rentgrid.operators import period_counts
from rentgrid.plans import queries


def exact(rows):
    """Ids of each portal and period, by brute force."""
    found = {}
    for base in {b for b, _, _ in rows}:
        days = sorted({d for b, d, _ in rows if b == base})
        for n, first in enumerate(days):
            for last in days[n:]:
                found[base, first, last] = len({i for b, d, i in rows if b == base and first <= d <= last})
    return found


def near(got, want):
    assert len(got) == len(want)
    assert {(r.base, str(r.from_day), str(r.to_day)) for r in got} == set(want)
    for r in got:
        count = want[r.base, str(r.from_day), str(r.to_day)]
        assert abs(r.listings_est - count) <= 0.05 * count


def test_periods_count_each_listing_once(spark):
    ids = {"2026-11-01": range(0, 9000), "2026-11-02": range(4000, 9500), "2026-11-05": range(100_000, 130_000)}
    rows = [("portal_a", day, str(i)) for day, held in ids.items() for i in held]
    rows += [("portal_z", "2026-11-02", i) for i in ("7", "07", " 7", "7")]
    table = spark.createDataFrame(
        [(b, d + " 10:00:00", i) for b, d, i in rows] + [("portal_z", "2026-11-03 10:00:00", None)], "base string, data string, id string")
    summaries = period_counts.day_summaries(table)
    near(period_counts.period_listing_counts(summaries).collect(), exact(rows))
    again = period_counts.day_summaries(table.where("data < '2026-11-02'"))
    near(period_counts.period_listing_counts(again.unionByName(summaries)).collect(), exact(rows))
    assert period_counts.period_listing_counts(summaries.where("false")).count() == 0
