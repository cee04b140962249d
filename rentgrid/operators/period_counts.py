"""Distinct listings of any period, from one small summary for each day and portal.

Summaries are sketches whose union is the sketch of all their listings together. A
listing seen on several days counts once, and so does a day that is added twice; only the
estimate's small error may then differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators.pages import capture_date

#: Binary logarithm of a sketch's buckets: 16 KB each, with a standard error of 0.8 %.
SKETCH_BITS = 14


def day_summaries(bronze_rows: DataFrame) -> DataFrame:
    """``capture_date, base, listings``: a sketch of the ids of each day and portal; null ids don't count."""
    return bronze_rows.where("id IS NOT NULL").groupBy(capture_date().alias("capture_date"), "base").agg(
        F.hll_sketch_agg("id", SKETCH_BITS).alias("listings"))


def period_listing_counts(summaries: DataFrame) -> DataFrame:
    """``base, from_day, to_day, listings_est`` for every pair of a portal's days in order.

    A window adds one day after another to the periods that begin on one day, so each
    period costs one union however long it is.
    """
    days = summaries.groupBy("base", F.col("capture_date").alias("to_day")).agg(F.hll_union_agg("listings").alias("listings"))
    begins = summaries.select("base", F.col("capture_date").alias("from_day")).distinct()
    so_far = Window.partitionBy("base", "from_day").orderBy("to_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        begins.join(days, "base").where("from_day <= to_day")
        .withColumn("all", F.hll_union_agg("listings").over(so_far))
        .select("base", "from_day", "to_day", F.hll_sketch_estimate("all").alias("listings_est"))
    )
