"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about_rows_each(rows: DataFrame, group: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of each value of ``group`` (all, if fewer), chosen by a hash of ``key``.

    The same rows are chosen in every run. The number of groups must be small:
    their counts are read by the driver. Rows with a null group are left out.
    """
    rows = rows.where(F.col(group).isNotNull())
    counts = rows.groupBy(group).count().collect()
    share = F.lit(0)
    for value, n in counts:
        share = F.when(F.col(group) == F.lit(value), int(min(1.0, most / n) * 1_000_000)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share)
