"""Functions over Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rentgrid.session import prepare_for_texts


def text_udf(kind: str) -> Callable:
    """``arrow_udf`` for functions of this package, with batches small enough for whole texts."""
    prepare_for_texts(SparkSession.active())
    return F.arrow_udf(kind)
