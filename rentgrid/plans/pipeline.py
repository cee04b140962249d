"""The listing dataflow over one data folder, as lazily built DataFrames.

``snapshots -> pages -> cards -> bronze (A, Z) -> silver (A, Z) -> unified``

Nothing runs until an action. With ``days`` set, the snapshot scan is
restricted to those local capture days by a ``fetched_at`` range that reaches
the Parquet reader, so a current-day job reads one day of pages. Every layer
key contains the capture day, so restricting the days early gives the same
rows as restricting the finished layers.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.config import PORTAL_A, PORTAL_Z, PORTALS
from rentgrid.operators import gazetteer as gz
from rentgrid.operators import listings as L
from rentgrid.operators import pages as P
from rentgrid.operators.geocode import address_book_upsert
from rentgrid.session import prepare_for_texts
from rentgrid.sources.tables import Tables, read_department_sheet_ordered

AS_OF = date(2026, 11, 30)


class ListingPipeline:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: tuple[date, date] | None = None,
        pairs: DataFrame | None = None,
        pages: DataFrame | None = None,
        keep_html: bool = False,
        snapshots: DataFrame | None = None,
        gazetteer: DataFrame | None = None,
    ):
        """``pairs`` (base, cidade, tipo_imovel) restricts the pages read to
        the types of those searches; ``pages`` supplies an already read page layer (for
        instance a checkpointed one) instead of reading snapshots; ``snapshots``
        and ``gazetteer`` replace the stored tables (a stream's micro-batch, a
        prepared lookup)."""
        prepare_for_texts(spark)
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)
        self.days = days
        self.pairs = pairs
        self.page_override = pages
        self.keep_html = keep_html
        if snapshots is not None:
            self.__dict__["snapshots"] = snapshots
        if gazetteer is not None:
            self.__dict__["gazetteer_tables"] = (None, None, None, gazetteer)

    # ------------------------------------------------------------ inputs

    @cached_property
    def snapshots(self) -> DataFrame:
        snaps = self.tables.page_snapshots
        if self.days is not None:
            snaps = P.captured_between(snaps, *self.days)
        return snaps

    @cached_property
    def department_sheet(self) -> DataFrame:
        return read_department_sheet_ordered(self.spark, self.folder)

    @cached_property
    def gazetteer_tables(self):
        return gz.build_gazetteer(
            self.tables.province_feed, self.tables.municipality_feed, self.department_sheet
        )

    @property
    def provinces(self) -> DataFrame:
        return self.gazetteer_tables[0]

    @property
    def municipalities(self) -> DataFrame:
        return self.gazetteer_tables[1]

    @property
    def departments(self) -> DataFrame:
        return self.gazetteer_tables[2]

    @property
    def gazetteer(self) -> DataFrame:
        return self.gazetteer_tables[3]

    @cached_property
    def answers(self) -> DataFrame:
        return address_book_upsert(self.tables.address_book)

    # ------------------------------------------------------------ layers

    @cached_property
    def distinct_snapshots(self) -> DataFrame:
        return P.distinct_snapshots(self.snapshots)

    def portal_pages(self, base: str, deal: bool = True) -> DataFrame:
        """Page layer of one portal with located cards (markup dropped after reading).

        Each page is read by exactly one portal's plan; the host prefix test
        reaches the Parquet scan. ``deal`` spreads the pages over all tasks before reading.
        """
        if self.page_override is not None:
            return self.page_override.where(F.col("base") == base)
        host = PORTALS[base].origin.split("://", 1)[1]
        url = F.col("url")
        snaps = self.snapshots.where(url.startswith(f"https://{host}/") | url.startswith(f"http://{host}/"))
        snaps = snaps.where(P.url_base() == base)
        if self.pairs is not None:
            # By type only: a listing shown under two cities is one listing, and which of
            # its rows stays depends on the pages of both.
            keyed = P.with_url_parts(snaps).drop("page")
            wanted = self.pairs.select("base", "tipo_imovel").distinct()
            snaps = keyed.join(wanted, ["base", "tipo_imovel"], "left_semi").select(
                "url", "html", "status", "fetched_at"
            )
        if self.keep_html:
            parsed = P.read_pages(P.distinct_snapshots(snaps), with_cards=True, keep_html=True, dedup=False)
        else:
            parsed = P.read_distinct_pages(snaps, deal=deal)
        return P.page_layer(parsed)

    @cached_property
    def pages(self) -> DataFrame:
        return self.portal_pages(PORTAL_A.base).unionByName(self.portal_pages(PORTAL_Z.base))

    def portal_cards(self, base: str, deal: bool = True) -> DataFrame:
        return P.cards_of_pages(self.portal_pages(base, deal)).withColumn("id", P.card_id())

    @cached_property
    def cards(self) -> DataFrame:
        return self.portal_cards(PORTAL_A.base).unionByName(self.portal_cards(PORTAL_Z.base))

    @cached_property
    def bronze_a_full(self) -> DataFrame:
        return L.bronze_a(self.portal_cards(PORTAL_A.base), self.gazetteer)

    @cached_property
    def bronze_z_full(self) -> DataFrame:
        return L.bronze_z(self.portal_cards(PORTAL_Z.base), self.gazetteer)

    @property
    def bronze_a(self) -> DataFrame:
        return L.public(self.bronze_a_full, schemas.BRONZE_A_COLUMNS)

    @property
    def bronze_z(self) -> DataFrame:
        return L.public(self.bronze_z_full, schemas.BRONZE_Z_COLUMNS)

    @cached_property
    def silver_a_full(self) -> DataFrame:
        return L.silver(self.bronze_a_full, None, self.answers)

    @cached_property
    def silver_z_full(self) -> DataFrame:
        return L.silver(self.bronze_z_full, None, self.answers)

    @property
    def silver_a(self) -> DataFrame:
        return L.public(self.silver_a_full, schemas.SILVER_A_COLUMNS)

    @property
    def silver_z(self) -> DataFrame:
        return L.public(self.silver_z_full, schemas.SILVER_Z_COLUMNS)

    @property
    def unified(self) -> DataFrame:
        return L.union_common(self.silver_a, self.silver_z)

    def bronze_with_queries(self) -> DataFrame:
        """Bronze rows of both portals with their geocoder query strings."""
        cols = ["base", "id", "cidade", "tipo_imovel", "endereco", "bairro", "estado", "data"]
        both = self.bronze_a.select(*cols).unionByName(self.bronze_z.select(*cols))
        return L.with_geo_query(both)


def current_pipeline(spark: SparkSession, folder: str, as_of: date = AS_OF) -> ListingPipeline:
    """Pipeline restricted to the ``as_of`` capture day."""
    return ListingPipeline(spark, folder, days=(as_of, as_of))
