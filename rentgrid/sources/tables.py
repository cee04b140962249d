"""Read the stored input tables of a data folder with their declared schemas.

Each table is one Parquet dataset ``{folder}/{name}.parquet``. Reading with a
declared schema skips inference and makes a drifted file fail loudly; column
pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid import schemas

TABLE_SCHEMAS = {
    "page_snapshots": schemas.SNAPSHOTS,
    "address_book": schemas.ADDRESS_BOOK,
    "province_feed": schemas.PROVINCE_FEED,
    "municipality_feed": schemas.MUNICIPALITY_FEED,
    "department_sheet": schemas.DEPARTMENT_SHEET,
    "search_requests": schemas.SEARCH_REQUESTS,
    "shortlist_picks": schemas.SHORTLIST_PICKS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_department_sheet_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The department sheet with ``sheet_pos``, each row's position in the file.

    The position comes from Parquet's row index metadata, so it is exact and
    needs no shuffle or ordering assumption about tasks.
    """
    from pyspark.sql import functions as F

    df = spark.read.schema(schemas.DEPARTMENT_SHEET).parquet(
        table_path(folder, "department_sheet")
    )
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("sheet_file"),
        F.col("_metadata.row_index").alias("sheet_row"),
    )


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            frames = self.__dict__.setdefault("_frames", {})
            if name not in frames:
                frames[name] = read_table(self.spark, self.folder, name)
            return frames[name]
        raise AttributeError(name)
