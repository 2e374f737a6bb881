"""A landing folder: one Parquet dataset per landed table.

``<folder>/day_bars.parquet``, ``<folder>/underlying_aggs.parquet`` and so on,
each read with its declared schema from :mod:`optionlake.schemas`.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one landed table of ``folder`` with its declared schema."""
    if table not in schemas.LANDED:
        raise KeyError(f"unknown landed table {table!r}")
    return spark.read.schema(schemas.LANDED[table]).parquet(table_path(folder, table))
