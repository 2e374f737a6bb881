"""Listings of landed bar files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import month_folder

# A gzipped CSV file directly inside a YYYY/MM/ folder, whatever its name.
MONTH_FILE_PATTERN = r"(?:^|/)([0-9]{4})/([0-9]{2})/[^/]+\.csv\.gz\z"


def scan_file_manifest(
    listing: DataFrame, months: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """``(key, size_bytes)`` of the non-empty ``.csv.gz`` files directly
    inside the chosen ``YYYY/MM/`` folders; markers, manifests and partial
    uploads are left out.  ``months`` of None keeps every month."""
    files = listing.where(F.col("key").rlike(MONTH_FILE_PATTERN) & (F.col("size_bytes") > 0))
    if months is not None:
        wanted = [F.struct(F.lit(int(y)).alias("year"), F.lit(int(m)).alias("month")) for y, m in months]
        if not wanted:
            return files.select("key", "size_bytes").where(F.lit(False))
        files = files.where(month_folder("key", MONTH_FILE_PATTERN).isin(*wanted))
    return files.select("key", "size_bytes")


def list_landed_files(spark: SparkSession, root: str, glob: str = "*.csv.gz") -> DataFrame:
    """List files under ``root`` as ``(key, size_bytes)`` without reading them.

    ``binaryFile`` with only ``path`` and ``length`` selected reads no file
    content; empty files are not listed.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(root)
        .select(F.col("path").alias("key"), F.col("length").alias("size_bytes"))
    )
