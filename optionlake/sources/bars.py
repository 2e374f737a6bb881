"""Scans of landed daily bar lines."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import nan_to_null

NEEDED = schemas.names(schemas.RAW_BARS)


def _needed(df: DataFrame, keep_source: bool) -> DataFrame:
    cols = [
        F.col("ticker"),
        F.col("volume"),
        nan_to_null("close").alias("close"),
        F.col("window_start"),
    ]
    if keep_source:
        cols.insert(0, F.col("source_key"))
    return df.select(*cols)


def _check_columns(reader: Callable[[], DataFrameReader], path: str, need: Sequence[str], skip_corrupt: bool) -> None:
    """Fail unless every file has the needed columns with their declared types.

    Only the files' footers are read, several at a time.
    """
    wanted = {f.name: f.dataType for f in schemas.DAY_BARS.fields}

    def problem(file: str) -> str | None:
        try:
            found = {f.name: f.dataType for f in reader().parquet(file).schema.fields}
        except AnalysisException:
            if skip_corrupt:
                return None
            raise
        missing = [c for c in need if c not in found]
        wrong = [c for c in need if c in found and found[c] != wanted[c]]
        if missing:
            return f"{file} lacks columns {missing}"
        return f"{file} has unexpected types for {wrong}" if wrong else None

    files = [unquote(f) for f in reader().schema(schemas.DAY_BARS).parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        problems = [p for p in pool.map(problem, files) if p]
    if problems:
        raise ValueError("; ".join(problems[:5]))


def scan_day_bars_table(
    spark: SparkSession, path: str, skip_corrupt: bool = False, keep_source: bool = False
) -> DataFrame:
    """Read a landed bar table stored as Parquet, matching columns by name.

    The needed columns must be present in every file with their declared
    types; otherwise the job fails rather than reading NULLs.
    """
    reader = lambda: spark.read.option("ignoreCorruptFiles", skip_corrupt)
    _check_columns(reader, path, NEEDED + (["source_key"] if keep_source else []), skip_corrupt)
    return _needed(reader().schema(schemas.DAY_BARS).parquet(path), keep_source)
