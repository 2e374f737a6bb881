"""Loading landed day files into the contracts stage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import file_date, trade_date
from ..functions.occ import occ_expiration, occ_root, occ_strike
from ..operators.quality import parse_failed
from ..session import new_run_dir
from ..sources.archives import read_archives
from ..sources.stages import scan_stage
from .flow import FlowRun, run_decode


@dataclass
class ArchiveLoad:
    """The tables that one load wrote."""

    flow: FlowRun
    loaded: DataFrame
    set_aside: DataFrame

    def contracts(self, spark: SparkSession) -> DataFrame:
        return scan_stage(spark, self.flow.contracts, schemas.CONTRACTS)


def file_report(lines: DataFrame) -> DataFrame:
    """What each sound file held, from the rows of ``read_archives``; a file without lines counts 0."""
    line = ~F.col("is_file")
    decoded = lines.select(
        "source_key",
        "is_file",
        "problem",
        "volume",
        trade_date("window_start").alias("trade_date"),
        occ_root("ticker").alias("underlying_root"),
        occ_expiration("ticker").alias("expiration_date"),
        occ_strike("ticker").alias("strike_price"),
    )
    counts = decoded.groupBy("source_key").agg(
        F.count_if(line).alias("n_rows"),
        F.count_if(line & parse_failed()).alias("n_failed"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("total_volume"),
        F.count("problem").alias("n_problems"),
    )
    return counts.where("n_problems = 0").select(
        "source_key", file_date("source_key").alias("file_date"), "n_rows", "n_failed", "first_trade_date", "last_trade_date", "total_volume"
    )


def load_archives(spark: SparkSession, folder: str, source_key: Column | None = None) -> ArchiveLoad:
    """Read every day file below ``folder``, write the bars and contracts stages of the sound ones,
    and report on each file.

    ``loaded`` has one row for each sound file: source_key, file_date, n_rows,
    n_failed (symbols that don't decode), first and last trade date, and
    total_volume.  ``set_aside`` has source_key and problem of each other file.
    """
    root = new_run_dir(spark, "archives")
    read_archives(spark, folder, source_key).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    flow = run_decode(spark, lines.where("not is_file").select(*schemas.names(schemas.RAW_BARS)), FlowRun(root))
    lines.where("problem is not null").select("source_key", "problem").write.parquet(f"{root}/set-aside")
    file_report(lines).write.parquet(f"{root}/reports/files")
    return ArchiveLoad(flow, spark.read.parquet(f"{root}/reports/files"), spark.read.parquet(f"{root}/set-aside"))
