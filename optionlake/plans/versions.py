"""The labelled stage as of each day on which closes were fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import utc_date
from ..operators.joins import bound_closes, trade_date_spans
from ..operators.quality import bag_changes
from ..session import new_run_dir
from ..sources.closes import scan_underlying_closes
from ..sources.stages import scan_stage, write_per_underlying, write_stage
from ..sources.versions import VersionedStage, labelled_versions
from .flow import Landing, are_few, features_from, labelled_from
from .incremental import changed_close_keys, flag_affected


def publish_new_versions(spark: SparkSession, folder: str, root: str) -> VersionedStage:
    """Publish under ``root`` a version for each fetch date after the last published one.

    A version is the labelled table over all landed bars and the responses
    fetched until the end of that date (UTC).  Bars may have landed since the
    last run, so the first version of a run rebuilds every underlying.  Each
    further one rebuilds only those with a changed close, and compares only
    the rows that such a close can change.
    """
    stage = labelled_versions(spark, root)
    last = stage.latest()
    land = Landing(spark, folder)
    aggs = land.table("underlying_aggs").withColumn("fetched_on", utc_date("fetched_at"))
    days = aggs.select("fetched_on").where(F.col("fetched_on") > F.lit(last.as_of) if last else F.col("fetched_on").isNotNull()).distinct()
    work, closes_before, contracts = new_run_dir(spark, "versions"), None, None
    for (day,) in days.orderBy("fetched_on").collect():
        if contracts is None:
            # Other roots have no closes, so no labelled rows in any version.
            fetched_roots = aggs.select(F.col("root").alias("underlying_root")).distinct()
            decoded = land.decoded().join(F.broadcast(fetched_roots), "underlying_root", "left_semi")
            contracts = scan_stage(spark, write_per_underlying(decoded, f"{work}/contracts"), schemas.CONTRACTS)
            spans = scan_stage(spark, write_stage(trade_date_spans(contracts), f"{work}/spans"))
        fetched = scan_underlying_closes(aggs.where(F.col("fetched_on") <= F.lit(day)))
        closes = scan_stage(spark, write_stage(bound_closes(fetched, spans), f"{work}/closes-{day}"), schemas.CLOSES)
        lookup = F.broadcast(closes) if are_few(closes) else closes
        old, bars, roots = stage.read() if stage.latest() else None, contracts, None
        if closes_before is not None:
            changed = scan_stage(spark, write_stage(changed_close_keys(closes_before, closes), f"{work}/changed-{day}"))
            roots = [r for (r,) in changed.select("underlying_root").distinct().collect()]
            old, bars = (rows.where(F.col("underlying_root").isin(roots)) for rows in (old, bars))
        labelled = labelled_from(features_from(bars, lookup), lookup).select(*schemas.names(schemas.LABELLED))
        path = write_per_underlying(labelled, f"{root}/labelled-{day}-{work[-12:]}")
        new = scan_stage(spark, path, schemas.LABELLED)
        if closes_before is not None:
            # Rows whose closes stayed are the same in both versions.
            keys = F.broadcast(changed) if are_few(changed) else changed
            old, new = (flag_affected(rows, keys).where("_affected").drop("_affected") for rows in (old, new))
        changes = bag_changes(old, new).first()
        stage.publish(path, roots, as_of=day, n_added=changes.n_added, n_removed=changes.n_removed)
        closes_before = closes
    return stage


def version_report(stage: VersionedStage) -> DataFrame:
    """What each published version holds and how it differs from the one before."""
    n_rows = F.aggregate("parts", F.lit(0).cast("long"), lambda total, part: total + part.n_rows)
    n_roots = F.size(F.filter("parts", lambda part: part.n_rows > 0)).cast("long")
    return stage.versions().select("version", F.col("as_of").alias("fetched_on"), n_rows.alias("n_rows"), n_roots.alias("n_roots"), "n_added", "n_removed")


def publish_labelled_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every version of the landing's labelled table into a fresh stage and report the changes."""
    return version_report(publish_new_versions(spark, folder, new_run_dir(spark, "labelled-versions")))
