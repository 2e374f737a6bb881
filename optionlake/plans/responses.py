"""Loading landed JSON responses into closes, previous closes and raw snapshot rows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import new_run_dir
from ..sources.closes import scan_prev_close, scan_underlying_closes
from ..sources.responses import FEEDS, arrivals, read_responses
from ..sources.snapshot import scan_option_snapshot

SCANS = {"underlying_aggs": scan_underlying_closes, "prev_closes": scan_prev_close, "chain_snapshots": scan_option_snapshot}


@dataclass
class ResponseLoad:
    """What one load wrote: a table for each feed, the invalid documents of each, and what arrived for each root."""

    tables: dict[str, DataFrame]
    set_aside: dict[str, DataFrame]
    report: DataFrame


def load_responses(spark: SparkSession, folder: str) -> ResponseLoad:
    """Read ``<folder>/<feed>`` of every feed and write its table; invalid documents are set aside as text."""
    root = new_run_dir(spark, "responses")
    tables, aside, reports = {}, {}, []
    for feed in FEEDS:
        read_responses(spark, f"{folder}/{feed}", feed).write.parquet(f"{root}/documents/{feed}")
        documents = spark.read.parquet(f"{root}/documents/{feed}")
        responses = documents.where("document is null").select(*schemas.names(schemas.LANDED[feed]))
        SCANS[feed](responses).write.parquet(f"{root}/tables/{feed}")
        tables[feed] = spark.read.parquet(f"{root}/tables/{feed}")
        aside[feed] = documents.where("document is not null").select("document")
        reports.append(arrivals(responses, feed))
    return ResponseLoad(tables, aside, reduce(DataFrame.union, reports))
