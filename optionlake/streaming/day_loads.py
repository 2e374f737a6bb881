"""Loading each trade day's bars as its file is listed.

The listing is read as a stream.  Its state is the smallest key listed for each
day, so a day that arrives under two key layouts is loaded from one of them
whatever the order.  Each micro-batch publishes its days as a new version of the
target; a batch that is redone after a stop finds them there and adds nothing.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import file_date as file_date_fn
from ..session import new_run_dir
from ..sources.landing import read_landed
from ..sources.stages import scan_if_there, write_stage
from ..sources.versions import VersionedStage
from .jobs import landed_stream

LOAD_LOG_SCHEMA = "file_date date, source_key string, loaded_at timestamp, run_id string"
BARS_BY_DAY = T.StructType([*schemas.LANDED["day_bars"].fields, T.StructField("file_date", T.DateType())])


def bars_by_day(spark: SparkSession, root: str) -> VersionedStage:
    """The bars that :func:`load_listed_days` keeps under ``root``."""
    return VersionedStage(spark, f"{root}/bars", BARS_BY_DAY, "file_date")


def _loaded_before(spark: SparkSession, folder: str, root: str) -> set[datetime.date]:
    """Days that the landing's load log held when the stream first started."""
    path = f"{root}/loaded-before"
    kept = scan_if_there(spark, path, "file_date date")
    if kept is None or kept.isEmpty():
        # The row without a date tells an empty log from one not yet copied.
        days = read_landed(spark, folder, "loaded_days").select("file_date").union(spark.createDataFrame([(None,)], "file_date date"))
        write_stage(days.distinct().coalesce(1), path)
        kept = spark.read.schema("file_date date").parquet(path)
    return {day for (day,) in kept.collect()}


def load_listed_days(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the days listed since the last run into the bars under ``root``.

    Returns ``(file_date, source_key, n_bars)`` of all days loaded there.  If a
    smaller key of a loaded day arrives, its bars replace the earlier ones.
    """
    target, log = bars_by_day(spark, root), f"{root}/load_log"
    before = _loaded_before(spark, folder, root)
    listed = landed_stream(spark, folder, "landing_objects", max_files_per_trigger).where("size_bytes > 0")
    dated = listed.select(file_date_fn("key").alias("file_date"), "key").where("file_date is not null")
    smallest = dated.groupBy("file_date").agg(F.min("key").alias("source_key"))

    def load(batch: DataFrame, _: int) -> None:
        held = _sources(target)
        # Both sides are one row a calendar day, so the driver can compare them.
        days = {str(day): key for day, key in batch.collect() if day not in before}
        new = {day: key for day, key in days.items() if day not in held or key < held[day]}
        if new:
            chosen = spark.createDataFrame([(datetime.date.fromisoformat(d), k) for d, k in new.items()], "file_date date, source_key string")
            bars = read_landed(spark, folder, "day_bars").where(F.col("source_key").isin(list(new.values())))
            rows = bars.join(chosen, "source_key").select(*BARS_BY_DAY.names)
            laid_out = rows.repartitionByRange("file_date", F.xxhash64(*rows.columns))
            path = write_stage(laid_out, f"{root}/loads/{uuid.uuid4().hex}", ("file_date",))
            target.publish(path, new, sources=new)
        logged = scan_if_there(spark, log, LOAD_LOG_SCHEMA)
        known = {(str(r.file_date), r.source_key) for r in logged.collect()} if logged is not None else set()
        missing = [(datetime.date.fromisoformat(d), k) for d, k in _sources(target).items() if (d, k) not in known]
        if missing:
            entries = spark.createDataFrame(missing, "file_date date, source_key string")
            entries = entries.withColumn("loaded_at", F.current_timestamp()).withColumn("run_id", F.lit(uuid.uuid4().hex))
            entries.coalesce(1).write.mode("append").parquet(log)

    query = smallest.writeStream.outputMode("update").foreachBatch(load).option("checkpointLocation", f"{root}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    current = target.versions().orderBy(F.desc("version")).limit(1).select(F.inline("parts"))
    return current.select(F.col("value").cast("date").alias("file_date"), F.col("source").alias("source_key"), F.col("n_rows").alias("n_bars"))


def _sources(target: VersionedStage) -> dict[str, str]:
    last = target.latest()
    return {part.value: part.source for part in last.parts} if last else {}


def stream_day_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load every listed day that the landing's load log lacks into a fresh target."""
    return load_listed_days(spark, folder, new_run_dir(spark, "day-loads"))
