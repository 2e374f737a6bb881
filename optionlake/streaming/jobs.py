"""Streaming decode of bar files and cleaning of chain-snapshot pages.

Both run with ``availableNow``: every file present when the run starts is
processed, in as many micro-batches as ``max_files_per_trigger`` asks for,
and the run then stops; a later run with the same checkpoint picks up only
files that arrived since.  No watermark or window applies: each row is
decoded or cleaned on its own, so late files keep their own dates.
"""

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..operators.bars import decode_bars
from ..operators.snapshot import clean_snapshot
from ..session import new_run_dir
from ..sources.closes import scan_prev_close
from ..sources.landing import read_landed
from ..sources.snapshot import scan_option_snapshot
from ..sources.stages import scan_stage


def landed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table of ``folder`` read as a file stream with its declared
    schema.  The source watches ``<folder>/<table>.parquet``, a file or a
    folder that files land in, and no table of a similar name."""
    reader = spark.readStream.schema(schemas.LANDED[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")  # a stream takes a single file only by a pattern


def drain(df: DataFrame, sink: str, checkpoint: str, partition_by=(), name: str | None = None) -> None:
    """Append ``df`` to the Parquet ``sink`` until every available file is
    processed.  The checkpoint records progress; the sink's commit log keeps
    files of an interrupted batch out of readers' view."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    q = w.trigger(availableNow=True).start(sink)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_decode_stream(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decode the bar files of ``folder`` that the checkpoint has not seen
    into the contracts ``sink`` (kept per trade date); returns the sink."""
    bars = landed_stream(spark, folder, "day_bars", max_files_per_trigger)
    drain(decode_bars(bars), sink, checkpoint, ("trade_date",))
    return scan_stage(spark, sink, schemas.CONTRACTS)


def run_snapshot_stream(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean the snapshot page files of ``folder`` that the checkpoint has
    not seen into ``sink``; the previous closes are read whole and joined to
    each micro-batch.  Returns the sink."""
    pages = landed_stream(spark, folder, "chain_snapshots", max_files_per_trigger)
    prev = scan_prev_close(read_landed(spark, folder, "prev_closes"))
    drain(clean_snapshot(scan_option_snapshot(pages), prev), sink, checkpoint)
    return scan_stage(spark, sink, schemas.SNAPSHOT)


def stream_decode_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every landed bar file as a stream into a fresh contracts sink."""
    root = new_run_dir(spark, "stream-decode")
    return run_decode_stream(spark, folder, f"{root}/contracts", f"{root}/checkpoint")


def stream_clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every landed snapshot page file as a stream into a fresh sink."""
    root = new_run_dir(spark, "stream-snapshot")
    return run_snapshot_stream(spark, folder, f"{root}/snapshot", f"{root}/checkpoint")
