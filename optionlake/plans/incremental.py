"""Incremental jobs: load only new days, upsert refetched closes, and
refresh only the labelled rows whose closes changed.

Each job is safe to stop and rerun.  New data is first written to a staging
folder, which fixes what the run does and cuts lineage; targets are then
changed by dynamic partition overwrite or a new version, which replace only the
partitions the run touches, and logs are appended last, so a rerun after a stop redoes
the same partitions instead of adding them twice.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import file_date as file_date_fn
from ..operators.joins import bound_closes, pending_files
from ..session import new_run_dir
from ..sources.closes import session_candidates
from ..sources.stages import scan_if_there, scan_stage, write_per_underlying, write_stage
from ..sources.versions import VersionedStage, labelled_versions
from .flow import STORED_FEATURES, FlowRun, Landing, are_few, features_from, labelled_from, run_decode, run_features, run_labelled

LOAD_LOG_SCHEMA = "file_date date, source_key string, loaded_at timestamp, run_id string"
VERSIONED_CLOSES_SCHEMA = (
    "underlying_root string, trade_date date, underlying_close double, fetched_at timestamp, request_id string"
)
REFRESH_SCHEMA = "underlying_root string, n_replaced long, n_added long"


# --- Day loads ----------------------------------------------------------------------


def new_days(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Listed days not yet loaded by the landing's load log or by ``log``:
    one row per day with its smallest non-empty key and canonical file name."""
    land = Landing(spark, folder)
    listed = (
        land.table("landing_objects")
        .where(F.col("size_bytes") > 0)
        .select("key", file_date_fn("key").alias("file_date"))
        .where(F.col("file_date").isNotNull())
    )
    loaded = land.table("loaded_days").select("file_date")
    ours = scan_if_there(spark, log, LOAD_LOG_SCHEMA) if log else None
    if ours is not None:
        loaded = loaded.unionByName(ours.select("file_date"))
    return pending_files(listed, loaded)


def ingest_days(spark: SparkSession, folder: str, target: str, log: str, dry_run: bool = False) -> DataFrame:
    """Load each new day's bar lines into ``target`` under its ``file_date``
    partition, replacing only that partition, then append the days to
    ``log``.  Returns the days of this run; a dry run returns them without
    writing.  A run stopped before its log append is redone by the next run,
    which overwrites the same partitions, so no day is loaded twice."""
    if dry_run:
        return new_days(spark, folder, log)
    run_id = uuid.uuid4().hex
    staged = f"{new_run_dir(spark, 'ingest')}/days"
    new_days(spark, folder, log).write.parquet(staged)
    days = spark.read.parquet(staged).select("file_date", "source_key", "file_name")
    chosen = days.select("source_key", "file_date")
    keys = [key for key, _ in chosen.collect()]  # one a calendar day
    if not keys:
        return days
    bars = Landing(spark, folder).table("day_bars").where(F.col("source_key").isin(keys))
    loaded = bars.join(chosen, "source_key").select(*[f.name for f in schemas.LANDED["day_bars"].fields], "file_date")
    write_stage(loaded, target, ("file_date",), replace_partitions=True)
    days.select(
        "file_date", "source_key", F.current_timestamp().alias("loaded_at"), F.lit(run_id).alias("run_id")
    ).write.mode("append").parquet(log)
    return days


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing's new days into a fresh bar target and load log."""
    root = new_run_dir(spark, "bar-target")
    return ingest_days(spark, folder, f"{root}/bars", f"{root}/load_log")


# --- Closes upsert -----------------------------------------------------------------


def _latest(candidates: DataFrame) -> DataFrame:
    """One row per (root, day): the latest fetch, then the greater request
    id, then the greater close, with its version kept for later merges."""
    best = F.max_by(
        F.struct("underlying_close", "fetched_at", "request_id"),
        F.struct("fetched_at", "request_id", "underlying_close"),
    )
    return candidates.groupBy("underlying_root", "trade_date").agg(best.alias("b")).select(
        "underlying_root", "trade_date", "b.underlying_close", "b.fetched_at", "b.request_id"
    )


def first_refetch(aggs: DataFrame):
    """The earliest fetch time of a response that refetches a session an
    earlier response already gave; ``None`` when nothing is refetched."""
    cand = session_candidates(aggs)
    firsts = cand.groupBy("underlying_root", "trade_date").agg(F.min("fetched_at").alias("first"))
    later = cand.join(firsts, ["underlying_root", "trade_date"]).where(F.col("fetched_at") > F.col("first"))
    return later.agg(F.min("fetched_at").alias("t")).first()["t"]


def merge_closes(spark: SparkSession, table: str, responses: DataFrame) -> DataFrame:
    """Upsert the sessions of ``responses`` into the closes ``table``, kept
    per underlying: a later response replaces a stored close, new sessions
    are added, others stay.  Only the roots in ``responses`` are rewritten;
    merging the same responses again changes nothing."""
    incoming = session_candidates(responses)
    stored = scan_if_there(spark, table, VERSIONED_CLOSES_SCHEMA)
    if stored is not None:
        roots = incoming.select("underlying_root").distinct()
        incoming = incoming.unionByName(stored.join(roots, "underlying_root", "left_semi"))
    staged = f"{new_run_dir(spark, 'closes-merge')}/closes"
    _latest(incoming).write.parquet(staged)
    write_stage(spark.read.parquet(staged), table, ("underlying_root",), replace_partitions=True)
    return spark.read.schema(VERSIONED_CLOSES_SCHEMA).parquet(table)


def merge_underlying_closes(spark: SparkSession, folder: str, cutoff=None, rounds: int = 2) -> DataFrame:
    """Start the closes table from responses fetched before ``cutoff``
    (default: the first refetch), then merge the later responses in
    ``rounds`` rounds, split by fetch time."""
    aggs = Landing(spark, folder).table("underlying_aggs")
    cutoff = cutoff if cutoff is not None else first_refetch(aggs)
    table = f"{new_run_dir(spark, 'closes')}/closes"
    if cutoff is None:
        merge_closes(spark, table, aggs)
    else:
        merge_closes(spark, table, aggs.where(F.col("fetched_at") < F.lit(cutoff)))
        later = aggs.where(F.col("fetched_at") >= F.lit(cutoff))
        # Rounds split the later responses by fetch time; each is a merge.
        slot = F.abs(F.xxhash64("fetched_at")) % max(1, rounds)
        for r in range(max(1, rounds)):
            merge_closes(spark, table, later.where(slot == r))
    return spark.read.schema(VERSIONED_CLOSES_SCHEMA).parquet(table).select(
        "underlying_root", "trade_date", "underlying_close"
    )


# --- Labelled refresh --------------------------------------------------------------


def changed_close_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """(root, day) keys whose close differs, appears or disappears."""
    keys = ["underlying_root", "trade_date"]
    o = old.select(*keys, F.col("underlying_close").alias("o"))
    n = new.select(*keys, F.col("underlying_close").alias("n"))
    return o.join(n, keys, "full_outer").where(~F.col("o").eqNullSafe(F.col("n"))).select(*keys)


def flag_affected(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """Add ``_affected``: whether the close on a row's trade date or expiry date is among the ``changed`` keys."""
    at_trade = changed.select("underlying_root", "trade_date", F.lit(True).alias("_t"))
    at_expiry = changed.select(
        "underlying_root", F.col("trade_date").alias("expiration_date"), F.lit(True).alias("_e")
    )
    marked = rows.join(at_trade, ["underlying_root", "trade_date"], "left").join(
        at_expiry, ["underlying_root", "expiration_date"], "left"
    )
    hit = F.coalesce(F.col("_t"), F.lit(False)) | F.coalesce(F.col("_e"), F.lit(False))
    return marked.withColumn("_affected", hit).drop("_t", "_e")


def refreshed_labelled(spark: SparkSession, run: FlowRun) -> VersionedStage:
    """The labelled stage of ``run`` with its refreshes; version 1 is the stage as first written."""
    stage = labelled_versions(spark, f"{run.root}/labelled-versions")
    if stage.latest() is None:
        stage.publish(run.labelled)
    return stage


def refresh_labelled_stage(spark: SparkSession, run: FlowRun, new_closes: DataFrame) -> DataFrame:
    """Rebuild the labelled rows of ``run`` whose trade-date or expiry close
    changed in ``new_closes`` and publish them as a new version, which reads and
    rewrites only affected underlyings' partitions and then equals a full rebuild;
    see :func:`refreshed_labelled`.  Returns ``(underlying_root, n_replaced,
    n_added)`` per affected root."""
    bounded = bound_closes(new_closes, scan_stage(spark, run.spans))
    refresh_root = f"{run.root}/refresh-{uuid.uuid4().hex[:12]}"
    new_path = write_stage(bounded, f"{refresh_root}/closes")
    new_b = scan_stage(spark, new_path, schemas.CLOSES)
    old_b = scan_stage(spark, run.closes, schemas.CLOSES)
    changed_path = write_stage(changed_close_keys(old_b, new_b), f"{refresh_root}/changed")
    changed = spark.read.parquet(changed_path)
    roots = [root for (root,) in changed.select("underlying_root").distinct().collect()]
    if not roots:
        return spark.createDataFrame([], REFRESH_SCHEMA)

    # Sent to every task, so that rows stay in their underlyings' files.
    few = are_few(new_b) and are_few(changed)
    lookup, closes = (F.broadcast(changed), F.broadcast(new_b)) if few else (changed, new_b)

    names = schemas.names(schemas.LABELLED)
    stage = refreshed_labelled(spark, run)
    of_roots = F.col("underlying_root").isin(roots)
    old = flag_affected(stage.read().where(of_roots), lookup)
    # Roots that had no close when the features were written share the folder without a name.
    folders = F.col("priced_root").isNull() | F.col("priced_root").isin(roots)
    feats = scan_stage(spark, run.features, STORED_FEATURES).where(folders & of_roots)
    affected = flag_affected(feats, lookup).where("_affected").select(*schemas.names(schemas.CONTRACTS))
    added = labelled_from(features_from(affected, closes), closes)

    rebuilt = old.where(~F.col("_affected")).select(*names).unionByName(added.select(*names))
    if few:  # the rows still lie together by underlying
        write_stage(rebuilt, f"{refresh_root}/labelled", ("underlying_root",))
    else:
        write_per_underlying(rebuilt, f"{refresh_root}/labelled")
    replaced = dict(old.where("_affected").groupBy("underlying_root").count().collect())
    before = stage.rows_per_value()
    stage.publish(f"{refresh_root}/labelled", roots)
    after = stage.rows_per_value()
    run.closes = new_path
    # What a root holds now is what it held, less the replaced rows, plus the added ones.
    n_replaced = {root: replaced.get(root, 0) for root in roots}
    n_added = {root: after.get(root, 0) - before.get(root, 0) + n for root, n in n_replaced.items()}
    return spark.createDataFrame([(r, n_replaced[r], n_added[r]) for r in roots if n_replaced[r] or n_added[r]], REFRESH_SCHEMA)


def refresh_labelled(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Build the labelled stage with closes from responses fetched before
    ``cutoff`` (default: the first refetch), then refresh it with all
    responses."""
    land = Landing(spark, folder)
    aggs = land.table("underlying_aggs")
    cutoff = cutoff if cutoff is not None else first_refetch(aggs)
    before = aggs if cutoff is None else aggs.where(F.col("fetched_at") < F.lit(cutoff))
    run = run_decode(spark, land.raw_scan(), FlowRun(new_run_dir(spark, "flow")))
    run = run_labelled(spark, run_features(spark, _closes_of(before), run))
    return refresh_labelled_stage(spark, run, land.all_closes())


def _closes_of(aggs: DataFrame) -> DataFrame:
    from ..sources.closes import latest_closes

    return latest_closes(session_candidates(aggs))
