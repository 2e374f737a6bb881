"""Jobs over a landing folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds one Parquet dataset per landed table (``day_bars.parquet``,
``underlying_aggs.parquet``, ...).  Jobs that only read and aggregate stay
lazy, so Catalyst plans the whole chain from the scans; jobs whose purpose is
to write (stages, exports, loads) write into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import epoch_seconds as epoch_seconds_fn
from ..functions import epoch_unit, file_date as file_date_fn, file_name as file_name_fn
from ..functions import trade_date as trade_date_fn
from ..functions.occ import expiration_from_yymmdd, is_call_from_cp, occ_parts as occ_parts_fn
from ..functions.occ import strike_from_raw
from ..operators import analytics, quality
from ..operators import bars as bar_ops
from ..operators import filters, joins, snapshot as snap_ops
from ..session import new_run_dir
from ..sources import stages
from ..sources.bars import scan_day_bars_table
from ..sources.closes import latest_closes, session_candidates
from ..sources.closes import scan_prev_close as scan_prev_close_fn
from ..sources.landing import table_path
from ..sources.manifest import scan_file_manifest as scan_file_manifest_fn
from ..sources.snapshot import scan_option_snapshot as scan_option_snapshot_fn
from .flow import NULL_COUNT_COLUMNS, Landing, build_features_job, build_labelled_job, decode_bars_job, run_flow

LABELABLE_COLUMNS = (
    "contract_symbol",
    "trade_date",
    "underlying_root",
    "expiration_date",
    "option_is_call",
    "strike_price",
    "underlying_close",
    "days_to_expiry",
    "moneyness",
    "underlying_close_at_expiry",
)


def _distinct_tickers(land: Landing) -> DataFrame:
    return land.table("day_bars").select("ticker").where(F.col("ticker").isNotNull()).distinct()


# --- Symbols, epochs and keys -------------------------------------------------


def occ_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Root, date code, side and strike digits of every distinct symbol."""
    parts = occ_parts_fn("ticker")
    return _distinct_tickers(Landing(spark, folder)).select(
        "ticker", *[parts[p].alias(p) for p in ("root", "yymmdd", "cp", "strike_raw")]
    )


def occ_strike(spark: SparkSession, folder: str) -> DataFrame:
    """Strike price read from every distinct symbol."""
    parts = occ_parts_fn("ticker")
    return _distinct_tickers(Landing(spark, folder)).select(
        "ticker", strike_from_raw(parts["strike_raw"]).alias("strike_price")
    )


def occ_expiration(spark: SparkSession, folder: str) -> DataFrame:
    """Expiration date read from every distinct symbol."""
    parts = occ_parts_fn("ticker")
    return _distinct_tickers(Landing(spark, folder)).select(
        "ticker", expiration_from_yymmdd(parts["yymmdd"]).alias("expiration_date")
    )


def occ_is_call(spark: SparkSession, folder: str) -> DataFrame:
    """Call flag read from every distinct symbol."""
    parts = occ_parts_fn("ticker")
    return _distinct_tickers(Landing(spark, folder)).select(
        "ticker", is_call_from_cp(parts["cp"]).alias("option_is_call")
    )


def _distinct_epochs(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).table("day_bars").select("window_start").distinct()


def epoch_seconds(spark: SparkSession, folder: str, unit: str = "auto") -> DataFrame:
    """Unit and seconds of every distinct bar epoch."""
    return _distinct_epochs(spark, folder).select(
        "window_start",
        epoch_unit("window_start", unit).alias("unit"),
        epoch_seconds_fn("window_start", unit).alias("seconds"),
    )


def trade_date(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Calendar date in ``tz`` of every distinct bar epoch."""
    return _distinct_epochs(spark, folder).select(
        "window_start", trade_date_fn("window_start", "auto", tz).alias("trade_date")
    )


def file_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trade day and canonical file name of every listed object key."""
    return Landing(spark, folder).table("landing_objects").select(
        "key", file_date_fn("key").alias("file_date"), file_name_fn("key").alias("file_name")
    )


# --- Bars -----------------------------------------------------------------------


def scan_day_bars(spark: SparkSession, folder: str, skip_corrupt: bool = False) -> DataFrame:
    """The four bar columns the jobs use, matched by name, over all files."""
    return scan_day_bars_table(spark, table_path(folder, "day_bars"), skip_corrupt)


def project_bars(spark: SparkSession, folder: str) -> DataFrame:
    return bar_ops.project_bars(Landing(spark, folder).raw_scan())


def decode_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed bar line, dated and decoded; writes the bars and
    contracts stages and returns the contracts stage."""
    return decode_bars_job(spark, folder)


def filter_underlying(spark: SparkSession, folder: str, roots=(bar_ops.HOT_UNDERLYING,)) -> DataFrame:
    return bar_ops.filter_underlying(Landing(spark, folder).decoded(), roots)


def time_to_expiry(spark: SparkSession, folder: str) -> DataFrame:
    d = joins.add_time_to_expiry(Landing(spark, folder).decoded())
    return d.select("contract_symbol", "trade_date", "expiration_date", "days_to_expiry", "T_years")


def first_contracts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return quality.first_contracts(Landing(spark, folder).decoded(), k)


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few decoded rows, for a quick look at the stage."""
    cols = ["contract_symbol", "trade_date", "underlying_root", "expiration_date", "strike_price", "option_close"]
    return quality.preview(Landing(spark, folder).decoded(), cols, n)


# --- Closes and joins -----------------------------------------------------------


def scan_underlying_closes(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    return Landing(spark, folder).all_closes(start, end)


def scan_prev_close(spark: SparkSession, folder: str) -> DataFrame:
    return scan_prev_close_fn(Landing(spark, folder).table("prev_closes"))


def require_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The closes, after checking there is at least one."""
    from .flow import require_rows as check

    return check(Landing(spark, folder).all_closes(), "underlying closes")


def join_trade_close(spark: SparkSession, folder: str) -> DataFrame:
    f = Landing(spark, folder).features()
    return f.select("contract_symbol", "trade_date", "underlying_root", "expiration_date", "strike_price", "underlying_close")


def moneyness(spark: SparkSession, folder: str) -> DataFrame:
    f = Landing(spark, folder).features()
    return f.select("contract_symbol", "trade_date", "strike_price", "underlying_close", "moneyness")


def join_expiry_close(spark: SparkSession, folder: str) -> DataFrame:
    f = Landing(spark, folder).with_expiry_close()
    return f.select(
        "contract_symbol",
        "trade_date",
        "underlying_root",
        "expiration_date",
        "strike_price",
        "underlying_close",
        "underlying_close_at_expiry",
    )


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of every bar; writes the stages up to features."""
    return build_features_job(spark, folder)


def build_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training table; writes every stage and runs its checks."""
    return build_labelled_job(spark, folder)


def filter_labelable(spark: SparkSession, folder: str) -> DataFrame:
    w = Landing(spark, folder).with_expiry_close()
    return filters.filter_labelable(w).select(*LABELABLE_COLUMNS)


def filter_positive_prices(spark: SparkSession, folder: str) -> DataFrame:
    w = Landing(spark, folder).with_expiry_close()
    return filters.filter_positive_prices(filters.filter_labelable(w)).select(*LABELABLE_COLUMNS)


def label_expire_itm(spark: SparkSession, folder: str) -> DataFrame:
    w = filters.add_label(filters.filter_labelable(Landing(spark, folder).with_expiry_close()))
    return w.select(
        "contract_symbol", "trade_date", "option_is_call", "strike_price", "underlying_close_at_expiry", "label_expire_itm"
    )


def label_spot_checks(spark: SparkSession, folder: str) -> DataFrame:
    return filters.label_spot_checks(Landing(spark, folder).labelled())


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Features with the expiry close and label, no other filter, less rows
    missing a model feature, the label or the trade date."""
    w = filters.add_label(Landing(spark, folder).with_expiry_close())
    kept = filters.drop_incomplete(w, schemas.MODEL_FEATURES)
    return kept.select("trade_date", *schemas.MODEL_FEATURES, schemas.LABEL)


# --- Counts and reports ------------------------------------------------------------


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return quality.stage_row_counts(land.table("day_bars"), land.decoded(), land.with_expiry_close(), bar_ops.HOT_UNDERLYING)


def distinct_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_count(Landing(spark, folder).decoded(), "trade_date", "n_dates")


def count_by_trade_date(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return quality.count_by(Landing(spark, folder).decoded(), "trade_date", limit)


def count_by_expiration(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return quality.count_by(Landing(spark, folder).decoded(), "expiration_date", limit)


def count_by_underlying(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    return quality.count_by(Landing(spark, folder).decoded(), "underlying_root", limit)


def trade_date_span(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trade_date_span(Landing(spark, folder).decoded())


def count_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_parse_failures(Landing(spark, folder).decoded())


def count_negative_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_negative_expiry(Landing(spark, folder).with_expiry_close())


def decode_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.decode_quality_report(Landing(spark, folder).decoded())


def labelled_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.labelled_quality_report(Landing(spark, folder).labelled())


def summarize_moneyness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.summarize(Landing(spark, folder).labelled(), "moneyness")


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.class_balance(Landing(spark, folder).labelled())


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_counts(Landing(spark, folder).labelled(), NULL_COUNT_COLUMNS)


def moneyness_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return quality.moneyness_by_label(Landing(spark, folder).labelled())


def reconcile_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the landed bar files as found, with the total row
    count on every row."""
    path = table_path(folder, "day_bars")
    found = spark.read.parquet(path)
    n = found.count()
    rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(found.schema.fields)]
    listing = spark.createDataFrame(rows, "column string, data_type string, position int")
    return listing.orderBy("position").select("column", "data_type", F.lit(n).cast("long").alias("n_rows"))


def reconcile_trade_days(spark: SparkSession, folder: str) -> DataFrame:
    """File listing, load log, bars and sessions side by side, day by day."""
    land = Landing(spark, folder)
    bars = land.table("day_bars").select("source_key")
    return quality.reconcile_days(land.table("landing_objects"), land.table("loaded_days"), bars, land.all_closes())


def label_split_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that would change with unadjusted closes, for each underlying."""
    land = Landing(spark, folder)
    unadjusted = latest_closes(session_candidates(land.table("underlying_aggs"), adjusted=False))
    return quality.split_exposure(land.labelled(), unadjusted)


# --- Analytics ---------------------------------------------------------------------


def itm_rate_by_moneyness_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.itm_rate_by_moneyness_bucket(Landing(spark, folder).labelled())


def label_by_expiry_week(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.label_by_expiry_week(Landing(spark, folder).labelled())


def itm_rate_by_days_to_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.itm_rate_by_days_to_expiry(Landing(spark, folder).labelled())


def daily_volume_by_root(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_volume_by_root(Landing(spark, folder).decoded())


def active_contracts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.active_contracts_by_day(Landing(spark, folder).decoded())


def approx_distinct_contracts_by_root(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_contracts_by_root(Landing(spark, folder).decoded())


def moneyness_quantiles_by_root(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.moneyness_quantiles_by_root(Landing(spark, folder).labelled())


def close_coverage_by_root(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    return analytics.close_coverage_by_root(land.decoded(), land.all_closes())


def duplicate_bar_rows(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.duplicate_rows(Landing(spark, folder).table("day_bars"))


def late_bars_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_bars_by_file(Landing(spark, folder).table("day_bars"))


def epoch_unit_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.epoch_unit_mix(Landing(spark, folder).table("day_bars"))


def contract_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.contract_summary(Landing(spark, folder).decoded())


# --- Snapshots -----------------------------------------------------------------------


def scan_option_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return scan_option_snapshot_fn(Landing(spark, folder).table("chain_snapshots"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return snap_ops.coerce_numeric(scan_option_snapshot(spark, folder)).select(
        "ticker",
        "contract_symbol",
        "expiration_date",
        "option_type_raw",
        *snap_ops.NUMERIC_COLUMNS,
    )


def fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    filled = snap_ops.fill_counts(snap_ops.coerce_numeric(scan_option_snapshot(spark, folder)))
    return filled.select("ticker", "contract_symbol", "volume", "open_interest")


def backfill_underlying_price(spark: SparkSession, folder: str) -> DataFrame:
    coerced = snap_ops.coerce_numeric(scan_option_snapshot(spark, folder))
    filled = joins.backfill_underlying_price(coerced, scan_prev_close(spark, folder))
    return filled.select("ticker", "contract_symbol", "underlying_price")


def option_type(spark: SparkSession, folder: str) -> DataFrame:
    typed = snap_ops.add_option_type(scan_option_snapshot(spark, folder))
    return typed.select("ticker", "contract_symbol", "option_type_raw", "option_type")


def clean_snapshot_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned snapshot of all underlyings, lazily."""
    return snap_ops.clean_snapshot(scan_option_snapshot(spark, folder), scan_prev_close(spark, folder))


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the snapshots and write them as CSV; returns the file read back."""
    return write_snapshot_csv(spark, folder)


def write_snapshot_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = new_run_dir(spark, "snapshot-csv")
    stages.write_snapshot_csv(clean_snapshot_frame(spark, folder), out)
    return stages.read_snapshot_csv(spark, out, schemas.SNAPSHOT)


def snapshot_spread_by_root(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.snapshot_spread_by_root(clean_snapshot_frame(spark, folder))


# --- Landing and loading ----------------------------------------------------------------


def scan_file_manifest(spark: SparkSession, folder: str, months=None) -> DataFrame:
    return scan_file_manifest_fn(Landing(spark, folder).table("landing_objects"), months)


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    land = Landing(spark, folder)
    listed = land.table("landing_objects").where(F.col("size_bytes") > 0).select(
        "key", file_date_fn("key").alias("file_date")
    ).where(F.col("file_date").isNotNull())
    return joins.pending_files(listed, land.table("loaded_days"))


def export_training_set(spark: SparkSession, folder: str, max_files: int = 10) -> DataFrame:
    """Export the labelled table in at most ``max_files`` files; returns the
    export read back."""
    labelled = Landing(spark, folder).labelled()
    out = new_run_dir(spark, "export")
    stages.export_training_set(labelled, out, max_files)
    return stages.scan_stage(spark, out, schemas.LABELLED)


def union_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Bag union of every Parquet file of the per-underlying labelled stage."""
    run = run_flow(spark, folder)
    return stages.union_parts(spark, run.labelled, schemas.LABELLED)
