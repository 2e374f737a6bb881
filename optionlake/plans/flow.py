"""The bar-to-label flow over a landing folder, lazy and as stage jobs.

Lazy: :class:`Landing` composes features → labelled as one Catalyst plan over
the decoded bars, for queries that only aggregate over it.  Jobs: :func:`run_decode`,
:func:`run_features` and :func:`run_labelled` write each stage as Parquet and
read it back, cutting lineage at every stage so a lost executor costs at most
one stage.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.bars import date_bars, decode_bars, decode_contracts, project_bars
from ..operators.filters import add_label, filter_labelable, filter_positive_prices, spot_case
from ..operators.joins import (
    add_moneyness,
    add_time_to_expiry,
    bound_closes,
    join_expiry_close,
    join_trade_close,
    trade_date_spans,
)
from ..operators.quality import class_balance, null_counts, parse_failed, summarize
from ..session import new_run_dir
from ..sources.bars import scan_day_bars_table
from ..sources.closes import scan_underlying_closes
from ..sources.landing import read_landed, table_path
from ..sources.stages import scan_stage, write_per_underlying, write_stage


# Columns of the labelled table whose NULLs are counted.
NULL_COUNT_COLUMNS = (
    "contract_symbol",
    "trade_date",
    "expiration_date",
    "strike_price",
    "underlying_close",
    "T_years",
    "moneyness",
    "underlying_close_at_expiry",
    "label_expire_itm",
)

# Closes that are still sent to every task: 10,000 underlyings for about a year.
LOOKUP_CLOSES = 3_000_000

# The features stage with the column that names its folders; see :func:`run_features`.
STORED_FEATURES = T.StructType([*schemas.FEATURES.fields, T.StructField("priced_root", T.StringType())])


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Stop when ``df`` is empty; otherwise return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"{name} has no rows; the job cannot continue")
    return df


def features_from(contracts: DataFrame, closes: DataFrame) -> DataFrame:
    """Contracts + closes → features."""
    return add_moneyness(add_time_to_expiry(join_trade_close(contracts, closes)))


def labelled_from(features: DataFrame, closes: DataFrame) -> DataFrame:
    """Features + closes limited to each root's traded span → the labelled training table."""
    return filter_positive_prices(add_label(filter_labelable(join_expiry_close(features, closes))))


class Landing:
    """Lazy views of the landed tables in one folder and of the flow over them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.folder, name)

    def raw_scan(self) -> DataFrame:
        return scan_day_bars_table(self.spark, table_path(self.folder, "day_bars"))

    def decoded(self) -> DataFrame:
        return decode_bars(self.raw_scan())

    def all_closes(self, start=None, end=None) -> DataFrame:
        return scan_underlying_closes(self.table("underlying_aggs"), start, end)

    @cached_property
    def stored_bars(self) -> DataFrame:
        """The decoded bars, written once.

        Conditions on a joined view move down to the scan and would decode each
        symbol again for every piece they test.
        """
        path = write_stage(self.decoded(), f"{new_run_dir(self.spark, 'decoded-bars')}/contracts")
        return scan_stage(self.spark, path, schemas.CONTRACTS)

    def bounded_closes(self) -> DataFrame:
        return bound_closes(self.all_closes(), trade_date_spans(self.stored_bars))

    @cached_property
    def few_closes(self) -> bool:
        return self.all_closes().count() <= LOOKUP_CLOSES

    def _lookup(self, closes: DataFrame) -> DataFrame:
        return F.broadcast(closes) if self.few_closes else closes

    def features(self) -> DataFrame:
        # A root's trade dates lie in its traded span, so the closes need no bounds here.
        return features_from(self.stored_bars, self._lookup(self.all_closes()))

    def with_expiry_close(self) -> DataFrame:
        return join_expiry_close(self.features(), self._lookup(self.bounded_closes()))

    def labelled(self) -> DataFrame:
        return labelled_from(self.features(), self._lookup(self.bounded_closes()))


@dataclass
class FlowRun:
    """Paths of the stages one run wrote."""

    root: str
    bars: str | None = None
    contracts: str | None = None
    spans: str | None = None
    closes: str | None = None
    features: str | None = None
    labelled: str | None = None


def run_decode(spark: SparkSession, raw_bars: DataFrame, run: FlowRun) -> FlowRun:
    """Write the bars stage, decode it into the contracts stage, and store
    the report on both.

    Bars are rebalanced on the trade date, so each task writes a few days however
    the landing was cut into files, and a day with a third of all rows is split.
    """
    rows = F.count(F.lit(1)).alias("n_rows")
    n_bars, n_contracts = Observation(), Observation()
    laid_out = date_bars(project_bars(raw_bars)).hint("rebalance", "trade_date")
    run.bars = write_stage(laid_out.observe(n_bars, rows), f"{run.root}/bars", ("trade_date",))
    contracts = decode_contracts(scan_stage(spark, run.bars, schemas.BARS))
    counted = contracts.observe(n_contracts, rows, F.count_if(parse_failed()).alias("n_failed"))
    run.contracts = write_stage(counted, f"{run.root}/contracts", ("trade_date",))
    decode_report(spark, n_bars.get, n_contracts.get).write.parquet(f"{run.root}/reports/decode")
    return run


def decode_report(spark: SparkSession, bars: dict, contracts: dict) -> DataFrame:
    """Rows per stage and parse failures of a decode run, in one row each, from
    what was counted while the stages were written."""
    counts = [("bars", bars["n_rows"], None), ("contracts", contracts["n_rows"], contracts["n_failed"])]
    return spark.createDataFrame(counts, "stage string, n_rows long, n_failed long")


def are_few(closes: DataFrame) -> bool:
    """Whether stored closes can be sent to every task.

    The rows that look them up then keep their layout and are not shuffled.
    """
    return closes.count() <= LOOKUP_CLOSES


def run_features(spark: SparkSession, closes: DataFrame, run: FlowRun) -> FlowRun:
    """Bound the closes to each root's traded span, write both, then write the
    features stage kept per underlying.

    Roots without a close, such as the many misread symbols of a feed, share one
    folder: a folder for each would hold a row or two, and the files' number
    would outgrow the rows'.
    """
    contracts = scan_stage(spark, run.contracts, schemas.CONTRACTS)
    run.spans = write_stage(trade_date_spans(contracts), f"{run.root}/spans")
    bounded = bound_closes(closes, scan_stage(spark, run.spans))
    run.closes = write_stage(bounded, f"{run.root}/closes")
    stored = require_rows(scan_stage(spark, run.closes, schemas.CLOSES), "closes")
    root = F.col("underlying_root")
    folders = stored.select(root, root.alias("priced_root")).distinct()
    features = features_from(contracts, F.broadcast(stored) if are_few(stored) else stored).join(F.broadcast(folders), "underlying_root", "left")
    run.features = write_per_underlying(features, f"{run.root}/features", folder="priced_root")
    return run


def check_labelled(labelled: DataFrame) -> None:
    """Stop when a labelled row is dated after its expiry or has a label other
    than the one its prices force."""
    case, expected = spot_case()
    forced_otherwise = case.isNotNull() & ~F.col("label_expire_itm").eqNullSafe(expected)
    late, wrong = labelled.agg(F.count_if(F.col("days_to_expiry") < 0), F.count_if(forced_otherwise)).first()
    if late or wrong:
        raise ValueError(f"labelled rows: {late} are dated after expiry and {wrong} have a wrong label")


def run_labelled(spark: SparkSession, run: FlowRun) -> FlowRun:
    """Write the labelled stage kept per underlying, check it, and store its
    reports."""
    features = scan_stage(spark, run.features, schemas.FEATURES)
    closes, path = scan_stage(spark, run.closes, schemas.CLOSES), f"{run.root}/labelled"
    if are_few(closes):  # the features already lie together by underlying
        run.labelled = write_stage(labelled_from(features, F.broadcast(closes)), path, ("underlying_root",))
    else:
        run.labelled = write_per_underlying(labelled_from(features, closes), path)
    labelled = scan_stage(spark, run.labelled, schemas.LABELLED)
    check_labelled(labelled)
    class_balance(labelled).write.parquet(f"{run.root}/reports/class-balance")
    null_counts(labelled, NULL_COUNT_COLUMNS).write.parquet(f"{run.root}/reports/null-counts")
    summarize(labelled, "moneyness").write.parquet(f"{run.root}/reports/moneyness")
    return run


def run_flow(spark: SparkSession, folder: str, until: str = "labelled") -> FlowRun:
    """Run the stage jobs over a landing folder into a fresh run folder."""
    land = Landing(spark, folder)
    run = run_decode(spark, land.raw_scan(), FlowRun(new_run_dir(spark, "flow")))
    if until == "contracts":
        return run
    run = run_features(spark, land.all_closes(), run)
    if until == "features":
        return run
    return run_labelled(spark, run)


def decode_bars_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every landed bar line, writing the bars and contracts stages."""
    run = run_flow(spark, folder, until="contracts")
    return scan_stage(spark, run.contracts, schemas.CONTRACTS)


def build_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attach trade-date closes and derive time to expiry and moneyness for
    every decoded bar, writing the features stage per underlying."""
    run = run_flow(spark, folder, until="features")
    return scan_stage(spark, run.features, schemas.FEATURES)


def build_labelled_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label every traded contract by whether it expired in the money,
    writing the labelled training table per underlying."""
    run = run_flow(spark, folder)
    return scan_stage(spark, run.labelled, schemas.LABELLED)


# --- Reference SQL (DuckDB) of what the flow returns, over the landed tables.

# Every landed bar line, dated and decoded.
DECODED_BARS_SQL = r"""
SELECT contract_symbol, volume, option_close, window_start_raw, epoch_seconds,
       DATE '1970-01-01' + CAST((secs - (((secs % 86400) + 86400) % 86400)) // 86400 AS INTEGER) AS trade_date,
       CASE WHEN ok THEN regexp_extract(contract_symbol, '^O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})$', 1) END AS underlying_root,
       CASE WHEN ok THEN CAST(try_strptime(
            CASE WHEN CAST(substr(yymmdd, 1, 2) AS INTEGER) <= 69 THEN '20' ELSE '19' END || yymmdd,
            '%Y%m%d') AS DATE) END AS expiration_date,
       CASE WHEN ok AND regexp_extract(contract_symbol, '^O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})$', 3) = 'C' THEN 1 ELSE 0 END AS option_is_call,
       CASE WHEN ok THEN CAST(regexp_extract(contract_symbol, '^O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})$', 4) AS DOUBLE) / 1000.0 END AS strike_price
FROM (
  SELECT *, (window_start_raw - (((window_start_raw % divisor) + divisor) % divisor)) // divisor AS secs,
         window_start_raw / CAST(divisor AS DOUBLE) AS epoch_seconds,
         regexp_extract(contract_symbol, '^O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})$', 2) AS yymmdd
  FROM (
    SELECT ticker AS contract_symbol, volume,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS option_close,
           window_start AS window_start_raw,
           CASE WHEN window_start >= 100000000000000000 OR window_start <= -100000000000000000 THEN 1000000000
                WHEN window_start >= 100000000000000 OR window_start <= -100000000000000 THEN 1000000
                WHEN window_start >= 100000000000 OR window_start <= -100000000000 THEN 1000
                ELSE 1 END AS divisor,
           coalesce(regexp_full_match(ticker, 'O:([A-Z0-9]+)([0-9]{6})([CP])([0-9]{8})'), false) AS ok
    FROM day_bars
  )
)
"""

# One close per (root, session day): adjusted OK responses, latest fetch wins.
UNDERLYING_CLOSES_SQL = r"""
SELECT underlying_root, trade_date, underlying_close FROM (
  SELECT *, row_number() OVER (PARTITION BY underlying_root, trade_date
                               ORDER BY fetched_at DESC, request_id DESC, underlying_close DESC) AS rn
  FROM (
    SELECT root AS underlying_root,
           DATE '1970-01-01' + CAST((r.t - (((r.t % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS trade_date,
           r.c AS underlying_close, fetched_at, request_id
    FROM (SELECT root, fetched_at, request_id, unnest(results) AS r
          FROM underlying_aggs WHERE adjusted AND status = 'OK')
    WHERE r.t IS NOT NULL AND r.c IS NOT NULL AND NOT isnan(r.c)
  )
) WHERE rn = 1
"""

# Closes limited to each root's first..last trade date in the decoded bars.
BOUNDED_CLOSES_SQL = f"""
SELECT c.underlying_root, c.trade_date, c.underlying_close
FROM ({UNDERLYING_CLOSES_SQL}) c
JOIN (SELECT underlying_root, min(trade_date) AS min_date, max(trade_date) AS max_date
      FROM ({DECODED_BARS_SQL}) WHERE underlying_root IS NOT NULL AND trade_date IS NOT NULL
      GROUP BY underlying_root) s USING (underlying_root)
WHERE c.trade_date BETWEEN s.min_date AND s.max_date
"""

# Decoded bars with the trade-date close, time to expiry and moneyness.
FEATURES_SQL = f"""
SELECT d.*, c.underlying_close,
       CAST(date_diff('day', d.trade_date, d.expiration_date) AS INTEGER) AS days_to_expiry,
       CAST(date_diff('day', d.trade_date, d.expiration_date) AS DOUBLE) / 365.0 AS T_years,
       CASE WHEN d.strike_price = 0 THEN NULL
            ELSE round((c.underlying_close - d.strike_price) / d.strike_price, 6) END AS moneyness
FROM ({DECODED_BARS_SQL}) d
LEFT JOIN ({BOUNDED_CLOSES_SQL}) c
  ON c.underlying_root = d.underlying_root AND c.trade_date = d.trade_date
"""

# Features with the close on the exact expiration date.
WITH_EXPIRY_CLOSE_SQL = f"""
SELECT f.*, e.underlying_close AS underlying_close_at_expiry
FROM ({FEATURES_SQL}) f
LEFT JOIN ({BOUNDED_CLOSES_SQL}) e
  ON e.underlying_root = f.underlying_root AND e.trade_date = f.expiration_date
"""

# Expression of the expire-in-the-money label.
LABEL_EXPR_SQL = """CASE WHEN option_is_call = 1 AND underlying_close_at_expiry > strike_price THEN 1
            WHEN option_is_call = 0 AND underlying_close_at_expiry < strike_price THEN 1
            ELSE 0 END"""

# The labelled training table.
LABELLED_SQL = f"""
SELECT *, {LABEL_EXPR_SQL} AS label_expire_itm
FROM ({WITH_EXPIRY_CLOSE_SQL})
WHERE days_to_expiry >= 0 AND underlying_close IS NOT NULL AND underlying_close_at_expiry IS NOT NULL
  AND strike_price > 0 AND underlying_close > 0 AND underlying_close_at_expiry > 0
"""
