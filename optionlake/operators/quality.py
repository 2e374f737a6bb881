"""Data checks: counts, spans, parse failures, balance, NULLs, summaries.

Each check is one aggregate, so Spark combines partial counts map-side and
only a handful of rows reach the driver.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import file_date, label_expire_itm
from .filters import outcome_known, prices_positive

# Relative accuracy parameter of approximate quantiles: rank error <= n / 10000.
QUANTILE_ACCURACY = 10_000


def parse_failed() -> Column:
    """A decoded row whose symbol did not decode."""
    return (
        F.col("underlying_root").isNull()
        | (F.col("underlying_root") == "")
        | F.col("expiration_date").isNull()
        | F.col("strike_price").isNull()
    )


def stage_row_counts(raw: DataFrame, decoded: DataFrame, with_expiry: DataFrame, hot_root: str) -> DataFrame:
    """``(stage, n_rows)`` of the flow.  Landed, decoded and joined rows are
    counted apart, so lines lost in decoding or multiplied by a join show."""
    every = F.count(F.lit(1))
    counts = [
        (raw, {"raw": every}),
        (decoded, {"decoded": every, "hot_underlying": F.count_if(F.col("underlying_root") == hot_root)}),
        (with_expiry, {"features": every, "labelled": F.count_if(outcome_known() & prices_positive())}),
    ]
    rows = [df.agg(F.array(*[F.struct(F.lit(s).alias("stage"), n.alias("n_rows")) for s, n in of.items()]).alias("s")) for df, of in counts]
    return reduce(DataFrame.unionByName, rows).select(F.inline("s"))


def count_negative_expiry(with_expiry: DataFrame) -> DataFrame:
    """Rows dated after their contract's expiry: in all features, and among labelled rows."""
    negative = F.col("days_to_expiry") < 0
    return with_expiry.agg(
        F.count_if(negative).alias("n_negative"),
        F.count_if(negative & outcome_known() & prices_positive()).alias("n_negative_labelled"),
    )


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Number of distinct values of ``column``, NULL counting as one."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Rows per value of ``column``, ascending with NULL first."""
    out = df.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.col(column).asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def trade_date_span(df: DataFrame) -> DataFrame:
    """First and last trade date of each non-NULL root."""
    return (
        df.where(F.col("underlying_root").isNotNull())
        .groupBy("underlying_root")
        .agg(F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"))
    )


def count_parse_failures(decoded: DataFrame) -> DataFrame:
    return decoded.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(parse_failed()).alias("n_failed"))


def decode_quality_report(decoded: DataFrame) -> DataFrame:
    """Rows, parse failures, distinct trade dates (NULL as one value),
    distinct roots and the trade-date range, in one row.

    Rows are first combined per (trade date, root), so the distinct counts
    run over that small table instead of expanding every bar.
    """
    per_cell = decoded.groupBy("trade_date", "underlying_root").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(parse_failed()).alias("f")
    )
    return per_cell.agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("n_failed"),
        (F.count_distinct("trade_date") + F.max(F.col("trade_date").isNull().cast("long"))).alias("n_trade_dates"),
        F.count_distinct("underlying_root").alias("n_roots"),
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
    )


def _quantile(column: str, p, exact: bool) -> Column:
    if exact:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {column})")
    return F.percentile_approx(column, p, QUANTILE_ACCURACY)


def summarize(df: DataFrame, column: str = "moneyness", exact: bool = False) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of the non-NULL
    values of ``column``, in one row.  Quartiles are approximate unless
    ``exact``; either way they are actual values."""
    vals = df.where(F.col(column).isNotNull())
    return vals.agg(
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
        F.min(column).alias("min"),
        _quantile(column, 0.25, exact).alias("q25"),
        _quantile(column, 0.5, exact).alias("q50"),
        _quantile(column, 0.75, exact).alias("q75"),
        F.max(column).alias("max"),
    )


def moneyness_by_label(labelled: DataFrame, exact: bool = False) -> DataFrame:
    return (
        labelled.where(F.col("moneyness").isNotNull())
        .groupBy("label_expire_itm")
        .agg(
            _quantile("moneyness", 0.5, exact).alias("median_moneyness"),
            F.avg("moneyness").alias("avg_moneyness"),
        )
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """Rows per label with overall totals and the positive rate (3 places).
    The totals window runs over the two aggregated rows only."""
    per_label = labelled.groupBy("label_expire_itm").agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    return per_label.select(
        "label_expire_itm",
        "n_rows",
        F.sum("n_rows").over(everything).cast("long").alias("total"),
        F.sum(F.when(F.col("label_expire_itm") == 1, F.col("n_rows")).otherwise(0)).over(everything).cast("long").alias("pos"),
        F.sum(F.when(F.col("label_expire_itm") == 0, F.col("n_rows")).otherwise(0)).over(everything).cast("long").alias("neg"),
    ).withColumn("pos_rate", F.round(F.try_divide(F.col("pos").cast("double"), F.col("total")), 3))


def bag_changes(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Rows ``n_added`` to and ``n_removed`` from ``old`` to make ``new``, counting repeats; NULL equals NULL.
    Without ``old``, all rows are added and need no comparison."""
    if old is None:
        return new.agg(F.count(F.lit(1)).alias("n_added"), F.lit(0).cast("long").alias("n_removed"))
    tagged = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    net = tagged.groupBy(*old.columns).agg(F.sum("_n").alias("_n"))
    total = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).cast("long")
    return net.agg(total(F.col("_n")).alias("n_added"), total(-F.col("_n")).alias("n_removed"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count of each column, named ``n_null_<column>``, in one pass."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_null_{c}") for c in cols])


def labelled_quality_report(labelled: DataFrame) -> DataFrame:
    from .filters import spot_case

    case, expected = spot_case()
    return labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("days_to_expiry") < 0).alias("n_negative_expiry"),
        F.count_if(case.isNotNull() & (F.col("label_expire_itm") != expected)).alias("n_spot_violations"),
        F.count_if(F.col("label_expire_itm") == 1).alias("n_pos"),
        F.count_if(F.col("label_expire_itm") == 0).alias("n_neg"),
        F.round(F.try_divide(F.count_if(F.col("label_expire_itm") == 1).cast("double"), F.count(F.lit(1))), 3).alias("pos_rate"),
        F.count_if(F.col("moneyness").isNull()).alias("n_null_moneyness"),
    )


FIRST_CONTRACT_COLUMNS = (
    "trade_date",
    "expiration_date",
    "strike_price",
    "contract_symbol",
    "option_close",
    "volume",
    "window_start_raw",
)


def first_contracts(contracts: DataFrame, k: int = 20) -> DataFrame:
    """First ``k`` rows by trade date, expiry and strike, NULLs first, ties
    broken on the other columns.  Planned as a top-k, not a full sort."""
    cols = list(FIRST_CONTRACT_COLUMNS)
    return contracts.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(k)


def preview(df: DataFrame, cols: Sequence[str] | None = None, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Chosen columns of ``n`` rows; arbitrary rows unless ``order_by``."""
    out = df.select(*(cols or df.columns))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def reconcile_days(listed: DataFrame, loads: DataFrame, bars: DataFrame, closes: DataFrame) -> DataFrame:
    """Every trade day that any source knows, with what each of them has for it.

    ``listed`` are files with key and size, ``loads`` the load log, ``bars`` the
    landed lines and ``closes`` those of the underlyings.  A day with bars but no
    file, or with several loads, then stands out.  Files and bars whose key names
    no day share a row without one.
    """
    day = lambda key: file_date(key).alias("trade_day")
    filled = F.coalesce(F.col("size_bytes") > 0, F.lit(False))
    # Bars are counted for each file first, so its key is read once.
    per_file = bars.groupBy("source_key").agg(F.count("*").alias("n_bars"))
    dated_loads = loads.where("file_date is not null").groupBy(F.col("file_date").alias("trade_day"))
    counts = [
        listed.select(day("key"), filled.cast("long").alias("n_files"), (~filled).cast("long").alias("n_empty_files")),
        dated_loads.agg(F.count_distinct("run_id").alias("n_loads")),
        per_file.select(day("source_key"), "n_bars"),
        closes.groupBy(F.col("trade_date").alias("trade_day")).agg(F.count_distinct("underlying_root").alias("n_closes")),
    ]
    names = ("n_files", "n_empty_files", "n_loads", "n_bars", "n_closes")
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return together.groupBy("trade_day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


def split_exposure(labelled: DataFrame, unadjusted: DataFrame) -> DataFrame:
    """For each underlying, how many labels hinge on split adjustment.

    Closes are adjusted for splits, strikes are not.  ``unadjusted`` closes stand
    in for those at expiry: ``n_checked`` rows have one, ``n_differs`` of them
    another close, and ``n_changed`` another label.
    """
    other = unadjusted.select("underlying_root", F.col("trade_date").alias("expiration_date"), F.col("underlying_close").alias("_other"))
    rows = labelled.join(other, ["underlying_root", "expiration_date"], "left")
    changed = label_expire_itm("option_is_call", "_other", "strike_price") != F.col("label_expire_itm")
    return rows.groupBy("underlying_root").agg(
        F.count("*").alias("n_rows"),
        F.count("_other").alias("n_checked"),
        F.count_if(F.col("_other") != F.col("underlying_close_at_expiry")).alias("n_differs"),
        F.count_if(F.col("_other").isNotNull() & changed).alias("n_changed"),
    )
