"""Analytics over decoded bars, labelled rows and snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_unit, file_date, trade_date
from ..functions.occ import expiration_from_yymmdd, is_call_from_cp, occ_parts, strike_from_raw
from .quality import QUANTILE_ACCURACY

DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def _rate(n_itm: str, n: str):
    return F.col(n_itm).cast("double") / F.col(n)


def itm_rate_by_moneyness_bucket(labelled: DataFrame, width: float = 0.05) -> DataFrame:
    """Share expiring in the money per side and moneyness bucket of ``width``
    (``floor(moneyness / width)``)."""
    return (
        labelled.where(F.col("moneyness").isNotNull())
        .groupBy("option_is_call", F.floor(F.col("moneyness") / F.lit(width)).cast("long").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label_expire_itm") == 1).alias("n_itm"))
        .withColumn("itm_rate", _rate("n_itm", "n_rows"))
    )


def label_by_expiry_week(labelled: DataFrame) -> DataFrame:
    """Labelled rows and in-the-money rate per expiry week (its Monday) and side:
    how the label's base rate drifts over the calendar."""
    week = F.date_trunc("week", "expiration_date").cast("date").alias("expiry_week")
    counts = labelled.groupBy(week, "option_is_call").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label_expire_itm") == 1).alias("n_itm")
    )
    return counts.withColumn("itm_rate", _rate("n_itm", "n_rows"))


def itm_rate_by_days_to_expiry(labelled: DataFrame) -> DataFrame:
    return (
        labelled.groupBy("option_is_call", "days_to_expiry")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label_expire_itm") == 1).alias("n_itm"),
            F.avg("moneyness").alias("avg_moneyness"),
        )
        .select("option_is_call", "days_to_expiry", "n_rows", "n_itm", _rate("n_itm", "n_rows").alias("itm_rate"), "avg_moneyness")
    )


def _dated(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("underlying_root").isNotNull() & F.col("trade_date").isNotNull())


def daily_volume_by_root(decoded: DataFrame) -> DataFrame:
    """Bars and contracts traded per root and day, calls and puts apart."""
    def side(flag):
        return F.coalesce(F.sum(F.when(F.col("option_is_call") == flag, F.col("volume"))), F.lit(0)).cast("long")

    return (
        _dated(decoded)
        .groupBy("underlying_root", "trade_date")
        .agg(F.count(F.lit(1)).alias("n_bars"), side(1).alias("call_volume"), side(0).alias("put_volume"))
        .withColumn("total_volume", F.col("call_volume") + F.col("put_volume"))
    )


def active_contracts_by_day(decoded: DataFrame) -> DataFrame:
    """Exact distinct contracts per root and day.  The first shuffle is keyed
    by the contract too, so a hot root spreads over many tasks."""
    return (
        _dated(decoded)
        .select("underlying_root", "trade_date", "contract_symbol")
        .distinct()
        .groupBy("underlying_root", "trade_date")
        .agg(F.count("contract_symbol").alias("n_contracts"))
    )


def approx_distinct_contracts_by_root(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct contracts per root;
    the sketch merges map-side, so no root's symbols gather in one task."""
    return (
        decoded.where(F.col("underlying_root").isNotNull())
        .groupBy("underlying_root")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("contract_symbol", rsd).cast("long").alias("n_contracts_approx"),
        )
    )


def moneyness_quantiles_by_root(labelled: DataFrame, probs: Sequence[float] = DECILES) -> DataFrame:
    """Approximate quantiles of moneyness per root, one row per probability.
    Quantile sketches merge map-side."""
    probs = list(probs)
    per_root = (
        labelled.where(F.col("moneyness").isNotNull())
        .groupBy("underlying_root")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("moneyness", probs, QUANTILE_ACCURACY).alias("qs"),
        )
    )
    p_array = F.array(*[F.lit(float(p)) for p in probs])
    return per_root.select("underlying_root", "n", F.posexplode("qs").alias("i", "q")).select(
        "underlying_root", F.element_at(p_array, F.col("i") + 1).alias("p"), "n", "q"
    )


def close_coverage_by_root(decoded: DataFrame, closes: DataFrame) -> DataFrame:
    """Days and bars of each root with and without a trade-date close.

    Bars are counted per (root, day) before the lookup, so the join touches
    one row per root and day instead of every bar.
    """
    per_day = decoded.where(F.col("underlying_root").isNotNull()).groupBy("underlying_root", "trade_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    has = per_day.join(closes.select("underlying_root", "trade_date", F.lit(True).alias("has_close")), ["underlying_root", "trade_date"], "left")
    has_close = F.coalesce(F.col("has_close"), F.lit(False))
    return has.groupBy("underlying_root").agg(
        F.count("trade_date").alias("n_days"),
        F.count_if(has_close & F.col("trade_date").isNotNull()).alias("n_days_with_close"),
        F.sum("n").cast("long").alias("n_bars"),
        F.coalesce(F.sum(F.when(~has_close, F.col("n"))), F.lit(0)).cast("long").alias("n_bars_without_close"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``n_copies``.  Grouping
    treats NULL as equal to NULL and NaN as equal to NaN.

    Nearly all rows are distinct, so a task that counts them holds them all; they
    are first dealt to tasks of bounded size, whatever the size of the files.
    """
    return df.hint("rebalance", *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def late_bars_by_file(bars: DataFrame) -> DataFrame:
    """Per landed file: lines dated before or after the file's own day.
    The file's day comes from its key, so no lookup is needed."""
    dated = bars.select(
        "source_key",
        file_date("source_key").alias("file_date"),
        trade_date("window_start").alias("trade_date"),
    )
    late = F.col("trade_date") < F.col("file_date")
    return dated.groupBy("source_key").agg(
        F.first("file_date").alias("file_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.count_if(F.col("trade_date") > F.col("file_date")).alias("n_early"),
        F.max(F.when(late, F.datediff("file_date", "trade_date"))).alias("max_lag_days"),
    )


def epoch_unit_mix(bars: DataFrame) -> DataFrame:
    return bars.groupBy("source_key", epoch_unit("window_start").alias("unit")).agg(F.count(F.lit(1)).alias("n_rows"))


def contract_summary(decoded: DataFrame) -> DataFrame:
    """Life of each decodable contract.  Aggregates on the symbol alone and
    decodes it again afterwards, keeping the shuffle key narrow."""
    ok = decoded.where(
        F.col("underlying_root").isNotNull() & F.col("expiration_date").isNotNull() & F.col("strike_price").isNotNull()
    )
    life = ok.groupBy("contract_symbol").agg(
        F.min("trade_date").alias("first_trade_date"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("n_bars"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("long").alias("total_volume"),
        F.max_by("option_close", F.struct("trade_date", "option_close")).alias("last_close"),
    )
    parts = occ_parts("contract_symbol")
    return life.select(
        "contract_symbol",
        parts["root"].alias("underlying_root"),
        expiration_from_yymmdd(parts["yymmdd"]).alias("expiration_date"),
        is_call_from_cp(parts["cp"]).alias("option_is_call"),
        strike_from_raw(parts["strike_raw"]).alias("strike_price"),
        "first_trade_date",
        "last_trade_date",
        "n_bars",
        "total_volume",
        "last_close",
    )


def snapshot_spread_by_root(snapshot: DataFrame) -> DataFrame:
    quoted = F.col("last_quote_bid").isNotNull() & F.col("last_quote_ask").isNotNull() & (F.col("last_quote_ask") >= F.col("last_quote_bid"))
    return snapshot.groupBy("ticker", "option_type").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count_if(quoted).alias("n_quoted"),
        F.avg(F.when(quoted, F.col("last_quote_ask") - F.col("last_quote_bid"))).alias("avg_spread"),
        F.sum("open_interest").cast("long").alias("total_open_interest"),
        F.sum("volume").cast("long").alias("total_volume"),
    )
