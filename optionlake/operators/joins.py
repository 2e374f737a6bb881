"""Lookups of underlying closes and previous closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import days_to_expiry, moneyness, years_to_expiry


def trade_date_spans(contracts: DataFrame) -> DataFrame:
    """First and last trade date of each non-NULL root.  One small row per
    root; partial aggregation keeps a hot root from gathering in a task."""
    return (
        contracts.where(F.col("underlying_root").isNotNull() & F.col("trade_date").isNotNull())
        .groupBy("underlying_root")
        .agg(F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"))
    )


def bound_closes(closes: DataFrame, spans: DataFrame) -> DataFrame:
    """Closes of each root limited to its traded span, inclusive."""
    return (
        closes.join(spans, "underlying_root")
        .where(F.col("trade_date").between(F.col("min_date"), F.col("max_date")))
        .select("underlying_root", "trade_date", "underlying_close")
    )


def join_trade_close(contracts: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join adding ``underlying_close`` on (root, trade date).  Closes are
    unique on that key, so no row is added or lost."""
    return contracts.join(closes, ["underlying_root", "trade_date"], "left").select(
        *contracts.columns, "underlying_close"
    )


def join_expiry_close(features: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join adding ``underlying_close_at_expiry``: the close on the exact
    expiration date; no nearby session stands in."""
    at_expiry = closes.select(
        "underlying_root",
        F.col("trade_date").alias("expiration_date"),
        F.col("underlying_close").alias("underlying_close_at_expiry"),
    )
    return features.join(at_expiry, ["underlying_root", "expiration_date"], "left").select(
        *features.columns, "underlying_close_at_expiry"
    )


def add_time_to_expiry(df: DataFrame) -> DataFrame:
    days = days_to_expiry("expiration_date", "trade_date")
    return df.withColumns({"days_to_expiry": days, "T_years": years_to_expiry(days)})


def add_moneyness(df: DataFrame) -> DataFrame:
    return df.withColumn("moneyness", moneyness("underlying_close", "strike_price"))


def backfill_underlying_price(snapshot: DataFrame, prev_close: DataFrame) -> DataFrame:
    """Fill a NULL ``underlying_price`` with the ticker's previous close."""
    cols = snapshot.columns
    joined = snapshot.join(prev_close, "ticker", "left")
    return joined.select(
        *[
            F.coalesce(F.col("underlying_price"), F.col("prev_close")).alias(c)
            if c == "underlying_price"
            else F.col(c)
            for c in cols
        ]
    )


def pending_files(listed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Listed days not yet loaded, one file per day: the smallest key.

    ``listed`` has ``key``, ``file_date`` and ``file_name``.  The per-day
    minimum is a partial aggregate; the loaded days are de-duplicated before
    the anti join so a day loaded twice cannot inflate it.
    """
    per_day = listed.groupBy("file_date").agg(F.min("key").alias("source_key"))
    done = loaded.select("file_date").where(F.col("file_date").isNotNull()).distinct()
    return (
        per_day.join(done, "file_date", "left_anti")
        .withColumn("file_name", F.concat(F.date_format("file_date", "yyyy-MM-dd"), F.lit(".csv.gz")))
        .select("file_date", "source_key", "file_name")
    )
