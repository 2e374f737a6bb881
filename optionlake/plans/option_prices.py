"""What option prices say about their underlying: its volatility, and its close where none landed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.volatility import implied_volatility as volatility_of
from ..session import new_run_dir
from .flow import Landing

RATE = 0.04  # yearly interest, continuously compounded


def _finite(name: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def add_implied_volatility(features: DataFrame, rate: float = RATE) -> DataFrame:
    """Priced options before their expiry, with the volatility that their price implies."""
    priced = [_finite(c) & (F.col(c) > 0) for c in ("underlying_close", "strike_price", "option_close")]
    rows = features.where(reduce(lambda a, b: a & b, priced, F.col("days_to_expiry") > 0))
    return rows.withColumn("implied_vol", volatility_of("underlying_close", "strike_price", "T_years", "option_close", "option_is_call", rate))


def implied_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly volatility implied by each traded option's price; NULL where no volatility gives that price."""
    return add_implied_volatility(Landing(spark, folder).features()).select(
        "contract_symbol", "trade_date", "underlying_root", "expiration_date", "option_is_call", "strike_price", "underlying_close", "T_years", "option_close", "implied_vol"
    )


def infer_closes(features: DataFrame, rate: float = RATE) -> DataFrame:
    """Each underlying's close on each trade date by put-call parity.

    A call and a put of one strike and expiry give an estimate: the call's price
    less the put's, plus the discounted strike.  The median over all pairs is
    taken.  Repeated bars count once.  Days with a landed close are inferred too,
    which shows the error.  One row for each underlying and day with a pair:
    n_pairs, inferred_close and the landed underlying_close.
    """
    rows = features.where((F.col("days_to_expiry") >= 0) & F.col("strike_price").isNotNull() & _finite("option_close"))
    # A strike's prices of one day are few, so pairing them in place spares a join of the bars with themselves.
    prices = lambda call: F.collect_set(F.when(F.col("option_is_call") == call, F.col("option_close")))
    strikes = rows.groupBy("underlying_root", "trade_date", "expiration_date", "strike_price").agg(
        prices(1).alias("calls"), prices(0).alias("puts"), F.first("T_years").alias("T_years"), F.first("underlying_close").alias("underlying_close")
    )
    paid = F.col("strike_price") * F.exp(-F.lit(rate) * F.col("T_years"))
    pairs = strikes.select("*", F.explode("calls").alias("call")).select("underlying_root", "trade_date", "underlying_close", "call", paid.alias("paid"), F.explode("puts").alias("put"))
    return pairs.groupBy("underlying_root", "trade_date").agg(
        F.count("*").alias("n_pairs"), F.median(F.col("call") - F.col("put") + F.col("paid")).alias("inferred_close"), F.first("underlying_close").alias("underlying_close")
    )


def fill_closes(closes: DataFrame, inferred: DataFrame) -> DataFrame:
    """Landed closes, and inferred ones for the days without; ``is_inferred`` tells them apart."""
    columns = ["underlying_root", "trade_date", "underlying_close"]
    gaps = inferred.select("underlying_root", "trade_date", F.col("inferred_close").alias("underlying_close")).join(closes, columns[:2], "left_anti")
    return closes.select(*columns, F.lit(False).alias("is_inferred")).unionByName(gaps.select(*columns, F.lit(True).alias("is_inferred")))


def infer_missing_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Closes inferred from option prices, beside the landed ones.

    Also writes a table of closes whose gaps are filled with them.
    """
    land, out = Landing(spark, folder), new_run_dir(spark, "inferred-closes")
    infer_closes(land.features()).write.parquet(f"{out}/inferred")
    inferred = spark.read.parquet(f"{out}/inferred")
    fill_closes(land.all_closes(), inferred).write.parquet(f"{out}/closes")
    return inferred
