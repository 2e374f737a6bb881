"""Quick rounding against Spark's own."""

from pyspark.sql import functions as F

from optionlake.functions.numbers import round_half_up
from optionlake.functions.pricing import moneyness


def test_quick_rounding_equals_sparks(spark):
    odd = [None, 0.0, -0.0, 1e-7, -1e-7, 5e-7, -5e-7, 0.0000015, 1.0000005, 2.0000025, 0.1234565, 999999.9999995, 1e6, 1e12, -1e300, float("nan"), float("inf"), float("-inf")]
    given = spark.createDataFrame([(x,) for x in odd], "x double")
    prices = spark.range(200_000).select(((F.col("id") % 997 * 0.37 - F.col("id") % 1009 * 0.125) / (F.col("id") % 1009 * 0.125 + 0.5)).alias("x"))
    ties = spark.range(20_000).select(((F.col("id") - 10_000) / 2e6 + F.col("id") % 7).alias("x"))
    rows = given.union(prices).union(ties).select("x", round_half_up(F.col("x"), 6).alias("quick"), F.round("x", 6).alias("exact"))
    assert rows.where(~F.col("quick").eqNullSafe(F.col("exact")) | (F.col("quick").cast("string") != F.col("exact").cast("string"))).collect() == []


def test_most_moneyness_is_rounded_without_decimal_text(spark):
    plan = spark.range(1).select(moneyness(F.col("id") + 0.5, F.lit(2.0)).alias("m"))._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN" in plan and "FLOOR" in plan.upper()
