"""Stored day summaries and the drift between months, against exact distributions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from optionlake import schemas
from optionlake.plans.feature_drift import add_to_summaries, complete_features, drift_by_month


def feature_rows(spark, months, per_month=20_000):
    """Made-up features: option_close moves from month to month, the others do not."""
    month = F.floor(F.col("id") / per_month).cast("int")
    day = F.expr(f"date_add(add_months(date'2025-01-01', cast(floor(id / {per_month}) as int)), cast(id % 5 as int))")
    value = {"option_is_call": F.col("id") % 2, "option_close": F.randn(3) + month * 0.5, "volume": F.lit(7)}
    columns = [value.get(c, F.rand(i)).alias(c) for i, c in enumerate(schemas.MODEL_FEATURES)]
    return spark.range(months * per_month, numPartitions=4).select(day.alias("trade_date"), F.lit(3).alias("days_to_expiry"), *columns)


def exact_drift(now, before):
    at = np.concatenate([now, before])
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return np.abs(share(now) - share(before)).max()


def test_drift_is_close_to_the_exact_distance(spark, scratch):
    rows = feature_rows(spark, 3)
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    got = {(r.month.month, r.feature): r for r in drift_by_month(add_to_summaries(rows, f"{scratch}/days", "all")).collect()}
    assert len(got) == 3 * len(schemas.MODEL_FEATURES)
    data = rows.toPandas()
    month = np.array([d.month for d in data.trade_date])
    for (m, feature), r in got.items():
        now, before = data[feature][month == m].to_numpy(float), data[feature][month < m].to_numpy(float)
        assert (r.n_rows, r.n_before) == (len(now), len(before))
        assert r.median in now and (now < r.median).mean() <= 0.51 and (now > r.median).mean() <= 0.51
        assert r.drift is None if m == 1 else r.drift == pytest.approx(exact_drift(now, before), abs=0.02)
    assert got[3, "option_close"].drift > 0.2 and got[3, "volume"].drift == 0


def test_loads_are_added_once_and_touch_only_their_days(spark, scratch):
    rows, table = feature_rows(spark, 2, 500), f"{scratch}/days"
    first, late = rows.where("option_is_call = 0"), rows.where("option_is_call = 1 and trade_date < '2025-02-01'")
    add_to_summaries(first, table, "a")
    counts = lambda days: {(r.month.month, r.feature): (r.n_rows, r.n_before) for r in drift_by_month(days).collect()}
    once = counts(add_to_summaries(late, table, "b"))
    again = counts(add_to_summaries(late, table, "b"))
    assert once == again and once[1, "volume"] == (500, 0) and once[2, "volume"] == (250, 500)
    days = spark.read.parquet(table)
    assert days.count() == days.select("trade_date").distinct().count() == 10
    assert {tuple(sorted(r.loads)) for r in days.where("trade_date < '2025-02-01'").collect()} == {("a", "b")}


def test_incomplete_rows_take_no_part(spark):
    rows = feature_rows(spark, 1, 10)
    odd = rows.limit(1)
    bad = [odd.withColumn("moneyness", F.lit(None).cast("double")), odd.withColumn("option_close", F.lit(float("nan"))), odd.withColumn("days_to_expiry", F.lit(-1))]
    for other in bad:
        rows = rows.unionByName(other)
    assert complete_features(rows).count() == 10


def test_fully_different_months_are_one_apart(spark, scratch):
    day = F.when(F.col("id") < 3, F.lit(dt.date(2025, 1, 1))).otherwise(F.lit(dt.date(2025, 2, 1)))
    rows = spark.range(7).select(day.alias("trade_date"), *[F.col("id").alias(c) for c in schemas.MODEL_FEATURES])
    got = {r.month.month: (r.median, r.drift) for r in drift_by_month(add_to_summaries(rows, f"{scratch}/days", "x")).where("feature = 'volume'").collect()}
    assert got == {1: (1.0, None), 2: (4.0, 1.0)}
