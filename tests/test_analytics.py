"""Reports over landed bars, on rows made up for the test."""

from optionlake.operators.analytics import duplicate_rows


def test_repeated_rows_are_counted_after_they_are_dealt(spark):
    nan = float("nan")
    rows = [("a", 0.0), ("a", -0.0), (None, nan), (None, nan), (None, nan), ("b", 1.0), ("a", None)]
    repeats = duplicate_rows(spark.createDataFrame(rows, "k string, x double").repartition(4))
    assert sorted((r.k or "", r.n_copies) for r in repeats.collect()) == [("", 3), ("a", 2)]
    plan = duplicate_rows(spark.range(10))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
