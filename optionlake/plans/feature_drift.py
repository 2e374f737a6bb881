"""How far the model's features move from month to month.

Each trade day keeps one stored row of quantile sketches, which can be merged.
New bars are added to their days' rows, and months are compared by merging days,
so no bar is read twice.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import new_run_dir
from ..sources.stages import scan_if_there, write_stage
from .flow import Landing

SKETCH_SIZE = 2048  # ranks are off by about 0.3% at most
POINTS = 1000  # steps into which each distribution is cut to compare it

SUMMARY_SCHEMA = "loads array<string>, n_rows long, " + ", ".join(f"{c} binary" for c in schemas.MODEL_FEATURES) + ", trade_date date"


def complete_features(features: DataFrame) -> DataFrame:
    """Rows not past their expiry that have every feature of the model."""
    present = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in schemas.MODEL_FEATURES]
    return features.where(reduce(lambda a, b: a & b, present, F.col("days_to_expiry") >= 0))


def add_to_summaries(rows: DataFrame, table: str, load: str) -> DataFrame:
    """Add the bars of one load to the stored summaries of their trade days.

    ``load`` names the bars, such as by their file.  A day remembers its loads, so
    running a load again changes nothing.  Other days' rows are not touched.
    """
    spark, staged = rows.sparkSession, new_run_dir(rows.sparkSession, "day-summaries")
    sketches = [F.kll_sketch_agg_double(F.col(c).cast("double"), SKETCH_SIZE).alias(c) for c in schemas.MODEL_FEATURES]
    new = rows.groupBy("trade_date").agg(F.array(F.lit(load)).alias("loads"), F.count("*").alias("n_rows"), *sketches)
    new.write.parquet(f"{staged}/new")
    days = spark.read.parquet(f"{staged}/new")
    stored = scan_if_there(spark, table, SUMMARY_SCHEMA)
    if stored is not None:
        days = days.join(stored.where(F.array_contains("loads", load)), "trade_date", "left_anti")
        both = days.unionByName(stored.join(days.select("trade_date"), "trade_date", "left_semi"))
        merged = [F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in schemas.MODEL_FEATURES]
        both.groupBy("trade_date").agg(F.flatten(F.collect_list("loads")).alias("loads"), F.sum("n_rows").alias("n_rows"), *merged).write.parquet(f"{staged}/merged")
        days = spark.read.parquet(f"{staged}/merged")
    write_stage(days, table, ("trade_date",), replace_partitions=True)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(table)


def drift_by_month(days: DataFrame) -> DataFrame:
    """Compare each month's features with those of all earlier months.

    ``drift`` is the largest distance between the two cumulative distributions:
    0 when alike, 1 when fully apart, NULL for the first month.
    """
    merged = [F.kll_merge_agg_double(c, SKETCH_SIZE).alias(c) for c in schemas.MODEL_FEATURES]
    months = days.groupBy(F.trunc("trade_date", "month").cast("date").alias("month")).agg(F.sum("n_rows").alias("n_rows"), *merged)
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("now")) for c in schemas.MODEL_FEATURES]))
    earlier = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = months.select("month", "n_rows", each).withColumns(
        {"n_before": F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)), "before": F.kll_merge_agg_double("now", SKETCH_SIZE).over(earlier)}
    )
    ranks = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    steps = lambda sketch, up: F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("at"), F.lit(up).alias("up")))
    before = F.when(F.col("n_before") > 0, steps("before", -1)).otherwise(F.array().cast("array<struct<at: double, up: int>>"))
    key = ["month", "feature", "n_rows", "n_before", "median"]
    points = rows.withColumn("median", F.kll_sketch_get_quantile_double("now", F.lit(0.5))).select(*key, F.inline(F.concat(steps("now", 1), before)))
    # The running sum at a value is the difference of the two distributions there.
    apart = F.sum("up").over(Window.partitionBy("month", "feature").orderBy("at")) / POINTS
    return points.withColumn("apart", F.abs(apart)).groupBy(*key).agg(F.when(F.col("n_before") > 0, F.max("apart")).alias("drift"))


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's model features against all earlier months, from the stored summaries of trade days."""
    rows = complete_features(Landing(spark, folder).features())
    return drift_by_month(add_to_summaries(rows, f"{new_run_dir(spark, 'feature-summaries')}/days", "landed"))
