"""Storing intermediate rows where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optionlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: a lost executor then costs no earlier work."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """Partitions for a shuffle whose count an operator must name itself."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_of(df: DataFrame, key: str, parts: int) -> Column:
    """The number, from 0, of the range of ``key`` that a row lies in; ``parts`` ranges of about equal rows.

    Only the key column is read to find the ranges, unlike
    ``repartitionByRange``, which computes whole rows to sample them.  A null
    key lies in range 0.
    """
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    above = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut < F.col(key))) if parts > 1 and cuts else F.lit(0)
    return F.coalesce(F.when(F.col(key).isNotNull(), above), F.lit(0)).cast("int")
