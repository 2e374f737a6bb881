"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links(a, b)`` may hold repeats and both directions.  Each round points
    every node's larger neighbours, then its smaller ones, at the smallest; the
    links end as stars around the smallest nodes.  A round is checkpointed, so
    a lost executor costs one round.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        small = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        joined = large.join(small, F.col("a") == F.col("n"))
        links = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("n", "m")).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        before = now
