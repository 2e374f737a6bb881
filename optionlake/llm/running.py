"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optionlake.llm.shared import stored


def running(rows: DataFrame, group: str, order: list[str], sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with the total of each expression over the group's rows so far, this one included.

    ``sums`` are added up, ``xors`` combined bit by bit.  Rows are dealt to
    ranges of (group, order), so one group may fill many tasks.  Each range is
    totalled by itself; a group that runs on from earlier ranges starts from
    their totals, of which there are at most two for each range.
    """
    kinds = {name: (F.sum, c) for name, c in (sums or {}).items()} | {name: (F.bit_xor, c) for name, c in (xors or {}).items()}
    dealt = rows.select("*", *[c.alias(f"_{name}") for name, (_, c) in kinds.items()]).repartitionByRange(group, *order)
    dealt = stored(dealt.withColumn("_range", F.spark_partition_id()), "ranges")

    split = dealt.groupBy("_range").agg(F.max(group).alias(group)).select(group).distinct()
    totals = dealt.join(F.broadcast(split), group).groupBy(group, "_range").agg(*[f(f"_{name}").alias(f"_{name}") for name, (f, _) in kinds.items()])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(group, "_range", *[f(f"_{name}").over(earlier).alias(f"_before_{name}") for name, (f, _) in kinds.items()])

    so_far = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt.select(*rows.columns, "_range", *[f(f"_{name}").over(so_far).alias(f"_{name}") for name, (f, _) in kinds.items()])
    joined = local.join(F.broadcast(carried), [group, "_range"], "left")

    def combined(name: str) -> Column:
        own, before = F.col(f"_{name}"), F.coalesce(f"_before_{name}", F.lit(0))
        return (own + before if name in (sums or {}) else own.bitwiseXOR(before)).alias(name)

    return joined.select(*rows.columns, *[combined(name) for name in kinds])
