"""Consecutive positions in a global sort order, without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, order: list[Column | str], name: str = "position",
              start: int = 1) -> DataFrame:
    """Add ``name``: the 1-based (or ``start``-based) place of each row in ``order``.

    The sort range-partitions the rows, so partition numbers follow the order;
    ``monotonically_increasing_id`` gives each row's partition and place in it.
    Partition sizes (one small row per partition) become offsets. The sorted,
    tagged rows are checkpointed so the ids are fixed before they are joined.
    """
    tagged = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint())
    part = F.shiftright(F.col("_mid"), 33)
    sizes = (tagged.groupBy(part.alias("_part"))
             .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .withColumn("_offset", F.coalesce(F.sum("_n").over(
                 Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                 F.lit(0)))
             .drop("_n"))
    return (tagged.withColumn("_part", part)
                  .join(F.broadcast(sizes), "_part")
                  .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")
                                     + F.lit(start)).cast("long"))
                  .drop("_part", "_mid", "_first", "_offset"))


def sums_before(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows of the same ``group`` that come
    earlier in ``order`` (a distributed exclusive prefix sum).

    Rows are range-sorted by (group, order); each partition computes running
    sums over its own rows, and per-partition totals (one row per partition and
    group) give the offsets, so no group is ever gathered into one task.
    """
    tagged = (df.orderBy(group, order)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint())
    totals = tagged.groupBy("_part", group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    prior = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", group, *[
        F.coalesce(F.sum(f"_t_{v}").over(prior), F.lit(0)).alias(f"_o_{v}") for v in values])
    local = (Window.partitionBy("_part", group).orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    out = tagged.join(F.broadcast(offsets), ["_part", group])
    for v in values:
        out = out.withColumn(f"{v}_before",
                             F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(local), F.lit(0)))
    return out.drop("_part", *[f"_o_{v}" for v in values])
