"""Running totals and gapless numbers inside groups of any size.

A plain window per group sorts the whole group in one task, which fails when
one group holds a third of all rows.  Here every group is cut into lanes by a
hash of its rows' keys; a window runs inside each lane, and the totals of the
lanes before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE_ROWS = 2_000


def with_running_total(
    rows: DataFrame,
    group: str,
    keys: list[str],
    amount: Column,
    total: str,
    n_rows: int,
    ties: list[str] | None = None,
) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the group's rows before this one.

    Rows are ordered by a hash of ``keys`` and ``ties`` and then by these,
    so the result does not depend on partitioning; rows equal in all of these
    take any order among themselves.  ``n_rows`` is the row count of the
    input and only sizes the lanes.  ``group`` may be null.  With an amount of
    one the total numbers the rows of each group from 0 without gaps.
    """
    lanes = max(1, -(-n_rows // LANE_ROWS))
    order = F.xxhash64(*keys, *(ties or []))
    dealt = rows.withColumns({"lane": F.pmod(order, F.lit(lanes)), "lane_order": order, "lane_amount": amount})
    sums = dealt.groupBy(F.col(group).alias("lane_group"), F.col("lane").alias("lane_no")).agg(
        F.sum("lane_amount").alias("lane_sum")
    )
    before = Window.partitionBy("lane_group").orderBy("lane_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("lane_start", F.coalesce(F.sum("lane_sum").over(before), F.lit(0))).drop("lane_sum")
    inside = (
        Window.partitionBy(group, "lane")
        .orderBy("lane_order", *keys, *(ties or []))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = dealt.withColumn("lane_before", F.coalesce(F.sum("lane_amount").over(inside), F.lit(0)))
    same_lane = numbered[group].eqNullSafe(starts["lane_group"]) & (numbered["lane"] == starts["lane_no"])
    return (
        numbered.join(starts, same_lane)
        .withColumn(total, (F.col("lane_start") + F.col("lane_before")).cast("long"))
        .drop("lane", "lane_order", "lane_amount", "lane_group", "lane_no", "lane_start", "lane_before")
    )
