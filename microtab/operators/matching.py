"""Matching rows by order instead of equality, without building pairs.

Both operators put the two sides into one sorted sequence for each group and
carry the answer along with a running aggregate.  Rows are first reduced to
their distinct values, so a group that holds a large share of all rows is as
long as it has different values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtab.operators.joins import attach


def nearest_donor(rows: DataFrame, donors: DataFrame, by: Sequence[str], near: str, donor: Column, out: str) -> DataFrame:
    """``rows`` with ``out``: the donor of the same group whose ``near`` is closest.

    ``donor`` is a struct built from the donor's columns; ties go to the smallest
    one.  ``out`` is null where the group has no donor.  Neither side may have a
    null ``near``.  Null group keys match each other.
    """
    keys = list(by)
    offered = donors.groupBy(*keys, near).agg(F.min(donor).alias("_own"))
    asked = rows.select(*keys, near).distinct()
    values = offered.unionByName(asked, allowMissingColumns=True).groupBy(*keys, near).agg(F.min("_own").alias("_own"))
    found = F.when(F.col("_own").isNotNull(), F.struct(F.col(near).alias("at"), F.col("_own").alias("donor")))
    order = Window.partitionBy(*keys).orderBy(near)
    below = F.last(found, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.last(found, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(F.desc(near)).rowsBetween(Window.unboundedPreceding, 0)
    )
    distance = lambda side: F.when(side.isNotNull(), F.struct(F.abs(side["at"].cast("long") - F.col(near)).alias("distance"), side["donor"].alias("donor")))
    sides = values.select(*keys, near, below.alias("_below"), above.alias("_above"))
    nearest = sides.select(*keys, near, F.least(distance(F.col("_below")), distance(F.col("_above")))["donor"].alias(out))
    return attach(rows, nearest, [*keys, near])


def count_dominated(
    rows: DataFrame, others: DataFrame, by: Sequence[str], low: str, high: str, best: Column, bits: int, count_out: str, best_out: str
) -> DataFrame:
    """``rows`` with how many of ``others`` in their group have no larger ``low`` and no smaller ``high``.

    ``best_out`` is the smallest ``best`` among these, and has to start with
    ``low``; it is null, and the count 0, where there are none or a group key is
    null.  ``high`` is a whole number below ``2 ** bits``; smaller ones than 0
    count as 0.

    The values of ``high`` form a binary tree.  Every other row is counted in the
    ``bits + 1`` nodes above its value, and the values that are no smaller than
    a given one are exactly those of at most ``bits + 1`` nodes, in each of which
    only ``low`` has to be compared.
    """
    keys, at = list(by), F.greatest(F.col(high), F.lit(0))
    levels = range(bits + 1)
    above = F.array(*[F.struct(F.lit(level).alias("_level"), F.shiftright(at, level).alias("_node")) for level in levels])
    # A larger value first differs in a bit that is 0 here and 1 there.
    covering = F.array(
        F.struct(F.lit(0).alias("_level"), at.alias("_node")),
        *[
            F.when(F.shiftright(at, level) % 2 == 0, F.struct(F.lit(level).alias("_level"), (F.shiftright(at, level) + 1).alias("_node")))
            for level in range(bits)
        ],
    )
    present = others.dropna(subset=[*keys, low, high])
    counted = present.groupBy(*keys, low, high).agg(F.count(F.lit(1)).alias("_n"), F.min(best).alias("_best"))
    stored = counted.select(*keys, low, F.inline(above), "_n", "_best").groupBy(*keys, "_level", "_node", low).agg(
        F.sum("_n").alias("_n"), F.min("_best").alias("_best")
    )
    asked = rows.select(*keys, low, high).dropna().distinct()
    looks = asked.select(*keys, low, high, F.explode(F.array_compact(covering)).alias("_look")).select(*keys, low, high, "_look.*")
    # Equal values of low count, so what is stored comes before what is asked.
    order = Window.partitionBy(*keys, "_level", "_node").orderBy(low, F.col(high).isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = stored.unionByName(looks, allowMissingColumns=True).select(
        *keys, low, high, F.sum("_n").over(order).alias("_n"), F.min("_best").over(order).alias("_best")
    )
    found = both.filter(F.col(high).isNotNull()).groupBy(*keys, low, high).agg(F.sum("_n").alias(count_out), F.min("_best").alias(best_out))
    return attach(rows, found, [*keys, low, high]).withColumn(count_out, F.coalesce(count_out, F.lit(0)).cast("bigint"))
