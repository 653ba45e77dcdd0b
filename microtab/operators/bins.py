"""Equal-width bins over a column's whole range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bin_of(value: Column, lo: Column, hi: Column, n: int) -> Column:
    """Bin number 1..n of ``value`` among n equal-width intervals of [lo, hi].

    Edges are ``lo + i * (hi - lo) / n``; the bin is 1 + the number of interior
    edges strictly below the value, so intervals are closed on the right, the
    minimum is in bin 1 and the maximum in bin n.  A constant column is bin 1.
    """
    v = value.cast("double")
    below = F.aggregate(
        F.sequence(F.lit(1), F.lit(max(n - 1, 1))),
        F.lit(0),
        lambda acc, i: acc + F.when((F.lit(n) > 1) & (v > lo + i * (hi - lo) / F.lit(n)), 1).otherwise(0),
    )
    return F.when(v.isNotNull(), (below + 1).cast("int"))


def equal_width_bins(
    df: DataFrame,
    value: str,
    n: int = 7,
    out: str = "bin",
    bounds: tuple[str, str] | None = None,
    small: bool = False,
) -> DataFrame:
    """Add bin ``out`` (1..n) to every row, with optional ``lower``/``upper``
    edge columns named by ``bounds``.

    The minimum and maximum over all non-null values come from one scalar
    subquery, computed once and used as constants by every task.  For inputs
    known to be small (``small=True``, such as one row per county and band)
    they come from a window over all rows instead, which avoids planning the
    input twice.
    """
    v = F.col(value).cast("double")
    if small:
        whole = Window.partitionBy()
        staged = df.withColumn("_lo", F.min(v).over(whole)).withColumn("_hi", F.max(v).over(whole))
    else:
        edges = df.agg(F.struct(F.min(v).alias("lo"), F.max(v).alias("hi"))).scalar()
        staged = df.withColumn("_edges", edges).withColumn("_lo", F.col("_edges.lo")).withColumn(
            "_hi", F.col("_edges.hi")).drop("_edges")
    lo, hi = F.col("_lo"), F.col("_hi")
    res = staged.withColumn(out, bin_of(F.col(value), lo, hi, n))
    if bounds:
        width = (hi - lo) / F.lit(n)
        b = F.col(out)
        res = res.withColumn(bounds[0], F.when(b.isNotNull(), lo + (b - 1) * width)).withColumn(
            bounds[1], F.when(b.isNotNull(), F.when(b == n, hi).otherwise(lo + b * width))
        )
    return res.drop("_lo", "_hi")
