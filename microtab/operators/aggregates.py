"""Aggregates: weighted sums, means and rates, shares, exact and weighted medians.

Weights are ``decimal(10,2)``, so weight sums are exact in any order; both sums
of a ratio are cast to double only for the final division.

Medians are computed from counts per distinct value rather than by gathering
each group's values: rows are first reduced to ``(group, value, count)`` with a
map-side partial aggregate.  The middle is then found by narrowing: a quantile
sketch cuts the group's distinct values into buckets of about equal size,
however they are spread, and only the values of the bucket holding the middle
are ordered.  No task orders all of a group's values, so a group holding a third
of all rows is harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio of two sums; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Sum of value times weight over the sum of weight, skipping rows whose
    value is null (their weight is dropped too)."""
    v, w = _col(value), _col(weight)
    return ratio(F.sum(v * w), F.sum(F.when(v.isNotNull(), w)))


def weighted_share(condition: Column, weight: Column | str) -> Column:
    """Weight share of the rows meeting a condition (weighted mean of a 0/1 flag)."""
    w = _col(weight)
    # Rows whose condition is null count in neither sum.
    meeting = F.when(condition, w).when(~condition, F.lit(0))
    return ratio(F.sum(meeting), F.sum(F.when(condition.isNotNull(), w)))


def mean(value: Column | str) -> Column:
    """Plain mean of the non-null values, as a double."""
    v = _col(value)
    return ratio(F.sum(v), F.count(v))


def share_if(condition: Column) -> Column:
    """Share of rows meeting a condition."""
    return ratio(F.count_if(condition), F.count(F.lit(1)))


# Buckets that a group's distinct values are cut into when searching for a median,
# and the number of times the chosen bucket is cut again before it is ordered.
MEDIAN_BUCKETS = 256
MEDIAN_LEVELS = 1


def bucket_edges(value: Column, buckets: int) -> Column:
    """Values between ``buckets`` buckets of about equal size, from a mergeable quantile sketch."""
    return F.percentile_approx(value, F.array(*[F.lit(i / buckets) for i in range(1, buckets)]), 10 * buckets)


def bucket_of(value: Column, edges: Column, buckets: int) -> Column:
    """Number of ``edges`` below ``value``, found by halving."""
    steps = [1 << i for i in reversed(range((buckets - 1).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(step) for step in steps]), F.lit(0),
        lambda at, step: F.when(F.get(edges, at + step - 1) < value, at + step).otherwise(at),
    )


def _join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on the group keys, a null key matching a null key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def _values_reaching(
    sums: DataFrame,
    by: Sequence[str],
    value: str,
    targets: dict[str, Callable[[Column, Column], Column]],
    buckets: int,
    levels: int = MEDIAN_LEVELS,
) -> DataFrame:
    """For each group of ``sums`` (one row per group and distinct ``value``, with
    weight ``_w``), the smallest value whose running weight reaches each target,
    and the group's total weight ``_total``.  A target is a condition on the
    running weight and the total.

    No window holds a whole group.  Each group starts with one value range,
    from its minimum to its maximum.  At each of ``levels`` levels every range
    is cut into ``buckets`` buckets with about as many distinct values each, a
    window over the bucket totals (at most ``buckets`` rows per range) finds the
    buckets where a target is reached and the weight before them, and the values
    of those buckets become the next ranges.  A last window orders only the values of the final
    ranges.  There are at most as many ranges per group as targets, so the
    joins are with small per-group tables, which adaptive execution
    broadcasts or splits when a group is skewed.
    """
    keys = list(by) or ["_all"]
    if not by:
        sums = sums.withColumn("_all", F.lit(0))
    v = F.col(value).cast("double")
    total = F.col("_total")
    ranges = sums.groupBy(*keys).agg(
        F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.sum("_w").alias("_total"), bucket_edges(v, buckets).alias("_edges")
    ).withColumn("_start", F.lit(0))

    def in_ranges(frame: DataFrame) -> DataFrame:
        joined = _join_groups(sums, frame, keys)
        return joined.filter((v >= F.col("_lo")) & (v <= F.col("_hi")))

    for level in range(levels):
        if level:
            edges = in_ranges(ranges).groupBy(*keys, "_lo").agg(bucket_edges(v, buckets).alias("_edges"))
            ranges = _join_groups(ranges, edges, [*keys, "_lo"])
        per_bucket = in_ranges(ranges).withColumn("_b", bucket_of(v, F.col("_edges"), buckets)).groupBy(*keys, "_lo", "_b").agg(
            F.sum("_w").alias("_bw"), F.min(v).alias("_blo"), F.max(v).alias("_bhi"),
            F.max("_total").alias("_total"), F.max("_start").alias("_start"),
        )
        running = Window.partitionBy(*keys, "_lo").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
        ends = per_bucket.withColumn("_end", F.col("_start") + F.sum("_bw").over(running))
        before = F.col("_end") - F.col("_bw")
        hit = reduce(lambda a, b: a | b, [reach(F.col("_end"), total) & ~reach(before, total)
                                          for reach in targets.values()])
        ranges = ends.filter(hit).select(
            *keys, F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi"), "_total", before.alias("_start")
        )

    within = Window.partitionBy(*keys, "_lo").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = in_ranges(ranges).withColumn("_cum", F.col("_start") + F.sum("_w").over(within))
    res = cum.groupBy(*keys).agg(
        *[F.min(F.when(reach(F.col("_cum"), total), F.col(value))).alias(name) for name, reach in targets.items()],
        F.max("_total").alias("_total"),
    )
    return res if by else res.drop("_all")


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    out: str = "median",
    buckets: int = MEDIAN_BUCKETS,
    levels: int = MEDIAN_LEVELS,
) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the
    two middle values for an even count.  Nulls are ignored."""
    keys = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    res = _values_reaching(counts, keys, value, {
        "_lo": lambda cum, total: cum >= F.floor((total + 1) / 2),
        "_hi": lambda cum, total: cum >= F.floor(total / 2) + 1,
    }, buckets, levels)
    return res.select(*keys, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out))


def weighted_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str,
    out: str = "median",
    weight_out: str | None = None,
    buckets: int = MEDIAN_BUCKETS,
    levels: int = MEDIAN_LEVELS,
) -> DataFrame:
    """Lower weighted median per group: the smallest value ``v`` such that the
    weight of rows with ``value <= v`` is at least half the group's weight.

    Rows with a null value or a weight that is null or not positive are left out.
    With unit weights this is the lower middle value.
    """
    keys = list(by)
    rows = df.filter(F.col(value).isNotNull() & (F.col(weight) > 0))
    sums = rows.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    res = _values_reaching(sums, keys, value, {out: lambda cum, total: cum * 2 >= total}, buckets, levels)
    cols = [*keys, F.col(out)]
    if weight_out:
        cols.append(F.col("_total").alias(weight_out))
    return res.select(*cols)


def approx_median(value: Column | str, accuracy: int = 10000) -> Column:
    """Approximate median from a mergeable quantile sketch.

    The rank error is at most ``1 / accuracy`` of the group size; the sketch is
    combined map-side, so groups of any size aggregate in bounded memory.
    """
    return F.percentile_approx(_col(value), 0.5, accuracy)
