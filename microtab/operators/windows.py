"""Shares, tie-aware rankings, stacked totals, listed categories and row numbers.

Design notes for large inputs:

* A grand total is a scalar subquery, computed once and handed to every task
  as a constant; no single-partition window and no join is needed.
* Top-n per group over detail rows never sorts a whole group: the ``n`` best
  values are found among each group's distinct values, and rows below them are
  dropped before anything is shuffled.
* Global row numbers over unbounded inputs use a range-partitioned sort and
  per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtab.operators.joins import attach
from microtab.session import ensure_checkpoint_dir


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_of_total(
    df: DataFrame, value: str, out: str = "share", total: Column | None = None, small: bool = False
) -> DataFrame:
    """``value`` divided by its sum over all rows (or by ``total``, a scalar
    Column); null when the total is 0.

    The sum is a scalar subquery, computed once and used as a constant by every
    task.  For inputs known to be small (``small=True``, such as one row per
    band or per county) it is a window over all rows instead, which plans the
    input once.
    """
    if total is None and small:
        total = F.sum(value).over(Window.partitionBy())
    elif total is None:
        total = df.agg(F.sum(value)).scalar()
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def share_within(df: DataFrame, by: Sequence[str], value: str, out: str = "share") -> DataFrame:
    """``value`` divided by its sum within each group.

    Meant for aggregated rows; the group total is a window over the group.
    """
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), total.cast("double")))


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n: int,
    out: str = "rank",
) -> DataFrame:
    """Rows whose ``value`` ranks in the top ``n`` of their group, keeping ties.

    Rank is 1 + the number of rows in the group with a strictly larger value;
    rows with a null value are not ranked.  Meant for aggregated rows (one row
    per ranked entity); Spark applies the limit on both sides of the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc())
    return df.filter(F.col(value).isNotNull()).withColumn(out, F.rank().over(w)).filter(F.col(out) <= n)


def top_rows_with_ties(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n: int,
    out: str = "rank",
    groups_bound: int | None = None,
    copies: bool = False,
) -> DataFrame:
    """Detail rows whose ``value`` ranks in the top ``n`` of their group, keeping
    every row tied at the cut.

    Rank is 1 + the number of rows with a strictly larger value.  The ``n``
    largest distinct values of a group hold all candidates, so one pass over the
    distinct values finds each group's cut, and a second one drops the rows below
    it before anything else is done with them.  With ``copies``, exact copies
    count as one row; they cannot move the cut, so they are removed from the few
    rows above it only.  When the number of groups is known to be bounded
    (``groups_bound``), the cuts and the ranked values are broadcast.
    """
    keys = list(by)
    rows = df.filter(F.col(value).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    values = rows.select(*keys, value).distinct().withColumn("_dense", F.dense_rank().over(w)).filter(F.col("_dense") <= n)
    cuts = values.groupBy(*keys).agg(F.min(value).alias("_cut"))
    high = attach(rows, cuts, keys, groups_bound, how="inner").filter(F.col(value) >= F.col("_cut")).drop("_cut")
    if copies:
        high = high.distinct()
    counts = high.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ranked = counts.withColumn(out, F.coalesce(before, F.lit(0)) + 1).filter(F.col(out) <= n)
    # Cast after the cut: more people can tie above it than an int can count.
    ranked = ranked.select(*keys, value, F.col(out).cast("int").alias(out))
    return attach(high, ranked, [*keys, value], groups_bound, how="inner")


def stack_totals(
    df: DataFrame,
    x: Sequence[str],
    series: str,
    value: str,
    descending: bool = True,
) -> DataFrame:
    """Running ``lower`` and ``upper`` totals of ``value`` within each ``x``,
    stacking series in ``series`` order (descending by default, so the last
    series sits at the bottom).  Meant for aggregated rows."""
    order = F.col(series).desc() if descending else F.col(series).asc()
    w = Window.partitionBy(*x).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint")
    return df.withColumn("lower", lower).withColumn("upper", (F.col("lower") + F.col(value)).cast("bigint"))


def listed_categories(df: DataFrame, key: str, categories: Sequence, fill: dict | None = None,
                      order_col: str | None = None) -> DataFrame:
    """One row per listed category in the listed order, including categories
    absent from ``df``; columns of absent ones are filled from ``fill``.

    ``df`` must hold at most one row per category.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame([(c, i + 1) for i, c in enumerate(categories)], [key, "_pos"])
    listed = listed.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    out = listed.join(F.broadcast(df), key, "left")
    if fill:
        out = out.na.fill(fill)
    if order_col:
        out = out.withColumnRenamed("_pos", order_col)
        return out
    return out.drop("_pos")


def number_small(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Row numbers from 1 in a total order, for inputs of bounded size such as
    one row per state or metro (a single-partition window)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Row numbers (bigint) from 1 in a total order, for inputs of any size.

    The rows are range-partitioned and sorted on the order, each row takes its
    index within its partition, and the partitions' row counts give each
    partition's offset.  The sorted rows are checkpointed to the shared folder
    so both passes see the same partitions.  ``order`` must be total (end it
    with a unique key).
    """
    ensure_checkpoint_dir(df.sparkSession)
    pid = F.spark_partition_id()
    sorted_rows = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", pid)
        .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    # One row per partition: a size bounded by the partition count.
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, F.col("_offset") + F.col("_idx") + 1).drop("_pid", "_idx", "_offset")


def _order(keys: Sequence[str]) -> list[Column]:
    cols = []
    for key in keys:
        if key.startswith("-"):
            cols.append(F.col(key[1:]).desc_nulls_last())
        else:
            cols.append(F.col(key).asc_nulls_last())
    return cols


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort on several keys, descending where a key starts with ``-``; nulls
    always sort last.  End the keys with a unique column for a repeatable order."""
    return df.orderBy(*_order(keys))


def top_k(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows in the order of ``keys``, cutting ties at the limit.

    Spark runs this as a per-partition top-k followed by one merge of at most
    ``k`` rows per partition, never a full sort.
    """
    return sort_nulls_last(df, keys).limit(k)
