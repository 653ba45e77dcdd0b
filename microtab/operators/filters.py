"""Row filters: code sets, exclusions, sentinels, complete cases, copies.

Filters are plain predicates, so Catalyst pushes the comparisons on stored
columns down into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microtab.session import new_run_dir

#: Most repeated keys that are sent to every task, about 100 MB there.
MOST_REPEATED = 2_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_of(*conditions: Column) -> Column:
    """AND of every condition; a row with any null result is dropped by ``filter``."""
    return reduce(lambda a, b: a & b, conditions)


def in_codes(
    value: Column | str,
    codes: Iterable = (),
    ranges: Iterable[tuple[object, object]] = (),
) -> Column:
    """Membership in a set of codes and inclusive code ranges."""
    v = _col(value)
    parts = []
    codes = list(codes)
    if codes:
        parts.append(v.isin(*codes))
    parts.extend(v.between(lo, hi) for lo, hi in ranges)
    if not parts:
        return F.lit(False)
    return reduce(lambda a, b: a | b, parts)


def not_in(value: Column | str, values: Iterable) -> Column:
    """Exclusion list that keeps null values (a null is not in the list)."""
    return ~F.coalesce(_col(value).isin(*list(values)), F.lit(False))


def drop_sentinels(df: DataFrame, sentinels: Mapping[str, Sequence]) -> DataFrame:
    """Keep rows where every listed column is non-null and differs from all of
    its not-applicable codes."""
    conds = [F.col(c).isNotNull() & ~F.col(c).isin(*list(codes)) for c, codes in sentinels.items()]
    return df.filter(all_of(*conds)) if conds else df


def complete_cases(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null (or NaN) in ``subset``, all columns by default."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def one_per_key(df: DataFrame, key: str | Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Collapse repeated deliveries: one row per key.

    The inputs promise that rows sharing a key are exact copies, so keeping any
    one of them is exact.  Apply it after filters and projections so that the
    shuffle carries only the rows and columns a job needs.

    ``within`` names columns by which the rows are grouped next.  Copies agree
    in them too, so one shuffle and one sort by these columns serve both steps.
    All rows of a group then meet in one task: name only groups that stay small,
    such as households, never states or years.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if within:
        copies = Window.partitionBy(*within, *keys).orderBy(*keys)
        return df.repartition(*within).withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
    return df.dropDuplicates(keys)


def one_per_key_in_place(df: DataFrame, key: str) -> DataFrame:
    """``one_per_key`` for wide rows of which few repeat.

    ``df`` is read first for its keys alone.  Only rows with a repeated key are
    shuffled then; all others stay where they are.  With more than
    ``MOST_REPEATED`` such keys every row is shuffled, as in ``one_per_key``.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "repeated-keys")
    df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col(key).alias("_repeated")).write.parquet(path)
    repeated = spark.read.parquet(path)
    if repeated.count() > MOST_REPEATED:
        return one_per_key(df, key)
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    copies = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(one_per_key(copies, key))
