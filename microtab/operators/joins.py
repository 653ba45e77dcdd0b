"""Left joins of detail rows, aggregates and areas.

Broadcasts are used only for sides whose row count has a proven bound (for
example one row per two-digit state code); everything else is left to the
planner and adaptive execution, which broadcasts at run time when the
measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def maybe_broadcast(df: DataFrame, rows_bound: int | None) -> DataFrame:
    """Hint a broadcast for a side whose keys are short survey codes, which
    ``rows_bound`` counts; leave any other side to the planner."""
    return df if rows_bound is None else F.broadcast(df)


def left_join_on(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    null_safe: bool = True,
    right_rows_bound: int | None = None,
) -> DataFrame:
    """Left outer join on one key whose names may differ; only the left key is
    kept.  By default null keys match each other."""
    right_key = right_key or left_key
    tmp = "_right_key"
    r = maybe_broadcast(right.withColumnRenamed(right_key, tmp), right_rows_bound)
    cond = left[left_key].eqNullSafe(r[tmp]) if null_safe else left[left_key] == r[tmp]
    return left.join(r, cond, "left").drop(tmp)


def attach(
    detail: DataFrame,
    summary: DataFrame,
    on: str | Sequence[str],
    summary_rows_bound: int | None = None,
    how: str = "left",
) -> DataFrame:
    """Attach one summary row per key to every detail row (many-to-one).

    A null key matches a null key, since grouping gives nulls a group too."""
    keys = [on] if isinstance(on, str) else list(on)
    summary = summary.withColumnsRenamed({k: f"_on_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_on_{k}")) for k in keys])
    return detail.join(maybe_broadcast(summary, summary_rows_bound), same, how).drop(*[f"_on_{k}" for k in keys])


def with_group_statistics(
    rows: DataFrame, by: str | Sequence[str], *statistics: Column, groups_bound: int | None = None
) -> DataFrame:
    """Every distinct row of ``rows`` with statistics of its group.

    Exact copies are removed by grouping on every column.  No column can then be
    pruned from one of the two uses of the rows, so Spark shuffles them once and
    reads that shuffle again for the statistics."""
    single = rows.distinct()
    keys = [by] if isinstance(by, str) else list(by)
    return attach(single, single.groupBy(*keys).agg(*statistics), keys, groups_bound)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    right_rows_bound: int | None = None,
) -> DataFrame:
    """Left join on a partial key, giving every matching pair; non-key columns
    present on both sides get ``_x`` and ``_y`` suffixes."""
    keys = [on] if isinstance(on, str) else list(on)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lx = left.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns])
    ry = right.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns])
    return lx.join(maybe_broadcast(ry, right_rows_bound), keys, "left")
