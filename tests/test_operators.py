"""Operators on small inputs built here, including nulls, ties and edges, and
checked against brute force."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from microtab.operators import filters
from microtab.operators.aggregates import (
    approx_median,
    bucket_edges,
    bucket_of,
    exact_median,
    mean,
    share_if,
    weighted_mean,
    weighted_median,
    weighted_share,
)
from microtab.operators.bins import equal_width_bins
from microtab.operators.filters import complete_cases, drop_sentinels, in_codes, not_in, one_per_key
from microtab.operators.joins import fan_out_join, left_join_on
from microtab.operators.windows import (
    listed_categories,
    number_rows,
    rank_within,
    share_of_total,
    share_within,
    stack_totals,
    top_rows_with_ties,
)


def test_not_in_keeps_null(spark):
    df = spark.createDataFrame([("Texas",), ("Guam",), (None,)], "n string")
    assert [r.n for r in df.filter(not_in("n", ["Guam"])).collect()] == ["Texas", None]


def test_in_codes_and_sentinels(spark):
    df = spark.createDataFrame([(26092,), (30050,), (26045,), (20000,), (None,)], "b int")
    kept = df.filter(in_codes("b", [26092], [(30000, 30091), (20000, 26044)])).collect()
    assert sorted(r.b for r in kept) == [20000, 26092, 30050]
    s = spark.createDataFrame([(97,), (6,), (None,), (99,)], "st int")
    assert [r.st for r in drop_sentinels(s, {"st": [97, 99]}).collect()] == [6]


def test_complete_cases(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (3.0, 4.0), (float("nan"), 1.0)], "a double, b double")
    assert [tuple(r) for r in complete_cases(df).collect()] == [(3.0, 4.0)]
    assert sorted(tuple(r) for r in complete_cases(df, ["a"]).collect()) == [(1.0, None), (3.0, 4.0)]


def test_one_per_key_collapses_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    assert sorted(tuple(r) for r in one_per_key(df, "k").collect()) == [(1, "a"), (2, "b")]


def test_null_keys_match_in_left_join(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y")], "k int, a string")
    right = spark.createDataFrame([(None, "n")], "key int, b string")
    out = sorted((r.a, r.b) for r in left_join_on(left, right, "k", "key").collect())
    assert out == [("x", None), ("y", "n")]


def test_fan_out_join_suffixes(spark):
    left = spark.createDataFrame([(1, 2011), (1, 2012)], "k int, YEAR int")
    right = spark.createDataFrame([(1, 2006), (1, 2007), (1, 2008)], "k int, YEAR int")
    out = fan_out_join(left, right, "k")
    assert out.columns == ["k", "YEAR_x", "YEAR_y"]
    assert out.count() == 6


def _agg(spark, xs, ws, *cols):
    df = spark.createDataFrame([(x, Decimal(str(w)) if w is not None else None) for x, w in zip(xs, ws)],
                               "x int, w decimal(10,2)")
    return df.agg(*cols).first()


def test_means_and_medians(spark):
    xs, ws = [10, 20, 30, 40], [1, 1, 1, 7]
    row = _agg(spark, xs, ws, mean("x").alias("m"), weighted_mean("x", "w").alias("wm"))
    assert row.m == 25.0 and abs(row.wm - 34.0) < 1e-12
    df = spark.createDataFrame([("g", x, Decimal(w)) for x, w in zip(xs, ws)], "g string, x int, w decimal(10,2)")
    assert exact_median(df, ["g"], "x").first()["median"] == 25.0
    assert weighted_median(df, ["g"], "x", "w").first()["median"] == 40
    unit = df.withColumn("w", F.lit(1).cast("decimal(10,2)"))
    assert weighted_median(unit, ["g"], "x", "w").first()["median"] == 20


def test_zero_weight_and_rates(spark):
    row = _agg(spark, [5], [0], weighted_mean("x", "w").alias("wm"))
    assert row.wm is None
    df = spark.createDataFrame([(12,), (12,), (13,), (22,)], "o int")
    assert df.agg(share_if(F.col("o") == 12)).first()[0] == 0.5
    w = spark.createDataFrame([(1, Decimal("1")), (0, Decimal("3"))], "f int, w decimal(10,2)")
    assert w.agg(weighted_share(F.col("f") == 1, "w")).first()[0] == 0.25


def test_shares(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 4)], "g string, x int")
    overall = sorted(r.s for r in share_of_total(df, "x", "s").collect())
    assert overall == [0.125, 0.375, 0.5]
    within = sorted(r.s for r in share_within(df, ["g"], "x", "s").collect())
    assert within == [0.25, 0.75, 1.0]


def test_rank_within_keeps_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [9, 8, 7, 7, 6, None]] + [("h", 9), ("h", None)], "g string, v int")
    got = sorted((r.g, r.v, r.rank) for r in rank_within(df, ["g"], "v", 3).collect())
    assert got == [("g", 7, 3), ("g", 7, 3), ("g", 8, 2), ("g", 9, 1), ("h", 9, 1)]


def test_top_rows_with_ties_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"b{rnd.randint(0, 4)}", i, rnd.choice([None, 5, 10, 10, 10, 20, 30, 30, rnd.randint(0, 40)]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(7)
    got = sorted((r.g, r.id, r.rank) for r in top_rows_with_ties(df, ["g"], "v", 3, groups_bound=5).collect())
    expected = []
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g and r[2] is not None]
        for r in vals:
            rank = 1 + sum(1 for o in vals if o[2] > r[2])
            if rank <= 3:
                expected.append((g, r[1], rank))
    assert got == sorted(expected)


def _lower_weighted_median(pairs):
    pairs = sorted((x, w) for x, w in pairs if w > 0)
    total = sum(w for _, w in pairs)
    cum = Decimal(0)
    for x, w in pairs:
        cum += w
        if cum * 2 >= total:
            return x
    return None


@pytest.mark.parametrize("buckets,levels", [(1, 1), (2, 1), (3, 2), (7, 3), (2, 6), (1024, 2)])
def test_exact_and_weighted_median_match_brute_force(spark, buckets, levels):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 5), rnd.randint(-50, 50), Decimal(rnd.randint(0, 400)) / 4) for _ in range(3000)]
    # Odd groups: a null key, a single row, one repeated value, a long tail.
    rows += [(None, rnd.randint(0, 9), Decimal(1)) for _ in range(11)]
    rows += [(6, 42, Decimal(2))]
    rows += [(7, 5, Decimal(rnd.randint(1, 9))) for _ in range(8)]
    rows += [(8, rnd.choice([1, 1, 1, 2, 3, 10**6]), Decimal(rnd.randint(1, 9))) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, x int, w decimal(10,2)").repartition(5)
    got = {r.g: r.median for r in exact_median(df, ["g"], "x", buckets=buckets, levels=levels).collect()}
    wgot = {r.g: r.median for r in weighted_median(df, ["g"], "x", "w", buckets=buckets, levels=levels).collect()}
    groups = {g for g, _, _ in rows}
    assert set(got) == groups and set(wgot) == groups
    for g in groups:
        assert got[g] == statistics.median(sorted(x for gg, x, _ in rows if gg == g)), g
        assert wgot[g] == _lower_weighted_median([(x, w) for gg, x, w in rows if gg == g]), g
    overall = exact_median(df, [], "x", buckets=buckets, levels=levels).first()["median"]
    assert overall == statistics.median(sorted(x for _, x, _ in rows))
    woverall = weighted_median(df, [], "x", "w", buckets=buckets, levels=levels).first()["median"]
    assert woverall == _lower_weighted_median([(x, w) for _, x, w in rows])


def test_buckets_hold_equal_shares_next_to_far_outliers(spark):
    values = [0.001 * i for i in range(1000)] + [1e6, 1e12, 1e300, -1e15]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    edges = df.agg(bucket_edges(F.col("v"), 16).alias("edges"))
    sizes = df.join(edges).groupBy(bucket_of(F.col("v"), F.col("edges"), 16).alias("b")).count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 70
    assert exact_median(df, [], "v").first()["median"] == statistics.median(values)


def test_approx_median_rank_error(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.randint(0, 100000)) for g in range(3) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g int, x int").repartition(6)
    for r in df.groupBy("g").agg(approx_median("x").alias("m")).collect():
        xs = sorted(x for g, x in rows if g == r.g)
        n = len(xs)
        lo = sum(1 for x in xs if x < r.m) + 1
        hi = sum(1 for x in xs if x <= r.m)
        assert r.m in xs
        assert min(abs(k - n / 2) for k in range(lo, hi + 1)) <= 0.01 * n


def test_stack_totals(spark):
    df = spark.createDataFrame([(2011, "c", 2), (2011, "b", 3), (2011, "a", 5)], "y int, s string, n bigint")
    got = sorted((r.s, r.lower, r.upper) for r in stack_totals(df, ["y"], "s", "n").collect())
    assert got == [("a", 5, 10), ("b", 2, 5), ("c", 0, 2)]


def test_listed_categories_fill_empty(spark):
    df = spark.createDataFrame([(2, 7)], "code int, n bigint")
    out = listed_categories(df, "code", [1, 2, 3], {"n": 0}, order_col="pos").orderBy("pos").collect()
    assert [(r.code, r.n) for r in out] == [(1, 0), (2, 7), (3, 0)]


def test_equal_width_bins_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (6.0,), (7.0,), (None,)], "v double")
    got = [r.bin for r in equal_width_bins(df, "v", 7).collect()]
    assert got == [1, 1, 2, 6, 7, None]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [r.bin for r in equal_width_bins(const, "v", 7).collect()] == [1, 1]


def test_number_rows_is_a_total_order_over_partitions(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([100, 100, 100, 200, rnd.randint(0, 999)])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, amount int").repartition(9)
    got = {r.id: r.position for r in number_rows(df, [F.col("amount").desc(), F.col("id").asc()]).collect()}
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == expected


def test_sort_nulls_last_both_directions(spark):
    from microtab.operators.windows import sort_nulls_last, top_k

    df = spark.createDataFrame([(2, "a"), (None, "b"), (1, "c")], "x int, k string")
    assert [r.x for r in sort_nulls_last(df, ["x"]).collect()] == [1, 2, None]
    assert [r.x for r in sort_nulls_last(df, ["-x"]).collect()] == [2, 1, None]
    assert [r.k for r in top_k(df, ["-x", "k"], 2).collect()] == ["a", "c"]


def test_only_rows_with_repeated_keys_are_shuffled_to_collapse_them(spark, monkeypatch):
    rows = [(i, f"row {i}") for i in range(50)] + [(7, "row 7")] * 3 + [(None, "none")] * 2
    df = spark.createDataFrame(rows, "id long, value string")
    single = filters.one_per_key_in_place(df, "id")
    assert sorted(map(str, single.collect())) == sorted(map(str, df.distinct().collect()))
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftAnti") == plan.count("LeftSemi") == plan.count("Aggregate") == 1
    assert plan.index("LeftAnti") < plan.index("Aggregate") < plan.index("LeftSemi")
    monkeypatch.setattr(filters, "MOST_REPEATED", 1)
    assert sorted(map(str, filters.one_per_key_in_place(df, "id").collect())) == sorted(map(str, single.collect()))
