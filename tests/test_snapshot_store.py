"""The growing snapshot: many small deliveries, merges, stops half-way and look-ups.  Survey lines are made up."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from microtab.plans.deliveries import snapshot_weekly_deliveries
from microtab.sources.codebook import CODEBOOK_SCHEMA, Field
from microtab.sources.microdata import KEY, write_records
from microtab.sources.snapshot_store import live_segments, merge_segments, read_segments, read_store, store_delivery
from microtab.streaming.microdata_ingest import in_ranges, key_ranges

LAYOUT = [Field("YEAR", 1, 4, 0, "int"), Field("AGE", 5, 2, 0, "int")]


def lines(spark, ids, year=2011):
    return spark.createDataFrame([(i, "x", f"{year + i % 2}{i % 90:02d}" if i % 10 else "bad") for i in ids], "line_id long, extract string, line string")


def stored(spark, base):
    return sorted((r.line_id, r.reason, r.YEAR, r.AGE) for r in read_store(spark, base, LAYOUT).collect())


def expected(ids):
    return sorted((i, None, 2011 + i % 2, i % 90) if i % 10 else (i, "short", None, None) for i in ids)


def files(base, segments):
    return sum(len(list(Path(base, "records", f"segment={s.name}").rglob("*.parquet"))) for s in segments)


def test_many_small_deliveries_stay_in_few_files(spark, scratch):
    for n in range(11):
        # Every delivery sends a line of the one before again.
        store_delivery(spark, scratch, lines(spark, range(max(0, n * 7 - 1), n * 7 + 7)), LAYOUT, n, merge_width=3)
    version, segments = live_segments(spark, scratch)
    assert stored(spark, scratch) == expected(range(77))
    assert sorted(s.level for s in segments) == [0, 0, 2]
    reader = read_segments(spark, scratch, segments, LAYOUT)
    merge_segments(spark, scratch, LAYOUT)
    # Someone who began to read before the merge still finds each record once.
    assert reader.count() == 77 and stored(spark, scratch) == expected(range(77))
    _, merged = live_segments(spark, scratch)
    assert len(merged) == 1 and files(scratch, merged) == 3  # two years, and the rejected lines
    merge_segments(spark, scratch, LAYOUT, file_rows=10)
    assert 3 <= files(scratch, live_segments(spark, scratch)[1]) <= 3 + 77 / 10
    store_delivery(spark, scratch, lines(spark, range(30)), LAYOUT, 99)
    assert live_segments(spark, scratch)[0] == version + 2 and stored(spark, scratch) == expected(range(77))


def test_a_stopped_run_leaves_nothing_behind(spark, scratch):
    assert live_segments(spark, scratch) == (0, []) and stored(spark, scratch) == []
    merge_segments(spark, scratch, LAYOUT)
    store_delivery(spark, scratch, lines(spark, range(20)), LAYOUT, 1)
    # Written, but never published.
    write_records(read_store(spark, scratch, LAYOUT).drop("segment"), f"{scratch}/records/segment=stopped")
    assert stored(spark, scratch) == expected(range(20))
    store_delivery(spark, scratch, lines(spark, range(10, 30)), LAYOUT, 2)
    assert stored(spark, scratch) == expected(range(30))


def test_weeks_start_on_monday_and_keep_the_first_copy(spark, scratch):
    rows = [
        (1, "2024-01-07T23:59:59", "20110150"), (2, "2024-01-08T00:00:00", "20110025"), (1, "2024-01-08T10:00:00", "20110150"),
        (3, "2024-01-14T23:00:00", "2011    "), (4, "2024-02-01T00:00:00", "    0100"), (5, "2024-02-01T00:00:00", "2012"),
    ]
    arrived = [(i, "x", datetime.fromisoformat(t).replace(tzinfo=timezone.utc), line) for i, t, line in rows]
    codebook = [("YEAR", "Year", 1, 4, 0, "numeric", None), ("PERWT", "Weight", 5, 4, 2, "numeric", None)]
    tables = {
        "microdata_lines": spark.createDataFrame(arrived, "line_id long, extract string, received_at timestamp, line string"),
        "codebook": spark.createDataFrame(codebook, CODEBOOK_SCHEMA),
    }
    found = snapshot_weekly_deliveries(spark, tables, scratch)
    first = sorted(map(tuple, found.collect()), key=str)
    assert [(y, n, p and Decimal(p), d, f) for y, n, p, d, f in first] == [(2011, 2, Decimal("1.75"), 2, 1), (None, 1, Decimal("1.00"), 1, 1)]
    assert sorted(map(tuple, snapshot_weekly_deliveries(spark, tables, scratch).collect()), key=str) == first


@pytest.mark.parametrize("keys, most", [([40_007], 1), ([3, 40_007, 777_781], 3)])
def test_scattered_keys_skip_most_files(spark, scratch, keys, most):
    # Twenty files whose keys cover the same range, so only Bloom filters tell them apart.
    rows = spark.range(0, 1_000_000, 7).select(
        F.col("id").alias(KEY), F.lit("accepted").alias("status"), F.lit(2011).alias("YEAR"), (F.hash("id") % 20).alias("file"))
    write_records(rows.repartition(20, "file").drop("file"), f"{scratch}/records")
    batch = spark.createDataFrame([(k // 7 * 7,) for k in keys], f"{KEY} long")
    found = spark.read.parquet(f"{scratch}/records").filter(in_ranges(key_ranges(batch))).select(KEY)
    assert sorted(r[KEY] for r in found.collect()) == sorted(k // 7 * 7 for k in keys)
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    read = scan.metrics().apply("numOutputRows").value()
    assert read < most * rows.count() / 6
