"""Small cases for the Column expressions: flags, bands, keys, text and numbers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from microtab.functions.geo import EARTH_RADIUS_M, area_km2
from microtab.functions.recode import (
    bands,
    county_key,
    decimal_number,
    flag,
    level_order,
    missing_marker,
    padded_key,
    percent_text,
    remove_all,
    whole_number,
)
from microtab.plans.common import poverty_band
from microtab.plans.metros import AGE_BANDS


def _col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_flag_keeps_null_condition(spark):
    got = _col(spark, [0, 5, None], "x int", flag(F.col("x") > 0))
    assert got == [0, 1, None]


def test_poverty_bands_edges(spark):
    got = _col(spark, [1, 100, 101, 500, 501, 502, None], "POVERTY int", poverty_band())
    low, mid, high = "At or Below the Poverty Line", "Making Up to 4x Above the Poverty Line", \
        "Making More Than 5x the Poverty Line"
    assert got == [low, low, mid, mid, high, None, None]


def test_age_bands_with_default(spark):
    got = _col(spark, [31, 35, 36, 55, 56, None], "AGE int", bands(F.col("AGE"), AGE_BANDS, default="False"))
    assert got == ["31-35", "31-35", "36-40", "51-55", "False", None]


def test_level_order_outside_levels_is_null(spark):
    got = _col(spark, ["b", "a", "z", None], "x string", level_order("x", ["a", "b"]))
    assert got == [2, 1, None, None]


def test_county_key_and_text(spark):
    df = spark.createDataFrame([(13, 63), (6, 1), (6, 0), (None, 5)], "s int, c int")
    rows = df.select(county_key("s", "c").alias("k"), padded_key(county_key("s", "c")).alias("t")).collect()
    assert [(r.k, r.t) for r in rows] == [(13063, "13063"), (6001, "06001"), (None, None), (None, None)]


def test_remove_all_keeps_trailing_blank(spark):
    got = _col(spark, ["Fulton County, Georgia"], "n string", remove_all(F.col("n"), "County, Georgia"))
    assert got == ["Fulton "]


def test_percent_text(spark):
    got = _col(spark, [0.125, 1.0, 0.0], "x double", percent_text(F.col("x"), 2))
    assert got == ["12.50%", "100.00%", "0.00%"]


def test_missing_markers_and_numbers(spark):
    # Raw field values as a loan file delivers them, made up for the test.
    values = ["NA", "", "NA  ", " 0070", "1.5", "-3", "abc", None, "99999999999"]
    got = _col(spark, values, "v string", whole_number(missing_marker(F.col("v")), "int"))
    assert got == [None, None, None, 70, None, -3, None, None, None]
    got = _col(spark, [" 2.50", "3", ".5", "1e3", "x"], "v string", decimal_number(missing_marker(F.col("v"))))
    assert got == [2.5, 3.0, 0.5, None, None]


def _box(lon0, lat0, lon1, lat1):
    return [
        {"lon": lon0, "lat": lat0}, {"lon": lon1, "lat": lat0}, {"lon": lon1, "lat": lat1},
        {"lon": lon0, "lat": lat1}, {"lon": lon0, "lat": lat0},
    ]


GEOM = "g array<array<array<struct<lon:double,lat:double>>>>"


def _areas(spark, geoms):
    df = spark.createDataFrame([(g,) for g in geoms], GEOM)
    return [r[0] for r in df.select(area_km2("g")).collect()]


def test_octant_and_unit_cells(spark):
    octant = [[[{"lon": 0.0, "lat": 0.0}, {"lon": 90.0, "lat": 0.0}, {"lon": 0.0, "lat": 90.0},
                {"lon": 0.0, "lat": 0.0}]]]
    cell = [[_box(0.0, 0.0, 1.0, 1.0)]]
    across = [[_box(179.5, 0.0, -179.5, 1.0)]]
    got = _areas(spark, [octant, cell, across])
    expected_octant = math.pi * EARTH_RADIUS_M**2 / 2 / 1e6
    assert abs(got[0] - expected_octant) < 1e-3
    assert abs(got[0] - 63758259.14) < 0.01
    assert round(got[1], 2) == 12364.04
    assert round(got[2], 2) == 12364.04


def test_holes_parts_open_rings_and_nulls(spark):
    outer = _box(0.0, 0.0, 2.0, 2.0)
    hole = _box(0.5, 0.5, 1.5, 1.5)
    open_ring = _box(0.0, 0.0, 1.0, 1.0)[:-1]
    with_null = _box(0.0, 0.0, 1.0, 1.0)
    with_null[2] = {"lon": 1.0, "lat": None}
    got = _areas(spark, [[[outer]], [[outer, hole]], [[outer], [_box(10.0, 0.0, 11.0, 1.0)]],
                         [[open_ring]], [[with_null]], None])
    full, holed, two_parts, opened, nulled, missing = got
    cell = _areas(spark, [[[_box(0.0, 0.0, 1.0, 1.0)]]])[0]
    inner = _areas(spark, [[[hole]]])[0]
    assert abs(holed - (full - inner)) < 1e-6
    assert abs(two_parts - (full + cell)) < 1e-6
    assert abs(opened - cell) < 1e-9
    assert nulled is None and missing is None
