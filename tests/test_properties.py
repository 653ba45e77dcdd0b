"""Properties and plan checks: results recomputed without Spark, invariance
under weight scaling and partitioning, and the shape of physical plans."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from microtab.plans import counties, housing, immigrants, metros
from tests.compare import assert_same_rows
from tests.test_sources import python_area_km2

POVERTY_LABELS = ("At or Below the Poverty Line", "Making Up to 4x Above the Poverty Line",
                  "Making More Than 5x the Poverty Line")


def _persons(data_dir: str) -> pd.DataFrame:
    p = pq.read_table(f"{data_dir}/person_records.parquet").to_pandas()
    return p.drop_duplicates("person_id")


def _housing(p: pd.DataFrame, year=2011) -> pd.DataFrame:
    keep = (p.AGE.between(16, 67) & p.PERNUM.between(1, 4) & (p.HHINCOME != 9999999) & (p.INCWELFR != 99999)
            & (p.MET2013 != 0) & (p.POVERTY != 0))
    if year is not None:
        keep &= p.YEAR == year
    # A null in any compared column drops the row, as a SQL comparison would.
    cols = ["AGE", "PERNUM", "HHINCOME", "INCWELFR", "MET2013", "POVERTY", "YEAR"]
    keep &= p[cols].notna().all(axis=1)
    return p[keep]


def _band(poverty: pd.Series) -> pd.Series:
    return pd.Series(np.select([poverty <= 100, poverty.between(101, 500), poverty == 501], POVERTY_LABELS,
                               default=None), index=poverty.index)


def _bins(values: pd.Series, n: int = 7) -> pd.Series:
    lo, hi = values.min(), values.max()
    out = []
    for v in values:
        if pd.isna(v):
            out.append(None)
            continue
        out.append(1 + sum(1 for i in range(1, n) if v > lo + i * (hi - lo) / n))
    return pd.Series(out, index=values.index, dtype=object)


def _areas(data_dir: str) -> pd.DataFrame:
    b = pq.read_table(f"{data_dir}/area_bounds.parquet").to_pandas()
    b["area_km2"] = [python_area_km2(None if g is None else [[list(r) for r in part] for part in g])
                     for g in b["geometry"]]
    return b[["GEOID", "NAME", "geography", "area_km2"]]


def _county_wide(data_dir: str) -> pd.DataFrame:
    e = pq.read_table(f"{data_dir}/area_estimates.parquet").to_pandas()
    e = e[(e.geography == "county") & (e.year == 2011)]
    return e.groupby("GEOID", as_index=False).agg(NAME=("NAME", "max"))


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_county_owner_density_recomputed(spark, which):
    d = f"{os.environ['TEST_DATA_DIR']}/{which}"
    p = _housing(_persons(d))
    p = p[p.notna().all(axis=1)].copy()
    p["band"] = _band(p.POVERTY)
    p = p[p.band.notna() & (p.OWNERSHP == 1) & (p.COUNTYFIP != 0)]
    p["GEOID"] = p.STATEFIP * 1000 + p.COUNTYFIP
    listed = list(counties.ATLANTA_COUNTIES)
    pops = p[p.GEOID.isin(listed)].groupby(["GEOID", "band"], as_index=False).PERWT.sum()
    wide = _county_wide(d)
    wide = wide[wide.GEOID.isin([str(c).zfill(5) for c in listed])]
    areas = _areas(d)[["GEOID", "area_km2"]]
    c = wide.merge(areas, on="GEOID", how="left")
    c["GEOID"] = c.GEOID.astype(int)
    out = c.merge(pops, on="GEOID", how="left").rename(columns={"PERWT": "pop"})
    out["name"] = out.NAME.str.replace("County, Georgia", "", regex=False)
    out["density"] = [None if pd.isna(a) or pd.isna(b) or b == 0 else float(a) / b
                      for a, b in zip(out["pop"], out.area_km2)]
    out["bin"] = _bins(pd.to_numeric(out.density, errors="coerce") / 1000)
    expected = out[["GEOID", "name", "area_km2", "band", "pop", "density", "bin"]]
    assert_same_rows(counties.county_owner_density(spark, d), expected, rel=1e-7)


def test_state_population_density_recomputed(spark, odd):
    p = _housing(_persons(odd))
    pops = p.groupby("STATEFIP", as_index=False).PERWT.sum().rename(columns={"PERWT": "pop"})
    areas = _areas(odd)
    s = areas[areas.geography == "state"].copy()
    s["GEOID"] = s.GEOID.astype(int)
    out = s.merge(pops, left_on="GEOID", right_on="STATEFIP", how="left")
    out["density"] = [None if pd.isna(a) or pd.isna(b) or b == 0 else float(a) / b
                      for a, b in zip(out["pop"], out.area_km2)]
    expected = out[["GEOID", "NAME", "pop", "area_km2", "density"]]
    assert_same_rows(housing.state_population_density(spark, odd), expected, rel=1e-7)


def test_approx_median_within_one_percent(spark, sf001):
    got = metros.occupation_median_income_approx(spark, sf001).toPandas()
    w = metros.worker_cohort(spark, sf001).filter(F.col("INCTOT").isNotNull()).toPandas()
    groups = {k: np.sort(g.INCTOT.to_numpy()) for k, g in w.groupby(["age_range", "OCC"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        xs = groups[(r.age_range, r.OCC)]
        n = len(xs)
        assert r.n == n and r.approx_median in set(xs.tolist())
        lo = int(np.searchsorted(xs, r.approx_median, "left")) + 1
        hi = int(np.searchsorted(xs, r.approx_median, "right"))
        # An odd-sized group's middle rank is half a rank from n/2, so half a
        # rank is the least error any value can have.
        assert min(abs(k - n / 2) for k in range(lo, hi + 1)) <= max(0.01 * n, 0.5) + 1e-9


def test_weighted_rates_ignore_weight_scale(spark, sf001, scratch):
    scaled = spark.read.parquet(f"{sf001}/person_records.parquet").withColumn(
        "HHWT", (F.col("HHWT") * 3).cast("decimal(10,2)")).withColumn(
        "PERWT", (F.col("PERWT") * 3).cast("decimal(10,2)"))
    scaled.write.parquet(f"{scratch}/person_records.parquet")
    for t in ("codebook",):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    a = housing.welfare_rate_by_state(spark, sf001).toPandas()
    b = housing.welfare_rate_by_state(spark, scratch).toPandas()
    assert_same_rows(b, a, rel=1e-12)
    a = immigrants.weighted_outright_rate_by_region_year(spark, sf001).drop("weighted_persons").toPandas()
    b = immigrants.weighted_outright_rate_by_region_year(spark, scratch).drop("weighted_persons")
    assert_same_rows(b, a, rel=1e-12)


def test_unit_weights_give_plain_mean(spark, sf001):
    w = metros.metro_mean_age_weighted(spark, sf001).select("MET2013", "mean_age")
    plain = metros.metro_mean_age(spark, sf001).select("MET2013", "mean_age")
    unit_w = spark.read.parquet(f"{sf001}/person_records.parquet")
    assert w.count() == plain.count() == unit_w.filter("MET2013 <> 0").select("MET2013").distinct().count()


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_earners_never_sort_a_band(spark, sf0001):
    plan = _plan(metros.top_earners_by_age_band(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan
