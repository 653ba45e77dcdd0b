"""County keys, owner density and population shares by poverty band.

People are matched to counties by a five-digit key built from state and
county codes.  Per-county aggregates are bounded by the county key space
(at most three bands per five-digit key), and the county area table is a
fixed-size dimension.  Equal-width bins take their range from a window over
the output rows, which are bounded the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.recode import county_key, padded_key, remove_all
from microtab.operators.aggregates import weighted_share
from microtab.operators.bins import equal_width_bins
from microtab.operators.joins import left_join_on
from microtab.operators.windows import share_of_total, share_within
from microtab.plans.common import KEY, complete_housing_rows, housing_rows, one_per_person, persons, poverty_band, welfare_flag
from microtab.plans.housing import HOUSING_SQL, WELFARE_RATE_EXPR
from microtab.sources.areas import area_measures, area_wide
from microtab.sources.tables import BOUNDS, ESTIMATES, read_table

# The five Atlanta-area counties of the county maps (five-digit keys):
# Clayton, Cobb, DeKalb, Fulton and Gwinnett, Georgia.
ATLANTA_COUNTIES = (13063, 13067, 13089, 13121, 13135)

# Text removed from county names on the Georgia maps.
GEORGIA_SUFFIX = "County, Georgia"

# Bound on per-county rows: the five-digit key space.
COUNTY_KEYS = 100000

# Bound on (county, band) rows: five-digit keys by three bands plus none.
COUNTY_BAND_ROWS = COUNTY_KEYS * 4


def person_county_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every respondent's five-digit county key, as an integer and as text."""
    rows = one_per_person(persons(spark, data_dir).select(KEY, "STATEFIP", "COUNTYFIP"), data_dir)
    key = county_key("STATEFIP", "COUNTYFIP")
    return rows.select(KEY, "STATEFIP", "COUNTYFIP", key.alias("GEOID"), padded_key(key).alias("geoid_text"))


def county_owner_pop(spark: SparkSession, data_dir: str, counties: Sequence[int] | None) -> DataFrame:
    """Weighted home owners per (county key, poverty band): complete housing
    rows with a band, owners only; all counties when ``counties`` is None."""
    key = county_key("STATEFIP", "COUNTYFIP")
    extra = key.isin(*counties) if counties is not None else None
    rows = complete_housing_rows(spark, data_dir, ["STATEFIP", "COUNTYFIP", "POVERTY", "OWNERSHP", "PERWT"],
                                 extra=extra)
    rows = rows.withColumn("band", poverty_band()).filter(F.col("band").isNotNull() & (F.col("OWNERSHP") == 1))
    return rows.groupBy(key.alias("GEOID"), "band").agg(F.sum("PERWT").alias("pop"))


def _county_areas(spark: SparkSession, data_dir: str, counties: Sequence[int] | None, with_km2: bool,
                  states: Sequence[str] | None = None) -> DataFrame:
    wide = area_wide(read_table(spark, data_dir, ESTIMATES), "county", 2011, states)
    if counties is not None:
        wide = wide.filter(F.col("GEOID").isin(*[str(c).zfill(5) for c in counties]))
    if with_km2:
        bounds = read_table(spark, data_dir, BOUNDS).filter("geometry is not null")
        km2 = area_measures(bounds).select(F.col("GEOID").alias("_g"), "area_km2")
        how = "left" if counties is not None else "inner"
        wide = wide.join(km2, wide["GEOID"] == km2["_g"], how).drop("_g")
    return wide.withColumn("GEOID", F.col("GEOID").try_cast("int"))


def _density(spark: SparkSession, data_dir: str, counties: Sequence[int] | None, name) -> DataFrame:
    areas = _county_areas(spark, data_dir, counties, with_km2=True)
    pop = county_owner_pop(spark, data_dir, counties)
    out = left_join_on(areas, pop, "GEOID", right_rows_bound=COUNTY_BAND_ROWS)
    out = out.select(
        "GEOID", name.alias("name"), "area_km2", "band", "pop",
        F.try_divide(F.col("pop").cast("double"), F.col("area_km2")).alias("density"),
    )
    binned = equal_width_bins(out.withColumn("_v", F.col("density") / 1000), "_v", 7, "bin", small=True)
    return binned.drop("_v")


def county_owner_density(spark: SparkSession, data_dir: str, counties: Sequence[int] = ATLANTA_COUNTIES) -> DataFrame:
    """Weighted home owners per square kilometre by poverty band in the listed
    counties, with seven equal-width density bins."""
    return _density(spark, data_dir, list(counties), remove_all(F.col("NAME"), GEORGIA_SUFFIX))


def short_county_name(name) -> F.Column:
    """County name without the state after the last comma and without the word
    County or Parish, trimmed."""
    no_state = F.regexp_replace(name, r",[^,]*$", "")
    return F.trim(F.regexp_replace(no_state, r"\b(County|Parish)\b", ""))


def county_owner_density_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner density by poverty band for every county area with a boundary."""
    return _density(spark, data_dir, None, short_county_name(F.col("NAME")))


def county_low_band_shares(spark: SparkSession, data_dir: str, counties: Sequence[int] = ATLANTA_COUNTIES) -> DataFrame:
    """Each listed county's share of the combined weighted population at or
    below the poverty line, with the county's area estimates."""
    key = county_key("STATEFIP", "COUNTYFIP")
    rows = complete_housing_rows(spark, data_dir, ["STATEFIP", "COUNTYFIP", "POVERTY", "PERWT"],
                                 extra=key.isin(*counties) & (F.col("POVERTY") <= 100))
    pops = rows.groupBy(padded_key(key).alias("GEOID")).agg(F.sum("PERWT").alias("top_pop"))
    shares = share_of_total(pops, "top_pop", "popshare", small=True)
    wide = area_wide(read_table(spark, data_dir, ESTIMATES), "county", 2011, ["13"])
    out = left_join_on(shares, wide, "GEOID", null_safe=False)
    return out.select("GEOID", "top_pop", "popshare", "NAME", "popE", "popM", "hhE", "hhM")


def county_band_owner_shares(spark: SparkSession, data_dir: str, counties: Sequence[int] = ATLANTA_COUNTIES) -> DataFrame:
    """Each poverty band's share of weighted home owners within each listed
    county, with seven equal-width share bins."""
    areas = _county_areas(spark, data_dir, list(counties), with_km2=False)
    pop = county_owner_pop(spark, data_dir, list(counties))
    out = left_join_on(areas, pop, "GEOID", right_rows_bound=COUNTY_BAND_ROWS)
    out = share_within(out, ["GEOID"], "pop", "shares")
    out = out.select("GEOID", remove_all(F.col("NAME"), GEORGIA_SUFFIX).alias("name"), "band", "pop", "shares")
    return equal_width_bins(out, "shares", 7, "bin", small=True)


def county_welfare_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted welfare receipt rate of the housing sample per county
    key, on the 2011 county areas: the county form of the state welfare map.

    Respondents whose county is not identifiable (code 0 or null) are left
    out.  Every county area is kept; one without respondents has 0
    respondents and a null rate.  Respondent counties without an area row do
    not appear.  The per-county aggregate is bounded by the five-digit key
    space, so it is broadcast to the area table.
    """
    key = county_key("STATEFIP", "COUNTYFIP")
    rows = housing_rows(spark, data_dir, ["STATEFIP", "COUNTYFIP", "HHWT", "INCWELFR"], extra=key.isNotNull())
    rates = rows.groupBy(key.alias("GEOID")).agg(
        F.count(F.lit(1)).alias("respondents"), weighted_share(welfare_flag(), "HHWT").alias("rate")
    )
    areas = _county_areas(spark, data_dir, None, with_km2=False)
    out = left_join_on(areas, rates, "GEOID", null_safe=False, right_rows_bound=COUNTY_KEYS)
    return out.select(
        "GEOID", "NAME", "popE", "popM", "hhE", "hhM",
        F.coalesce(F.col("respondents"), F.lit(0)).alias("respondents"), "rate",
    )


# Reference SQL (DuckDB) for the results above.

PERSON_COUNTY_KEY_SQL = """
SELECT person_id, STATEFIP, COUNTYFIP,
       CAST(CASE WHEN COUNTYFIP <> 0 THEN STATEFIP * 1000 + COUNTYFIP END AS INTEGER) AS GEOID,
       lpad(CAST(CAST(CASE WHEN COUNTYFIP <> 0 THEN STATEFIP * 1000 + COUNTYFIP END AS INTEGER) AS VARCHAR), 5, '0')
         AS geoid_text
FROM (SELECT DISTINCT person_id, STATEFIP, COUNTYFIP FROM person_records)
"""

_COMPLETE_HOUSING_SQL = """
SELECT DISTINCT * FROM person_records
WHERE YEAR = 2011 AND AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
  AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0 AND COLUMNS(*) IS NOT NULL
"""

_OWNER_POP_SQL = f"""
SELECT CAST(CASE WHEN COUNTYFIP <> 0 THEN STATEFIP * 1000 + COUNTYFIP END AS INTEGER) AS GEOID, band,
       CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop
FROM (SELECT *, CASE WHEN POVERTY <= 100 THEN 'At or Below the Poverty Line'
                     WHEN POVERTY BETWEEN 101 AND 500 THEN 'Making Up to 4x Above the Poverty Line'
                     WHEN POVERTY = 501 THEN 'Making More Than 5x the Poverty Line' END AS band
      FROM ({_COMPLETE_HOUSING_SQL}))
WHERE band IS NOT NULL AND OWNERSHP = 1
GROUP BY 1, 2
"""

_COUNTY_WIDE_SQL = """
SELECT GEOID, MAX(NAME) AS NAME,
  CAST(MAX(CASE WHEN variable = 'B00001_001' THEN estimate END) AS DOUBLE) AS popE,
  CAST(MAX(CASE WHEN variable = 'B00001_001' THEN moe END) AS DOUBLE) AS popM,
  CAST(MAX(CASE WHEN variable = 'B00002_001' THEN estimate END) AS DOUBLE) AS hhE,
  CAST(MAX(CASE WHEN variable = 'B00002_001' THEN moe END) AS DOUBLE) AS hhM
FROM area_estimates WHERE geography = 'county' AND year = 2011 {extra} GROUP BY GEOID
"""

_BIN7 = """CASE WHEN {v} IS NULL THEN NULL ELSE CAST(1
  + (CASE WHEN {v} > lo + 1 * (hi - lo) / 7 THEN 1 ELSE 0 END)
  + (CASE WHEN {v} > lo + 2 * (hi - lo) / 7 THEN 1 ELSE 0 END)
  + (CASE WHEN {v} > lo + 3 * (hi - lo) / 7 THEN 1 ELSE 0 END)
  + (CASE WHEN {v} > lo + 4 * (hi - lo) / 7 THEN 1 ELSE 0 END)
  + (CASE WHEN {v} > lo + 5 * (hi - lo) / 7 THEN 1 ELSE 0 END)
  + (CASE WHEN {v} > lo + 6 * (hi - lo) / 7 THEN 1 ELSE 0 END) AS INTEGER) END"""

COUNTY_LOW_BAND_SHARES_SQL = f"""
WITH p AS (
  SELECT lpad(CAST(CAST(STATEFIP * 1000 + COUNTYFIP AS INTEGER) AS VARCHAR), 5, '0') AS GEOID,
         CAST(SUM(PERWT) AS DECIMAL(20,2)) AS top_pop
  FROM ({_COMPLETE_HOUSING_SQL})
  WHERE COUNTYFIP <> 0 AND STATEFIP * 1000 + COUNTYFIP IN (13063, 13067, 13089, 13121, 13135) AND POVERTY <= 100
  GROUP BY 1),
s AS (SELECT GEOID, top_pop, CAST(top_pop AS DOUBLE) / NULLIF(CAST(SUM(top_pop) OVER () AS DOUBLE), 0) AS popshare
      FROM p)
SELECT s.GEOID, s.top_pop, s.popshare, w.NAME, w.popE, w.popM, w.hhE, w.hhM
FROM s LEFT JOIN ({_COUNTY_WIDE_SQL.format(extra="AND state = '13'")}) w ON s.GEOID = w.GEOID
"""

COUNTY_BAND_OWNER_SHARES_SQL = f"""
WITH a AS (SELECT TRY_CAST(GEOID AS INTEGER) AS GEOID, NAME
           FROM ({_COUNTY_WIDE_SQL.format(extra="AND GEOID IN ('13063','13067','13089','13121','13135')")})),
j AS (SELECT a.GEOID, replace(a.NAME, 'County, Georgia', '') AS name, p.band, p.pop,
             CAST(p.pop AS DOUBLE) / NULLIF(CAST(SUM(p.pop) OVER (PARTITION BY a.GEOID) AS DOUBLE), 0) AS shares
      FROM a LEFT JOIN ({_OWNER_POP_SQL}) p ON a.GEOID IS NOT DISTINCT FROM p.GEOID),
m AS (SELECT MIN(shares) AS lo, MAX(shares) AS hi FROM j)
SELECT GEOID, name, band, pop, shares, {_BIN7.format(v="shares")} AS bin FROM j, m
"""

COUNTY_WELFARE_RATES_SQL = f"""
WITH r AS (SELECT CAST(STATEFIP * 1000 + COUNTYFIP AS INTEGER) AS GEOID, COUNT(*) AS respondents,
                  {WELFARE_RATE_EXPR} AS rate
           FROM ({HOUSING_SQL}) WHERE COUNTYFIP IS NOT NULL AND COUNTYFIP <> 0 GROUP BY 1),
a AS (SELECT TRY_CAST(GEOID AS INTEGER) AS GEOID, NAME, popE, popM, hhE, hhM
      FROM ({_COUNTY_WIDE_SQL.format(extra="")}))
SELECT a.GEOID, a.NAME, a.popE, a.popM, a.hhE, a.hhM, CAST(COALESCE(r.respondents, 0) AS BIGINT) AS respondents,
       r.rate
FROM a LEFT JOIN r ON a.GEOID = r.GEOID
"""
