"""Welfare receipt and home ownership in the 2011 housing sample.

Rates are household-weighted (``HHWT``) means of 0/1 flags, computed with a
partial aggregate per task and one small shuffle on the group keys.  State
results are joined to the state area table; per-state aggregates have at
most one row per two-digit state code, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.recode import flag, percent_text
from microtab.operators.aggregates import ratio, weighted_share
from microtab.operators.bins import equal_width_bins
from microtab.operators.joins import fan_out_join, left_join_on, with_group_statistics
from microtab.operators.windows import number_small, share_of_total
from microtab.plans.common import (
    POVERTY_BANDS,
    STATE_CODES,
    band_order,
    complete_housing_rows,
    delivered_housing_rows,
    housing_rows,
    owner_flag,
    poverty_band,
    poverty_status,
    state_areas,
    welfare_flag,
)
from microtab.sources.areas import area_measures
from microtab.sources.tables import BOUNDS, read_table

HOUSING_COLUMNS = (
    "person_id", "SERIAL", "STATEFIP", "COUNTYFIP", "MET2013", "PERNUM", "HHWT", "PERWT", "AGE",
    "HHINCOME", "INCWELFR", "POVERTY", "OWNERSHP",
)

# The six states compared side by side, in display order (state codes):
# California, Texas, Florida, Michigan, Georgia, Idaho.
SIX_STATES = (6, 48, 12, 26, 13, 16)

# Label of the top poverty band in the population-share chart.
SHARE_TOP_LABEL = "Making more than 5x the Poverty Line"


def housing_cohort(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """The 2011 working-age housing sample, one row per respondent."""
    return housing_rows(spark, data_dir, HOUSING_COLUMNS, year)


def _welfare_rates(spark: SparkSession, data_dir: str, by: Sequence[str], year: int | None = 2011) -> DataFrame:
    rows = housing_rows(spark, data_dir, [*by, "HHWT", "INCWELFR"], year)
    return rows.groupBy(*by).agg(weighted_share(welfare_flag(), "HHWT").alias("rate"))


def welfare_rate_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted share receiving welfare income per metro, highest first."""
    rates = _welfare_rates(spark, data_dir, ["MET2013"])
    ranked = number_small(rates, [F.col("rate").desc_nulls_last(), F.col("MET2013").asc()])
    return ranked.select("position", "MET2013", "rate")


def welfare_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted welfare receipt rate per state, highest first."""
    rates = _welfare_rates(spark, data_dir, ["STATEFIP"])
    ranked = number_small(rates, [F.col("rate").desc_nulls_last(), F.col("STATEFIP").asc()])
    return ranked.select("position", "STATEFIP", "rate")


def welfare_rate_on_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every housing-sample person with a 0/1 welfare flag and their state's rate."""
    people = delivered_housing_rows(spark, data_dir, ["STATEFIP", "HHWT", "INCWELFR"])
    rate = weighted_share(welfare_flag(), "HHWT").alias("state_rate")
    out = with_group_statistics(people, "STATEFIP", rate, groups_bound=STATE_CODES)
    return out.select("person_id", "STATEFIP", "HHWT", flag(welfare_flag()).alias("welfare"), "state_rate")


def welfare_rate_state_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """State welfare rates on the state areas; areas without respondents keep a
    null rate."""
    rates = _welfare_rates(spark, data_dir, ["STATEFIP"])
    areas = state_areas(spark, data_dir)
    out = left_join_on(areas, rates, "GEOID", "STATEFIP", right_rows_bound=STATE_CODES)
    return out.select("GEOID", "NAME", "popE", "popM", "hhE", "hhM", "rate")


def _status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = housing_rows(spark, data_dir, ["STATEFIP", "HHWT", "POVERTY", "OWNERSHP"],
                        extra=F.col("OWNERSHP") != 0)
    rows = rows.withColumn("imp", poverty_status())
    return rows.groupBy("STATEFIP", "imp").agg(weighted_share(owner_flag(), "HHWT").alias("buyshare"))


def _band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = housing_rows(spark, data_dir, ["STATEFIP", "HHWT", "POVERTY", "OWNERSHP"])
    rows = rows.withColumn("beans", poverty_band())
    return rows.groupBy("STATEFIP", "beans").agg(weighted_share(owner_flag(), "HHWT").alias("ownershare"))


def ownership_by_state_poverty_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted ownership rate by state and poverty status on the
    state areas, complete rows only (tenure N/A is left out)."""
    areas = state_areas(spark, data_dir)
    out = left_join_on(areas, _status_rates(spark, data_dir), "GEOID", "STATEFIP",
                       right_rows_bound=STATE_CODES * 2)
    cols = ["GEOID", "NAME", "popE", "popM", "hhE", "hhM", "imp", "buyshare"]
    return out.select(*cols).na.drop(how="any")


def ownership_by_state_poverty_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted ownership rate by state and poverty band on the state
    areas, complete rows only (tenure N/A counts as not owning)."""
    areas = state_areas(spark, data_dir)
    out = left_join_on(areas, _band_rates(spark, data_dir), "GEOID", "STATEFIP",
                       right_rows_bound=STATE_CODES * 4)
    cols = ["GEOID", "NAME", "popE", "popM", "hhE", "hhM", "beans", "ownershare"]
    out = out.select(*cols).na.drop(how="any")
    return out.select(*cols[:7], band_order("beans").alias("band_order"), "ownershare")


def poverty_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted share of the complete housing-sample rows in each poverty band."""
    rows = complete_housing_rows(spark, data_dir, ["POVERTY"])
    rows = rows.withColumn("band", poverty_band(SHARE_TOP_LABEL)).filter(F.col("band").isNotNull())
    counts = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    shares = share_of_total(counts, "n", "share", small=True)
    return shares.select(
        "band", band_order("band", SHARE_TOP_LABEL).alias("band_order"), "n", "share",
        percent_text(F.col("share"), 2).alias("share_text"),
    )


def weighted_poverty_band_shares(spark: SparkSession, data_dir: str, weight: str = "PERWT") -> DataFrame:
    """Weighted share of the complete housing-sample rows in each poverty band:
    the population share the band chart describes, with the weight as a
    parameter (person weights by default)."""
    rows = complete_housing_rows(spark, data_dir, ["POVERTY", weight])
    rows = rows.withColumn("band", poverty_band(SHARE_TOP_LABEL)).filter(F.col("band").isNotNull())
    pops = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("pop"))
    shares = share_of_total(pops, "pop", "share", small=True)
    return shares.select(
        "band", band_order("band", SHARE_TOP_LABEL).alias("band_order"), "n", "pop", "share",
        percent_text(F.col("share"), 2).alias("share_text"),
    )


def _status_and_band_rates(spark: SparkSession, data_dir: str, states: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """The status rates and the band rates of the listed states from one scan.

    The sample is aggregated once per state, status and band into weighted
    sums, with and without tenure N/A; both rates are sums of those few rows.
    """
    rows = housing_rows(spark, data_dir, ["STATEFIP", "HHWT", "POVERTY", "OWNERSHP"],
                        extra=F.col("STATEFIP").isin(*states))
    own, w = F.col("OWNERSHP"), F.col("HHWT")
    known = own != 0
    sums = rows.groupBy("STATEFIP", poverty_status().alias("imp"), poverty_band().alias("beans")).agg(
        F.count(F.when(known, 1)).alias("n_known"),
        F.sum(F.when(own == 1, w).when(known, 0)).alias("own_known"),
        F.sum(F.when(known, w)).alias("w_known"),
        F.sum(F.when(own == 1, w).when(own != 1, 0)).alias("own_all"),
        F.sum(F.when(own.isNotNull(), w)).alias("w_all"),
    )
    status = sums.groupBy("STATEFIP", "imp").agg(
        F.sum("n_known").alias("_n"), ratio(F.sum("own_known"), F.sum("w_known")).alias("buyshare")
    ).filter(F.col("_n") > 0).drop("_n")
    band = sums.groupBy("STATEFIP", "beans").agg(ratio(F.sum("own_all"), F.sum("w_all")).alias("ownershare"))
    return status, band


def ownership_six_states(spark: SparkSession, data_dir: str, states: Sequence[int] = SIX_STATES) -> DataFrame:
    """Ownership by poverty status next to ownership by poverty band for listed
    states, every status paired with every band of the same state."""
    states = list(states)
    status, band = _status_and_band_rates(spark, data_dir, states)
    pairs = fan_out_join(status, band, "STATEFIP", right_rows_bound=STATE_CODES * 4)
    areas = state_areas(spark, data_dir).filter(F.col("GEOID").isin(*states))
    out = left_join_on(areas, pairs, "GEOID", "STATEFIP", right_rows_bound=STATE_CODES * 8)
    order = F.array_position(F.array(*[F.lit(s) for s in states]), F.col("GEOID")).cast("int")
    return out.select(order.alias("state_order"), "GEOID", "NAME", "imp", "buyshare", "beans", "ownershare")


def welfare_rate_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted welfare rate per state and survey year, every year."""
    rows = housing_rows(spark, data_dir, ["YEAR", "STATEFIP", "HHWT", "INCWELFR"], year=None)
    return rows.groupBy("YEAR", "STATEFIP").agg(
        F.count(F.lit(1)).alias("persons"), weighted_share(welfare_flag(), "HHWT").alias("rate")
    )


def ownership_rate_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-weighted ownership rate per state and survey year, every year;
    rows with tenure N/A are left out, as in the poverty-status rates."""
    rows = housing_rows(spark, data_dir, ["YEAR", "STATEFIP", "HHWT", "OWNERSHP"], year=None,
                        extra=F.col("OWNERSHP") != 0)
    return rows.groupBy("YEAR", "STATEFIP").agg(
        F.count(F.lit(1)).alias("persons"), weighted_share(owner_flag(), "HHWT").alias("owner_rate")
    )


def housing_income_bins(spark: SparkSession, data_dir: str, column: str = "HHINCOME", n: int = 7) -> DataFrame:
    """Every housing-sample person labelled with one of ``n`` equal-width bins of
    ``column`` over its whole range, with the bin's edges."""
    rows = housing_rows(spark, data_dir, [column]).select("person_id", F.col(column).cast("double").alias("value"))
    return equal_width_bins(rows, "value", n, "bin", bounds=("lower", "upper"))


def state_population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted housing-sample population per square kilometre of every state area."""
    rows = housing_rows(spark, data_dir, ["STATEFIP", "PERWT"])
    pop = rows.groupBy("STATEFIP").agg(F.sum("PERWT").alias("pop"))
    states = area_measures(read_table(spark, data_dir, BOUNDS).filter(F.col("geography") == "state"))
    states = states.select(F.col("GEOID").try_cast("int").alias("GEOID"), "NAME", "area_km2")
    out = left_join_on(states, pop, "GEOID", "STATEFIP", right_rows_bound=STATE_CODES)
    density = F.try_divide(F.col("pop").cast("double"), F.col("area_km2"))
    return out.select("GEOID", "NAME", "pop", "area_km2", density.alias("density"))


# Reference SQL (DuckDB) for the results above, over the stored tables as views.

HOUSING_SQL = """
SELECT DISTINCT * FROM person_records
WHERE YEAR = 2011 AND AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
  AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0
"""

STATE_AREAS_SQL = """
SELECT TRY_CAST(GEOID AS INTEGER) AS GEOID, NAME, popE, popM, hhE, hhM FROM (
  SELECT GEOID, MAX(NAME) AS NAME,
    CAST(MAX(CASE WHEN variable = 'B00001_001' THEN estimate END) AS DOUBLE) AS popE,
    CAST(MAX(CASE WHEN variable = 'B00001_001' THEN moe END) AS DOUBLE) AS popM,
    CAST(MAX(CASE WHEN variable = 'B00002_001' THEN estimate END) AS DOUBLE) AS hhE,
    CAST(MAX(CASE WHEN variable = 'B00002_001' THEN moe END) AS DOUBLE) AS hhM
  FROM area_estimates WHERE geography = 'state' AND year = 2011 GROUP BY GEOID)
WHERE NAME IS NULL OR NAME NOT IN ('Hawaii', 'Puerto Rico', 'Guam', 'Alaska')
"""

HOUSING_COHORT_SQL = f"""
SELECT person_id, SERIAL, STATEFIP, COUNTYFIP, MET2013, PERNUM, HHWT, PERWT, AGE, HHINCOME, INCWELFR,
       POVERTY, OWNERSHP
FROM ({HOUSING_SQL})
"""

WELFARE_RATE_EXPR = (
    "CAST(SUM(CASE WHEN INCWELFR > 0 THEN HHWT ELSE 0 END) AS DOUBLE) / NULLIF(CAST(SUM(HHWT) AS DOUBLE), 0)"
)

WELFARE_RATE_BY_METRO_SQL = f"""
WITH r AS (SELECT MET2013, {WELFARE_RATE_EXPR} AS rate FROM ({HOUSING_SQL}) GROUP BY MET2013)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate DESC NULLS LAST, MET2013) AS INTEGER) AS position, MET2013, rate
FROM r
"""

WELFARE_RATE_BY_STATE_SQL = f"""
WITH r AS (SELECT STATEFIP, {WELFARE_RATE_EXPR} AS rate FROM ({HOUSING_SQL}) GROUP BY STATEFIP)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rate DESC NULLS LAST, STATEFIP) AS INTEGER) AS position, STATEFIP, rate
FROM r
"""

WELFARE_RATE_ON_PERSONS_SQL = f"""
WITH h AS ({HOUSING_SQL}),
r AS (SELECT STATEFIP, {WELFARE_RATE_EXPR} AS state_rate FROM h GROUP BY STATEFIP)
SELECT h.person_id, h.STATEFIP, h.HHWT, CAST(CASE WHEN h.INCWELFR > 0 THEN 1 ELSE 0 END AS INTEGER) AS welfare,
       r.state_rate
FROM h LEFT JOIN r ON h.STATEFIP IS NOT DISTINCT FROM r.STATEFIP
"""

WELFARE_RATE_STATE_AREAS_SQL = f"""
WITH r AS (SELECT STATEFIP, {WELFARE_RATE_EXPR} AS rate FROM ({HOUSING_SQL}) GROUP BY STATEFIP)
SELECT a.GEOID, a.NAME, a.popE, a.popM, a.hhE, a.hhM, r.rate
FROM ({STATE_AREAS_SQL}) a LEFT JOIN r ON a.GEOID IS NOT DISTINCT FROM r.STATEFIP
"""

_OWN_RATE = (
    "CAST(SUM(CASE WHEN OWNERSHP = 1 THEN HHWT ELSE 0 END) AS DOUBLE) / NULLIF(CAST(SUM(HHWT) AS DOUBLE), 0)"
)

_STATUS_RATES_SQL = f"""
SELECT STATEFIP, CASE WHEN POVERTY <= 100 THEN 'Impoverished' ELSE 'Not Poverished' END AS imp,
       {_OWN_RATE} AS buyshare
FROM ({HOUSING_SQL}) WHERE OWNERSHP <> 0 GROUP BY 1, 2
"""

_BAND_RATES_SQL = f"""
SELECT STATEFIP,
       CASE WHEN POVERTY <= 100 THEN 'At or Below the Poverty Line'
            WHEN POVERTY BETWEEN 101 AND 500 THEN 'Making Up to 4x Above the Poverty Line'
            WHEN POVERTY = 501 THEN 'Making More Than 5x the Poverty Line' END AS beans,
       {_OWN_RATE} AS ownershare
FROM ({HOUSING_SQL}) GROUP BY 1, 2
"""

OWNERSHIP_BY_STATE_POVERTY_STATUS_SQL = f"""
SELECT a.GEOID, a.NAME, a.popE, a.popM, a.hhE, a.hhM, s.imp, s.buyshare
FROM ({STATE_AREAS_SQL}) a LEFT JOIN ({_STATUS_RATES_SQL}) s ON a.GEOID IS NOT DISTINCT FROM s.STATEFIP
WHERE a.GEOID IS NOT NULL AND a.NAME IS NOT NULL AND a.popE IS NOT NULL AND a.popM IS NOT NULL
  AND a.hhE IS NOT NULL AND a.hhM IS NOT NULL AND s.imp IS NOT NULL AND s.buyshare IS NOT NULL
  AND NOT isnan(a.popE) AND NOT isnan(a.popM) AND NOT isnan(a.hhE) AND NOT isnan(a.hhM) AND NOT isnan(s.buyshare)
"""

OWNERSHIP_BY_STATE_POVERTY_BAND_SQL = f"""
SELECT a.GEOID, a.NAME, a.popE, a.popM, a.hhE, a.hhM, b.beans,
       CAST(CASE b.beans WHEN 'At or Below the Poverty Line' THEN 1
                         WHEN 'Making Up to 4x Above the Poverty Line' THEN 2 ELSE 3 END AS INTEGER) AS band_order,
       b.ownershare
FROM ({STATE_AREAS_SQL}) a LEFT JOIN ({_BAND_RATES_SQL}) b ON a.GEOID IS NOT DISTINCT FROM b.STATEFIP
WHERE a.GEOID IS NOT NULL AND a.NAME IS NOT NULL AND a.popE IS NOT NULL AND a.popM IS NOT NULL
  AND a.hhE IS NOT NULL AND a.hhM IS NOT NULL AND b.beans IS NOT NULL AND b.ownershare IS NOT NULL
  AND NOT isnan(a.popE) AND NOT isnan(a.popM) AND NOT isnan(a.hhE) AND NOT isnan(a.hhM) AND NOT isnan(b.ownershare)
"""

POVERTY_BAND_SHARES_SQL = f"""
WITH h AS (SELECT * FROM ({HOUSING_SQL}) WHERE COLUMNS(*) IS NOT NULL),
b AS (SELECT CASE WHEN POVERTY <= 100 THEN 'At or Below the Poverty Line'
                  WHEN POVERTY BETWEEN 101 AND 500 THEN 'Making Up to 4x Above the Poverty Line'
                  WHEN POVERTY = 501 THEN 'Making more than 5x the Poverty Line' END AS band FROM h),
c AS (SELECT band, COUNT(*) AS n FROM b WHERE band IS NOT NULL GROUP BY band)
SELECT band,
       CAST(CASE band WHEN 'At or Below the Poverty Line' THEN 1
                      WHEN 'Making Up to 4x Above the Poverty Line' THEN 2 ELSE 3 END AS INTEGER) AS band_order,
       n, CAST(n AS DOUBLE) / NULLIF(CAST(SUM(n) OVER () AS DOUBLE), 0) AS share,
       printf('%.2f%%', CAST(n AS DOUBLE) / NULLIF(CAST(SUM(n) OVER () AS DOUBLE), 0) * 100) AS share_text
FROM c
"""

WEIGHTED_POVERTY_BAND_SHARES_SQL = f"""
WITH h AS (SELECT * FROM ({HOUSING_SQL}) WHERE COLUMNS(*) IS NOT NULL),
b AS (SELECT PERWT, CASE WHEN POVERTY <= 100 THEN 'At or Below the Poverty Line'
                  WHEN POVERTY BETWEEN 101 AND 500 THEN 'Making Up to 4x Above the Poverty Line'
                  WHEN POVERTY = 501 THEN 'Making more than 5x the Poverty Line' END AS band FROM h),
c AS (SELECT band, COUNT(*) AS n, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop FROM b WHERE band IS NOT NULL GROUP BY band)
SELECT band,
       CAST(CASE band WHEN 'At or Below the Poverty Line' THEN 1
                      WHEN 'Making Up to 4x Above the Poverty Line' THEN 2 ELSE 3 END AS INTEGER) AS band_order,
       n, pop, CAST(pop AS DOUBLE) / NULLIF(CAST(SUM(pop) OVER () AS DOUBLE), 0) AS share,
       printf('%.2f%%', CAST(pop AS DOUBLE) / NULLIF(CAST(SUM(pop) OVER () AS DOUBLE), 0) * 100) AS share_text
FROM c
"""

OWNERSHIP_SIX_STATES_SQL = f"""
WITH pairs AS (
  SELECT s.STATEFIP, s.imp, s.buyshare, b.beans, b.ownershare
  FROM ({_STATUS_RATES_SQL}) s LEFT JOIN ({_BAND_RATES_SQL}) b ON s.STATEFIP = b.STATEFIP)
SELECT CAST(list_position([6, 48, 12, 26, 13, 16], a.GEOID) AS INTEGER) AS state_order, a.GEOID, a.NAME,
       p.imp, p.buyshare, p.beans, p.ownershare
FROM ({STATE_AREAS_SQL}) a LEFT JOIN pairs p ON a.GEOID IS NOT DISTINCT FROM p.STATEFIP
WHERE a.GEOID IN (6, 48, 12, 26, 13, 16)
"""

WELFARE_RATE_BY_STATE_YEAR_SQL = f"""
SELECT YEAR, STATEFIP, COUNT(*) AS persons, {WELFARE_RATE_EXPR} AS rate
FROM (SELECT DISTINCT * FROM person_records
      WHERE AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
        AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0)
GROUP BY YEAR, STATEFIP
"""

OWNERSHIP_RATE_BY_STATE_YEAR_SQL = f"""
SELECT YEAR, STATEFIP, COUNT(*) AS persons, {_OWN_RATE} AS owner_rate
FROM (SELECT DISTINCT * FROM person_records
      WHERE AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
        AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0)
WHERE OWNERSHP <> 0
GROUP BY YEAR, STATEFIP
"""

HOUSING_INCOME_BINS_SQL = f"""
WITH v AS (SELECT person_id, CAST(HHINCOME AS DOUBLE) AS value FROM ({HOUSING_SQL})),
s AS (SELECT MIN(value) AS lo, MAX(value) AS hi FROM v),
b AS (SELECT v.person_id, v.value, s.lo, s.hi,
        CASE WHEN v.value IS NULL THEN NULL ELSE CAST(1
          + (CASE WHEN v.value > s.lo + 1 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END)
          + (CASE WHEN v.value > s.lo + 2 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END)
          + (CASE WHEN v.value > s.lo + 3 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END)
          + (CASE WHEN v.value > s.lo + 4 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END)
          + (CASE WHEN v.value > s.lo + 5 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END)
          + (CASE WHEN v.value > s.lo + 6 * (s.hi - s.lo) / 7 THEN 1 ELSE 0 END) AS INTEGER) END AS bin
      FROM v, s)
SELECT person_id, value, bin,
       CASE WHEN bin IS NOT NULL THEN lo + (bin - 1) * ((hi - lo) / 7) END AS lower,
       CASE WHEN bin IS NOT NULL THEN CASE WHEN bin = 7 THEN hi ELSE lo + bin * ((hi - lo) / 7) END END AS upper
FROM b
"""
