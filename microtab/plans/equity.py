"""Household income inequality, calibrated household weights and steadied county rates.

Each is computed from a few sums for every group, never from a group's rows at
once: rows are first added up by the values that matter, and only those sums are
ordered or handed to a solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microtab.functions.recode import county_key
from microtab.operators.aggregates import ratio
from microtab.operators.joins import attach
from microtab.plans.common import STATE_CODES, housing_rows, owner_flag
from microtab.plans.households import household_table
from microtab.sources.areas import area_wide
from microtab.sources.tables import ESTIMATES, read_table

# Code of a household income that does not apply.
NO_HOUSEHOLD_INCOME = 9999999

# Steps that halve an interval down to the precision of a double.
HALVINGS = 200


def household_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean and Gini coefficient of household income per survey year and state.

    The coefficient is half the mean difference between two households, as a
    share of the mean income.  It follows from each household's place in the
    order of incomes, which the weight below it tells: the one running sum over
    the group's distinct incomes.  It is null where the mean income is not above 0.
    """
    households = household_table(spark, data_dir).filter((F.col("HHINCOME") != NO_HOUSEHOLD_INCOME) & (F.col("HHWT") > 0))
    by_income = households.groupBy("YEAR", "STATEFIP", "HHINCOME").agg(
        F.count(F.lit(1)).alias("households"), F.sum("HHWT").cast("double").alias("w")
    )
    below = Window.partitionBy("YEAR", "STATEFIP").orderBy("HHINCOME").rowsBetween(Window.unboundedPreceding, -1)
    x, w = F.col("HHINCOME").cast("double"), F.col("w")
    place = 2 * F.coalesce(F.sum(w).over(below), F.lit(0.0)) + w
    sums = by_income.withColumn("place", place).groupBy("YEAR", "STATEFIP").agg(
        F.sum("households").alias("households"), F.sum("w").alias("weight"), F.sum(w * x).alias("income"),
        F.sum(w * x * F.col("place")).alias("placed"),
    )
    return sums.select(
        "YEAR", "STATEFIP", "households", (F.col("income") / F.col("weight")).alias("mean_income"),
        F.when(F.col("income") > 0, F.col("placed") / (F.col("weight") * F.col("income")) - 1).alias("gini"),
    )


def _tilt(sizes: pd.DataFrame) -> pd.DataFrame:
    """``a`` and ``b`` of one state, from its weight at each household size and its two targets.

    The mean household size grows with ``b`` alone, so ``b`` is found by halving,
    and ``a`` then sets the number of households.
    """
    k, log_w = sizes["persons"].to_numpy(float), np.log(sizes["weight"].to_numpy(float))
    households, people = sizes["hhE"].iloc[0], sizes["popE"].iloc[0]
    wanted = people / households

    def mean(b: float) -> float:
        share = np.exp(log_w + b * k - (log_w + b * k).max())
        return float((share * k).sum() / share.sum())

    low, high = -1.0, 1.0
    while mean(low) > wanted:
        low *= 2
    while mean(high) < wanted:
        high *= 2
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < wanted else (low, middle)
    exponents = log_w + low * k
    a = np.log(households) - exponents.max() - np.log(np.exp(exponents - exponents.max()).sum())
    return pd.DataFrame({"state": [sizes["state"].iloc[0]], "a": [a], "b": [low]})


def household_weight_calibration(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """Household weights of a survey year that match the published households and people of each state.

    A weight is multiplied by ``exp(a + b * persons)`` with one ``a`` and one
    ``b`` for each state.  ``new_weight`` is null in states without usable
    targets, or where no such factors exist because the published household size
    is outside the sizes in the sample.
    """
    households = household_table(spark, data_dir).filter((F.col("YEAR") == year) & (F.col("HHWT") > 0))
    areas = area_wide(read_table(spark, data_dir, ESTIMATES), "state", year).filter("popE > 0 and hhE > 0")
    sizes = households.groupBy(F.col("STATEFIP").alias("state"), "persons").agg(F.sum("HHWT").cast("double").alias("weight"))
    state = Window.partitionBy("state")
    # A few household sizes for each of at most a hundred states.
    targets = sizes.join(F.broadcast(areas), F.lpad(F.col("state").cast("string"), 2, "0") == F.col("GEOID")).withColumns(
        {"smallest": F.min("persons").over(state), "largest": F.max("persons").over(state)}
    )
    solvable = targets.filter("popE / hhE > smallest and popE / hhE < largest").select("state", "persons", "weight", "popE", "hhE")
    factors = solvable.groupBy("state").applyInPandas(_tilt, "state int, a double, b double").withColumnRenamed("state", "STATEFIP")
    return attach(households, factors, "STATEFIP", summary_rows_bound=STATE_CODES).select(
        "YEAR", "SERIAL", "STATEFIP", "persons", "HHWT",
        (F.col("HHWT").cast("double") * F.exp(F.col("a") + F.col("b") * F.col("persons"))).alias("new_weight"),
    )


def _steadied(counties: pd.DataFrame) -> pd.DataFrame:
    """Rates drawn towards their state's mean, the more so the less certain they are."""
    rate, v = counties["rate"].to_numpy(float), counties["v"].to_numpy(float)
    states, state = np.unique(counties["GEOID"].to_numpy() // 1000, return_inverse=True)

    def means(between: float) -> np.ndarray:
        trust = 1 / (between + v)
        return (np.bincount(state, trust * rate) / np.bincount(state, trust))[state]

    def spread(between: float) -> float:
        return float(((rate - means(between)) ** 2 / (between + v)).sum())

    if (v <= 0).any():  # everyone owns a home, or no one does
        return counties.assign(state_mean=rate, smoothed_rate=rate).drop(columns="v")
    freedom, low, high = len(rate) - len(states), 0.0, 1.0
    if spread(0.0) > freedom:
        while spread(high) > freedom:
            high *= 2
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            low, high = (middle, high) if spread(middle) > freedom else (low, middle)
    mean = means(low)
    return counties.assign(state_mean=mean, smoothed_rate=mean + low / (low + v) * (rate - mean)).drop(columns="v")


def county_ownership_rates_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-ownership rate of every county of the housing sample, as measured and steadied.

    ``v`` is the variance that sampling households gives a county's rate.  What
    the rates of a state's counties differ by beyond it counts as true
    difference, of one size for the whole country, and decides how far a rate
    moves towards ``state_mean``.
    """
    key = county_key("STATEFIP", "COUNTYFIP")
    rows = housing_rows(
        spark, data_dir, ["STATEFIP", "COUNTYFIP", "SERIAL", "HHWT", "OWNERSHP"],
        extra=(F.col("OWNERSHP") != 0) & (F.col("HHWT") > 0) & key.isNotNull(),
    )
    households = rows.groupBy(key.alias("GEOID"), "SERIAL").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("HHWT").alias("w"), F.sum(F.when(owner_flag(), F.col("HHWT")).otherwise(0)).alias("owning")
    )
    size = F.col("w").cast("double")
    counties = households.groupBy("GEOID").agg(
        F.sum("persons").alias("persons"), F.sum("w").alias("w"), F.sum("owning").alias("owning"), F.sum(size * size).alias("squares")
    )
    # From here on one row for each five-digit county key.
    everyone = Window.partitionBy(F.lit(0))
    p = ratio(F.sum("owning").over(everyone), F.sum("w").over(everyone))
    measured = counties.select(
        "GEOID", "persons", ratio(F.col("owning"), F.col("w")).alias("rate"), (p * (1 - p) * F.col("squares") / (size * size)).alias("v")
    )
    return measured.groupBy().applyInPandas(
        _steadied, "GEOID int, persons bigint, rate double, state_mean double, smoothed_rate double"
    )


# Reference SQL (DuckDB) for the first result, comparing every pair of households.

HOUSEHOLD_INCOME_INEQUALITY_SQL = """
WITH people AS (SELECT DISTINCT ON (person_id) * FROM person_records),
ranked AS (SELECT *, row_number() OVER (PARTITION BY YEAR, SERIAL ORDER BY PERNUM, person_id) AS place FROM people),
h AS (SELECT YEAR, STATEFIP, CAST(HHWT AS DOUBLE) AS w, CAST(HHINCOME AS DOUBLE) AS x
      FROM ranked WHERE place = 1 AND HHINCOME <> 9999999 AND HHWT > 0),
sums AS (SELECT YEAR, STATEFIP, count(*) AS households, sum(w) AS w, sum(w * x) / sum(w) AS mean_income FROM h GROUP BY ALL),
pairs AS (SELECT a.YEAR, a.STATEFIP, sum(a.w * b.w * abs(a.x - b.x)) AS d
          FROM h a JOIN h b ON a.YEAR = b.YEAR AND a.STATEFIP = b.STATEFIP GROUP BY ALL)
SELECT s.YEAR, s.STATEFIP, households, mean_income,
       CASE WHEN mean_income > 0 THEN d / (2 * w * w * mean_income) END AS gini
FROM sums s JOIN pairs p ON s.YEAR = p.YEAR AND s.STATEFIP = p.STATEFIP
"""
