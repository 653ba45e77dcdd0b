"""Households: one row for each, and welfare rates with their sampling errors.

Household weights, income and tenure describe a household, not a person, and
the members of a household are sampled together.  Both analyses here therefore
work on households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.operators.aggregates import ratio
from microtab.operators.joins import attach
from microtab.plans.common import HOUSEHOLDS, KEY, STATE_CODES, SingleTables, housing_rows, one_per_person, persons, welfare_flag

# Code of a welfare income that does not apply.
NO_WELFARE_INCOME = 99999

# Half width of a 90 percent interval in standard errors.
Z_90 = 1.645

# What every member of a household should agree on.
HOUSEHOLD_VALUES = ("STATEFIP", "HHWT", "HHINCOME", "OWNERSHPD")


def household_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household (equal ``YEAR`` and ``SERIAL``), in every survey year.

    The head is the member with the smallest ``PERNUM``, then ``person_id``, and
    gives the household its values.  ``consistent`` tells whether all members
    have the same ones.  ``welfare_income`` is null when it applies to no member.
    """
    if isinstance(data_dir, SingleTables) and HOUSEHOLDS in data_dir:
        return data_dir[HOUSEHOLDS]
    members = persons(spark, data_dir).select(KEY, "YEAR", "SERIAL", "PERNUM", "AGE", "INCWELFR", *HOUSEHOLD_VALUES)
    # Whether a member is a child takes less room in the shuffle than the age.
    people = one_per_person(members.withColumn("child", F.col("AGE") < 18).drop("AGE"), data_dir, within=["YEAR", "SERIAL"])
    values = F.struct(*HOUSEHOLD_VALUES)
    households = people.groupBy("YEAR", "SERIAL").agg(
        F.min(F.struct("PERNUM", KEY, *HOUSEHOLD_VALUES)).alias("head"),
        F.count(F.lit(1)).alias("persons"),
        F.count_if("child").alias("children"),
        F.sum(F.when(F.col("INCWELFR") != NO_WELFARE_INCOME, F.col("INCWELFR"))).alias("welfare_income"),
        (F.min(values) == F.max(values)).alias("consistent"),
    )
    return households.select(
        "YEAR", "SERIAL", F.col(f"head.{KEY}").alias("head_id"), *[F.col(f"head.{c}").alias(c) for c in HOUSEHOLD_VALUES],
        "persons", "children", "welfare_income", "consistent",
    )


def welfare_rate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welfare rate of each state with its standard error and 90 percent interval.

    The error is that of a ratio estimated from a sample of households.  States
    with a single household, or without weight, have no error.
    """
    rows = housing_rows(spark, data_dir, ["STATEFIP", "SERIAL", "HHWT", "INCWELFR"])
    households = rows.groupBy("STATEFIP", "SERIAL").agg(
        F.sum("HHWT").alias("weight"),
        F.sum(F.when(welfare_flag(), F.col("HHWT")).otherwise(0)).alias("receiving"),
    )
    rates = households.groupBy("STATEFIP").agg(
        F.sum("weight").cast("double").alias("state_weight"), ratio(F.sum("receiving"), F.sum("weight")).alias("rate")
    )
    z = F.col("receiving").cast("double") - F.col("rate") * F.col("weight").cast("double")
    spread = attach(households, rates, "STATEFIP", summary_rows_bound=STATE_CODES).groupBy("STATEFIP", "rate", "state_weight").agg(
        F.count(F.lit(1)).alias("households"), F.sum(z * z).alias("squares")
    )
    m = F.col("households")
    error = F.try_divide(F.sqrt(F.try_divide(m, m - 1) * F.col("squares")), F.col("state_weight"))
    return spread.withColumn("std_error", error).select(
        "STATEFIP", "households", "rate", "std_error",
        (F.col("rate") - Z_90 * F.col("std_error")).alias("lower"),
        (F.col("rate") + Z_90 * F.col("std_error")).alias("upper"),
    )


# Reference SQL (DuckDB) for the results above.

HOUSEHOLD_TABLE_SQL = """
WITH people AS (SELECT DISTINCT ON (person_id) * FROM person_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR, SERIAL ORDER BY PERNUM, person_id) AS place FROM people),
heads AS (SELECT * FROM ranked WHERE place = 1)
SELECT h.YEAR, h.SERIAL, h.person_id AS head_id, h.STATEFIP, h.HHWT, h.HHINCOME, h.OWNERSHPD,
       count(*) AS persons, count(*) FILTER (p.AGE < 18) AS children,
       CAST(sum(p.INCWELFR) FILTER (p.INCWELFR <> 99999) AS BIGINT) AS welfare_income,
       bool_and(p.STATEFIP = h.STATEFIP AND p.HHWT = h.HHWT AND p.HHINCOME = h.HHINCOME
                AND p.OWNERSHPD = h.OWNERSHPD) AS consistent
FROM heads h JOIN people p ON p.YEAR = h.YEAR AND p.SERIAL = h.SERIAL
GROUP BY ALL
"""

WELFARE_RATE_ERRORS_SQL = """
WITH sample AS (
  SELECT DISTINCT ON (person_id) STATEFIP, SERIAL, CAST(HHWT AS DOUBLE) AS w, CAST(INCWELFR > 0 AS INTEGER) AS flag
  FROM person_records
  WHERE YEAR = 2011 AND AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
    AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0),
rates AS (SELECT STATEFIP, sum(w) AS total, sum(w * flag) / nullif(sum(w), 0) AS rate FROM sample GROUP BY 1),
units AS (
  SELECT sample.STATEFIP, SERIAL, rate, total, sum(w * (flag - rate)) AS z
  FROM sample JOIN rates ON sample.STATEFIP IS NOT DISTINCT FROM rates.STATEFIP GROUP BY ALL),
errors AS (
  SELECT STATEFIP, count(*) AS households, rate,
         CASE WHEN count(*) > 1 AND total > 0
              THEN sqrt(count(*) / (count(*) - 1) * sum(z * z)) / total END AS std_error
  FROM units GROUP BY STATEFIP, rate, total)
SELECT *, rate - 1.645 * std_error AS lower, rate + 1.645 * std_error AS upper FROM errors
"""
