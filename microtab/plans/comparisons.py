"""Comparisons across groups and tables: immigrants and the US-born, loans and
residents of a metro, the states at both ends of the ownership rate, and
approval odds by race.

Each reads its detail rows once and reduces them to a few rows per group; all
further steps work on those.
"""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microtab.operators.aggregates import mean, ratio, weighted_share
from microtab.operators.filters import in_codes
from microtab.plans.common import KEY, housing_filter, housing_rows, one_per_person, owner_flag, persons, poverty_band, state_areas, welfare_flag
from microtab.plans.immigrants import BIRTHPLACE_CODES, BIRTHPLACE_RANGES, OUTRIGHT_CODE
from microtab.plans.lending import cohort_rows
from microtab.session import ensure_checkpoint_dir

# Birthplace codes of the United States.
US_BORN = (1, 9999)

# Race code that the others are compared with: White.
BASE_RACE = 5


def immigrant_ownership_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-and-clear ownership of Latin American immigrants and of the US-born, per year.

    Immigrants are younger than the US-born, so ``expected_rate`` gives the
    US-born rate at the immigrants' ages, in groups of ten years; ``gap`` is
    what remains.  Both are null if the US-born lack one of the age groups.
    """
    immigrant = in_codes("BPLD", BIRTHPLACE_CODES, BIRTHPLACE_RANGES)
    us_born = F.col("BPLD").between(*US_BORN)
    known = (F.col("OWNERSHPD") != 0) & ~F.col("STATEFIP").isin(97, 99)
    people = one_per_person(
        persons(spark, data_dir).filter(known & (immigrant | us_born)).select(KEY, "YEAR", "AGE", "BPLD", "OWNERSHPD", "PERWT"), data_dir
    )
    outright = F.col("OWNERSHPD") == OUTRIGHT_CODE
    by_age = people.groupBy("YEAR", F.floor(F.col("AGE") / 10).alias("decade")).agg(
        F.count_if(immigrant).alias("n"),
        F.sum(F.when(immigrant, F.col("PERWT"))).alias("weight"),
        F.sum(F.when(immigrant & outright, F.col("PERWT")).otherwise(0)).alias("owning"),
        F.sum(F.when(us_born, F.col("PERWT"))).alias("us_weight"),
        F.sum(F.when(us_born & outright, F.col("PERWT")).otherwise(0)).alias("us_owning"),
    )
    present = F.col("n") > 0
    us_rate = ratio(F.col("us_owning"), F.col("us_weight"))
    years = by_age.groupBy("YEAR").agg(
        F.sum("n").alias("immigrants"),
        ratio(F.sum("owning"), F.sum("weight")).alias("immigrant_rate"),
        ratio(F.sum("us_owning"), F.sum("us_weight")).alias("us_born_rate"),
        F.when(
            F.count_if(present & us_rate.isNull()) == 0, ratio(F.sum(F.col("weight").cast("double") * us_rate), F.sum("weight"))
        ).alias("expected_rate"),
    )
    return years.filter("immigrants > 0").withColumn("gap", F.round(F.col("immigrant_rate") - F.col("expected_rate"), 6))


def metro_housing_profile(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Mortgage approvals of each metro beside its population, ownership and welfare receipt.

    Population counts all residents of ``year``; the two survey rates come from
    that year's housing sample.  Metros known to one table only are kept.
    """
    metro = F.col("msamd").alias("metro")
    loans = cohort_rows(spark, data_dir, ("msamd", "ap")).filter("msamd != 0").groupBy(metro).agg(
        F.count(F.lit(1)).alias("applications"), mean("ap").alias("approval_rate")
    )
    columns = ("MET2013", "PERWT", "HHWT", "YEAR", "AGE", "PERNUM", "HHINCOME", "INCWELFR", "POVERTY", "OWNERSHP")
    residents = one_per_person(
        persons(spark, data_dir).filter((F.col("YEAR") == year) & (F.col("MET2013") != 0)).select(KEY, *columns), data_dir
    )
    sampled = F.when(housing_filter(year), F.col("HHWT"))
    survey = residents.groupBy(F.col("MET2013").alias("metro")).agg(
        F.sum("PERWT").alias("pop"),
        weighted_share(owner_flag(), F.when(F.col("OWNERSHP") != 0, sampled)).alias("ownership_rate"),
        weighted_share(welfare_flag(), sampled).alias("welfare_rate"),
    )
    return loans.join(survey, "metro", "full").select(
        "metro", F.coalesce("applications", F.lit(0)).cast("long").alias("applications"), "approval_rate",
        F.coalesce("pop", F.lit(0)).cast("decimal(20,2)").alias("pop"), "ownership_rate", "welfare_rate",
    )


def extreme_ownership_states(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """The states with the highest and the lowest ownership rate, by poverty band.

    Position 1 is the most extreme state of its side.  With few states one can
    stand on both sides.  Windows here run over a few rows for each state.
    """
    rows = housing_rows(spark, data_dir, ["STATEFIP", "HHWT", "POVERTY", "OWNERSHP"])
    bands = rows.groupBy("STATEFIP", poverty_band().alias("beans")).agg(
        F.sum(F.when(owner_flag(), F.col("HHWT")).otherwise(0)).alias("owning"), F.sum("HHWT").alias("weight")
    )
    state = Window.partitionBy("GEOID")
    rated = (
        state_areas(spark, data_dir).select("GEOID", "NAME").join(bands, F.col("GEOID") == F.col("STATEFIP"))
        .withColumn("state_rate", ratio(F.sum("owning").over(state), F.sum("weight").over(state)))
        .filter("state_rate is not null")
    )
    sides = F.array(
        *[
            F.struct(F.lit(side).alias("side"), F.dense_rank().over(Window.orderBy(rate, "GEOID")).alias("position"))
            for side, rate in (("highest", F.desc("state_rate")), ("lowest", F.asc("state_rate")))
        ]
    )
    placed = rated.withColumn("sides", sides).select("*", F.inline("sides"))
    return placed.filter((F.col("position") <= count) & F.col("beans").isNotNull()).select(
        "side", "position", "GEOID", "NAME", "state_rate", "beans", ratio(F.col("owning"), F.col("weight")).alias("ownershare")
    )


def approval_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of approval by race at equal income and loan size.

    A logistic regression of approval on the logarithms of income and amount and
    on race, compared with ``BASE_RACE``.  Races with only one outcome have no
    finite odds and are left out with their loans.  Where the loans determine no
    odds (the base race is missing, or a term never varies), they are null.

    Amounts and incomes are whole thousands, so loans are first counted by their
    values, and each pass of the fit reads those counts.
    """
    ensure_checkpoint_dir(spark)
    keys = ["applicant_race_1", "applicant_income_000s", "loan_amount_000s"]
    loans = cohort_rows(spark, data_dir, (*keys, "ap")).filter(
        "applicant_race_1 is not null and applicant_income_000s > 0 and loan_amount_000s > 0"
    )
    counts = loans.groupBy(*keys, "ap").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    by_race = counts.groupBy("applicant_race_1").agg(F.sum("n").alias("n"), F.min("ap").alias("low"), F.max("ap").alias("high"))
    sizes = {r["applicant_race_1"]: r["n"] for r in by_race.filter("low < high").orderBy("applicant_race_1").collect()}
    others = [race for race in sizes if race != BASE_RACE]
    terms = ["log_income", "log_amount", *[f"race_{race}" for race in others]]
    n = [sum(sizes.values())] * 2 + [sizes[race] for race in others]

    odds = [None] * (len(terms) + 1)
    errors = list(odds)
    if BASE_RACE in sizes:
        rows = counts.filter(F.col("applicant_race_1").isin(*sizes)).select(
            F.col("ap").cast("double").alias("ap"), F.col("n").cast("double").alias("n"),
            F.log("applicant_income_000s").alias("log_income"), F.log("loan_amount_000s").alias("log_amount"),
            *[(F.col("applicant_race_1") == race).cast("double").alias(f"race_{race}") for race in others],
        )
        regression = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="ap", weightCol="n", featuresCol="terms", maxIter=100, tol=1e-10
        )
        try:
            fit = regression.fit(VectorAssembler(inputCols=terms, outputCol="terms").transform(rows))
            errors = list(fit.summary.coefficientStandardErrors)
            odds = [*fit.coefficients.toArray().tolist(), fit.intercept]
        except UnsupportedOperationException:  # Spark gives no errors when the terms depend on each other
            pass
    found = spark.createDataFrame(
        list(zip([*terms, "intercept"], [*n, sum(sizes.values())], odds, errors)), "term string, n bigint, b double, std_error double"
    )
    return found.select("term", "n", F.exp("b").alias("odds_ratio"), "std_error")


# Reference SQL (DuckDB) for the results above.

IMMIGRANT_OWNERSHIP_GAP_SQL = """
WITH people AS (
  SELECT DISTINCT ON (person_id) YEAR, AGE // 10 AS decade, CAST(PERWT AS DOUBLE) AS w, OWNERSHPD = 12 AS owns,
         BPLD BETWEEN 1 AND 9999 AS us,
         BPLD = 26092 OR BPLD BETWEEN 30000 AND 30091 OR BPLD BETWEEN 20000 AND 26044 AS im
  FROM person_records WHERE OWNERSHPD <> 0 AND STATEFIP NOT IN (97, 99)),
us_ages AS (SELECT YEAR, decade, sum(w) FILTER (owns) AS o, sum(w) AS w FROM people WHERE us GROUP BY ALL),
us_rates AS (SELECT YEAR, decade, coalesce(o, 0) / nullif(w, 0) AS rate FROM us_ages),
us_years AS (SELECT YEAR, coalesce(sum(o), 0) / nullif(sum(w), 0) AS us_born_rate FROM us_ages GROUP BY 1),
im_years AS (
  SELECT p.YEAR, count(*) AS immigrants, coalesce(sum(w) FILTER (owns), 0) / nullif(sum(w), 0) AS immigrant_rate,
         CASE WHEN count(*) = count(r.rate) THEN sum(w * r.rate) / nullif(sum(w), 0) END AS expected_rate
  FROM people p LEFT JOIN us_rates r ON r.YEAR = p.YEAR AND r.decade = p.decade WHERE im GROUP BY 1)
SELECT i.YEAR, immigrants, immigrant_rate, us_born_rate, expected_rate,
       round(immigrant_rate - expected_rate, 6) AS gap
FROM im_years i LEFT JOIN us_years u ON u.YEAR = i.YEAR
"""

EXTREME_OWNERSHIP_STATES_SQL = """
WITH sample AS (
  SELECT DISTINCT ON (person_id) STATEFIP, CAST(HHWT AS DOUBLE) AS w, CAST(OWNERSHP = 1 AS INTEGER) AS owns,
         CASE WHEN POVERTY <= 100 THEN 'At or Below the Poverty Line'
              WHEN POVERTY <= 500 THEN 'Making Up to 4x Above the Poverty Line'
              WHEN POVERTY = 501 THEN 'Making More Than 5x the Poverty Line' END AS beans
  FROM person_records
  WHERE YEAR = 2011 AND AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
    AND INCWELFR <> 99999 AND MET2013 <> 0 AND POVERTY <> 0),
areas AS (
  SELECT DISTINCT TRY_CAST(GEOID AS INTEGER) AS GEOID, NAME FROM area_estimates
  WHERE geography = 'state' AND year = 2011 AND NAME NOT IN ('Hawaii', 'Puerto Rico', 'Guam', 'Alaska')),
rates AS (
  SELECT GEOID, NAME, sum(w * owns) / nullif(sum(w), 0) AS state_rate
  FROM areas JOIN sample ON STATEFIP = GEOID GROUP BY ALL HAVING sum(w) <> 0),
sides AS (
  SELECT 'highest' AS side, row_number() OVER (ORDER BY round(state_rate, 12) DESC, GEOID) AS position, * FROM rates
  UNION ALL
  SELECT 'lowest', row_number() OVER (ORDER BY round(state_rate, 12), GEOID), * FROM rates)
SELECT side, CAST(position AS INTEGER) AS position, GEOID, NAME, state_rate, beans,
       sum(w * owns) / nullif(sum(w), 0) AS ownershare
FROM sides JOIN sample ON STATEFIP = GEOID WHERE position <= 5 AND beans IS NOT NULL GROUP BY ALL
"""

METRO_HOUSING_PROFILE_SQL = """
WITH typed AS (
  SELECT DISTINCT ON (loan_id) TRY_CAST(trim(msamd) AS INTEGER) AS metro, TRY_CAST(trim(action_taken) AS INTEGER) AS action
  FROM loan_applications
  WHERE TRY_CAST(trim(loan_purpose) AS INTEGER) = 1 AND TRY_CAST(trim(property_type) AS INTEGER) = 1
    AND TRY_CAST(trim(action_taken) AS INTEGER) IN (1, 3) AND TRY_CAST(trim(loan_amount_000s) AS INTEGER) < 1000),
loans AS (
  SELECT metro, count(*) AS applications, avg(CAST(action = 1 AS INTEGER)) AS approval_rate
  FROM typed WHERE metro <> 0 GROUP BY 1),
people AS (
  SELECT DISTINCT ON (person_id) *, AGE BETWEEN 16 AND 67 AND PERNUM BETWEEN 1 AND 4 AND HHINCOME <> 9999999
         AND INCWELFR <> 99999 AND POVERTY <> 0 AS sampled
  FROM person_records WHERE YEAR = 2014 AND MET2013 <> 0),
survey AS (
  SELECT MET2013 AS metro, sum(PERWT) AS pop,
         CAST(sum(CASE WHEN OWNERSHP = 1 THEN HHWT ELSE 0 END) FILTER (sampled AND OWNERSHP <> 0) AS DOUBLE)
           / nullif(sum(HHWT) FILTER (sampled AND OWNERSHP <> 0), 0) AS ownership_rate,
         CAST(sum(CASE WHEN INCWELFR > 0 THEN HHWT ELSE 0 END) FILTER (sampled) AS DOUBLE)
           / nullif(sum(HHWT) FILTER (sampled), 0) AS welfare_rate
  FROM people GROUP BY 1)
SELECT metro, coalesce(applications, 0) AS applications, approval_rate, coalesce(pop, 0) AS pop, ownership_rate, welfare_rate
FROM loans FULL JOIN survey USING (metro)
"""
