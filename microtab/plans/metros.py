"""Metro ages and populations, occupations by age band, and record screening.

Metro and occupation codes are skewed (a few groups hold many rows); all
group results here come from partial aggregates, so a hot group costs one
partial row per task, never a whole group in one task.  Rankings run on the
aggregated rows, except the top earners, which use the distinct-value
method of ``top_rows_with_ties`` so that no band is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.recode import bands
from microtab.operators.aggregates import approx_median, exact_median, mean, weighted_mean, weighted_median
from microtab.operators.filters import complete_cases, drop_sentinels
from microtab.operators.matching import nearest_donor
from microtab.operators.windows import number_small, rank_within, top_rows_with_ties
from microtab.plans.common import KEY, PERSON_COLUMNS, one_per_person, persons

# Five-year age bands of the worker cohort: (label, lowest age, highest age).
AGE_BANDS = (
    ("31-35", 31, 35),
    ("36-40", 36, 40),
    ("41-45", 41, 45),
    ("46-50", 46, 50),
    ("51-55", 51, 55),
)

# Not-applicable codes screened out by default: column -> codes.
DEFAULT_SENTINELS = {
    "HHINCOME": (9999999,),
    "INCWELFR": (99999,),
    "INCTOT": (9999999,),
    "POVERTY": (0,),
    "OWNERSHP": (0,),
    "MET2013": (0,),
    "STATEFIP": (97, 99),
}

# Code of a personal income that does not apply.
NO_INCOME = 9999999

WORKER_COLUMNS = ("person_id", "YEAR", "STATEFIP", "MET2013", "AGE", "OCC", "INCTOT", "PERWT", "age_range")


def metro_rows(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Residents of identified metros, one row per person."""
    rows = persons(spark, data_dir).filter(F.col("MET2013") != 0)
    return one_per_person(rows.select(*dict.fromkeys([KEY, "MET2013", *columns])), data_dir)


def metro_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain (unweighted) mean age per metro."""
    rows = metro_rows(spark, data_dir, ["AGE"])
    return rows.groupBy("MET2013").agg(F.count(F.lit(1)).alias("persons"), mean("AGE").alias("mean_age"))


def metro_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted population per metro: the exact sum of person weights."""
    rows = metro_rows(spark, data_dir, ["PERWT"])
    return rows.groupBy("MET2013").agg(F.sum("PERWT").alias("pop"))


def metro_population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents and weighted population per identified metro and survey
    year, so that years are not mixed as in ``metro_population``."""
    rows = metro_rows(spark, data_dir, ["YEAR", "PERWT"])
    return rows.groupBy("MET2013", "YEAR").agg(F.count(F.lit(1)).alias("persons"), F.sum("PERWT").alias("pop"))


def metro_mean_age_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weighted mean age and population per metro."""
    rows = metro_rows(spark, data_dir, ["AGE", "PERWT"])
    return rows.groupBy("MET2013").agg(F.sum("PERWT").alias("pop"), weighted_mean("AGE", "PERWT").alias("mean_age"))


def youngest_large_metros(spark: SparkSession, data_dir: str, threshold: int = 1_000_000, k: int = 10) -> DataFrame:
    """The ``k`` metros with the lowest mean age among those whose weighted
    population exceeds ``threshold``."""
    rows = metro_rows(spark, data_dir, ["AGE", "PERWT"])
    stats = rows.groupBy("MET2013").agg(F.sum("PERWT").alias("pop"), mean("AGE").alias("mean_age"))
    large = stats.filter(F.col("pop") > threshold)
    ranked = number_small(large, [F.col("mean_age").asc_nulls_last(), F.col("MET2013").asc()])
    return ranked.filter(F.col("position") <= k).select("position", "MET2013", "pop", "mean_age")


def population_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted metro-resident population at each year of age."""
    rows = metro_rows(spark, data_dir, ["AGE", "PERWT"])
    return rows.groupBy("AGE").agg(F.sum("PERWT").alias("pop"))


def delivered_workers(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Rows of the worker cohort as delivered, copies included, with further columns if asked for."""
    rows = persons(spark, data_dir).filter(
        (F.col("MET2013") != 0) & F.col("AGE").between(31, 55) & (F.col("OCC") != 0)
    )
    return rows.select(*WORKER_COLUMNS[:-1], *more).withColumn("age_range", bands(F.col("AGE"), AGE_BANDS, default="False"))


def worker_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro residents aged 31 to 55 with an occupation, with five-year age bands."""
    return one_per_person(delivered_workers(spark, data_dir), data_dir)


def worker_incomes_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomes of the worker cohort, missing ones taken from the most similar worker.

    A donor is of the same survey year, age band and occupation, or of any
    occupation where that one has no known income, and has the closest household
    income.  ``donor_id`` tells whose income it is; known incomes have none.
    """
    missing = F.col("INCTOT").isNull() | (F.col("INCTOT") == NO_INCOME)
    rows = one_per_person(delivered_workers(spark, data_dir, "HHINCOME"), data_dir).select(KEY, "YEAR", "age_range", "OCC", "INCTOT", "HHINCOME")
    known = rows.filter(~missing)
    alike = ["YEAR", "age_range", "OCC"]
    donor = F.struct(F.col(KEY).alias("id"), F.col("INCTOT").alias("income"))
    filled = nearest_donor(rows.filter(missing), known, alike, "HHINCOME", donor, "same_work")
    filled = nearest_donor(filled, known, alike[:2], "HHINCOME", donor, "any_work")
    given = F.coalesce("same_work", "any_work")
    columns = [KEY, *alike]
    return known.select(*columns, "INCTOT", F.lit(None).cast("bigint").alias("donor_id")).unionByName(
        filled.select(*columns, given["income"].alias("INCTOT"), given["id"].alias("donor_id"))
    )


def top_occupations_by_age_band(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most populous occupations per age band (weighted), with ties."""
    pops = worker_cohort(spark, data_dir).groupBy("age_range", "OCC").agg(F.sum("PERWT").alias("pop"))
    return rank_within(pops, ["age_range"], "pop", n).select("age_range", "OCC", "pop", "rank")


def top_earners_by_age_band(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-income people per age band, with everyone tied at the cut."""
    workers = delivered_workers(spark, data_dir).select("age_range", KEY, "OCC", "INCTOT", "PERWT")
    top = top_rows_with_ties(workers, ["age_range"], "INCTOT", n, groups_bound=len(AGE_BANDS) + 1, copies=True)
    return top.select("age_range", "person_id", "OCC", "INCTOT", "PERWT", "rank")


def _with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return worker_cohort(spark, data_dir).filter(F.col("INCTOT").isNotNull())


def top_occupations_weighted_income(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` occupations per band by person-weighted mean income, with ties."""
    inc = _with_income(spark, data_dir).groupBy("age_range", "OCC").agg(
        weighted_mean("INCTOT", "PERWT").alias("income")
    )
    return rank_within(inc, ["age_range"], "income", n).select("age_range", "OCC", "income", "rank")


def top_occupations_mean_income(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` occupations per band by plain mean income, with ties."""
    inc = _with_income(spark, data_dir).groupBy("age_range", "OCC").agg(mean("INCTOT").alias("income"))
    return rank_within(inc, ["age_range"], "income", n).select("age_range", "OCC", "income", "rank")


def top_occupations_median_income(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` occupations per band by exact median income, with ties."""
    med = exact_median(_with_income(spark, data_dir), ["age_range", "OCC"], "INCTOT", "income")
    return rank_within(med, ["age_range"], "income", n).select("age_range", "OCC", "income", "rank")


def occupation_weighted_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-weighted (lower) median income of every occupation per band."""
    med = weighted_median(_with_income(spark, data_dir), ["age_range", "OCC"], "INCTOT", "PERWT",
                          out="median_income", weight_out="weight")
    return med.select("age_range", "OCC", F.col("median_income").cast("int").alias("median_income"), "weight")


def occupation_median_income_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median income of every occupation per band from a sketch."""
    return _with_income(spark, data_dir).groupBy("age_range", "OCC").agg(
        F.count(F.lit(1)).alias("n"), approx_median("INCTOT", accuracy).cast("int").alias("approx_median")
    )


COMPLETE_CASE_COLUMNS = ("person_id", "STATEFIP", "COUNTYFIP", "MET2013", "OCC", "INCTOT")


def complete_respondents(
    spark: SparkSession,
    data_dir: str,
    subset: Sequence[str] | None = None,
    columns: Sequence[str] = COMPLETE_CASE_COLUMNS,
) -> DataFrame:
    """Respondents without a missing value in ``subset`` (all columns by
    default), one per person, projected to ``columns``."""
    rows = complete_cases(persons(spark, data_dir), list(subset) if subset else list(PERSON_COLUMNS))
    return one_per_person(rows.select(*columns), data_dir)


SENTINEL_COLUMNS = ("person_id", "STATEFIP", "MET2013", "HHINCOME", "INCWELFR", "INCTOT", "POVERTY", "OWNERSHP")


def screened_respondents(
    spark: SparkSession,
    data_dir: str,
    sentinels: Mapping[str, Sequence] = DEFAULT_SENTINELS,
    columns: Sequence[str] = SENTINEL_COLUMNS,
) -> DataFrame:
    """Respondents with no not-applicable code in any listed column."""
    rows = drop_sentinels(persons(spark, data_dir), sentinels)
    return one_per_person(rows.select(*columns), data_dir)


# Reference SQL (DuckDB) for the results above.

_METRO_SQL = "SELECT DISTINCT * FROM person_records WHERE MET2013 <> 0"

METRO_MEAN_AGE_SQL = f"""
SELECT MET2013, COUNT(*) AS persons, CAST(SUM(AGE) AS DOUBLE) / COUNT(AGE) AS mean_age
FROM ({_METRO_SQL}) GROUP BY MET2013
"""

METRO_POPULATION_SQL = f"""
SELECT MET2013, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop FROM ({_METRO_SQL}) GROUP BY MET2013
"""

METRO_POPULATION_BY_YEAR_SQL = f"""
SELECT MET2013, YEAR, COUNT(*) AS persons, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop
FROM ({_METRO_SQL}) GROUP BY MET2013, YEAR
"""

METRO_MEAN_AGE_WEIGHTED_SQL = f"""
SELECT MET2013, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop,
       CAST(SUM(AGE * PERWT) AS DOUBLE) / NULLIF(CAST(SUM(PERWT) AS DOUBLE), 0) AS mean_age
FROM ({_METRO_SQL}) GROUP BY MET2013
"""

YOUNGEST_LARGE_METROS_SQL = f"""
WITH s AS (SELECT MET2013, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop,
                  CAST(SUM(AGE) AS DOUBLE) / COUNT(AGE) AS mean_age
           FROM ({_METRO_SQL}) GROUP BY MET2013),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY mean_age NULLS LAST, MET2013) AS INTEGER) AS position, MET2013, pop,
             mean_age FROM s WHERE pop > 1000000)
SELECT * FROM r WHERE position <= 10
"""

POPULATION_BY_AGE_SQL = f"""
SELECT AGE, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop FROM ({_METRO_SQL}) GROUP BY AGE
"""

WORKER_COHORT_SQL = """
SELECT person_id, YEAR, STATEFIP, MET2013, AGE, OCC, INCTOT, PERWT,
       CASE WHEN AGE BETWEEN 31 AND 35 THEN '31-35' WHEN AGE BETWEEN 36 AND 40 THEN '36-40'
            WHEN AGE BETWEEN 41 AND 45 THEN '41-45' WHEN AGE BETWEEN 46 AND 50 THEN '46-50'
            WHEN AGE BETWEEN 51 AND 55 THEN '51-55' ELSE 'False' END AS age_range
FROM (SELECT DISTINCT * FROM person_records WHERE MET2013 <> 0 AND AGE BETWEEN 31 AND 55 AND OCC <> 0)
"""

WORKER_INCOMES_FILLED_SQL = f"""
WITH w AS (SELECT c.*, p.HHINCOME, coalesce(c.INCTOT = 9999999, true) AS missing
           FROM ({WORKER_COHORT_SQL}) c JOIN (SELECT DISTINCT person_id, HHINCOME FROM person_records) p USING (person_id)),
pairs AS (SELECT m.person_id, d.person_id AS donor_id, d.INCTOT,
                 row_number() OVER (PARTITION BY m.person_id
                   ORDER BY m.OCC <> d.OCC, abs(m.HHINCOME - d.HHINCOME), d.person_id) AS place
          FROM w m JOIN w d ON m.YEAR = d.YEAR AND m.age_range = d.age_range WHERE m.missing AND NOT d.missing)
SELECT w.person_id, w.YEAR, w.age_range, w.OCC, CASE WHEN missing THEN p.INCTOT ELSE w.INCTOT END AS INCTOT, p.donor_id
FROM w LEFT JOIN pairs p ON p.person_id = w.person_id AND place = 1
"""

TOP_OCCUPATIONS_BY_AGE_BAND_SQL = f"""
WITH p AS (SELECT age_range, OCC, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS pop FROM ({WORKER_COHORT_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY age_range ORDER BY pop DESC) AS INTEGER) AS rank
      FROM p WHERE pop IS NOT NULL)
SELECT age_range, OCC, pop, rank FROM r WHERE rank <= 3
"""

TOP_EARNERS_BY_AGE_BAND_SQL = f"""
WITH r AS (SELECT *, CAST(RANK() OVER (PARTITION BY age_range ORDER BY INCTOT DESC) AS INTEGER) AS rank
           FROM ({WORKER_COHORT_SQL}) WHERE INCTOT IS NOT NULL)
SELECT age_range, person_id, OCC, INCTOT, PERWT, rank FROM r WHERE rank <= 3
"""

_RANK_INCOME = """
SELECT age_range, OCC, income, rank FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY age_range ORDER BY income DESC) AS INTEGER) AS rank
  FROM ({inner}) WHERE income IS NOT NULL) WHERE rank <= 3
"""

TOP_OCCUPATIONS_WEIGHTED_INCOME_SQL = _RANK_INCOME.format(
    inner=f"""SELECT age_range, OCC,
        CAST(SUM(INCTOT * PERWT) AS DOUBLE) / NULLIF(CAST(SUM(PERWT) AS DOUBLE), 0) AS income
      FROM ({WORKER_COHORT_SQL}) WHERE INCTOT IS NOT NULL GROUP BY 1, 2"""
)

TOP_OCCUPATIONS_MEAN_INCOME_SQL = _RANK_INCOME.format(
    inner=f"""SELECT age_range, OCC, CAST(SUM(INCTOT) AS DOUBLE) / COUNT(INCTOT) AS income
      FROM ({WORKER_COHORT_SQL}) WHERE INCTOT IS NOT NULL GROUP BY 1, 2"""
)

TOP_OCCUPATIONS_MEDIAN_INCOME_SQL = _RANK_INCOME.format(
    inner=f"""SELECT age_range, OCC, CAST(MEDIAN(INCTOT) AS DOUBLE) AS income
      FROM ({WORKER_COHORT_SQL}) WHERE INCTOT IS NOT NULL GROUP BY 1, 2"""
)

OCCUPATION_WEIGHTED_MEDIAN_INCOME_SQL = f"""
WITH w AS (SELECT age_range, OCC, INCTOT, SUM(PERWT) AS w
           FROM ({WORKER_COHORT_SQL}) WHERE INCTOT IS NOT NULL AND PERWT > 0 GROUP BY 1, 2, 3),
c AS (SELECT *, SUM(w) OVER (PARTITION BY age_range, OCC ORDER BY INCTOT
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(w) OVER (PARTITION BY age_range, OCC) AS total FROM w)
SELECT age_range, OCC, CAST(MIN(CASE WHEN cum * 2 >= total THEN INCTOT END) AS INTEGER) AS median_income,
       CAST(MAX(total) AS DECIMAL(20,2)) AS weight
FROM c GROUP BY 1, 2
"""

COMPLETE_RESPONDENTS_SQL = """
SELECT person_id, STATEFIP, COUNTYFIP, MET2013, OCC, INCTOT
FROM (SELECT DISTINCT * FROM person_records WHERE COLUMNS(*) IS NOT NULL)
"""

SCREENED_RESPONDENTS_SQL = """
SELECT DISTINCT person_id, STATEFIP, MET2013, HHINCOME, INCWELFR, INCTOT, POVERTY, OWNERSHP
FROM person_records
WHERE HHINCOME <> 9999999 AND INCWELFR <> 99999 AND INCTOT <> 9999999 AND POVERTY <> 0 AND OWNERSHP <> 0
  AND MET2013 <> 0 AND STATEFIP NOT IN (97, 99)
"""
