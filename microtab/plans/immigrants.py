"""Home ownership of Latin American-born respondents by birthplace, state,
region and year.

Codes are decoded with the codebook's value labels.  Counts are taken by
code first (cheap integer keys, partial aggregation), then the aggregated
rows are decoded and summed again by label, since two codes may share one
label text.  Only then are thresholds applied, so results are the same as
grouping every person row by its labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.operators.aggregates import share_if, weighted_share
from microtab.operators.filters import all_of, in_codes
from microtab.operators.joins import with_group_statistics
from microtab.operators.windows import stack_totals
from microtab.plans.common import KEY, one_per_person, persons
from microtab.sources.codebook import decode, label_lookup
from microtab.sources.tables import CODEBOOK, read_table

# Birthplace codes of the cohort: one single code and two inclusive ranges.
BIRTHPLACE_CODES = (26092,)
BIRTHPLACE_RANGES = ((30000, 30091), (20000, 26044))

# The detailed tenure code and label of owning free and clear.
OUTRIGHT_CODE = 12
OUTRIGHT_LABEL = "Owned free and clear"

# Label columns of the cohort and the variable each decodes.
COHORT_LABELS = {
    "STATEFIP": "state_label",
    "BPLD": "birthplace_label",
    "OWNERSHPD": "ownership_label",
    "REGION": "region_label",
}

COHORT_COLUMNS = ("person_id", "YEAR", "REGION", "STATEFIP", "CITY", "OWNERSHPD", "BPLD", "PERWT")

DECODED_VARIABLES = ("STATEFIP", "REGION", "OWNERSHPD", "BPLD", "MET2013")

# Bound on (region, year) rate rows: two-digit region codes by four-digit years.
REGION_YEAR_ROWS = 100 * 10000


def cohort_filter():
    return all_of(
        in_codes("BPLD", BIRTHPLACE_CODES, BIRTHPLACE_RANGES),
        F.col("OWNERSHPD") != 0,
        F.col("STATEFIP") != 97,
        F.col("STATEFIP") != 99,
    )


def cohort_codes(spark: SparkSession, data_dir: str, columns: Sequence[str] = COHORT_COLUMNS,
                 outright: bool = False) -> DataFrame:
    """Cohort rows with their codes only, one per person.

    ``outright`` keeps those who own free and clear.  Their codes come from the
    codebook's labels, and the others leave before copies are collapsed."""
    rows = persons(spark, data_dir).filter(cohort_filter())
    if outright:
        named = labels(spark, data_dir).filter((F.col("variable") == "OWNERSHPD") & (F.col("label") == OUTRIGHT_LABEL))
        rows = rows.join(F.broadcast(named.select(F.col("code_int").alias("OWNERSHPD"))), "OWNERSHPD", "left_semi")
    return one_per_person(rows.select(*dict.fromkeys([KEY, *columns])), data_dir)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_lookup(read_table(spark, data_dir, CODEBOOK))


def immigrant_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latin American-born respondents with a known tenure and an identified
    state, with state, birthplace, tenure and region labels."""
    rows = cohort_codes(spark, data_dir)
    out = decode(rows, labels(spark, data_dir), list(COHORT_LABELS), COHORT_LABELS)
    return out.select(*COHORT_COLUMNS, *COHORT_LABELS.values())


def decode_value_labels(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = DECODED_VARIABLES
) -> DataFrame:
    """Every respondent with a label column per chosen variable."""
    rows = one_per_person(persons(spark, data_dir).select(KEY, *variables), data_dir)
    out = decode(rows, labels(spark, data_dir), list(variables))
    return out.select(KEY, *[f"{v}_label" for v in variables])


def _counts_by_label(
    spark: SparkSession, data_dir: str, codes: Sequence[str], extra_keys: Sequence[str] = ("YEAR",), outright: bool = False
) -> DataFrame:
    """Cohort row counts by the labels of ``codes`` and by ``extra_keys``."""
    rows = cohort_codes(spark, data_dir, [*codes, *extra_keys], outright)
    by_code = rows.groupBy(*codes, *extra_keys).agg(F.count(F.lit(1)).alias("count"))
    names = {c: COHORT_LABELS[c] for c in codes}
    decoded = decode(by_code, labels(spark, data_dir), list(codes), names)
    return decoded.groupBy(*names.values(), *extra_keys).agg(F.sum("count").cast("bigint").alias("count"))


def outright_owners_by_origin_state_year(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Free-and-clear owners by birthplace, region, state and year, for groups
    larger than ``threshold``."""
    counts = _counts_by_label(spark, data_dir, ["BPLD", "OWNERSHPD", "STATEFIP", "REGION"], outright=True)
    kept = counts.filter(F.col("count") > threshold)
    return kept.select("birthplace_label", "region_label", "state_label", "ownership_label", "YEAR", "count")


def immigrants_by_birthplace_year(spark: SparkSession, data_dir: str, threshold: int = 2000) -> DataFrame:
    """Cohort counts by birthplace and year, for groups larger than ``threshold``."""
    counts = _counts_by_label(spark, data_dir, ["BPLD"])
    return counts.filter(F.col("count") > threshold).select("birthplace_label", "YEAR", "count")


def stacked_birthplace_counts(spark: SparkSession, data_dir: str, threshold: int = 2000) -> DataFrame:
    """Running lower and upper totals of birthplace counts within each year."""
    counts = immigrants_by_birthplace_year(spark, data_dir, threshold)
    stacked = stack_totals(counts, ["YEAR"], "birthplace_label", "count", descending=True)
    return stacked.select("YEAR", "birthplace_label", "count", "lower", "upper")


def stacked_outright_owner_counts(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Running lower and upper totals of free-and-clear owner counts by
    birthplace within each year: the table behind the stacked bars of owners
    by origin, where the groups above ``threshold`` of every state and region
    stack within a year by birthplace."""
    groups = outright_owners_by_origin_state_year(spark, data_dir, threshold)
    per_birthplace = groups.groupBy("YEAR", "birthplace_label").agg(F.sum("count").cast("bigint").alias("count"))
    stacked = stack_totals(per_birthplace, ["YEAR"], "birthplace_label", "count", descending=True)
    return stacked.select("YEAR", "birthplace_label", "count", "lower", "upper")


def _outright_counts(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    return _counts_by_label(spark, data_dir, ["OWNERSHPD", code], outright=True).withColumnRenamed("count", "ImmigrantCount")


def outright_owners_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-and-clear owners per region label and year."""
    return _outright_counts(spark, data_dir, "REGION").select("region_label", "YEAR", "ImmigrantCount")


def outright_owners_by_state_year(
    spark: SparkSession, data_dir: str, threshold: int = 500, years: tuple[int, int] = (2006, 2022)
) -> DataFrame:
    """Free-and-clear owners per state label and year, for groups of at least
    ``threshold`` in the shown years."""
    counts = _outright_counts(spark, data_dir, "STATEFIP")
    kept = counts.filter((F.col("ImmigrantCount") >= threshold) & F.col("YEAR").between(*years))
    return kept.select("state_label", "YEAR", "ImmigrantCount")


def outright_rate() -> Column:
    """Unweighted share owning free and clear."""
    return share_if(F.col("OWNERSHPD") == OUTRIGHT_CODE).alias("HomeownershipRate")


def outright_rate_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted share owning free and clear per region code and year."""
    rows = cohort_codes(spark, data_dir, ["REGION", "YEAR", "OWNERSHPD"])
    return rows.groupBy("REGION", "YEAR").agg(outright_rate())


def outright_rate_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rates joined to people on region alone, summed per region label.

    Every person of a region pairs with every yearly rate of that region, so
    per region ``pairs = people * years`` and ``total = people * sum(rates)``.
    Both come from per-region aggregates; the pairs themselves are never built.
    The people of a region are the sum of its yearly group sizes, so the cohort
    is aggregated once.
    """
    rows = cohort_codes(spark, data_dir, ["REGION", "YEAR", "OWNERSHPD"])
    rates = rows.groupBy("REGION", "YEAR").agg(
        F.count(F.lit(1)).alias("_n"), share_if(F.col("OWNERSHPD") == OUTRIGHT_CODE).alias("HomeownershipRate")
    )
    per_region = rates.groupBy("REGION").agg(
        F.sum("_n").alias("people"), F.count(F.lit(1)).alias("years"), F.sum("HomeownershipRate").alias("rate_sum")
    )
    decoded = decode(per_region, labels(spark, data_dir), ["REGION"], {"REGION": "region_label"})
    return decoded.groupBy("region_label").agg(
        F.sum(F.col("people") * F.col("years")).cast("bigint").alias("pairs"),
        F.sum(F.col("people").cast("double") * F.col("rate_sum")).alias("total"),
    )


def outright_rate_on_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort member with the free-and-clear rate of their region and year."""
    rows = persons(spark, data_dir).filter(cohort_filter()).select(KEY, "REGION", "YEAR", "OWNERSHPD", "STATEFIP")
    out = with_group_statistics(rows, ["REGION", "YEAR"], outright_rate(), groups_bound=REGION_YEAR_ROWS)
    names = {"REGION": "region_label", "STATEFIP": "state_label"}
    out = decode(out, labels(spark, data_dir), list(names), names)
    return out.select("person_id", "REGION", "YEAR", "region_label", "state_label", "HomeownershipRate")


def weighted_outright_rate_by_region_year(spark: SparkSession, data_dir: str, weight: str = "PERWT") -> DataFrame:
    """Weighted share owning free and clear per region and year."""
    rows = cohort_codes(spark, data_dir, ["REGION", "YEAR", "OWNERSHPD", weight])
    return rows.groupBy("REGION", "YEAR").agg(
        F.sum(weight).alias("weighted_persons"),
        weighted_share(F.col("OWNERSHPD") == OUTRIGHT_CODE, weight).alias("rate"),
    )


def weighted_outright_rate_by_state_year(spark: SparkSession, data_dir: str, weight: str = "PERWT") -> DataFrame:
    """Weighted share owning free and clear per state and year, with the state
    label: the state-level form of the regional rate."""
    rows = cohort_codes(spark, data_dir, ["STATEFIP", "YEAR", "OWNERSHPD", weight])
    rates = rows.groupBy("STATEFIP", "YEAR").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(weight).alias("weighted_persons"),
        weighted_share(F.col("OWNERSHPD") == OUTRIGHT_CODE, weight).alias("rate"),
    )
    out = decode(rates, labels(spark, data_dir), ["STATEFIP"], {"STATEFIP": "state_label"})
    return out.select("STATEFIP", "state_label", "YEAR", "persons", "weighted_persons", "rate")


# Reference SQL (DuckDB) for the results above.

LABELS_SQL = """
SELECT variable, code_int, arg_min(label, pos) AS label FROM (
  SELECT name AS variable, TRY_CAST(c.code AS INTEGER) AS code_int, trim(c.label) AS label, pos
  FROM (SELECT name, unnest(categories) AS c, unnest(generate_series(1, len(categories))) AS pos FROM codebook))
WHERE code_int IS NOT NULL GROUP BY variable, code_int
"""

_COHORT_CODES_SQL = """
SELECT DISTINCT person_id, YEAR, REGION, STATEFIP, CITY, OWNERSHPD, BPLD, PERWT FROM person_records
WHERE (BPLD = 26092 OR BPLD BETWEEN 30000 AND 30091 OR BPLD BETWEEN 20000 AND 26044)
  AND OWNERSHPD <> 0 AND STATEFIP <> 97 AND STATEFIP <> 99
"""

IMMIGRANT_COHORT_SQL = f"""
WITH l AS ({LABELS_SQL})
SELECT p.*,
  COALESCE(ls.label, CAST(p.STATEFIP AS VARCHAR)) AS state_label,
  COALESCE(lb.label, CAST(p.BPLD AS VARCHAR)) AS birthplace_label,
  COALESCE(lo.label, CAST(p.OWNERSHPD AS VARCHAR)) AS ownership_label,
  COALESCE(lr.label, CAST(p.REGION AS VARCHAR)) AS region_label
FROM ({_COHORT_CODES_SQL}) p
LEFT JOIN l ls ON ls.variable = 'STATEFIP' AND ls.code_int = p.STATEFIP
LEFT JOIN l lb ON lb.variable = 'BPLD' AND lb.code_int = p.BPLD
LEFT JOIN l lo ON lo.variable = 'OWNERSHPD' AND lo.code_int = p.OWNERSHPD
LEFT JOIN l lr ON lr.variable = 'REGION' AND lr.code_int = p.REGION
"""

DECODE_VALUE_LABELS_SQL = f"""
WITH l AS ({LABELS_SQL}),
p AS (SELECT DISTINCT person_id, STATEFIP, REGION, OWNERSHPD, BPLD, MET2013 FROM person_records)
SELECT p.person_id,
  COALESCE(a.label, CAST(p.STATEFIP AS VARCHAR)) AS STATEFIP_label,
  COALESCE(b.label, CAST(p.REGION AS VARCHAR)) AS REGION_label,
  COALESCE(c.label, CAST(p.OWNERSHPD AS VARCHAR)) AS OWNERSHPD_label,
  COALESCE(d.label, CAST(p.BPLD AS VARCHAR)) AS BPLD_label,
  COALESCE(e.label, CAST(p.MET2013 AS VARCHAR)) AS MET2013_label
FROM p
LEFT JOIN l a ON a.variable = 'STATEFIP' AND a.code_int = p.STATEFIP
LEFT JOIN l b ON b.variable = 'REGION' AND b.code_int = p.REGION
LEFT JOIN l c ON c.variable = 'OWNERSHPD' AND c.code_int = p.OWNERSHPD
LEFT JOIN l d ON d.variable = 'BPLD' AND d.code_int = p.BPLD
LEFT JOIN l e ON e.variable = 'MET2013' AND e.code_int = p.MET2013
"""

OUTRIGHT_OWNERS_BY_ORIGIN_STATE_YEAR_SQL = f"""
SELECT birthplace_label, region_label, state_label, ownership_label, YEAR, COUNT(*) AS count
FROM ({IMMIGRANT_COHORT_SQL})
GROUP BY birthplace_label, ownership_label, state_label, region_label, YEAR
HAVING ownership_label = 'Owned free and clear' AND COUNT(*) > 100
"""

IMMIGRANTS_BY_BIRTHPLACE_YEAR_SQL = f"""
SELECT birthplace_label, YEAR, COUNT(*) AS count FROM ({IMMIGRANT_COHORT_SQL})
GROUP BY birthplace_label, YEAR HAVING COUNT(*) > 2000
"""

STACKED_BIRTHPLACE_COUNTS_SQL = f"""
SELECT YEAR, birthplace_label, count,
  CAST(COALESCE(SUM(count) OVER (PARTITION BY YEAR ORDER BY birthplace_label DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lower,
  CAST(COALESCE(SUM(count) OVER (PARTITION BY YEAR ORDER BY birthplace_label DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + count AS BIGINT) AS upper
FROM ({IMMIGRANTS_BY_BIRTHPLACE_YEAR_SQL})
"""

STACKED_OUTRIGHT_OWNER_COUNTS_SQL = f"""
WITH b AS (SELECT YEAR, birthplace_label, CAST(SUM(count) AS BIGINT) AS count
           FROM ({OUTRIGHT_OWNERS_BY_ORIGIN_STATE_YEAR_SQL}) GROUP BY 1, 2)
SELECT YEAR, birthplace_label, count,
  CAST(COALESCE(SUM(count) OVER (PARTITION BY YEAR ORDER BY birthplace_label DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS lower,
  CAST(COALESCE(SUM(count) OVER (PARTITION BY YEAR ORDER BY birthplace_label DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + count AS BIGINT) AS upper
FROM b
"""

OUTRIGHT_OWNERS_BY_REGION_YEAR_SQL = f"""
SELECT region_label, YEAR, COUNT(*) AS ImmigrantCount FROM ({IMMIGRANT_COHORT_SQL})
WHERE ownership_label = 'Owned free and clear' GROUP BY region_label, YEAR
"""

OUTRIGHT_OWNERS_BY_STATE_YEAR_SQL = f"""
SELECT state_label, YEAR, COUNT(*) AS ImmigrantCount FROM ({IMMIGRANT_COHORT_SQL})
WHERE ownership_label = 'Owned free and clear' GROUP BY state_label, YEAR
HAVING COUNT(*) >= 500 AND YEAR BETWEEN 2006 AND 2022
"""

OUTRIGHT_RATE_BY_REGION_YEAR_SQL = f"""
SELECT REGION, YEAR, CAST(COUNT(*) FILTER (WHERE OWNERSHPD = 12) AS DOUBLE) / COUNT(*) AS HomeownershipRate
FROM ({_COHORT_CODES_SQL}) GROUP BY REGION, YEAR
"""

OUTRIGHT_RATE_REGION_TOTALS_SQL = f"""
WITH r AS ({OUTRIGHT_RATE_BY_REGION_YEAR_SQL}),
p AS (SELECT person_id, REGION, region_label FROM ({IMMIGRANT_COHORT_SQL}))
SELECT p.region_label, COUNT(*) AS pairs, SUM(r.HomeownershipRate) AS total
FROM p JOIN r ON p.REGION = r.REGION GROUP BY p.region_label
"""

OUTRIGHT_RATE_ON_PEOPLE_SQL = f"""
WITH r AS ({OUTRIGHT_RATE_BY_REGION_YEAR_SQL})
SELECT p.person_id, p.REGION, p.YEAR, p.region_label, p.state_label, r.HomeownershipRate
FROM ({IMMIGRANT_COHORT_SQL}) p LEFT JOIN r ON p.REGION IS NOT DISTINCT FROM r.REGION AND p.YEAR = r.YEAR
"""

WEIGHTED_OUTRIGHT_RATE_BY_REGION_YEAR_SQL = f"""
SELECT REGION, YEAR, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS weighted_persons,
  CAST(SUM(CASE WHEN OWNERSHPD = 12 THEN PERWT ELSE 0 END) AS DOUBLE) / NULLIF(CAST(SUM(PERWT) AS DOUBLE), 0) AS rate
FROM ({_COHORT_CODES_SQL}) GROUP BY REGION, YEAR
"""

WEIGHTED_OUTRIGHT_RATE_BY_STATE_YEAR_SQL = f"""
WITH l AS ({LABELS_SQL}),
r AS (SELECT STATEFIP, YEAR, COUNT(*) AS persons, CAST(SUM(PERWT) AS DECIMAL(20,2)) AS weighted_persons,
        CAST(SUM(CASE WHEN OWNERSHPD = 12 THEN PERWT ELSE 0 END) AS DOUBLE)
          / NULLIF(CAST(SUM(PERWT) AS DOUBLE), 0) AS rate
      FROM ({_COHORT_CODES_SQL}) GROUP BY STATEFIP, YEAR)
SELECT r.STATEFIP, COALESCE(l.label, CAST(r.STATEFIP AS VARCHAR)) AS state_label, r.YEAR, r.persons,
       r.weighted_persons, r.rate
FROM r LEFT JOIN l ON l.variable = 'STATEFIP' AND l.code_int = r.STATEFIP
"""
