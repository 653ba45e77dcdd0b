"""Raw deliveries taken all the way: from survey lines to welfare rates, from an
XML codebook and its text file to labelled respondents, and from the public loan
file to typed applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.operators.aggregates import weighted_share
from microtab.operators.windows import number_small
from microtab.plans.common import KEY, housing_rows, one_per_person, persons, welfare_flag
from microtab.plans.ingest import microdata_snapshot
from microtab.session import new_run_dir
from microtab.sources.codebook import codebook_layout, collect_layout, decode, documented_codes, label_lookup, read_ddi_codebook
from microtab.sources.loans import FIELDS, read_loan_csv, rejected_counts, typed_loans_with_rejects
from microtab.sources.microdata import STATUS, as_persons, read_fixed_width_text
from microtab.sources.snapshot_store import DELIVERY, merge_segments, read_store, store_delivery
from microtab.sources.tables import CODEBOOK, LINES, PERSONS, read_table

# Seconds in a day.
DAY = 86_400

# Variables that a loaded extract gets label columns for.
LABELLED = ("STATEFIP", "REGION", "OWNERSHPD", "BPLD")

# Variables whose codes are looked up before results are published.
CHECKED_VARIABLES = ("STATEFIP", "REGION", "OWNERSHP", "OWNERSHPD", "BPLD", "MET2013")


def delivery_welfare_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Household-weighted welfare rate per state of a raw survey delivery, highest first.

    The delivery is stored as a typed snapshot, with rejected lines set aside,
    and the rates are computed from what was stored.  A missing state is a row
    of its own; people without a household weight are left out.
    """
    return snapshot_welfare_rates(spark, microdata_snapshot(spark, data_dir, out_dir))


def snapshot_welfare_rates(spark: SparkSession, snapshot: DataFrame) -> DataFrame:
    """The rates of ``delivery_welfare_rates`` for a delivery that is stored already."""
    people = as_persons(snapshot)
    rows = housing_rows(spark, {PERSONS: people}, ["STATEFIP", "HHWT", "INCWELFR"], extra=F.col("HHWT").isNotNull())
    rates = rows.groupBy("STATEFIP").agg(
        F.count(F.lit(1)).alias("persons"), weighted_share(welfare_flag(), "HHWT").alias("rate")
    )
    ranked = number_small(rates, [F.col("rate").desc_nulls_last(), F.col("STATEFIP").asc_nulls_last()])
    return ranked.select("position", "STATEFIP", "persons", "rate")


def snapshot_weekly_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survey lines stored week by week in one snapshot, and what each survey year of it holds.

    A delivery is what arrived from a Monday to the next one in UTC; the oldest
    is stored first, and a line sent again stays with the first.  ``deliveries``
    counts the weeks that brought records of a year, ``files`` its data files
    after the last merge.  With the ``out_dir`` of a stopped run, the run is
    completed.
    """
    base = out_dir or new_run_dir(spark, "deliveries")
    layout = collect_layout(codebook_layout(read_table(spark, data_dir, CODEBOOK)))
    lines = read_table(spark, data_dir, LINES)
    # The first Monday of Unix time is its fifth day.
    week = F.floor((F.unix_seconds("received_at") - 4 * DAY) / (7 * DAY))
    for r in lines.select(week.alias("week")).distinct().orderBy("week").collect():
        start = (r["week"] * 7 + 4) * DAY
        arrived = (F.col("received_at") >= F.timestamp_seconds(F.lit(start))) & (
            F.col("received_at") < F.timestamp_seconds(F.lit(start + 7 * DAY)))
        store_delivery(spark, base, lines.filter(arrived), layout, r["week"])
    merge_segments(spark, base, layout)
    stored = read_store(spark, base, layout).filter(F.col(STATUS) == "accepted")
    return stored.withColumn("file", F.col("_metadata.file_path")).groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("PERWT").alias("population"),
        F.count_distinct(DELIVERY).alias("deliveries"), F.count_distinct("file").alias("files"),
    )


def load_survey_extract(spark: SparkSession, codebook_path: str, text_path: str, out_dir: str | None = None) -> DataFrame:
    """Typed respondents with value labels from a DDI XML codebook and its fixed-width text.

    The text is read once and stored in a new folder: ``status=accepted`` holds
    the typed records, ``status=rejected`` those that cannot be parsed, with the
    reason.  Equal records stay separate rows, as the text carries no key.
    """
    codebook = read_ddi_codebook(spark, codebook_path)
    layout = collect_layout(codebook_layout(codebook))
    path = f"{out_dir or new_run_dir(spark, 'extract')}/records"
    ok = F.col("reason").isNull()
    parsed = read_fixed_width_text(spark, text_path, layout)
    parsed.withColumn(STATUS, F.when(ok, "accepted").otherwise("rejected")).write.partitionBy(STATUS).parquet(path)
    names = [f.name for f in layout]
    accepted = spark.read.parquet(path).filter(F.col(STATUS) == "accepted").select(*names)
    labelled = [v for v in LABELLED if v in names]
    return decode(accepted, label_lookup(codebook), labelled).select(*names, *[f"{v}_label" for v in labelled])


def load_loan_file(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Typed applications from a CSV file with a header, one row per record.

    The file is read once and stored as ``loans_typed`` in a new folder, beside
    ``unreadable_numbers``: how many values of each column are no valid number.
    """
    out_dir = out_dir or new_run_dir(spark, "loan-file")
    typed_loans_with_rejects(read_loan_csv(spark, path)).write.parquet(f"{out_dir}/loans_typed")
    stored = spark.read.parquet(f"{out_dir}/loans_typed")
    rejected_counts(stored).write.parquet(f"{out_dir}/unreadable_numbers")
    return stored.select(*[c for c in FIELDS if c in stored.columns])


def undocumented_codes(spark: SparkSession, data_dir: str, variables: tuple[str, ...] = CHECKED_VARIABLES) -> DataFrame:
    """Codes that occur among respondents without a label in the codebook.

    One row per variable and code, with the number of people who have it and the
    first and last survey year it occurs in.
    """
    people = one_per_person(persons(spark, data_dir).select(KEY, "YEAR", *variables), data_dir)
    codes = people.unpivot("YEAR", list(variables), "variable", "code").filter("code is not null")
    used = codes.groupBy("variable", "code").agg(
        F.count(F.lit(1)).alias("persons"), F.min("YEAR").alias("first_year"), F.max("YEAR").alias("last_year")
    )
    return used.join(documented_codes(read_table(spark, data_dir, CODEBOOK)), ["variable", "code"], "left_anti")


# Reference SQL (DuckDB) for the result above.

UNDOCUMENTED_CODES_SQL = """
WITH people AS (
  SELECT DISTINCT ON (person_id) YEAR, STATEFIP, REGION, OWNERSHP, OWNERSHPD, BPLD, MET2013 FROM person_records),
codes AS (
  UNPIVOT people ON STATEFIP, REGION, OWNERSHP, OWNERSHPD, BPLD, MET2013 INTO NAME variable VALUE code),
labels AS (
  SELECT name AS variable, TRY_CAST(trim(c.code) AS INTEGER) AS code
  FROM (SELECT name, unnest(categories) AS c FROM codebook) WHERE trim(c.label) <> '')
SELECT variable, CAST(code AS INTEGER) AS code, count(*) AS persons, min(YEAR) AS first_year, max(YEAR) AS last_year
FROM codes WHERE NOT EXISTS (
  SELECT 1 FROM labels WHERE labels.variable = codes.variable AND labels.code = codes.code)
GROUP BY variable, code
"""
