"""One entry point that builds every result and writes each as its own table.

The results are independent Spark jobs, so they are submitted from a few
driver threads at once: small aggregates then share the cluster with the
large scans instead of waiting behind them.  Only the list of written tables
(one row per result) passes through the driver.

A run can be resumed: given the folder of an earlier run, results whose
output is complete (Spark's ``_SUCCESS`` marker) are kept, and only the rest
are built.  A half-written output is never reused or removed; its result is
written again into the next free sibling folder ``<name>.retry-<n>``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.plans import comparisons, counties, deliveries, equity, geography, households, housing, immigrants, ingest, lending, metros
from microtab.operators.filters import one_per_key_in_place
from microtab.plans.common import HOUSEHOLDS, KEY, SingleTables
from microtab.session import new_run_dir
from microtab.sources.codebook import collect_layout
from microtab.sources.microdata import read_snapshot
from microtab.sources.tables import BOUNDS, CATALOG, CODEBOOK, ESTIMATES, LINES, LOANS, PERSONS, read_table

# Every batch result of the library, by table name.
RESULTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "housing_cohort": housing.housing_cohort,
    "welfare_rate_by_metro": housing.welfare_rate_by_metro,
    "welfare_rate_by_state": housing.welfare_rate_by_state,
    "welfare_rate_on_persons": housing.welfare_rate_on_persons,
    "welfare_rate_state_areas": housing.welfare_rate_state_areas,
    "ownership_by_state_poverty_status": housing.ownership_by_state_poverty_status,
    "ownership_by_state_poverty_band": housing.ownership_by_state_poverty_band,
    "poverty_band_shares": housing.poverty_band_shares,
    "ownership_six_states": housing.ownership_six_states,
    "welfare_rate_by_state_year": housing.welfare_rate_by_state_year,
    "ownership_rate_by_state_year": housing.ownership_rate_by_state_year,
    "county_welfare_rates": counties.county_welfare_rates,
    "housing_income_bins": housing.housing_income_bins,
    "state_population_density": housing.state_population_density,
    "person_county_key": counties.person_county_key,
    "county_owner_density": counties.county_owner_density,
    "county_owner_density_all": counties.county_owner_density_all,
    "county_low_band_shares": counties.county_low_band_shares,
    "county_band_owner_shares": counties.county_band_owner_shares,
    "immigrant_cohort": immigrants.immigrant_cohort,
    "decode_value_labels": immigrants.decode_value_labels,
    "outright_owners_by_origin_state_year": immigrants.outright_owners_by_origin_state_year,
    "immigrants_by_birthplace_year": immigrants.immigrants_by_birthplace_year,
    "stacked_birthplace_counts": immigrants.stacked_birthplace_counts,
    "stacked_outright_owner_counts": immigrants.stacked_outright_owner_counts,
    "weighted_poverty_band_shares": housing.weighted_poverty_band_shares,
    "outright_owners_by_region_year": immigrants.outright_owners_by_region_year,
    "outright_owners_by_state_year": immigrants.outright_owners_by_state_year,
    "outright_rate_by_region_year": immigrants.outright_rate_by_region_year,
    "outright_rate_region_totals": immigrants.outright_rate_region_totals,
    "outright_rate_on_people": immigrants.outright_rate_on_people,
    "weighted_outright_rate_by_region_year": immigrants.weighted_outright_rate_by_region_year,
    "weighted_outright_rate_by_state_year": immigrants.weighted_outright_rate_by_state_year,
    "metro_mean_age": metros.metro_mean_age,
    "metro_mean_age_weighted": metros.metro_mean_age_weighted,
    "metro_population": metros.metro_population,
    "metro_population_by_year": metros.metro_population_by_year,
    "youngest_large_metros": metros.youngest_large_metros,
    "population_by_age": metros.population_by_age,
    "worker_cohort": metros.worker_cohort,
    "top_occupations_by_age_band": metros.top_occupations_by_age_band,
    "top_earners_by_age_band": metros.top_earners_by_age_band,
    "top_occupations_weighted_income": metros.top_occupations_weighted_income,
    "top_occupations_mean_income": metros.top_occupations_mean_income,
    "top_occupations_median_income": metros.top_occupations_median_income,
    "occupation_weighted_median_income": metros.occupation_weighted_median_income,
    "occupation_median_income_approx": metros.occupation_median_income_approx,
    "complete_respondents": metros.complete_respondents,
    "screened_respondents": metros.screened_respondents,
    "loan_cohort": lending.loan_cohort,
    "loan_approval_by_race": lending.loan_approval_by_race,
    "approval_by_race_weighted_by_amount": lending.approval_by_race_weighted_by_amount,
    "approval_by_race_income_band": lending.approval_by_race_income_band,
    "loan_denial_reasons": lending.loan_denial_reasons,
    "loan_denial_reasons_by_race": lending.loan_denial_reasons_by_race,
    "loan_field_rejects": lending.loan_field_rejects,
    "codebook_layout": ingest.layout_table,
    "codebook_value_labels": ingest.value_label_table,
    "microdata_rejects": ingest.microdata_rejects,
    "wide_areas": geography.wide_areas,
    "published_variables": geography.published_variables,
    "wide_areas_with_bounds": geography.wide_areas_with_bounds,
    "boundary_areas": geography.boundary_areas,
    "household_table": households.household_table,
    "welfare_rate_errors": households.welfare_rate_errors,
    "immigrant_ownership_gap": comparisons.immigrant_ownership_gap,
    "metro_housing_profile": comparisons.metro_housing_profile,
    "extreme_ownership_states": comparisons.extreme_ownership_states,
    "undocumented_codes": deliveries.undocumented_codes,
    "approval_odds": comparisons.approval_odds,
    "denials_with_weaker_approvals": lending.denials_with_weaker_approvals,
    "worker_incomes_filled": metros.worker_incomes_filled,
    "household_income_inequality": equity.household_income_inequality,
    "household_weight_calibration": equity.household_weight_calibration,
    "county_ownership_rates_smoothed": equity.county_ownership_rates_smoothed,
    "delivery_welfare_rates": deliveries.delivery_welfare_rates,
}

# The result that is computed from the stored microdata snapshot.
DELIVERY_RATES = "delivery_welfare_rates"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def output_slot(spark: SparkSession, base: str, tables: Sequence[str] = ("",)) -> tuple[str, bool]:
    """The folder an output goes to, and whether it is already complete.

    ``tables`` are the sub-folders the output writes (``""`` for the folder
    itself); it is complete when each holds a ``_SUCCESS`` marker.  The first of
    ``base``, ``base.retry-1``, ``base.retry-2`` ... that is complete or does
    not exist yet is chosen, so a partial output is left as it is.
    """
    attempt = 0
    while True:
        path = base if attempt == 0 else f"{base}.retry-{attempt}"
        if all(_exists(spark, "/".join(filter(None, [path, t, "_SUCCESS"]))) for t in tables):
            return path, True
        if not _exists(spark, path):
            return path, False
        attempt += 1


def results_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       parallel: int = 4) -> DataFrame:
    """Build every result from the tables in ``data_dir``, write each into its
    own folder under the run folder, and return one row per written table
    with its path and row count.  The typed loan table and the microdata
    snapshot are written by their own ingest jobs into the same run folder.

    Without ``out_dir`` a new run folder is made; with the folder of an earlier
    run, the run resumes and builds only the results not complete there.  Up to
    ``parallel`` results are written at the same time.  Row counts are read
    back from the written files, so no result is computed twice.

    Most results need the respondents.  Their copies are collapsed once, into the
    folder ``respondents``; all results read that and look for no copies again.
    The household table and the microdata snapshot are likewise made once, and the
    results built on them read what was written.
    """
    out_dir = (out_dir or new_run_dir(spark, "report")).rstrip("/")
    names = (PERSONS, LOANS, LINES, CODEBOOK, CATALOG, ESTIMATES, BOUNDS)
    tables = SingleTables({name: read_table(spark, data_dir, name) for name in names})
    people, stored = output_slot(spark, f"{out_dir}/respondents")
    if not stored:
        one_per_key_in_place(tables[PERSONS], KEY).write.parquet(people)
    tables[PERSONS] = spark.read.parquet(people)

    def write_result(item: tuple[str, Callable[[SparkSession, str], DataFrame]]) -> list[tuple[str, str]]:
        name, build = item
        path, done = output_slot(spark, f"{out_dir}/{name}")
        if not done:
            build(spark, tables).write.mode("errorifexists").parquet(path)
        return [(name, path)]

    def write_loans(_) -> list[tuple[str, str]]:
        path, done = output_slot(spark, f"{out_dir}/loan_ingest", ("loans_typed", "loans_rejects"))
        if not done:
            lending.loan_csv_ingest(spark, data_dir, path)
        return [("loans_typed", f"{path}/loans_typed"), ("loans_rejects", f"{path}/loans_rejects")]

    def write_microdata(_) -> list[tuple[str, str]]:
        path, done = output_slot(spark, f"{out_dir}/microdata", ("records", "layout", "labels"))
        if not done:
            ingest.microdata_snapshot(spark, data_dir, path)
        layout = collect_layout(ingest.layout_table(spark, data_dir))
        snapshot = read_snapshot(spark, f"{path}/records", layout)
        rates = write_result((DELIVERY_RATES, lambda spark, _: deliveries.snapshot_welfare_rates(spark, snapshot)))
        return [*rates, ("microdata_snapshot", f"{path}/records/status=accepted"),
                ("microdata_quarantine", f"{path}/records/status=rejected")]

    def counted(entry: tuple[str, str]) -> tuple[str, str, int]:
        name, path = entry
        # A delivery without rejected lines has no folder for them, so both
        # parts are counted through the table that holds them.
        table, _, status = path.partition("/status=")
        rows = spark.read.parquet(table)
        return name, path, (rows.filter(F.col("status") == status) if status else rows).count()

    write_result((HOUSEHOLDS, RESULTS[HOUSEHOLDS]))
    tables[HOUSEHOLDS] = spark.read.parquet(output_slot(spark, f"{out_dir}/{HOUSEHOLDS}")[0])
    # The two ingest jobs are the largest, so they start first.
    results = [(write_result, item) for item in RESULTS.items() if item[0] != DELIVERY_RATES]
    jobs = [(write_loans, None), (write_microdata, None)] + results
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(fn, arg) for fn, arg in jobs]
        written = [entry for f in futures for entry in f.result()]
        rows = list(pool.map(counted, written))
    return spark.createDataFrame(rows, "result string, path string, rows bigint")
