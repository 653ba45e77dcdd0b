"""Shared cohorts, derived columns and area tables used by the analyses.

Survey respondents may be delivered more than once (rows sharing a
``person_id`` are exact copies).  Every analysis therefore filters and
projects first and collapses copies after, so the one shuffle on
``person_id`` carries only the rows and columns the analysis needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.functions.recode import bands, level_order
from microtab.operators.filters import all_of, not_in, one_per_key
from microtab.sources.areas import area_wide
from microtab.sources.tables import ESTIMATES, PERSONS, read_table

KEY = "person_id"

# Every column of the respondent table, in stored order.
PERSON_COLUMNS = (
    "person_id", "YEAR", "SERIAL", "REGION", "STATEFIP", "COUNTYFIP", "MET2013", "CITY", "PERNUM",
    "HHWT", "PERWT", "AGE", "HHINCOME", "INCWELFR", "INCTOT", "POVERTY", "OWNERSHP", "OWNERSHPD",
    "BPLD", "OCC",
)

# Largest number of distinct two-digit state codes: the bound used when a
# per-state aggregate is broadcast.
STATE_CODES = 100

# Poverty bands of the housing sample: (label, lowest, highest percent of the
# poverty line), in band order.  501 is the survey's top code.
POVERTY_BANDS = (
    ("At or Below the Poverty Line", None, 100),
    ("Making Up to 4x Above the Poverty Line", 101, 500),
    ("Making More Than 5x the Poverty Line", 501, 501),
)

# Poverty status labels: at or below the line, and above it.
POVERTY_STATUS = ("Impoverished", "Not Poverished")

# State area names left out of the state maps.
EXCLUDED_STATE_NAMES = ("Hawaii", "Puerto Rico", "Guam", "Alaska")


# Name under which ``SingleTables`` may hold the household table made from its respondents.
HOUSEHOLDS = "household_table"


class SingleTables(dict):
    """Tables by name, whose respondents are known to hold no copies."""


def one_per_person(rows: DataFrame, data_dir: str | Mapping[str, DataFrame], within: Sequence[str] = ()) -> DataFrame:
    """One row per person; nothing is shuffled for respondents known to hold no copies.

    ``within`` names the small groups that the rows are gathered by next, as in ``one_per_key``.
    """
    return rows if isinstance(data_dir, SingleTables) else one_per_key(rows, KEY, within)


def persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PERSONS)


def housing_filter(year: int | None = 2011) -> Column:
    """The housing sample: working age, first four household members, an
    identified metro and valid income, welfare and poverty codes."""
    conds = [
        F.col("AGE").between(16, 67),
        F.col("PERNUM").between(1, 4),
        F.col("HHINCOME") != 9999999,
        F.col("INCWELFR") != 99999,
        F.col("MET2013") != 0,
        F.col("POVERTY") != 0,
    ]
    if year is not None:
        conds.insert(0, F.col("YEAR") == year)
    return all_of(*conds)


def delivered_housing_rows(spark: SparkSession, data_dir: str, columns: Sequence[str], year: int | None = 2011,
                           extra: Column | None = None) -> DataFrame:
    """Housing-sample rows with the given columns as delivered, copies included."""
    cond = housing_filter(year)
    if extra is not None:
        cond = cond & extra
    return persons(spark, data_dir).filter(cond).select(*dict.fromkeys([KEY, *columns]))


def housing_rows(spark: SparkSession, data_dir: str, columns: Sequence[str], year: int | None = 2011,
                 extra: Column | None = None) -> DataFrame:
    """Housing-sample rows with the given columns, one per person."""
    return one_per_person(delivered_housing_rows(spark, data_dir, columns, year, extra), data_dir)


def complete_housing_rows(spark: SparkSession, data_dir: str, columns: Sequence[str],
                          extra: Column | None = None) -> DataFrame:
    """Housing-sample rows without a null in any respondent column, projected
    to ``columns`` after the check."""
    rows = persons(spark, data_dir).filter(housing_filter(2011) if extra is None else housing_filter(2011) & extra)
    complete = rows.na.drop(how="any", subset=list(PERSON_COLUMNS))
    cols = list(dict.fromkeys([KEY, *columns]))
    return one_per_person(complete.select(*cols), data_dir)


def welfare_flag() -> Column:
    return F.col("INCWELFR") > 0


def owner_flag() -> Column:
    return F.col("OWNERSHP") == 1


def poverty_band(top_label: str = POVERTY_BANDS[2][0]) -> Column:
    rules = list(POVERTY_BANDS[:2]) + [(top_label, 501, 501)]
    return bands(F.col("POVERTY"), rules)


def band_order(band: Column | str, top_label: str = POVERTY_BANDS[2][0]) -> Column:
    labels = [POVERTY_BANDS[0][0], POVERTY_BANDS[1][0], top_label]
    return level_order(band, labels)


def poverty_status() -> Column:
    return F.when(F.col("POVERTY") <= 100, POVERTY_STATUS[0]).when(F.col("POVERTY") > 100, POVERTY_STATUS[1])


def state_areas(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """State areas of the maps: wide 2011 estimates without Hawaii, Puerto Rico,
    Guam and Alaska (a null name is kept), with an integer ``GEOID``."""
    wide = area_wide(read_table(spark, data_dir, ESTIMATES), "state", year)
    kept = wide.filter(not_in(F.col("NAME"), EXCLUDED_STATE_NAMES))
    return kept.select(
        F.col("GEOID").try_cast("int").alias("GEOID"), "NAME", "popE", "popM", "hhE", "hhM"
    )
