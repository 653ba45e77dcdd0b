"""Area estimates, variable lists and boundary measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from microtab.sources.areas import area_measures, area_wide, area_wide_with_bounds, variable_list
from microtab.sources.tables import BOUNDS, CATALOG, ESTIMATES, read_table


def wide_areas(spark: SparkSession, data_dir: str, geography: str = "state", year: int = 2011,
               states: Sequence[str] | None = None) -> DataFrame:
    """Population and household estimates, one wide row per area."""
    return area_wide(read_table(spark, data_dir, ESTIMATES), geography, year, states)


def published_variables(spark: SparkSession, data_dir: str, year: int = 2011, dataset: str = "acs5") -> DataFrame:
    """Estimate variables published for one dataset and year."""
    return variable_list(read_table(spark, data_dir, CATALOG), year, dataset)


def boundary_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface area in square kilometres of every state and county boundary."""
    return area_measures(read_table(spark, data_dir, BOUNDS))


def wide_areas_with_bounds(spark: SparkSession, data_dir: str, geography: str = "state", year: int = 2011,
                           states: Sequence[str] | None = None) -> DataFrame:
    """Wide estimates with each area's boundary, ready for mapping."""
    return area_wide_with_bounds(
        read_table(spark, data_dir, ESTIMATES), read_table(spark, data_dir, BOUNDS), geography, year, states
    )


# Reference SQL (DuckDB) for the results above.

WIDE_AREAS_SQL = """
SELECT GEOID, MAX(NAME) AS NAME,
  CAST(MAX(CASE WHEN variable = 'B00001_001' THEN estimate END) AS DOUBLE) AS popE,
  CAST(MAX(CASE WHEN variable = 'B00001_001' THEN moe END) AS DOUBLE) AS popM,
  CAST(MAX(CASE WHEN variable = 'B00002_001' THEN estimate END) AS DOUBLE) AS hhE,
  CAST(MAX(CASE WHEN variable = 'B00002_001' THEN moe END) AS DOUBLE) AS hhM
FROM area_estimates WHERE geography = 'state' AND year = 2011 GROUP BY GEOID
"""

PUBLISHED_VARIABLES_SQL = """
SELECT DISTINCT name, label, concept FROM variable_catalog WHERE year = 2011 AND dataset = 'acs5'
"""
