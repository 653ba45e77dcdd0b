"""Reading the stored input tables.

Every input is a Parquet table named ``<name>.parquet`` inside one data
folder.  Reads are lazy, so filters and column choices made later reach the
scan (``PushedFilters`` and a narrowed ``ReadSchema``).

All analyses but the stream ingest also take, in place of the folder, a mapping from table names to
DataFrames, such as respondents just parsed from a delivery.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

PERSONS = "person_records"
LOANS = "loan_applications"
LINES = "microdata_lines"
CODEBOOK = "codebook"
CATALOG = "variable_catalog"
ESTIMATES = "area_estimates"
BOUNDS = "area_bounds"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """Lazy scan of one stored table, or the DataFrame given for it."""
    if isinstance(data_dir, Mapping):
        return data_dir[name]
    return spark.read.parquet(table_path(data_dir, name))
