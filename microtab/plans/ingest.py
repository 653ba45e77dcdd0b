"""Codebook layout and labels, and the typed snapshot of fixed-width records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microtab.session import new_run_dir
from microtab.sources.codebook import codebook_layout, collect_layout, value_labels
from microtab.sources.microdata import read_snapshot, rejected_records, write_snapshot
from microtab.sources.tables import CODEBOOK, LINES, read_table


def layout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-width layout: one row per codebook variable."""
    return codebook_layout(read_table(spark, data_dir, CODEBOOK))


def value_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value-label lookup: one row per (variable, code, label)."""
    return value_labels(read_table(spark, data_dir, CODEBOOK))


def microdata_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every fixed-width record once, write the YEAR-partitioned snapshot
    and the rejected lines with the layout and labels into a new run folder,
    and return the snapshot as written (one row per accepted line)."""
    layout_df = layout_table(spark, data_dir)
    layout = collect_layout(layout_df)
    lines = read_table(spark, data_dir, LINES)
    out_dir = out_dir or new_run_dir(spark, "microdata")
    paths = write_snapshot(lines, layout, layout_df, value_label_table(spark, data_dir), out_dir)
    return read_snapshot(spark, paths["records"], layout)


def microdata_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be parsed, one per line, with the reason."""
    layout = collect_layout(layout_table(spark, data_dir))
    return rejected_records(read_table(spark, data_dir, LINES), layout)


# Reference SQL (DuckDB) for the results above.

CODEBOOK_LAYOUT_SQL = """
SELECT name, CAST(start_pos AS INTEGER) AS start_pos, CAST(start_pos + width - 1 AS INTEGER) AS end_pos,
       CAST(width AS INTEGER) AS width, CAST(decimals AS INTEGER) AS decimals,
       CASE WHEN decimals = 2 AND width <= 10 THEN 'decimal(10,2)'
            WHEN name = 'SERIAL' OR (decimals = 0 AND width > 9) THEN 'bigint'
            WHEN decimals > 0 THEN printf('decimal(%d,%d)', greatest(width, decimals + 1), decimals)
            ELSE 'int' END AS spark_type
FROM codebook
"""

CODEBOOK_VALUE_LABELS_SQL = """
SELECT DISTINCT variable, code, TRY_CAST(code AS INTEGER) AS code_int, label FROM (
  SELECT name AS variable, c.code AS code, trim(c.label) AS label
  FROM (SELECT name, unnest(categories) AS c FROM codebook))
"""
