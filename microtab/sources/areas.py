"""Census area tables: estimate variables, wide estimates and boundaries.

Area estimates are stored long (one row per area, year and variable).  The
wide form spreads population and household estimates and their margins into
one row per area with a conditional aggregation, which needs one shuffle on
``GEOID`` over the selected level and year only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.functions.geo import area_km2
from microtab.operators.filters import one_per_key

# Estimate variables spread into the wide form, as (prefix, variable code):
# total population and total households.
WIDE_VARIABLES = (("pop", "B00001_001"), ("hh", "B00002_001"))


def variable_list(catalog: DataFrame, year: int = 2011, dataset: str = "acs5") -> DataFrame:
    """One row per distinct variable published for a dataset and year."""
    rows = catalog.filter((F.col("year") == year) & (F.col("dataset") == dataset))
    return one_per_key(rows.select("name", "label", "concept"), "name")


def area_wide(
    estimates: DataFrame,
    geography: str = "state",
    year: int = 2011,
    states: Sequence[str] | None = None,
    variables: Sequence[tuple[str, str]] = WIDE_VARIABLES,
) -> DataFrame:
    """One row per area of a level and year with ``<prefix>E`` estimate and
    ``<prefix>M`` margin columns; a missing variable or value gives null.

    Repeated rows are copies, so taking the maximum of each is exact.
    """
    cond = (F.col("geography") == geography) & (F.col("year") == year)
    if states:
        cond = cond & F.col("state").isin(*list(states))
    rows = estimates.filter(cond)
    aggs = [F.max("NAME").alias("NAME")]
    for prefix, code in variables:
        hit = F.col("variable") == code
        aggs.append(F.max(F.when(hit, F.col("estimate"))).cast("double").alias(f"{prefix}E"))
        aggs.append(F.max(F.when(hit, F.col("moe"))).cast("double").alias(f"{prefix}M"))
    return rows.groupBy("GEOID").agg(*aggs)


def area_measures(bounds: DataFrame) -> DataFrame:
    """Surface area in square kilometres of every boundary row."""
    return bounds.select("GEOID", "NAME", "geography", area_km2(F.col("geometry")).alias("area_km2"))


def area_wide_with_bounds(
    estimates: DataFrame,
    bounds: DataFrame,
    geography: str = "state",
    year: int = 2011,
    states: Sequence[str] | None = None,
) -> DataFrame:
    """Wide estimates with each area's boundary attached (null when none)."""
    wide = area_wide(estimates, geography, year, states)
    geo = bounds.select(F.col("GEOID").alias("_g"), "geometry")
    return wide.join(geo, wide["GEOID"] == geo["_g"], "left").drop("_g")
