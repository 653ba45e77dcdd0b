"""Column expressions: recoding helpers and the spherical area measure."""

from microtab.functions.geo import area_km2, part_area_m2, ring_area_m2
from microtab.functions.recode import (
    bands,
    county_key,
    decimal_number,
    flag,
    level_order,
    missing_marker,
    padded_key,
    percent_text,
    remove_all,
    whole_number,
)

__all__ = [
    "area_km2",
    "bands",
    "county_key",
    "decimal_number",
    "flag",
    "level_order",
    "missing_marker",
    "padded_key",
    "part_area_m2",
    "percent_text",
    "remove_all",
    "ring_area_m2",
    "whole_number",
]
