"""Surface area of lon/lat boundaries, as a pure Column expression.

A boundary is ``array<array<array<struct<lon, lat>>>>``: parts, rings and
points in degrees.  The first ring of a part is its outline and later rings
are holes.  Each ring's area on a sphere comes from the spherical-excess sum
over its edges: with ``t = tan(lat / 2)`` an edge from point 1 to point 2
adds ``2 * atan2(tan(dlon / 2) * (t1 + t2), 1 + t1 * t2)``, where ``dlon`` is
taken the short way round (so edges may cross the 180th meridian).  The ring
is closed from its last point to its first; an already closed ring adds a
zero-length edge.  The absolute sum times ``R^2`` is the ring's area.

Everything is expressed with higher-order array functions, so the measure
runs row by row inside the JVM with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in metres used for the spherical measure.
EARTH_RADIUS_M = 6371010.0


def _wrap(dlon: Column) -> Column:
    """Longitude difference in radians folded into [-pi, pi]."""
    return F.when(dlon > F.pi(), dlon - 2 * F.pi()).when(
        dlon < -F.pi(), dlon + 2 * F.pi()
    ).otherwise(dlon)


def _edge_excess(p1: Column, p2: Column) -> Column:
    t1 = F.tan(F.radians(p1["lat"]) / 2)
    t2 = F.tan(F.radians(p2["lat"]) / 2)
    dlon = _wrap(F.radians(p2["lon"]) - F.radians(p1["lon"]))
    return 2 * F.atan2(F.tan(dlon / 2) * (t1 + t2), 1 + t1 * t2)


def ring_area_m2(ring: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Area in square metres enclosed by one ring of points."""
    # Pair each point with the next one, wrapping the last back to the first.
    nxt = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    excess = F.aggregate(
        F.zip_with(ring, nxt, lambda a, b: _edge_excess(a, b)),
        F.lit(0.0),
        lambda acc, e: acc + e,
    )
    return F.abs(excess) * F.lit(radius * radius)


def part_area_m2(part: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Outline area minus the area of every hole of one part."""
    areas = F.transform(part, lambda r: ring_area_m2(r, radius))
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))), F.lit(0.0), lambda a, x: a + x)
    # A part without rings encloses nothing.
    return F.coalesce(F.when(F.size(areas) == 0, F.lit(0.0)), F.get(areas, 0) - holes)


def area_km2(geometry: Column | str, radius: float = EARTH_RADIUS_M) -> Column:
    """Area in square kilometres of a multipolygon; null when the geometry or
    any coordinate is null."""
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    parts = F.transform(g, lambda p: part_area_m2(p, radius))
    total = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
    return total / F.lit(1e6)
