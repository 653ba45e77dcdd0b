"""Readers and writers: fixed-width parsing against a plain-Python parser, the
streaming ingest across restarts, and round trips through CSV and DDI XML."""

from __future__ import annotations

import math
import os
import re
from pathlib import Path
from xml.sax.saxutils import escape
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from microtab.plans import geography, ingest
from microtab.sources.codebook import codebook_layout, collect_layout, read_ddi_codebook, value_labels
from microtab.sources.microdata import parse_records, read_stored_rejects
from microtab.sources.tables import CODEBOOK, LINES, read_table
from microtab.streaming.microdata_ingest import read_ingested, start_ingest
from tests.compare import assert_same_rows

FIELD_OK = re.compile(r"( +|-?[0-9]+)")


def python_parse(lines: pd.DataFrame, codebook: pd.DataFrame):
    """Reference parser written without Spark: (accepted rows, rejected rows)."""
    layout = sorted(codebook[["name", "start_pos", "width", "decimals"]].itertuples(index=False), key=lambda f: f[1])
    width = max(s + w - 1 for _, s, w, _ in layout)
    accepted, rejected = {}, {}
    for line_id, extract, raw in lines[["line_id", "extract", "line"]].itertuples(index=False):
        clean = re.sub(r"[\r ]+$", "", raw)
        reason = None
        if len(clean) < width:
            reason = "short"
        elif len(clean) > width:
            reason = "long"
        else:
            fields = [clean[s - 1:s - 1 + w] for _, s, w, _ in layout]
            if not all(FIELD_OK.fullmatch(f) for f in fields):
                reason = "bad_field"
        if reason:
            rejected[line_id] = (line_id, extract, reason, raw)
            continue
        values = []
        for (name, s, w, d), text in zip(layout, fields):
            if text.strip() == "":
                values.append(None)
            elif d:
                values.append(float(Decimal(int(text)) / (10 ** d)))
            else:
                values.append(int(text))
        accepted[line_id] = (line_id, extract, *values)
    cols = ["line_id", "extract"] + [n for n, *_ in layout]
    return (pd.DataFrame(list(accepted.values()), columns=cols),
            pd.DataFrame(list(rejected.values()), columns=["line_id", "extract", "reason", "line"]))


@pytest.fixture(scope="module")
def tables(odd):
    lines = pq.read_table(f"{odd}/{LINES}.parquet").to_pandas()
    codebook = pq.read_table(f"{odd}/{CODEBOOK}.parquet").to_pandas()
    return lines, codebook, python_parse(lines, codebook)


def test_fixed_width_small_case(spark):
    cb = spark.createDataFrame(
        [("YEAR", "year", 1, 4, 0, "integer", None), ("X", "x", 5, 2, 0, "integer", None),
         ("W", "w", 7, 10, 2, "numeric", None)],
        "name string, label string, start_pos int, width int, decimals int, kind string, "
        "categories array<struct<code:string,label:string>>",
    )
    layout = collect_layout(codebook_layout(cb))
    lines = spark.createDataFrame([(1, "e", "2011120000012550"), (2, "e", "2011 20000012550\r  "),
                                   (3, "e", "20111200000125"), (4, "e", "2011  -000012550")],
                                  "line_id long, extract string, line string")
    rows = {r.line_id: r for r in parse_records(lines, layout).collect()}
    assert (rows[1].YEAR, rows[1].X, rows[1].W, rows[1].reason) == (2011, 12, Decimal("125.50"), None)
    assert rows[2].reason == "bad_field"
    assert rows[3].reason == "short"
    assert (rows[4].X, rows[4].W, rows[4].reason) == (None, Decimal("-125.50"), None)


def test_snapshot_matches_python_parser(spark, odd, tables, scratch):
    _, _, (expected, _) = tables
    got = ingest.microdata_snapshot(spark, odd, scratch)
    assert_same_rows(got, expected)
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["labels", "layout", "records"]
    assert sorted(p.name for p in Path(scratch, "records").iterdir() if p.is_dir()) == [
        "status=accepted", "status=rejected"]
    assert any(p.name.startswith("YEAR=") for p in Path(scratch, "records", "status=accepted").iterdir())


def test_stored_quarantine_matches_python_parser(spark, odd, tables, scratch):
    _, _, (_, expected) = tables
    ingest.microdata_snapshot(spark, odd, scratch)
    assert_same_rows(read_stored_rejects(spark, f"{scratch}/records"), expected)


def test_rejects_match_python_parser(spark, odd, tables):
    _, _, (_, expected) = tables
    got = ingest.microdata_rejects(spark, odd)
    assert_same_rows(got, expected)
    assert set(expected["reason"]) <= {"short", "long", "bad_field"}


def test_stream_resumes_without_loss_or_duplicates(spark, odd, tables, scratch):
    lines, _, (expected, expected_rejects) = tables
    # Deliver the lines as daily files in arrival order, then re-send a few
    # lines and send a late batch after a restart.
    lines = lines.sort_values("received_at")
    days = lines["received_at"].dt.floor("D")
    source = f"{scratch}/incoming"
    os.makedirs(source)
    groups = list(lines.groupby(days))
    first, late = groups[: len(groups) // 2], groups[len(groups) // 2:]
    for i, (_, part) in enumerate(first):
        part.to_parquet(f"{source}/part-{i:04d}.parquet", index=False)
    codebook = read_table(spark, odd, CODEBOOK)
    dirs = dict(records_dir=f"{scratch}/records", checkpoint_dir=f"{scratch}/checkpoint")
    q = start_ingest(spark, source, codebook, max_files_per_trigger=3, **dirs)
    q.awaitTermination()
    n = len(first)
    for j, (_, part) in enumerate(late):
        part.to_parquet(f"{source}/part-{n + j:04d}.parquet", index=False)
    lines.head(50).to_parquet(f"{source}/part-resent.parquet", index=False)
    q = start_ingest(spark, source, codebook, max_files_per_trigger=5, **dirs)
    q.awaitTermination()
    q = start_ingest(spark, source, codebook, **dirs)
    q.awaitTermination()
    assert_same_rows(read_ingested(spark, dirs["records_dir"], codebook), expected)
    assert_same_rows(read_stored_rejects(spark, dirs["records_dir"]), expected_rejects)
    assert any(p.name.startswith("YEAR=") for p in Path(dirs["records_dir"], "status=accepted").iterdir())


def test_key_ranges_cover_every_key_and_stay_few(spark):
    from microtab.streaming.microdata_ingest import MAX_RANGES, in_ranges, key_ranges

    # Mostly consecutive ids plus a few stragglers far behind and far ahead.
    ids = list(range(1_000_000, 1_020_000)) + [5, 70_000, 9_000_000_000] + list(range(3_000_000, 3_000_500, 7))
    keys = spark.createDataFrame([(i,) for i in ids], "line_id long")
    ranges = key_ranges(keys)
    assert 1 <= len(ranges) <= MAX_RANGES
    assert keys.filter(~in_ranges(ranges)).count() == 0
    covered = sum(hi - lo + 1 for lo, hi in ranges)
    assert covered < 2 * len(ids)
    spread = spark.createDataFrame([(i * 1_000_003,) for i in range(5000)], "line_id long")
    wide = key_ranges(spread)
    assert len(wide) <= MAX_RANGES and spread.filter(~in_ranges(wide)).count() == 0


def _ddi_text(codebook: pd.DataFrame) -> str:
    out = ["<codeBook><dataDscr>"]
    for r in codebook.itertuples(index=False):
        out.append(f'<var ID="{r.name}" name="{r.name}" dcml="{r.decimals}">')
        out.append(f'<location StartPos="{r.start_pos}" EndPos="{r.start_pos + r.width - 1}" width="{r.width}"/>')
        out.append(f"<labl>{escape(r.label)}</labl>")
        if r.categories is not None:
            for c in r.categories:
                out.append(f"<catgry><catValu>{escape(c['code'])}</catValu><labl>{escape(c['label'])}</labl></catgry>")
        out.append(f'<varFormat type="{r.kind}"/></var>')
    out.append("</dataDscr></codeBook>")
    return "\n".join(out)


def test_ddi_xml_round_trip(spark, odd, scratch):
    stored = read_table(spark, odd, CODEBOOK)
    pdf = stored.toPandas()
    pdf["categories"] = pdf["categories"].map(lambda v: None if v is None else [x.asDict() for x in v])
    path = f"{scratch}/codebook.xml"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(_ddi_text(pdf))
    back = read_ddi_codebook(spark, path)
    assert_same_rows(codebook_layout(back), codebook_layout(stored).toPandas())
    assert_same_rows(value_labels(back), value_labels(stored).toPandas())


def _ring_area(points, radius=6371010.0):
    total = 0.0
    n = len(points)
    for i in range(n):
        p1, p2 = points[i], points[(i + 1) % n]
        t1, t2 = math.tan(math.radians(p1["lat"]) / 2), math.tan(math.radians(p2["lat"]) / 2)
        d = math.radians(p2["lon"]) - math.radians(p1["lon"])
        if d > math.pi:
            d -= 2 * math.pi
        elif d < -math.pi:
            d += 2 * math.pi
        total += 2 * math.atan2(math.tan(d / 2) * (t1 + t2), 1 + t1 * t2)
    return abs(total) * radius * radius


def python_area_km2(geometry):
    if geometry is None:
        return None
    total = 0.0
    for part in geometry:
        if part is None:
            return None
        areas = []
        for ring in part:
            if ring is None or any(p is None or p["lon"] is None or p["lat"] is None for p in ring):
                return None
            areas.append(_ring_area(ring))
        total += areas[0] - sum(areas[1:])
    return total / 1e6


def test_area_km2_matches_python(spark, odd):
    bounds = pq.read_table(f"{odd}/area_bounds.parquet").to_pandas()
    expected = pd.DataFrame({
        "GEOID": bounds["GEOID"], "NAME": bounds["NAME"], "geography": bounds["geography"],
        "area_km2": [python_area_km2(None if g is None else [[list(r) for r in p] for p in g])
                     for g in bounds["geometry"]],
    })
    assert_same_rows(geography.boundary_areas(spark, odd), expected, rel=1e-7)
    assert expected["area_km2"].isna().any()


def test_wide_areas_with_bounds(spark, odd):
    wide = geography.wide_areas(spark, odd).toPandas()
    got = geography.wide_areas_with_bounds(spark, odd)
    assert_same_rows(got.drop("geometry"), wide)
    bounds = read_table(spark, odd, "area_bounds").select("GEOID", F.col("geometry").alias("g"))
    joined = got.join(bounds, "GEOID", "left")
    assert joined.filter(~F.col("geometry").eqNullSafe(F.col("g"))).count() == 0


def test_overlapping_layout_falls_back_to_field_checks(spark):
    from microtab.sources.codebook import Field
    from microtab.sources.microdata import line_pattern

    layout = [Field("A", 1, 3, 0, "int"), Field("B", 3, 2, 0, "int")]
    assert line_pattern(layout) is None
    lines = spark.createDataFrame([(1, "e", "1234"), (2, "e", "12-4")], "line_id long, extract string, line string")
    rows = {r.line_id: (r.reason, r.A, r.B) for r in parse_records(lines, layout).collect()}
    assert rows[1] == (None, 123, 34)
    assert rows[2][0] == "bad_field"


def test_stored_records_lie_in_separate_key_ranges(spark, scratch):
    from microtab.sources.microdata import in_key_ranges

    rows = spark.range(20_000).selectExpr("id AS line_id", "'accepted' AS status", "CAST(2011 AS INT) AS YEAR")
    in_key_ranges(rows.repartition(7)).write.partitionBy("status", "YEAR").parquet(f"{scratch}/records")
    files = spark.read.parquet(f"{scratch}/records").selectExpr("input_file_name() AS f", "line_id").groupBy("f")
    ranges = sorted((r.lo, r.hi) for r in files.agg({"line_id": "min"}).withColumnRenamed("min(line_id)", "lo")
                    .join(files.agg({"line_id": "max"}).withColumnRenamed("max(line_id)", "hi"), "f").collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
