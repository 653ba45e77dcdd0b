"""A snapshot of survey records that grows delivery by delivery.

Records lie in segments: folders that are written once and then never change.
A version lists the segments that make up the snapshot and is one small file,
so it appears whole or not at all.  Readers use the newest version.  A merge
first writes its new segment and then publishes a version in which it takes the
place of the merged ones, whose folders stay for readers still at work.  What a
stopped run leaves behind is in no version and is never read.

Segments are merged when there are enough of about the same size, so a record is
rewritten a few times only, however many deliveries follow, and the number of
files follows the amount of data.  One writer at a time may add or merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from microtab.sources.codebook import Field
from microtab.sources.microdata import KEY, STATUS, in_key_ranges, stored_records, write_records

#: Segments of one level that are merged into one of the next level.
MERGE_WIDTH = 8
#: Records after which a merged segment may have another file for the same year.
FILE_ROWS = 1_000_000
DELIVERY = "delivery"

_VERSION = "version long, segment string, level int"


@dataclass(frozen=True)
class Segment:
    name: str
    level: int


def live_segments(spark: SparkSession, base: str) -> tuple[int, list[Segment]]:
    """The newest version's number and segments; version 0 has none."""
    try:
        versions = spark.read.schema(_VERSION).parquet(f"{base}/versions")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    rows = versions.withColumn("newest", versions.agg(F.max("version")).scalar()).filter("version = newest").collect()
    if not rows:
        return 0, []
    return rows[0]["version"], sorted((Segment(r["segment"], r["level"]) for r in rows), key=lambda s: (-s.level, s.name))


def _publish(spark: SparkSession, base: str, version: int, segments: Sequence[Segment]) -> None:
    rows = spark.createDataFrame([(version, s.name, s.level) for s in segments], _VERSION)
    rows.coalesce(1).write.mode("append").parquet(f"{base}/versions")


def _schema(layout: Sequence[Field]) -> str:
    fields = ", ".join(f"`{f.name}` {f.spark_type}" for f in layout)
    return f"{KEY} bigint, extract string, reason string, line string, {DELIVERY} bigint, {fields}, segment string, {STATUS} string"


def read_segments(spark: SparkSession, base: str, segments: Sequence[Segment], layout: Sequence[Field]) -> DataFrame:
    """All records of some segments, accepted and rejected."""
    if not segments:
        return spark.createDataFrame([], _schema(layout))
    reader = spark.read.schema(_schema(layout)).option("basePath", f"{base}/records")
    return reader.parquet(*[f"{base}/records/segment={s.name}" for s in segments])


def read_store(spark: SparkSession, base: str, layout: Sequence[Field]) -> DataFrame:
    """Every stored record once, as the newest version has it."""
    return read_segments(spark, base, live_segments(spark, base)[1], layout)


def store_delivery(
    spark: SparkSession, base: str, lines: DataFrame, layout: Sequence[Field], delivery: int, merge_width: int = MERGE_WIDTH
) -> None:
    """Add the lines of one delivery that are not stored yet.

    Rejected lines are kept with their reason.  Storing a delivery again adds
    nothing, so a stopped run can simply start over.
    """
    version, segments = live_segments(spark, base)
    fresh = stored_records(lines, layout).withColumn(DELIVERY, F.lit(delivery).cast("bigint"))
    if segments:
        fresh = fresh.join(read_segments(spark, base, segments, layout).select(KEY), KEY, "left_anti")
    added = Segment(uuid.uuid4().hex, 0)
    write_records(in_key_ranges(fresh), f"{base}/records/segment={added.name}")
    if read_segments(spark, base, [added], layout).isEmpty():
        return
    segments = [*segments, added]
    _publish(spark, base, version + 1, segments)
    level = 0
    while len(alike := [s for s in segments if s.level == level]) >= merge_width:
        merge_segments(spark, base, layout, alike)
        segments = live_segments(spark, base)[1]
        level += 1


def merge_segments(
    spark: SparkSession, base: str, layout: Sequence[Field], merged: Sequence[Segment] | None = None, file_rows: int = FILE_ROWS
) -> None:
    """Put the records of some segments, or of all, into one new segment with few files.

    A status and year with n records gets at most 1 + n / ``file_rows`` files,
    each with a range of keys of its own.
    """
    version, segments = live_segments(spark, base)
    merged = segments if merged is None else merged
    if not merged:
        return
    records = read_segments(spark, base, merged, layout).drop("segment")
    # One row for each status and year.
    sizes = records.groupBy(F.col(STATUS).alias("_status"), F.col("YEAR").alias("_year")).agg(
        F.min(KEY).alias("_first"), (F.max(KEY) - F.min(KEY) + 1).cast("double").alias("_span"),
        (F.floor(F.count(F.lit(1)) / file_rows) + 1).alias("_files"),
    )
    same = (F.col(STATUS) == F.col("_status")) & F.col("YEAR").eqNullSafe(F.col("_year"))
    part = F.least(F.floor((F.col(KEY) - F.col("_first")) / F.col("_span") * F.col("_files")), F.col("_files") - 1)
    dealt = records.join(F.broadcast(sizes), same).withColumn("_part", part)
    # Equal values of the range keys stay together, so no part is cut in two.
    dealt = dealt.repartitionByRange(STATUS, "YEAR", "_part").sortWithinPartitions(STATUS, "YEAR", KEY)
    whole = Segment(uuid.uuid4().hex, max(s.level for s in merged) + 1)
    write_records(dealt.drop("_status", "_year", "_first", "_span", "_files", "_part"), f"{base}/records/segment={whole.name}")
    _publish(spark, base, version + 1, [whole, *[s for s in segments if s not in merged]])
