"""Incremental ingest of fixed-width survey records with Structured Streaming.

Lines are read as a file stream.  Each micro-batch is parsed with the
codebook layout and appended to the same stored form as the batch snapshot:
one ``records`` table partitioned by ``status`` and ``YEAR``, whose
``status=accepted`` part is the YEAR-partitioned snapshot and whose
``status=rejected`` part is the quarantine.

Restarts and replays are safe: progress is checkpointed by the stream, and
every batch first drops lines already stored (an anti-join on ``line_id``),
so a batch that is re-run after a failure, or a line re-sent in a later
batch, never adds a second row.  Each batch is a single append, so a batch
is either stored whole or not at all.  Late lines are accepted however late
they are, because no watermark discards them; the stored table itself is
the state.

The anti-join reads only the stored keys near the batch's own keys: the
batch's keys are grouped into blocks of consecutive ids, and the key scan is
filtered to those blocks' ranges, which Parquet row-group statistics turn
into skipped row groups.  A few late lines add a few narrow ranges instead of
widening one range over everything in between, and a key far from all others
is looked up alone, with the help of the files' Bloom filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from microtab.sources.codebook import Field, codebook_layout, collect_layout
from microtab.sources.microdata import KEY, STATUS, in_key_ranges, read_snapshot, stored_records, write_records

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("extract", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Key columns of the stored records: the line key and the partition columns.
KEY_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField(STATUS, T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
    ]
)

# Block sizes tried, as powers of two of consecutive line ids, from fine to
# whole: the finest one giving at most MAX_RANGES blocks is used.
BLOCK_BITS = (12, 16, 20, 24, 32, 40, 63)
MAX_RANGES = 64

# Files per micro-batch when the caller does not say; bounds the size of a
# batch when a large backlog is waiting.
DEFAULT_FILES_PER_TRIGGER = 1000


def key_ranges(keys: DataFrame, max_ranges: int = MAX_RANGES) -> list[tuple[int, int]]:
    """At most ``max_ranges`` ``(lo, hi)`` ranges covering every key of a batch:
    the smallest and largest key of each block of consecutive ids, for the
    finest block size that gives few enough blocks.  Only the ranges, never
    the keys, reach the driver."""
    for bits in BLOCK_BITS:
        blocks = keys.groupBy(F.shiftright(F.col(KEY), bits).alias("_block")).agg(
            F.min(KEY).alias("lo"), F.max(KEY).alias("hi")
        )
        rows = blocks.orderBy("lo").limit(max_ranges + 1).collect()
        if len(rows) <= max_ranges:
            return [(r["lo"], r["hi"]) for r in rows]
    bounds = keys.agg(F.min(KEY).alias("lo"), F.max(KEY).alias("hi")).first()
    return [] if bounds is None or bounds["lo"] is None else [(bounds["lo"], bounds["hi"])]


def in_ranges(ranges: Sequence[tuple[int, int]]) -> Column:
    """Keys within any of the ranges; pushed down to Parquet as an OR of ranges.

    A range of one key is an equality, which Parquet also tests with the files' Bloom filters."""
    key = F.col(KEY)
    return reduce(lambda a, b: a | b, [key == lo if lo == hi else key.between(lo, hi) for lo, hi in ranges])


def stored_keys(spark: SparkSession, records_dir: str, ranges: Sequence[tuple[int, int]]) -> DataFrame | None:
    """Keys already stored within the ranges; None before the first batch."""
    try:
        stored = spark.read.schema(KEY_SCHEMA).parquet(records_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.select(KEY).filter(in_ranges(ranges))


def upsert_batch(batch: DataFrame, layout: Sequence[Field], records_dir: str) -> None:
    """Parse one batch of lines and append, in one write, the lines not yet stored."""
    records = stored_records(batch, layout).persist()
    try:
        ranges = key_ranges(records.select(KEY))
        if not ranges:
            return
        seen = stored_keys(records.sparkSession, records_dir, ranges)
        fresh = records if seen is None else records.join(seen, KEY, "left_anti")
        write_records(in_key_ranges(fresh), records_dir, "append")
    finally:
        records.unpersist()


def start_ingest(
    spark: SparkSession,
    source: str,
    codebook: DataFrame,
    records_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the line files at ``source``.

    With ``available_now`` the query processes everything present, in
    batches of at most ``max_files_per_trigger`` files, and stops; otherwise
    it keeps running and picks up new files as they arrive.
    """
    layout = collect_layout(codebook_layout(codebook))
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, layout, records_dir)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, records_dir: str, codebook: DataFrame) -> DataFrame:
    """The snapshot built by the stream, columns in layout order."""
    return read_snapshot(spark, records_dir, collect_layout(codebook_layout(codebook)))
