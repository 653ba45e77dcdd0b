"""The survey-line ingest run as a stream over a stored line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microtab.session import new_run_dir
from microtab.sources.tables import CODEBOOK, LINES, read_table, table_path
from microtab.streaming.microdata_ingest import read_ingested, start_ingest


def stream_source(data_dir: str, name: str) -> str:
    """A glob matching a stored table, whether it is one file or a folder of
    files; the file stream source needs a directory or a glob."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def microdata_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            restarts: int = 1) -> DataFrame:
    """Ingest the stored survey lines as a stream into a new run folder, then
    restart the same stream ``restarts`` times (each resumes from its
    checkpoint and adds nothing), and return the resulting snapshot."""
    out_dir = (out_dir or new_run_dir(spark, "microdata-stream")).rstrip("/")
    codebook = read_table(spark, data_dir, CODEBOOK)
    for _ in range(1 + restarts):
        query = start_ingest(
            spark,
            stream_source(data_dir, LINES),
            codebook,
            records_dir=f"{out_dir}/records",
            checkpoint_dir=f"{out_dir}/checkpoint",
        )
        query.awaitTermination()
    return read_ingested(spark, f"{out_dir}/records", codebook)
