"""Reading large CSV files whose quoted values hold line breaks.

Spark splits a text file between tasks at line ends, but a line end inside
quotes ends no record.  Whether it does depends on how many quotation marks come
before it in the whole file: an odd number means that a value is still open.
Every task counts the marks of its own part, a small table of these counts says
for each part whether it begins inside a value, and from then on every line
knows the record it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``record`` (numbered from 0 in each file) and ``text`` of every CSV record.

    Values may hold line breaks if they are quoted, and a quotation mark inside
    a value is doubled.  Blank lines between records are no records.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("marks"),
    )
    # A part is what one task reads, of bounded size; its lines have ascending numbers.
    in_part = Window.partitionBy("file", "part").orderBy("line")
    before = F.coalesce(F.sum("marks").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumn("open", before % 2 == 1)
    parts = lines.groupBy("file", "part").agg(
        (F.sum("marks") % 2).alias("odd"), F.count_if(~F.col("open")).alias("if_closed"), F.count_if("open").alias("if_open")
    )
    # One row for each part of a file.
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("inside", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1)
    begun = F.sum(F.when(F.col("inside"), F.col("if_open")).otherwise(F.col("if_closed")))
    parts = parts.select("file", "part", "inside", F.coalesce(begun.over(earlier), F.lit(0)).alias("begun"))
    placed = lines.join(parts, ["file", "part"]).withColumn("begins", F.col("open") == F.col("inside"))
    numbered = placed.withColumn("record", F.col("begun") + F.count_if("begins").over(in_part) - 1)
    # Only records with a value open at a line end have several lines.
    whole = F.col("begins") & (F.col("marks") % 2 == 0)
    broken = numbered.filter(~whole).groupBy("file", "record").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "line", "value"))), lambda x: x["value"]), "\n").alias("text")
    )
    records = numbered.filter(whole).select("file", "record", F.col("value").alias("text")).unionByName(broken)
    return records.withColumn("text", F.regexp_replace("text", "\r$", "")).filter("text != ''")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files with a header as text columns, large files being split between tasks."""
    names = spark.read.csv(path, header=True, escape='"').columns
    schema = ", ".join(f"`{name}` string" for name in names)
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    records = csv_records(spark, path).filter("record > 0")
    return records.select(F.from_csv("text", F.lit(schema), options).alias("r")).select("r.*")
