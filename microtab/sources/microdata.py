"""Fixed-width survey records: parsing, rejects and the typed snapshot.

Each record is one line; each variable is the substring at its 1-based start
column and width, read as an integer and scaled by its implied decimals.
Trailing carriage returns and blanks are removed first.  A line is rejected
when its length differs from the layout's total width (``short``/``long``)
or when a field is neither all blanks nor digits with an optional leading
minus (``bad_field``).  A field of only blanks is null.

Parsing is one projection per line: no shuffle, no Python.  Collapsing
re-sent lines (same ``line_id``, same content) is the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.operators.filters import one_per_key, one_per_key_in_place
from microtab.sources.codebook import Field

KEY = "line_id"
REASONS = ("short", "long", "bad_field")


def clean_line(line: Column) -> Column:
    """The record without trailing carriage returns and blanks."""
    return F.regexp_replace(line, r"[\r ]+$", "")


def total_width(layout: Sequence[Field]) -> int:
    return max(f.start + f.width - 1 for f in layout)


def _field_sql(f: Field, clean: str = "_clean") -> str:
    return f"substring({clean}, {f.start}, {f.width})"


def field_value_sql(f: Field, clean: str = "_clean") -> str:
    """SQL text: the typed value of one field, scaled by its implied decimals.

    Casting text trims blanks first and gives null for an empty result, so a
    field of only blanks is null without a separate test.
    """
    text = _field_sql(f, clean)
    if f.decimals > 0:
        return f"CAST(try_cast({text} AS DECIMAL(38,0)) / {10 ** f.decimals} AS {f.spark_type})"
    return f"try_cast({text} AS {f.spark_type})"


def field_pattern(width: int) -> str:
    """Pattern of one acceptable field of ``width`` characters: all blanks, or
    digits with an optional leading minus."""
    alternatives = [f" {{{width}}}", f"[0-9]{{{width}}}"]
    if width > 1:
        alternatives.append(f"-[0-9]{{{width - 1}}}")
    return "(?:" + "|".join(alternatives) + ")"


def line_pattern(layout: Sequence[Field]) -> str | None:
    """One anchored pattern matching every acceptable record of the layout;
    columns between fields may hold anything.  None when fields overlap,
    since one pattern cannot then describe them."""
    parts, pos = [], 1
    for f in sorted(layout, key=lambda x: x.start):
        if f.start < pos:
            return None
        if f.start > pos:
            parts.append(f".{{{f.start - pos}}}")
        parts.append(field_pattern(f.width))
        pos = f.start + f.width
    return "(?s)^" + "".join(parts) + "$"


def reject_reason_sql(layout: Sequence[Field], clean: str = "_clean") -> str:
    """SQL text: ``short``, ``long``, ``bad_field`` or null for an acceptable record."""
    width = total_width(layout)
    pattern = line_pattern(layout)
    if pattern is not None:
        bad = f"NOT ({clean} RLIKE '{pattern}')"
    else:
        bad = " OR ".join(f"NOT ({_field_sql(f, clean)} RLIKE '^{field_pattern(f.width)}$')" for f in layout)
    return (
        f"CASE WHEN length({clean}) < {width} THEN 'short' WHEN length({clean}) > {width} THEN 'long' "
        f"WHEN {bad} THEN 'bad_field' END"
    )


def parse_records(lines: DataFrame, layout: Sequence[Field], line_col: str = "line",
                  keep: Sequence[str] = (KEY, "extract")) -> DataFrame:
    """Every record with its reason (null when accepted) and typed variables.

    Each variable is one SQL expression over the cleaned line, so the whole
    parse is a single projection compiled on the JVM side.
    """
    staged = lines.select(*keep, F.col(line_col).alias("_raw"), clean_line(F.col(line_col)).alias("_clean"))
    exprs = [f"`{k}`" for k in keep] + [f"{reject_reason_sql(layout)} AS reason", "_raw AS line"]
    exprs += [f"{field_value_sql(f)} AS `{f.name}`" for f in layout]
    return staged.selectExpr(*exprs)


def accepted_records(lines: DataFrame, layout: Sequence[Field], keep: Sequence[str] = (KEY, "extract")) -> DataFrame:
    """One typed row per distinct accepted ``line_id``, in layout column order."""
    parsed = parse_records(lines, layout, keep=keep).filter(F.col("reason").isNull())
    out = parsed.select(*keep, *[f.name for f in layout])
    return one_per_key(out, KEY) if KEY in keep else out


def rejected_records(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """One row per distinct rejected ``line_id``: extract, reason, raw line."""
    parsed = parse_records(lines, layout).filter(F.col("reason").isNotNull())
    return one_per_key(parsed.select(KEY, "extract", "reason", "line"), KEY)


def read_fixed_width_text(spark: SparkSession, path: str, layout: Sequence[Field]) -> DataFrame:
    """Parse plain fixed-width text files (one record per line) with a layout.

    Returns every line with ``reason`` and the typed variables; text files
    carry no record key, so no collapsing of re-sent lines happens here.
    """
    lines = spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")
    return parse_records(lines, layout, keep=())


# Partition column of the stored records: each line is ``accepted`` (in the
# snapshot) or ``rejected`` (in the quarantine).
STATUS = "status"


def stored_records(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """One row per distinct ``line_id`` in the stored form."""
    return in_stored_form(one_per_key(parse_records(lines, layout), KEY), layout)


def in_stored_form(parsed: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parsed records with ``status``, the typed fields of accepted lines, and the
    reason and raw line of rejected ones (each left null in the other case)."""
    ok = F.col("reason").isNull()
    cols = [KEY, "extract", F.when(ok, "accepted").otherwise("rejected").alias(STATUS), "reason",
            F.when(~ok, F.col("line")).alias("line")]
    cols += [F.when(ok, F.col(f.name)).alias(f.name) for f in layout]
    return parsed.select(*cols)


def in_key_ranges(records: DataFrame) -> DataFrame:
    """Records dealt so that each file written holds one range of line keys.

    Rows go to tasks by status, year and key, so a year's files hold separate
    key ranges, their number follows the data, and a later look-up of some keys
    skips the files of all others."""
    order = [STATUS, "YEAR", KEY]
    return records.repartitionByRange(*order).sortWithinPartitions(*order)


def write_records(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write stored records in folders by status and year.

    Each file carries a Bloom filter of its line keys, which tells a look-up of
    a few scattered keys that a file has none of them."""
    writer = records.write.mode(mode).partitionBy(STATUS, "YEAR")
    writer = writer.option(f"parquet.bloom.filter.enabled#{KEY}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.parquet(path)


def write_snapshot(
    lines: DataFrame,
    layout: Sequence[Field],
    layout_table: DataFrame,
    labels: DataFrame,
    out_dir: str,
) -> dict[str, str]:
    """Parse the lines once and store them under ``records``, partitioned by
    ``status`` and ``YEAR``, with the codebook layout and value labels beside.

    Re-sent lines are found by their keys and collapse first, then every line is
    parsed in one projection; a single write then fills both ``status=accepted`` (the typed
    snapshot, partitioned by ``YEAR``, raw line dropped) and
    ``status=rejected`` (the quarantine: reason and raw line, typed fields
    dropped).  Returns the paths.

    Each call writes into a new folder; existing data is never replaced.
    """
    base = out_dir.rstrip("/")
    paths = {
        "records": f"{base}/records",
        "snapshot": f"{base}/records/{STATUS}=accepted",
        "rejects": f"{base}/records/{STATUS}=rejected",
        "layout": f"{base}/layout",
        "labels": f"{base}/labels",
    }
    single = one_per_key_in_place(lines.select(KEY, "extract", "line"), KEY)
    write_records(in_key_ranges(in_stored_form(parse_records(single, layout), layout)), paths["records"])
    layout_table.coalesce(1).write.mode("errorifexists").parquet(paths["layout"])
    labels.coalesce(1).write.mode("errorifexists").parquet(paths["labels"])
    return paths


def read_stored_rejects(spark: SparkSession, records_path: str) -> DataFrame:
    """The quarantine stored by ``write_snapshot``: one row per rejected line."""
    stored = spark.read.parquet(records_path).filter(F.col(STATUS) == "rejected")
    return stored.select(KEY, "extract", "reason", "line")


def as_persons(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as respondents: the analyses know each by its ``person_id``."""
    return snapshot.withColumnRenamed(KEY, "person_id")


def read_snapshot(spark: SparkSession, records_path: str, layout: Sequence[Field],
                  keep: Sequence[str] = (KEY, "extract")) -> DataFrame:
    """The snapshot stored by ``write_snapshot``, columns in layout order.  The
    status filter prunes the quarantine's folders from the scan."""
    stored = spark.read.parquet(records_path).filter(F.col(STATUS) == "accepted")
    return stored.select(*keep, *[F.col(f.name).cast(f.spark_type).alias(f.name) for f in layout])
