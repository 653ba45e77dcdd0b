"""Codebooks: fixed-width layout, value labels, decoding and DDI XML input.

A codebook holds one row per survey variable: its 1-based start column,
width, implied decimals, kind and value labels.  The layout is the only
thing this library collects to the Spark driver, because the parsing
expressions are built from it; it is metadata of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Variables read as 64-bit integers whatever their width.
BIGINT_VARIABLES = ("SERIAL",)

CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("start_pos", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField(
            "categories",
            T.ArrayType(T.StructType([T.StructField("code", T.StringType()), T.StructField("label", T.StringType())])),
        ),
    ]
)


def spark_type_of(name: Column, width: Column, decimals: Column) -> Column:
    """Spark type name for a variable of the layout."""
    return (
        F.when((decimals == 2) & (width <= 10), F.lit("decimal(10,2)"))
        .when(name.isin(*BIGINT_VARIABLES) | ((decimals == 0) & (width > 9)), F.lit("bigint"))
        .when(decimals > 0, F.format_string("decimal(%d,%d)", F.greatest(width, decimals + 1), decimals))
        .otherwise(F.lit("int"))
    )


def codebook_layout(codebook: DataFrame) -> DataFrame:
    """One row per variable: name, start_pos, end_pos, width, decimals, spark_type."""
    return codebook.select(
        "name",
        F.col("start_pos").cast("int").alias("start_pos"),
        (F.col("start_pos") + F.col("width") - 1).cast("int").alias("end_pos"),
        F.col("width").cast("int").alias("width"),
        F.col("decimals").cast("int").alias("decimals"),
        spark_type_of(F.col("name"), F.col("width"), F.col("decimals")).alias("spark_type"),
    )


def value_labels(codebook: DataFrame) -> DataFrame:
    """One row per distinct (variable, code, label) among the codebook's value
    labels; ``code_int`` is the code's integer value and labels are trimmed."""
    exploded = codebook.select(F.col("name").alias("variable"), F.explode("categories").alias("c"))
    return exploded.select(
        "variable",
        F.col("c.code").alias("code"),
        F.col("c.code").try_cast("int").alias("code_int"),
        F.trim(F.col("c.label")).alias("label"),
    ).dropDuplicates(["variable", "code", "label"])


def label_lookup(codebook: DataFrame) -> DataFrame:
    """The label that decodes each (variable, integer code): the trimmed label
    of the first entry in the variable's list whose code has that value.  A
    null or blank label counts as none."""
    exploded = codebook.select(F.col("name").alias("variable"), F.posexplode("categories").alias("pos", "c"))
    entries = exploded.select(
        "variable",
        F.col("c.code").try_cast("int").alias("code_int"),
        "pos",
        F.trim(F.col("c.label")).alias("label"),
    ).filter("code_int is not null and label != ''")
    return entries.groupBy("variable", "code_int").agg(F.min_by("label", "pos").alias("label"))


def documented_codes(codebook: DataFrame) -> DataFrame:
    """Distinct ``variable`` and integer ``code`` that have a label which is not blank."""
    return value_labels(codebook).filter("label != ''").select("variable", F.col("code_int").alias("code")).distinct()


def decode(
    df: DataFrame,
    lookup: DataFrame,
    variables: Sequence[str],
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Add a label column for each variable: its codebook label, or the code as
    text when the code has no label; a null code gives null.

    Each variable's labels are broadcast: the lookup comes from the codebook,
    whose size is fixed and independent of the data.
    """
    out = df
    names = names or {}
    for v in variables:
        target = names.get(v, f"{v}_label")
        labels = F.broadcast(
            lookup.filter(F.col("variable") == v).select(
                F.col("code_int").alias(f"_code_{v}"), F.col("label").alias(f"_label_{v}")
            )
        )
        out = out.join(labels, out[v] == labels[f"_code_{v}"], "left")
        out = out.withColumn(target, F.coalesce(F.col(f"_label_{v}"), F.col(v).cast("string"))).drop(
            f"_code_{v}", f"_label_{v}"
        )
    return out


@dataclass(frozen=True)
class Field:
    """One variable of a fixed-width layout."""

    name: str
    start: int
    width: int
    decimals: int
    spark_type: str


def collect_layout(layout: DataFrame) -> list[Field]:
    """The layout as a list of fields in column order (driver-side metadata)."""
    rows = layout.orderBy("start_pos", "name").collect()
    return [Field(r["name"], r["start_pos"], r["width"], r["decimals"], r["spark_type"]) for r in rows]


def _ddi_schema() -> T.StructType:
    cat = T.StructType([T.StructField("catValu", T.StringType()), T.StructField("labl", T.StringType())])
    loc = T.StructType(
        [
            T.StructField("_StartPos", T.IntegerType()),
            T.StructField("_EndPos", T.IntegerType()),
            T.StructField("_width", T.IntegerType()),
        ]
    )
    fmt = T.StructType([T.StructField("_type", T.StringType())])
    return T.StructType(
        [
            T.StructField("_ID", T.StringType()),
            T.StructField("_name", T.StringType()),
            T.StructField("_dcml", T.IntegerType()),
            T.StructField("location", loc),
            T.StructField("labl", T.StringType()),
            T.StructField("varFormat", fmt),
            T.StructField("catgry", T.ArrayType(cat)),
        ]
    )


def read_ddi_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read a DDI XML codebook (``var`` elements) into the codebook table shape.

    The reader gets an explicit schema so that codes such as ``00`` stay text.
    """
    raw = spark.read.format("xml").option("rowTag", "var").schema(_ddi_schema()).load(path)
    cats = F.transform(
        F.col("catgry"), lambda c: F.struct(c["catValu"].alias("code"), c["labl"].alias("label"))
    )
    decimals = F.coalesce(F.col("_dcml"), F.lit(0))
    return raw.select(
        F.coalesce(F.col("_name"), F.col("_ID")).alias("name"),
        F.col("labl").alias("label"),
        F.col("location._StartPos").alias("start_pos"),
        F.coalesce(F.col("location._width"), F.col("location._EndPos") - F.col("location._StartPos") + 1)
        .cast("int")
        .alias("width"),
        decimals.cast("int").alias("decimals"),
        F.coalesce(F.col("varFormat._type"), F.when(decimals > 0, "numeric").otherwise("integer")).alias("kind"),
        F.when(F.size(F.col("catgry")) > 0, cats).alias("categories"),
    )
