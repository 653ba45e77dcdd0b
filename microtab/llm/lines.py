"""Removing lines that many documents share.

Every line is reduced to a hash of its normalised form, documents are counted
for each hash, and lines over the threshold are dropped everywhere but in one
document.  Only hashes and positions are shuffled to find them; the texts move
once, when each document is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 40
MIN_DOCS = 5
_BLANKS = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(_BLANKS))


def _small_letters(line: Column) -> Column:
    """``line`` with A-Z as a-z; lower() would also change other letters, which plain ASCII does not have."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _UPPER.lower()))


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Document, position and 128-bit hash of every line long enough to count."""
    texts = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text_hash"), F.split("text", "\n").alias("_lines"))
    # The outer form keeps Spark from splitting every text again only to test that it has lines.
    lines = texts.select("_doc", "_text_hash", F.posexplode_outer("_lines").alias("_at", "_line"))
    long_lines = lines.withColumn("_line", _trimmed(F.col("_line"))).filter(F.char_length("_line") >= min_chars)
    keys = long_lines.withColumn("_line", _small_letters(F.col("_line")))
    return keys.select(
        "_doc", "_text_hash", "_at", F.xxhash64("_line").alias("_hash_a"), F.xxhash64(F.lit(1), "_line").alias("_hash_b")
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Takes ``doc_id`` and ``text``; other columns stay as they are.  Lines end
    at a line feed and are compared without white space at their ends and with
    A-Z as a-z; those of fewer than ``min_chars`` characters always stay.  The
    document with the largest ``doc_id`` keeps all its copies of a line.  Adds ``n_lines``, the
    lines before dropping, and ``n_dropped``, replacing columns of these names.

    A null text counts as empty, and an empty text is one empty line.  Repeated
    rows each get their result and count as one document.  Documents without a
    ``doc_id`` are not counted, but lose lines that others share.
    """
    hashed = _hashed_lines(docs, min_chars)
    shared = (
        hashed.groupBy("_hash_a", "_hash_b")
        .agg(F.count_distinct("_doc").alias("_docs"), F.max("_doc").alias("_keeper"))
        .filter(F.col("_docs") >= min_docs)
        .drop("_docs")
    )
    dropped = (
        hashed.join(shared, ["_hash_a", "_hash_b"])
        .filter(~F.col("_doc").eqNullSafe(F.col("_keeper")))
        .groupBy("_doc", "_text_hash")
        .agg(F.collect_set("_at").alias("_dropped"))
    )
    # Split before the join, so that the array is made once and not again for every line.
    split = docs.withColumns({"_lines": F.split(F.coalesce("text", F.lit("")), "\n"), "_own_hash": F.xxhash64("text")}).drop("text")
    same = split["doc_id"].eqNullSafe(dropped["_doc"]) & (split["_own_hash"] == dropped["_text_hash"])
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    whole = F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(
        F.transform(kept, lambda at: F.get("_lines", at))), "\n")
    counts = {"n_lines": F.size("_lines").cast("long"), "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")}
    columns = [whole.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in counts]
    return split.drop(*counts).join(dropped, same, "left").select(*columns, *[c.alias(n) for n, c in counts.items()])


def line_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the SHA-256 of what is left of every document."""
    return drop_shared_lines(docs.select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
