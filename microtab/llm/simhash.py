"""SimHash near-duplicates by multi-index hashing.

A fingerprint has one bit for each of 64 votes over the hashes of a text's
shingles.  Two fingerprints within a few bits of each other must be nearly
equal in one of their segments, so every fingerprint looks up the small
Hamming ball around each of its segments in a table of segments, and the whole
distance is checked on what it finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from microtab.llm.components import component_roots
from microtab.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles whose votes are counted at a time, which bounds memory for long texts.
_VOTES_AT_ONCE = 100_000


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = ends - [len(w) + 1 for w in words]
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _VOTES_AT_ONCE):
        part = hashes[i : i + _VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text as a signed long.

    A-Z count as a-z, and words are separated by ASCII white space.  A text
    with fewer words than a shingle is one shingle; a text without words, or a
    null text, has fingerprint 0.
    """

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one row for each distinct ``fingerprint``.  With
    ``max_bits // 2 + 1`` segments, two such fingerprints differ in at most
    one bit of some segment.  Only set bits are tried when a segment is looked
    up: of two segments one bit apart, exactly one reaches the other that way.
    """
    segments = max_bits // 2 + 1
    width = 64 // segments
    parts = F.array(
        *[
            F.struct(
                F.lit(i).alias("part"),
                F.shiftrightunsigned("fingerprint", i * width)
                .bitwiseAND(F.lit((1 << (width if i < segments - 1 else 64 - i * width)) - 1 if segments > 1 else -1))
                .alias("segment"),
            )
            for i in range(segments)
        ]
    )
    table = prints.select(F.col("fingerprint").alias("a"), F.inline(parts))
    bits = 64 - (segments - 1) * width
    ball = F.array_union(
        F.array("segment"),
        F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.col("segment").bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))),
    )
    probes = table.select(F.col("a").alias("b"), "part", F.col("segment").alias("own"), F.explode(ball).alias("segment"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("own") != F.col("segment")) | (F.col("a") < F.col("b"))
    return table.join(probes, ["part", "segment"]).filter(near & once & (F.col("a") != F.col("b"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    Takes ``doc_id`` and ``text``.  Documents are linked when their
    fingerprints differ in at most ``max_bits`` bits, and a group is all that
    links reach.  Returns ``doc_id``, ``row_key`` (a hash of id and text),
    ``fingerprint``, ``group_print`` (the group's smallest fingerprint) and
    ``component_id`` (its smallest ``doc_id``; null if no member has one).
    Texts without words share fingerprint 0 and are linked like any others.

    Copies share one fingerprint and take part in the search as one row, so a
    large group of copies costs no more than a single text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), simhash(F.col("text"), shingle_words).alias("fingerprint")
    ).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = component_roots(near_links(prints, max_bits))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group_print")
    )
    smallest = grouped.groupBy("group_print").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.drop("first_id").join(smallest, "group_print"), "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "group_print", "component_id"
    )


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id`` of every document."""
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest ``doc_id``.

    Of repeated rows one stays.  A document without an id is kept only when no
    member of its group has one.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = near_duplicate_groups(docs).groupBy("group_print").agg(F.min_by("row_key", order).alias("kept_key"))
    keyed = docs.withColumn("near_duplicate_key", F.xxhash64("doc_id", "text"))
    chosen = keyed.join(kept, keyed["near_duplicate_key"] == kept["kept_key"], "left_semi")
    return chosen.dropDuplicates(["near_duplicate_key"]).select(*docs.columns)
