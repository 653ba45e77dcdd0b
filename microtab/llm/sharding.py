"""Sharding by rendezvous hashing of stable record keys over weighted shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtab.llm.offsets import with_running_total


def _cost(key: Column, shard: Column, weight: Column) -> Column:
    """Exponential draw of one (key, shard) pair; the shard with the lowest cost wins.

    The hash gives a uniform number in (0, 1); dividing its negative logarithm
    by the weight makes a shard win in proportion to its weight.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """Shard number of ``key`` among ``len(weights)`` weighted shards.

    Only the key and the weights decide.  Adding a shard moves a record only
    into the new shard, and changing one weight moves records only into or out
    of that shard.  A null key is hashed like any other value, so all records
    without a key share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    costs = F.transform(
        shards, lambda s: F.struct(_cost(key, s["shard"], s["weight"]).alias("cost"), s["shard"].alias("shard"))
    )
    return F.array_min(costs)["shard"]


def grown_shard(key: Column, shard: Column, weights: list[float], new_weight: float = 1.0) -> Column:
    """Shard of ``key`` once one more shard exists, given its present ``shard``."""
    new = F.lit(len(weights))
    present = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), shard + 1)
    moves = _cost(key, new, F.lit(float(new_weight))) < _cost(key, shard, present)
    return F.when(moves, new).otherwise(shard)


def assign_shards(docs: DataFrame, key: str, weights: list[float], shard: str = "shard") -> DataFrame:
    """``docs`` with the column ``shard``; a column of that name is replaced.

    A narrow step: no row moves between tasks.  Repeated rows get the same
    shard, and an empty input stays empty.
    """
    return docs.withColumn(shard, rendezvous_shard(F.col(key), weights))


def shard_layout(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard, place within the shard and next shard of every document.

    Takes ``doc_id`` and ``text``.  ``size`` is the text's UTF-8 bytes plus 16
    for the record head; a null text has no bytes, so its size is 16 and its
    checksum 0.  ``slot`` numbers the records of a shard from 0 without gaps.
    ``grown_shard`` is the shard after one more is added.
    """
    weights = [1.0] * shards
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
    )
    slots = with_running_total(
        placed, "shard", ["doc_id"], F.lit(1), "slot", docs.count(), ties=["text_crc32", "size"]
    )
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        grown_shard(F.col("doc_id"), F.col("shard"), weights).alias("grown_shard"),
    )


def write_shards(docs: DataFrame, path: str, shard: str = "shard") -> None:
    """Write sharded records below a new folder, one sub-folder for each shard."""
    docs.write.partitionBy(shard).parquet(path)
