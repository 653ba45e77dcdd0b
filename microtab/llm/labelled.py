"""Bounded sets of labelled texts for fitting classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of this many parts of the ids, one is held out from learning.
FOLDS = 5
#: Bytes of all texts that a classifier learns from at once.
SAMPLE_BYTES = 100_000_000


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the part whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def some_texts(docs: DataFrame, ids: DataFrame, most: int, most_bytes: int = SAMPLE_BYTES) -> list[str]:
    """Texts of at most ``most`` of the documents in ``ids``, chosen by a hash of ``doc_id``.

    Together they have at most ``most_bytes`` bytes; the documents first in the
    order of the hash are taken.  Null texts count as empty.  An id with several
    rows gives one text, the shortest.  The chosen ids are at most ``most`` rows,
    so they are sent to every task.
    """
    chosen = ids.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("size", F.octet_length("text").cast("long"))
    sizes = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("size").alias("size"))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = sizes.withColumn("so_far", so_far).filter(F.col("so_far") <= most_bytes).drop("so_far")
    rows = texts.join(F.broadcast(fitting), ["doc_id", "size"]).groupBy("doc_id").agg(F.min("text").alias("text")).toPandas()
    return rows.sort_values("doc_id")["text"].tolist()


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30.0, 30.0)))


def adam(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Minimise with the Adam rule; ``gradient`` maps weights to their gradient."""
    w, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w
