"""Approximate nearest neighbours by cross-polytope hashing.

A fast Hadamard transform with random signs rotates the unit vectors; a
vector's bucket in a table is the signed axis nearest to its rotation.  A query
looks into the buckets of its several nearest axes in every table, and what it
finds there is ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 16
PROBES = 6
#: Vectors, and queries, that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
#: Queries whose cosines with a whole block are held at once.
QUERIES_AT_ONCE = 64
#: More than two ways of adding up the same cosine can differ by.
ROUNDING = 1e-9
_ROTATIONS = 3
_SEED = 11


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random signs and a Hadamard transform of the columns, once for each row of ``signs``."""
    width, n = x.shape
    for sign in signs:
        x = x * sign[:, None]
        half = 1
        while half < width:
            pair = x.reshape(-1, 2, half, n)
            x = np.empty_like(pair)
            np.add(pair[:, 0], pair[:, 1], out=x[:, 0])
            np.subtract(pair[:, 0], pair[:, 1], out=x[:, 1])
            half *= 2
        x = x.reshape(width, n)
    return x


def _rotations(x: np.ndarray, tables: int) -> Iterator[np.ndarray]:
    """The rotation of each row's unit vector in every table, as a column padded to a power of two."""
    width = 1 << max(1, int(x.shape[1] - 1).bit_length())
    unit = np.pad((x / np.linalg.norm(x, axis=1, keepdims=True)).T, ((0, width - x.shape[1]), (0, 0))).astype(np.float32, order="C")
    rng = np.random.default_rng(_SEED)
    for _ in range(tables):
        yield _rotate(unit, rng.choice(np.array([-1, 1], np.float32), (_ROTATIONS, width)))


def _buckets(vectors: np.ndarray, tables: int) -> list[np.ndarray]:
    """Each vector's bucket in every table: the axis nearest to its rotation, negative ones after the positive."""
    buckets = []
    for axes in _rotations(vectors, tables):
        axis = np.abs(axes).argmax(axis=0)
        buckets.append(axis + len(axes) * (axes[axis, np.arange(axes.shape[1])] < 0))
    return buckets


def _candidates(buckets: list[np.ndarray], queries: np.ndarray, probes: int) -> np.ndarray:
    """Whether each vector (row) meets each query (column) in a bucket of any table."""
    met = np.zeros((len(buckets[0]), len(queries)), bool)
    for bucket, at in zip(buckets, _rotations(queries, len(buckets))):
        near = np.argsort(-np.concatenate((at, -at)).T, axis=1)[:, :probes]
        looks = np.zeros((2 * len(at), len(queries)), bool)
        looks[near, np.arange(len(queries))[:, None]] = True
        met |= looks[bucket]
    return met


def _best(left: pd.DataFrame, right: pd.DataFrame, k: int, tables: int, probes: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest vectors of one block for every query of another.

    One matrix product gives the cosines of several queries up to rounding.
    Only vectors that these leave among the nearest are then scored one by one,
    so equal vectors get equal scores.
    """
    for width in sorted(set(left["embedding"].map(len)) & set(right["embedding"].map(len))):
        a, b = (x[x["embedding"].map(len) == width].sort_values("vec_id") for x in (left, right))
        vectors, ids = np.stack(a["embedding"].to_numpy()).astype(float), a["vec_id"].to_numpy()
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        buckets = _buckets(vectors, tables)
        queries = np.stack(b["embedding"].to_numpy()).astype(float)
        for start in range(0, len(b), QUERIES_AT_ONCE):
            some = queries[start : start + QUERIES_AT_ONCE]
            met = _candidates(buckets, some, probes)
            rough = some @ vectors.T
            rough /= norms
            best = []
            for i, (query_id, query) in enumerate(zip(b["vec_id"].to_numpy()[start:], some)):
                size = np.sqrt((query * query).sum())
                found = np.flatnonzero(met[:, i] & (ids != query_id))
                if len(found) < k:
                    found = np.flatnonzero(ids != query_id)
                if len(found) > k:
                    far = rough[i, found] / -size
                    found = found[~(far > np.partition(far, k - 1)[k - 1] + ROUNDING)]
                score = (vectors[found] * query).sum(axis=1) / (norms[found] * size)
                top = np.lexsort((ids[found], -score))[:k]
                best.append((np.full(len(top), query_id), ids[found][top], score[top]))
            query_ids, vec_ids, scores = map(np.concatenate, zip(*best))
            yield pd.DataFrame({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``k`` nearest found vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Takes ``vec_id`` and ``embedding``.  Vectors that are null, empty or zero,
    or that hold null or non-finite components, take no part, and vectors of
    different lengths never meet.  Of rows with the same ``vec_id`` the one
    with the smallest vector counts.  Ties go to the smaller ``vec_id``.  A
    block in which a query meets fewer than ``k`` candidates is searched whole.

    Vectors and queries are dealt into blocks of bounded size, and every block
    of queries meets every block of vectors in one task, which returns ``k``
    rows for each query; the work grows with queries times vectors.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    clean = vectors.filter(usable & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = clean.filter(is_query)
    vector_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-vectors.filter(is_query).count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row with the block it belongs to and every block it has to meet."""
        return rows.withColumns(
            {own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))}
        )

    left = dealt(clean, "vector_block", vector_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = list(_best(a, b, k, tables, probes)) if len(a) and len(b) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["vector_block", "query_block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
