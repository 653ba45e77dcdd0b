"""The trie of conversations that begin with the same turns.

Every turn becomes an id of fixed width, and a conversation the key that its
turns' ids make.  Distinct keys are sorted into ranges, each task grows adaptive
radix trees over its range, and only byte depths at which a turn ends count as
nodes of the trie.  A node whose conversations lie in several trees gets a part
of its figures from each; all figures are made so that parts add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from microtab.llm.digests import joined_sha256
from microtab.llm.radix import Node, common_length, insert
from microtab.session import ensure_checkpoint_dir

#: Bytes of a turn's id.
WIDTH = 16
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of keys in one tree, which bounds a task's memory.
TREE_BYTES = 4_000_000
#: Conversations whose ids are joined in one step for a node's checksum.
IDS_AT_ONCE = 100_000
_ROWS = 50_000
_PARTS = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` and the ``words`` of each turn, one row for each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    marked = turns.select(
        "conv_id", F.struct("turn", role.alias("role"), turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("said")
    )
    if conversations is not None:
        marked = marked.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = marked.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key"), F.col("said.words").alias("words"))


def _trees(rows: Iterator[tuple], before: int, after: int, tree_bytes: int) -> Iterator[tuple[Node, bytes, int, bytes, int]]:
    """Trees over sorted rows, each with its first and last key and the turns these share with the keys around."""
    tree, size, first, last = Node(b"", ()), 0, None, b""
    for key, words, copies, least in rows:
        if size > tree_bytes:
            shared = common_length(last, key) // WIDTH
            yield tree, first, before, last, shared
            tree, size, first, before = Node(b"", ()), 0, None, shared
        insert(tree, key, (copies, least), words)
        first, last, size = key if first is None else first, key, size + len(key) + WIDTH
    if first is not None:
        yield tree, first, before, last, after


def _node_parts(tree: Node, first: bytes, before: int, last: bytes, after: int) -> Iterator[tuple]:
    """What a tree knows of each of its nodes, from the deepest up.

    Nodes that an earlier tree also holds are on the way to this tree's first
    key, at most ``before`` turns deep: they are not counted as new again.  The
    last key is no leaf if the next tree goes on from it.
    """
    digest, known = hashlib.md5(), set()
    for depth in range(before + 1):
        digest.update(first[(depth - 1) * WIDTH : depth * WIDTH] if depth else b"")
        known.add(digest.digest())
    goes_on = hashlib.md5(last).digest() if after * WIDTH == len(last) else None

    edges, todo = [], [(tree, -1, b"", 0, hashlib.md5(), None)]
    while todo:
        node, above, label, start, digest, parent = todo.pop()
        ids, path, at = [] if above >= 0 else [digest.digest()], label + node.path, 0
        while at + WIDTH - (start + at) % WIDTH <= len(path):
            step = WIDTH - (start + at) % WIDTH
            digest.update(path[at : at + step])
            at += step
            ids.append(digest.digest())
        digest.update(path[at:])
        end = start + len(path)
        edges.append((node, above, [parent, *ids], end // WIDTH))
        todo += [(below, len(edges) - 1, bytes([byte]), end, digest.copy(), ids[-1] if ids else parent) for byte, below in node.items()]

    sums = [[0, None, 0, 0, 0] for _ in edges]
    for i in range(len(edges) - 1, -1, -1):
        node, above, ids, depth = edges[i]
        n, least, children, leaves, saved = sums[i]
        if node.value:
            n, least = n + node.value[0], node.value[1] if least is None else min(least, node.value[1])
        for at in range(len(ids) - 1, 0, -1):
            words, new = int(node.sample[depth - 1]) if depth else 0, ids[at] not in known
            leaves += at == len(ids) - 1 and not node.count and ids[at] != goes_on
            saved += words * (n - new)
            yield ids[at], ids[at - 1], depth, least, n, children, leaves, saved
            children, depth = int(new), depth - 1
        if above >= 0:
            up = sums[above]
            up[0], up[1] = up[0] + n, least if up[1] is None else min(up[1], least)
            up[2], up[3], up[4] = up[2] + children, up[3] + leaves, up[4] + saved


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored.  ``conversations`` may list more values of ``conv_id``, for
    conversations without turns.  Turns are ordered by ``turn``, null first,
    then by role and content.  A null role or text is empty, rows without a
    ``conv_id`` are left out, and repeated rows are turns of their own.  Without
    conversations there are no nodes; otherwise the root has depth 0.

    A node's members are the conversations that begin with its turns.  Returns
    ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``, null for the root; ``n_convs``, the number of members;
    ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself
    included; ``saved_tokens``, the words that need not be processed again when
    every node of the subtree is processed once for all members; and
    ``ends_sha256``, the SHA-256 of the ids of members without further turns,
    ascending and joined by commas.

    A task holds trees of about ``tree_bytes`` of keys, one after another, and
    the ids of at least one conversation's turns, but never its texts.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    keyed = _conversation_keys(turns, conversations).checkpoint()
    distinct = keyed.groupBy("key", "words").agg(F.count("*").alias("copies"), F.min("conv_id").alias("least"))
    ranges = distinct.repartitionByRange("key").sortWithinPartitions("key").withColumn("range", F.spark_partition_id()).checkpoint()

    @pandas_udf("int")
    def shared_turns(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None else common_length(x, y) // WIDTH for x, y in zip(a, b)])

    # One row, and here two numbers, for each range.
    ends = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    seams = ends.select("range", shared_turns(F.lag("last").over(Window.orderBy("range")), "first").alias("shared")).collect()
    seams = sorted((r["range"], r["shared"]) for r in seams)
    around = {name: (shared, after) for (name, shared), (_, after) in zip(seams, [*seams[1:], (None, -1)])}

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (b for b in batches if len(b))
        head = next(full, None)
        if head is None:
            return
        rows = (r for b in chain([head], full) for r in b[["key", "words", "copies", "least"]].itertuples(index=False, name=None))
        names, parts = [c.split()[0] for c in _PARTS.split(", ")], []
        for tree in _trees(rows, *around[int(head["range"].iloc[0])], tree_bytes):
            for part in _node_parts(*tree):
                parts.append(part)
                if len(parts) == _ROWS:
                    yield pd.DataFrame(parts, columns=names)
                    parts = []
        yield pd.DataFrame(parts, columns=names)

    # A node's id is the MD5 of its key, which Spark can also take of a whole conversation.
    ids = keyed.groupBy(F.unhex(F.md5("key")).alias("node"), F.expr(f"conv_id div {IDS_AT_ONCE}").alias("ids_from")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ending = joined_sha256(ids, "node", "ids_from", "ids", ",", "ends_sha256")
    parts = ranges.mapInPandas(grow, _PARTS).unionByName(ending, allowMissingColumns=True)
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = (
        parts.groupBy("node")
        .agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *totals,
             F.coalesce(F.max("ends_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
        .checkpoint()
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
