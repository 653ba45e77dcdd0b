"""Conversation tries and repairs against plain-Python versions; all chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from microtab.llm import dialogue, prefix_trie, radix

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _ordered(rows):
    said = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            said[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [(role, text) for _, role, text in sorted(turns)] for c, turns in said.items()}


def _nodes(rows, more=()):
    convs = {c: () for c in more} | {c: tuple(v) for c, v in _ordered(rows).items()}
    members = defaultdict(list)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += (len(ids) - 1) * words
    result = Counter()
    for path, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        result[min(ids), len(path), parent, len(ids), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return result


@pytest.fixture(scope="module")
def branching():
    """Chats that share starts of every length, some equal, one long, with nulls and repeated rows."""
    rng = random.Random(5)
    rows = []
    for conv_id in range(400):
        rows += [(conv_id, t, "ua"[t % 2], f"say {rng.randrange(2)} {'more ' * rng.randrange(2)}") for t in range(rng.randrange(7))]
    rows += [(500 + i, t, "user", "same") for i in range(300) for t in range(2)]
    rows += [(900, t, "user", "same") for t in range(40)]
    return [*rows, rows[3], (901, None, None, None), (901, 2, "user", None), (None, 1, "user", "no conversation")]


@pytest.mark.parametrize("tree_bytes", [1, 700, 4_000_000])
def test_trie_matches_brute_force(spark, branching, tree_bytes):
    turns = spark.createDataFrame([(*r, "clash") for r in branching], TURNS)
    more = spark.createDataFrame([(2000,), (2001,), (500,), (None,)], "conv_id long")
    got = Counter(map(tuple, prefix_trie.prefix_nodes(turns, more, tree_bytes).collect()))
    assert got == _nodes(branching, (2000, 2001, 500))


def test_trie_of_nothing(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_nodes(nothing).count() == 0
    root = prefix_trie.prefix_nodes(nothing, spark.range(3).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r)[:7] for r in root] == [(0, 0, None, 3, 0, 1, 0)]


def test_trie_of_one_very_long_conversation(spark):
    said = "conv_id long, turn long, role string, text string"
    rows = [(1, t, "user", "again and again") for t in range(5000)]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame([*rows, (2, 0, "user", "again and again")], said)).collect()
    assert sorted(r.depth for r in nodes) == list(range(5001))
    assert {(r.n_convs, r.n_leaves, r.saved_tokens) for r in nodes if r.depth < 2} == {(2, 1, 3)}


def test_radix_nodes_grow_and_keep_their_children_in_order():
    rng = random.Random(2)
    root, keys = radix.Node(b"", None), {bytes([rng.randrange(256), *rng.randbytes(rng.randrange(3))]) for _ in range(3000)}
    for i, key in enumerate(sorted(keys, key=lambda _: rng.random())):
        radix.insert(root, key, key, i)

    def stored(node):
        found = [node.value] if node.value is not None else []
        for _, below in node.items():
            found += stored(below)
        return found

    assert root.size == 3 and stored(root) == sorted(keys)


STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _cheapest(turns):
    """Least (cost, audit) over all edits, inserting at most twice in a row."""

    @cache
    def best(at, state, inserted):
        said = "a" if state == "u" else "u"
        found = [(0, "")] if at == len(turns) and state in ("", "a") else []
        add = lambda cost, name, rest: found.append((cost + rest[0], name + rest[1]))
        if inserted < 2:
            add(3, "I", best(at, said, inserted + 1))
        if at < len(turns):
            role, fault = turns[at]
            add(4, "D", best(at + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                add(3 + extra, "R", best(at + 1, said, 0))
                if role in STATES[state]:
                    add(extra, "K", best(at + 1, role, 0))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(4)
    for _ in range(3000):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "x", ""]), rng.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(9))]
        assert dialogue.cheapest_repair(turns) == _cheapest(turns), turns
    assert dialogue.cheapest_repair([("u", ""), ("a", "")] * 20_000 + [("u", "")]) == (3, "K" * 40_001 + "I")


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because."),
        (2, 0, "user", "Well."), (2, 0, "user", "Well."), (2, 1, "user", "So."), (2, 9, "assistant", " \n"),
        (3, None, None, None), (4, 5, "user", "cut of"), (4, None, "assistant", "Long. " * 50_000), (None, 0, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], TURNS)
    report, repaired = dialogue.repair_conversations(turns, spark.createDataFrame([(1,), (7,), (None,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (7, 1, 1, 0, 2, 11, "KDRD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 1, 0, 7, "IKD"),
        7: (0, 0, 0, 0, 0, 0, ""),
    }
    texts = defaultdict(list)
    for r in repaired.orderBy("conv_id", "step").collect():
        texts[r.conv_id].append(f"{r.role}:{r.text.strip()[-5:]}")
    assert texts == {
        1: ["system:kind.", "user:Why?", "assistant:ause."],
        2: ["user:Well.", "assistant:So."],
        4: ["user:", "assistant:Long."],
    }
    digest = {r.conv_id: r.repaired_sha256 for r in dialogue.repair_report(turns).collect()}
    assert digest[2] == hashlib.sha256(b"user:Well.\nassistant:So.").hexdigest() and digest[3] == hashlib.sha256(b"").hexdigest()
    assert dialogue.repair_report(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("part_turns", [1, 3, 7])
def test_cut_conversations_are_repaired_as_whole_ones(spark, part_turns):
    rng = random.Random(part_turns)
    roles, texts = ["user", "assistant", "user", "assistant", "system", ""], ["", "Yes.", "No", "So.", "Why?", "Well.", " "]
    rows = [(c, t, rng.choice(roles), rng.choice(texts) + rng.choice(["", f" {t}", f" {t}."]), "clash") for c in range(40) for t in range(c % 13)]
    turns = spark.createDataFrame(rows, TURNS)
    whole = {tuple(r) for r in dialogue.repair_report(turns).collect()}
    report, repaired = dialogue.repair_conversations(turns, part_turns=part_turns)
    cut = {r.conv_id: tuple(r) for r in report.collect()}
    assert set(cut.values()) == {r[:-1] for r in whole}
    lines = defaultdict(list)
    for r in repaired.orderBy("conv_id", "step").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {r[0]: r[-1] for r in whole} == {c: hashlib.sha256("\n".join(lines[c]).encode()).hexdigest() for c in cut}
    for conv_id, said in _ordered(r[:4] for r in rows).items():
        marked = []
        for role, text in said:
            end = text.rstrip()[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in said[: len(marked)] else "" if end in ".!?" else "truncated"
            marked.append((role[:1], fault))
        assert cut[conv_id][-2:] == _cheapest(marked)
