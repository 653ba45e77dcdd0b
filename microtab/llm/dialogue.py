"""Repairing conversations whose turns are missing, repeated, cut off or out of order.

A repair is a path through a lattice of turns and dialogue states, whose arcs
are edits with whole-number costs.  An auction finds the cheapest one: a path
grows along the arcs that its nodes' prices allow, and shrinks when a price is
too low and has to rise.  The final prices tell which arcs lie on cheapest
paths, and of these the repair takes the first in the alphabet at every step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtab.llm.digests import joined_sha256
from microtab.operators.windows import number_rows
from microtab.session import ensure_checkpoint_dir

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: States of a dialogue: nothing said yet, then who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Who may speak next, and the state that this leads to.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The speaker that an edit can put there.
MISSING = ("u", "u", "a", "u")
COMPLETE = (START, ASSISTANT)
FOLLOWING = ("su", "ua", "au")
BLANKS = " \t\n\x0b\f\r"

#: Turns of a conversation that a task repairs at once.
PART_TURNS = 10_000
#: A cost above all others, for states that cannot be reached.
_FAR = 1 << 60

_REPAIR = (
    "conv_id long, part long, entry long, end long, whole boolean, opens string, closes string, blank long, duplicate long, "
    "truncated long, illegal long, cost long, audit string, places array<long>, roles array<string>"
)


def _edits(turn: tuple[str, str] | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before or at a turn: name, cost, turns used up, next state.  ``turn`` is its role's initial and fault."""
    said = MISSING[state]
    edits = [(INSERT, INSERT_COST, 0, NEXT[state][said])]
    if turn:
        initial, fault = turn
        edits.append((DELETE, DELETE_COST, 1, state))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            edits.append((REROLE, REROLE_COST + extra, 1, NEXT[state][said]))
            if initial in NEXT[state]:
                edits.append((KEEP, extra, 1, NEXT[state][initial]))
    return sorted(edits)


def _prices_before(turn: tuple[str, str] | None, after: list[int] | None) -> list[int]:
    """Final prices of the four nodes before a turn, from those after it; without a turn, of the nodes at the end.

    Every node is the origin of an auction in turn.  A path is complete once it
    meets a node with a final price.
    """
    # No node can be cheaper than the cheapest one a turn later.
    now = [min(after) if after else 0] * 4
    final = [after is None and state in COMPLETE for state in range(4)]
    edits = [_edits(turn, state) for state in range(4)]
    for origin in range(4):
        path = [origin]
        while not final[path[-1]]:
            state = path[-1]
            worth, used, to = min((cost + (after if used else now)[to], used, to) for _, cost, used, to in edits[state])
            if now[state] < worth:
                now[state] = worth
                if len(path) > 1:
                    path.pop()
            elif used:
                break
            else:
                path.append(to)
        for state in path:
            final[state] = True
    return now


AT_END = _prices_before(None, None)


def _prices(turns: list[tuple[str, str]], after: list[int]) -> list[list[int]]:
    """Prices of the nodes before every turn, and ``after`` behind the last."""
    prices = [after]
    for turn in reversed(turns):
        prices.append(_prices_before(turn, prices[-1]))
    return prices[::-1]


def _follow(turns: list[tuple[str, str]], prices: list[list[int]], state: int, last: bool) -> tuple[str, int]:
    """Edits along the tight arcs from a state before the turns, the first in the alphabet at every step, and the state they end in."""
    audit, at = [], 0
    while at < len(turns) or (last and state not in COMPLETE):
        for name, cost, used, to in _edits(turns[at] if at < len(turns) else None, state):
            if prices[at][state] == cost + prices[at + used][to]:
                audit.append(name)
                at, state = at + used, to
                break
    return "".join(audit), state


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and the edits' names, the first in the alphabet among the cheapest."""
    prices = _prices(turns, AT_END)
    return prices[0][START], _follow(turns, prices, START, True)[0]


def crossing_costs(turns: list[tuple[str, str]]) -> list[list[int]]:
    """Least cost from each state before some turns to each state after them."""
    after = [[0 if state == end else _FAR for end in range(4)] for state in range(4)]
    for turn in reversed(turns):
        now = [[_FAR] * 4 for _ in range(4)]
        # Inserted turns lead on to other states; more than three in a row only lead back.
        for _ in range(4):
            for state in range(4):
                for _, cost, used, to in _edits(turn, state):
                    now[state] = [min(known, cost + way) for known, way in zip(now[state], (after if used else now)[to])]
        after = now
    return after


def _repaired(turns: list[tuple[str, str]], places: list[int], audit: str, state: int) -> tuple[list[int], list[str]]:
    """For each turn of the repaired conversation its place before, or -1, and its new role, or nothing."""
    kept, roles, at = [], [], 0
    for edit in audit:
        if edit != DELETE:
            said = turns[at][0] if edit == KEEP else MISSING[state]
            kept.append(-1 if edit == INSERT else places[at])
            roles.append("" if edit == KEEP else ROLES[said])
            state = NEXT[state][said]
        at += edit != INSERT
    return kept, roles


def _by_rows(function: Callable[..., Iterator[tuple]], schema: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``function`` of one row's columns, giving rows of ``schema``, in the form that ``mapInPandas`` takes."""
    names = [c.split()[0] for c in schema.split(", ")]

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([out for row in batch.itertuples(index=False, name=None) for out in function(*row)], columns=names)

    return of_batches


def _crossings(conv_id, part, initials, faults) -> Iterator[tuple]:
    yield conv_id, part, [cost for row in crossing_costs(list(zip(initials, faults))) for cost in row]


def _prices_after(conv_id, parts, crossings) -> Iterator[tuple]:
    """The prices behind every part of one conversation."""
    after = AT_END
    for part, costs in zip(reversed(parts), reversed(crossings)):
        yield conv_id, part, after
        after = [min(int(cost) + price for cost, price in zip(costs[4 * state :], after)) for state in range(4)]


def _repairs(conv_id, part, first, last, after, initials, faults, places) -> Iterator[tuple]:
    """The repair of a part for every state that the parts before it may end in."""
    turns = list(zip(initials, faults))
    prices = _prices(turns, AT_END if after is None else [int(price) for price in after])
    counts = [sum(fault == kind for _, fault in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in FOLLOWING for (a, _), (b, _) in zip(turns, turns[1:]))
    for entry in range(4) if part != first else [START]:
        audit, end = _follow(turns, prices, entry, part == last)
        cost = prices[0][START] if part == first else 0
        edits = _repaired(turns, places, audit, entry)
        yield conv_id, part, entry, end, first == last, initials[0], initials[-1], *counts, illegal, cost, audit, *edits


def _ways(conv_id, options) -> Iterator[tuple]:
    """The state in which the repair of one conversation enters each part, and whether the turns at the seam are illegal neighbours."""
    state, before = START, None
    for option in options:
        if option["entry"] == state and option["part"] != before:
            seam = before is not None and closes + option["opens"] not in FOLLOWING
            yield conv_id, option["part"], state, int(seam)
            state, before, closes = option["end"], option["part"], option["closes"]


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored.  ``conversations`` may list more values of ``conv_id``, for
    conversations that lost all turns.  Turns are ordered by ``turn``, null
    first, then by role and text.  A null role or text is empty, and rows
    without a ``conv_id`` are left out.

    A turn is blank, or repeats an earlier one's role and text, or is truncated
    because its last character ends no sentence; the first that holds counts.
    A repaired conversation may open with a system turn, and then the user and
    the assistant take turns, the assistant last; it may also be empty.  Turns
    can be kept, deleted, given to the other speaker, or inserted without text.
    Blank and repeated turns have to go, and a truncated one costs extra if it
    stays.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the
    smallest and the largest; the number of turns that are ``blank``,
    ``duplicate`` and ``truncated``; ``illegal``, the neighbours whose roles
    cannot follow each other; and ``cost`` and ``audit``, the initials of the
    edits.  The repaired turns have ``conv_id``, ``step``, which orders them,
    ``role`` and ``text``.

    Turns are repaired in parts of at most ``part_turns``, so a conversation may
    have any number of them.  Where one is cut, the least costs across its parts
    give each part the prices behind it, and the result is that of the whole.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    texts = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Long texts would make the sample that ranges are cut by large.
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), F.xxhash64("text")]
    placed = number_rows(texts, [F.col(c) if isinstance(c, str) else c for c in order], "place")
    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated").otherwise("")
    content = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    marked = placed.select(
        "conv_id", "turn", "place", F.expr(f"(place - 1) div {part_turns}").alias("part"),
        F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), content.alias("content"),
    )
    listed = marked.select("conv_id", "turn", "part")
    if conversations is not None:
        listed = listed.unionByName(conversations.filter("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    known = listed.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.min("part").alias("first"), F.max("part").alias("last")
    )
    copied = marked.groupBy("conv_id", "content").agg(F.min("place").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    is_copy = (F.col("fault") != "blank") & (F.col("place") > F.col("original"))
    said = F.struct("place", "initial", F.when(is_copy, "duplicate").otherwise(F.col("fault")).alias("fault"))
    parts = (
        marked.join(copied, ["conv_id", "content"], "left")
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(said)).alias("said"))
        .join(known, "conv_id")
        .checkpoint()
    )
    # Few conversations are cut; each part of theirs is one row here.
    cut = parts.filter("first < last").select("conv_id", "part", "said.initial", "said.fault")
    crossings = cut.mapInPandas(_by_rows(_crossings, "conv_id, part, crossing"), "conv_id long, part long, crossing array<long>")
    in_order = F.sort_array(F.collect_list(F.struct("part", "crossing"))).alias("parts")
    after = crossings.groupBy("conv_id").agg(in_order).select("conv_id", "parts.part", "parts.crossing").mapInPandas(
        _by_rows(_prices_after, "conv_id, part, after"), "conv_id long, part long, after array<long>"
    )
    repairs = (
        parts.join(after, ["conv_id", "part"], "left")
        .select("conv_id", "part", "first", "last", "after", "said.initial", "said.fault", "said.place")
        .mapInPandas(_by_rows(_repairs, _REPAIR), _REPAIR)
        .checkpoint()
    )
    options = F.sort_array(F.collect_list(F.struct("part", "entry", "end", "opens", "closes"))).alias("options")
    ways = repairs.filter("not whole").groupBy("conv_id").agg(options).mapInPandas(
        _by_rows(_ways, "conv_id, part, entry, seam"), "conv_id long, part long, entry long, seam long"
    )
    chosen = repairs.join(ways, ["conv_id", "part", "entry"], "left").filter("whole or seam is not null")
    audits = F.array_join(F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], "")
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    illegal = F.sum(F.col("illegal") + F.coalesce("seam", F.lit(0))).alias("illegal")
    found = chosen.groupBy("conv_id").agg(*counts, illegal, F.sum("cost").alias("cost"), audits.alias("audit"))
    report = known.drop("first", "last").join(found, "conv_id", "left").na.fill(0).na.fill("")

    steps = chosen.select("conv_id", "part", F.posexplode(F.arrays_zip("places", "roles")).alias("at", "edit"))
    # A part has fewer than ten times as many turns after its repair as before.
    step = (F.col("part") * (10 * part_turns + 10) + F.col("at")).alias("step")
    edited = steps.select("conv_id", step, F.col("edit.places").alias("place"), F.col("edit.roles").alias("new_role"))
    repaired = edited.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "step",
        F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return report, repaired


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_conversations`` with ``repaired_sha256``, the checksum of the repaired ``role:text`` lines."""
    report, repaired = repair_conversations(turns, conversations)
    lines = repaired.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = joined_sha256(lines, "conv_id", "step", "line", "\n", "repaired_sha256")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return report.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
