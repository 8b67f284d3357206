"""Repair of conversations whose turns were lost, blanked, repeated, cut or given to the wrong role.

A conversation should read ``system? (user assistant)+``, or be empty. A
generalised LR parser reads its turns and follows every way to mend it at once:
keep a turn, give it another role, delete it, or insert an empty one. All ways
share a graph-structured stack. Each node is a turn read, with a link to the node
below it; nodes that expect the same roles next merge, and the cheapest way stays.

The costs of two tops differ by no more than it takes to get from one to the
other, or the dearer one is hopeless. So the ways soon have all but their last
turns in common, and those are handed out while the conversation is still being
read. A conversation of any length passes through one task in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}

#: What a turn that is cut off costs unless it is deleted.
TRUNCATED = 5

#: The grammar: what may follow each last role (by its initial, "" at the start), and where it may end.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

#: No top needs more to imitate another one: two turns inserted and one deleted.
WIDEST = 2 * COSTS[INSERT] + COSTS[DELETE]

#: Turns read between two looks at what all ways have in common.
SETTLE_EVERY = 200

BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"


class Edit(NamedTuple):
    action: str
    cost: int
    role: str
    text: str


class Node:
    """A top of the stack: the cheapest way to its grammar state, as a link below and the last edits."""

    __slots__ = ("below", "cost", "edits")

    def __init__(self, below: Node | None, cost: int, edits: tuple[Edit, ...]):
        self.below, self.cost, self.edits = below, cost, edits


def _openings(state: str) -> list[tuple[str, tuple[Edit, ...]]]:
    """States that inserting turns leads to, without coming back to one."""
    found, seen = [(state, ())], {state}
    for last, edits in found:
        for role in FOLLOWERS[last]:
            if role in NAMES and role not in seen:
                seen.add(role)
                found.append((role, (*edits, Edit(INSERT, COSTS[INSERT], NAMES[role], ""))))
    return found


_INSERTS = {state: _openings(state) for state in FOLLOWERS}


def _answers(state: str, role: str, text: str, fault: str | None) -> Iterator[tuple[str, Edit]]:
    """What can be done with a turn in a grammar state, and the state after it."""
    yield state, Edit(DELETE, COSTS[DELETE], role, text)
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED if fault == CUT else 0
    for follower in FOLLOWERS[state]:
        if role[:1] == follower:
            yield follower, Edit(KEEP, COSTS[KEEP] + more, role, text)
        elif follower in NAMES:
            yield follower, Edit(REROLE, COSTS[REROLE] + more, NAMES[follower], text)


def _best(ways: Iterator[tuple[str, int, Node, tuple[Edit, ...]]]) -> dict[str, Node]:
    """Merge ways to equal states by least cost, then least audit; the states come in the order of their audits.

    Each way names the rank of the audit that it goes on from. As every audit ends
    with the same turn, none begins another, and ranks settle their order.
    """
    least = {}
    for state, rank, below, edits in ways:
        key = (below.cost + sum(e.cost for e in edits), rank, "".join(e.action for e in edits))
        if state not in least or key < least[state][0]:
            least[state] = key, below, edits
    bound = min(key[0] for key, *_ in least.values()) + WIDEST
    ordered = sorted(least.items(), key=lambda item: item[1][0][1:])
    return {state: Node(below, key[0], edits) for state, (key, below, edits) in ordered if key[0] <= bound}


def _way(top: Node) -> list[Node]:
    nodes = []
    while top is not None:
        nodes.append(top)
        top = top.below
    return nodes[::-1]


def repair(turns: Iterator[tuple[str, str, str | None]]) -> Iterator[Edit]:
    """The cheapest edits that make a conversation of ``(role, text, fault)`` follow the grammar.

    Of equally cheap ones, those whose actions' letters come first in order.
    """
    tops = {"": Node(None, 0, ())}
    for n, (role, text, fault) in enumerate(turns, 1):
        tops = _best(
            (after, rank, top, (*inserts, edit))
            for rank, (state, top) in enumerate(tops.items())
            for opened, inserts in _INSERTS[state]
            for after, edit in _answers(opened, role, text, fault)
        )
        if n % SETTLE_EVERY == 0:
            ways = [_way(top) for top in tops.values()]
            shared = 0
            while all(len(way) > shared + 1 and way[shared] is ways[0][shared] for way in ways):
                yield from ways[0][shared].edits
                shared += 1
            for way in ways:
                way[shared].below = None
    closed = _best(
        ("", rank, top, inserts)
        for rank, (state, top) in enumerate(tops.items())
        for opened, inserts in _INSERTS[state]
        if opened in ENDS
    )
    for node in _way(closed[""]):
        yield from node.edits


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition and in order, with each one's first fault.

    Turns come by ``turn`` (NULL first), then by role and text. A NULL role or text
    counts as one space. ``fault`` is ``blank`` for a turn without text,
    ``duplicate`` if role and text were seen earlier in the conversation,
    ``truncated`` if the text ends without ``.``, ``!`` or ``?``, else NULL.
    """
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(last == "", BLANK).when(F.col("time") > 1, DUPLICATE).when(~last.isin(".", "!", "?"), CUT)
    return (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .withColumn("time", F.row_number().over(same))
        .withColumn("fault", fault)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "time")
        .drop("time")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id, place, action, cost, role, text``.

    Deleted turns stay in the list with action ``D``; the others, by ``place``,
    are the repaired conversation. An empty table gives an empty one.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "place", "action", "cost", "role", "text"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
        for conv_id, rows in _conversations(batches):
            held = []
            for place, edit in enumerate(repair(row[2:] for row in rows)):
                held.append((conv_id, place, *edit))
                if len(held) == 5000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                    held = []
            if held:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    return ordered_turns(turns).mapInArrow(
        work, "conv_id long, place long, action string, cost long, role string, text string"
    )


def _noted(rows: Iterator[tuple], notes: Counter) -> Iterator[tuple[str, str, str | None]]:
    """Pass turns on and note their faults, missing turn numbers and illegal neighbours."""
    before = last = None
    for _, turn, role, text, fault in rows:
        notes[fault] += 1
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            notes["illegal"] += 1
        if turn is not None and last is not None:
            notes["gaps"] += max(turn - last - 1, 0)
        before, last = role[:1], turn
        yield role, text, fault


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its cheapest repair does.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``: missing turn numbers, turns by their first fault (see
    :func:`ordered_turns`), neighbours whose roles can't follow each other, the
    repair's cost, its actions' letters in order, and the SHA-256 of the repaired
    ``role:text`` lines. Turns without a conversation's id are one conversation.
    """
    counts = ["gaps", BLANK, DUPLICATE, CUT, "illegal"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _conversations(batches):
            notes, audit, cost, digest = Counter(), [], 0, hashlib.sha256()
            line_end = b""
            for edit in repair(_noted(rows, notes)):
                audit.append(edit.action)
                cost += edit.cost
                if edit.action != DELETE:
                    digest.update(line_end + f"{edit.role}:{edit.text}".encode())
                    line_end = b"\n"
            row = [conv_id, *(notes[c] for c in counts), cost, "".join(audit), digest.hexdigest()]
            types = [pa.int64()] * 7 + [pa.string()] * 2
            yield pa.record_batch(
                [pa.array([v], t) for v, t in zip(row, types)], ["conv_id", *counts, "cost", "audit", "repaired_sha256"]
            )

    columns = ", ".join(f"{c} long" for c in ("conv_id", *counts, "cost"))
    return ordered_turns(turns).mapInArrow(work, f"{columns}, audit string, repaired_sha256 string")
