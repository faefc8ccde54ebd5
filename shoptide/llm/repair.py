"""Conversation repair: the cheapest edits that give a conversation a sound structure.

A sound conversation is empty, or an optional system turn before pairs of a user
and an assistant turn. Turns may be kept, given another role or deleted, and
empty turns may be inserted, each at a cost.

The edits are found by interval parsing (Cocke, Younger, Kasami) with weights. A
symbol of the grammar stands for the way from one state of a conversation to
another, such as from "after a user turn" to "after an assistant turn", and a
rule joins two ways that meet: ``(p, q) -> (p, r) (r, q)``. A span of turns has
one cell per symbol: the least cost and the edits that reach it, the least in
character order among equals. Cells are built from single turns upwards, each
span from its two halves. Other ways to cut a span give the same cells, since
ways can be joined in any order, so the work grows with ``n log n``, not ``n^3``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide.llm.textblocks import SPACES, column

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"

#: States are the last role of a conversation so far: none, system, user, assistant. Initials lead from one to the next.
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SYMBOLS = [("", ""), ("", "s"), ("", "u"), ("", "a"), ("s", "s"), ("s", "u"), ("s", "a"), ("u", "u"), ("u", "a"), ("a", "u"), ("a", "a")]
RULES = {(p, q): [((p, r), (r, q)) for r in ("", "s", "u", "a") if (p, r) in SYMBOLS and (r, q) in SYMBOLS] for p, q in SYMBOLS}
ENDS = [("", ""), ("", "a")]

#: Least cost and its edits for each symbol that a span can be; symbols it cannot be are missing.
Cells = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together.

    Equal costs are settled by the edits alone. That holds for parts as for
    wholes: of two edit strings of one span and cost, neither starts the other,
    for the longer one would have more insertions and cost more.
    """
    out = {}
    for symbol, pairs in RULES.items():
        ways = [(left[a][0] + right[b][0], left[a][1] + right[b][1]) for a, b in pairs if a in left and b in right]
        if ways:
            out[symbol] = min(ways)
    return out


@cache
def inserted() -> Cells:
    """Cells of a place between turns: nothing, or inserted user and assistant turns."""
    cells: Cells = {(state, state): (0, "") for state in ("", "s", "u", "a")}
    cells |= {(p, q): (COSTS[INSERT], INSERT) for (p, initial), q in STEPS.items() if initial != "s"}
    while (longer := joined(cells, cells)) != cells:
        cells = longer
    return cells


@cache
def turn_cells(initial: str, fault: str) -> Cells:
    """Cells of one turn with any insertions around it."""
    cells: Cells = {(state, state): (COSTS[DELETE], DELETE) for state in ("", "s", "u", "a")}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for (p, wanted), q in STEPS.items():
            if wanted == initial:
                cells[p, q] = (COSTS[KEEP] + extra, KEEP)
            elif wanted != "s":
                cells[p, q] = min(cells.get((p, q), (99, "")), (COSTS[REROLE] + extra, REROLE))
    return joined(joined(inserted(), cells), inserted())


def cheapest_edits(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and edits for turns given as role initial and fault."""
    spans = [turn_cells(initial, fault) for initial, fault in turns] or [inserted()]
    while len(spans) > 1:
        spans = [joined(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return min(spans[0][end] for end in ENDS if end in spans[0])


def edited(turns: Iterable[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The ``role, text`` turns after the edits."""
    waiting, out, last = iter(turns), [], ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(waiting)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if last == "u" else "user"
        out.append({"role": role, "text": text})
        last = role[0]
    return out


@dataclass
class Faults:
    """Names each turn's first fault, in order of the turns."""

    seen: set[tuple[str, str]] = field(default_factory=set)

    def of(self, role: str, text: str) -> str:
        words = text.strip(SPACES.decode())
        again = (role, text) in self.seen
        self.seen.add((role, text))
        if not words:
            return BLANK
        if again:
            return DUPLICATE
        return SOUND if words[-1] in ".!?" else TRUNCATED


def repaired(rows: list[tuple]) -> dict:
    """Faults, edits and repaired turns of one conversation's ``(conv_id, turn, role, text)`` rows."""
    turns = [(role, text) for _, _, role, text in rows]
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    find = Faults()
    faults = [find.of(*turn) for turn in turns]
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(zip(initials, faults))
    return {
        "conv_id": rows[0][0],
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "turns": edited(turns, edits),
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
#: Characters of text in one batch of results.
BATCH_TEXT = 4_000_000


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, edits and repaired turns of every conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Returns ``conv_id``, the counts ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` (turns by first fault) and ``illegal`` (adjacent
    roles that may not follow each other), the ``cost`` and initials (``audit``)
    of the edits, and the repaired ``turns`` (``role, text``).

    Turns stand by ``turn``, nulls first, then by role and text. Null roles and
    texts count as one space, so such a turn needs a role or goes. An empty role
    is no role either. Rows without a ``conv_id`` form one conversation. Spark
    sorts the rows; a task holds one conversation at a time.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column(batch, name).to_pylist() for name in ("conv_id", "turn", "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, size = [], 0
        for _, conversation in groupby(rows(batches), key=itemgetter(0)):
            done.append(repaired(list(conversation)))
            size += sum(len(t["text"]) + 100 for t in done[-1]["turns"]) + 100
            if size > BATCH_TEXT:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    told = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = told.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, turns array<struct<role string, text string>>")
