"""Conversation repair against all possible edits. All turns are made up for the tests."""

import random
from itertools import product

from shoptide.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
PRICE = {"K": 0, "R": 2, "D": 3, "I": 2}


def fits(initials):
    """Whether role initials are sound, where ``?`` stands for user or assistant."""
    pairs = initials[1:] if initials[:1] == "s" else initials
    return initials == "" or (len(pairs) > 0 and len(pairs) % 2 == 0 and all(c in ("?", "ua"[i % 2]) for i, c in enumerate(pairs)))


def cheapest_of_all(turns):
    """Least cost and edits, found by trying every string of edits."""
    best = (99, "")
    for size in range(len(turns), 2 * len(turns) + 3):
        for edits in product("KRDI", repeat=size):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            cost, initials, waiting = 0, "", iter(turns)
            for edit in edits:
                cost += PRICE[edit]
                if edit == "I":
                    initials += "?"
                    continue
                initial, fault = next(waiting)
                if edit != "D":
                    cost += {"truncated": 1, "sound": 0}.get(fault, 99)
                    initials += initial if edit == "K" else "?"
            if cost <= best[0] and fits(initials):
                best = min(best, (cost, "".join(edits)))
    return best


def test_edits_are_the_cheapest_of_all():
    kinds = list(product("sua ", ("sound", "truncated", "blank")))
    assert repair.cheapest_edits([]) == (0, "")
    for size in (1, 2):
        for turns in product(kinds, repeat=size):
            assert repair.cheapest_edits(turns) == cheapest_of_all(turns)
    draw = random.Random(2)
    for _ in range(60):
        turns = [draw.choice(kinds[:8]) for _ in range(3)]
        assert repair.cheapest_edits(turns) == cheapest_of_all(turns)


def test_every_way_to_cut_a_span_gives_the_same_cells():
    draw = random.Random(3)
    for _ in range(40):
        turns = [repair.turn_cells(draw.choice("sua "), draw.choice(["sound", "truncated", "duplicate"])) for _ in range(7)]
        table = {(i, i + 1): cells for i, cells in enumerate(turns)}
        for size in range(2, 8):
            for i in range(8 - size):
                ways = [repair.joined(table[i, k], table[k, i + size]) for k in range(i + 1, i + size)]
                assert all(way == ways[0] for way in ways)
                table[i, i + size] = ways[0]


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 4, "assistant", "Hi."),
        (2, 1, "assistant", "Cut of"), (2, None, None, "x."), (2, 1, "assistant", None),
        (None, 5, "user", "a. " * 300_000), (None, 5, "", "b."),
    ]
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)).collect()}
    one, two, none = got[1], got[2], got[None]
    assert (one.gaps, one.duplicate, one.illegal, one.cost, one.audit) == (1, 1, 1, 3, "KKDK")
    assert [t.role for t in one.turns] == ["system", "user", "assistant"]
    assert (two.gaps, two.blank, two.truncated, two.illegal, two.cost, two.audit) == (0, 1, 1, 2, 6, "RDK")
    assert [tuple(t) for t in two.turns] == [("user", "x."), ("assistant", "Cut of")]
    assert (none.cost, none.audit, none.turns[1].text) == (4, "RR", "a. " * 300_000)
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversation(spark):
    rows = [(1, i, "user", f"turn {i}.", None) for i in range(20_000)]
    row = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.cost == 20_000 and len(row.turns) == 20_000 and row.audit == "KR" * 10_000
