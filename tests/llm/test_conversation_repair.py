"""Repaired conversations against a search over all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from keyledger.llm.conversation_repair import BLANK, DUPLICATE, SOUND, TRUNCATED, cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, mark int"
INITIALS = "-sua"


def search(symbols: list[tuple[str, int]]) -> tuple[int, str]:
    """Dijkstra's search over edits; the first repair taken is the cheapest and, of those, the first in ASCII order."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if len(roles) < 2 * len(symbols) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(symbols):
            role, fault = symbols[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if fault in (SOUND, TRUNCATED):
                more = fault == TRUNCATED
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, roles + new))


def test_edits_equal_a_search_over_all():
    rng = random.Random(2)
    for _ in range(400):
        own = [(rng.choice("ssuuuaaa-"), rng.choice([SOUND] * 5 + [TRUNCATED, BLANK, DUPLICATE])) for _ in range(rng.randrange(6))]
        own = [pair for pair in own for _ in range(rng.choice([1, 1, 1, 2]))][:6]
        assert cheapest_edits(bytes(INITIALS.index(r) * 4 + f for r, f in own)) == search(own), own


def test_long_runs_cost_what_single_turns_cost():
    user, system = 2 * 4 + SOUND, 4 + SOUND
    cost, audit = cheapest_edits(bytes([system, *[user] * 5_001]))
    assert cost == 2 * 2_501 and audit[0] == "K" and len(audit) >= 5_002
    assert cheapest_edits(b"") == (0, "")


def test_repair_of_a_table(spark):
    say = lambda i: f"Turn {i} says this."
    rows = [
        (1, 0, "system", say(0)), (1, 1, "user", say(1)), (1, 3, "assistant", say(2)), (1, 3, "assistant", say(2)),
        (2, None, "user", "no end"), (2, 5, "user", " \n"), (2, 6, None, None),
        (3, 1, "assistant", say(1)),
        (None, 1, "user", say(1)),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    names = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,), (None,)], "conv_id long")
    repair = repair_conversations(table, names)
    report = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    assert report == {
        1: (1, 0, 1, 0, 1, 3, "KKKD"), 2: (0, 2, 0, 1, 2, 9, "DDD"), 3: (0, 0, 0, 0, 0, 2, "IK"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    turns = {(r.conv_id, r.position): r for r in repair.turns.collect()}
    lines = [f"{turns[1, i].role}:{turns[1, i].text}" for i in range(3)]
    assert lines == [f"system:{say(0)}", f"user:{say(1)}", f"assistant:{say(2)}"]
    assert turns[1, 2].checksum == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert (turns[3, 0].role, turns[3, 0].text, turns[3, 0].edit) == ("user", "", "I") and len(turns) == 5
    nothing = repair_conversations(table.limit(0), names.limit(0))
    assert nothing.report.count() == nothing.turns.count() == 0


def test_conversations_longer_than_a_batch(spark):
    """One conversation with most of the turns, whose roles alternate, and a lost answer."""
    turns = spark.range(30_001).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('No ', id, '.') as text"
    )
    repair = repair_conversations(turns)
    (row,) = repair.report.collect()
    assert row.cost == 2 and row.audit == "K" * 30_001 + "I"
    assert repair.turns.count() == 30_002
