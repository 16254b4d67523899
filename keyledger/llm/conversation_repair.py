"""Repair the structure of conversations with the fewest edits.

A repaired conversation may begin with a system turn; then user and assistant
take turns, the assistant last. A turn is kept, gets another role or is deleted, and
empty turns may be inserted. Only a turn's role and fault decide what that
costs, so a turn is one symbol, and equal symbols in a row form a run. A symbol's
transition is a small matrix from the role before it to the role after it; its
binary powers, kept between conversations, take the costs over a whole run at once.
Walking back through the runs and then forward gives the edits.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.operators.stored import stored

#: What a conversation has come to: nothing yet, or its last turn's role.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role that an inserted turn, or one with a changed role, gets.
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: A turn's first fault; turns with a fault from ``BLANK`` on must go.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
#: What edits cost, in the order of their letters, which decides between equally cheap ones.
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
NEVER = 1 << 60
#: Turns of one run whose costs are held at once, and conversations short enough to remember.
PIECE, SHORT = 1_024, 64

Costs = tuple[int, ...]


def kept(before: int, role: int) -> bool:
    """Whether a turn of ``role`` may follow as it is."""
    return role == DUE[before] or (before == START and role == SYSTEM)


def edits(before: int, symbol: int) -> list[tuple[str, int, int]]:
    """Letter, cost and role afterwards of each edit of one turn, by letter."""
    role, fault = divmod(symbol, 4)
    out = [("D", DELETE, before)]
    if fault < BLANK:
        if kept(before, role):
            out.append(("K", KEEP + (fault == TRUNCATED), role))
        out.append(("R", REROLE + (fault == TRUNCATED), DUE[before]))
    return out


def inserts(before: int) -> list[int]:
    """What it costs to come from one role to each other by insertions alone."""
    costs, cost, at = [NEVER] * 4, 0, before
    while costs[at] == NEVER:
        costs[at] = cost
        at, cost = DUE[at], cost + INSERT
    return costs


#: What insertions at the end cost.
END: Costs = tuple(min(inserts(s)[START], inserts(s)[ASSISTANT]) for s in range(4))


@functools.cache
def power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """The least costs between roles over ``2 ** exponent`` turns of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in range(4)) for t in range(4)) for s in range(4))
    rows = []
    for s in range(4):
        row = [NEVER] * 4
        for at, cost in enumerate(inserts(s)):
            for _, more, to in edits(at, symbol):
                row[to] = min(row[to], cost + more)
        rows.append(tuple(row))
    return tuple(rows)


def before_run(after: Costs, symbol: int, length: int) -> Costs:
    """The least costs from each role to the end, from those that hold ``length`` equal turns later."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            after = tuple(min(map(int.__add__, row, after)) for row in power(symbol, exponent))
    return after


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones the first in ASCII order.

    ``K`` keeps, ``R`` changes the role, ``D`` deletes, ``I`` inserts.
    """
    runs = [(symbol, sum(1 for _ in own)) for symbol, own in itertools.groupby(symbols)]
    ends = [END]
    for symbol, length in reversed(runs):
        ends.append(before_run(ends[-1], symbol, length))
    cost, state, letters = ends.pop()[START], START, []
    for symbol, length in runs:
        after = ends.pop()
        while length:
            piece = min(length, PIECE)
            length -= piece
            costs = [before_run(after, symbol, length)]
            for _ in range(piece):
                costs.append(before_run(costs[-1], symbol, 1))
            while len(costs) > 1:
                now, then = costs[-1], costs[-2]
                options = [(letter, then[to] + more, to) for letter, more, to in edits(state, symbol)]
                options.append(("I", now[DUE[state]] + INSERT, DUE[state]))
                letter, _, state = min(o for o in options if o[1] == now[state])
                letters.append(letter)
                if letter != "I":
                    costs.pop()
    while END[state]:
        letters.append("I")
        state = DUE[state]
    return cost, "".join(letters)


_remembered = functools.lru_cache(maxsize=100_000)(cheapest_edits)

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, position long, role string, text string, edit string, checksum string"


def _report(conv_id: int, symbols: bytes, first: int | None, last: int | None, turns: int) -> tuple:
    faults = [symbol % 4 for symbol in symbols]
    roles = [symbol // 4 for symbol in symbols]
    fine = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    illegal = sum(pair not in fine for pair in zip(roles, roles[1:]))
    cost, audit = (_remembered if len(symbols) <= SHORT else cheapest_edits)(symbols)
    gaps = last - first + 1 - turns if turns else 0
    return conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports of conversations whose turns come together and in order; holds a byte for each turn of one."""
    now, symbols, first, last, turns = None, bytearray(), None, None, 0
    for batch in batches:
        done = []
        for conv_id, turn, numbered, symbol in zip(batch.conv_id, batch.turn, batch.numbered, batch.symbol):
            if conv_id != now:
                if now is not None:
                    done.append(_report(now, bytes(symbols), first, last, turns))
                now, symbols, first, last, turns = conv_id, bytearray(), None, None, 0
            symbols.append(symbol)
            if numbered and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        yield pd.DataFrame(done, columns=[c.split()[0] for c in REPORT.split(", ")])
    if now is not None:
        yield pd.DataFrame([_report(now, bytes(symbols), first, last, turns)], columns=[c.split()[0] for c in REPORT.split(", ")])


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired turns of conversations, each of which begins with a row that has its ``audit``."""
    now, letters, state, position, digest, out = None, iter(""), START, 0, None, []

    def add(role: str, text: str, letter: str, to: int) -> None:
        nonlocal state, position
        digest.update(("\n" * (position > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        out.append((now, position, role, text, letter, digest.hexdigest()))
        state, position = to, position + 1

    def rest() -> str:
        """Insert turns up to the next edit of a given turn; its letter."""
        for letter in letters:
            if letter != "I":
                return letter
            add(NAMES[DUE[state]], "", letter, DUE[state])
        return ""

    for batch in batches:
        for conv_id, audit, role, text in zip(batch.conv_id, batch.audit, batch.role, batch.text):
            if audit is not None:
                rest()
                now, letters, state, position, digest = conv_id, iter(audit), START, 0, hashlib.sha256()
                continue
            letter = rest()
            if letter == "K":
                add(role, text, letter, ROLES[role[0]])
            elif letter == "R":
                add(NAMES[DUE[state]], text, letter, DUE[state])
        yield pd.DataFrame(out, columns=[c.split()[0] for c in TURNS.split(", ")])
        out.clear()
    rest()
    yield pd.DataFrame(out, columns=[c.split()[0] for c in TURNS.split(", ")])


@dataclass
class Repair:
    """``report`` has a row for each conversation, ``turns`` the repaired turns."""

    report: DataFrame
    turns: DataFrame


def _symbol(repeated: Column) -> Column:
    """Role and first fault of a turn as one number."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK)
        .when(repeated, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return role * 4 + fault


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Repair every conversation of ``turns`` (conv_id, turn, role, text).

    The report counts missing turn numbers (``gaps``), turns by their first
    fault (``blank``; ``duplicate``: role and text came before; ``truncated``: no mark
    ends the text) and neighbours whose roles don't belong together (``illegal``), and
    has ``cost`` and letters (``audit``) of the edits. Repaired turns have the
    ``edit`` that each stems from and a ``checksum`` (SHA-256) of all lines ``role:text`` up to them.

    Turns go by number, null ones first; equal numbers by role, then by a hash of the
    text. Null roles and texts are empty. ``conversations`` (conv_id) may name
    some without turns: they cost nothing. Rows without a conv_id are left out.

    A conversation's turns are read in order by one task, which holds a byte for each,
    as long as the audit itself, but never their texts.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    rows = rows.withColumn("mark", F.md5("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "mark"]
    same = Window.partitionBy("conv_id", "role", "mark").orderBy(F.col("turn").asc_nulls_first())
    symbols = (
        rows.withColumns({"symbol": _symbol(F.lit(False)), "again": _symbol(F.lit(True))})
        .drop("text")
        .repartition("conv_id")
        .withColumn("symbol", F.when(F.row_number().over(same) > 1, F.col("again")).otherwise(F.col("symbol")))
        .sortWithinPartitions("conv_id", *order)
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "symbol")
    )
    found = stored(symbols.mapInPandas(_audit, REPORT), "conversation_audits")
    plans = found.select("conv_id", "audit", *(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:]))
    repaired = (
        rows.select("conv_id", F.lit(None).cast("string").alias("audit"), *rows.columns[1:])
        .union(plans)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), *order)
        .select("conv_id", "audit", "role", "text")
        .mapInPandas(_apply, TURNS)
    )
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        found = every.join(found, "conv_id", "left").fillna(0).fillna("")
    return Repair(found, repaired)
