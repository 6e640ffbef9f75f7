"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Each turn can be kept (K, free), given the role
that fits (R, 1) or deleted (D, 2); a turn without text can be inserted
anywhere (I, 5). Blank and repeated turns must go, and a truncated turn that
stays costs 5 more. The cheapest edits are a shortest path over a lattice of
(turns read, role written last).

The path is found by an auction: it is extended along arcs that cost no more
than the drop of the node prices, and otherwise contracted after raising the
price of its end. The prices it ends with differ by exactly the cost along
every cheapest path, so those arcs are tight, and the trace takes the edit
that comes first in ASCII order among tight arcs that lead to the end. Long
conversations are cut into stretches that are priced from the last to the
first, so the time grows with the number of turns.

Conversations are streamed in order: a task holds one byte per turn of a
conversation, never its texts.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
NO_FAULT, IS_BLANK, IS_DUPLICATE, IS_TRUNCATED = range(4)
SYSTEM, USER, ASSISTANT, OTHER = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# States of the lattice are the role written last; OTHER stands for none yet.
START = OTHER
FITTING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STRETCH = 32
NEVER = 1 << 60

TURNS = "{id}, position long, turn long, role string, text string, edit string"
AUDITS = ("{id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def arcs(codes: bytes, leave: tuple[int, ...], last: bool, place: int, state: int) -> list[tuple[int, str, tuple[int, int]]]:
    """Edits possible after ``place`` turns of a stretch: cost, letter and next node; (-1, 0) is the way out."""
    role = FITTING[state]
    found = []
    if place == len(codes):
        if leave[state] < NEVER:
            found.append((leave[state], "", (-1, 0)))
    else:
        fault, initial = divmod(codes[place], 4)
        found.append((DELETE, "D", (place + 1, state)))
        if fault in (NO_FAULT, IS_TRUNCATED):
            extra = TRUNCATED if fault == IS_TRUNCATED else 0
            found.append((REROLE + extra, "R", (place + 1, role)))
            if initial == role or (initial == SYSTEM and state == START):
                found.append((KEEP + extra, "K", (place + 1, initial)))
    if place < len(codes) or last:
        found.append((INSERT, "I", (place, role)))
    return found


class Auction:
    """Cheapest ways through one stretch of a conversation, given what leaving it in each state costs."""

    def __init__(self, codes: bytes, leave: tuple[int, ...], last: bool):
        self.base = min(leave)
        leave = tuple(cost if cost == NEVER else cost - self.base for cost in leave)
        self.arcs = functools.cache(functools.partial(arcs, codes, leave, last))
        self.prices: dict[tuple[int, int], int] = {}

    def cost(self, state: int) -> int:
        """Cost from the start of the stretch in ``state`` to the end of the conversation."""
        prices, path = self.prices, [(0, state)]
        while path[-1] != (-1, 0):
            node = path[-1]
            cost, after = min((cost + prices.get(after, 0), after) for cost, _, after in self.arcs(*node))
            if prices.get(node, 0) < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(after)
        return prices.get((0, state), 0) + self.base

    def tight(self, node: tuple[int, int]) -> list[tuple[str, tuple[int, int]]]:
        price = self.prices.get(node, 0)
        return sorted((letter, after) for cost, letter, after in self.arcs(*node)
                      if price == cost + self.prices.get(after, 0))

    def trace(self, state: int) -> tuple[str, int]:
        """The cheapest edits that come first in ASCII order, and the state they leave in."""
        self.cost(state)
        path, letters, dead = [(0, state)], [], set()
        while True:
            onward = next(((letter, after) for letter, after in self.tight(path[-1]) if after not in dead), None)
            if onward is None:  # tight arcs can end before the way out
                dead.add(path.pop())
                letters.pop()
            elif onward[1] == (-1, 0):
                return "".join(letters), path[-1][1]
            else:
                letters.append(onward[0])
                path.append(onward[1])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; each turn's code is 4 times its fault plus its role."""
    starts = range(0, max(1, len(codes)), STRETCH)
    leave = [(NEVER, NEVER, 0, 0)]  # a conversation may end after an assistant's turn or stay empty
    for start in reversed(starts[1:]):
        auction = Auction(codes[start:start + STRETCH], leave[-1], len(leave) == 1)
        leave.append(tuple(auction.cost(state) for state in range(4)))
    cost, state, letters = None, START, []
    for start in starts:
        after = leave.pop()
        auction = Auction(codes[start:start + STRETCH], after, not leave)
        cost = auction.cost(state) if cost is None else cost
        part, state = auction.trace(state)
        letters.append(part)
    return cost, "".join(letters)


remembered_edits = functools.lru_cache(100_000)(cheapest_edits)


@dataclass
class Audit:
    """What a conversation's turns say before their texts are read."""

    conversation: object
    codes: bytearray
    gaps: int = 0
    illegal: int = 0
    turn: int | None = None

    def add(self, turn: int | None, role: int, fault: int) -> None:
        if turn is not None:
            self.gaps += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        if self.codes and (self.codes[-1] % 4, role) not in SOUND_PAIRS:
            self.illegal += 1
        self.codes.append(4 * fault + role)

    def faults(self) -> list[int]:
        return [sum(self.codes.count(4 * fault + role) for role in range(4)) for fault in (IS_BLANK, IS_DUPLICATE, IS_TRUNCATED)]


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each conversation its audit, cost and edits, then its repaired turns (turn, role, text, edit), then None."""
    audit, edits, written, pending = None, None, START, ""

    def inserted(letter: str) -> Iterator[tuple]:
        """Turns inserted before the next turn that is read; ``letter`` is the first edit not yet applied."""
        nonlocal written, pending
        while letter == "I":
            written = FITTING[written]
            yield None, "user" if written == USER else "assistant", "", "I"
            letter = next(edits, "")
        pending = letter

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("conversation", "texts", "turn", "role", "fault", "text")]
        for conversation, texts, turn, role, fault, text in zip(*columns, strict=True):
            initial = ROLES.get(role[:1], OTHER)
            if not texts:
                if audit is None or edits is not None:
                    if audit is not None:
                        yield from inserted(pending)
                        yield None
                    audit, edits = Audit(conversation, bytearray()), None
                audit.add(turn, initial, fault)
                continue
            if edits is None:
                codes = bytes(audit.codes)
                cost, letters = remembered_edits(codes) if len(codes) <= STRETCH else cheapest_edits(codes)
                yield audit, cost, letters
                edits, written = iter(letters), START
                pending = next(edits, "")
            yield from inserted(pending)
            if pending == "R":
                written = FITTING[written]
                yield turn, "user" if written == USER else "assistant", text, "R"
            elif pending == "K":
                written = initial
                yield turn, role, text, "K"
            pending = next(edits, "")
    if audit is not None:
        yield from inserted(pending)
        yield None


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of up to 10,000 rows and about ``size`` characters."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 10_000 or length > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                             schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                         schema=schema)


def turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conversation, position = None, 0
    for item in repairs(batches):
        if item is None:
            continue
        if isinstance(item[0], Audit):
            conversation, position = item[0].conversation, 0
        else:
            yield conversation, position, *item
            position += 1


def audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    row, digest, started = (), None, False
    for item in repairs(batches):
        if item is None:
            yield *row, digest.hexdigest()
        elif isinstance(item[0], Audit):
            audit, cost, letters = item
            row = (audit.conversation, audit.gaps, *audit.faults(), audit.illegal, cost, letters)
            digest, started = hashlib.sha256(), False
        else:
            digest.update(("\n" * started + f"{item[1]}:{item[2]}").encode())
            started = True


def streamed(conversations: DataFrame, id_col: str) -> DataFrame:
    """Turns with their faults, each conversation in one run: first all turns without texts, then again with texts.

    Turns go by number, those without a number first, and by role and text
    where numbers repeat.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = (conversations.select(F.col(id_col).alias("conversation"), F.col("turn").cast("long").alias("turn"),
                                 role.alias("role"), text.alias("text")).repartition("conversation"))
    place = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rest = F.rtrim("text", F.lit(BLANK))
    fault = (F.when(rest == "", IS_BLANK).when(F.row_number().over(same) > 1, IS_DUPLICATE)
             .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), IS_TRUNCATED).otherwise(NO_FAULT))
    return (rows.withColumn("fault", fault).withColumn("place", F.row_number().over(place))
            .withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True))))
            .sortWithinPartitions("conversation", "texts", "place")
            .select("conversation", "texts", "turn", "role", "fault", F.when(F.col("texts"), F.col("text")).alias("text")))


def mapped(conversations: DataFrame, id_col: str, rows, columns: str) -> DataFrame:
    kind = conversations.select(F.col(id_col)).schema[0].dataType.simpleString()
    schema = conversations.sparkSession.createDataFrame([], columns.format(id=f"`{id_col}` {kind}"))
    arrow = schema.toArrow().schema
    return streamed(conversations, id_col).mapInArrow(lambda batches: in_batches(rows(batches), arrow), schema.schema)


def repaired_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of every conversation after repair, by ``position``, with the edit that each went through.

    Reads columns ``turn``, ``role`` and ``text``; others are ignored. A null
    role or text counts as one blank. Inserted turns have no number.
    """
    return mapped(conversations, id_col, turn_rows, TURNS)


def repair_audits(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits with their cost, and a digest of the repaired turns.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` turns by their first fault, and
    ``illegal`` neighbouring turns whose roles don't follow each other in a
    sound conversation. The digest covers ``role:text`` lines. Nulls are
    treated as in ``repaired_turns``; an empty table gives no rows.
    """
    return mapped(conversations, id_col, audit_rows, AUDITS)
