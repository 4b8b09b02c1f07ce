"""Repairs the structure of conversations with as few changes as possible.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Turns may be kept (K), given another role (R) or
deleted (D), and empty turns may be inserted (I); each edit has a cost, and
blank or repeated turns must go.

The cheapest edits are a lightest derivation in a hypergraph.  An item is a
place in the conversation with the kind of turn before it, and stands for
everything from there to the end.  A deduction joins a finished item with an
edit of the turn before it and yields an earlier item.  An agenda pops items by
cost; as no edit lowers it, a popped item is final, and the search ends when
the item of the whole conversation is popped.  Of equally cheap edits, those
that come first in the alphabet win: deductions of one item differ in their
first letter, so that letter alone decides.

Only a byte per turn is needed to choose the edits.  Texts are shuffled once, to
be written in order, and pass by one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns whose items are on the agenda at once.
BLOCK = 4096

_SPACE = " \t\n\x0b\f\r"
# A turn's code is 4 times its role's place among these initials, plus its fault.
_INITIALS = "sua"
_SOUND, _BLANK, _REPEATED, _CUT = range(4)
# What came before: nothing yet, a system, a user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
_BEFORE = ((), (), (_NOTHING, _SYSTEM, _ASSISTANT), (_USER,))
# After a kept turn of each initial, and what may come before it.
_KEPT = (_SYSTEM, _USER, _ASSISTANT, None)
_KEPT_AFTER = ((_NOTHING,), _BEFORE[_USER], _BEFORE[_ASSISTANT], ())
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


def _derive(codes: bytes, ahead: Sequence[int | None], goals: Sequence[int]) -> tuple[list[int | None], bytearray]:
    """Costs of the items at the first turn, and the best edit at every item (0: none).

    ``ahead`` has the costs of the items behind the last turn; the search ends
    when those of ``goals`` are final at the first.
    """
    size = len(codes)
    agenda = [(cost, 0, 0, size, state) for state, cost in enumerate(ahead) if cost is not None]
    agenda.sort()
    final: list[int | None] = [None] * (4 * size + 4)
    edits = bytearray(4 * size + 4)
    open_goals = len(goals)
    while open_goals:
        # Of equal costs, later turns come first: only keeping a turn costs nothing.
        cost, used, edit, at, state = heappop(agenda)
        item = 4 * at + state
        if final[item] is not None:
            continue
        final[item], edits[item] = cost, edit
        open_goals -= at == 0 and state in goals
        for before in _BEFORE[state]:
            heappush(agenda, (cost + INSERT, used, 73, at, before))
        if at:
            initial, fault = divmod(codes[at - 1], 4)
            heappush(agenda, (cost + DELETE, used + 1, 68, at - 1, state))
            if fault in (_SOUND, _CUT):
                more = cost + (TRUNCATED if fault == _CUT else 0)
                for before in _BEFORE[state]:
                    heappush(agenda, (more + REROLE, used + 1, 82, at - 1, before))
                if _KEPT[initial] == state:
                    for before in _KEPT_AFTER[initial]:
                        heappush(agenda, (more, used + 1, 75, at - 1, before))
    return final[:4], edits


def _cheapest(codes: bytes) -> tuple[int, str]:
    costs: Sequence[int | None] = (0, None, None, 0)
    blocks = []
    for start in reversed(range(0, max(1, len(codes)), BLOCK)):
        part = codes[start : start + BLOCK]
        costs, edits = _derive(part, costs, (_NOTHING,) if start == 0 else range(4))
        blocks.append((part, edits))
    state, audit = _NOTHING, bytearray()
    for part, edits in reversed(blocks):
        at = 0
        while edit := edits[4 * at + state]:
            audit.append(edit)
            if edit == 75:
                state = _KEPT[part[at] // 4]
            elif edit != 68:
                state = _FOLLOWS[state]
            at += edit != 73
    return costs[_NOTHING], audit.decode()


_cheapest_of_short = lru_cache(1 << 16)(_cheapest)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as its turns' codes."""
    return (_cheapest_of_short if len(codes) <= 16 else _cheapest)(codes)


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Rows of a conversation in one partition, in the order of their turns."""
    return rows.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "mark")


def _parts(conversation: str, turn: str, role: str, text: str) -> list[Column]:
    said = F.coalesce(F.col(text), F.lit(""))
    return [F.col(conversation).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.unhex(F.md5(said)).alias("mark"), said.alias("text")]


def plan_repairs(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, what is wrong with it, and the cheapest repair.

    ``gaps`` counts the numbers missing between the first and last turn.  Each
    turn counts for its first fault only: ``blank``, ``duplicate`` (role and text
    as in an earlier turn) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end).
    ``illegal`` counts neighbours whose roles can't follow each other.  ``cost``
    and ``audit`` (one letter per edit, in order) describe the repair.

    Turns without a number come first, and turns of one number go by role.  A
    null text counts as empty, a role that is null or unknown can't be kept.
    Rows without a conversation id form one conversation.  Other columns are
    left out.
    """
    trimmed = F.rtrim("text", F.lit(_SPACE))
    cut = ~F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    rows = turns.select(*_parts(conversation, turn, role, text)).select("conv", "turn", "role", "mark", (trimmed == "").alias("blank"), cut.alias("cut"))
    same = Window.partitionBy("conv", "role", "mark").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("again", F.row_number().over(same) > 1)
    fault = F.when(F.col("blank"), _BLANK).when(F.col("again"), _REPEATED).when(F.col("cut"), _CUT).otherwise(_SOUND)
    initial = F.lit(len(_INITIALS))
    for place, letter in enumerate(_INITIALS):
        initial = F.when(F.col("role").startswith(letter), place).otherwise(initial)
    coded = _ordered(rows.select("conv", "turn", "role", "mark", (4 * initial + fault).alias("code"))).select("conv", "turn", "code")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([T.StructField(conversation, coded.schema["conv"].dataType), *(T.StructField(name, T.LongType()) for name in counts), T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(schema)
    shown = bytes((_INITIALS + "?").encode()[min(code // 4, 3)] for code in range(256))

    def summary(key: object, codes: bytes, first: int | None, last: int | None, numbers: int) -> tuple:
        faults = [sum(codes.count(4 * initial + fault) for initial in range(4)) for fault in (_BLANK, _REPEATED, _CUT)]
        roles = codes.translate(shown)
        illegal = len(codes) - 1 - roles.count(b"su") - roles.count(b"ua") - roles.count(b"au")
        gaps = 0 if first is None else min(last - first + 1 - numbers, (1 << 63) - 1)
        return key, gaps, *faults, illegal, *cheapest_edits(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, codes, first, last, numbers = None, bytearray(), None, None, 0
        for batch in batches:
            done = []
            for conv, number, code in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != key and codes:
                    done.append(summary(key, bytes(codes), first, last, numbers))
                    codes, first, last, numbers = bytearray(), None, None, 0
                key = conv
                codes.append(code)
                if number is not None and number != last:
                    first, last, numbers = (number if first is None else first), number, numbers + 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), arrow.types)], schema=arrow)
        if codes:
            done = [summary(key, bytes(codes), first, last, numbers)]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*done), arrow.types)], schema=arrow)

    return coded.mapInArrow(run, schema)


def repair(turns: DataFrame, plans: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns that remain after the edits of ``plan_repairs``: conversation, ``position`` from 0, role and text.

    Rows of a conversation lie together and in order.  Conversations that lose
    all their turns have no rows.
    """
    rows = turns.select(*_parts(conversation, turn, role, text), F.lit(None).cast("string").alias("audit"))
    heads = plans.select(F.col(conversation).alias("conv"), "audit")
    both = _ordered(rows.unionByName(heads, allowMissingColumns=True).withColumn("head", F.col("audit").isNull()), "head")
    schema = T.StructType([T.StructField(conversation, both.schema["conv"].dataType), T.StructField("position", T.LongType()), T.StructField(role, T.StringType()), T.StructField(text, T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, state, position = None, "", 0, _NOTHING, 0
        out: list[tuple] = []

        def add(name: str, value: str) -> None:
            nonlocal state, position
            out.append((key, position, name, value))
            state, position = _KEPT[_INITIALS.index(name[0])], position + 1

        def insert() -> None:
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                add(_ROLES[_FOLLOWS[state]], "")
                at += 1

        for batch in batches:
            for conv, name, value, head in zip(*(column.to_pylist() for column in batch.columns)):
                if head is not None:
                    insert()
                    key, audit, at, state, position = conv, head, 0, _NOTHING, 0
                    continue
                insert()
                if audit[at] != "D":
                    add(name if audit[at] == "K" else _ROLES[_FOLLOWS[state]], value)
                at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), arrow.types)], schema=arrow)
                out.clear()
        insert()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), arrow.types)], schema=arrow)

    return both.select("conv", "role", "text", "audit").mapInArrow(run, schema)


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, over the rows of ``repair`` as they lie."""
    kind = repaired.schema[0]
    schema = T.StructType([kind, T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if position == 0:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = conv, hashlib.sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*done), arrow.types)], schema=arrow)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([key], arrow.types[0]), pa.array([state.hexdigest()])], schema=arrow)

    return repaired.mapInArrow(run, schema)
