"""Repair of damaged conversations with the fewest changes.

A sound conversation is an optional system message followed by pairs of a user and an
assistant message. Every message of a damaged one is kept, given another role, or
deleted, and missing messages are inserted; the cheapest such edits are found by dynamic
programming over the messages and the four states a conversation can be in.

The messages of a conversation are streamed through one task in order, so a conversation
of any length needs little memory:

1. From the last message to the first, each step needs only the costs after it. It
   notes the best edit for every state in one byte. These bytes are written to the
   shared folder in blocks, beside the faults counted on the way. No text is moved for this.
2. From the first message to the last, the noted edits are followed and the repaired
   messages come out.

Messages are ordered by turn (null first), ties by role and then by a hash of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace, content_key

BLOCK = 1 << 16  # messages whose edits are written together
OUT_ROWS, OUT_CHARS = 4096, 1 << 22
RELABEL, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")

# States: nothing yet; after a system, a user, an assistant message.
_WANTED = ("user", "user", "assistant", "user")
_NEXT = (2, 2, 3, 2)
_AFTER_LAST = (0, 2 * INSERT, INSERT, 0)
_EDITS = "DIKR"  # delete, insert before, keep, relabel: the order in which equally cheap ones are preferred
_SOUND = ("su", "ua", "au")


@cache
def _step(after: tuple[int, ...], initial: str, unusable: bool, unfinished: bool) -> tuple[tuple[int, ...], int, int]:
    """Costs by state from this message on, less the smallest; the smallest; and the best edits in one byte.

    Only differences between the states matter further on, and these take few values.
    """
    options = []
    for state, rest in enumerate(after):
        cost = {"D": DELETE + rest}
        if not unusable:
            own = UNFINISHED if unfinished else 0
            cost["R"] = RELABEL + own + after[_NEXT[state]]
            if initial == _WANTED[state][0]:
                cost["K"] = own + after[_NEXT[state]]
            elif initial == "s" and state == 0:
                cost["K"] = own + after[1]
        options.append(cost)
    costs = [min(c.values()) for c in options]
    for _ in range(2):  # two insertions lead anywhere
        for state, cost in enumerate(options):
            cost["I"] = INSERT + costs[_NEXT[state]]
            costs[state] = min(cost.values())
    best = [min(e for e in cost if cost[e] == costs[state]) for state, cost in enumerate(options)]
    low = min(costs)
    return tuple(c - low for c in costs), low, sum(_EDITS.index(e) << 2 * state for state, e in enumerate(best))


class _Plan:
    """The best edits of one conversation, found from its last message to its first."""

    def __init__(self, conv):
        self.conv, self.costs, self.total = conv, _AFTER_LAST, 0
        self.codes, self.number, self.key = bytearray(), 0, None
        self.later = self.first_turn = self.last_turn = None
        self.turns = 0
        self.faults = dict.fromkeys(FAULTS, 0)

    def add(self, key: tuple, initial: str, blank: bool, repeated: bool, unfinished: bool) -> None:
        fault = "blank" if blank else "duplicate" if repeated else "truncated" if unfinished else None
        if fault:
            self.faults[fault] += 1
        if self.later is not None and initial + self.later not in _SOUND:
            self.faults["illegal"] += 1
        turn = key[0]
        if turn is not None and turn != self.first_turn:
            self.first_turn, self.turns = turn, self.turns + 1
            self.last_turn = turn if self.last_turn is None else self.last_turn
        self.costs, low, code = _step(self.costs, initial, blank or repeated, unfinished)
        self.total += low
        self.codes.append(code)
        self.later, self.key = initial, key

    def block(self, last: bool = False) -> tuple:
        """The edits noted since the last block, under the key of their first message."""
        if last and self.turns:
            self.faults["gaps"] = self.last_turn - self.first_turn + 1 - self.turns
        row = (self.conv, *self.key, self.number, bytes(reversed(self.codes)),
               self.total + self.costs[0] if last else None, list(self.faults.values()) if last else None)
        self.codes, self.number = bytearray(), self.number - 1
        return row


def _planned(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    plan, blocks, schema = None, [], None

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*blocks), schema)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([
            batch.schema.field("conv_id"), batch.schema.field("turn"), ("role", pa.string()), ("h1", pa.int64()),
            ("h2", pa.int64()), ("number", pa.int64()), ("codes", pa.binary()), ("cost", pa.int64()),
            ("faults", pa.list_(pa.int64()))])
        columns = (batch[c].to_pylist() for c in batch.schema.names)
        for conv, turn, role, h1, h2, blank, unfinished, repeated in zip(*columns):
            if plan is None or conv != plan.conv:
                if plan:
                    blocks.append(plan.block(last=True))
                plan = _Plan(conv)
            elif len(plan.codes) == block:
                blocks.append(plan.block())
            plan.add((turn, role, h1, h2), role[:1], blank, repeated, unfinished)
        if blocks:
            yield found()
            blocks = []
    if plan:
        blocks.append(plan.block(last=True))
        yield found()


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, edit, role, text) for every edit in order, then (conversation, None, cost, faults)."""
    conv, end, codes, at, state = None, None, b"", 0, 0

    def closed() -> Iterator[tuple]:
        missing = {1: 2, 2: 1}.get(state, 0)
        for role in ("user", "assistant")[2 - missing:]:
            yield conv, "I", role, ""
        yield conv, None, *end

    for batch in batches:
        for own, number, more, cost, faults, role, text in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "number", "codes", "cost", "faults", "role", "text"))):
            if more is not None:
                if cost is not None:  # the block with a conversation's first message
                    if end:
                        yield from closed()
                    conv, end, codes, at, state = own, (cost, faults), b"", 0, 0
                codes, at = codes[at:] + more, 0
                continue
            edit = None
            while edit is None or edit == "I":
                edit = _EDITS[codes[at] >> 2 * state & 3]
                if edit == "D":
                    yield conv, edit, role, text
                elif edit == "K":
                    yield conv, edit, role, text
                    state = 1 if role[:1] == "s" else _NEXT[state]
                else:
                    yield conv, edit, _WANTED[state], text if edit == "R" else ""
                    state = _NEXT[state]
            at += 1
    if end:
        yield from closed()


def _batched(rows: Iterator[tuple[tuple, int]], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from (row, its characters)."""
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    for row, size in rows:
        held.append(row)
        chars += size
        if len(held) == OUT_ROWS or chars > OUT_CHARS:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def _message_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
    place = 0
    for conv, edit, role, text in _repairs(batches):
        if edit is None:
            place = 0
        elif edit != "D":
            yield (conv, place, role, text, edit), len(text)
            place += 1


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int]]:
    digest, audit = hashlib.sha256(), bytearray()
    separator = ""
    for conv, edit, role, text in _repairs(batches):
        if edit is None:
            yield (conv, *text, role, audit.decode(), digest.hexdigest()), len(audit)
            digest, audit, separator = hashlib.sha256(), bytearray(), ""
            continue
        audit += edit.encode()
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"


def _stream(messages: DataFrame) -> DataFrame:
    """Messages of each conversation in order, the edits to apply ahead of them, one conversation after the other."""
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", *(k.alias(n) for k, n in zip(content_key(F.col("text")), ("h1", "h2"))))
    last = F.regexp_extract("text", "([^\\x20\\x09-\\x0D])[\\x20\\x09-\\x0D]*\\z", 1)
    same = Window.partitionBy("conv_id", "role", "h1", "h2").orderBy(F.asc_nulls_first("turn"))
    flags = (rows.select("conv_id", "turn", "role", "h1", "h2", (last == "").alias("blank"),
                         (~last.isin(".", "!", "?")).alias("unfinished"))
             .repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1))
    block = BLOCK
    backwards = [F.desc_nulls_last("turn"), *(F.desc(c) for c in ("role", "h1", "h2", "repeated"))]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    plans = Workspace(messages.sparkSession, "conversations").keep(
        flags.sortWithinPartitions("conv_id", *backwards).mapInArrow(
            lambda batches: _planned(batches, block), f"conv_id {types['conv_id']}, turn {types['turn']}, role string, h1 long, h2 long, "
                           "number long, codes binary, cost long, faults array<long>"))
    return (rows.withColumn("number", F.lit(1).cast("long")).unionByName(plans, allowMissingColumns=True)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "h1", "h2", "number"))


def _out(messages: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[tuple, int]]],
         columns: dict[str, pa.DataType], declared: str) -> DataFrame:
    conv = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            types = [first.schema.field("conv_id").type, *columns.values()]
            yield from _batched(rows(b for part in ([first], batches) for b in part), types, ["conv_id", *columns])
    return _stream(messages).mapInArrow(run, f"conv_id {conv}, {declared}")


def repaired_messages(messages: DataFrame) -> DataFrame:
    """The repaired conversations: one row (conv_id, place, role, text, edit) per message.

    ``messages`` has conv_id, turn (an integer), role and text; other columns are not read.
    ``edit`` is K for a message kept as it was, R for one with a new role, I for an inserted
    empty one. Blank messages and repeats of an earlier one are always deleted. A null text is
    blank, a null role has to be replaced, a null conv_id is a conversation like any other. A
    conversation without a usable message is repaired by deleting all it has.
    """
    types = {"place": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
    return _out(messages, _message_rows, types, "place long, role string, text string, edit string")


def repair_report(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of its repair, and what was done.

    ``gaps`` counts missing turns and ``illegal`` neighbours whose roles do not follow each other.
    A message counts once as ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (does
    not end in a full stop, exclamation or question mark). ``audit`` holds the edits in order, by their
    letters (D: deleted), the first in the alphabet of equally cheap ones; ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines. For input as for ``repaired_messages``.
    """
    types = {**dict.fromkeys([*FAULTS, "cost"], pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
    return _out(messages, _report_rows, types,
                ", ".join(f"{c} long" for c in (*FAULTS, "cost")) + ", audit string, repaired_sha256 string")
