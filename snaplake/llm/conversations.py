"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn. Each stored turn is kept, given another role or deleted, and
missing turns are inserted without text. Where a turn may go next depends on
four states only: nothing yet, after the system, after the user, after the
assistant.

Hirschberg's method finds the cheapest edits in memory that grows with the
length alone. Costs from the start and costs from the end, one for each
state, meet in the middle; the best crossing splits the conversation, and
each half is solved in the same way. A long conversation is first split like
this at fixed places, so several tasks work on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake import session
from snaplake.operators.ranges import partition_count

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLED, DELETED, INSERTED, CUT_SHORT = 1, 2, 5, 5

# Turns solved in one go are at most 2 ** BLOCK.
BLOCK = 12

_BLANKS = " \t\n\x0b\x0c\r"
_INITIALS = "sua"
_STATES = range(4)
_START, _SYSTEM, _USER, _ASSISTANT = _STATES
# The one role that can be inserted in each state, and the state after it.
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
# What completes a conversation that ends in each state.
_ENDINGS = ("", INSERT * 2, INSERT, "")
_MUST_GO = 8
_NAMES = {"u": "user", "a": "assistant"}


def _options(kind: int) -> list[list[tuple[int, str] | None]]:
    """Cheapest ``(cost, edits)`` that lead from each state to each other one over a turn; ties go to the least text.

    ``kind`` is the place of the role's initial in ``sua`` (3: another role),
    plus 4 for a turn that is cut short, or ``_MUST_GO``.
    """
    table: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in _STATES]

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        known = table[before][after]
        table[before][after] = min(known, (cost, edits)) if known else (cost, edits)

    for before in _STATES:
        state = before
        for inserted in range(4):
            cost, edits = inserted * INSERTED, INSERT * inserted
            offer(before, state, cost + DELETED, edits + DELETE)
            role, after = _NEXT[state]
            if kind != _MUST_GO:
                short = CUT_SHORT * (kind // 4)
                own = (_INITIALS + "?")[kind % 4]
                if own == role:
                    offer(before, after, cost + short, edits + KEEP)
                else:
                    offer(before, after, cost + short + REROLED, edits + REROLE)
                if own == "s" and state == _START:
                    offer(before, _SYSTEM, cost + short, edits + KEEP)
            state = after
    return table


_TABLE = [_options(kind) for kind in range(_MUST_GO + 1)]


def _forward(kinds: bytes, start: int) -> list[tuple[int, int] | None]:
    """For each state after the turns, the least cost from ``start`` and the rank of its edits' text among the four.

    Edits for the same turns never begin with one another, so the rank of a
    longer text follows from the rank before it and the edits added.
    """
    now: list[tuple[int, int] | None] = [None] * 4
    now[start] = (0, 0)
    for kind in kinds:
        table = _TABLE[kind]
        best = []
        for after in _STATES:
            ways = [(old[0] + step[0], old[1], step[1]) for old, row in zip(now, table) if old and (step := row[after])]
            best.append(min(ways) if ways else None)
        order = sorted(x[1:] for x in best if x)
        now = [x and (x[0], order.index(x[1:])) for x in best]
    return now


def _backward(kinds: bytes, end: int) -> list[int | None]:
    """For each state before the turns, the least cost to reach ``end``."""
    now: list[int | None] = [None] * 4
    now[end] = 0
    for kind in reversed(kinds):
        table = _TABLE[kind]
        now = [min((step[0] + c for step, c in zip(row, now) if step and c is not None), default=None) for row in table]
    return now


def _edits(kinds: bytes, start: int, end: int) -> list[str]:
    """The cheapest edits of each turn, of equally cheap ones the least text."""
    if len(kinds) == 1:
        return [_TABLE[kinds[0]][start][end][1]]
    middle = len(kinds) // 2
    ahead, behind = _forward(kinds[:middle], start), _backward(kinds[middle:], end)
    crossing = min((f[0] + b, f[1], state) for state, (f, b) in enumerate(zip(ahead, behind)) if f and b is not None)[2]
    return _edits(kinds[:middle], start, crossing) + _edits(kinds[middle:], crossing, end)


def _last_state(reached: list[tuple[int, int] | None]) -> int:
    return min((r[0] + INSERTED * len(_ENDINGS[s]), r[1], s) for s, r in enumerate(reached) if r)[2]


@lru_cache(1 << 12)
def _solved(kinds: bytes, start: int, end: int | None) -> tuple[str, ...]:
    """Edits of each turn; without an ``end``, also those that complete the conversation."""
    if end is not None:
        return tuple(_edits(kinds, start, end))
    end = _last_state(_forward(kinds, start))
    edits = _edits(kinds, start, end)
    edits[-1] += _ENDINGS[end]
    return tuple(edits)


_PLACE = "conv_id long, _place long"


def _by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """Rows sorted by block and place, one conversation's share of a block at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, part in groupby(rows, lambda r: (r["_block"], r["conv_id"])):
        yield key, list(part)


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and ranks from every state to every other, over one block of a conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("_block", pa.int64()), ("_costs", pa.list_(pa.int64())), ("_ranks", pa.list_(pa.int64()))])
    for (block, conversation), part in _by_part(batches):
        kinds = bytes(r["_kind"] for r in part)
        reached = [x for start in _STATES for x in _forward(kinds, start)]
        row = {"conv_id": conversation, "_block": block, "_costs": [x and x[0] for x in reached], "_ranks": [x and x[1] for x in reached]}
        yield pa.RecordBatch.from_pylist([row], schema)


def _meet(blocks: pa.Table) -> pa.Table:
    """The states in which one conversation enters and leaves each of its blocks."""
    rows = sorted(blocks.to_pylist(), key=lambda r: r["_block"])
    now: list[tuple[int, int] | None] = [(0, 0), None, None, None]
    origins = []
    for row in rows:
        best = []
        for after in _STATES:
            ways = [
                (old[0] + row["_costs"][4 * s + after], old[1], row["_ranks"][4 * s + after], s)
                for s, old in enumerate(now)
                if old and row["_costs"][4 * s + after] is not None
            ]
            best.append(min(ways) if ways else None)
        order = sorted(x[1:3] for x in best if x)
        now = [x and (x[0], order.index(x[1:3])) for x in best]
        origins.append([x and x[3] for x in best])
    state = _last_state(now)
    out = []
    for at in reversed(range(len(rows))):
        out.append({"conv_id": rows[at]["conv_id"], "_block": rows[at]["_block"], "_enter": origins[at][state], "_leave": state, "_ends": at == len(rows) - 1})
        state = origins[at][state]
    schema = pa.schema([("conv_id", pa.int64()), ("_block", pa.int64()), ("_enter", pa.int32()), ("_leave", pa.int32()), ("_ends", pa.bool_())])
    return pa.Table.from_pylist(out, schema)


def _repairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every turn, with the roles they give to the turn itself and to turns inserted around it."""
    names = ["conv_id", "_place", "edits", "_before", "_own", "_after"]
    schema = pa.schema([(n, pa.int64() if n in names[:2] else pa.string()) for n in names])
    held = []
    for (_, conversation), part in _by_part(batches):
        enter, leave = part[0]["_enter"], part[0]["_leave"]
        kinds = bytes(r["_kind"] for r in part)
        edits = list(_solved(kinds, enter or _START, leave))
        if part[0]["_ends"]:
            edits[-1] += _ENDINGS[leave]
        state = enter or _START
        for row, own in zip(part, edits):
            around, role = ["", ""], ""
            for edit in own:
                if edit == DELETE:
                    around[1:], role = [""], "D"
                elif edit == KEEP and row["_kind"] % 4 == 0 and state == _START:
                    role, state = KEEP, _SYSTEM
                else:
                    given, state = _NEXT[state]
                    if edit == INSERT:
                        around[bool(role)] += given
                    else:
                        role = KEEP if edit == KEEP else given
            held.append((conversation, row["_place"], own, around[0], role, around[1]))
        if len(held) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _stored(rows: DataFrame, label: str) -> DataFrame:
    folder = session.run_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Every turn of ``conversations`` (conv_id, turn, role, text) with its ``fault`` and what becomes of it.

    Turns are ordered by ``turn`` (nulls first), then role and text; a null
    role or text reads as one space. Rows without a ``conv_id`` are left out. Faults are, the first that
    applies: ``blank`` (nothing but white space), ``duplicate`` (role and text
    stand earlier in the conversation) and ``truncated`` (does not end in a
    full stop, question or exclamation mark). The first two are always deleted.

    ``edits`` has a letter for each edit: K keeps the turn, R changes its role,
    D deletes it and I inserts an empty one. Over a conversation they cost the
    least possible, at 1 for R, 2 for D, 5 for I and 5 for a truncated turn
    that stays; equally cheap ones are settled by the least text. ``lines`` are the turns
    that take the row's place. Sorting by ``conv_id`` and ``place`` gives the order.
    """
    spark = conversations.sparkSession
    session.shared_dir(spark)
    tasks = partition_count(conversations, None)
    space = F.lit(" ")
    rows = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = _stored(rows, "turns")

    trimmed = F.rtrim("text", F.lit(_BLANKS))
    narrow = rows.select(
        "conv_id",
        F.col("place").alias("_place"),
        F.sha2(F.concat(F.col("role"), F.lit("\0"), F.col("text")), 256).alias("_said"),
        F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(_INITIALS), F.substring("role", 1, 1))).alias("_role"),
        (trimmed == "").alias("_blank"),
        (~F.substring(trimmed, -1, 1).isin(*".!?")).alias("_short"),
    )
    first = narrow.groupBy("conv_id", "_said").agg(F.min("_place").alias("_first"))
    narrow = narrow.join(first, ["conv_id", "_said"])
    fault = F.when(F.col("_blank"), "blank").when(F.col("_place") > F.col("_first"), "duplicate").when(F.col("_short"), "truncated")
    narrow = narrow.select("conv_id", "_place", "_role", fault.alias("fault"))
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    role = F.when(F.col("_role") > 0, F.col("_role") - 1).otherwise(3)
    kind = F.when(gone, _MUST_GO).otherwise(role + F.when(F.col("fault").isNotNull(), 4).otherwise(0))
    narrow = _stored(narrow.select("conv_id", "_place", "fault", kind.alias("_kind"), F.shiftright("_place", BLOCK).alias("_block")), "turn-kinds")

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, "_block").sortWithinPartitions("_block", "_place")

    split = narrow.groupBy("conv_id").agg(F.min("_block").alias("_from"), F.max("_block").alias("_to")).filter("_from < _to").select("conv_id")
    summaries = blocks(narrow.join(split, "conv_id").drop("fault")).mapInArrow(_summaries, "conv_id long, _block long, _costs array<long>, _ranks array<long>")
    states = summaries.groupBy("conv_id").applyInArrow(_meet, "conv_id long, _block long, _enter int, _leave int, _ends boolean")
    placed = blocks(narrow.drop("fault").join(states, ["conv_id", "_block"], "left"))
    repaired = placed.mapInArrow(_repairs, f"{_PLACE}, edits string, _before string, _own string, _after string")
    repaired = repaired.join(narrow.select("_place", "fault"), "_place").drop("conv_id").withColumnRenamed("_place", "place")

    def inserted(roles: str) -> Column:
        each = F.filter(F.split(roles, ""), lambda r: r != "")
        return F.transform(each, lambda r: F.struct(_named(r).alias("role"), F.lit("").alias("text")))

    own = F.struct(F.when(F.col("_own") == KEEP, F.col("role")).otherwise(_named(F.col("_own"))).alias("role"), F.col("text").alias("text"))
    own = F.filter(F.array(own), lambda _: F.col("_own") != DELETE)
    return rows.join(repaired, "place").select(
        "conv_id", "place", "turn", "role", "text", "fault", "edits", F.concat(inserted("_before"), own, inserted("_after")).alias("lines")
    )


def _named(initial: Column) -> Column:
    return F.when(initial == "u", _NAMES["u"]).otherwise(_NAMES["a"])


def repaired_turns(plan: DataFrame) -> DataFrame:
    """``(conv_id, place, line, role, text)``: the repaired conversations, in the order of the first three columns."""
    return plan.select("conv_id", "place", F.posexplode("lines").alias("line", "_turn")).select("conv_id", "place", "line", "_turn.*")


_REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    costs = {KEEP: 0, REROLE: REROLED, DELETE: DELETED, INSERT: INSERTED}
    types = [pa.int64()] * 7 + [pa.string()] * 2
    rows = (row for batch in batches for row in batch.to_pylist())
    held = []
    for conversation, turns in groupby(rows, lambda r: r["conv_id"]):
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        low = high = before = None
        distinct = illegal = cost = 0
        audit, digest, separator = [], hashlib.sha256(), b""
        for turn in turns:
            if turn["turn"] is not None and turn["turn"] != high:
                low = turn["turn"] if low is None else low
                high = turn["turn"]
                distinct += 1
            if turn["fault"]:
                counts[turn["fault"]] += 1
            illegal += before is not None and before + turn["role"][:1] not in ("su", "ua", "au")
            before = turn["role"][:1]
            cost += sum(costs[e] for e in turn["edits"]) + CUT_SHORT * (turn["fault"] == "truncated" and DELETE not in turn["edits"])
            audit.append(turn["edits"])
            for line in turn["lines"]:
                digest.update(separator + f"{line['role']}:{line['text']}".encode())
                separator = b"\n"
        gaps = high - low + 1 - distinct if distinct else 0
        held.append((conversation, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if len(held) > 5_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], _REPORT)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], _REPORT)


def repair_report(plan: DataFrame) -> DataFrame:
    """One row per conversation of a repair plan: what was wrong, what the repair costs, and a digest of the result.

    ``gaps`` counts the numbers missing between the smallest and largest
    ``turn``, ``illegal`` the neighbouring roles that may not follow each
    other. ``audit`` is the text of all edits. ``repaired_sha256`` is taken
    over the lines ``role:text``. Turns pass by one at a time, so a long conversation needs no more
    memory than its audit.
    """
    tasks = partition_count(plan, None)
    rows = plan.repartition(tasks, "conv_id").sortWithinPartitions("conv_id", "place")
    return rows.mapInArrow(_reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
