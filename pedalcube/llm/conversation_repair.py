"""Conversations whose turns are missing, repeated, empty or given to the wrong side, repaired at the least cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import store

ROLES = "sua"  # initials of system, user and assistant
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5

# What a repaired conversation has so far: nothing, or a last turn by one of three sides.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
EXPECTED = (USER, USER, ASSISTANT, USER)
NEVER = 1 << 40


def _with_inserts(costs: list[int], edits: list[str]) -> tuple[tuple[int, ...], str]:
    """Let an inserted turn come first where that is cheaper, or as cheap and earlier in the alphabet."""
    for _ in EXPECTED:
        for state, expected in enumerate(EXPECTED):
            cost = INSERT_COST + costs[expected]
            if (cost, "I") < (costs[state], edits[state]):
                costs[state], edits[state] = cost, "I"
    return tuple(costs), "".join(edits)


def end_node() -> tuple[tuple[int, ...], str]:
    """Costs and edits after the last turn."""
    return _with_inserts([0 if state in COMPLETE else NEVER for state in range(4)], ["" if state in COMPLETE else "~" for state in range(4)])


@lru_cache(maxsize=1 << 16)
def node_before(letter: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """The node of one more turn in front of a node with costs ``later``.

    A node has, for each state of the repaired conversation, the cost from here
    to the end and the first edit of the best way there.
    """
    side, fault = divmod(ord(letter) - ord("A"), 4)
    costs, edits = [], []
    for state, expected in enumerate(EXPECTED):
        ways = [(DELETE_COST + later[state], "D")]
        if fault in (FINE, TRUNCATED):
            stays = TRUNCATED_COST if fault == TRUNCATED else 0
            ways.append((stays + REROLE_COST + later[expected], "R"))
            if side + 1 == expected or (side + 1, state) == (SYSTEM, EMPTY):
                ways.append((stays + later[side + 1], "K"))
        cost, edit = min(ways)
        costs.append(cost)
        edits.append(edit)
    return _with_inserts(costs, edits)


def repair_plans(signatures: Iterator[str]) -> Iterator[tuple[str, int, str]]:
    """Cost and edits of each signature; signatures that end alike must follow each other.

    The signatures form an automaton that shares their endings: ``path`` holds
    its nodes from the end of the current signature to its start, and the next
    one keeps those of the ending that both have.  Costs are kept relative to
    the first of each node, so that nodes with the same future are one object.
    """
    costs, edits = end_node()
    path, totals, before = [(tuple(c - costs[0] for c in costs), edits)], [costs[0]], ""
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(commonprefix((before, backwards)))
        del path[shared + 1 :], totals[shared + 1 :]
        for letter in backwards[shared:]:
            costs, edits = node_before(letter, path[-1][0])
            path.append(_relative(costs, edits))
            totals.append(totals[-1] + costs[0])
        before = backwards
        yield signature, totals[-1], _edits(path, signature)


@lru_cache(maxsize=1 << 16)
def _relative(costs: tuple[int, ...], edits: str) -> tuple[tuple[int, ...], str]:
    return tuple(cost - costs[0] for cost in costs), edits


def _edits(path: list[tuple[tuple[int, ...], str]], signature: str) -> str:
    """First edit of each node on the way from the start to the end."""
    state, turn, edits = EMPTY, 0, []
    while turn < len(signature) or state not in COMPLETE:
        edit = path[len(signature) - turn][1][state]
        edits.append(edit)
        if edit == "K":
            state = (ord(signature[turn]) - ord("A")) // 4 + 1
        elif edit != "D":
            state = EXPECTED[state]
        turn += edit != "I"
    return "".join(edits)


def _in_order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def _turns(conversations: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("long"), *filled)


def conversation_signatures(conversations: DataFrame) -> DataFrame:
    """One letter per turn, in order: its side (system, user, assistant, other) and its fault.

    Also ``gaps``, the turn numbers missing between the first and the last.
    """
    conv_type = conversations.schema["conv_id"].dataType
    space = r"\x20\x09-\x0D"
    repeated = F.expr("row_number() over (partition by conv_id, role, text order by turn nulls first) > 1")
    fault = (
        F.when(~F.col("text").rlike(f"[^{space}]"), BLANK)
        .when(F.col("repeated"), DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), TRUNCATED)
        .otherwise(FINE)
    )
    side = F.expr("case left(role, 1) when 's' then 0 when 'u' then 1 when 'a' then 2 else 3 end")
    marked = _turns(conversations).repartition("conv_id").withColumn("repeated", repeated).withColumn("letter", F.char(65 + 4 * side + fault))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, numbers = None, [], []  # numbers: first, last and how many different turn numbers
        started = False

        def row() -> tuple:
            return conv, "".join(letters), numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0

        for batch in batches:
            rows = []
            for conv_id, turn, letter in zip(*(column.to_pylist() for column in batch.columns)):
                if not started or conv_id != conv:
                    if started:
                        rows.append(row())
                    conv, letters, numbers, started = conv_id, [], [], True
                letters.append(letter)
                if turn is not None and (not numbers or turn != numbers[1]):
                    numbers = [numbers[0] if numbers else turn, turn, numbers[2] + 1 if numbers else 1]
            yield batch_of(rows)
        if started:
            yield batch_of([row()])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.record_batch([pa.array(columns[0], arrow_type), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["conv_id", "signature", "gaps"])

    arrow_type = _arrow_type(conv_type.simpleString())
    ordered = marked.sortWithinPartitions(*_in_order()).select("conv_id", "turn", "letter")
    return ordered.mapInArrow(signatures, f"conv_id {conv_type.simpleString()}, signature string, gaps long")


def _arrow_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``conversations`` has one row per turn: conv_id (a number or a string), turn,
    role, text.  Turns are taken by their number, nulls first, then by role and
    text.  A null role or text counts as one space.  A turn's first fault
    counts: *blank* (white space only), *duplicate* (its role and text came
    before), *truncated* (does not end in ``.``, ``!`` or ``?``).

    A repaired conversation is empty, or has user and assistant in turns, from a
    user to an assistant, with a system turn before them or none.  Keeping a
    turn costs 0, giving it to the other side 1, deleting it 2 and inserting an
    empty one 5; a truncated turn that stays costs 5 more; blank and duplicate
    ones must go.

    Returns per conversation: conv_id, gaps, blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, and audit, the
    edits in order by their initials: Keep, Rerole, Delete, Insert.  Of equally
    cheap repairs, that whose audit comes first in ASCII order is taken.  Rows
    without a conv_id form a conversation of their own.

    Conversations with the same roles and faults share one plan, and plans share
    the work on equal endings: the distinct signatures are sorted from the end.
    """
    signatures = store(conversation_signatures(conversations), "signatures")

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct = (signature for batch in batches for signature in batch.column(0).to_pylist())
        for found in batched(repair_plans(distinct), 10_000):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string()))], ["signature", "cost", "audit"])

    distinct = store(signatures.select("signature").distinct(), "distinct-signatures")
    by_ending = distinct.repartitionByRange(F.reverse("signature")).sortWithinPartitions(F.reverse("signature"))
    planned = store(by_ending.mapInArrow(plans, "signature string, cost long, audit string"), "repair-plans")
    letters = lambda fault: "".join(chr(65 + 4 * side + fault) for side in range(4))
    count = lambda fault: F.length(F.regexp_replace("signature", f"[^{letters(fault)}]", "")).cast("long")
    # Side by side with itself moved by one turn, the legal neighbours are su, ua and au.
    sides = F.translate("signature", "".join(map(chr, range(65, 81))), "".join(side * 4 for side in "suax"))
    legal = F.regexp_count(sides, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return signatures.join(planned, "signature").select(
        "conv_id",
        "gaps",
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"),
        (F.length("signature") - 1 - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repairs of :func:`plan_repairs`: conv_id, place (from 0), edit, role, text.

    The rows of a conversation lie next to each other in one partition, in
    order.  A conversation with nothing left has no rows.  A plan comes to its
    task as the row before the turns, and the turns pass one by one, so that a
    very long conversation needs no more memory than a short one.
    """
    conv_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow_type(conv_type)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    planned = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = planned.unionByName(turns).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order()[1:])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, place, rows = None, "", 0, EMPTY, 0, []

        def add(edit: str, text: str) -> None:
            nonlocal state, place
            state = EXPECTED[state]
            rows.append((conv, place, edit, "assistant" if state == ASSISTANT else "user", text))
            place += 1

        def inserts() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                add("I", "")
                at += 1

        for batch in batches:
            for conv_id, role, text, plan in zip(*(column.to_pylist() for column in batch.columns)):
                if plan is not None:
                    inserts()
                    conv, audit, at, state, place = conv_id, plan, 0, EMPTY, 0
                    continue
                inserts()
                edit, at = audit[at], at + 1
                if edit == "R":
                    add(edit, text)
                elif edit == "K":
                    state = ROLES.index(role[0]) + 1
                    rows.append((conv, place, edit, role, text))
                    place += 1
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 5, schema)], schema=schema)
            rows.clear()
        inserts()
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * 5, schema)], schema=schema)

    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(repaired, f"conv_id {conv_type}, place long, edit string, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for rows that lie as :func:`repaired_turns` leaves them."""
    conv_type = repaired.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield batch_of(done)
        if digest:
            yield batch_of([(conv, digest.hexdigest())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], []]
        return pa.record_batch([pa.array(columns[0], _arrow_type(conv_type)), pa.array(columns[1], pa.string())], ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digests, f"conv_id {conv_type}, repaired_sha256 string")
