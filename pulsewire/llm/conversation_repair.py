"""Repair damaged conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with an assistant. Rows can be kept, given another role or deleted,
and empty turns inserted. Which edits are cheapest depends on a conversation's shape
alone: one letter for each row's role and fault. The steps are:

1. Write each conversation's shape. Conversations share few shapes.
2. Sort the distinct shapes by their ends, so that those with a common end are neighbours.
   They then form an automaton in which every common end is one path. Each node of it has
   the least cost from there on, and the edits for it, for every state of the grammar. It is
   worked out once, for all conversations that end so.
3. Apply the edits to the rows.

Rows are read as a stream in the order of their conversations. What is held of a
conversation is its shape and a digest for each row, never its texts.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.session import materialize

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: States of the grammar, by the role of the turn before; the first is the beginning.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by the state before and the role's first letter.
LEADS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the one turn that can be inserted, or given by a new role.
TURN = (USER, USER, ASSISTANT, USER)
LEGAL = {"su", "ua", "au"}
#: Rows of an output batch.
BATCH_ROWS = 2_000

ROWS = "conv_id long, turn long, role string, text string"
SHAPES = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, shape string")
REPAIRED = "conv_id long, position long, role string, text string"


class Best(NamedTuple):
    """The cheapest way to the end: its cost, its first edit, and the way on from there."""

    cost: float
    edit: str
    rest: Best | None


def with_insertions(ways: list[Best]) -> list[Best]:
    """Let an inserted turn come first where that is cheaper, or as cheap and earlier in ASCII order."""
    cheaper = sorted((USER, ASSISTANT), key=lambda state: ways[state].cost)
    for state in (*cheaper, START, SYSTEM):
        then = ways[TURN[state]]
        ways[state] = min(ways[state], Best(then.cost + INSERT, "I", then), key=lambda way: way[:2])
    return ways


END = with_insertions([Best(0, "", None), Best(float("inf"), "", None), Best(float("inf"), "", None), Best(0, "", None)])


def node(letter: str, after: list[Best]) -> list[Best]:
    """The best ways from before a row, for every state of the grammar.

    ``letter`` is the first one of the row's role, upper-case if its text is truncated,
    or ``d`` if the row must be deleted.
    """
    late, ways = TRUNCATED * letter.isupper(), []
    for state in range(4):
        options = [Best(after[state].cost + DELETE, "D", after[state])]
        if letter != "d":
            options.append(Best(after[TURN[state]].cost + REROLE + late, "R", after[TURN[state]]))
            kept = LEADS.get((state, letter.lower()))
            if kept is not None:
                options.append(Best(after[kept].cost + late, "K", after[kept]))
        ways.append(min(options, key=lambda way: way[:2]))
    return with_insertions(ways)


def cheapest_edits(shapes: Iterable[str]) -> Iterator[tuple[str, int, str]]:
    """Each shape with its cost and edits. Shapes come sorted by their reversed text.

    Of the automaton, only the path to the last shape is held: no later shape can share more.
    """
    path, last = [END], ""
    for shape in shapes:
        ends = shape[::-1]
        common = len(os.path.commonprefix([ends, last]))
        del path[common + 1:]
        for letter in ends[common:]:
            path.append(node(letter, path[-1]))
        last, way, edits = ends, path[-1][START], []
        cost = way.cost
        while way is not None:
            edits.append(way.edit)
            way = way.rest
        yield shape, int(cost), "".join(edits)


def in_order(rows: DataFrame) -> DataFrame:
    """Each conversation's rows together, by turn (nulls first); ties by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *rows.columns[1:])


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[list]]]:
    """(conv_id, rows without it) of each conversation in a stream of ordered rows."""
    rows = itertools.chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conv_id, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in group)


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a bounded size."""
    while some := list(itertools.islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), schema)], schema=schema)


def schema_of(ddl: str) -> pa.Schema:
    """The Arrow schema of columns that are long or string."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def examine(rows: Iterator[tuple]) -> tuple:
    """Gaps in the turn numbers, the rows with each fault, illegal neighbours, and the shape."""
    seen, shape, faults, illegal, before = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    least = turn = None
    distinct = 0
    for number, role, text in rows:
        if number is not None and number != turn:
            turn, distinct = number, distinct + 1
            least = number if least is None else least
        role, said = role or "", (text or "").strip(WHITE_SPACE)
        digest = hashlib.sha256(f"{len(role)} {role}{text or ''}".encode("utf-8", "surrogatepass")).digest()
        fault = ("blank" if not said else "duplicate" if digest in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(digest)
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        shape.append("d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        illegal += before is not None and before + role[:1] not in LEGAL
        before = role[:1]
    return (0 if turn is None else turn - least + 1 - distinct, *faults.values(), illegal, "".join(shape))


def repair_plans(rows: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

    ``rows`` has conv_id, turn, role and text; other columns are ignored, and so are rows
    without a conv_id. Null roles and texts count as empty. ``gaps`` counts the turn numbers
    that are missing between the first and the last one. A row's first fault counts: blank,
    the same role and text as an earlier row, or an end without ``.``, ``!`` or ``?``.
    ``illegal`` counts neighbours whose roles can't follow each other. ``audit`` has the first
    letter of each edit: Keep, Rerole, Delete (always for the first two faults) and Insert.
    Among the cheapest edits, those first in ASCII order are taken.
    """
    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((conv_id, *examine(own)) for conv_id, own in conversations(batches)), schema_of(SHAPES))

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = (shape for batch in batches for shape in batch.column(0).to_pylist())
        return batches_of(cheapest_edits(shapes), schema_of("shape string, cost long, audit string"))

    given = rows.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"), "role", "text")
    judged = materialize(in_order(given).mapInArrow(examined, SHAPES), "conversation-shapes")
    ends = F.reverse("shape")
    edits = (judged.select("shape").distinct().repartitionByRange(ends).sortWithinPartitions(ends)
                   .mapInArrow(planned, "shape string, cost long, audit string"))
    return judged.join(edits, "shape").drop("shape")


def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of a repaired conversation. The first of ``rows`` has its edits, the others are its own."""
    _, _, _, _, edits = next(rows)
    state = START
    for edit in edits:
        _, _, role, text, _ = (None,) * 5 if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit == "K":
            state = LEADS[state, role[0]]
        else:
            state = TURN[state]
            role = "user" if state == USER else "assistant"
        yield role, text or ""


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the conversations after the edits of :func:`repair_plans`.

    Rows of one conversation follow each other in order, in one partition. A conversation of
    which nothing is left has no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((conv_id, position, *turn) for conv_id, own in conversations(batches)
                           for position, turn in enumerate(edited(own), 1)), schema_of(REPAIRED))

    given = rows.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("part"), F.col("turn").cast("long"), "role", "text", F.lit("").alias("audit"))
    first = plans.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), F.lit(""), "audit")
    return in_order(given.union(first)).mapInArrow(run, REPAIRED)


def repair_report(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The repair of each conversation in ``conv_ids``, with the repaired text as a digest.

    ``repaired_sha256`` is the digest of all repaired turns as ``role:text``, joined by line
    ends. Conversations without rows have zeros, no edits, and the digest of an empty text.
    """
    def digest(turns: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for position, role, text in turns:
            whole.update(("\n" * (position > 1) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        return whole.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((conv_id, digest(turns)) for conv_id, turns in conversations(batches)),
                          schema_of("conv_id long, repaired_sha256 string"))

    plans = materialize(repair_plans(rows), "repair-plans")
    digests = repaired_turns(rows, plans).mapInArrow(run, "conv_id long, repaired_sha256 string")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conv_ids.select("conv_id").distinct().join(plans, "conv_id", "left").join(digests, "conv_id", "left")
                    .fillna(nothing | {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}))
