"""Conversation repair against a search through all edits."""

import hashlib
import heapq
import itertools
import random

import regex

from conftest import rowset
from pulsewire.llm.conversation_repair import cheapest_edits, repair_plans, repair_report, repaired_turns

SOUND = regex.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def searched(shape):
    """(cost, edits) found by trying all edits, cheapest first."""
    found, paths = [], [(0, "", 0, "")]
    while paths:
        cost, edits, at, roles = heapq.heappop(paths)
        if found and cost > found[0][0]:
            break
        if not SOUND.fullmatch(roles, partial=True):
            continue
        if at == len(shape) and SOUND.fullmatch(roles):
            found.append((cost, edits))
        ways = [(2, "I", 0, role) for role in "ua"]
        if at < len(shape):
            late = shape[at].isupper()
            ways.append((3, "D", 1, ""))
            if shape[at] != "d":
                ways += [(late, "K", 1, shape[at].lower())] + [(2 + late, "R", 1, role) for role in "ua"]
        for more, edit, step, role in ways:
            heapq.heappush(paths, (cost + more, edits + edit, at + step, roles + role))
    return min(found)


def test_edits_equal_search():
    shapes = ["".join(s) for n in range(4) for s in itertools.product("suaxdUA", repeat=n)]
    shapes += ["".join(random.Random(i).choices("suaxSUAXd", k=6)) for i in range(60)]
    shapes.sort(key=lambda s: s[::-1])
    for shape, cost, edits in cheapest_edits(shapes):
        assert (cost, edits) == searched(shape), shape


def plain_report(rows):
    """The report of one conversation's rows (turn, role, text), step by step."""
    order = lambda v: (v is not None, v if v is not None else 0)
    rows = sorted(rows, key=lambda r: tuple(map(order, r)))
    shape, kinds, earlier = "", [], set()
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\v\f\r")
        kind = "blank" if not said else "duplicate" if (role or "", text) in earlier else "" if said[-1] in ".!?" else "truncated"
        earlier.add((role or "", text))
        kinds.append(kind)
        letter = (role or "x")[0] if (role or "x")[0] in "sua" else "x"
        shape += {"": letter, "truncated": letter.upper()}.get(kind, "d")
    cost, audit = searched(shape)
    left, out = iter(rows), []
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            turn = "user" if not out or out[-1][0] != "user" else "assistant"
            out.append((row[1] if edit == "K" else turn, row[2] or ""))
    turns = {r[0] for r in rows} - {None}
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in out)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()), out


def test_report_equals_plain_version(spark):
    # Made-up conversations with nulls, repeated rows and turns, odd roles, and ids without rows.
    rng, rows = random.Random(11), []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 6)):
            row = (conv_id, rng.choice([turn, turn, turn + 2, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                   rng.choice(["Yes.", "No?", "Well, é", "so ", " \t", "", None, f"Number {turn}!", f"{turn}. "]))
            rows += [row] * rng.choice([1, 1, 1, 2])
    table = spark.createDataFrame([(*r, "other") for r in rows], COLUMNS + ", shape string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in range(62)], "conv_id long")
    plain = {i: plain_report([r[1:] for r in rows if r[0] == i]) for i in range(62)}
    assert rowset(repair_report(table, ids).collect()) == rowset([(i, *report) for i, (report, _) in plain.items()])
    turns = repaired_turns(table, repair_plans(table)).collect()
    assert rowset(turns) == rowset([(i, n, *turn) for i, (_, out) in plain.items() for n, turn in enumerate(out, 1)])


def test_long_conversation_and_no_rows(spark):
    # A made-up conversation of 20,000 turns and a text of two million characters, its end cut off.
    rows = [(7, n, "user" if n % 2 else "assistant", f"Line {n}.") for n in range(1, 20_001)] + [(7, 20_001, "user", "long " * 400_000)]
    table = spark.createDataFrame(rows, COLUMNS)
    row = repair_report(table, table.select("conv_id")).first()
    assert (row.cost, row.audit, row.truncated) == (3, "K" * 20_000 + "D", 1)
    assert repair_report(table.limit(0), table.select("conv_id").limit(0)).count() == 0
