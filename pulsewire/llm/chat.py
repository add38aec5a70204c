"""Bring conversations of different layouts into one chat format.

A table's layout is known by its fingerprint, a hash of its nested field paths. Mappings
are kept by fingerprint: expressions for the conversation's id and its turns. All turns
are written with the same template,

    <|im_start|>role
    text<|im_end|>

and each assistant's text is under the loss mask. Control strings inside texts are
escaped with a backslash, so they can't end a turn, and are restored when read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Names that other layouts use for the roles of this one.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
TURNS = "array<struct<role:string,text:string>>"


class Layout(NamedTuple):
    """A kind of table: the field paths that mark it, and SQL for its id and turns."""

    paths: tuple[str, ...]
    conv_id: str
    turns: str
    by_turn: bool = False


LAYOUTS = (
    Layout(("conv_id", "turn", "role", "text"), "conv_id", "struct(turn, role, text)", by_turn=True),
    Layout(("conv_id", "messages[].role", "messages[].content"), "conv_id",
           "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(("id", "conversations[].from", "conversations[].value"), "id",
           "transform(conversations, m -> struct(m.`from` as role, m.value as text))"),
    Layout(("id", "instruction", "input", "output"), "id",
           "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), "
           "struct('assistant' as role, output as text))"),
    *(Layout(("id", asked, answered), "id",
             f"array(struct('user' as role, {asked} as text), struct('assistant' as role, {answered} as text))")
      for asked, answered in (("prompt", "response"), ("prompt", "completion"), ("question", "answer"), ("instruction", "output"))),
)


def field_paths(kind: T.DataType, path: str = "") -> Iterator[str]:
    """Paths of all leaves of a type: ``a.b`` for a field of a struct, ``a[].b`` inside an array."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths) -> str:
    """A hash of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


#: The layouts by fingerprint, and all field paths that any of them has.
MAPPINGS = {fingerprint(layout.paths): layout for layout in LAYOUTS}
KNOWN_PATHS = {path for layout in LAYOUTS for path in layout.paths}


def layout_of(schema: T.StructType) -> Layout:
    """The layout that the schema's fingerprint selects.

    Fields that no layout has are left out of the hash. If the rest has no mapping, further
    fields are left out, as few as possible, so that a table may have columns of its own
    under names that other layouts use.
    """
    paths = sorted(KNOWN_PATHS.intersection(field_paths(schema)))
    most = max(len(layout.paths) for layout in LAYOUTS)
    for size in range(min(len(paths), most), 0, -1):
        for some in combinations(paths, size):
            if (found := fingerprint(some)) in MAPPINGS:
                return MAPPINGS[found]
    raise ValueError(f"no layout has the fields {sorted(field_paths(schema))}")


def canonical_turns(table: DataFrame) -> DataFrame:
    """(conv_id, turns) of a table in any known layout.

    Turns are in order; rows that tie in it, such as repeated rows, are ordered by role
    and text and all kept. Null roles and texts are empty; a null list has no turns.
    """
    layout = layout_of(table.schema)
    rows = table.select(F.expr(layout.conv_id).cast("long").alias("conv_id"), F.expr(layout.turns).alias("turns"))
    if layout.by_turn:
        rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turns")).alias("turns"))
    role = lambda t: F.coalesce(t["role"].cast("string"), F.lit(""))
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return rows.select("conv_id", F.coalesce(F.transform("turns", lambda t: F.struct(
        F.coalesce(names[role(t)], role(t)).alias("role"),
        F.coalesce(t["text"].cast("string"), F.lit("")).alias("text"))), F.array().cast(TURNS)).alias("turns"))


def escape(text: str) -> str:
    """Put one more backslash into everything that looks like the start of a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's formatted text and the stretches of it that are learned."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role = escape(turn["role"]).replace("%", "%25").replace("\n", "%0A")
        head, body = f"{START}{role}\n", escape(turn["text"])
        if turn["role"] == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn in a formatted conversation."""
    turns = []
    for turn in formatted.split(START)[1:]:
        role, _, text = turn.partition("\n")
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text[:-len(END) - 1])))
    return turns


def format_conversations(table: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): every conversation in the chat format.

    ``loss_spans`` has the start and end of each assistant's text, in characters.
    Takes any layout that :func:`canonical_turns` takes; no rows give none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render(turns) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in made]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in made], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["conv_id", "formatted", "loss_spans"])

    return canonical_turns(table).mapInArrow(
        run, "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>")


def format_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as lengths and digests.

    Columns: conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each
    turn), loss_chars and loss_sha256 (of the unescaped text in the loss spans), formatted_chars.
    """
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                turns = read_back(text)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((conv_id, len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learned), digest(learned), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                    names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
