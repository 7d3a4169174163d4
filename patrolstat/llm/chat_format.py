"""Format conversations of any layout as training text with a loss mask.

Records come as prompt and response, instruction, input and output, or lists
of messages under several names. The nested field paths of a record that any
mapping reads are hashed to a fingerprint; the fingerprint selects a declarative
mapping that says where the turns, roles and texts are. Records of one layout
share one mapping, whatever order their fields come in and whatever other fields
they have.

Formatted text marks each turn with a header and an end mark. Marks inside
texts and role names are broken up with backslashes, which reading back
removes, so no text can forge a turn.

Null texts and roles count as empty. A record without turns gives an empty
text. Records whose fingerprint has no mapping, or that are no JSON, come in a
table of their own with their paths, so no conversation is lost silently.

An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", " </turn>\n"
MARK = re.compile(r"\\|#(?=#)|<(?=/turn>)")
BROKEN = re.compile(r"\\(\\?)")
TURN = re.compile(r"### (.*?): (.*?) </turn>\n", re.S)
# Speaker names of layouts that say who a message is "from".
SPEAKERS = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``fields`` maps top-level fields to the role of the turn each one holds;
    ``messages`` names a list of turns with their role and text fields.
    """

    paths: tuple[str, ...]
    fields: tuple[tuple[str, str], ...] = ()
    messages: tuple[str, str, str] | None = None


def _layouts() -> list[Layout]:
    pairs = [
        (("prompt", "user"), ("response", "assistant")),
        (("prompt", "user"), ("completion", "assistant")),
        (("question", "user"), ("answer", "assistant")),
        (("instruction", "user"), ("output", "assistant")),
        (("instruction", "user"), ("input", "user"), ("output", "assistant")),
        (("system", "system"), ("prompt", "user"), ("response", "assistant")),
    ]
    lists = [("messages", "role", "content"), ("messages", "role", "text"), ("conversations", "from", "value"),
             ("turns", "role", "text")]
    return [Layout(tuple(name for name, _ in fields), fields=fields) for fields in pairs] + [
        Layout((f"{name}[].{role}", f"{name}[].{text}"), messages=(name, role, text)) for name, role, text in lists
    ] + [Layout((f"{name}[]",), messages=(name, role, text)) for name, role, text in lists[:1] + lists[2:]]


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all leaves; list elements share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value)) or {f"{at}[]"}
    return {at}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


LAYOUTS = {fingerprint(layout.paths): layout for layout in _layouts()}
MAPPED_PATHS = {path for layout in LAYOUTS.values() for path in layout.paths}


def canonical_turns(record: dict) -> list[tuple[str, str]]:
    """(role, text) of each turn of a record, in order."""
    paths = field_paths(record)
    layout = LAYOUTS.get(fingerprint(paths & MAPPED_PATHS))
    if layout is None:
        raise ValueError(f"no layout for a record with the fields {sorted(paths)}")
    if layout.messages:
        name, role, text = layout.messages
        turns = [(turn.get(role), turn.get(text)) for turn in record[name]]
    else:
        turns = [(role, record[name]) for name, role in layout.fields]
        turns = [t for t, (name, _) in zip(turns, layout.fields) if name != "input" or t[1]]
    if layout.messages and layout.messages[1] == "from":
        turns = [(SPEAKERS.get(role, role), text) for role, text in turns]
    return [(role or "", text or "") for role, text in turns]


def break_marks(text: str) -> str:
    return MARK.sub(lambda m: "\\\\" if m[0] == "\\" else m[0] + "\\", text)


def restore_marks(text: str) -> str:
    return BROKEN.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Formatted text and the spans of it that the loss covers: the assistant's texts."""
    out, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{HEAD}{break_marks(role).replace(COLON, ':\\ ')}{COLON}", break_marks(text)
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        out += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(out), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Turns read back from formatted text."""
    return [(restore_marks(role), restore_marks(text)) for role, text in TURN.findall(formatted)]


def unmapped_paths(record: str | None) -> list[str] | None:
    """Field paths of a JSON record that no mapping reads whole, none if it is no JSON; null if it can be formatted."""
    try:
        paths = field_paths(json.loads(record)) if record else None
    except json.JSONDecodeError:
        return []
    return None if paths is None or fingerprint(paths & MAPPED_PATHS) in LAYOUTS else sorted(paths)


def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array([unmapped_paths(r) is None for r in batch.column("record").to_pylist()], pa.bool_()))
        rows = [render(canonical_turns(json.loads(r))) if r else ("", []) for r in batch.column("record").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array([r[0] for r in rows], pa.string()),
             pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rows],
                      pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["conv_id", "formatted", "loss"])


def format_conversations(records: DataFrame) -> DataFrame:
    """Format JSON records (``conv_id``, ``record``) of any known layout.

    Returns conv_id, the formatted text and the character spans under the loss.
    """
    return records.select("conv_id", "record").mapInArrow(
        format_batches, "conv_id long, formatted string, loss array<struct<start:long,end:long>>")


def unmapped_records(records: DataFrame) -> DataFrame:
    """(conv_id, record, paths) of the ``records`` that ``format_conversations`` leaves out."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(map(unmapped_paths, batch.column("record").to_pylist()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, paths], names=["conv_id", "record", "paths"]).filter(paths.is_valid())

    return records.select("conv_id", "record").mapInArrow(find, "conv_id long, record string, paths array<string>")


def gathered_turns(turns: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per turn.

    Turns are ordered by their number, missing numbers first, ties by role
    and text; repeated rows stay.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")).alias(name)

    turn = F.struct("turn", filled("role"), filled("text"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return turns.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    for batch in batches:
        rows = []
        for formatted, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            turns = parse(formatted)
            learned = "".join(restore_marks(formatted[s["start"] : s["end"]]) for s in loss)
            rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned),
                         len(formatted)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *columns],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format a table of turns and report, read back from the output, what each conversation holds."""
    return format_conversations(gathered_turns(turns)).mapInArrow(
        digest_batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long")
