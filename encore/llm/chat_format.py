"""Chat records of many layouts, turned into one training format with a loss mask.

A record's layout is known by the fingerprint of its nested field paths, which
selects a declarative mapping to canonical turns. The format marks turns by
control strings; where those occur in a text they are escaped, so the turns can
be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import map_columns

Turn = tuple[str, str]
_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: in a list of objects, or in one field per turn.

    ``turns``, ``role`` and ``text`` name a list and its objects' fields;
    ``fields`` pairs paths with roles. ``roles`` renames what a layout calls a role.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {p for p, _ in self.fields} or {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}

    def read(self, record: dict) -> list[Turn]:
        """The record's turns; raises TypeError if a turn isn't an object, or a role or text isn't a string or null."""
        if self.fields:
            return [(role, _text(_at(record, path))) for path, role in self.fields]
        turns = _at(record, self.turns) or []
        if not all(isinstance(t, dict) for t in turns):
            raise TypeError("a turn isn't an object")
        roles = [_text(t.get(self.role)) for t in turns]
        return [(self.roles.get(role, role), _text(t.get(self.text))) for role, t in zip(roles, turns)]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value", roles=_ROLES),
    Layout("dialog", turns="data.dialog", role="speaker", text="text", roles=_ROLES),
    Layout("prompt", fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout("system prompt", fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant"))),
    Layout("instruction", fields=(("instruction", "user"), ("output", "assistant"))),
    Layout("instruction with input", fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
)


def _text(value: object) -> str:
    if value is not None and not isinstance(value, str):
        raise TypeError("not a text")
    return value or ""


def _at(record: dict, path: str):
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def field_paths(value, path: str = "") -> set[str]:
    """The paths of all leaf fields, ``[]`` standing for any place in a list; empty lists and objects have none."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(paths)).encode(), digest_size=8).hexdigest()


# The format: "### Role: text</turn>" and a line end for each turn. A backslash stands before every
# control string and backslash of a text, and before those and colons in a role.
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|:")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_HEADER = re.compile(r"### ((?:\\.|[^\\:])*): ", re.S)
_TEXT_END = re.compile(r"\\.|(</turn>\n)", re.S)


def _escape(text: str, control: re.Pattern) -> str:
    return control.sub(r"\\\g<0>", text)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the assistant's texts in it, which bear the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"### {_escape(role, _ROLE_CONTROL)}: ", _escape(text, _CONTROL)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), spans


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation, as they were."""
    turns, at = [], 0
    while at < len(formatted):
        head = _HEADER.match(formatted, at)
        end = next(m for m in _TEXT_END.finditer(formatted, head.end()) if m[1])
        turns.append((unescape(head[1]), unescape(formatted[head.end() : end.start()])))
        at = end.end()
    return turns


def format_conversations(records: DataFrame, id_col: str, record_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Per record: its id, ``layout``, ``formatted`` text and ``loss_spans`` (code points, end exclusive).

    ``record_col`` holds one JSON object per conversation. Fields that no
    layout uses are ignored. Records that aren't objects or have no known
    layout are returned with nulls, as are those with a number, list or object
    where a layout has a text, and those nested too deeply to be read. A record with
    the fields of several layouts has the first of these. Null texts and roles count as empty.
    Repeated rows are formatted like all others.
    """
    known = {fingerprint(x.paths()): x for x in layouts}
    used = set().union(*(x.paths() for x in layouts))

    def parsed(text: str | None) -> tuple[Layout | None, list[Turn]]:
        try:
            record = json.loads(text or "null")
            paths = field_paths(record) & used
            layout = known.get(fingerprint(paths)) or next((x for x in layouts if x.paths() <= paths), None)
            return layout, layout.read(record) if layout else []
        except (ValueError, TypeError, RecursionError):
            return None, []

    def make():
        def work(ids, texts):
            out = (ids, [], [], [])
            for text in texts:
                layout, turns = parsed(text)
                formatted, spans = format_turns(turns) if layout else (None, None)
                out[1].append(layout and layout.name)
                out[2].append(formatted)
                out[3].append(spans and [{"start": a, "end": b} for a, b in spans] or (None if spans is None else []))
            return out

        return work

    rows = records.select(F.col(id_col).alias("id"), record_col)
    kind = rows.schema["id"].dataType.simpleString()
    return map_columns(rows, make, f"id {kind}, layout string, formatted string, loss_spans array<struct<start: long, end: long>>").withColumnRenamed("id", id_col)


def conversation_digests(formatted: DataFrame, id_col: str) -> DataFrame:
    """Sizes and digests of formatted conversations, all read back from the formatted text and its loss spans."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def make():
        def work(ids, texts, masks):
            out = (ids, [], [], [], [], [])
            for text, spans in zip(texts, masks):
                turns = read_turns(text or "")
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or ())
                values = len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha256(loss), len(text or "")
                for column, value in zip(out[1:], values):
                    column.append(value)
            return out

        return work

    rows = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans")
    kind = rows.schema["id"].dataType.simpleString()
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_columns(rows, make, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
