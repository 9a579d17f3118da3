"""Chat formatting: heterogeneous records to canonical turns to training text.

A record's nested field paths are hashed to a fingerprint, and the fingerprint
selects a declarative mapping: which fields hold the roles and texts of its
turns.  Turns are then rendered with a template whose control strings are
escaped, reversibly, wherever a text contains them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a kind of record holds its turns: either ``each`` item of a list
    (the record itself if empty) has a ``role`` and a ``text`` field, or
    ``turns`` names a role and the fields whose texts it says."""

    name: str
    each: str | None = None
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> frozenset[str]:
        if self.each is None:
            return frozenset(field for _, fields in self.turns for field in fields)
        start = f"{self.each}[]." if self.each else ""
        return frozenset({start + self.role, start + self.text})


LAYOUTS = (
    Layout("turn", each="", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value"),
    Layout("instruction", turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction and input", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt and completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt and response", turns=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("system, prompt and response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("question and answer", turns=(("user", ("question",)), ("assistant", ("answer",)))),
)
#: What lists of turns call the roles; a table of turns keeps its own names.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: A backslash goes behind whatever could be taken for the template.
TEXT_CONTROL = re.compile(r"\\|<(?=/?turn)")
ROLE_CONTROL = re.compile(r"[\\>]|<(?=/?turn)")
ESCAPED = re.compile(r"\\(\\?)")
TURN = re.compile(r"<turn (.*?)>(?!\\)\n(.*)</turn>\n", re.DOTALL)


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """Paths of all leaves, e.g. ``messages[].role``."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: frozenset[str]) -> str:
    return xxhash.xxh64_hexdigest("\n".join(sorted(paths)))


class LayoutIndex:
    """Layouts by the fingerprint of their records.  A record with further
    fields takes the layout with the most fields among those it covers, which
    is worked out once per fingerprint."""

    def __init__(self, layouts: tuple[Layout, ...]):
        self.layouts = layouts
        self.known: dict[str, Layout | None] = {fingerprint(layout.paths): layout for layout in layouts}

    def find(self, record: Any) -> Layout | None:
        paths = frozenset(field_paths(record))
        key = fingerprint(paths)
        if key not in self.known:
            covered = [layout for layout in self.layouts if layout.paths <= paths]
            self.known[key] = max(covered, key=lambda layout: len(layout.paths), default=None)
        return self.known[key]


#: Half of a surrogate pair, as cut-off emoji leave behind in JSON escapes.
HALF = re.compile("[\ud800-\udfff]")


def written(value: Any) -> str:
    """A field as text; null counts as empty, half a character as U+FFFD."""
    text = "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return HALF.sub("\ufffd", text)


def readable(record: Any, layout: Layout | None) -> bool:
    """Whether the record has its turns where the layout says."""
    if layout is None or not layout.each:
        return layout is not None
    items = record.get(layout.each)
    return isinstance(items, list) and all(isinstance(item, dict) for item in items)


def turns_of(record: dict, layout: Layout) -> Iterator[tuple[str, str]]:
    """Canonical (role, text) of a readable record's turns."""
    if layout.each is None:
        for role, fields in layout.turns:
            yield role, "\n".join(filter(None, (written(record.get(field)) for field in fields)))
        return
    for item in record[layout.each] if layout.each else [record]:
        role = written(item.get(layout.role))
        yield ROLES.get(role, role) if layout.each else role, written(item.get(layout.text))


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn's formatted text, and where in it the loss applies: start and
    length of an assistant's words, nothing for other roles."""
    head = f"<turn {ROLE_CONTROL.sub(lambda m: m[0] + chr(92), role)}>\n"
    body = TEXT_CONTROL.sub(lambda m: m[0] + chr(92), text)
    return f"{head}{body}</turn>\n", len(head), len(body) if role == "assistant" else 0


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def parse(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    found = TURN.fullmatch(piece)
    return unescape(found[1]), unescape(found[2])


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Formatted turns of ``records`` (conv_id, position, record).

    ``record`` is a JSON object in any of the layouts.  Returns (conv_id,
    position, item, layout, formatted, loss_start, loss_length): a
    conversation's training text is its ``formatted`` pieces in the order of
    position and item, and loss positions are characters within a piece.  A
    record of no known layout, one that is not a JSON object, or one with a turn
    that is none, gives one row with null ``layout`` and ``formatted``.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = LayoutIndex(layouts)
        for batch in batches:
            rows = []
            for conv_id, position, text in zip(batch["conv_id"].astype("Int64"), batch["position"].astype("Int64"), batch["record"]):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                layout = index.find(record) if isinstance(record, dict) else None
                if not readable(record, layout):
                    rows.append((conv_id, position, 0, None, None, 0, 0))
                    continue
                for item, turn in enumerate(turns_of(record, layout)):
                    rows.append((conv_id, position, item, layout.name, *render(*turn)))
            out = pd.DataFrame(rows, columns=["conv_id", "position", "item", "layout", "formatted", "loss_start", "loss_length"])
            yield out.astype({"conv_id": "Int64", "position": "Int64"})

    columns = "conv_id long, position long, item long, layout string, formatted string, loss_start long, loss_length long"
    return records.select("conv_id", "position", "record").mapInPandas(formatted, columns)


def turn_records(turns: DataFrame) -> DataFrame:
    """Records for ``format_chats`` from a table with a row per turn (conv_id,
    turn, role, text)."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return turns.select("conv_id", F.col("turn").alias("position"), record.alias("record"))
