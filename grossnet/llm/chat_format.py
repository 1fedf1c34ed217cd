"""Chat training texts from records in many layouts: prompts, instructions, messages and shared chats.

A record is a JSON object.  The paths of its fields, with those that no layout knows left out, are hashed, and
the hash picks a layout: a declaration of where each turn's role and text are.  So one table may hold
records of any known layout, with whatever other fields they carry.

The turns are then written between control strings.  Where a text holds one itself, it is escaped, so
control strings mark turns only and every text can be read back.  The loss mask is the spans of the
assistant's texts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Turn:
    """Where a layout keeps the text of a turn, or of a list of turns, and the role: fixed, or kept beside the text."""

    text: str
    role: str = ""
    role_at: str = ""
    optional: bool = False
    names: dict[str, str] = field(default_factory=dict)  # the layout's names of roles, and ours


#: Fields of a record are joined by dots, and [] stands behind a list.
LAYOUTS: dict[str, tuple[Turn, ...]] = {
    "messages": (Turn("messages[].content", role_at="messages[].role"),),
    "message parts": (Turn("messages[].content[].text", role_at="messages[].role"),),
    "shared chat": (Turn("conversations[].value", role_at="conversations[].from", names={"human": "user", "gpt": "assistant"}),),
    "prompt": (Turn("system", "system", optional=True), Turn("prompt", "user"), Turn("completion", "assistant")),
    "response": (Turn("system", "system", optional=True), Turn("prompt", "user"), Turn("response", "assistant")),
    "instruction": (Turn("system", "system", optional=True), Turn("instruction", "user"), Turn("input", "user", optional=True), Turn("output", "assistant")),
    "question": (Turn("context", "system", optional=True), Turn("question", "user"), Turn("answer", "assistant")),
}

def paths(value: Any, at: str = "") -> set[str]:
    """The paths of all fields in a JSON value that hold no others."""
    if isinstance(value, dict) and value:
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(paths(v, f"{at}[]") for v in value))
    return {f"{at}[]" if isinstance(value, list) else at}


def fingerprint(found: set[str]) -> int:
    """A 64-bit hash of a set of paths."""
    return int.from_bytes(hashlib.blake2b("\n".join(sorted(found)).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


class Layouts:
    """Layouts by the fingerprints that their records can have."""

    def __init__(self, layouts: dict[str, tuple[Turn, ...]] = LAYOUTS):
        self.known, self.by_hash = set(), {}
        for name, turns in layouts.items():
            choices = []
            for t in turns:
                full = {p for p in (t.text, t.role_at) if p}
                choices.append([full, *([set()] if t.optional else []), *([{t.text.partition("[]")[0] + "[]"}] if t.role_at else [])])  # a list can be empty
            for some in product(*choices):
                both = set().union(*some)
                self.known |= both
                self.by_hash.setdefault(fingerprint(both), (name, turns))

    def turns(self, record: Any) -> tuple[int, str | None, list[tuple[str, str]] | None]:
        """Fingerprint, layout and turns (role, text) of a record; without a layout there are none."""
        h = fingerprint(paths(record) & self.known)
        name, parts = self.by_hash.get(h, (None, ()))
        if name is None or not isinstance(record, dict):
            return h, None, None
        out = []
        for t in parts:
            if t.role_at:
                items, _, text = t.text.partition("[].")
                for item in _at(record, items) or []:
                    role = _text(_at(item, t.role_at.partition("[].")[2]))
                    out.append((t.names.get(role, role), _text(_at(item, text))))
            elif not t.optional or t.text in record:
                out.append((t.role, _text(_at(record, t.text))))
        return h, name, out


def _at(value: Any, path: str) -> Any:
    """What is at ``path``; the texts of a list are joined."""
    keys = path.split(".")
    for i, key in enumerate(keys):
        value = value.get(key.removesuffix("[]")) if isinstance(value, dict) else None
        if key.endswith("[]"):
            return "".join(_text(_at(x, ".".join(keys[i + 1:]))) for x in value or [])
    return value


def _text(value: Any) -> str:
    if value is None:
        return ""
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()  # half a surrogate pair can't be stored


@dataclass(frozen=True)
class Template:
    """How turns are written: control strings around each turn and between role and text, and a character that escapes them.

    All control strings begin with the same character and hold it only there, so they can't overlap.
    """

    begin: str = "<turn>"
    says: str = "<says>"
    end: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        lead = {c[:1] for c in self.controls}
        if len(lead) != 1 or len(self.escape) != 1 or any(len(c) < 2 or c[0] in c[1:] or self.escape in c for c in self.controls) or len(set(self.controls)) < 3:
            raise ValueError("control strings must differ, have two characters or more, begin alike, and hold neither that character again nor the escape")

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.begin, self.says, self.end

    def hidden(self, text: str) -> str:
        """``text`` without control strings."""
        text = text.replace(self.escape, 2 * self.escape)
        for c in self.controls:
            text = text.replace(c, c[0] + self.escape + c[1:])
        return text

    def shown(self, text: str) -> str:
        """What ``hidden`` made the text from."""
        return re.sub(re.escape(self.escape) + "(.)", r"\1", text, flags=re.DOTALL) if self.escape in text else text

    def write(self, turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
        """The formatted turns, and the spans (code points, end exclusive) of the texts of the role ``learn``."""
        out, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{self.begin}{self.hidden(role)}{self.says}", self.hidden(text)
            if role == learn:
                spans.append((at + len(head), at + len(head) + len(body)))
            out += [head, body, self.end]
            at += len(head) + len(body) + len(self.end)
        return "".join(out), spans

    def read(self, text: str) -> list[tuple[str, str]]:
        """The turns of a formatted text."""
        return [tuple(self.shown(x) for x in turn.removeprefix(self.begin).split(self.says, 1)) for turn in text.split(self.end)[:-1]]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def formatted(records: DataFrame, key: str = "conv_id", record: str = "record", template: Template = Template(), layouts: dict[str, tuple[Turn, ...]] = LAYOUTS) -> DataFrame:
    """One row for each row of ``records``: its ``key``, fingerprint, layout, formatted text and loss (spans of the assistant's texts).

    ``record`` holds JSON objects.  Other columns are ignored.

    * layout, formatted and loss are null where no layout has the fields of the record, or it is null or no JSON; the row stays.
    * A missing or null text is empty; other values than strings stand as JSON.  A record with an empty list of turns has an empty text.
    """
    known = Layouts(layouts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("record"):
                try:
                    h, name, turns = known.turns(json.loads(value.as_py() or ""))
                except (ValueError, RecursionError):
                    h, name, turns = None, None, None
                rows.append((h, name, *(template.write(turns) if turns is not None else (None, None))))
            h, name, text, loss = zip(*rows) if rows else ((),) * 4
            loss = [x if x is None else [{"start": s, "end": e} for s, e in x] for x in loss]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(h, pa.int64()), pa.array(name, pa.string()), pa.array(text, pa.string()), pa.array(loss, _SPANS)],
                                             [key, "fingerprint", "layout", "formatted", "loss"])

    return records.select(key, records[record].alias("record")).mapInArrow(
        run, f"`{key}` {dict(records.dtypes)[key]}, fingerprint long, layout string, formatted string, loss array<struct<start: long, end: long>>")


def read_back(texts: DataFrame, key: str = "conv_id", template: Template = Template()) -> DataFrame:
    """``key``, turns (role, text) and learned (the texts under the loss mask) of each row of ``formatted``; null where that has no text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns.append(None if text is None else [{"role": r, "text": t} for r, t in template.read(text)])
                learned.append(None if text is None else [template.shown(text[s["start"]:s["end"]]) for s in loss])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, _TURNS), pa.array(learned, pa.list_(pa.string()))], [key, "turns", "learned"])

    return texts.select(key, "formatted", "loss").mapInArrow(run, f"`{key}` {dict(texts.dtypes)[key]}, turns array<struct<role: string, text: string>>, learned array<string>")
