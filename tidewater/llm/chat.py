"""Chat formatting: conversations of typed content parts as one training text with a loss mask.

Turns are marked with control strings; where a text holds such a string itself it is
escaped, so that the formatted text can be read back exactly.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing control strings by role; other roles go between those of ``None``, their name first.
TURNS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>"), None: ("[TURN]", "[/TURN]")}
BEGIN = "<s>"
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}

_CONTROLS = [BEGIN, *(mark for pair in TURNS.values() for mark in pair), *PLACEHOLDERS.values()]
_TAILS = "|".join(sorted({re.escape(c[1:]) for c in _CONTROLS}))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")

#: A content part.  ``size`` is the number of pixels high and wide, of seconds, or of pages.
PART = "struct<type:string,text:string,ref:string,size:array<double>>"
FORMATTED = (
    "conv_id long, formatted string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<turn:int,type:string,ref:string,start:int,tokens:int>>, attachment_tokens long"
)


def escape(text: str) -> str:
    """Put a backslash after the first sign of every control string; one that is escaped already gets one more."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@dataclass
class PartVisitor:
    """Flattens the parts of a turn into text and placeholders, and notes the attachments."""

    patch: int = 14
    audio_rate: float = 12.5
    page_tokens: int = 256
    pieces: list[tuple[bool, str]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['type'] or 'text'}", None)
        if handler is None:
            raise ValueError(f"unknown content part {part['type']!r}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append((False, part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        high, wide = (part["size"] or [self.patch, self.patch])[:2]
        self._attach(part, math.ceil(high / self.patch) * math.ceil(wide / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["size"] or [0])[0] * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, math.ceil((part["size"] or [1])[0]) * self.page_tokens)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens, "piece": len(self.pieces)})
        self.pieces.append((True, PLACEHOLDERS[part["type"]]))

    def render(self) -> tuple[str, list[int]]:
        """The turn's text, and where each attachment's placeholder starts in it.

        Neighbouring texts are joined before they are escaped, as a control string may lie across them.
        """
        out, run, at, starts = [], [], 0, []
        for placeholder, text in [*self.pieces, (True, "")]:
            if not placeholder:
                run.append(text)
                continue
            plain, run = escape("".join(run)), []
            starts.append(at + len(plain))
            at += len(plain) + len(text)
            out += [plain, text]
        return "".join(out), starts[:-1]


def format_turns(turns: list[dict]) -> tuple[str, list[dict], list[dict]]:
    """The formatted conversation, the spans to learn from (assistant texts) and the attachments with their places."""
    out, at, loss, attached = [BEGIN], len(BEGIN), [], []
    for number, turn in enumerate(turns):
        role = turn["role"]
        opening, closing = TURNS[role if role in TURNS else None]
        if role not in TURNS or role is None:
            opening += escape(json.dumps(role)) + "\n"
        visitor = PartVisitor()
        for part in turn["parts"] or []:
            visitor.visit(part)
        text, starts = visitor.render()
        start = at + len(opening)
        if role == "assistant":
            loss.append({"start": start, "end": start + len(text)})
        attached += [{"turn": number, "type": a["type"], "ref": a["ref"], "start": start + s, "tokens": a["tokens"]} for a, s in zip(visitor.attachments, starts)]
        out += [opening, text, closing]
        at = start + len(text) + len(closing)
    return "".join(out), loss, attached


_TURN = re.compile("|".join(rf"{re.escape(a)}(?P<r{k}>.*?){re.escape(b)}" for k, (a, b) in enumerate(TURNS.values())), re.DOTALL)


def parse(formatted: str) -> list[tuple[str | None, str]]:
    """Role and text of every turn, read back from a formatted conversation; placeholders stay in the text."""
    if not formatted.startswith(BEGIN):
        raise ValueError("not a formatted conversation")
    out, at = [], len(BEGIN)
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        role, text = list(TURNS)[int(found.lastgroup[1:])], found[found.lastgroup]
        if role is None:
            name, _, text = text.partition("\n")
            role = json.loads(unescape(name))
        out.append((role, unescape(text)))
        at = found.end()
    return out


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("array<double>").alias("size")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    Turns are ordered by ``turn`` (null first), equal ones by role and content; repeated rows are
    turns of their own.  Null parts and null texts are empty.  Offsets count code points.  A
    conversation is one value of the output, so its rows do meet in one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("start", pa.int32()), ("end", pa.int32())])
        places = pa.schema([("turn", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("tokens", pa.int32())])
        for batch in batches:
            made = [format_turns(turns.as_py()) for turns in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([m[0] for m in made], pa.string()),
                    pa.array([m[1] for m in made], pa.list_(pa.struct(fields))),
                    pa.array([m[2] for m in made], pa.list_(pa.struct(places))),
                    pa.array([sum(a["tokens"] for a in m[2]) for m in made], pa.int64()),
                ],
                names=["conv_id", "formatted", "loss", "attachments", "attachment_tokens"],
            )

    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", "role", "parts").alias("row"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")).mapInArrow(run, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted``, ``turns`` (role and text of each) and ``learned`` (all text under the loss mask), from the formatted text and its mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append([{"role": r, "text": t} for r, t in parse(text)])
                learned.append("".join(unescape(text[s["start"] : s["end"]]) for s in loss))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(turns, pa.list_(turn)), pa.array(learned, pa.string())], names=["conv_id", "formatted", "turns", "learned"])

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned string")
