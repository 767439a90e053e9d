"""Chat formatting: turns of typed content parts become one text with a loss mask.

A turn is written as `<turn ROLE>` TEXT `</turn>` and a line break. A visitor flattens its parts in order: text is
escaped, and an image, audio clip or document becomes a numbered placeholder, with its reference and the
number of tokens it expands to kept beside the text.

Control strings inside texts get one more backslash after their `<`, and reading takes one away again. So none
is left in a text, and every text comes back as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens that an attachment expands to, per image tile, second of audio or document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
LOSS_ROLE = "assistant"
CONTROL = r"/?(?:turn|image|audio|document)\b"
CLOSED = re.compile(rf"<(\\*{CONTROL})")
OPENED = re.compile(rf"<\\(\\*{CONTROL})")
TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.S)
PART = "struct<kind:string,text:string,ref:string,units:int>"
ATTACHMENT = "struct<kind:string,ref:string,tokens:long>"
FORMATTED = f"conv_id long, formatted string, loss_spans array<struct<start:long,stop:long>>, attachments array<{ATTACHMENT}>"


def escape(text: str) -> str:
    return CLOSED.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return OPENED.sub(r"<\1", text)


@dataclass
class Flattener:
    """Visits the content parts of a conversation and collects what they become."""

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict[str, Any]] = field(default_factory=list)
    length: int = 0

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict[str, Any]) -> None:
        """Writes one part; a kind of its own has a `visit_KIND` method."""
        getattr(self, f"visit_{part['kind']}", self.visit_attachment)(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self.write(part["text"] or "")

    def visit_attachment(self, part: dict[str, Any]) -> None:
        if part["kind"] not in TOKENS_PER_UNIT:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        tokens = TOKENS_PER_UNIT[part["kind"]] * (part["units"] or 1)
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": tokens})
        self.write(f"<{part['kind']} {len(self.attachments)}>")


def merged_texts(parts: list[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    """The parts with neighbouring texts joined and escaped, so no control string forms across two of them."""
    text = ""
    for part in parts:
        if part["kind"] == "text":
            text += part["text"] or ""
            continue
        yield {"kind": "text", "text": escape(text)}
        yield part
        text = ""
    yield {"kind": "text", "text": escape(text)}


def format_conversation(turns: list[dict[str, Any]]) -> tuple[str, list[dict[str, int]], list[dict[str, Any]]]:
    """The text of a conversation, the spans of it under the loss mask, and its attachments."""
    out, spans = Flattener(), []
    for turn in turns:
        out.write(f"<turn {quote(turn['role'] or '', safe='')}>")
        start = out.length
        for part in merged_texts(turn["parts"] or []):
            out.visit(part)
        if turn["role"] == LOSS_ROLE:
            spans.append({"start": start, "stop": out.length})
        out.write("</turn>\n")
    return "".join(out.pieces), spans, out.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation; placeholders stay in the text."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def formatted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("formatted", pa.string()),
            ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
            ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))),
        ]
    )
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = []
            for row in batch.slice(start, 512).to_pylist():
                text, spans, attachments = format_conversation(row["turns"])
                rows.append({"conv_id": row["conv_id"], "formatted": text, "loss_spans": spans, "attachments": attachments})
            yield pa.RecordBatch.from_pylist(rows, schema)


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Turns whose `text` column becomes their one content part."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("units"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(f"array<{PART}>").alias("parts"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (assistant texts) and attachments.

    `turns` has conv_id, turn, role and parts, an array of (kind, text, ref, units); other columns are ignored. Turns go by
    number, null first; equal numbers by role and parts; repeated rows all stay. A null role or text is
    empty. A conversation becomes one row, so its turns have to fit in one.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return grouped.mapInArrow(formatted_rows, FORMATTED)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: digests of turns and of text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, masked = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns.append(read_turns(text))
                masked.append("".join(unescape(text[s["start"] : s["stop"]]) for s in spans))
            told = ["".join(f"{role}\n{text}\n" for role, text in conversation) for conversation in turns]
            columns = [batch.column("conv_id"), pa.array(map(len, turns), pa.int64()), pa.array(told, pa.string()), pa.array(masked, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("formatted")], ["conv_id", "n_turns", "told", "masked", "formatted"])

    rows = formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, "conv_id long, n_turns long, told string, masked string, formatted string"
    )
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256)
    return rows.select(
        "conv_id",
        "n_turns",
        digest("told").alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        digest("masked").alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
