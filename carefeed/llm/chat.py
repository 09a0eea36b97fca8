"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document. A visitor turns each
part into text in order: attachments become placeholders, whose references and token
counts are recorded beside the text. Turns are marked by control strings. The
same strings inside a message are escaped with a backslash, which can be undone
exactly, so no text can open or close a turn.

Each turn is formatted on its own, so a conversation of any length is never held in
one place; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Control strings of common chat formats, as an opening character and what follows it.
CONTROL = r"\||/?s>|</?SYS>>|/?INST\]"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
TURN, BODY, END = "<|turn|>", "<|says|>", "<|end|>\n"
FORMATTED = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*)<\|end\|>\n", re.S)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):\d+\|>")

#: Tokens an attachment expands to: image patches of 28 pixels, 25 a second of audio, 800 a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 800

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
RESULT = (
    "formatted string, loss_start bigint, loss_end bigint, "
    "attachments array<struct<kind:string,uri:string,position:int,tokens:bigint>>"
)


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one message; one ``visit_`` method for each kind."""

    def __init__(self) -> None:
        #: Each piece of text, and whether it is a placeholder.
        self.pieces: list[tuple[bool, str]] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        method = getattr(self, f"visit_{kind}", None)
        if method is None:
            raise ValueError(f"unknown content part: {kind}")
        method(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append((False, part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / PATCH) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * PAGE_TOKENS)

    def attach(self, part: dict, tokens: int) -> None:
        position = len(self.attachments)
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "position": position, "tokens": tokens})
        self.pieces.append((True, f"<|{part['kind']}:{position}|>"))

    def body(self) -> str:
        """Texts escaped, placeholders not. Neighbouring texts are escaped as one."""
        runs = groupby(self.pieces, key=lambda piece: piece[0])
        return "".join("".join(p for _, p in run) if made else escape("".join(p for _, p in run)) for made, run in runs)


def format_turn(role: str, parts: list[dict], learned: bool) -> dict:
    """One turn as text, and where the part to learn starts and ends in it."""
    visitor = PartVisitor()
    for part in parts:
        visitor.visit(part)
    head = f"{TURN}{escape(role)}{BODY}"
    body = visitor.body()
    start, end = (len(head), len(head) + len(body)) if learned else (0, 0)
    return {
        "formatted": f"{head}{body}{END}",
        "loss_start": start,
        "loss_end": end,
        "attachments": visitor.attachments,
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its placeholders."""
    role, body = FORMATTED.fullmatch(formatted).groups()
    return unescape(role), read_text(body)


def read_text(body: str) -> str:
    return "".join(unescape(text) for text in PLACEHOLDER.split(body))


def format_turns(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``messages`` with ``parts`` replaced by ``formatted``, ``loss_start``, ``loss_end`` and ``attachments``.

    ``messages`` has ``role`` and ``parts`` (see PARTS). The loss covers the texts of ``learned_role``;
    elsewhere it is the empty span at 0. A null role or text counts as empty, a part
    without a kind as text, and a turn without parts has an empty text. Repeated
    turns are formatted each. Input columns named like the results are replaced.
    """

    def form(roles: pa.Array, parts: pa.Array) -> pa.Array:
        turns = zip(roles.to_pylist(), parts.to_pylist(), strict=True)
        rows = [format_turn(role or "", content or [], role == learned_role) for role, content in turns]
        link = pa.struct({"kind": pa.string(), "uri": pa.string(), "position": pa.int32(), "tokens": pa.int64()})
        span = {"loss_start": pa.int64(), "loss_end": pa.int64()}
        return pa.array(rows, pa.struct({"formatted": pa.string(), **span, "attachments": pa.list_(link)}))

    outputs = ("parts", "formatted", "loss_start", "loss_end", "attachments")
    kept = [F.col(f"`{c}`") for c in messages.columns if c.lower() not in outputs]
    turn = F.arrow_udf(form, RESULT)("role", F.col("parts").cast(PARTS))
    return messages.select(*kept, turn.alias("_turn")).select(*kept, "_turn.*")


def in_order(turns: DataFrame, key: str, order: str) -> DataFrame:
    """Turns arranged so that each conversation lies in one partition, in order, for streaming over it."""
    return turns.repartition(key).sortWithinPartitions(key, order, "role", "formatted")


def conversation_digests(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """What each conversation says, read back from its formatted turns.

    One row per key: ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed
    of each turn, ``loss_chars`` and ``loss_sha256`` over the learned texts, and
    ``formatted_chars``. Turns pass one by one, so memory does not grow with a conversation.
    Turns with a null key form a conversation; ties in order go by role and text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current, done = None, []

        def close() -> None:
            conv, count, said, chars, learned, length = current
            done.append((conv, count, said.hexdigest(), chars, learned.hexdigest(), length))

        for batch in batches:
            for conv, formatted, start, end in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if current is None or current[0] != conv:
                    if current is not None:
                        close()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                current[2].update(f"{role}\n{text}\n".encode())
                learned = read_text(formatted[start:end])
                current[4].update(learned.encode())
                current[1], current[3], current[5] = current[1] + 1, current[3] + len(learned), current[5] + len(formatted)
            if done:
                columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
                done = []
        if current is not None:
            close()
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"`{key}` long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ready = in_order(turns, key, order).select(F.col(key).cast("long"), "formatted", "loss_start", "loss_end")
    return ready.mapInArrow(digest, schema)
