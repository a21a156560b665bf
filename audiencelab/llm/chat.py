"""Rebuild conversations from their event logs and render them as training text.

A log holds whole messages, streamed pieces, edits and regenerations. Events are
dealt by conversation, sorted by sequence and folded one by one, so a task holds
one conversation at a time. The template marks every turn; control strings inside
a text are escaped so that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED = "conv_id bigint, n_turns bigint, formatted string, loss array<struct<start:bigint,end:bigint>>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some stand there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(messages: list[list[str]], kind: str | None, role: str | None, text: str | None) -> None:
    """Apply one event to the messages so far.

    ``message`` adds a turn, ``delta`` continues the last one (or starts one),
    ``edit`` replaces the last text of that role, ``regenerate`` drops the last
    turn of that role and all after it before adding the new one. An edit or a
    regeneration with nothing to change adds a turn. Null texts and roles are empty.
    """
    role, text = role or "", text or ""
    last = next((i for i in range(len(messages) - 1, -1, -1) if messages[i][0] == role), None)
    if kind == "delta" and messages and messages[-1][0] == role:
        messages[-1][1] += text
    elif kind == "edit" and last is not None:
        messages[last][1] = text
    else:
        if kind == "regenerate" and last is not None:
            del messages[last:]
        messages.append([role, text])


def render(messages: list[list[str]]) -> tuple[str, list[dict[str, int]]]:
    """The marked-up conversation and the stretches of it to learn from: the assistant's texts."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{_role(role)}\n", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(_read_role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    done: list[dict] = []
    current, messages = None, []

    def close() -> None:
        if messages:
            formatted, loss = render(messages)
            done.append({"conv_id": current, "n_turns": len(messages), "formatted": formatted, "loss": loss})

    for batch in batches:
        for conv, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "kind", "role", "text"))):
            if conv != current:
                close()
                current, messages = conv, []
            fold(messages, kind, role, text)
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    close()
    yield pa.RecordBatch.from_pylist(done, schema)


def format_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, formatted, loss)`` from events ``(conv_id, seq, kind, role, text)``.

    Events without ``seq`` come last. Those with equal ``seq`` are taken in the
    order of kind, role and text, nulls first; repeated events are applied each time. ``loss`` holds code
    point offsets. Events without a conversation id form one conversation.
    """
    dealt = events.select(F.col("conv_id").cast("long"), "seq", "kind", "role", "text").repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", F.col("seq").asc_nulls_last(), "kind", "role", "text").mapInArrow(_conversations, FORMATTED)


def turn_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``) and digest what can be read back from the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                whole, turns = row["formatted"], read_back(row["formatted"])
                learnt = "".join(unescape(whole[s["start"] : s["end"]]) for s in row["loss"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest(), len(whole)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    formatted = format_conversations(turns.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text"))
    return formatted.mapInArrow(run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
