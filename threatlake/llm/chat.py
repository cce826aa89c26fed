"""Chat formatting: conversations rebuilt from their event logs, then rendered for training.

A log holds what happened, in order: whole messages, streamed pieces of a message, edits
and regenerations. Logs are partitioned by conversation and sorted, and the events are
folded into the messages that stand at the end. A turn is rendered as
``### role: text </turn>`` and a line break. Control strings inside roles and texts are
escaped with backslashes, so the rendered text can be read back exactly. The loss mask
covers the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlake.llm.arrow import runs

ASSISTANT = "assistant"
TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?) </turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """The text without any control string: no ``##``, no ``</`` and no lone backslash."""
    return re.sub("(?<=#)#", r"\\#", text.replace("\\", "\\\\")).replace("</", "<\\/")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def fold(events: Iterable[tuple]) -> list[tuple[str, str]]:
    """Final (role, text) messages of a sorted log of (message, kind, role, text) events.

    ``delta`` adds to its message, ``edit`` puts a new text in its place and
    ``regenerate`` empties it for the deltas that follow; any other kind, null included,
    is a whole message. A null message id belongs to no other event. Null roles and
    texts count as empty. Messages stand in the order of their first events.
    """
    messages: dict[object, list] = {}
    for message, kind, role, text in events:
        own = messages.setdefault(object() if message is None else message, [role or "", []])
        if kind != "delta":
            own[1].clear()
        own[0] = role or own[0]
        own[1].append(text or "")
    return [(role, "".join(texts)) for role, texts in messages.values()]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and where the assistant's texts start and end in it."""
    out, length, starts, ends = [], 0, [], []
    for role, text in messages:
        head, body = f"### {escape(role).replace(':', '\\:')}: ", escape(text)
        if role == ASSISTANT:
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body))
        out.append(f"{head}{body} </turn>\n")
        length += len(out[-1])
    return "".join(out), starts, ends


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Stored turns (``conv_id, turn, role, text``) as a log of whole messages."""
    return turns.select("conv_id", F.col("turn").alias("seq"), F.lit(None).cast("string").alias("message"),
                        F.lit("message").alias("kind"), "role", "text")


def format_chats(events: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_start, loss_end)`` for each conversation of a log.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``; more
    columns are ignored. ``loss_start`` and ``loss_end`` are arrays of places, in code
    points, between which the loss counts. Events with equal ``seq`` go by message, role,
    text and kind, repeated rows stay, and rows without ``conv_id`` form one conversation. A
    conversation is one row of the result, so its text must fit into a task's memory.
    """
    rows = events.select(F.col("conv_id").isNull().alias("lost"),
                         F.coalesce(F.col("conv_id").cast("bigint"), F.lit(0)).alias("conv_id"),
                         "seq", F.col("message").cast("string").alias("message"), "kind", "role", "text")

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in runs(batches, ["lost", "conv_id"]):
            log = list(zip(*(table[c].to_pylist() for c in ("message", "kind", "role", "text")), strict=True))
            done = [render(fold(log[a:b])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            first = table.take(pa.array(cuts[:-1]))
            ids = [None if lost else i for lost, i in
                   zip(first["lost"].to_pylist(), first["conv_id"].to_pylist(), strict=True)]
            formatted, starts, ends = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(formatted, pa.string()),
                 pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                ["conv_id", "formatted", "loss_start", "loss_end"])

    return (rows.repartition("lost", "conv_id")
            .sortWithinPartitions("lost", "conv_id", "seq", "message", "role", "text", "kind")
            .mapInArrow(build, "conv_id bigint, formatted string, loss_start array<bigint>, loss_end array<bigint>"))
