"""Render conversations as training text that can be read back exactly.

A turn is written as ``<turn>``, its role, ``<text>``, its text and ``</turn>``,
each part on lines of its own. A text may contain these marks itself. Every
rendered turn is therefore parsed again and compared to its source; where they
differ, a backslash is put before the marks in the text until they agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.rows import packed, unpacked

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
TRAINED_ROLE = "assistant"

# A match starts where no backslash comes before, so a long run of them is read once.
_MARK = re.compile(rf"(?<!\\)(\\*)({OPEN}|{BODY}|{CLOSE})")


def escape(text: str) -> str:
    """Put a backslash before every mark, and before the backslashes that stand there."""
    return _MARK.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take a backslash from before every mark that has one."""
    return _MARK.sub(lambda mark: mark[1][1:] + mark[2], text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation.

    A turn's role ends at the first line that is ``<text>``, and its text at
    the first line after that which is ``</turn>``.
    """
    turns, at = [], 0
    while at < len(rendered):
        start = at + len(OPEN) + 1
        middle = rendered.find(f"\n{BODY}\n", start)
        end = rendered.find(f"\n{CLOSE}\n", middle + len(BODY) + 2)
        if not rendered.startswith(f"{OPEN}\n", at) or middle < 0 or end < 0:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(rendered[start:middle]), unescape(rendered[middle + len(BODY) + 2 : end])))
        at = end + len(CLOSE) + 2
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn, with the start and end of its text in it."""
    for change in (str, escape):
        head = f"{OPEN}\n{change(role)}\n{BODY}\n"
        body = change(text)
        rendered = f"{head}{body}\n{CLOSE}\n"
        if _recovers(rendered, role, text):
            break
    return rendered, len(head), len(head) + len(body)


def _recovers(rendered: str, role: str, text: str) -> bool:
    try:
        return parse(rendered) == [(role, text)]
    except ValueError:
        return False


_TURN = T.StructType(
    [
        T.StructField("rendered", T.StringType()),
        T.StructField("loss_start", T.LongType()),
        T.StructField("loss_end", T.LongType()),
    ]
)
_TURN_ARROW = pa.struct([("rendered", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])


@F.arrow_udf(_TURN)
def rendered_turn(roles: pa.Array, texts: pa.Array) -> pa.Array:
    """Render turns, and mask the text of those whose role is trained."""
    out = []
    for role, text in zip(roles, texts):
        role = role.as_py() or ""
        rendered, start, end = render(role, text.as_py() or "")
        mask = (start, end) if role == TRAINED_ROLE else (None, None)
        out.append({"rendered": rendered, "loss_start": mask[0], "loss_end": mask[1]})
    return pa.array(out, _TURN_ARROW)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render the rows of conversations (``role``, ``text``), one row each.

    Keeps all columns and adds ``rendered``, the turn as training text, and
    ``loss_start`` and ``loss_end``: the part of it, in characters, that a
    model is trained to write; null for all roles but the assistant's. The
    rendered turns of a conversation, end to end, are the conversation. No
    row needs another, however long the conversation. Nulls count as empty.
    """
    rows = packed(turns, turn=rendered_turn("role", "text"))
    return unpacked(rows, F.col("turn.rendered"), F.col("turn.loss_start"), F.col("turn.loss_end"))


_READ = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations (``conv_id``, ``turn``) and sum up what they hold.

    Returns one row per conversation: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line end, text and line end of every turn),
    ``loss_chars`` and ``loss_sha256`` (of all trained text, unescaped), and
    ``formatted_chars``. Turns are read in order of ``turn``, with ties by
    their rendered text, and never held together. A missing ``conv_id`` is a
    conversation of its own.
    """
    rows = formatted.select("conv_id", "turn", "rendered", "loss_start", "loss_end")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "rendered")
    return rows.mapInArrow(_sum_up, _READ)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of a sorted partition."""
    now: _Summary | None = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now.conv_id != row["conv_id"]:
                done += [now.row()] if now else []
                now = _Summary(row["conv_id"])
            now.add(row)
        if done:
            yield pa.RecordBatch.from_pylist(done, _Summary.SCHEMA)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], _Summary.SCHEMA)


class _Summary:
    """What a conversation holds, as far as it has been read."""

    SCHEMA = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all_turns, self.loss = sha256(), sha256()

    def add(self, row: dict) -> None:
        for role, text in parse(row["rendered"]):
            self.turns += 1
            self.all_turns.update(f"{role}\n{text}\n".encode())
        if row["loss_start"] is not None:
            trained = unescape(row["rendered"][row["loss_start"] : row["loss_end"]])
            self.loss_chars += len(trained)
            self.loss.update(trained.encode())
        self.chars += len(row["rendered"])

    def row(self) -> dict:
        values = (self.conv_id, self.turns, self.all_turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)
        return dict(zip(self.SCHEMA.names, values))
