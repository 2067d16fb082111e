"""Formatting conversations as training text that can be read back exactly.

A turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and
another line break.  A text may itself hold these marks, and a model must not
take them for real ones.  So every turn is parsed again after it was rendered.
If the parser does not return the very same role and text, the marks inside
them are escaped, which the parser undoes.

The parser is back in its first state after every turn, so turns that survive
the round trip one by one also survive it together.  That allows formatting a
conversation of any length as a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a line break in a role, which ends at the first line break.
BREAK = "<|break|>"
# A mark gets one more backslash when escaped, so escaping can be repeated.
_MARK = re.compile(r"<(\\*\|(?:im_start|im_end|break)\|>)")
_ESCAPED_MARK = re.compile(r"<\\(\\*\|(?:im_start|im_end|break)\|>)")
#: Characters after which a conversation goes on in a further row.
PART_CHARS = 1 << 20
LEARNED_ROLE = "assistant"

FORMATTED = "part int, text string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted text; ValueError if it is malformed."""
    turns, at = [], 0
    while at < len(formatted):
        role_end = formatted.find("\n", at)
        text_end = formatted.find(END, role_end)
        if not formatted.startswith(START, at) or role_end < 0 or text_end < 0 or formatted[text_end + len(END):][:1] != "\n":
            raise ValueError(f"no complete turn at character {at}")
        role, text = formatted[at + len(START):role_end], formatted[role_end + 1:text_end]
        if START in role or START in text or END in role:
            raise ValueError(f"a mark inside the turn at character {at}")
        turns.append((unescape(role.replace(BREAK, "\n")), unescape(text)))
        at = text_end + len(END) + 1
    return turns


def _survives(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends there."""
    head, body = START + role + "\n", text
    if not _survives(head + body + END + "\n", role, text):
        head, body = START + escape(role).replace("\n", BREAK) + "\n", escape(text)
        if not _survives(head + body + END + "\n", role, text):
            raise ValueError(f"cannot format a turn of role {role!r}")
    return head + body + END + "\n", len(head), len(head) + len(body)


def _by_conversation(df: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows in one task, in order; sorting spills to disk."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """One formatted text per conversation, from rows of one turn each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    ordered by ``turn`` (NULL first), then by role and text; repeated rows stay.
    A NULL role or text counts as empty, and rows without a ``conv_id`` form one
    conversation.  ``loss`` lists the character spans that a model learns to
    write: the assistant's texts.  A conversation over ``part_chars`` characters
    goes on in further rows, numbered by ``part`` and cut between turns.
    """
    rows = _by_conversation(turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]),
                            "turn", "role", "text").select("conv_id", "role", "text")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, part, pieces, size, loss = None, 0, [], 0, []
        for batch in batches:
            ids, done = batch.column(0), []
            for row, (conv_id, role, text) in enumerate(zip(ids.to_pylist(), *(c.to_pylist() for c in batch.columns[1:]))):
                if pieces and (conv_id != conversation or size >= part_chars):
                    done.append((conversation, part, "".join(pieces), loss))
                    part, pieces, size, loss = part + 1, [], 0, []
                if conv_id != conversation:
                    conversation, part = conv_id, 0
                piece, start, end = render(role, text)
                if role == LEARNED_ROLE:
                    loss.append({"start": size + start, "end": size + end})
                pieces.append(piece)
                size += len(piece)
            yield _parts(done, ids.type)
        if pieces:
            yield _parts([(conversation, part, "".join(pieces), loss)], ids.type)

    def _parts(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int32(), pa.string(), kind))],
                                          names=["conv_id", "part", "text", "loss"])

    return rows.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of formatted conversations recovers, as counts and digests.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line break, text
    and line break of every turn; ``loss_chars`` and ``loss_sha256`` over the
    texts in the loss spans; and ``formatted_chars``.
    """
    rows = _by_conversation(formatted.select("conv_id", "part", "text", "loss"), "part").select("conv_id", "text", "loss")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            ids, done = batch.column(0), []
            for conv_id, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conversation:
                    if state is not None:
                        done.append((conversation, *_result(state)))
                    conversation, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["end"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield _rows(done, ids.type)
        if state is not None:
            yield _rows([(conversation, *_result(state))], ids.type)

    def _result(state: list) -> tuple:
        return state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def _rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = (id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)], names=names)

    return rows.mapInArrow(run, f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
