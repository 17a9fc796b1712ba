"""Conversations as training text that parses back to exactly the turns it was made from.

A turn is ``<|im_start|>role``, a new line, the text and ``<|im_end|>`` with a new line. Texts may hold
such marks themselves. Each turn is therefore parsed again after rendering, and as long as the parser
doesn't give back role and text as they were, the conflicting strings are escaped once more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED_MARK = re.compile(r"<\\(\\*)\|")
# Neither role nor text may hold a mark.
_OTHER = r"(?!<\|im_(?:start|end)\|>)"
_TURN = re.compile(rf"<\|im_start\|>((?:{_OTHER}[^\n])*)\n([^<]*(?:{_OTHER}<[^<]*)*)<\|im_end\|>\n")
_LETTERS = {"\\\\": "\\", "\\n": "\n"}


def _escaped(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def _plain(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1|", text)


def _escaped_role(role: str) -> str:
    return _escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\[\\n]", lambda m: _LETTERS[m[0]], _plain(role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn; an error if anything lies outside the turns."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        turns.append((_plain_role(turn[1]), _plain(turn[2])))
        at = turn.end()
    return turns


def _parses_to(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn as formatted text, and where its (perhaps escaped) text begins and ends there."""
    shown_role, shown = role, text
    while True:
        formatted = f"{START}{shown_role}\n{shown}{END}\n"
        if _parses_to(formatted, role, text):
            begin = len(START) + len(shown_role) + 1
            return formatted, begin, begin + len(shown)
        if shown_role == role and not _parses_to(f"{START}{role}\n{END}\n", role, ""):
            shown_role = _escaped_role(role)
        else:
            shown = _escaped(shown)


def format_turns(conversations: DataFrame) -> DataFrame:
    """Each row of ``conversations`` (conv_id, turn, role, text) as formatted text.

    Returns conv_id, turn, formatted, and the span ``loss_start`` to ``loss_end`` of ``formatted`` (in
    characters) that training learns from: an assistant's text, or null. A conversation is the text of
    its rows on end, by turn; rows of one turn follow in the order of their formatted text, null turns
    come first. Null roles and texts count as empty. Repeated rows stay; further columns are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [role or "" for role in batch["role"].to_pylist()]
            turns = [render(role, text or "") for role, text in zip(roles, batch["text"].to_pylist())]
            learned = [role == LEARNED_ROLE for role in roles]
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], batch["turn"], pa.array([turn[0] for turn in turns], pa.string()),
                pa.array([turn[1] if yes else None for turn, yes in zip(turns, learned)], pa.int64()),
                pa.array([turn[2] if yes else None for turn, yes in zip(turns, learned)], pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Digest:
    """What has been read of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        self.chars += len(formatted)
        if loss_start is not None:
            learned = _plain(formatted[loss_start:loss_end])
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse what ``format_turns`` returned: counts and digests of each conversation.

    ``turns_sha256`` covers role, new line, text and new line of every turn, ``loss_sha256`` the texts
    under the loss mask. A task reads its conversations turn by turn, however long one is.
    """
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)

        names = [column.split()[0] for column in columns.split(", ")]
        schema = pa.schema([(name, pa.string() if name.endswith("sha256") else pa.int64()) for name in names])
        current, done = None, []
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[name].to_pylist() for name in
                                                   ("conv_id", "formatted", "loss_start", "loss_end"))):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = _Digest(conv_id)
                current.add(text, start, end)
            if done:
                yield out(done)
                done = []
        if current is not None:
            yield out([current.row()])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(run, columns))
