"""Chat formatting: turns become text segments with a loss flag each, from a declarative template.

A finite-state machine over the roles checks the order of the turns.  The
template marks where turns begin and end; control strings that occur inside a
text are escaped, so the formatted text can always be taken apart again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.llm.exact_ids import map_with_exact_ids

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How each role's turns are marked, which of them are trained on, and which turn may follow which.

    ``marks`` has the control strings before and after a text, by role; a role
    that it lacks, or a null one, takes those of ``other``, whose middle string stands
    between the role's name and the text.  ``follows`` has the
    roles allowed after each role, and after ``None``, the start.  ``ends`` has
    the roles a conversation may end with.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[TURN]", "[SAYS]", "[/TURN]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("assistant",)

    def controls(self, *more: str) -> re.Pattern:
        """Any control string, or one of ``more``, as the pattern's only group."""
        strings = {mark for marks in [*self.marks.values(), self.other] for mark in marks} | set(more)
        return re.compile(f"({'|'.join(sorted(map(re.escape, strings), key=len, reverse=True))})")

    def around(self, role: str | None, escapes: re.Pattern) -> tuple[str, str]:
        """What stands before and after a text of ``role``."""
        if role in self.marks:
            return self.marks[role]
        opens, says, closes = self.other
        return opens + self.escape(role or "", escapes) + says, closes

    def read(self, formatted: str, controls: re.Pattern) -> Iterator[tuple[str, str]]:
        """The role and text of every turn in a formatted text; a missing role comes back empty."""
        roles = {opens: (role, closes) for role, (opens, closes) in self.marks.items()}
        pieces = iter(controls.split(formatted))
        while (outside := next(pieces)) == "" and (opens := next(pieces, None)) is not None:
            if opens == self.other[0]:
                role, says, closes = unescape(next(pieces)), next(pieces), self.other[2]
                fine = says == self.other[1]
            else:
                (role, closes), fine = roles.get(opens, (None, None)), opens in roles
            text = next(pieces)
            if not fine or next(pieces, None) != closes:
                raise ValueError(f"a turn that opens with {opens} does not end as the template says")
            yield role, unescape(text)
        if outside:
            raise ValueError("text outside of all turns")

    def escape(self, text: str, controls: re.Pattern) -> str:
        """``text`` with the escape character inside every control string, after its first character.

        No control string is left in the result, and a doubled escape character
        stands for one of the text's own.
        """
        return controls.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that :meth:`ChatTemplate.escape` was given.

    Every escape character of the formatted text either follows another one, and
    both stand for one, or was put in.
    """
    return re.sub(r"\\(\\?)", r"\1", text)


SEGMENTS = "place bigint, turn_no bigint, role string, part string, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Segments of every conversation in order: joined, their ``text`` is the formatted conversation.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored.  Each turn gives three segments (``part`` is ``open``, ``body`` or
    ``close``); only the bodies of trained roles carry the ``loss`` flag.  The
    ``in_order`` flag is false from the first turn that may not follow the one
    before it, and on the last turn when the conversation may not end there; such
    conversations are formatted all the same.

    A null text counts as empty.  Rows without a ``conv_id`` form one
    conversation.  Rows that share a turn number are ordered by role and text,
    and repeated rows are turns of their own.  An empty table gives no segments.
    The segments of a conversation are streamed by one task, in order, so a very
    long conversation needs no more memory than a short one.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        escapes = template.controls(ESCAPE)
        waiting = None  # the latest turn, kept until it is known whether another one follows
        conv: object = object()
        state, number, fine = None, 0, True
        columns = ["conv_id", *(name.split()[0] for name in SEGMENTS.split(", "))]

        def emit(turn: tuple, last: bool) -> list[tuple]:
            conv_id, number, role, text, fine = turn
            before, after = template.around(role, escapes)
            fine = fine and (not last or role in template.ends)
            body = template.escape(text, escapes)
            parts = (("open", before, False), ("body", body, role in template.trained), ("close", after, False))
            return [
                (conv_id, 3 * number + i, number, role, part, out, loss, fine) for i, (part, out, loss) in enumerate(parts)
            ]

        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                role = None if pd.isna(role) else role
                starts = conv_id != conv
                if waiting is not None:
                    out += emit(waiting, starts)
                if starts:
                    conv, state, number, fine = conv_id, None, 0, True
                fine = fine and role in template.follows.get(state, ())
                waiting, state, number = (conv_id, number, role, text, fine), role, number + 1
            if out:
                yield pd.DataFrame(out, columns=columns)
        if waiting is not None:
            yield pd.DataFrame(emit(waiting, True), columns=columns)

    return map_with_exact_ids(ordered, segments, "conv_id", SEGMENTS)


def summarise_formatted(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What the formatted conversations say when they are read back, one row per conversation.

    Roles and texts are taken from the formatted text alone, by the marks of its
    ``template``; text that doesn't follow them is an error.
    ``turns_sha256`` digests each turn's role and text, each followed by a line feed; ``loss_chars`` and ``loss_sha256`` cover the unescaped text
    under the loss flag; ``formatted_chars`` counts the formatted text's code
    points; ``in_order`` tells whether all turns were allowed.  ``segments`` must
    come straight from :func:`format_conversations`, whose order is used.
    """
    template = template or ChatTemplate()
    schema = (
        "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, in_order boolean"
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls = template.controls()
        conv, row, formatted = object(), None, ""
        turns_hash = loss_hash = None

        def done() -> dict:
            return row | {"turns_sha256": turns_hash.hexdigest(), "loss_sha256": loss_hash.hexdigest()}

        for batch in batches:
            out = []
            columns = (batch[name] for name in ("conv_id", "part", "text", "loss", "in_order"))
            for conv_id, part, text, loss, in_order in zip(*columns):
                if conv_id != conv:
                    if row is not None:
                        out.append(done())
                    conv, turns_hash, loss_hash = conv_id, hashlib.sha256(), hashlib.sha256()
                    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "in_order": True}
                row["formatted_chars"] += len(text)
                row["in_order"] &= bool(in_order)
                if loss:
                    plain = unescape(text)
                    row["loss_chars"] += len(plain)
                    loss_hash.update(plain.encode())
                formatted += text
                if part == "close":
                    for role, plain in template.read(formatted, controls):
                        row["n_turns"] += 1
                        turns_hash.update(f"{role}\n{plain}\n".encode())
                    formatted = ""
            if out:
                yield pd.DataFrame(out)
        if row is not None:
            yield pd.DataFrame([done()])

    return map_with_exact_ids(segments, read, "conv_id", schema)
