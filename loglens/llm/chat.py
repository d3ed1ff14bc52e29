"""Format conversations as training text with a mask for the loss.

A template says how a turn is written, which roles may follow which, and whose
text is learnt. A state machine over the roles follows each conversation turn by
turn and emits segments of text, each with its loss flag. Control strings
inside texts are escaped, so the output can be read back without doubt.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written. ``follows`` names the roles allowed after each role; ``""`` is the start."""

    opening: str = "### "
    colon: str = ": "
    closing: str = "</turn>\n"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def escape(self, text: str) -> str:
        """``text`` with no control string in it; a backslash goes before every backslash and inside every control string."""
        text = text.replace("\\", "\\\\")
        for control in (self.opening, self.closing.strip()):
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def escape_role(self, role: str) -> str:
        return self.escape(role).replace(":", "\\:")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


SEGMENTS = "conv_id {id}, turn bigint, text string, loss boolean, in_order boolean"


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments of every conversation: ``conv_id``, ``turn`` (from 0), ``text``, ``loss`` and ``in_order``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by number, those
    without one last, equal ones by role and text. A null role or text is empty.
    ``in_order`` tells whether the role may follow the one before. The segments of a
    conversation lie together and in order; each row is formatted as it streams
    by, so a conversation of any length takes no memory to speak of.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, state = object(), 0, ""
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, number, state = conv, 0, ""
                allowed = role in template.follows.get(state, ())
                out += [(conv, number, template.opening + template.escape_role(role) + template.colon, False, allowed),
                        (conv, number, template.escape(text), role in template.learnt, allowed),
                        (conv, number, template.closing, False, allowed)]
                number, state = number + 1, role
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                                             ["conv_id", "turn", "text", "loss", "in_order"])

    return rows.mapInArrow(segments, SEGMENTS.format(id=dict(turns.dtypes)["conv_id"]))


def digest_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Read the formatted conversations back and sum each up in one row.

    Gives the number of turns, a digest of roles and texts as read from the
    output, length and digest of what the loss is taken over, the length of
    the output, and whether all turns were in order.
    """
    header = re.compile(re.escape(template.opening) + r"((?:[^\\:]|\\.)*)" + re.escape(template.colon), re.DOTALL)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, state, kind = [], object(), None, pa.int64()

        def close() -> None:
            if state:
                done.append((now, state["turns"], state["all"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"], state["in_order"]))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 7
            types = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, text, loss, in_order in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss", "in_order"))):
                if conv != now:
                    close()
                    now, state = conv, {"turns": 0, "all": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0, "in_order": True}
                state["chars"] += len(text)
                state["in_order"] &= in_order
                if role := header.fullmatch(text):
                    state["turns"] += 1
                    state["all"].update(template.unescape(role[1]).encode() + b"\n")
                elif text == template.closing:
                    state["all"].update(b"\n")
                else:
                    state["all"].update(template.unescape(text).encode())
                if loss:
                    state["loss_chars"] += len(template.unescape(text))
                    state["loss"].update(template.unescape(text).encode())
            yield flush()
            done.clear()
        close()
        yield flush()

    id_type = dict(turns.dtypes)["conv_id"]
    return format_chats(turns, template).mapInArrow(
        read, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, in_order boolean")
