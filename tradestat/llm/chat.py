"""Write conversations in a chat format that can be read back without loss.

A turn is ``<|im_start|>ROLE``, a line end, the text, ``<|im_end|>`` and a line end.  A text may itself hold these
marks.  So each turn is read back as soon as it is written, where every mark inside a role or text
counts as a mark; if role or text differ from the source, what conflicts is escaped, and the result is
compared again.  Thus no mark stands in the training text but those of the turns themselves.

The formatted turns of a conversation, in order, are its training text.  One row for each turn
keeps memory bounded even for a conversation of millions of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LIVE_MARK = re.compile(r"<\|im_(?:start|end)\|>")
# A mark with any number of backslashes after its first sign; each escaping adds one.
MARK = re.compile(r"<(\\*)(\|im_(?:start|end)\|>)")
ESCAPED_MARK = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return MARK.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1", text)


def escape_role(role: str) -> str:
    """Like a text, and on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role and text of each turn, and where the text as written starts and stops.

    Raises ValueError if anything but whole turns is found, or a mark inside a role or text is not escaped.
    """
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or LIVE_MARK.search(found[1]) or LIVE_MARK.search(found[2]):
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def write_turn(role: str, text: str) -> str:
    """A turn that reads back as exactly this role and text, escaped only where it must be."""
    for name in (role, escape_role(role)):
        for body in (text, escape(text)):
            formatted = f"<|im_start|>{name}\n{body}<|im_end|>\n"
            try:
                if [turn[:2] for turn in read_turns(formatted)] == [(role, text)]:
                    return formatted
            except ValueError:
                pass
    raise ValueError("a turn cannot be written so that it reads back")


def format_turns(
    conversations: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """``conversation, turn, formatted, loss_start, loss_stop``: one row for each turn.

    The loss mask covers the text of assistant turns; it is given in code points of ``formatted`` and
    empty (both 0) for other turns.  Null roles and texts count as empty.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            written = [write_turn(r, t) for r, t in zip(rows.pop("role"), rows.pop("text"))]
            spans = [
                (start, stop) if role == TRAINED_ROLE else (0, 0)
                for role, _, start, stop in (read_turns(w)[0] for w in written)
            ]
            yield rows.assign(formatted=written, loss_start=[a for a, _ in spans], loss_stop=[b for _, b in spans])

    rows = conversations.select(
        F.col(conversation_column).cast("string").alias("conversation"),
        F.col(turn_column).cast("string").alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    schema = "conversation string, turn string, formatted string, loss_start long, loss_stop long"
    # Numbers travel as text, because pandas has no plain integers with nulls.
    return rows.mapInPandas(of_batches, schema).withColumns(
        {"conversation": F.col("conversation").cast("long"), "turn": F.col("turn").cast("long")}
    )


def summaries(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted turns.

    Turns follow each other by number, equal numbers by their content.  ``turns_sha256`` is over role, line end,
    text and line end of every turn, ``loss_sha256`` over all text under the loss mask.
    Turns are read one after another and never gathered.  Rows without a conversation form one together.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, nothing = None, object()
        before: object = nothing

        def closed() -> pa.RecordBatch:
            row = now | {k: now[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for row in batch.to_pylist():
                if row["conversation"] != before:
                    if now:
                        yield closed()
                    before = row["conversation"]
                    now = {"conversation": before, "n_turns": 0, "turns_sha256": hashlib.sha256()}
                    now |= {"loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, text, _, _ in read_turns(row["formatted"]):
                    now["n_turns"] += 1
                    now["turns_sha256"].update(f"{role}\n{text}\n".encode())
                masked = unescape(row["formatted"][row["loss_start"] : row["loss_stop"]])
                now["loss_chars"] += len(masked)
                now["loss_sha256"].update(masked.encode())
                now["formatted_chars"] += len(row["formatted"])
        if now:
            yield closed()

    schema = pa.schema(
        [("conversation", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
        + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
    return ordered.mapInArrow(
        of_batches,
        "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
