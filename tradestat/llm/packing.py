"""Pack documents into training sequences of several permitted lengths.

Documents are cut at the longest permitted length and placed, longest
first, into the open sequence with the least room that still fits.  If none fits, a new
sequence is opened with the capacity that costs least for each token it can be
expected to hold.  At the end every sequence shrinks to the smallest permitted length that
holds its contents.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_AT_ONCE = 50_000


def training_cost(capacity: int) -> float:
    """What a sequence costs in training, in tokens: its length, a fixed part, and attention over all pairs."""
    return capacity + 32 + capacity**2 / 131072


def pack(
    lengths: np.ndarray, capacities: Sequence[int], cost: Callable[[int], float] = training_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the capacity of each sequence.

    No length may exceed the largest capacity.  Equal lengths keep their
    order, so the same input always gives the same packing.
    """
    capacities = sorted(set(capacities))
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room_of: dict[int, list[int]] = {}  # open sequences by the room they have
    rooms: list[int] = []  # the distinct rooms, ascending
    # Tokens of this and all shorter pieces: what is left to fill a new sequence with.
    waiting = np.cumsum(lengths[order][::-1])[::-1]

    def shrunk(content: int) -> int:
        return capacities[bisect_left(capacities, content)]

    for at, piece in enumerate(order):
        length = int(lengths[piece])
        found = bisect_left(rooms, length)
        if found < len(rooms):
            room = rooms[found]
            one = room_of[room].pop()
            if not room_of[room]:
                del room_of[room], rooms[found]
        else:
            left = int(waiting[at])
            room = min((c for c in capacities if c >= length), key=lambda c: (cost(shrunk(min(c, left))) / min(c, left), c))
            one = len(used)
            used.append(0)
        sequence[piece], offset[piece] = one, used[one]
        used[one] += length
        if room > length:
            if room - length not in room_of:
                room_of[room - length] = []
                insort(rooms, room - length)
            room_of[room - length].append(one)
    sizes = np.array(capacities)
    return sequence, offset, sizes[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)


def pack_documents(
    documents: DataFrame,
    capacities: Sequence[int] = CAPACITIES,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: Column | None = None,
) -> DataFrame:
    """Where each piece of each document goes: one row for each piece.

    ``id``; ``start`` and ``length``, the piece's tokens within the document; ``sequence``, a
    number; ``offset`` of the piece within it; ``capacity``, the sequence's length.  ``length`` gives the number of a
    document's tokens; by default these are its words, divided by white space.  One more is added for the mark that
    ends a document.  So a null or empty text takes one place, like a document whose length is null.  Repeated rows are packed each for itself, and an empty table gives no rows.

    Each task packs its own rows, at most ``PIECES_AT_ONCE`` pieces together, so nothing is
    shuffled and memory is bounded.  What this loses against packing all rows at once is the room in
    the last few sequences of each such lot.
    """
    largest = max(capacities)
    smallest_first = tuple(sorted(capacities))

    def packed(pieces: pd.DataFrame, first: int) -> pd.DataFrame:
        sequence, offset, sizes = pack(pieces["length"].to_numpy(), smallest_first)
        return pieces.assign(sequence=sequence + first, offset=offset, capacity=sizes[sequence])

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        total = rows["length"].to_numpy()
        parts = -(-total // largest)
        owner = np.repeat(np.arange(len(rows)), parts)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * largest
        return pd.DataFrame(
            {"id": rows["id"].array[owner], "start": start, "length": np.minimum(total[owner] - start, largest)}
        )

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[pd.DataFrame] = []
        for rows in itertools.chain(batches, [None]):
            if rows is not None:
                waiting.append(cut(rows))
            if waiting and (rows is None or sum(map(len, waiting)) >= PIECES_AT_ONCE):
                pieces = pd.concat(waiting, ignore_index=True)
                ready = len(pieces) if rows is None else len(pieces) // PIECES_AT_ONCE * PIECES_AT_ONCE
                for at in range(0, ready, PIECES_AT_ONCE):
                    done = packed(pieces.iloc[at : min(ready, at + PIECES_AT_ONCE)], number)
                    number = int(done["sequence"].max()) + 1
                    yield done
                waiting = [pieces.iloc[ready:]]

    text = F.trim(F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), r"\s+", " "))
    words = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
    tokens = words if length is None else F.greatest(F.coalesce(length, F.lit(0)), F.lit(0))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), (tokens + 1).cast("long").alias("length"))
    return rows.mapInPandas(
        of_batches, "id long, start long, length long, sequence long, offset long, capacity long"
    )
