"""Binary training sequences: packed token ids, segment lengths and positions.

Within a task, pieces of documents are packed best-fit decreasing: the longest
piece first, each into the open sequence with the least room that still holds
it. A segment tree over the amounts of room finds that sequence in logarithmic
time. A document longer than a sequence is cut into pieces that together hold
every one of its ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.llm.tokens import ID_BYTES, word_encoder

SEQUENCE_COLUMNS = ("sequence_id long, n_tokens int, input_ids binary, segment_ends array<int>, position_ids binary, "
                    "doc_ids array<long>, starts array<long>")


class RoomTree:
    """Segment tree over 0..capacity; a node counts the open sequences with room in its range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def least_at_least(self, room: int) -> int | None:
        """The smallest amount of room, ``room`` or more, that an open sequence has."""
        node = room + self.leaves
        if not self.count[node]:
            # Up to the first right-hand neighbour that holds a sequence, then down its left side.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence; no length may exceed ``capacity``."""
    tree, by_room, sequences = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = tree.least_at_least(lengths[piece])
        if room is None:
            room, sequence = capacity, []
            sequences.append(sequence)
        else:
            sequence = by_room[room].pop()
            tree.add(room, -1)
        sequence.append(piece)
        by_room[room - lengths[piece]].append(sequence)
        tree.add(room - lengths[piece], 1)
    return sequences


def write_sequences(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, together: int = 8192) -> DataFrame:
    """One row per packed sequence of at most ``capacity`` ids, ready to be written.

    ``input_ids`` and ``position_ids`` are little-endian unsigned 32-bit
    numbers; positions restart at 0 with every piece. ``segment_ends`` are the
    cumulative lengths from 0 that variable-length attention kernels take.
    ``doc_ids`` and ``starts`` name each piece's document and first token, so
    every document can be put together again. A NULL or empty text is a piece
    that holds the closing id alone. At least ``together`` pieces (or all that
    a task has left) are packed at a time, which bounds the memory of a task.
    """
    names = [column.split()[0] for column in SEQUENCE_COLUMNS.split(", ")]
    types = [pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def pack(pieces: list[tuple]) -> Iterator[tuple]:
        for members in best_fit_decreasing([len(piece[2]) // ID_BYTES for piece in pieces], capacity):
            chosen = [pieces[i] for i in members]
            lengths = [len(piece[2]) // ID_BYTES for piece in chosen]
            positions = np.concatenate([np.arange(n, dtype="<u4") for n in lengths])
            yield (sum(lengths), b"".join(piece[2] for piece in chosen), np.cumsum([0, *lengths]).tolist(),
                   positions.tobytes(), [piece[0] for piece in chosen], [piece[1] for piece in chosen])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, step, waiting = word_encoder(tokenizer_path), capacity * ID_BYTES, []
        # Numbered by task and place, as the rows of a task are the same in every attempt.
        number = TaskContext.get().partitionId() << 33

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows = list(pack(waiting))
            waiting.clear()
            for at in range(0, len(rows), 512):
                some = rows[at:at + 512]
                numbers = pa.array(range(number, number + len(some)), pa.int64())
                number += len(some)
                yield pa.RecordBatch.from_arrays([numbers, *map(pa.array, zip(*some), types)], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                waiting += [(doc_id, at // ID_BYTES, ids[at:at + step]) for at in range(0, len(ids), step)]
                if len(waiting) >= together:
                    yield from flush()
        yield from flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sequences, SEQUENCE_COLUMNS)
