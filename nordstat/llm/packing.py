"""Packing pieces of text into as few fixed-size sequences as possible.

The method is linear grouping. Large pieces, sorted by length, are cut into
groups of equal cardinality and rounded up to the longest of their group. For
these few sizes the best mix of configurations (sets of sizes that fit one
sequence) is a small linear program, solved by column generation. The actual
pieces then take the places of their rounded sizes, and whatever is left, small
pieces above all, goes where it fits best.

Pieces of equal length are interchangeable, so all of this is decided on the
number of pieces per length: at most ``capacity`` numbers, whatever the size of
the corpus. The plan is a list of runs, each placing consecutive pieces of one
length into consecutive sequences at one offset; tasks look their pieces up in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordstat.llm.numbering import number_rows
from nordstat.llm.storage import stored
from nordstat.llm.tokens import ID_BYTES, word_encoder

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Token lengths and checksums of all documents, cut only where one exceeds ``capacity``.

    Returns one row per piece: its document, its number from 0, the token it
    starts at, its length, and the CRC-32 of its ids. A NULL or empty text is
    one piece that holds the closing id alone.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        step = capacity * ID_BYTES
        for batch in batches:
            rows = [(row, at // step, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                    for row, ids in enumerate(encoder.encode(batch["text"]))
                    for at in range(0, len(ids), step) for part in (ids[at:at + step],)]
            row, piece, start, length, crc = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)), "piece": piece.astype(np.int32), "start": start,
                "length": length, "ids_crc32": crc})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_COLUMNS)


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Configurations of few sizes that cover ``demand`` with the fewest sequences.

    Returns a matrix with one configuration per column and how often each is
    used (fractional). Every round adds the configuration that the current
    prices of the sizes make most profitable; stopping early leaves a valid,
    only less tight, cover.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(rounds):
        prices = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        worth, choices = np.zeros(capacity + 1), []
        for _ in range(capacity // int(sizes.min())):
            offers = np.where(room >= 0, worth[np.maximum(room, 0)] + prices, 0.0)
            choices.append(np.where(offers.max(axis=1) > 0, offers.argmax(axis=1), -1))
            worth = offers.max(axis=1)
        if worth[capacity] <= 1 + 1e-9:
            break
        column, left = np.zeros(len(sizes)), capacity
        for choice in reversed(choices):
            if choice[left] < 0:
                break
            column[choice[left]] += 1
            left -= int(sizes[choice[left]])
        use, change = np.linalg.solve(patterns, demand), np.linalg.solve(patterns, column)
        ratio = np.divide(use, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        patterns[:, ratio.argmin()] = column
    return patterns, np.maximum(np.linalg.solve(patterns, demand), 0)


class PackingPlan:
    """Where each piece goes, by its length and its number among pieces of that length."""

    def __init__(self, histogram: dict[int, int], capacity: int, groups: int = 192, large: float = 1 / 4):
        if any(not 0 < length <= capacity for length in histogram):
            raise ValueError(f"lengths must lie between 1 and {capacity}")
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first piece, pieces, first sequence, offset
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: first sequence, sequences
        queue = [(length, 0, histogram[length]) for length in sorted(histogram, reverse=True)]
        small = [run for run in queue if run[0] < capacity * large]
        rest = self._place_large([run for run in queue if run[0] >= capacity * large], groups)
        for length, first, count in sorted(rest, reverse=True) + small:
            self._best_fit(length, first, count)
        self.runs.sort()

    def _place_large(self, queue: list[tuple[int, int, int]], groups: int) -> list[tuple[int, int, int]]:
        """Place whole configurations of rounded sizes; returns the pieces left over."""
        if not queue:
            return []
        share = -(-sum(run[2] for run in queue) // groups)
        grouped: dict[int, list[tuple[int, int, int]]] = {}
        size, free = queue[0][0], share
        for length, first, count in queue:
            while count:
                if not free:
                    size, free = length, share
                taken = min(count, free)
                grouped.setdefault(size, []).append((length, first, taken))
                first, count, free = first + taken, count - taken, free - taken
        sizes = np.array(list(grouped))
        demand = np.array([sum(run[2] for run in runs) for runs in grouped.values()])
        patterns, use = configurations(sizes, demand.astype(float), self.capacity)
        waiting = [runs[::-1] for runs in grouped.values()]
        for column, times in zip(patterns.T.round().astype(int), np.floor(use + 1e-6).astype(int)):
            left = [sum(run[2] for run in runs) // n for runs, n in zip(waiting, column) if n]
            times = min([int(times), *left])
            if times:
                bins = [(self.sequences, times, 0)]
                self.sequences += times
                for runs, n in zip(waiting, column):
                    for _ in range(n):
                        bins = self._lay(bins, runs)
                for start, count, used in bins:
                    self.open[self.capacity - used].append((start, count))
        return [run for runs in waiting for run in runs]

    def _lay(self, bins: list[tuple[int, int, int]], waiting: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Put the next waiting pieces, one each, into ``bins``, which split where the length changes."""
        after = []
        for start, count, used in bins:
            while count:
                length, first, pieces = waiting.pop()
                taken = min(count, pieces)
                if pieces > taken:
                    waiting.append((length, first + taken, pieces - taken))
                self.runs.append((length, first, taken, start, used))
                after.append((start, taken, used + length))
                start, count = start + taken, count - taken
        return after

    def _best_fit(self, length: int, first: int, count: int) -> None:
        """Put pieces of one length where they leave the least room, opening sequences when none fits."""
        room = length
        while count:
            while room <= self.capacity and not self.open[room]:
                room += 1
            if room > self.capacity:
                new, room = -(-count // (self.capacity // length)), self.capacity
                self.open[room].append((self.sequences, new))
                self.sequences += new
            start, bins = self.open[room].pop()
            # A sequence just served has the least room, so it takes all it can hold before the next one.
            each = min(room // length, count)
            served = min(bins, count // each)
            for k in range(each):
                self.runs.append((length, first + k * served, served, start, self.capacity - room + k * length))
            self.open[room - each * length].append((start, served))
            if bins > served:
                self.open[room].append((start + served, bins - served))
            first, count = first + each * served, count - each * served

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and numbers."""
        runs = np.array(self.runs, dtype=np.int64).reshape(-1, 5)
        # Lengths take the high bits, so one sorted search finds the run of each piece.
        run = runs[np.searchsorted((runs[:, 0] << 48) + runs[:, 1], (length << 48) + number, side="right") - 1]
        return run[:, 3] + number - run[:, 1], run[:, 4]


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of a stored table of pieces.

    ``keys`` identify a row. Lengths must lie between 1 and ``capacity``; no
    piece is cut. Sequences are filled from offset 0 without gaps. Memory is
    bounded by the plan: some ten thousand runs for a capacity of 2048.
    """
    histogram = {row[0]: row[1] for row in pieces.groupBy(length).count().collect()}
    if None in histogram:
        raise ValueError(f"column {length!r} holds a NULL length")
    plan = PackingPlan(histogram, capacity)
    numbered = number_rows(pieces, [length], keys, "__number", buckets=64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = plan.places(batch[length].to_numpy(np.int64), batch.pop("__number").to_numpy(np.int64))
            yield batch.assign(sequence_id=found[0], offset=found[1])

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join([*[f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in names],
                        "sequence_id long", "offset long"])
    return numbered.select(*names, "__number").mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its place."""
    pieces = stored(cut_documents(docs, tokenizer_path, capacity), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity=capacity)
