"""Packing of token ids into rows of equal length, ready to be read as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprspark.llm.bpe import coder, tokenizer_definition
from exprspark.llm.common import table

ROW_LENGTH = 2048
# Tokens that a task gathers before it packs them; a row never mixes two such lots.
LOT_TOKENS = 4_000_000
PADDING = 0
SCHEMA = "doc_ids array<long>, starts array<int>, ends array<int>, ids binary, positions binary"


class Capacities:
    """A segment tree over the room left in open rows; finds the tightest fit in logarithmic time."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.held = [0] * (2 * self.leaves)  # open rows below each node
        self.rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room that holds ``size``, and that room."""
        held, node = self.held, size + self.leaves
        if not held[node]:
            while node > 1 and (node & 1 or not held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if held[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.held[node] += change
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, by best fit with the largest pieces first; no size exceeds ``length``."""
    rows: list[list[int]] = []
    room = Capacities(length)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = room.take(sizes[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, length
        rows[found[0]].append(piece)
        if found[1] > sizes[piece]:
            room.add(found[1] - sizes[piece], found[0])
    return rows


def pack_lot(docs: list[tuple[int, np.ndarray]], length: int, kind: type) -> pa.RecordBatch:
    """Packed rows of some documents; documents longer than a row are cut into pieces."""
    pieces = [(doc, at, ids[at:at + length]) for doc, ids in docs for at in range(0, len(ids), length)]
    out = []
    for row in best_fit([len(p[2]) for p in pieces], length):
        own = [pieces[i] for i in row]
        ends = np.cumsum([len(p[2]) for p in own])
        ids, positions = np.full(length, PADDING, kind), np.zeros(length, kind)
        for (_, _, part), end in zip(own, ends):
            ids[end - len(part):end] = part
            positions[end - len(part):end] = np.arange(len(part))
        out.append(([p[0] for p in own], [p[1] for p in own], [0, *ends.tolist()], ids.tobytes(), positions.tobytes()))
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    return pa.record_batch([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)],
                           names=["doc_ids", "starts", "ends", "ids", "positions"])


def pack_documents(docs: DataFrame, length: int = ROW_LENGTH, tokenizer_file: str | None = None) -> DataFrame:
    """Encode whole texts and pack their ids into rows of ``length`` tokens.

    Each row holds pieces of one or more documents: ``doc_ids``, the offset of each piece in
    its document (``starts``), cumulative piece lengths from 0 (``ends``), the ``ids`` padded
    to ``length`` and the ``positions``, which start again at 0 with every piece.  Ids and
    positions are little-endian unsigned integers of 16 bits, or 32 where the vocabulary or
    the length needs them.  No token is lost or repeated; null and empty texts have none.

    Rows are packed within a task and from at most ``LOT_TOKENS`` tokens (or one document) at
    a time, so memory is bounded, nothing is shuffled, and a lost task repeats its own rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(definition.value)
        kind = np.uint16 if max(len(own.pieces), length) <= 2**16 else np.uint32
        lot: list[tuple[int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                for doc, ids in zip(part.column(0).to_pylist(), own.encode(part.column(1).to_pylist())):
                    lot.append((doc, np.frombuffer(ids, np.int32).astype(kind)))
                    held += len(lot[-1][1])
                if held >= LOT_TOKENS:
                    yield pack_lot(lot, length, kind)
                    lot, held = [], 0
        if held:
            yield pack_lot(lot, length, kind)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of ``documents`` packed into rows of ``ROW_LENGTH``."""
    return pack_documents(table(spark, folder, "documents"))
