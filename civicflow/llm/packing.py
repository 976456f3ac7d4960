"""Packing documents into training sequences of a fixed number of tokens.

How many pieces there are of each length is all that a packing depends on, and
a sequence has room for only so many lengths. So the driver plans on that
count, whose size the capacity bounds whatever the corpus, and the tasks look up
where each piece goes.

The plan: a piece of more than a third of the capacity shares a sequence with
at most one other such piece. These are matched first, the longest with the
longest that still fits. The smaller ones then go, longest first, where they
leave the least room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import slices
from civicflow.llm.tokens import WordEncoder, read_merges

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Placement(NamedTuple):
    """Pieces ``first_rank`` and following of one length go to sequences ``first_sequence`` and following,
    ``per_sequence`` into each, the first of them at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Plan:
    """Sequences with room left, as runs of numbers by the room that each has."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.placements: list[Placement] = []
        self.sequences = 0
        self._placed: dict[int, int] = {}
        self._open: dict[int, list[tuple[int, int]]] = {}
        self._rooms: list[int] = []

    def _place(self, length: int, pieces: int, first: int, each: int, offset: int) -> None:
        rank = self._placed.get(length, 0)
        self.placements.append(Placement(length, rank, first, each, offset))
        self._placed[length] = rank + pieces

    def _leave(self, first: int, count: int, room: int) -> None:
        if count and room:
            if room not in self._open:
                self._open[room] = []
                insort(self._rooms, room)
            self._open[room].append((first, count))

    def begin(self, count: int, *lengths: int) -> None:
        """``count`` new sequences that each begin with one piece of each of ``lengths``."""
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, 1, offset)
            offset += length
        self._leave(self.sequences, count, self.capacity - offset)
        self.sequences += count

    def fill(self, length: int, pieces: int) -> None:
        """Puts pieces of one length where they leave the least room, then into new sequences."""
        while pieces:
            at = bisect_left(self._rooms, length)
            if at < len(self._rooms):
                room = self._rooms[at]
                first, count = self._open[room].pop()
                if not self._open[room]:
                    del self._open[room], self._rooms[at]
            else:
                room, first = self.capacity, self.sequences
                count = -(-pieces // (room // length))
                self.sequences += count
            each = room // length
            full = min(count, pieces // each)
            offset = self.capacity - room
            if full:
                self._place(length, full * each, first, each, offset)
                self._leave(first, full, room - each * length)
                pieces -= full * each
            if full < count and pieces:
                self._place(length, pieces, first + full, pieces, offset)
                self._leave(first + full, 1, room - pieces * length)
                full, pieces = full + 1, 0
            self._leave(first + full, count - full, room)


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Where the pieces of each length go, and the number of sequences.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    plan, left = _Plan(capacity), dict(counts)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        partner = large[fits] if fits >= 0 else 0
        if not partner or partner == longest and left[longest] == 1:
            if partner and fits:  # the last of its length may still share with a shorter one
                partner = large[fits - 1]
            else:
                partner = 0
        if not partner:
            plan.begin(left[longest], longest)
            left[longest] = 0
        else:
            pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            plan.begin(pairs, longest, partner)
            left[longest] -= pairs
            left[partner] -= pairs
        large = [length for length in large if left[length]]
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        plan.fill(length, left[length])
    return plan.placements, plan.sequences


def _cutter(vocabulary: str, capacity: int, end_id: int, keep_ids: bool) -> tuple[BatchStep, str]:
    """The step from (id, text) to pieces of token ids, and the columns that it adds to the id."""
    merges = read_merges(vocabulary)
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary, merges)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids, starts = encoder.encode(texts)
                rows: list[tuple[int, int, int, int, np.ndarray]] = []
                for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start : start + capacity]
                        rows.append((first + i, k, start, len(part), part))
                at, piece, start, length, parts = zip(*rows)
                columns = [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32())]
                columns += [pa.array(start, pa.int64()), pa.array(length, pa.int64())]
                columns += [pa.array([zlib.crc32(part.tobytes()) for part in parts], pa.int64())]
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns += [pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return cut, "piece int, start bigint, length bigint, ids_crc32 bigint" + ", token_ids array<int>" * keep_ids


def _numberer(capacity: int, length_col: str) -> BatchStep:
    """The step that numbers the pieces of each length that one task sees: adds ``_block`` and ``_rank``."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = np.asarray(batch.column(batch.schema.get_field_index(length_col)), dtype=np.int64)
            if len(lengths) and not (lengths.min() >= 1 and lengths.max() <= capacity):
                raise ValueError(f"a piece has {lengths.min()} to {lengths.max()} tokens, not 1 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            new, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.repeat(first - seen[new], count)
            seen[new] += count
            extra = [pa.array(np.full(len(lengths), block, np.int32)), pa.array(ranks)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "_block", "_rank"])

    return number


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Token ids of each text with ``end_id`` after them, cut every ``capacity`` tokens.

    Returns ``id_col``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (over the ids as little-endian unsigned 32-bit numbers), with
    ``keep_ids`` also ``token_ids``. A null or empty text is just ``end_id``;
    repeated rows give their own pieces.
    """
    cut, added = _cutter(vocabulary, capacity, end_id, keep_ids)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(cut, f"id {kind}, {added}").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces, so that no sequence exceeds ``capacity``.

    The pieces of a sequence lie there without gaps from 0 on. Every length
    must be from 1 to ``capacity``; others raise an error. All rows and columns
    are kept; columns already called ``sequence_id`` or ``offset`` are
    replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.mapInArrow(_numberer(capacity, length_col), _with(pieces, "_block int, _rank bigint"))
    return _arranged(numbered, capacity, length_col)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """The pieces of :func:`token_pieces`, packed as by :func:`pack`.

    One Python step cuts and numbers the pieces, so that a task needs one
    worker and token ids reach the JVM once.
    """
    cut, added = _cutter(vocabulary, capacity, end_id, keep_ids)
    number = _numberer(capacity, "length")
    kind = docs.schema[id_col].dataType.simpleString()
    numbered = docs.select(id_col, text_col).mapInArrow(
        lambda batches: number(cut(batches)), f"id {kind}, {added}, _block int, _rank bigint"
    )
    return _arranged(numbered, capacity, "length").withColumnRenamed("id", id_col)


def _arranged(numbered: DataFrame, capacity: int, length_col: str) -> DataFrame:
    """Places numbered pieces in sequences."""
    pieces = numbered.drop("_block", "_rank")
    columns = pieces.columns
    rows = stored(numbered, "pack-pieces")
    # Counts of each task's pieces, and how many of a length the tasks before it hold.
    in_block = rows.groupBy(F.col(length_col).alias("_length"), F.col("_block").alias("_of")).agg(
        F.count("*").alias("_n")
    )
    in_block = stored(in_block, "pack-counts")
    counts = {r[0]: r[1] for r in in_block.groupBy("_length").agg(F.sum("_n")).collect()}
    placements, _ = plan_packing(counts, capacity)
    placements.sort()
    table = np.array(placements, np.int64).reshape(-1, 5)
    # Ranks of one length stay below the total number of pieces.
    span = max(counts.values(), default=0) + 1
    keys = table[:, 0] * span + table[:, 1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (
                np.asarray(batch.column(batch.schema.get_field_index(c)), dtype=np.int64) for c in (length_col, "_rank")
            )
            of = table[np.searchsorted(keys, lengths * span + ranks, side="right") - 1]
            nth, turn = np.divmod(ranks - of[:, 1], of[:, 3])
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            extra = [pa.array(of[:, 2] + nth), pa.array(of[:, 4] + turn * lengths)]
            yield pa.RecordBatch.from_arrays([*kept, *extra], [*columns, "sequence_id", "offset"])

    before = F.sum("_n").over(Window.partitionBy("_length").orderBy("_of")) - F.col("_n")
    based = in_block.select("_length", "_of", before.alias("_before"))
    same = (F.col(length_col) == F.col("_length")) & (F.col("_block") == F.col("_of"))
    ranked = rows.join(based, same).withColumn("_rank", F.col("_rank") + F.col("_before"))
    return ranked.select(*columns, "_rank").mapInArrow(placed, _with(pieces, "sequence_id bigint, offset bigint"))


def _with(df: DataFrame, more: str) -> str:
    """The schema of ``df`` as text, followed by ``more``."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), more])
