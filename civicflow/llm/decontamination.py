"""Passages of training documents that copy benchmark items, edited copies included.

Runs of words that occur in an item are its seeds: four words, or fewer in short
items, where edits leave no longer run. One pass over the
documents finds the seeds with the words around them and aligns each such
passage with the item word by word (Smith-Waterman), which scores copies with
replaced, added or missing words. One seed is enough. Common phrases stay cheap:
a passage with too few of the item's words to reach the least score needs no
alignment, and equal passages of a task are aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.text import ngrams, slices, word_hashes

SEED_WORDS = 4
# Items below so many words have seeds of one word less, or of two less.
SHORT, VERY_SHORT = 32, 14
# Of an alignment's score: a word alike; a word replaced, added or missing.
ALIKE, UNLIKE = 2, -1
# Items are compared in blocks of about this many words, each with a pass of its own; most benchmarks are one block.
WORDS_PER_BLOCK = 2_000_000
# Alignments that a task remembers for equal passages.
REMEMBERED = 1 << 14


class Seeds:
    """The items of a block and where in them each seed stands."""

    def __init__(self, items: list[np.ndarray]):
        self.items = items
        found = []
        for number, words in enumerate(items):
            n = min(SEED_WORDS - (len(words) < SHORT) - (len(words) < VERY_SHORT), len(words))
            for at, seed in enumerate(ngrams(words, n) if n else ()):
                found.append((seed, n, number, at))
        self.lengths = sorted({n for _, n, _, _ in found})
        found.sort()
        self.keys = np.array([f[0] for f in found], np.uint64)
        self.size = np.array([f[1] for f in found], np.int64)
        self.item, self.at = (np.array([f[k] for f in found], np.int64) for k in (2, 3))
        self._maybe = np.zeros(65536, bool)
        self._maybe[self.keys >> np.uint64(48)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` where a seed begins, with the seed's entry; once for every item that has it."""
        places, entries = [], []
        for n in self.lengths:
            grams = ngrams(words, n)
            maybe = np.flatnonzero(self._maybe[(grams >> np.uint64(48)).astype(np.int64)])
            first = np.searchsorted(self.keys, grams[maybe])
            count = np.searchsorted(self.keys, grams[maybe], side="right") - first
            entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            right = self.size[entry] == n
            places.append(np.repeat(maybe, count)[right])
            entries.append(entry[right])
        return np.concatenate(places or [np.empty(0, int)]), np.concatenate(entries or [np.empty(0, int)])


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score, and the place in ``words`` after its last word."""
    steps = np.arange(1, len(words) + 1) * -UNLIKE
    row = np.zeros(len(words) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.maximum(row[:-1] + np.where(words == word, ALIKE, UNLIKE), row[1:] + UNLIKE)
        np.maximum(new, 0, out=new)
        # Words added to the passage: the best score to the left less one step for each of them.
        row[1:] = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def _passages(seeds: Seeds, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text number, item and bounds of every stretch of words that may hold an item."""
    place, entry = seeds.find(words)
    text = np.searchsorted(starts, place, side="right") - 1
    item = seeds.item[entry]
    inside = place + seeds.size[entry] <= starts[text + 1]
    order = np.lexsort([place, item, text])
    order = order[inside[order]]
    place, entry, text, item = place[order], entry[order], text[order], item[order]
    size = np.array([len(seeds.items[i]) for i in item], int)
    far = np.diff(place) > 2 * size[1:]
    cuts = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0) | far) + 1
    for group in np.split(np.arange(len(place)), cuts) if len(place) else ():
        a, b = group[0], group[-1]
        first = max(starts[text[a]], place[a] - 2 * seeds.at[entry[a]] - SEED_WORDS)
        last = min(starts[text[a] + 1], place[b] + 2 * (size[b] - seeds.at[entry[b]]) + SEED_WORDS)
        yield int(text[a]), int(item[a]), int(first), int(last)


def find_copies(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.45, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Copies of benchmark items in documents, one row for each passage.

    ``score`` is the alignment's share of a perfect copy's; passages from
    ``least`` on are returned, with ``id_col``, ``item_col`` and the passage's
    last word (``end_word``, counted from 1 over the document's words). Null
    and empty texts match nothing. Repeated documents and items are all
    reported; an item shorter than a seed must occur in full.
    """
    spark = docs.sparkSession
    items = benchmark.select(item_col, item_text_col).where(F.length(item_text_col) > 0)
    out = None
    for ids, words in _item_blocks(items):
        part = _copies_of(spark, docs.select(id_col, text_col), ids, words, least, item_col)
        out = part if out is None else out.unionByName(part)
    if out is None:
        kind = benchmark.schema[item_col].dataType.simpleString()
        columns = [F.lit(None).cast(kind).alias(item_col), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("end_word")]
        out = docs.where(F.lit(False)).select(id_col, *columns)
    return out


def _item_blocks(items: DataFrame) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Items as word hashes, in blocks that fit into every task."""
    ids, words, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        ids.append(item_id)
        words.append(word_hashes(pa.array([text], pa.string()))[0])
        size += len(words[-1])
        if size >= WORDS_PER_BLOCK:
            yield pa.array(ids), words
            ids, words, size = [], [], 0
    if ids:
        yield pa.array(ids), words


def _copies_of(
    spark: SparkSession, docs: DataFrame, ids: pa.Array, items: list[np.ndarray], least: float, item_col: str
) -> DataFrame:
    shared = spark.sparkContext.broadcast(Seeds(items))
    id_name = docs.columns[0]
    kind = docs.schema[id_name].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value

        @lru_cache(REMEMBERED)
        def compared(item: int, passage: bytes) -> tuple[float, int]:
            own, words = seeds.items[item], np.frombuffer(passage, np.uint64)
            # No alignment scores more than all of the item's words that the passage has.
            if np.isin(own, words).sum() < least * len(own):
                return 0.0, 0
            score, end = align(own, words)
            return score / (ALIKE * len(own)), end

        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words, starts = word_hashes(texts)
                rows = []
                for text, item, begin, stop in _passages(seeds, words, starts):
                    share, end = compared(item, words[begin:stop].tobytes())
                    if end and share >= least:
                        rows.append((first + text, item, share, int(begin - starts[text]) + end))
                at, item, share, end = zip(*rows) if rows else ([],) * 4
                columns = [batch.column(0).take(pa.array(at, pa.int64())), ids.take(pa.array(item, pa.int64()))]
                columns += [pa.array(share, pa.float64()), pa.array(end, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "end_word"])

    item_kind = "bigint" if pa.types.is_integer(ids.type) else "string"
    out = docs.mapInArrow(found, f"id {kind}, item {item_kind}, score double, end_word bigint")
    return out.withColumnsRenamed({"id": id_name, "item": item_col})
