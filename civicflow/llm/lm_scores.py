"""Documents scored by how much better a target language model predicts them than a background model.

Both are word trigram models with the same smoothing over one vocabulary, all
words of the documents. The background model counts every document, the target
model those of a chosen kind, and neither counts the document that it scores or
its copies: otherwise it would know the very sequences it is asked about, and a
copy elsewhere would decide the score. The mean loss under the target model less
that under the background model is the score; texts like the target have low
ones. A third loss does count the copies, so it shows what the corpus repeats.

The counts grow with the corpus, so no task holds all of them. Documents are
dealt into blocks. Each block sends its distinct n-grams, one share of the hash
range to each merging task, and gets their totals back. So an n-gram travels
once for each block that has it, however common it is. A document's whole text travels like an
n-gram, and its totals are the numbers of copies to leave out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.text import STEP, mix, ngrams, word_hashes

# Weight of the next shorter context, in occurrences.
BACKOFF = 4.0
BLOCK_BYTES = 12_000_000
# Of an n-gram's hash; among 10**10 n-grams, one in some thousands shares its key with another of its length.
KEY_BITS = 48
# Stands twice before each text and once after it.
BOUNDARY = np.uint64(0)


class Block(NamedTuple):
    """A block's documents and their n-grams: those of one word first, then of two, then of three, then whole texts."""

    ids: pa.Array
    chosen: np.ndarray
    n_tokens: np.ndarray  # of each document: its words and its end, or none
    keys: np.ndarray  # the distinct n-grams in order; the last two bits are the number of words, 0 for a whole text
    key: np.ndarray  # of each n-gram, its place in keys
    doc: np.ndarray  # of each n-gram


def _numbered(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of all parts in order, and each value's place among them; parts have no value in common.

    Parts are sorted one by one, which takes less memory than sorting all at once.
    """
    distinct, places = [], []
    while parts:
        found, place = np.unique(parts.pop(0), return_inverse=True)
        distinct.append(found)
        places.append(place.astype(np.int32))
    starts = np.cumsum([0, *map(len, distinct)])
    distinct = np.concatenate(distinct)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return distinct[order], np.concatenate([rank[start:][place] for start, place in zip(starts, places)])


def _times(docs: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its own document."""
    pairs = docs.astype(np.int64) << 32
    pairs |= grams
    _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
    return times.astype(np.int32)[which]


def read_block(rows: pa.Table) -> Block:
    """N-grams of the rows (id, text, is_target) that are documents; the others name target documents."""
    named = rows.column(2)
    docs = rows.filter(pc.invert(named))
    ids, texts = (pa.concat_arrays(docs.column(k).chunks or [pa.array([], docs.schema.types[k])]) for k in (0, 1))
    chosen = np.asarray(pc.is_in(ids, pa.concat_arrays(rows.filter(named).column(0).chunks or [ids[:0]])), bool)
    words, starts = word_hashes(texts, keep_marks=True)
    sizes = np.diff(starts)
    doc = np.flatnonzero(sizes).astype(np.int32)
    spans = sizes[doc] + 3
    sequence = np.full(spans.sum(), BOUNDARY)
    place = np.arange(len(sequence)) - np.repeat(np.cumsum(spans) - spans, spans)
    of = np.repeat(doc, spans)
    sequence[(place >= 2) & (place < np.repeat(spans, spans) - 1)] = words
    keys, docs_of = [], []
    for n in (1, 2, 3):
        # The two boundaries at a text's start are a context that is looked up like any other.
        last = np.flatnonzero(place >= (1 if n == 2 else 2))
        keys.append(ngrams(sequence, n)[last - (n - 1)] >> np.uint64(64 - KEY_BITS) & ~np.uint64(3) | np.uint64(n))
        docs_of.append(of[last])
    # The same words in another order are another text, so each word is mixed with its place.
    placed = mix(sequence + place.astype(np.uint64) * STEP)
    whole = np.add.reduceat(placed, np.cumsum(spans) - spans) if len(doc) else placed
    keys.append(mix(whole) >> np.uint64(64 - KEY_BITS) & ~np.uint64(3))
    docs_of.append(doc)
    del words, sequence, place, of, placed
    distinct, key = _numbered(keys)
    return Block(ids, chosen, sizes + (sizes > 0), distinct, key, np.concatenate(docs_of))


def losses(block: Block, counts: np.ndarray, tokens: np.ndarray, vocabulary: int) -> np.ndarray:
    """Nats that each token costs; ``counts`` are those of the block's n-grams, ``tokens`` the model's for each document."""
    sizes = block.n_tokens[block.n_tokens > 0]
    total = sizes.sum()
    one, two, three = np.split(counts, [total, 2 * total + len(sizes)])
    ends = np.cumsum(sizes)
    before = np.roll(one, 1)
    before[ends - sizes] = one[ends - 1]
    first = np.zeros(len(two), bool)
    first[ends - sizes + np.arange(len(sizes))] = True
    last = np.roll(first, -1)
    likely = (one + 1) / (np.repeat(tokens[block.n_tokens > 0], sizes) + vocabulary)
    likely = (two[~first] + BACKOFF * likely) / (before + BACKOFF)
    return -np.log((three + BACKOFF * likely) / (two[~last] + BACKOFF))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: their number, then all lowest bytes, all second bytes and so on."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view("<u8").ravel()


def score_likeness(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scores every document by cross-entropy difference; ``target`` has the ids of the target documents.

    Returns ``id_col``, ``n_tokens`` (words and the end of the text),
    ``target_loss``, ``background_loss`` (mean nats per token), their
    ``difference`` and ``corpus_loss`` for every row of ``docs``. Rows with the
    same words are copies: only ``corpus_loss`` counts them, leaving out no more
    than the row itself. A text without words, null or
    empty, has no tokens and null losses. Repeated ids in ``target`` count
    once. Without other targets the target model finds all words equally
    likely.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    edges = np.array([(k << KEY_BITS) // blocks for k in range(1, blocks)], np.uint64)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(False).alias("is_target"))
    named = target.select(F.col(id_col).cast(kind).alias("id"), F.lit(None).cast("string"), F.lit(True))
    # Rows without an id are dealt by their text: no target names them, and together they may be many.
    dealt = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    rows = texts.union(named.where("id IS NOT NULL")).withColumn("block", F.pmod(dealt, F.lit(blocks)))

    def counted(table: pa.Table) -> pa.Table:
        block = read_block(table)
        every = np.bincount(block.key, minlength=len(block.keys))
        wanted = np.bincount(block.key[block.chosen[block.doc]], minlength=len(block.keys))
        cuts = np.searchsorted(block.keys, edges)
        steps = [np.diff(part, prepend=np.uint64(0)) for part in np.split(block.keys, cuts)]
        shares = [[packed(part) for part in parts] for parts in (steps, np.split(every, cuts), np.split(wanted, cuts))]
        numbers = [pa.array(np.arange(blocks)), pa.array(np.full(blocks, table.column(3)[0].as_py()))]
        return pa.table([*numbers, *(pa.array(share, pa.binary()) for share in shares)], ["share", "block", "steps", "n", "n_target"])

    def merged(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(unpacked(steps)) for steps in table.column(2).to_pylist()]
        keys, key = np.unique(np.concatenate(parts), return_inverse=True)
        cuts = np.cumsum([len(part) for part in parts])[:-1]
        is_word = keys & np.uint64(3) == 1
        columns, tokens = [table.column(0), table.column(1)], []
        for k in (3, 4):
            totals = np.bincount(key, np.concatenate([unpacked(n) for n in table.column(k).to_pylist()]), len(keys)).astype(np.int64)
            columns.append(pa.array([packed(part) for part in np.split(totals[key], cuts)], pa.binary()))
            tokens.append(totals[is_word].sum())
        columns += [pa.array(np.full(len(table), number, np.int64)) for number in (*tokens, is_word.sum())]
        return pa.table(columns, ["share", "block", "n", "n_target", "tokens", "target_tokens", "words"])

    def scored(table: pa.Table, totals: pa.Table) -> pa.Table:
        block, totals = read_block(table), totals.sort_by("share")
        used = block.n_tokens > 0
        gram, text = np.split(block.key, [len(block.key) - used.sum()])
        doc = block.doc[: len(gram)]
        # N-grams of one, two and three words stand one after the other.
        words = block.n_tokens.sum()
        cuts = [words, 2 * words + used.sum()]
        own, means = np.concatenate([_times(*part) for part in zip(np.split(doc, cuts), np.split(gram, cuts))]), []
        starts = np.cumsum(block.n_tokens[used]) - block.n_tokens[used]
        vocabulary = pc.sum(totals.column("words")).as_py()
        for column, tokens, with_copies in (("n_target", "target_tokens", False), ("n", "tokens", False), ("n", "tokens", True)):
            known = np.concatenate([unpacked(n) for n in totals.column(column).to_pylist()]).astype(np.int64)
            left_out = np.zeros(len(used), np.int64)
            left_out[used] = 1 if with_copies else known[text]
            # Two texts that share a key would be left out twice; no count falls below zero.
            counts = known[gram]
            counts -= own * left_out[doc]
            np.maximum(counts, 0, out=counts)
            others = np.maximum((pc.sum(totals.column(tokens)).as_py() or 0) - block.n_tokens * left_out, 0)
            mean = np.zeros(len(used))
            if used.any():
                mean[used] = np.add.reduceat(losses(block, counts, others, vocabulary), starts) / block.n_tokens[used]
            means.append(mean)
        target_loss, background_loss, corpus_loss = means
        columns = [target_loss, background_loss, target_loss - background_loss, corpus_loss]
        return pa.table([block.ids, pa.array(block.n_tokens), *(pa.array(c, mask=~used) for c in columns)], names)

    names = ["id", "n_tokens", "target_loss", "background_loss", "difference", "corpus_loss"]
    shares = rows.groupBy("block").applyInArrow(counted, "share bigint, block bigint, steps binary, n binary, n_target binary")
    totals = shares.groupBy("share").applyInArrow(
        merged, "share bigint, block bigint, n binary, n_target binary, tokens bigint, target_tokens bigint, words bigint"
    )
    out = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        scored, f"id {kind}, n_tokens bigint, target_loss double, background_loss double, difference double, corpus_loss double"
    )
    return out.withColumnRenamed("id", id_col)
