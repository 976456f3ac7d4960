"""Quality scores by a convolutional network over the bytes of whole texts.

Filters slide over overlapping chunks of bytes from the first to the last. A
filter weighs each byte of a chunk by its value and place, and how much the
chunk repeats what stands shortly before it, which no weighing of single bytes
can see. The strongest response of each filter anywhere in the text goes into
one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.text import slices

CHUNK, STEP = 16, 8  # bytes in a chunk, and from one chunk to the next
FILTERS = 24
# A word may be repeated up to this many bytes later.
FARTHEST_REPEAT = 48
# Labelled documents that the filters are learned from; the driver holds these texts.
FIT_DOCUMENTS = 3000
EPOCHS, BATCH, RATE = 12, 32, 0.02
SLICE_BYTES = 2_000_000
_CHUNKS_AT_ONCE = 8192


class Chunks(NamedTuple):
    """Bytes of several texts, the share of repeated bytes in each chunk, and each text's first chunk."""

    codes: np.ndarray
    repeats: np.ndarray
    firsts: np.ndarray


class Network(NamedTuple):
    """Weights of the filters (by place and byte, for repeats, and constant) and of their strongest responses."""

    places: np.ndarray
    repeats: np.ndarray
    constants: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def chunks_of(texts: list[bytes]) -> Chunks:
    """Lays texts out so that a chunk never reaches into another text; every text has a chunk."""
    gap = b"\0" * FARTHEST_REPEAT
    padded = [text + gap[: -len(text) % STEP or (0 if text else STEP)] + gap for text in texts]
    codes = np.frombuffer(b"".join(padded), np.uint8)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded)) // STEP
    repeats = np.zeros(len(codes) // STEP, np.uint8)
    filled = codes != 0
    same = np.zeros(len(codes), bool)
    for back in range(2, FARTHEST_REPEAT + 1):
        np.equal(codes[back:], codes[:-back], out=same[back:])
        same &= filled
        eights = np.bitwise_count(same.view(np.uint64)).astype(np.uint8)
        eights[:-3] += eights[1:-2] + eights[2:-1] + eights[3:]
        np.maximum(repeats, eights, out=repeats)
    # Ordinary text repeats a third of its bytes by chance; the power sets true repeats apart.
    return Chunks(codes, (repeats.astype(np.float32) / 32) ** 4, np.cumsum(sizes) - sizes)


def _responses(network: Network, chunks: Chunks, first: int, last: int) -> np.ndarray:
    """Every filter's response to chunks ``first`` to ``last``."""
    by_place = np.lib.stride_tricks.sliding_window_view(chunks.codes, CHUNK)[first * STEP : last * STEP : STEP]
    out = chunks.repeats[first : first + len(by_place), None] * network.repeats + network.constants
    for place in range(CHUNK):
        out += network.places[place].take(by_place[:, place], axis=0)
    return out


def strongest(network: Network, chunks: Chunks) -> np.ndarray:
    """The strongest response of each filter to each text."""
    total = len(chunks.codes) // STEP - CHUNK // STEP + 1
    # Chunks of padding alone respond like the constant at most, which each text thus has as its floor.
    best = np.full((len(chunks.firsts), FILTERS), -np.inf, np.float32)
    for first in range(0, total, _CHUNKS_AT_ONCE):
        last = min(total, first + _CHUNKS_AT_ONCE)
        a = int(np.searchsorted(chunks.firsts, first, side="right")) - 1
        b = int(np.searchsorted(chunks.firsts, last))
        starts = np.maximum(chunks.firsts[a:b] - first, 0)
        found = np.maximum.reduceat(_responses(network, chunks, first, last), starts, axis=0)
        np.maximum(best[a:b], found, out=best[a:b])
    return best


def score(network: Network, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality for each text."""
    pooled = np.maximum(strongest(network, chunks_of(texts)), 0)
    return 1 / (1 + np.exp(-(pooled @ network.output + network.bias).astype(np.float64)))


def learn(texts: list[bytes], good: np.ndarray, seed: int = 7) -> Network:
    """Learns a network by gradient descent; the same texts in the same order give the same network."""
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(0, 0.05, (CHUNK, 256, FILTERS)).astype(np.float32),
        np.abs(rng.normal(0, 0.5, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.where(np.arange(FILTERS) % 3 == 0, 0.3, -0.3).astype(np.float32),
        np.array([np.log((good.sum() + 1) / (len(good) - good.sum() + 1))], np.float32),
    )
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network]
    place = np.arange(CHUNK)[:, None]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            step += 1
            chunks = chunks_of([texts[i] for i in batch])
            ends = np.append(chunks.firsts[1:], len(chunks.codes) // STEP - CHUNK // STEP + 1)
            responses = _responses(network, chunks, 0, int(ends[-1]))
            at = np.stack([a + responses[a:b].argmax(0) for a, b in zip(chunks.firsts, ends)])
            pooled = np.take_along_axis(responses, at, 0)
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-(active @ network.output + network.bias))) - good[batch]
            back = error[:, None] * network.output * (pooled > 0) / len(batch)
            gradients = Network(*map(np.zeros_like, network))
            for filter_ in range(FILTERS):
                used = np.flatnonzero(back[:, filter_])
                codes = chunks.codes[at[used, filter_] * STEP + place]
                np.add.at(gradients.places[:, :, filter_], (np.broadcast_to(place, codes.shape), codes), back[used, filter_])
            gradients.repeats[:] = (back * chunks.repeats[at]).sum(0)
            gradients.constants[:] = back.sum(0)
            gradients.output[:] = error @ active / len(batch)
            gradients.bias[:] = error.mean()
            rate = RATE * (1 - epoch / EPOCHS)
            for weights, gradient, (mean, square) in zip(network, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)
    return network


def fit_quality(
    docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text"
) -> Network | None:
    """Learns quality from labelled documents whose id is not held out.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad). At most
    ``documents`` labelled rows are used, picked by a hash of their id. Returns
    None if none of them has a label.
    """
    chosen = (
        labels.where(~held_out(id_col) & F.col("quality").isNotNull())
        .groupBy(id_col)
        .agg(F.min("quality").alias("_good"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(documents)
    )
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).orderBy(F.xxhash64(id_col), text_col)
    rows = rows.limit(documents).select(F.coalesce(text_col, F.lit("")), "_good").collect()
    if not rows:
        return None
    return learn([text.encode() for text, _ in rows], np.array([good for _, good in rows], np.float32))


def held_out(id_col: str):
    """Whether an id belongs to the fifth of all ids that no label is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, network: Network | None, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on, else 0) to every row.

    Only the text decides; a null text scores like an empty one. Without a
    network, for want of labels, every score is 0.5. Columns already called
    ``score`` or ``predicted`` are replaced.
    """
    docs = docs.drop("score", "predicted")
    names = [*docs.columns, "score"]
    at = docs.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(at), SLICE_BYTES):
                part = batch.slice(first, len(texts))
                whole = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
                scores = np.full(len(whole), 0.5) if network is None else score(network, whole)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scored, f"{schema}, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
