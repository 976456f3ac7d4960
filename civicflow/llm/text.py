"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of characters between white space, lower-cased and without
its punctuation; a run of nothing but punctuation is no word. Only the
distinct runs of a batch are handled one by one in Python: a batch repeats
most of its words, and splitting and numbering them is Arrow's work.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Characters of text handled at a time; bounds the memory of a task whatever
# number of rows a batch has.
SLICE_CHARS = 3_000_000
_PUNCTUATION = re.compile(r"[\W_]+")
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, limit: int = SLICE_CHARS):
    """(first row, texts) for consecutive runs of about ``limit`` bytes; a longer text stands alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def numbered_runs(texts: pa.Array, pattern: str | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs between white space (or between ``pattern``) of all texts in order.

    Returns each run's number, the first run of each text (with the total at
    the end) and the distinct runs by number. A null text has no runs.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.utf8_split_whitespace(texts) if pattern is None else pc.split_pattern(texts, pattern)
    runs = lists.flatten().dictionary_encode()
    starts = np.asarray(lists.offsets, dtype=np.int64)
    return np.asarray(runs.indices), starts - starts[0], runs.dictionary


def word_hashes(texts: pa.Array, keep_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the first word of each text (with the total at the end).

    With ``keep_marks`` a run of nothing but punctuation is a word as well.
    """
    codes, starts, distinct = numbered_runs(texts)
    runs = [run.lower() for run in distinct.to_pylist()]
    plain = [run if run.isalnum() else _PUNCTUATION.sub("", run) or (run if keep_marks else "") for run in runs]
    is_word = np.fromiter((bool(w) for w in plain), bool, len(plain))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in plain), np.uint64, len(plain))
    if is_word.all():
        return hashes[codes], starts
    kept = is_word[codes]
    before = np.concatenate([[0], np.cumsum(kept)])
    return hashes[codes[kept]], before[starts]


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values whose every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each ``n`` consecutive words; empty if there are fewer."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = mix(out + STEP) ^ words[k : len(words) - n + 1 + k]
    return mix(out)
