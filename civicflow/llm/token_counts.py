"""Token counts of whole texts without encoding most of their words.

Byte-pair merging always turns some strings into a single token. Which ones is
a property of the vocabulary alone, so it is settled once, before any text is
read. In the texts such a word counts as one token without any merging; only
the other words go through the merges, once for each distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from civicflow.llm.text import slices
from civicflow.llm.tokens import COMMON_LATIN, REMEMBERED_WORDS, Merger, load_tokenizer, read_merges

# The pre-tokens of byte-level vocabularies of this family, in the order in which they are tried.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space beside other white space or at either end of a text: such texts are cut with more care.
_SPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_WIDE_GAP = rf"(^|{_SPACE}) | ({_SPACE}|$)"


def whole_tokens(path: str) -> frozenset[str]:
    """Strings of the vocabulary that, encoded alone, give exactly one token.

    Some vocabulary entries never do: they are halves of characters, span
    several pre-tokens, or are reached only through another merge.
    """
    tokenizer = load_tokenizer(path)
    special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    strings = [s for s in strings if s and "�" not in s and s not in special]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens by a byte-level vocabulary file and its proven ``whole`` tokens."""

    def __init__(self, path: str, whole: frozenset[str], merges: tuple[dict[bytes, int], list[int]]):
        self._tokenizer = load_tokenizer(path)
        self._special = [t.content[:2] for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._whole = whole
        self._merger = Merger(merges, r"[^\n]+|\n")
        self._break = merges[0][b"\n"]
        self._cut = regex.compile(PRE_TOKENS).findall
        self._known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> None:
        """Merges words that have not come up before."""
        ours = [w for w in words if COMMON_LATIN(w) and "\n" not in w and not any(s in w for s in self._special)]
        breaks = np.flatnonzero(self._merger.ranks("".join(w + "\n" for w in ours)) == self._break)
        self._known.update(zip(ours, (np.diff(breaks, prepend=-1) - 1).tolist()))
        for word in words:
            if word not in self._known:
                self._known[word] = len(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _count_runs(self, runs: list[str]) -> np.ndarray:
        """Tokens of each run; a run is what stands between two places where no token can reach across."""
        whole, known, cut, special = self._whole, self._known, self._cut, self._special
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        counts = np.ones(len(runs), np.int64)
        rest: dict[str, None] = {}
        open_runs: list[tuple[int, int, list[str]]] = []
        for i, run in enumerate(runs):
            if run in whole:
                continue
            # The library itself finds special strings and classes letters beyond common Latin ones.
            plain = (run.isascii() or COMMON_LATIN(run)) and not any(s in run for s in special)
            words = cut(run) if plain else [run]
            todo = [w for w in words if w not in whole]
            rest.update((w, None) for w in todo if w not in known)
            open_runs.append((i, len(words) - len(todo), todo))
        self._learn(list(rest))
        for i, ones, todo in open_runs:
            counts[i] = ones + sum(known[w] for w in todo)
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; 0 for null and empty ones."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        counts = np.zeros(len(texts), np.int64)
        wide = pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)
        even = np.flatnonzero(~wide)
        if len(even):
            # Between two other characters a space belongs to the word after it.
            pieces = pc.split_pattern(texts.take(pa.array(even)), " ")
            runs = pieces.flatten()
            starts = np.asarray(pieces.offsets, dtype=np.int64)
            starts -= starts[0]
            first = np.zeros(len(runs), bool)
            first[starts[:-1]] = True
            for chosen, lead in ((first, ""), (~first, " ")):
                part = runs.filter(pa.array(chosen)).dictionary_encode()
                of_run = self._count_runs([lead + r for r in part.dictionary.to_pylist()])[np.asarray(part.indices)]
                owner = np.repeat(even, np.diff(starts))[chosen]
                counts += np.bincount(owner, of_run, len(texts)).astype(np.int64)
        for i in np.flatnonzero(wide):
            counts[i] = self._count_runs(regex.findall(r"\s*\S+|\s+", texts[i].as_py())).sum()
        return counts


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024
) -> DataFrame:
    """Adds up the tokens of each whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file that every
    executor can open. Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens), one row per row of
    ``docs``, repeated ids included. A null text counts as an empty one: no
    bytes, no tokens. Special strings inside a text count as the library
    counts them. Other columns of ``docs`` are not read.
    """
    whole, merges = whole_tokens(vocabulary), read_merges(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary, whole, merges)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                tokens = counter.count(texts)
                n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
                columns = [batch.column(0).slice(start, len(texts)), n_bytes, pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(id_col, text_col).mapInArrow(
        counted, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
    return out.withColumnRenamed("id", id_col)
