"""Token ids of many texts at once, equal to what the tokenizer library gives for each whole text.

Most of the library's time goes into merging byte pairs, word by word. Here
the merges of a vocabulary file run in a faster merger, only once for each
distinct word of a batch, and NumPy puts the results together in text order.

The faster merger joins any two neighbours whose concatenation is a known
token, while the vocabulary lists the exact pairs. Both give the same ids
whenever every token, encoded alone, comes out as itself: neighbours are
joined in order of rank, so by the time a token's rank is reached, its bytes
have gone through the same steps as they would alone. Tokens that do not come
out as themselves can never arise by the listed pairs and are left out.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Encoded words that a task remembers from one slice of texts to the next.
REMEMBERED_WORDS = 200_000
# Beyond common Latin letters, the library itself sees to letter classes, case and composition.
COMMON_LATIN = regex.compile("[\x00-\u012f\u0131-\u024f]*").fullmatch


def load_tokenizer(path: str):
    """The library's tokenizer for a vocabulary file; it runs in one thread, as tasks share the cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_alone(parts: list[str], order: dict[tuple[str, str], int]) -> list[str]:
    """Joins the neighbours of lowest rank, leftmost first, until no listed pair is left."""
    while len(parts) > 1:
        rank, at = min((order.get(pair, len(order)), i) for i, pair in enumerate(zip(parts, parts[1:])))
        if rank == len(order):
            break
        parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]
    return parts


def read_merges(path: str) -> tuple[dict[bytes, int], list[int]]:
    """Ranks of a vocabulary file for the faster merger, and the vocabulary's id of each rank.

    The mark that some vocabularies put on the end of a word becomes a space,
    which no word contains.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end, vocab, letters = model.get("end_of_word_suffix") or "", model["vocab"], byte_letters()
    pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = {pair: i for i, pair in enumerate(pairs)}

    def raw(token: str) -> bytes:
        closed = bool(end) and token.endswith(end)
        return bytes(letters[c] for c in (token[: -len(end)] if closed else token)) + b" " * closed

    tokens = [*letters, *(c + end for c in letters if end)]
    for pair in pairs:
        token = "".join(pair)
        single = [*token.removesuffix(end)] if end else [*token]
        if end and token.endswith(end):
            single[-1] += end
        if _merge_alone(single, order) == [token]:
            tokens.append(token)
    ranks = {raw(token): rank for rank, token in enumerate(tokens)}
    return ranks, [vocab[token] for token in tokens]


class Merger:
    """Merges the bytes of distinct words; ``merges`` comes from :func:`read_merges`."""

    def __init__(self, merges: tuple[dict[bytes, int], list[int]], word: str):
        ranks, ids = merges
        self._encoding = tiktoken.Encoding("words", pat_str=word, mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array(ids, np.uint32)
        self.closes = np.array([token.endswith(b" ") for token in ranks])

    def ranks(self, joined: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(joined, allowed_special=set(), disallowed_special=())


class WordEncoder:
    """Ids by a vocabulary of lower-case words that drops white space, so that no token reaches over any.

    What stands between two pieces of ASCII white space is encoded alone:
    case, accents and special strings never depend on anything beyond it.
    """

    _words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall

    def __init__(self, path: str, merges: tuple[dict[bytes, int], list[int]]):
        self._tokenizer = load_tokenizer(path)
        self._special = [t.content[:2] for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._merger = Merger(merges, r"[^ ]+ ")
        self._known: dict[str, bytes] = {}

    def _learn(self, runs: list[str]) -> None:
        """Encodes runs that have not come up before."""
        counts, joined, ours = [], [], []
        for run in runs:
            if run.isascii() or COMMON_LATIN(run):
                if run.isalpha():
                    ours.append(run)
                    counts.append(1)
                    joined.append(run.lower())
                    continue
                if not any(s in run for s in self._special):
                    words = self._words(run.lower())
                    ours.append(run)
                    counts.append(len(words))
                    joined.extend(words)
                    continue
            ids = self._tokenizer.encode(run, add_special_tokens=False).ids
            self._known[run] = np.array(ids, "<u4").tobytes()
        ranks = self._merger.ranks(" ".join(joined) + " " * bool(joined))
        ends = np.concatenate([[0], np.flatnonzero(self._merger.closes[ranks]) + 1])
        ends = (4 * ends[np.cumsum([0, *counts])]).tolist()
        ids = self._merger.ids[ranks].astype("<u4").tobytes()
        self._known.update((run, ids[a:b]) for run, a, b in zip(ours, ends, ends[1:]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order (unsigned 32-bit) and the first id of each text, with the total at the end."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        runs = lists.flatten().dictionary_encode()
        starts = np.asarray(lists.offsets, dtype=np.int64)
        starts = starts - starts[0]
        codes = np.asarray(runs.indices)
        distinct = runs.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn([run for run in distinct if run not in self._known])
        encoded = [self._known[run] for run in distinct]
        pool = np.frombuffer(b"".join(encoded), "<u4")
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        firsts = np.cumsum(lengths) - lengths
        per_run = lengths[codes]
        ends = np.cumsum(per_run)
        total = int(ends[-1]) if len(ends) else 0
        ids = pool[np.repeat(firsts[codes] - (ends - per_run), per_run) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[starts]
