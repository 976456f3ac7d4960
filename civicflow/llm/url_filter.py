"""Allow and block rules for urls, looked up in a sorted array of 64-bit digests.

A rule is the start of an address: a host and a path. Every ending of a url's
host with every start of its path that some rule is long enough for is hashed
and looked up by binary search in the array, which each executor maps into
memory from a file. The strings behind the digests are stored as well and
compared, so two strings with one digest are never mistaken for each other.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


class DigestArray:
    """Strings in the order of their digests, each with a small number, in files mapped into memory."""

    def __init__(self, folder: str, name: str):
        self._keys, self._ends, self._text, self.numbers = (
            np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r") for part in ("keys", "ends", "text", "numbers")
        )

    @staticmethod
    def write(strings: Iterable[str] | dict[str, int], folder: str, name: str) -> list[str]:
        """Writes the files and returns their paths; strings without numbers get 0."""
        numbers = strings if isinstance(strings, dict) else dict.fromkeys(strings, 0)
        entries = sorted((xxhash.xxh64_intdigest(s), s.encode(), n) for s, n in numbers.items())
        parts = {
            "keys": np.array([key for key, _, _ in entries], np.uint64),
            "ends": np.cumsum([0, *(len(s) for _, s, _ in entries)], dtype=np.int64),
            "text": np.frombuffer(b"".join(s for _, s, _ in entries), np.uint8),
            "numbers": np.array([n for _, _, n in entries], np.uint8),
        }
        paths = []
        for part, values in parts.items():
            paths.append(os.path.join(folder, f"{name}-{part}.npy"))
            np.save(paths[-1], values)
        return paths

    def __getitem__(self, at: int) -> str:
        return self._text[self._ends[at] : self._ends[at + 1]].tobytes().decode()

    def __len__(self) -> int:
        return len(self._keys)

    def contains(self, strings: list[str]) -> np.ndarray:
        """Whether each string is in the array."""
        return self.places(strings) >= 0

    def places(self, strings: list[str]) -> np.ndarray:
        """Where each string is in the array, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        found = np.full(len(strings), -1)
        at = np.searchsorted(self._keys, digests)
        open_ = np.flatnonzero(at < len(self))
        while len(open_):  # strings that share a digest lie side by side
            open_ = open_[self._keys[at[open_]] == digests[open_]]
            same = np.array([self[at[i]] == strings[i] for i in open_], bool)
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]
            at[open_] += 1
            open_ = open_[at[open_] < len(self)]
        return found


def _publish(spark: SparkSession, rules: dict[str, int]) -> str:
    """Hands the rules' digest array to every executor; returns its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    for path in DigestArray.write(rules, tempfile.mkdtemp(prefix="url-rules-"), name):
        spark.sparkContext.addFile(path)
    return name


def judge_urls(
    pages: DataFrame, rules: list[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Applies the longest rule that fits each url, or ``default`` if none does.

    The host is what stands between the first ``://`` and the next ``/``,
    ``?``, ``#`` or the end, with A-Z in lower case; the path follows up to
    ``?``, ``#`` or the end. A null url, or one without ``://``, has both empty.
    Of two fitting rules of one length, that with the longer host wins. Returns
    ``id_col``, ``host``, ``path``, ``rule`` (host and path, or null) and
    ``verdict`` for every row of ``pages``; other columns are not read.
    """
    verdicts = {r.host + r.path: r.verdict for r in rules}
    if len(verdicts) < len({(r.host + r.path, r.verdict) for r in rules}):
        raise ValueError("two rules for the same addresses disagree")
    kinds = sorted(set(verdicts.values()))
    name = _publish(pages.sparkSession, {rule: kinds.index(verdict) for rule, verdict in verdicts.items()})
    host_lengths, path_lengths = {len(r.host) for r in rules}, {len(r.path) for r in rules}

    def starts(host: str, path: str) -> list[str]:
        """What a fitting rule can say, longest first."""
        endings = [n for n in host_lengths if n == len(host) or n < len(host) and host[-n - 1] == "."]
        fits = [(n + m, n, host[len(host) - n :] + path[:m]) for n in endings for m in path_lengths if m <= len(path)]
        return [text for _, _, text in sorted(fits, reverse=True)]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.getRootDirectory(), name)
        for batch in batches:
            hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            tries = [starts(h, p) for h, p in zip(hosts, paths)]
            places = iter(known.places([text for texts in tries for text in texts]).tolist())
            found, said = [], []
            for texts in tries:
                hits = [(text, at) for text, at in zip(texts, places) if at >= 0] if texts else []
                found.append(hits[0][0] if hits else None)
                said.append(kinds[known.numbers[hits[0][1]]] if hits else default)
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(said, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "host", "path", "rule", "verdict"])

    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, address, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), F.regexp_extract(url, address, 2).alias("path"))
    kind = pages.schema[id_col].dataType.simpleString()
    out = parts.mapInArrow(judged, f"id {kind}, host string, path string, rule string, verdict string")
    return out.withColumnRenamed("id", id_col)
