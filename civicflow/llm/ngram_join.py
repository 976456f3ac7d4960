"""Near copies among documents: all pairs whose word n-grams have a high Jaccard similarity.

Documents with the same set of n-grams form one class and are compared once.
Classes that agree in a band of MinHash values are candidates. Their values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is negligible. What remains is
verified with the n-grams themselves.

However many near copies a text has, no list of their pairs is made: members of
a bucket meet in blocks of bounded size, and a block reports only how many links
each member has and which members hang together.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.storage import stored
from civicflow.llm.text import mix, ngrams, slices, word_hashes

WORDS, THRESHOLD = 5, 0.8
# At the threshold, a pair agrees in none of the bands once in 20,000 cases.
BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
# Values compared before a pair is judged again, and the probability at which it is dropped.
COMPARED_AT_ONCE, TOLERANCE = 25, 1e-5
# Members of a block, with signatures only and with all their n-grams.
SIGNATURES_PER_BLOCK, SETS_PER_BLOCK = 512, 128
_PAIRS_AT_ONCE = 100_000
_FACTORS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct n-grams of a text, sorted; a shorter text counts as one n-gram."""
    return np.unique(ngrams(words, min(WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values, 16 bits of each."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 4096):
        hashed = _FACTORS[:, None] * short[start : start + 4096]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(least, hashed.min(axis=1), out=least)
    return least.astype(np.uint16)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """How many of the first n values must match for a pair to stay.

    With every similarity equally likely beforehand, the posterior probability
    of reaching the threshold after m matches among n is that of at most m
    successes in n + 1 trials that succeed with the threshold's probability.
    """
    out = {}
    for n in range(COMPARED_AT_ONCE, VALUES + 1, COMPARED_AT_ONCE):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def likely_pairs(
    values: np.ndarray, firsts: np.ndarray, bands: np.ndarray, sides: np.ndarray, least: dict[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within the groups beginning at ``firsts`` that may be similar enough.

    Rows of one ``sides`` value other than -1 do not meet. A pair counts only
    in the first band that it agrees in, so it turns up once over all buckets.
    """
    rows = np.arange(len(values))
    before = rows - firsts[np.searchsorted(firsts, rows, side="right") - 1]
    ends = np.cumsum(before)
    start = 0
    while start < len(rows):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _PAIRS_AT_ONCE, side="right")))
        count = before[start:stop]
        right = np.repeat(rows[start:stop], count)
        left = right - 1 - (np.arange(len(right)) - np.repeat(np.cumsum(count) - count, count))
        meet = (sides[left] != sides[right]) | (sides[left] < 0)
        left, right = left[meet], right[meet]
        matches = np.zeros(len(left), np.int64)
        for n in range(0, VALUES, COMPARED_AT_ONCE):
            same = values[left, n : n + COMPARED_AT_ONCE] == values[right, n : n + COMPARED_AT_ONCE]
            matches += same.sum(1)
            agreed = same.reshape(len(same), -1, ROWS).all(2)
            earlier = (agreed & (n // ROWS + np.arange(agreed.shape[1]) < bands[left][:, None])).any(1)
            stay = ~earlier & (matches >= least[n + COMPARED_AT_ONCE])
            left, right, matches = left[stay], right[stay], matches[stay]
        yield left, right
        start = stop


def shared_grams(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of n-grams that the two sets of each pair have in common."""
    if len(left) < 2 * len(sets):
        return np.array([len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right)], int)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses[gram] > 1
    owner, gram = owner[several], (np.cumsum(uses > 1) - 1)[gram[several]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, 8192):
        a, b = np.searchsorted(gram, [first, first + 8192])
        has = np.zeros((len(sets), 8192), np.float32)
        has[owner[a:b], gram[a:b] - first] = 1
        common += has @ has.T
    return common[left, right].astype(int)


def _signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each text's class key (null without words), and its MinHash values."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                words, starts = word_hashes(texts)
                sets = [shingles(words[a:b]) for a, b in zip(starts, starts[1:])]
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                values = [signature(s).tobytes() if len(s) else None for s in sets]
                columns = [batch.column(i).slice(first, len(texts)) for i in (0, 2)]
                columns += [pa.array(keys, pa.binary()), pa.array(values, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "key", "values"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash"))
    return texts.mapInArrow(signed, f"id {kind}, text_hash bigint, key binary, values binary")


def _meeting(members: DataFrame, payload: DataFrame, size: int) -> DataFrame:
    """Groups of up to ``2 * size`` members in which any two members of a bucket meet once.

    A large bucket is dealt into blocks, and each block meets itself and every
    other. ``payload`` adds its columns by ``node``.
    """
    counts = members.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / size).cast("int")
    dealt = members.join(stored(counts, "bucket-sizes"), "bucket").join(payload, "node")
    dealt = dealt.withColumns({"_own": F.pmod(F.xxhash64("node", "bucket"), blocks), "_blocks": blocks})
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), -1).otherwise(F.col("_own")).cast("int")
    fields = [c for c in payload.columns if c != "node"]
    row = F.struct("node", side.alias("side"), *fields)
    return met.groupBy("bucket", "band", low.alias("low"), high.alias("high")).agg(F.collect_list(row).alias("rows"))


def _flat(batch: pa.RecordBatch) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Columns of all groups' rows, each group's first row, and the group of each row."""
    lists = batch.column(batch.schema.get_field_index("rows"))
    rows = lists.flatten()
    sizes = np.diff(np.asarray(lists.offsets))
    names = [field.name for field in rows.type]
    return dict(zip(names, rows.flatten())), np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def near_copies(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links.

    Two documents are linked if their sets of five-word n-grams have a Jaccard
    similarity of ``threshold`` or more; groups are what links connect.
    Returns, for every row of ``docs``, ``id_col``, ``group_id`` (the group's
    smallest id), ``n_links`` (other documents that it is linked with),
    ``text_hash`` (of the text) and ``stays``, which holds for one text of each
    group. Texts without words, null ones included, have no links and are
    groups of their own. A null id is larger than all others. A ``threshold``
    below 0.8 is refused, as the bands would miss some of its pairs.
    """
    if threshold < THRESHOLD:
        raise ValueError(f"threshold must be at least {THRESHOLD}")
    least = least_matches(threshold, TOLERANCE)
    signed = stored(_signed(docs, id_col, text_col), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "values"))
    classes = signed.where("key IS NOT NULL").groupBy("key").agg(first.alias("first"), F.count("*").alias("copies"))
    classes = stored(
        classes.select(F.monotonically_increasing_id().alias("node"), "key", "copies", "first.*"), "text-classes"
    )
    bands = [F.xxhash64(F.lit(b), F.substring("values", 2 * ROWS * b + 1, 2 * ROWS)) for b in range(BANDS)]
    members = classes.select("node", F.posexplode(F.array(*bands)).alias("band", "bucket"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, group = _flat(batch)
            band = np.asarray(batch.column(1))[group]
            kept = np.zeros(len(group), bool)
            for left, right in likely_pairs(_values(rows["values"]), firsts, band, np.asarray(rows["side"]), least):
                kept[left] = kept[right] = True
            columns = [batch.column(0).take(pa.array(group[kept])), pa.array(band[kept])]
            columns.append(rows["node"].filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "band", "node"])

    meeting = _meeting(members, classes.select("node", "values"), SIGNATURES_PER_BLOCK)
    likely = stored(
        meeting.select("bucket", "band", "rows").mapInArrow(candidates, "bucket bigint, band int, node bigint").distinct(),
        "likely-copies",
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, group = _flat(batch)
            band, copies = np.asarray(batch.column(1))[group], np.asarray(rows["copies"])
            sets = [np.frombuffer(s, np.uint64) for s in rows["grams"].to_pylist()]
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            pairs = list(likely_pairs(_values(rows["values"]), firsts, band, np.asarray(rows["side"]), least))
            left, right = (np.concatenate([p[k] for p in pairs] or [np.empty(0, int)]) for k in (0, 1))
            order = np.argsort(left, kind="stable")
            left, right = left[order], right[order]
            similar = np.zeros(len(left), bool)
            cuts = np.searchsorted(left, np.append(firsts, len(group)))
            for start, a, b in zip(firsts, cuts, cuts[1:]):
                if a < b:
                    end = max(left[a:b].max(), right[a:b].max()) + 1
                    both = shared_grams(sets[start:end], left[a:b] - start, right[a:b] - start)
                    similar[a:b] = both >= threshold * (sizes[left[a:b]] + sizes[right[a:b]] - both) - 1e-9
            left, right = left[similar], right[similar]
            links = np.bincount(left, copies[right], len(group)) + np.bincount(right, copies[left], len(group))
            # Rows that hang together take over the first of their rows.
            root, before = np.arange(len(group)), None
            while before is None or (root != before).any():
                before = root.copy()
                np.minimum.at(root, left, before[right])
                np.minimum.at(root, right, before[left])
                root = root[root]
            linked = pa.array(np.flatnonzero(links))
            node = rows["node"]
            columns = [node.take(linked), node.take(pa.array(root)).take(linked)]
            columns.append(pa.array(links.astype(np.int64)).take(linked))
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    wanted = classes.join(likely.select("node").distinct(), "node", "left_semi")
    payload = wanted.select("node", "key", "copies", "values").join(_grams(docs, wanted, id_col, text_col), "key").drop("key")
    meeting = _meeting(likely, payload, SETS_PER_BLOCK).select("bucket", "band", "rows")
    links = stored(meeting.mapInArrow(verified, "a bigint, b bigint, links bigint"), "verified-links")
    groups = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    member = classes.join(groups, "node", "left").join(counted, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    member = stored(member.select("key", "copies", "links", "component", "no_id", "id", "text_hash"), "group-members")
    heads = member.groupBy("component").agg(F.min(F.struct("no_id", "id", "text_hash")).alias("head"))
    of_key = stored(
        member.drop("no_id", "id", "text_hash")
        .join(stored(heads, "group-heads"), "component")
        .select("key", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "groups",
    )
    alone = F.col("head").isNull()
    head = F.col("id").eqNullSafe(F.col("head.id")) & F.col("text_hash").eqNullSafe(F.col("head.text_hash"))
    return signed.join(of_key, "key", "left").select(
        F.col("id").alias(id_col),
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("group_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        "text_hash",
        (alone | head).alias("stays"),
    )


def _grams(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The n-grams of the classes in ``wanted``, from the text that stands for each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words, starts = word_hashes(texts)
                grams = [shingles(words[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
                keys = [xxhash.xxh3_128_digest(g) for g in grams]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(grams, pa.binary())], ["key", "grams"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    one = wanted.select("id", "text_hash").distinct()
    same = texts["_id"].eqNullSafe(one["id"]) & (F.xxhash64("_text") == one["text_hash"])
    found = texts.join(one, same, "left_semi").select("_text").mapInArrow(sets, "key binary, grams binary")
    return found.groupBy("key").agg(F.first("grams").alias("grams"))


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps one document of each group of near copies, with all its columns; repeated rows count as copies."""
    kept = near_copies(docs, threshold, id_col, text_col).where("stays").select(F.col(id_col).alias("_id"), "text_hash")
    text_hash = f"_hash_{uuid.uuid4().hex}"  # unlike any column of the documents
    rows = docs.withColumn(text_hash, F.xxhash64(text_col))
    same = rows[id_col].eqNullSafe(kept["_id"]) & (rows[text_hash] == kept["text_hash"])
    return rows.join(kept.distinct(), same, "left_semi").dropDuplicates([id_col, text_hash]).drop(text_hash)
