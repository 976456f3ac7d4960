"""Finds near copies by SimHash fingerprints that differ in a few bits only.

Fingerprints meet through parts of their bits (the generalised pigeonhole
principle): if the parts' allowed differences add up to ``most - parts + 1``,
any two fingerprints within ``most`` bits agree to within the allowance in at
least one part. Bits that go together are put in one part, and the allowances
are the cheapest ones by the number of candidates expected for each part.

A value that many fingerprints share would bring all of them together in
pairs. Such fingerprints are linked through the fingerprints halfway between
them instead: two that differ in at most ``most`` bits are both within half of
that of a third one, and only so many can be close to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
# Members of a bucket beyond which linking through the middle costs less than comparing pairs.
LARGE_BUCKET = BITS + 1
_SPACES_AND_CAPITALS = bytes.maketrans(b"\t\n\x0b\x0c\r" + bytes(range(65, 91)), b" " * 5 + bytes(range(97, 123)))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the text's hashed shingles.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    each time. A text with fewer words than a shingle is one shingle, and one
    without words has the fingerprint 0.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(_SPACES_AND_CAPITALS).strip(b" "), np.uint8)
    if not len(raw):
        return 0
    space = raw == 32
    joined = raw[~space | np.append(True, ~space[:-1])]
    starts = np.concatenate([[0], np.flatnonzero(joined == 32) + 1, [len(joined) + 1]])
    size = min(words, len(starts) - 1)
    joined, total = joined.tobytes(), len(starts) - size
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, total, _HASHES_AT_ONCE):
        end = min(total, at + _HASHES_AT_ONCE)
        pieces = map(slice, starts[at:end].tolist(), (starts[at + size : end + size] - 1).tolist())
        hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, pieces), repeat(HASH_SEED))
        rows = np.fromiter(hashes, ">u8", end - at).view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits into equal parts, strongly correlated bits into the same one."""
    left, found = list(range(len(together))), []
    for size in (len(chunk) for chunk in np.array_split(left, parts)):
        within = together[np.ix_(left, left)]
        part = [left[int(within.sum(1).argmax())]]
        while len(part) < size:
            rest = [b for b in left if b not in part]
            part.append(rest[int(together[np.ix_(rest, part)].sum(1).argmax())])
        left = [b for b in left if b not in part]
        found.append(sorted(part))
    return found


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Allowed differences per part, -1 (part unused) and up, with the given total at the least summed cost.

    ``costs[part][allowed]``; an unused part costs nothing.
    """
    best = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for allowed, price in enumerate([0.0, *part], -1):
                option = (cost + price, [*chosen, allowed])
                if spent + allowed not in reached or option < reached[spent + allowed]:
                    reached[spent + allowed] = option
        best = reached
    return best[total][1]


def _flips(bits: list[int], allowed: int) -> list[int]:
    """All ways to change up to ``allowed`` of the bits, as numbers to combine by exclusive or."""
    return [_signed(sum(1 << b for b in some)) for n in range(allowed + 1) for some in combinations(bits, n)]


def _correlations(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How strongly each two bits go together, and each bit's share of set bits, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS + 1), np.int64)
        for batch in batches:
            rows = np.asarray(batch.column(0)).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(rows, axis=1, bitorder="little").astype(np.float32)
            both[:, :BITS] += (bits.T @ bits).astype(np.int64)
            both[:, BITS] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS), pa.int32()), pa.array(both.tolist())], ["bit", "both"])

    sums = [F.sum(F.col("both")[i]).alias(f"n{i}") for i in range(BITS + 1)]
    rows = prints.mapInArrow(count, "bit int, both array<bigint>").groupBy("bit").agg(*sums).collect()
    counts = np.array([r[1:] for r in sorted(rows)], float).reshape(-1, BITS + 1)
    if not len(counts) or not counts[0, BITS]:
        return np.zeros((BITS, BITS)), np.zeros(BITS)
    both, share = counts[:, :BITS] / counts[0, BITS], np.diag(counts) / counts[0, BITS]
    spread = np.sqrt(share * (1 - share))
    scale = np.outer(spread, spread)
    covariance = np.abs(both - np.outer(share, share))
    together = np.divide(covariance, scale, out=np.zeros_like(scale), where=scale > 0)
    np.fill_diagonal(together, 0)
    return together, share


def _in_part(bits: list[int]):
    return F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))


def _allowances(parts: list[list[int]], share: np.ndarray, buckets: DataFrame, most: int) -> list[int]:
    """The cheapest allowances, by probes to make and candidates to expect."""
    pairs = {r.part: (float(r.rows), float(r.pairs)) for r in buckets.groupBy("part").agg(
        F.sum("n").alias("rows"), F.sum(F.col("n").cast("double") ** 2).alias("pairs")).collect()}
    costs = []
    for i, bits in enumerate(parts):
        rows, same = pairs.get(i, (0.0, 0.0))
        # Pairs that differ in one more bit, for each that agrees, were the bits independent.
        odds = [2 * p * (1 - p) / (1 - 2 * p * (1 - p)) for p in share[bits]]
        ways = np.zeros(most + 1)
        ways[0] = 1
        for o in odds:
            ways[1:] += o * ways[:-1]
        costs.append([rows * sum(comb(len(bits), k) for k in range(a + 1)) + same * ways[: a + 1].sum() for a in range(most + 1)])
    return allocate(costs, most - len(parts) + 1)


def close_prints(prints: DataFrame, most: int = 2, large: int = LARGE_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, no repeats) within ``most`` bits.

    ``most`` is even. Not every close pair is listed, but any two are connected
    by listed ones, and no listed pair is further apart.
    """
    if most % 2:
        raise ValueError("most must be even")
    together, share = _correlations(prints)
    parts = group_bits(together, most + 1)
    keyed = prints.select("print", F.posexplode(F.array(*map(_in_part, parts))).alias("part", "value"))
    buckets = stored(keyed.groupBy("part", "value").agg(F.count("*").alias("n")), "fingerprint-buckets")
    allowed = _allowances(parts, share, buckets, most)

    used = [i for i, a in enumerate(allowed) if a >= 0]
    index = keyed.where(F.col("part").isin(used))
    changes = [F.struct(F.lit(i).alias("part"), _in_part(parts[i]).bitwiseXOR(F.lit(flip)).alias("value"))
               for i in used for flip in _flips(parts[i], allowed[i])]
    probes = prints.select("print", F.inline(F.array(*changes)))
    # A bucket with one member is of use only to other fingerprints that probe it.
    met = buckets.where("n > 1") if max(allowed) == 0 else buckets
    probes = stored(probes.join(met, ["part", "value"]), "fingerprint-probes")
    members = index.join(met.where(F.col("n") <= large), ["part", "value"], "left_semi").withColumnRenamed("print", "a")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("print"))) <= most
    few = probes.where(F.col("n") <= large).alias("p").join(
        members.alias("m"), (F.col("p.part") == F.col("m.part")) & (F.col("p.value") == F.col("m.value"))
        & (F.col("a") < F.col("print")) & near).select("a", F.col("print").alias("b"))

    crowded = probes.where(F.col("n") > large).select("print").distinct()
    middles = F.explode(F.array(*[F.col("print").bitwiseXOR(F.lit(f)) for f in _flips(list(range(BITS)), most // 2)]))
    # No more fingerprints than there are such changes can share a middle.
    around = crowded.select("print", middles.alias("middle")).groupBy("middle").agg(F.collect_set("print").alias("around"))
    many = around.where(F.size("around") > 1).select(F.array_min("around").alias("a"), F.explode("around").alias("b"))
    return few.unionByName(many.where("a <> b"))


def fingerprint_groups(docs: DataFrame, most: int = 2, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``most`` bits are linked, and
    ``component_id`` is the smallest id among the documents that links connect.
    Null texts and texts without words have the fingerprint 0 and are linked
    like all others. A null id is never the smallest; a group that has no other
    gets a null ``component_id``. Repeated rows stay.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    prints = stored(docs.select(id_col, text_col).mapInArrow(printed, f"id {kind}, print bigint"), "fingerprints")
    # Copies share their fingerprint, so that only different ones are compared.
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes")
    found = connected_components(close_prints(classes.select("print"), most)).withColumnRenamed("node", "print")
    # A fingerprint without a component is alone or the one that its component is named after.
    placed = stored(classes.join(found, "print", "left").withColumn("component", F.coalesce("component", "print")), "fingerprint-groups")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = placed.join(least, "component").select("print", "component_id")
    return prints.join(of_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
