"""Vector clusters, fingerprint groups and source comparison against brute force, odd rows included."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from civicflow.llm import simhash
from civicflow.llm.simhash import allocate, close_prints, fingerprint, fingerprint_groups
from civicflow.llm.source_terms import _chunk_terms, _chunked, source_divergence
from civicflow.llm.vector_clusters import cluster_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- vector clusters -----------------------------------------------------------------

def plain_clusters(rows: list[tuple], size: int, clusters: int, rounds: int) -> set[tuple]:
    kept = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    seeds = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)[:clusters]
    centroids = [v for _, v in seeds]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        for n, vectors in members.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, n, distance in found:
        inertia[n] += distance
    shas = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, inertia[n], sum(inertia.values()), shas[n]) for i, n, d in found)


def test_clusters_equal_plain_assignment(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(m, 0.3, (60, 6)) for m in (-1, 0, 2)]).round(1).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(300, 340)]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (404, [float("nan")] * 6),
             (405, [float("inf")] * 6), (None, vectors[3]), (7, vectors[8])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, cluster string")
    got = Counter(tuple(r) for r in cluster_vectors(table, clusters=5, size=6).collect())
    assert got == plain_clusters(rows, 6, 5, 3)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 0.5]), (2, [3.0, 3.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.distance) for r in cluster_vectors(two, size=2).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(two.limit(0), size=2).collect() == []
    huge = spark.createDataFrame([(1, [1e30, -1e30]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert len(cluster_vectors(huge, clusters=1, size=2).collect()) == 2


# --- fingerprints ------------------------------------------------------------------------

def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [
    None, "", " \n\t ", "One", "a b", "  A  b\tC\x0bd ", "É É é \xa0 x", "the same words the same words the same words", "🙂 a\r\nb " * 50,
])
def test_fingerprint_by_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_of_a_long_text(monkeypatch):
    text = " ".join(f"w{i % 97}" for i in range(5000))
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 64)
    assert fingerprint(text) == plain_fingerprint(text)


def components(nodes: list[int], linked) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


@pytest.mark.parametrize("large", [1, 8, 10_000])
def test_close_fingerprints_are_connected(spark, large):
    """Random fingerprints, chains of near ones, and many that share most of their bits."""
    rng = np.random.default_rng(11)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 60)} | {0, -1}
    at = next(iter(prints))
    for _ in range(40):
        for bit in rng.choice(63, int(rng.integers(1, 4)), replace=False):
            at ^= 1 << int(bit)
        prints.add(at)
    prints |= {5 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 20, (50, 2))}
    nodes = sorted(prints)

    def close(a: int, b: int) -> bool:
        return ((a ^ b) & (2**64 - 1)).bit_count() <= 2

    table = spark.createDataFrame([(p,) for p in nodes], "print long")
    links = {(r.a, r.b) for r in close_prints(table, 2, large).collect()}
    assert all(close(a, b) for a, b in links)
    both = links | {(b, a) for a, b in links}
    assert components(nodes, lambda a, b: (a, b) in both) == components(nodes, close)


def test_groups_of_odd_documents(spark):
    rows = [(5, None), (3, ""), (9, "a b c d"), (8, "A  B\nc d"), (8, "A  B\nc d"), (None, "a b c d"), (None, "alone here now"), (2, "x y z")]
    docs = spark.createDataFrame([(*r, "no") for r in rows], "doc_id long, text string, component_id string")
    got = Counter(tuple(r) for r in fingerprint_groups(docs).collect())
    same = {t: f"{plain_fingerprint(t):016x}" for _, t in rows}
    heads = {None: 3, "": 3, "a b c d": 8, "A  B\nc d": 8, "alone here now": None, "x y z": 2}
    assert got == Counter((i, same[t], heads[t]) for i, t in rows)
    assert fingerprint_groups(docs.limit(0)).collect() == []


def test_groups_take_in_every_linked_document(spark):
    """Made-up texts with a word changed; the smallest id falls on either end of the fingerprints."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 400, 400)]
    texts = [" ".join(base)]
    for at in range(5, 400, 10):
        texts.append(" ".join([*base[:at], "other", *base[at + 1 :]]))
    prints = [plain_fingerprint(t) for t in texts]
    alike = components(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 2)
    assert len(set(alike.values())) < len(set(prints))
    for ids in (range(len(texts)), np.argsort(np.argsort(prints)), np.argsort(np.argsort(prints)[::-1])):
        ids = [int(i) for i in ids]
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        least = {}
        for i, p in zip(ids, prints):
            least[alike[p]] = min(i, least.get(alike[p], i))
        got = {r.doc_id: r.component_id for r in fingerprint_groups(docs).collect()}
        assert got == {i: least[alike[p]] for i, p in zip(ids, prints)}


def test_allowances_take_the_cheapest_split():
    assert allocate([[5.0, 9.0, 20.0]] * 3, 0) in ([-1, 0, 1], [-1, 1, 0], [0, -1, 1], [0, 1, -1], [1, -1, 0], [1, 0, -1])
    assert allocate([[1.0, 50.0, 99.0]] * 3, 0) == [0, 0, 0]
    assert allocate([[1.0, 2.0, 3.0], [900.0, 950.0, 999.0], [1.0, 2.0, 30.0]], 0) in ([0, -1, 1], [1, -1, 0])


# --- source comparison ---------------------------------------------------------------------

def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in term.findall(text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(n: Counter) -> dict:
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(n) for (of, s), n in counts.items() if of == lang}
        everywhere = shares(sum((n for (of, _), n in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            more = [(everywhere[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > everywhere[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_sources_compared_by_their_terms(spark):
    rng = np.random.default_rng(2)
    words = ["the", "The,", "THE.", "École", "école", "a-b", "b", "x1y", "\xa0", "日本", "rare"]
    rows = [(lang, f"s{rng.integers(4)}", " ".join(rng.choice(words[: 5 + int(rng.integers(6))], 12)))
            for lang in ("en", "fr") for _ in range(40)]
    rows += [("en", "silent", None), ("en", "silent", "123 \n\t"), (None, None, "the the"), (None, "other", "b"), ("de", "only", "Wort")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int")
    for least, top in ((3, 50), (1, 2), (10_000, 5)):
        got = [tuple(r) for r in source_divergence(table, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, least, top)
    assert source_divergence(table.limit(0)).collect() == []


def test_chunks_of_a_block_are_not_kept_as_text():
    """Made-up texts of 400,000 chunks take less than 16 bytes for each while their numbers are in use."""
    words = np.random.default_rng(7).integers(0, 50_000, (400, 1000))
    texts = pa.array([" ".join(map(str, row)) for row in words])
    before = pa.total_allocated_bytes()
    for first, n, owner, codes, distinct in _chunked(texts):
        assert (pa.total_allocated_bytes() - before + owner.nbytes + codes.nbytes) / words.size < 16
        assert (first, n) == (0, 400) and (owner == np.repeat(np.arange(400), 1000)).all()
        assert distinct.take(pa.array(codes)).to_pylist() == list(map(str, words.ravel()))


def test_chunks_with_the_same_terms_travel_once(spark):
    docs = spark.createDataFrame([("Word, word (WORD) 12 ÉA\x00 well-Known",), ("word! -- Éa; 'well-known'",), ("",)], "text string")
    chunks, words = _chunk_terms(docs, 1)
    found = {(r.chunk, r.word, r.times) for r in chunks.join(words, "term").collect()}
    assert found == {("word", "word", 1), ("Éa", "Éa", 1), ("well-known", "well", 1), ("well-known", "known", 1)}
