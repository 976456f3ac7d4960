"""Compares the words that the sources of each language use.

Texts are cut at white space into chunks, such as ``word`` or ``word-play``, and
each document's chunks are counted. ``Word,`` and ``(word)`` count as ``word``,
which has the same terms. Every chunk that occurs anywhere is split into terms
once; the terms are then joined back to the documents' chunk counts.

Documents are handled in blocks of bounded text. Only a block's distinct chunks
travel to be joined, not one row for each word. Most distinct chunks are rare
ones, whose terms cannot be in enough documents; a bit map of fixed size tells
which others to look up. It may let a rare chunk pass, but never stops another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import slices

# Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 12_000_000
# Letters of any script; of the ASCII characters, A-Z and a-z only. Chunks have A-Z lower-cased.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# ASCII characters that are in no term.
NO_LETTERS = "".join(c for c in map(chr, range(128)) if not c.isalpha())
# Parts of a whole that probabilities are counted in.
PARTS = 1_000_000_000
MAP_BITS = 1 << 25
# Spark's xxhash64 starts from this seed.
HASH_SEED = 42


def _chunked(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, pa.Array]]:
    """Per block: its first text, number of texts, each chunk's text and number, and the distinct chunks by number."""
    for first, block in slices(texts, BLOCK_BYTES):
        sizes, parts = [], []
        # Only a part of the block is held as split text at a time.
        for _, part in slices(block):
            lists = pc.ascii_split_whitespace(part.cast(pa.large_string()))
            sizes.append(np.diff(np.asarray(lists.offsets)))
            parts.append(lists.flatten().dictionary_encode())
            del lists
        chunks = pa.chunked_array(parts).unify_dictionaries().chunks
        owner = np.repeat(np.arange(len(block), dtype=np.int32), np.concatenate(sizes))
        codes, distinct = np.concatenate([np.asarray(c.indices) for c in chunks]), chunks[0].dictionary
        del chunks, parts
        yield first, len(block), owner, codes, distinct


def _bare(codes: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Chunks that differ only in capitals or in the marks around them as one, so that fewer travel."""
    bare = pc.ascii_trim(pc.ascii_lower(distinct), characters=NO_LETTERS).dictionary_encode()
    return np.asarray(bare.indices)[codes], bare.dictionary


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2**32, all their lowest bytes first, so that the mostly empty higher ones take no room once compressed."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _chunk_terms(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """How often (``times``) each ``chunk`` has each term, by its number ``term``, and the terms by number (``word``).

    Only for terms that occur at least ``least_docs`` times.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, codes, distinct in _chunked(batch.column(0)):
                codes, distinct = _bare(codes, distinct)
                uses = np.bincount(codes, minlength=len(distinct))
                yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(uses)], ["chunk", "uses"])

    chunks = docs.select("text").mapInArrow(count, "chunk string, uses bigint").groupBy("chunk").agg(F.sum("uses").alias("uses"))
    found = F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))
    split = chunks.select("chunk", "uses", F.explode(found).alias("word"))
    split = stored(split.groupBy("chunk", "word", "uses").agg(F.count("*").cast("int").alias("times")), "chunk-terms")
    often = split.groupBy("word").agg(F.sum(F.col("uses") * F.col("times")).alias("uses")).where(F.col("uses") >= least_docs)
    often = stored(often.select("word", F.monotonically_increasing_id().alias("term")), "frequent-terms")
    return stored(split.join(often, "word").select("chunk", "term", "times"), "frequent-chunk-terms"), often


def _bit_map(chunks: DataFrame) -> np.ndarray:
    """Bits set for the hashes of all chunks; at most ``MAP_BITS / 64`` rows reach the driver."""
    at = F.pmod(F.xxhash64("chunk"), F.lit(MAP_BITS))
    words = chunks.select(at.alias("at")).selectExpr("at DIV 64 AS word", "shiftleft(1L, CAST(at % 64 AS INT)) AS bits")
    rows = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(MAP_BITS // 64, np.int64)
    found[np.asarray(rows["word"])] = np.asarray(rows["bits"])
    return found


def _factored(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per block, a row for each document with its chunks' numbers and counts, and one for each distinct chunk in ``wanted``."""
    schema = "block bigint, lang string, source string, codes binary, counts binary, code int, chunk string"
    names = [field.split()[0] for field in schema.split(", ")]

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, n, owner, codes, distinct in _chunked(batch.column(2)):
                codes, distinct = _bare(codes, distinct)
                hashes = map(xxhash.xxh64_intdigest, distinct.to_pylist(), repeat(HASH_SEED))
                at = (np.fromiter(hashes, np.uint64, len(distinct)) % np.uint64(MAP_BITS)).astype(np.int64)
                keep = (wanted[at // 64] >> (at % 64)) & 1 == 1
                distinct, new = distinct.filter(pa.array(keep)), np.cumsum(keep) - 1
                kept = keep[codes]
                pairs = owner[kept].astype(np.int64)
                pairs *= max(len(distinct), 1)
                pairs += new[codes[kept]]
                del owner, codes, kept
                pairs.sort()
                begin = np.flatnonzero(np.diff(pairs, prepend=-1))
                counts, pairs = np.diff(begin, append=len(pairs)), pairs[begin]
                cuts = np.searchsorted(pairs, np.arange(n + 1) * max(len(distinct), 1))
                pairs = pairs % max(len(distinct), 1)
                # A document's chunk numbers rise, so their steps are small.
                steps = [_planes(np.diff(pairs[a:b], prepend=0)) for a, b in zip(cuts, cuts[1:])]
                packed = [pa.array(v, pa.binary()) for v in (steps, [_planes(counts[a:b]) for a, b in zip(cuts, cuts[1:])])]
                groups = [batch.column(i).slice(first, n) for i in (0, 1)]
                rows = [pa.array(np.full(n, block)), *groups, *packed, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())]
                yield pa.RecordBatch.from_arrays(rows, names)
                n = len(distinct)
                rows = [pa.array(np.full(n, block)), *[pa.nulls(n, t) for t in (pa.string(), pa.string(), pa.binary(), pa.binary())]]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(np.arange(n, dtype=np.int32)), distinct.cast(pa.string())], names)
                block += 1

    return docs.mapInArrow(factor, schema)


def _joined(left: pa.Table, right: pa.Table) -> pa.Table:
    """Documents and occurrences per language, source and term in one block, from its documents and its chunks' terms."""
    lang, source = (left[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group = np.asarray(lang.indices).astype(np.int64) * len(source.dictionary) + np.asarray(source.indices)
    codes = [np.cumsum(_numbers(b)) for b in left["codes"].to_pylist()]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    codes = np.concatenate(codes or [np.empty(0, np.int64)])
    counts = np.concatenate([_numbers(b) for b in left["counts"].to_pylist()] or [np.empty(0, np.int64)])
    terms, number = np.unique(np.asarray(right["term"]), return_inverse=True)
    of_chunk = np.asarray(right["code"])
    order = np.argsort(of_chunk, kind="stable")
    term, times, of_chunk = number[order], np.asarray(right["times"])[order], of_chunk[order]
    begin, end = (np.searchsorted(of_chunk, codes, side) for side in ("left", "right"))
    pair = np.repeat(np.arange(len(codes)), end - begin)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[pair]
    n = len(terms)
    in_doc, uses = owner[pair] * n + term[at], counts[pair] * times[at]
    del codes, counts, owner, begin, end, pair, at
    # Chunks of one document may share a term, so documents are counted after the terms are joined.
    in_doc, which = np.unique(in_doc, return_inverse=True)
    used = np.bincount(which, uses, len(in_doc))
    cells, which = np.unique(group[in_doc // max(n, 1)] * n + in_doc % max(n, 1), return_inverse=True)
    groups = cells // max(n, 1)
    return pa.table({
        "lang": lang.dictionary.take(pa.array(groups // max(len(source.dictionary), 1))),
        "source": source.dictionary.take(pa.array(groups % max(len(source.dictionary), 1))),
        "term": terms[cells % max(n, 1)] if n else terms,
        "docs": np.bincount(which, minlength=len(cells)).astype(np.int64),
        "n": np.bincount(which, used, len(cells)).astype(np.int64),
    })


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """Documents and occurrences (``docs``, ``n``) per ``lang``, ``source`` and ``term``.

    ``docs`` has the columns ``lang``, ``source`` and ``text`` without nulls.
    Terms in fewer than ``least_docs`` documents may be missing.
    """
    wanted, words = _chunk_terms(docs, least_docs)
    factored = stored(_factored(docs, _bit_map(wanted.select("chunk"))), "document-chunks")
    chunks = factored.where("chunk IS NOT NULL").select("block", "code", "chunk")
    terms = chunks.join(wanted, "chunk").select("block", "code", "term", "times")
    rows = factored.where("chunk IS NULL").select(F.col("block").alias("home"), "lang", "source", "codes", "counts")
    parts = rows.groupBy("home").cogroup(terms.groupBy("block")).applyInArrow(
        _joined, "lang string, source string, term bigint, docs bigint, n bigint")
    counted = parts.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
    return counted.join(words, "term").select("lang", "source", F.col("word").alias("term"), "docs", "n")


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in whole ``PARTS``, from the columns of its count, of all counts and of the number of terms."""
    n, total = (f"CAST({c} AS DECIMAL(20, 0))" for c in (n, total))
    return F.expr(f"CASE WHEN terms > 0 THEN 1 + ({PARTS}BD * ({n} + 5)) DIV ({total} + 5 * terms) ELSE 0 END")


def _differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed differences (``value``) between the term shares of each two sources of a language, ``source`` and ``item``.

    All terms that a source lacks have the same share in it (``absent``). So each
    source's terms are first compared with that share of the other source, by
    how many have each share, and only terms in both sources are then met in pairs.
    """
    present = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("k"))
    one = sources.select("lang", "source", "terms", "found", _share("0", "total").alias("absent"))
    pairs = one.join(one.select("lang", *[F.col(c).alias(f"{c}_2") for c in ("source", "found", "absent")]), "lang")
    pairs = stored(pairs.where("source <> source_2"), "source-pairs")
    against_absent = pairs.join(present, ["lang", "source"]).groupBy("lang", "source", "source_2").agg(
        F.sum(F.col("k") * F.abs(F.col("p") - F.col("absent_2"))).alias("sum"))
    cells = shares.select("lang", "term", "source", "p", _share("0", "total").alias("absent"))
    again = cells.select("lang", "term", *[F.col(c).alias(f"{c}_2") for c in ("source", "p", "absent")])
    gap, of_first, of_second = (F.abs(F.col(a) - F.col(b)) for a, b in (("p", "p_2"), ("p", "absent_2"), ("absent", "p_2")))
    common = cells.join(again, ["lang", "term"]).where("source < source_2").groupBy("lang", "source", "source_2").agg(
        F.count("*").alias("both"), F.sum(gap - of_first - of_second).alias("sum_both"))
    turned = against_absent.select("lang", F.col("source").alias("source_2"), F.col("source_2").alias("source"), F.col("sum").alias("sum_2"))
    keys = ["lang", "source", "source_2"]
    value = F.expr("""coalesce(sum, 0) + coalesce(sum_2, 0) + coalesce(sum_both, 0)
        + (terms - found - found_2 + coalesce(both, 0)) * abs(absent - absent_2)""")
    half = pairs.where("source < source_2").join(against_absent, keys, "left").join(turned, keys, "left").join(common, keys, "left")
    half = stored(half.select("lang", "source", F.col("source_2").alias("item"), value.alias("value")), "source-differences")
    return half.unionByName(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """How far each source's words differ from other sources of its language, and which words stand out.

    A term is a run of letters, with A-Z lower-cased; each language keeps those in
    at least ``least_docs`` of its documents. A term's share in a source is
    smoothed by five occurrences and given in billionths. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: ``item`` is another source of the language and ``value`` the
      summed difference of the shares of all kept terms;
    * part ``term``: ``item`` is one of the ``top`` terms whose share in the source
      exceeds that in the language most, and ``value`` by how much.

    ``rank`` counts from 1 by falling ``value``, then by ``item``. Null texts,
    languages and sources count as empty ones. A source without kept terms is
    still compared; without any kept term in the language, all values are 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = stored(term_counts(docs, least_docs), "source-terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
    kept = kept.where(F.col("docs") >= least_docs).drop("docs")
    counted = stored(counted.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    kept = counted.select("lang", "term", "lang_n").distinct()

    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    of_source = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("found"))
    sources = docs.select("lang", "source").distinct().join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left")
    sources = stored(sources.fillna(0), "source-totals")
    shares = counted.join(sources, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    shares = stored(shares.select("lang", "source", "term", "total", "terms", "p", "q"), "term-shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    pairs = _differences(shares, sources).withColumns({"rank": F.row_number().over(order), "part": F.lit("pair")})
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
