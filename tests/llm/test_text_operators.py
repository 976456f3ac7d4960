"""Operators on text against brute force, on small invented rows that include odd ones."""

from __future__ import annotations

import os
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from civicflow.llm import html_text, lm_scores, ngram_join, quality
from civicflow.llm.decontamination import find_copies
from civicflow.llm.packing import pack, pack_documents, plan_packing, token_pieces
from civicflow.llm.text import word_hashes
from civicflow.llm.token_counts import TokenCounter, count_tokens, whole_tokens
from civicflow.llm.tokens import WordEncoder, load_tokenizer, read_merges

WORD_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabularies = pytest.mark.skipif(not os.path.exists(WORD_FILE), reason="no vocabulary files")
# Made up for the tests: white space of all kinds, special strings, accents, other scripts.
PIECES = ["the", "The", " ", "  ", "\n", " \n", "\t", "\xa0", "\x1c", "'s", "don't", "1234", "?!", "é", "é", "Σ", "İ", "日本", "<|endoftext|>", "naïve", "🤷🏽"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=4), max_size=12).map("".join)


@pytest.fixture(scope="module")
def coders():
    word, byte = load_tokenizer(WORD_FILE), load_tokenizer(BYTE_FILE)
    counter = TokenCounter(BYTE_FILE, whole_tokens(BYTE_FILE), read_merges(BYTE_FILE))
    return word, WordEncoder(WORD_FILE, read_merges(WORD_FILE)), byte, counter


@needs_vocabularies
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, max_size=5))
def test_ids_and_counts_equal_the_library(coders, texts):
    word, encoder, byte, counter = coders
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == word.encode(text, add_special_tokens=False).ids
    counts = counter.count(pa.array(texts, pa.string())).tolist()
    assert counts == [len(byte.encode(text, add_special_tokens=False).ids) for text in texts]


@needs_vocabularies
def test_token_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (1, "", 9), (None, "é <|endoftext|>", 9)], "doc_id long, text string, n_tokens long")
    rows = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, BYTE_FILE, limit=2).collect()}
    assert rows == {(1, 0, 0, False), (None, 16, 3, True)}
    assert count_tokens(docs.limit(0), BYTE_FILE).count() == 0


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_packing_plan_is_a_packing(counts):
    placements, sequences = plan_packing(counts, 30)
    by_length: dict[int, list] = {}
    for p in sorted(placements):
        by_length.setdefault(p.length, []).append(p)
    taken = np.zeros((sequences, 30), int)
    for length, n in counts.items():
        for rank in range(n):
            p = [p for p in by_length[length] if p.first_rank <= rank][-1]
            nth, turn = divmod(rank - p.first_rank, p.per_sequence)
            offset = p.offset + turn * length
            taken[p.first_sequence + nth, offset : offset + length] += 1
    used = taken.sum(1)
    assert (taken <= 1).all() and used.sum() == sum(k * n for k, n in counts.items())
    assert all(row[:n].all() for row, n in zip(taken, used)) and (used > 0).all()
    least = -(-int(used.sum()) // 30)
    assert least <= sequences <= max(1.7 * least, 1) + sum(n for k, n in counts.items() if 3 * k > 30)


@needs_vocabularies
def test_packed_pieces_hold_every_token(spark):
    texts = ["word " * 40, "a b c", None, "", "a b c", "x " * 7]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, WORD_FILE, capacity=16, keep_ids=True).collect()
    apart = pack(token_pieces(docs, WORD_FILE, capacity=16, keep_ids=True), capacity=16)
    assert sorted(map(tuple, apart.collect()), key=str) == sorted(map(tuple, rows), key=str)
    coder = load_tokenizer(WORD_FILE)
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.start, r.token_ids, r.ids_crc32) for r in rows if r.doc_id == i)
        ids = [t for p in pieces for t in p[2]]
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[1] for p in pieces] == list(range(0, len(ids), 16))
        assert all(zlib.crc32(np.array(p[2], "<u4").tobytes()) == p[3] for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        spans = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 16
    assert pack_documents(docs.limit(0), WORD_FILE).count() == 0


@needs_vocabularies
def test_packed_sequences_can_be_read(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.token_ids for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    assert rows == {1: [*load_tokenizer(WORD_FILE).encode("some words here", add_special_tokens=False).ids, 1], 2: [1]}


def _similar_texts(seed: int) -> list[str | None]:
    """Made-up texts: near copies at various distances, exact copies, short, empty and null ones."""
    rng = np.random.default_rng(seed)
    texts: list[str | None] = [None, "", "!!!", "one two", "One, two", "one two three four five"]
    for length in (12, 60, 200):
        base = [f"w{rng.integers(500)}" for _ in range(length)]
        for edits in (0, 0, 1, 2, 3, 5):
            words = list(base)
            for at in rng.integers(0, length, edits):
                words[at] = f"e{rng.integers(10**6)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_equal_all_pairs(spark, seed, monkeypatch):
    monkeypatch.setattr(ngram_join, "SETS_PER_BLOCK", 3)
    monkeypatch.setattr(ngram_join, "SIGNATURES_PER_BLOCK", 4)
    texts = _similar_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, group_id string")
    words, starts = word_hashes(pa.array(texts, pa.string()))
    sets = [set(ngram_join.shingles(words[a:b]).tolist()) for a, b in zip(starts, starts[1:])]
    links = {i: [j for j in range(len(sets)) if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))}
    groups = {i: i for i in links}
    for _ in links:
        groups = {i: min([groups[i], *(groups[j] for j in links[i])]) for i in links}
    got = {r.doc_id: (r.group_id, r.n_links) for r in ngram_join.near_copies(docs).collect()}
    assert got == {i: (groups[i], len(links[i])) for i in links}
    kept = ngram_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_near_copies_of_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "other words")], "doc_id long, text string")
    assert sorted((r.text, r.doc_id) for r in ngram_join.drop_near_copies(docs).collect()) == [("a b c d e f", 1), ("other words", 1)]
    assert ngram_join.near_copies(docs.limit(0)).count() == 0


def test_benchmark_copies_with_edits(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    words = item.split()
    edited = " ".join(w if i % 6 else "changed" for i, w in enumerate(words))
    shorter = " ".join(w for i, w in enumerate(words) if i % 7 != 3)
    far = "filler text " * 50
    docs = [(1, far + item + " " + far), (2, f"{far}{edited} {far}"), (3, shorter), (4, far), (5, None), (6, ""), (7, "alpha beta gamma delta and nothing else here"), (8, item + " " + far + item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "unheard of")], "item_id long, text string")
    rows = find_copies(docs, items).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 8, 8] and {r.item_id for r in rows} == {10}
    assert {r.doc_id for r in rows if r.score == 1.0} == {1, 8}
    assert find_copies(docs, items.limit(0)).count() == 0 and find_copies(docs.limit(0), items).count() == 0


def test_benchmark_copies_with_one_seed_in_many_documents(spark):
    words = [f"w{i}" for i in range(20)]
    edited = " ".join("changed" if i in (4, 8, 12, 16) else w for i, w in enumerate(words))
    docs = [(i, f"before {edited} after") for i in range(15)] + [(i, f"before {i} short item") for i in range(15, 30)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "short item")], "item_id long, text string")
    rows = find_copies(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in rows) == [(i, 1, 0.7) if i < 15 else (i, 2, 1.0) for i in range(30)]


@pytest.mark.parametrize("length", [12, 20, 40])
def test_edited_copies_of_short_and_long_items(spark, length):
    rng = np.random.default_rng(length)
    items = [[f"w{rng.integers(5000)}" for _ in range(length)] for _ in range(400)]
    # Made-up edits: a quarter of each item's words replaced.
    edited = [[w if keep else "changed" for w, keep in zip(item, rng.permutation(length) >= length // 4)] for item in items]
    docs = spark.createDataFrame([(i, f"before it {' '.join(e)} after it") for i, e in enumerate(edited)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_copies(docs, benchmark).collect()}
    assert len(found & {(i, i) for i in range(400)}) >= 396 and all(d == i for d, i in found)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div id="top-menu"><a href=x>Home</a></div>
<div class="cookie-notice">We use cookies to make this site work well for you.</div>%s
<div class="sidebar">Popular posts</div><section id="comments"><article class="comment">A long reader comment.</article></section>
<footer>&copy; 2020</footer><script>var t="</p>";</script></body></html>"""


@pytest.mark.parametrize("mark", ["article", "div"])
def test_main_text_between_surge_and_dive(mark):
    body = f"<{mark}><h1>A title</h1><p>First <b>para</b>graph &amp;amp; &lt;more&gt;&nbsp;text\n here.<br>Next line<div class=ad>Buy!</div><p>End.</{mark}>"
    assert html_text.main_text(PAGE % body) == "A title First paragraph &amp; <more> text here. Next line End."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_long_blocks_and_thin_middles_keep_the_article_whole():
    paragraphs = [f"Paragraph {i} " + "word " * 40 for i in range(12)]
    article = [*paragraphs[:6], "long " * 6000, *paragraphs[6:9], *["Yes."] * 12, *paragraphs[9:]]
    page = "".join(f"<p>{text}</p>" for text in ["Hi"] * 9 + article + ["Bye"] * 9)
    found = html_text.main_text(page)
    assert " ".join(" ".join(article).split()) in found
    # Short lines far from the article stay out.
    assert found.count("Hi") <= html_text.REACH and found.count("Bye") <= html_text.REACH


def test_page_text_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é</p>", "x"), (1, None, None, "x")], "page_id long, url string, html string, text string")
    assert {tuple(r) for r in html_text.extract_text(pages).collect()} == {(1, "u", "é", 1), (1, None, "", 0)}


def test_quality_learns_junk_and_repeats():
    rng = np.random.default_rng(5)

    def text(kind: int) -> str:
        words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(rng.integers(20, 80))]
        if kind == 1:
            words[5:] = [w + "$$" for w in words[5:]]
        return " ".join(words if kind != 2 else np.repeat(words[:9], 8))

    kinds = np.arange(900) % 3
    texts = [text(k).encode() for k in kinds]
    network = quality.learn(texts[:600], (kinds[:600] == 0).astype(np.float32))
    right = (quality.score(network, texts[600:]) >= 0.5) == (kinds[600:] == 0)
    assert right.mean() > 0.95
    whole = quality.score(network, [b"", texts[0] * 300, texts[1]])
    assert np.allclose(whole, [quality.score(network, [t])[0] for t in (b"", texts[0] * 300, texts[1])], atol=1e-5)


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (2, "a", 5.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert [r.score for r in rows] == [0.5] * 3 and {r.predicted for r in rows} == {1}


@pytest.mark.parametrize("block_bytes", [8_000_000, 10])
def test_word_losses_equal_a_direct_computation(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scores, "BLOCK_BYTES", block_bytes)
    texts = {1: "a b a b c", 2: "a b c !!! é", 3: None, 4: " ", 5: "b a b c", 6: "c b a", 7: "A b, a b", 8: "B a, b c", 9: "c b a"}
    docs = spark.createDataFrame([*texts.items(), (None, "b c")], "doc_id long, text string")
    target = spark.createDataFrame([(1,), (1,), (5,), (None,), (99,)], "doc_id long")
    rows = {r.doc_id: r for r in lm_scores.score_likeness(docs, target).collect()}
    assert len(rows) == 10 and rows[3].difference is None and rows[4].n_tokens == 0 and rows[2].n_tokens == 6
    # Word sequences of the target cost its model less than the same words in another order.
    assert rows[7].target_loss < rows[6].target_loss
    words = {i: ["<", "<", *t.lower().replace(",", "").split(), ">"] for i, t in [*texts.items(), (None, "b c")] if t and t.strip()}
    vocabulary = len({w for text in words.values() for w in text[2:]})

    def loss(corpus: list[list[str]], text: list[str]) -> float:
        seen = [tuple(t[i - 2 : i + 1]) for t in corpus for i in range(2, len(t))]
        total = 0.0
        for i in range(2, len(text)):
            gram = tuple(text[i - 2 : i + 1])
            p = (sum(s[2] == gram[2] for s in seen) + 1) / (len(seen) + vocabulary)
            for n in (1, 2):
                both = sum(s[2 - n :] == gram[2 - n :] for s in seen)
                p = (both + 4 * p) / (sum(s[2 - n : 2] == gram[2 - n : 2] for s in seen) + 4)
            total -= np.log(p)
        return total / (len(text) - 2)

    for i, text in words.items():
        # Copies of a text are left out with it, but the corpus loss counts them.
        assert rows[i].background_loss == pytest.approx(loss([t for t in words.values() if t != text], text))
        assert rows[i].target_loss == pytest.approx(loss([words[j] for j in (1, 5) if words[j] != text], text))
        assert rows[i].difference == pytest.approx(rows[i].target_loss - rows[i].background_loss)
        assert rows[i].corpus_loss == pytest.approx(loss([t for j, t in words.items() if j != i], text))
    assert lm_scores.score_likeness(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<a '\"", "<a x='", "<!-- ", "<! ", "<![CDATA[ ", "<script ", "<title></title ", "<div class='x' "])
def test_broken_pages_take_time_by_their_length(broken):
    """A page four times as long may take ten times as long at most; reading on from every tag took sixteen times."""
    def seconds(n: int) -> float:
        begin = time.process_time()
        html_text.main_text("<p>text</p>" + broken * n)
        return time.process_time() - begin

    assert min(seconds(40_000) for _ in range(2)) < 10 * max(0.02, min(seconds(10_000) for _ in range(3)))


def test_names_that_only_mention_an_aside_keep_their_text():
    text = "word " * 60 + "end."
    page = f'<body><div class="layout with-sidebar"><p>{text}</p><p class="share-price">The share fell.</p></div><div class="ad-box">Buy!</div></body>'
    assert html_text.main_text(page) == f"{text} The share fell."
    for name in ("cookie-notice", "sidebar", "share-buttons", "related-articles", "comment-list", "newsletter"):
        assert html_text.main_text(f'<article><p>{text}</p><div class="x {name}">Other</div></article>') == text


def test_pages_without_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract_text(pages).collect() == []


@needs_vocabularies
def test_the_whole_pipeline_on_few_and_no_rows(spark, tmp_path):
    """Made-up documents: good prose, junk, a near copy, a benchmark copy, nulls and a column that stages use themselves."""
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ta", "mor", "li", "sen") for b in ("den", "ra", "vo", "mi", "ke")]
    prose = [" ".join(rng.choice(words, 80)) + "." for _ in range(60)]
    junk = ["$$ ## 00 " * 30 + str(i) for i in range(60)]
    item = " ".join(f"item{i}" for i in range(20))
    texts = [*prose, *junk, prose[0] + " ta", f"{prose[1]} {item} {prose[2]}", None, ""]
    docs = [(i, t, None, "s", 1, "x") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, _hash string"
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    for name, rows in (("some", docs), ("none", [])):
        root = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/documents.parquet")
        labels.write.parquet(f"{root}/labels.parquet")
        spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
        kept = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
        if rows:
            assert set(range(1, 60)) <= kept and not kept & {*range(60, 120), 121} and len(kept & {0, 120}) == 1
        else:
            assert kept == set()


def test_n_grams_of_a_block_take_little_memory():
    """Reading 400,000 made-up words takes less than 160 bytes for each."""
    words = np.random.default_rng(7).integers(0, 50_000, (400, 1000))
    rows = pa.table({"id": np.arange(400), "text": [" ".join(map(str, row)) for row in words], "is_target": np.zeros(400, bool)})
    tracemalloc.start()
    block = lm_scores.read_block(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak / words.size < 160
    assert (np.diff(block.keys.astype(np.int64)) > 0).all() and (np.unique(block.key) == np.arange(len(block.keys))).all()
